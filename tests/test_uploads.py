"""Tests for master CSV upload validation. All files are synthetic, many deliberately malformed."""

from rigbooks.plans import upkeep
from rigbooks.sources.uploads import HEADER
from tests.support import parse_date, make_master_line, collect_tuples, write_tables


def load(spark, base_dir, *contents):
    uploads = [
        {"upload_id": upload_id, "fleet_id": 1, "content": content}
        for upload_id, content in enumerate(contents)
    ]
    data_dir = write_tables(base_dir / "in", ledger_uploads=uploads + uploads)
    accepted_df = upkeep.load_master_csv(spark, data_dir, str(base_dir / "out"))
    return accepted_df, spark.read.parquet(str(base_dir / "out" / "quarantined_lines"))


def test_line_numbers_count_blank_lines_and_fields_parse_to_expected_types(
    spark, tmp_path
):
    line = make_master_line(btc_price_usd="4.2e4", year="-007", quarter=' "Q')
    accepted_df, quarantined_df = load(
        spark, tmp_path, f"\N{BYTE ORDER MARK}{HEADER}\r\n{line}\r\n\n{line}"
    )
    columns = ["line_no", "date", "btc_price_usd", "year", "month_name", "quarter"]
    assert collect_tuples(accepted_df, *columns) == [
        (line_no, parse_date("2024-01-01"), 42_000, -7, None, ' "Q')
        for line_no in (2, 4)
    ]
    assert quarantined_df.isEmpty()


def test_invalid_lines_are_quarantined_with_rejection_reason(spark, tmp_path):
    reason_by_line = {
        " ": "wrong_field_count",
        make_master_line() + ",": "wrong_field_count",
        make_master_line(date=""): "bad_date",
        make_master_line(date="2023-02-29"): "bad_date",
        make_master_line(date="2024-1-1"): "bad_date",
        make_master_line(difficulty="inf"): "bad_difficulty",
        make_master_line(difficulty="1e999"): "bad_difficulty",
        make_master_line(volume_usd="1.0"): "bad_volume_usd",
        make_master_line(month="+1"): "bad_month",
        make_master_line(year="2147483648"): "bad_year",
    }
    accepted_df, quarantined_df = load(
        spark, tmp_path, "\n".join([HEADER, *reason_by_line, make_master_line()])
    )
    assert collect_tuples(quarantined_df, "text", "reason") == sorted(
        reason_by_line.items()
    )
    assert collect_tuples(accepted_df, "line_no") == [(len(reason_by_line) + 2,)]


def test_entire_file_is_rejected_without_exact_header(spark, tmp_path):
    reordered_header = HEADER.replace("year,month", "month,year")
    contents = [
        None,
        "",
        make_master_line(),
        f"{reordered_header}\n{make_master_line()}",
        HEADER,
    ]
    accepted_df, quarantined_df = load(spark, tmp_path, *contents)
    assert accepted_df.isEmpty()
    assert collect_tuples(quarantined_df, "upload_id", "line_no", "reason") == [
        (0, None, "empty_file"),
        (1, None, "empty_file"),
        (2, None, "wrong_header"),
        (3, None, "wrong_header"),
    ]
