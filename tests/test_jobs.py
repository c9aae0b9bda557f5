"""Tests for batch job outputs, idempotent reruns and crash recovery."""

import os
from pathlib import Path
from unittest import mock

import pytest

from rigbooks.cluster.distribution import BROADCAST_THRESHOLD_KEY
from rigbooks.plans import (
    analysis,
    analysis_sql,
    collection,
    collection_sql,
    dashboard,
    fleets,
    fleets_sql,
    upkeep,
    upkeep_sql,
)
from rigbooks.plans.monthly_books import MonthlyTotalsTable
from rigbooks.sources.files import Outputs
from rigbooks.sources.tables import MissingInputError, read_ledger
from rigbooks.sources.uploads import HEADER
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    crashing,
    make_ledger_rows,
    split_into_chunks,
    read_part_lines,
    make_master_line,
    run_sql,
    settings,
    sorted_rows,
    collect_tuples,
    write_tables,
)


def list_file_names(folder, pattern="*"):
    return sorted(path.name for path in Path(folder).glob(pattern))


def read_csv_records(folder):
    return [line.split(",") for part in read_part_lines(folder) for line in part[1:]]


def test_collection_resumes_after_collect_phase(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **generate_edge_case_tables())
    out_dir = tmp_path / "out"
    with pytest.raises(MissingInputError, match="absent"):
        collection.feeds_to_kpis(spark, data_dir, out_dir, phase="summarize")

    collection.feeds_to_kpis(spark, data_dir, out_dir, phase="collect")
    tables = ["fleet", "master", "network", "prices"]
    assert list_file_names(out_dir) == [
        "failed_runs",
        *tables,
        "quarantined_responses",
        "run_status",
    ]
    run_days = [
        (int(fields[0]), fields[2]) for fields in read_csv_records(out_dir / "master")
    ]
    assert run_days and run_days == sorted(run_days)

    with mock.patch.object(collection, "collect_master_data") as mock_collect:
        kpis = collection.feeds_to_kpis(spark, data_dir, out_dir)
    mock_collect.assert_not_called()
    assert_matches_sql(kpis, data_dir, collection_sql.RUN_KPIS)


@pytest.mark.parametrize("trouble", ["torn master", "new input"])
def test_collection_restarts_if_master_is_incomplete_or_stale(spark, tmp_path, trouble):
    data_dir = write_tables(tmp_path / "in", **generate_edge_case_tables())
    out_dir = tmp_path / "out"
    collection.feeds_to_kpis(spark, data_dir, out_dir, phase="collect")
    if trouble == "torn master":
        (out_dir / "master" / "_SUCCESS").unlink()
        with pytest.raises(MissingInputError, match="unfinished"):
            collection.feeds_to_kpis(spark, data_dir, out_dir, phase="summarize")
    else:
        write_tables(
            data_dir, miners=[{"fleet_id": 1, "miner_id": "new", "hashrate_ths": 9e4}]
        )
    kpis = collection.feeds_to_kpis(spark, data_dir, out_dir)
    assert_matches_sql(kpis, data_dir, collection_sql.RUN_KPIS)


def test_each_collected_run_produces_all_analyses_and_report(
    spark, awkward_dir, tmp_path
):
    control_totals = collection.analyze_collected_runs(spark, awkward_dir, tmp_path)
    kpi_sql = f"SELECT request_id, total_revenue_usd, total_days FROM ({collection_sql.RUN_KPIS})"
    expected = sorted_rows(run_sql(awkward_dir, kpi_sql))
    by_run = control_totals.groupBy("request_id").pivot("output").sum("control_total")
    assert by_run.columns[1:] == sorted(analysis.CONTROL_COLUMNS)
    assert (
        collect_tuples(by_run, "request_id", "kpi_summary", "profitability_bands")
        == expected
    )
    reports = spark.read.parquet(str(tmp_path / "analysis" / "reports"))
    assert collect_tuples(reports, "request_id") == [row[:1] for row in expected]


def test_runs_without_prices_are_recorded_with_failure_reason(
    spark, awkward_dir, tmp_path
):
    collection.prices_with_fallback(spark, awkward_dir, tmp_path)
    failures_sql = f"""
        SELECT request_id::TEXT, fleet_id::TEXT, outcome FROM ({collection_sql.RUN_STATUS})
        WHERE outcome IN ('price_missing', 'price_failed', 'no_candles')"""
    recorded = sorted(map(tuple, read_csv_records(tmp_path / "failed_runs")))
    assert recorded and recorded == sorted_rows(run_sql(awkward_dir, failures_sql))


def test_bad_candle_and_network_responses_are_reported_and_quarantined(spark, tmp_path):
    # Synthetic responses, some deliberately truncated.
    bodies = [
        (1, "candles", "[]"),
        (2, "candles", "[["),
        (2, "hashrate", "{"),
        (2, "difficulty", "{}"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        collection_runs=[
            {"request_id": request_id, "fleet_id": 7} for request_id in (1, 2, 3)
        ],
        feed_responses=[
            {
                "request_id": request_id,
                "feed": feed,
                "page": 0,
                "status": 200,
                "body": body,
            }
            for request_id, feed, body in bodies
        ],
    )

    def run_and_get_failures(job):
        job(spark, data_dir, tmp_path)
        return {
            request_id: reason
            for request_id, _, reason in read_csv_records(tmp_path / "failed_runs")
        }

    assert run_and_get_failures(collection.daily_prices_from_candles) == {
        "1": "no_candles",
        "2": "price_failed",
    }
    assert run_and_get_failures(collection.daily_network) == {
        "1": "network_missing",
        "2": "network_failed",
        "3": "network_missing",
    }
    collection.collection_run_status(spark, data_dir, tmp_path)
    quarantine = spark.read.parquet(str(tmp_path / "quarantined_responses"))
    assert collect_tuples(quarantine, "body", "reason") == [
        ("[[", "invalid_json"),
        ("{", "invalid_json"),
    ]


def test_daily_fact_is_written_in_fleet_and_date_order(spark, awkward_dir, tmp_path):
    fleets.daily_fact(spark, awkward_dir, tmp_path)
    fleet_days = [
        (int(fields[0]), fields[1])
        for fields in read_csv_records(tmp_path / "daily_fact")
    ]
    assert fleet_days and fleet_days == sorted(fleet_days)


@pytest.fixture
def many_fleets_dir(tmp_path):
    """Write 40 fleets and 28 days of market data, unsorted, with two network readings on one day."""
    specs = {"miner_id": "a", "power_watts": 3250.0, "elec_cost_kwh": 0.05}
    miners = [
        {"fleet_id": n * 17 % 40, "hashrate_ths": 90.0 + n, **specs} for n in range(40)
    ]
    dates = [f"2024-02-{n * 11 % 28 + 1:02d}" for n in range(29)]
    return write_tables(
        tmp_path / "in",
        miners=miners,
        price_history=[{"date": date, "btc_price_usd": 5e4} for date in dates[:28]],
        network_history=[
            {"date": date, "difficulty": 8e13 + n} for n, date in enumerate(dates)
        ],
    )


def test_compressed_daily_fact_replaces_plain_csv_at_under_half_the_size(
    spark, many_fleets_dir, tmp_path
):
    def write_and_get_file_stats(**options):
        df = fleets.daily_fact(spark, many_fleets_dir, tmp_path, **options)
        assert_matches_sql(df, many_fleets_dir, fleets_sql.DAILY_FACT)
        assert {part[0] for part in read_part_lines(tmp_path / "daily_fact")} == {
            ",".join(df.columns)
        }
        part_files = list(tmp_path.glob("daily_fact/part-*"))
        return {path.suffix for path in part_files}, sum(
            path.stat().st_size for path in part_files
        )

    (csv_suffixes, csv_bytes), (gzip_suffixes, gzip_bytes) = (
        write_and_get_file_stats(compressed=False),
        write_and_get_file_stats(),
    )
    assert (csv_suffixes, gzip_suffixes) == (
        {".csv"},
        {".gz"},
    ) and gzip_bytes < csv_bytes / 2


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_daily_fact_is_sorted_with_and_without_market_broadcast(
    spark, many_fleets_dir, tmp_path, broadcast_limit
):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: broadcast_limit}):
        fleets.daily_fact(spark, many_fleets_dir, tmp_path)
    fleet_days = [
        (int(fields[0]), fields[1])
        for fields in read_csv_records(tmp_path / "daily_fact")
    ]
    assert len(fleet_days) == 40 * 29 and fleet_days == sorted(fleet_days)


def test_analyses_share_ledger_snapshot_and_rerun_overwrites_outputs(spark, tmp_path):
    ledger_rows = make_ledger_rows(
        {"date": "2024-01-01"}, {"date": "2024-02-01", "fleet_id": 2}
    )
    data_dir = write_tables(tmp_path / "in", daily_ledger=ledger_rows[:1])
    out_dir = tmp_path / "out"
    publisher = analysis.AnalysisPublisher(read_ledger(spark, data_dir), out_dir)
    write_tables(data_dir, daily_ledger=ledger_rows[1:])
    assert (
        collect_tuples(analysis.control_totals(publisher.everything()), "fleet_id")
        == [(1,)] * 8
    )
    assert list_file_names(out_dir) == sorted(
        [*analysis.CONTROL_COLUMNS, "reports", "reports_text"]
    )

    (out_dir / "monthly_summary" / "_SUCCESS").unlink()
    row_counts = (
        analysis.analyze_master_data(spark, data_dir, out_dir)
        .groupBy("fleet_id")
        .sum("row_count")
    )
    assert collect_tuples(row_counts) == [(1, 6 + 3 + 136), (2, 6 + 3 + 136)]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_full_analysis_uses_at_most_three_scans_and_matches_standalone_results(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    ledger = read_ledger(spark, data_dir)
    outputs = analysis.AnalysisPublisher(
        ledger.mapInArrow(count_rows, ledger.schema)
    ).everything()
    assert rows_read.value <= 3 * ledger.count()
    for name in analysis.CONTROL_COLUMNS:
        assert_matches_sql(outputs[name], data_dir, getattr(analysis_sql, name.upper()))
    assert collect_tuples(outputs["fleet_reports"]) == collect_tuples(
        analysis.fleet_reports(spark, data_dir)
    )


def test_analysis_error_names_missing_table(spark, tmp_path):
    with pytest.raises(MissingInputError, match="daily_ledger is absent"):
        analysis.analyze_master_data(spark, str(tmp_path))


def test_single_master_file_produces_all_analyses_and_report(spark, tmp_path):
    metrics = {"daily_revenue_usd": 10.5, "is_profitable": 1, "revenue_per_kwh": "inf"}
    lines = [
        HEADER,
        make_master_line(**metrics),
        make_master_line(date="2024-05-01", **metrics),
    ]
    (tmp_path / "master.csv").write_text("\r\n".join(lines))
    control_totals = analysis.analyze_master_file(
        spark, str(tmp_path / "master.csv"), tmp_path / "out"
    )
    assert {("kpi_summary", 1, 21), ("halving_comparison", 2, 2)} < set(
        collect_tuples(control_totals)
    )
    (report,) = read_part_lines(tmp_path / "out" / "reports_text")
    assert report[0] == "Mining profitability report, 2024-01-01 to 2024-05-01"


def test_dashboard_reimport_overwrites_tables_unless_incomplete(spark, tmp_path):
    ledger_rows = make_ledger_rows(
        {"date": "2024-01-01"}, {"date": "2024-02-01", "fleet_id": 2}
    )
    machine = {
        "fleet_id": 1,
        "miner_id": "m",
        "model": "",
        "location": ' Hall "B",\n east ',
    }
    data_dir = write_tables(
        tmp_path / "in", daily_ledger=ledger_rows[:1], miners=[machine]
    )
    writer = Outputs(spark, tmp_path / "out")
    dashboard.dashboard_import(spark, data_dir, writer.folder)
    write_tables(data_dir, daily_ledger=ledger_rows[1:])
    dashboard.dashboard_import(spark, data_dir, writer.folder)
    assert collect_tuples(spark.table("MinerFleet"), "model", "location") == [
        ("", machine["location"])
    ]

    schema = spark.table("MiningData").schema
    writer.csv("export/MiningData", spark.table("MiningData").limit(0))
    with pytest.raises(MissingInputError, match="Other is absent"):
        dashboard.import_tables(writer, {"MiningData": schema, "Other": schema})
    assert collect_tuples(spark.table("MiningData"), "month_name") == [
        ("Feb 2024",),
        ("Jan 2024",),
    ]


def test_ledger_upsert_is_order_independent_and_idempotent_after_crash(spark, tmp_path):
    tables = generate_edge_case_tables()
    batches = zip(
        split_into_chunks(tables["daily_ledger"], 2),
        split_into_chunks(tables["ledger_uploads"], 2),
    )
    for ledger_rows, uploads in batches:
        data_dir = write_tables(
            tmp_path / "in", daily_ledger=ledger_rows, ledger_uploads=uploads
        )
        with crashing("merged_ledger", commit=2):
            upkeep.ledger_upsert(spark, data_dir, tmp_path)
    merged = upkeep.ledger_upsert(spark, data_dir, tmp_path)
    assert_matches_sql(merged, data_dir, upkeep_sql.MERGED_LEDGER)
    assert len(list_file_names(tmp_path / "merged_ledger")) == 4


def test_ledger_upsert_reads_only_new_files_unless_existing_file_changed(
    spark, tmp_path
):
    def upsert_and_get_profits():
        return collect_tuples(
            upkeep.ledger_upsert(spark, data_dir, tmp_path), "gross_profit_usd"
        )

    def overwrite_first_file(content, mtime):
        first_file.write_bytes(content)
        os.utime(first_file, (mtime, mtime))

    ledger_rows = make_ledger_rows(
        *({"date": f"2024-0{n}-01", "gross_profit_usd": n} for n in (1, 5))
    )
    data_dir = write_tables(
        tmp_path / "in", daily_ledger=ledger_rows[:1], ledger_uploads=[]
    )
    (first_file,) = tmp_path.glob("in/daily_ledger.parquet/*")
    assert upsert_and_get_profits() == [(1,)]

    # Corrupt the first file but preserve its size and mtime, so any attempt to reread it fails.
    overwrite_first_file(bytes(first_file.stat().st_size), first_file.stat().st_mtime)
    write_tables(data_dir, daily_ledger=ledger_rows[1:])
    assert upsert_and_get_profits() == [(1,), (5,)]

    write_tables(
        tmp_path, daily_ledger=[ledger_rows[0] | {"entry_id": 9, "gross_profit_usd": 2}]
    )
    overwrite_first_file(next(tmp_path.glob("daily_ledger.parquet/*")).read_bytes(), 1)
    assert upsert_and_get_profits() == [(2,), (5,)]


def test_price_history_upsert_is_idempotent_after_crash(spark, awkward_dir, tmp_path):
    with crashing("merged_prices"):
        upkeep.price_history_upsert(spark, awkward_dir, tmp_path)
    for _ in range(2):
        merged = upkeep.price_history_upsert(spark, awkward_dir, tmp_path)
        assert_matches_sql(merged, awkward_dir, upkeep_sql.MERGED_PRICE_HISTORY)


def test_refresh_resumes_after_crash_and_late_rows_update_running_totals(
    spark, tmp_path
):
    ledger_rows = make_ledger_rows(
        {"date": "2023-11-05", "gross_profit_usd": 100},
        {"date": "2023-12-05", "gross_profit_usd": 10},
        {
            "date": "2023-11-05",
            "gross_profit_usd": 1,
            "received_at": "2024-01-01T00:00",
        },
        {
            "date": "2023-10-05",
            "gross_profit_usd": 5,
            "received_at": "2024-06-01T00:00",
        },
    )

    def refresh():
        totals = upkeep.monthly_totals_refresh(spark, data_dir, tmp_path)
        return collect_tuples(
            totals, "month", "days", "cumulative_profit", "last_batch"
        )

    data_dir = write_tables(tmp_path / "in", daily_ledger=ledger_rows[:3])
    with crashing("monthly_totals"):
        refresh()
    assert refresh() == refresh() == [(11, 1, 1, 2024), (12, 1, 11, 2023)]
    assert len(list_file_names(tmp_path / "monthly_totals")) == 2

    write_tables(data_dir, daily_ledger=ledger_rows[3:])
    assert refresh() == [(10, 1, 5, 2024), (11, 1, 6, 2024), (12, 1, 16, 2023)]


def test_refresh_does_not_revert_updates_after_compacted_commits_expire(
    spark, tmp_path
):
    ledger_rows = make_ledger_rows(
        {"date": "2023-11-05", "gross_profit_usd": 100},
        {
            "date": "2023-11-05",
            "gross_profit_usd": 1,
            "received_at": "2024-01-01T00:00",
        },
    )
    data_dir = write_tables(tmp_path / "in", daily_ledger=ledger_rows[:1])
    upkeep.monthly_totals_refresh(spark, data_dir, tmp_path)
    table = MonthlyTotalsTable(spark, str(tmp_path / "monthly_totals")).table
    table.replace(table.read(), "compacted")
    upkeep.monthly_totals_refresh(
        spark, write_tables(data_dir, daily_ledger=ledger_rows[1:]), tmp_path
    )

    next(tmp_path.glob("monthly_totals/*-2023-*/_SUCCESS")).unlink()
    totals = upkeep.monthly_totals_refresh(spark, data_dir, tmp_path)
    assert collect_tuples(totals, "gross_profit") == [(1,)]


def test_refresh_handles_min_and_max_dates(spark, tmp_path):
    ledger_rows = make_ledger_rows({"date": "0001-01-01"}, {"date": "9999-12-31"})
    data_dir = write_tables(tmp_path, daily_ledger=ledger_rows)
    totals = upkeep.monthly_totals_refresh(spark, data_dir)
    assert collect_tuples(totals, "year", "last_batch") == [(1, 1), (9999, 9999)]
