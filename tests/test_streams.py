"""Tests for streaming jobs across micro-batches, worst-case crashes and restarts with new files."""

import pyarrow.parquet as pq
import pytest

from rigbooks.sources.tables import read_table
from rigbooks.streaming import ledger, prices, responses, results_sql
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    crashing,
    parse_date,
    make_ledger_rows,
    epoch_ms,
    split_into_chunks,
    run_sql,
    settings,
    sorted_rows,
    collect_tuples,
    write_tables,
)

# (streaming job, source table, expected result SQL, table whose commit triggers the injected crash)
STREAM_CASES = [
    (prices.stream_daily_prices, "price_ticks", results_sql.SOURCE_DAYS, "seen_ticks"),
    (
        prices.stream_fleet_profit,
        "price_ticks",
        results_sql.LIVE_FLEET_PROFIT,
        "latest_prices",
    ),
    (
        responses.stream_candle_days,
        "feed_responses",
        results_sql.CANDLE_DAYS,
        "candle_days",
    ),
    (ledger.stream_fleet_kpis, "daily_ledger", results_sql.FLEET_KPIS, "fleet_months"),
    (
        ledger.stream_moving_averages,
        "daily_ledger",
        results_sql.OPERATOR_AVERAGES,
        "operator_days",
    ),
    (
        responses.stream_network_alignment,
        "feed_responses",
        results_sql.NETWORK_PAIRS,
        "network_responses",
    ),
]
ALERTS_CASE = (
    ledger.stream_profitability_alerts,
    "daily_ledger",
    results_sql.PROFITABILITY_ALERTS,
)


def name_of_job(parameter):
    return getattr(parameter, "__name__", "")


def read_stored_alerts(spark, out_dir):
    """Read the final alerts from all batches and the provisional alerts from the latest batch."""
    folders = [*out_dir.glob("alerts/*"), max(out_dir.glob("provisional_alerts/*"))]
    return spark.read.parquet(*map(str, folders))


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize("job, source, expected, table", STREAM_CASES, ids=name_of_job)
def test_result_is_unaffected_by_out_of_order_batches_and_crash(
    spark, tmp_path, job, source, expected, table
):
    tables = generate_edge_case_tables()
    first, second, third = split_into_chunks(tables.pop(source), 3)
    data_dir = write_tables(tmp_path / "in", **tables, **{source: first})
    write_tables(data_dir, **{source: second})
    with crashing(table, commit=2):
        job(spark, data_dir, tmp_path, files_per_batch=1)
    write_tables(data_dir, **{source: third})
    assert_matches_sql(
        job(spark, data_dir, tmp_path, files_per_batch=1), data_dir, expected
    )


@pytest.mark.parametrize(
    "job, source, expected",
    [case[:3] for case in [*STREAM_CASES, ALERTS_CASE]],
    ids=name_of_job,
)
def test_stream_reads_source_partitions_added_between_runs(
    spark, tmp_path, job, source, expected
):
    tables = generate_edge_case_tables()
    unpartitioned_dir = write_tables(tmp_path / "flat", **tables)
    source_rows = sorted(tables.pop(source), key=lambda row: row["received_at"])
    data_dir = write_tables(tmp_path / "in", **tables)
    for i, chunk in enumerate(split_into_chunks(source_rows, 2)):
        partition_dir = tmp_path / "in" / f"{source}.parquet" / f"year={i}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            make_arrow_table(source, chunk), partition_dir / "part-0.parquet"
        )
        result = job(spark, data_dir, tmp_path)
    assert_matches_sql(result, unpartitioned_dir, expected)


def test_source_can_be_partitioned_by_schema_column(spark, awkward_dir, tmp_path):
    responses_df = read_table(spark, awkward_dir, "feed_responses")
    responses_df.write.parquet(
        str(tmp_path / "feed_responses.parquet"), partitionBy="feed"
    )
    daily_candles_df = responses.stream_candle_days(spark, str(tmp_path))
    assert_matches_sql(daily_candles_df, awkward_dir, results_sql.CANDLE_DAYS)


def test_very_late_ticks_are_deduplicated_without_state_store(spark, tmp_path):
    month_by_tick_id = {1: "2028-01", 2: "2028-01", 3: "2028-09"}
    for batch in ([1], [3], [1, 2, 2]):
        ticks = [
            {
                "tick_id": tick_id,
                "source_id": 1,
                "timestamp_ms": epoch_ms(f"{month_by_tick_id[tick_id]}-06"),
            }
            for tick_id in batch
        ]
        data_dir = write_tables(tmp_path / "in", price_ticks=ticks)
    result = prices.stream_daily_prices(spark, data_dir, tmp_path, files_per_batch=1)
    assert collect_tuples(result, "date", "ticks") == [
        (parse_date("2028-01-06"), 2),
        (parse_date("2028-09-06"), 1),
    ]
    assert not list(tmp_path.glob("checkpoints/*/state"))


def test_unmatched_network_points_persist_across_restarts(spark, tmp_path):
    for chunk in split_into_chunks(generate_edge_case_tables()["feed_responses"], 3):
        data_dir = write_tables(tmp_path / "in", feed_responses=chunk)
        readings = responses.stream_network_alignment(spark, data_dir, tmp_path)
        assert_matches_sql(readings, data_dir, results_sql.NETWORK_PAIRS)


def test_bad_candle_page_is_quarantined_once(spark, tmp_path):
    page = {"request_id": 1, "feed": "candles", "page": 0, "status": 429}
    for _ in range(2):
        data_dir = write_tables(tmp_path / "in", feed_responses=[page])
    assert responses.stream_candle_days(
        spark, data_dir, tmp_path, files_per_batch=1
    ).isEmpty()
    quarantine = spark.read.parquet(str(tmp_path / "quarantined_pages"))
    assert collect_tuples(quarantine, "request_id", "reason") == [(1, "http_429")]


def test_restated_day_replaces_old_value_in_kpi_extremes(spark, tmp_path):
    ledger_rows = make_ledger_rows(
        {"date": "2024-01-01", "gross_profit_usd": 99},
        {"date": "2024-02-01", "gross_profit_usd": 5},
        {
            "date": "2024-01-01",
            "gross_profit_usd": 1,
            "received_at": "2025-01-01T00:00",
        },
    )
    for chunk in (ledger_rows[:2], ledger_rows[2:]):
        data_dir = write_tables(tmp_path / "in", daily_ledger=chunk)
    kpis = ledger.stream_fleet_kpis(spark, data_dir, tmp_path, files_per_batch=1)
    assert collect_tuples(kpis, "total_days", "gross_profit", "best_day") == [
        (2, 6, parse_date("2024-02-01"))
    ]


@pytest.mark.parametrize("table", ["alerts", "watched_days"])
def test_alerts_are_written_exactly_once_across_batches_and_crash(
    spark, tmp_path, table
):
    ledger_rows = sorted(
        generate_edge_case_tables()["daily_ledger"], key=lambda row: row["received_at"]
    )
    for chunk in split_into_chunks(ledger_rows, 5):
        data_dir = write_tables(tmp_path / "in", daily_ledger=chunk)
    with crashing(table, commit=2):
        ledger.stream_profitability_alerts(spark, data_dir, tmp_path, files_per_batch=1)
    alerts = ledger.stream_profitability_alerts(
        spark, data_dir, tmp_path, files_per_batch=1
    )
    assert_matches_sql(alerts, data_dir, results_sql.PROFITABILITY_ALERTS)

    assert (
        collect_tuples(read_stored_alerts(spark, tmp_path), *alerts.columns)
        == collect_tuples(alerts)
        != []
    )
    expected_late_rows = run_sql(
        data_dir, "SELECT entry_id FROM daily_ledger WHERE received_at::DATE > date + 3"
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "late_rows")), "entry_id"
    ) == sorted_rows(expected_late_rows)


def test_provisional_alert_is_updated_when_previous_day_arrives(spark, tmp_path):
    ledger_rows = make_ledger_rows(
        {"date": "2024-01-01", "gross_profit_usd": 5},
        {"date": "2024-01-10", "gross_profit_usd": -1},
        {
            "date": "2024-01-09",
            "gross_profit_usd": 0,
            "received_at": "2024-01-12T23:59",
        },
    )
    for chunk, first_loss_date in (
        (ledger_rows[:2], "2024-01-10"),
        (ledger_rows[2:], "2024-01-09"),
    ):
        data_dir = write_tables(tmp_path / "in", daily_ledger=chunk)
        alerts = ledger.stream_profitability_alerts(spark, data_dir, tmp_path)
        assert collect_tuples(alerts, "date", "alert") == [
            (parse_date(first_loss_date), "loss")
        ]
        stored_alerts = collect_tuples(
            read_stored_alerts(spark, tmp_path), "date", "is_provisional"
        )
        assert stored_alerts == [(parse_date(first_loss_date), True)]


def test_out_of_order_file_is_quarantined_and_does_not_affect_alerts(spark, tmp_path):
    profits = {"2024-01-01": 5, "2024-02-01": 5, "2024-03-01": 5, "2024-01-15": -1}
    ledger_rows = make_ledger_rows(
        *(
            {"date": date, "gross_profit_usd": profit}
            for date, profit in profits.items()
        )
    )
    for chunk in (ledger_rows[:3], ledger_rows[3:]):
        data_dir = write_tables(tmp_path / "in", daily_ledger=chunk)
    alerts = ledger.stream_profitability_alerts(
        spark, data_dir, tmp_path, files_per_batch=1
    )
    assert alerts.isEmpty()
    out_of_order_df = spark.read.parquet(str(tmp_path / "out_of_order_rows" / "*"))
    assert collect_tuples(out_of_order_df, "entry_id") == [(4,)]


def test_stream_leaves_session_config_unchanged(spark, empty_dir):
    original_conf = spark.conf.getAll
    prices.stream_daily_prices(spark, empty_dir)
    assert spark.conf.getAll == original_conf
