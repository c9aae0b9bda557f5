"""Streaming jobs over the daily ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, lit

from rigbooks.cluster.concurrency import run_concurrently
from rigbooks.cluster.distribution import with_join_hint
from rigbooks.cluster.folders import staged
from rigbooks.functions.periods import epoch_month
from rigbooks.operators import alerts, trends
from rigbooks.operators.restatements import ARRIVAL_ORDER, DAY_COLUMNS, lifetime_kpis
from rigbooks.plans.monthly_books import (
    MonthlyTotalsTable,
    fleet_bucket,
    affected_partition_aggregates,
)
from rigbooks.sources.files import Outputs
from rigbooks.sources.keyed_table import KeyedTable
from rigbooks.sources.tables import stream_table
from rigbooks.streaming.runner import (
    build_append_writer,
    run_available_now,
    build_batch_writer,
    build_upsert_writer,
)
from rigbooks.terms import FLEET_KEY, FLEET_DAY_KEY

_OPERATOR = ("operator_id",)
_OPERATOR_DAY = ("operator_id", "date")

_AVERAGES = """
    operator_id bigint, date date, window_days bigint, revenue_30d_ma double, profit_30d_ma double
"""
_ALERTS = """
    fleet_id bigint, date date, entry_id bigint, alert string, previous_date date,
    gross_profit_usd double, is_provisional boolean
"""


def stream_fleet_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each fleet's KPIs, with restated daily records replacing earlier versions."""
    out = Outputs(spark, out_dir)
    entries = stream_table(spark, data_dir, "daily_ledger", files_per_batch).select(
        *DAY_COLUMNS
    )
    daily_path = out.path("fleet_days")
    daily_table = KeyedTable(
        spark, daily_path, entries.schema, FLEET_DAY_KEY, ARRIVAL_ORDER, epoch_month()
    )
    monthly_totals = MonthlyTotalsTable(spark, out.path("fleet_months"))
    schema = lifetime_kpis(monthly_totals.table.read([])).schema
    kpi_table = KeyedTable(
        spark, out.path("fleet_kpis"), schema, FLEET_KEY, partition=fleet_bucket()
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        daily_table.upsert(batch_df, label)
        changed_df = daily_table.changes(label)
        months, buckets = changed_df.agg(*affected_partition_aggregates()).first()
        affected_fleets = with_join_hint(changed_df.select("fleet_id").distinct())
        monthly_totals.merge(
            label, daily_table.versions(months), buckets, affected_fleets
        )
        totals_df = monthly_totals.table.read(buckets).join(
            affected_fleets, "fleet_id", "left_semi"
        )
        kpi_table.upsert(lifetime_kpis(totals_df), label)

    run_available_now(out, fleet_kpis=build_batch_writer(entries, process_batch))
    return kpi_table.read()


def _recompute_affected_averages(
    changed_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    """Recompute each operator's moving averages from its first changed date to one window past its last."""
    lookback_days = trends.MOVING_AVERAGE_DAYS - 1
    date_ranges = changed_df.groupBy(*_OPERATOR).agg(
        F.min("date").alias("first_affected"),
        date_add(F.max("date"), lookback_days).alias("last_affected"),
    )
    in_range = col("date").between(
        date_sub("first_affected", lookback_days), col("last_affected")
    )
    min_date = changed_df.agg(date_sub(F.min("date"), lookback_days)).scalar()
    recent_totals = totals_df.filter(col("date") >= min_date)
    averages = trends.with_moving_averages(
        recent_totals.join(date_ranges, *_OPERATOR).filter(in_range), _OPERATOR
    )
    return averages.filter(col("date") >= col("first_affected"))


def stream_moving_averages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each operator's 30-day moving averages. A late row updates every window containing it."""
    out = Outputs(spark, out_dir)
    entries = stream_table(spark, data_dir, "daily_ledger", files_per_batch)
    daily_totals = trends.daily_totals(entries, _OPERATOR)
    totals_table = KeyedTable(
        spark, out.path("operator_days"), daily_totals.schema, _OPERATOR_DAY
    )
    averages_table = KeyedTable(
        spark, out.path("operator_averages"), _AVERAGES, _OPERATOR_DAY
    )

    def update_averages(changed_df: DataFrame, label: str) -> None:
        averages_table.upsert(
            _recompute_affected_averages(changed_df, totals_table.read()), label
        )

    run_available_now(
        out,
        operator_averages=build_upsert_writer(
            daily_totals, totals_table, then=update_averages
        ),
    )
    return averages_table.read()


def stream_profitability_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert whenever a fleet falls below break-even or recovers.

    An alert is appended to ``alerts`` once, when no on-time row can change it anymore. Until then
    it is stored in ``provisional_alerts``, which every batch overwrites. Returns the union of both
    tables. Rows that arrive after the grace period are written to ``late_rows``, and rows from
    out-of-order files to ``out_of_order_rows``.
    """
    out = Outputs(spark, out_dir)
    entries = stream_table(spark, data_dir, "daily_ledger", files_per_batch)
    input_df = entries.select(*alerts.STATE_COLUMNS)
    state_schema = input_df.withColumn("is_settled", lit(False)).schema
    state_table = KeyedTable(
        spark, out.path("watched_days"), state_schema, FLEET_DAY_KEY
    )
    final_table = KeyedTable(spark, out.path("alerts"), _ALERTS, FLEET_DAY_KEY)
    provisional_table = KeyedTable(
        spark, out.path("provisional_alerts"), _ALERTS, FLEET_DAY_KEY
    )
    out_of_order_table = KeyedTable(
        spark, out.path("out_of_order_rows"), input_df.schema, ["entry_id"]
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if state_table.has(label):
            return
        with staged(
            alerts.merge_batch_into_state(state_table.read(), batch_df)
        ) as merged_df:
            alerts_df = alerts.detect_breakeven_alerts(merged_df)
            run_concurrently(
                spark,
                lambda: final_table.append(
                    alerts_df.filter("NOT is_provisional"), label
                ),
                lambda: provisional_table.replace(
                    alerts_df.filter("is_provisional"), label
                ),
                lambda: out_of_order_table.upsert(
                    merged_df.filter(col("stage") == "out_of_order"), label
                ),
            )
            state_table.replace(alerts.get_next_state(merged_df), label)

    run_available_now(
        out,
        alerts=build_batch_writer(input_df, process_batch),
        late_rows=build_append_writer(
            entries.filter(alerts.is_past_grace_period()), out.path("late_rows")
        ),
    )
    return (
        final_table.read().unionByName(provisional_table.read()).drop("is_provisional")
    )
