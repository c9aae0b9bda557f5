"""Maintenance jobs: ingest, validate and upsert data from operators and feeds.

When rerun with the same ``out_dir``, a merge job resumes from the table stored there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, timestamp_millis

from rigbooks.cluster import folders
from rigbooks.cluster.concurrency import run_concurrently
from rigbooks.functions.periods import epoch_month
from rigbooks.operators import ledger, ticks
from rigbooks.operators.restatements import AMOUNT_COLUMNS, DAY_COLUMNS, FLEET_MONTH
from rigbooks.plans.monthly_books import (
    MonthlyTotalsTable,
    affected_partition_aggregates,
)
from rigbooks.sources import uploads
from rigbooks.sources.files import Outputs
from rigbooks.sources.keyed_table import KeyedTable
from rigbooks.sources.tables import read_ledger, read_table, resolve_table_path
from rigbooks.terms import FLEET_DAY_KEY


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and longest date gap of each fleet's ledger."""
    return ledger.ledger_profile(read_ledger(spark, data_dir))


def ledger_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival delay statistics for each operator."""
    return ledger.arrival_delays(read_ledger(spark, data_dir))


def latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest ledger rows for each fleet."""
    return ledger.latest_days(read_ledger(spark, data_dir))


def ledger_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate ledger rows against the daily model's rules and write one row per violation."""
    findings = ledger.ledger_audit(read_ledger(spark, data_dir))
    return Outputs(spark, out_dir).parquet("ledger_findings", findings)


def _load_uploads(out: Outputs, data_dir: str) -> DataFrame:
    uploads_df = read_table(out.spark, data_dir, "ledger_uploads")
    with folders.staged(uploads.validate_uploads(uploads_df)) as validated_df:
        accepted_df, _ = run_concurrently(
            out.spark,
            lambda: out.parquet(
                "accepted_lines", uploads.get_accepted_lines(validated_df)
            ),
            lambda: out.parquet(
                "quarantined_lines", uploads.get_rejected_lines(validated_df)
            ),
        )
    return accepted_df


def load_master_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the valid lines of uploaded master files as typed rows, and quarantine the rest."""
    return _load_uploads(Outputs(spark, out_dir), data_dir).drop("received_at")


def upload_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging the uploads would change each fleet's monthly profit."""
    validated_df = uploads.validate_uploads(
        read_table(spark, data_dir, "ledger_uploads")
    )
    accepted_df = uploads.get_accepted_lines(folders.checkpoint(validated_df))
    return ledger.upload_restatements(read_ledger(spark, data_dir), accepted_df)


def ledger_price_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the ledger with missing prices backfilled from the price history."""
    prices_df = read_table(spark, data_dir, "price_history", positive=["btc_price_usd"])
    backfilled_df = ledger.backfill_prices(read_ledger(spark, data_dir), prices_df)
    output_df = Outputs(spark, out_dir).parquet("repaired_ledger", backfilled_df)
    return output_df.select(
        "entry_id", *FLEET_DAY_KEY, "status", *ledger.PRICE_DEPENDENT_COLUMNS
    )


def _merge_ledger_files(target: KeyedTable, data_dir: str) -> None:
    """Upsert new ledger files incrementally, or all files if a previously merged one has changed.

    The batch label stores the files' fingerprint, which the next run uses to detect such changes.
    """
    spark = target.spark
    path = resolve_table_path(spark, data_dir, "daily_ledger")
    label = "ledger-{}-{}".format(*folders.fingerprint_path(spark, path))
    ledger_df = read_ledger(spark, data_dir)
    for last_label in [name for name in target.labels() if name.startswith("ledger-")][
        -1:
    ]:
        _, watermark_ms, digest = last_label.split("-")
        if folders.fingerprint_path(spark, path, int(watermark_ms))[1] == digest:
            modified_at = ledger_df.metadataColumn("_metadata")[
                "file_modification_time"
            ]
            ledger_df = ledger_df.filter(
                modified_at > timestamp_millis(lit(int(watermark_ms)))
            )
    target.upsert(ledger.ledger_to_versions(ledger_df), label)


def ledger_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert uploads into a stored copy of the ledger, keeping the latest row per fleet and day.

    The table is partitioned by quarter, and an upsert reads only the affected partitions.
    """
    out = Outputs(spark, out_dir)
    schema = ledger.ledger_to_versions(read_ledger(spark, data_dir)).schema
    path = out.path("merged_ledger")
    quarter = floor(epoch_month() / 3)
    target = KeyedTable(
        spark, path, schema, FLEET_DAY_KEY, ledger.VERSION_ORDER, quarter
    )
    accepted_df, _ = run_concurrently(
        spark,
        lambda: _load_uploads(out, data_dir),
        lambda: _merge_ledger_files(target, data_dir),
    )
    target.upsert(ledger.uploads_to_versions(accepted_df))
    return target.read().drop("received_at", "line_no")


def price_history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the live feed's opening prices into a stored copy of the price history.

    ``origin`` is computed against the input history, so it stays the same across reruns.
    """
    history_df = read_table(spark, data_dir, "price_history").withColumn(
        "origin", lit("kept")
    )
    path = Outputs(spark, out_dir).path("merged_prices")
    target = KeyedTable(spark, path, history_df.schema, ["date"])
    if target.is_new():
        target.replace(history_df, "history")
    opening_df = ticks.opening_prices(
        read_table(spark, data_dir, "price_ticks", ["btc_price_usd"])
    )
    existing_df = history_df.select("date", lit("updated").alias("origin"))
    target.upsert(
        opening_df.join(existing_df, "date", "left").fillna({"origin": "inserted"})
    )
    return target.read()


def monthly_totals_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh monthly totals and cumulative profit, one batch per arrival year.

    Each batch label includes the cumulative row count, so a committed label also covers all earlier
    batches. If a year has gained rows since its commit, it and all later years are reprocessed.
    """
    ledger_df = read_ledger(spark, data_dir).withColumn("batch", F.year("received_at"))
    totals = MonthlyTotalsTable(spark, Outputs(spark, out_dir).path("monthly_totals"))
    batches_df = ledger_df.groupBy("batch").agg(
        count("*"), *affected_partition_aggregates()
    )
    pending_batches, cumulative_count = [], 0
    for year, row_count, months, buckets in sorted(batches_df.collect()):
        cumulative_count += row_count
        label = f"{year}-{cumulative_count}-rows"
        is_committed = totals.table.has(label)
        pending_batches = (
            [] if is_committed else [*pending_batches, (label, year, months, buckets)]
        )
    affected_months = sorted(
        {month for _, _, months, _ in pending_batches for month in months}
    )
    daily_df = ledger_df.select(*DAY_COLUMNS, "batch", epoch_month().alias("booked_in"))
    with folders.staging(spark) as stage:
        # Partition the staged rows by month once, so each batch reads only its affected months.
        daily_df = stage(
            daily_df.filter(col("booked_in").isin(affected_months)), "booked_in"
        )
        for label, year, months, buckets in pending_batches:
            as_of_df = daily_df.filter(
                col("booked_in").isin(months) & (col("batch") <= year)
            )
            totals.merge(label, as_of_df, buckets)
    last_batch = F.year("last_received_at").alias("last_batch")
    return totals.table.read().select(
        *FLEET_MONTH, "days", *AMOUNT_COLUMNS, "cumulative_profit", last_batch
    )
