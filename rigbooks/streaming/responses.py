"""Streaming jobs over feed responses, which may arrive out of order or more than once.

Neither job uses streaming state. Each response is parsed once and persisted to a table, from which
each batch reads only the partitions containing its collection runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, lit, pmod

from rigbooks.cluster.concurrency import run_concurrently
from rigbooks.cluster.distribution import broadcast_or_salted_join
from rigbooks.operators import feeds
from rigbooks.sources import responses
from rigbooks.sources.files import Outputs
from rigbooks.sources.keyed_table import KeyedTable
from rigbooks.sources.tables import stream_table
from rigbooks.streaming.runner import run_available_now, build_batch_writer

# Request IDs are assigned in start order, so a batch's runs usually fall in a few ID ranges.
_RUNS_PER_BLOCK = 1024
_PARTITIONS = 256

_NETWORK_READINGS = (
    "request_id bigint, date date, network_hashrate_ths double, difficulty double"
)


def _request_partition() -> Column:
    return pmod(expr(f"request_id div {_RUNS_PER_BLOCK}"), _PARTITIONS)


class _ResponseStore:
    """Stores deduplicated responses for the given feeds, each tagged with its ``batch`` label."""

    def __init__(
        self, out: Outputs, table_name: str, raw_responses: DataFrame, *feed_names: str
    ) -> None:
        self.stream = responses.filter_by_feeds(raw_responses, *feed_names)
        schema = (
            responses.parse_responses(raw_responses).withColumn("batch", lit("")).schema
        )
        key = responses.RESPONSE_KEY
        self.table = KeyedTable(
            out.spark, out.path(table_name), schema, key, partition=_request_partition()
        )

    def receive(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Insert a batch's new responses and return all stored responses for the affected runs."""
        self.table.insert(
            responses.parse_responses(batch_df).withColumn("batch", lit(label)), label
        )
        affected_runs = self.table.changes(label).select("request_id").distinct()
        stored_df = self.table.read(self.table.partitions_of(affected_runs))
        return broadcast_or_salted_join(
            stored_df, affected_runs, ["request_id"], ["feed", "page"], "left_semi"
        )


def stream_candle_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each run's daily close and volume, and quarantine invalid candle pages."""
    out = Outputs(spark, out_dir)
    raw_responses = stream_table(spark, data_dir, "feed_responses", files_per_batch)
    store = _ResponseStore(out, "candle_pages", raw_responses, responses.CANDLES)
    schema = feeds.candle_days(
        responses.explode_feed_points(store.table.read([]))
    ).schema
    daily_table = KeyedTable(
        spark,
        out.path("candle_days"),
        schema,
        feeds.RUN_DAY_KEY,
        partition=_request_partition(),
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        candles = responses.explode_feed_points(store.receive(batch_df, label))
        is_affected = bool_or(col("batch") == label).alias("is_touched")
        invalid_pages = responses.get_invalid_responses(
            store.table.changes(label)
        ).drop("batch")
        run_concurrently(
            spark,
            lambda: daily_table.upsert(
                feeds.candle_days(candles, is_affected).filter("is_touched"), label
            ),
            lambda: out.parquet(f"quarantined_pages/batch={label}", invalid_pages),
        )

    run_available_now(out, candle_days=build_batch_writer(store.stream, process_batch))
    return daily_table.read()


def stream_network_alignment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join each run's hashrate and difficulty by date, regardless of response arrival order."""
    out = Outputs(spark, out_dir)
    raw_responses = stream_table(spark, data_dir, "feed_responses", files_per_batch)
    store = _ResponseStore(
        out, "network_responses", raw_responses, *responses.NETWORK_FEEDS
    )
    readings_path = out.path("network_readings")
    readings_table = KeyedTable(
        spark, readings_path, _NETWORK_READINGS, key=(), partition=_request_partition()
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        stored_df = store.receive(batch_df, label)
        is_new = col("batch") == label
        hashrate, difficulty = (
            responses.explode_feed_points(responses.filter_by_feeds(stored_df, feed))
            for feed in responses.NETWORK_FEEDS
        )
        new_hashrate_matches = feeds.join_network_metrics(
            hashrate.filter(is_new), difficulty
        )
        new_difficulty_matches = feeds.join_network_metrics(
            hashrate.filter(~is_new), difficulty.filter(is_new)
        )
        readings_table.append(new_hashrate_matches.union(new_difficulty_matches), label)

    run_available_now(
        out, network_readings=build_batch_writer(store.stream, process_batch)
    )
    return readings_table.read()
