"""Streaming jobs over live price ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigbooks.cluster.folders import staged
from rigbooks.functions.periods import epoch_month
from rigbooks.operators import inventory, market, ticks, valuation
from rigbooks.sources.files import Outputs
from rigbooks.sources.keyed_table import KeyedTable
from rigbooks.sources.tables import read_table, stream_table
from rigbooks.streaming.runner import (
    run_available_now,
    build_batch_writer,
    build_upsert_writer,
)
from rigbooks.terms import FLEET_DAY_KEY

_FLEET_PROFIT = """
    fleet_id bigint, date date, btc_price_usd double, difficulty double,
    revenue double, cost double, profit double, is_profitable int
"""


def stream_daily_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each source's daily open, high, low and close prices.

    Late ticks are never dropped. Ticks are deduplicated against a persisted table rather than
    streaming state, and each batch checks only the month partitions that its own ticks fall in.
    """
    out = Outputs(spark, out_dir)
    raw_ticks = stream_table(spark, data_dir, "price_ticks", files_per_batch)
    quotes = ticks.with_quote_date(raw_ticks).drop("received_at")
    month = epoch_month()
    day_key = ticks.SOURCE_DAY
    seen_ticks = KeyedTable(
        spark, out.path("seen_ticks"), quotes.schema, ["tick_id"], partition=month
    )
    schema = ticks.to_partial_source_days(quotes).schema
    daily_table = KeyedTable(
        spark, out.path("source_days"), schema, day_key, partition=month
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        seen_ticks.insert(batch_df, label)
        new_df = ticks.to_partial_source_days(seen_ticks.changes(label))
        affected_keys = new_df.select(*day_key).distinct()
        existing_df = daily_table.read(daily_table.partitions_of(new_df)).join(
            affected_keys, list(day_key), "left_semi"
        )
        daily_table.upsert(
            ticks.merge_source_days(new_df.unionByName(existing_df)), label
        )

    run_available_now(out, source_days=build_batch_writer(quotes, process_batch))
    return daily_table.read().drop("opened", "closed")


def stream_fleet_profit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Recompute the daily profit of every owned fleet for each date that receives a new price."""
    out = Outputs(spark, out_dir)
    raw_ticks = stream_table(
        spark, data_dir, "price_ticks", files_per_batch, ["btc_price_usd"]
    )
    prices = ticks.latest_prices(raw_ticks)
    difficulties = market.daily_difficulty(
        read_table(spark, data_dir, "network_history")
    )
    price_table = KeyedTable(spark, out.path("latest_prices"), prices.schema, ["date"])
    profit_path = out.path("fleet_profit")
    profit_table = KeyedTable(
        spark, profit_path, _FLEET_PROFIT, FLEET_DAY_KEY, partition=epoch_month()
    )
    with staged(
        inventory.fleet_totals(read_table(spark, data_dir, "miners"))
    ) as fleets:

        def update_profit(changed_df: DataFrame, label: str) -> None:
            market_df = market.join_difficulty_asof(changed_df, difficulties)
            profit_table.upsert(
                valuation.compute_daily_fleet_profit(fleets, market_df), label
            )

        run_available_now(
            out,
            fleet_profit=build_upsert_writer(prices, price_table, then=update_profit),
        )
    return profit_table.read()
