"""Jobs that benchmark fleets and compare live prices across sources and against the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigbooks.operators import benchmarks, ticks
from rigbooks.sources.files import Outputs
from rigbooks.sources.tables import read_ledger, read_table


def fleet_cost_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all fleets by cost per BTC within each month."""
    return benchmarks.rank_fleets_by_cost(read_ledger(spark, data_dir))


def breakeven_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate break-even price quantiles across fleets, by month and overall."""
    return benchmarks.compute_breakeven_quantiles(read_ledger(spark, data_dir))


def active_fleet_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate active and unprofitable fleets per period."""
    sketches = benchmarks.build_monthly_fleet_sketches(read_ledger(spark, data_dir))
    stored_sketches = Outputs(spark, out_dir).parquet(
        "monthly_fleet_sketches", sketches
    )
    return benchmarks.estimate_active_fleets(stored_sketches)


def price_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's daily price with the other sources and the price history."""
    price_ticks = read_table(spark, data_dir, "price_ticks", positive=["btc_price_usd"])
    return ticks.price_feed_reconciliation(
        price_ticks, read_table(spark, data_dir, "price_history")
    )


def intraday_breakeven_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks below each ledger entry's break-even price and find the earliest one."""
    price_ticks = read_table(spark, data_dir, "price_ticks", positive=["btc_price_usd"])
    return ticks.intraday_breakeven_exposure(read_ledger(spark, data_dir), price_ticks)
