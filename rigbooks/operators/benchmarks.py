"""Cross-fleet benchmarks: cost rankings, break-even quantiles and active fleet counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    when,
    zeroifnull,
)

from rigbooks.cluster.running import with_running_totals
from rigbooks.functions import measures
from rigbooks.functions.numeric import all_positive, rounded
from rigbooks.functions.periods import month_index, quarter_label, year_and_month
from rigbooks.terms import FLEET_KEY

ALL_TIME = "All"

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000

# HyperLogLog sketches with 2^14 buckets use up to 16 kB and have a standard error of 0.8%.
_SKETCH_BITS = 14


def rank_fleets_by_cost(ledger: DataFrame) -> DataFrame:
    """Rank fleets within each month by cost per BTC, cheapest first. Ties share a rank."""
    monthly_costs = (
        ledger.filter(all_positive("total_cost_usd", "btc_mined_daily"))
        .groupBy(*year_and_month(), *FLEET_KEY)
        .agg(rounded(measures.cost_per_btc_mined()).alias("cost_per_btc"))
    )
    costs_with_count = monthly_costs.withColumn("fleets", lit(1))
    prior_month_window = (
        Window.partitionBy(*FLEET_KEY).orderBy(month_index()).rangeBetween(-1, -1)
    )
    return (
        with_running_totals(
            costs_with_count, "cost_per_btc", ["year", "month"], sums=["fleets"]
        )
        .withColumn("cost_rank", zeroifnull("fleets_below") + 1)
        .select(
            *monthly_costs.columns,
            "cost_rank",
            col("fleets_overall").alias("fleets"),
            F.max("cost_rank").over(prior_month_window).alias("prior_rank"),
        )
    )


def _truncate_to_month() -> Column:
    return trunc("date", "month").alias("month_start")


def _format_month_period() -> Column:
    return date_format("month_start", "yyyy-MM")


def compute_breakeven_quantiles(ledger: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the break-even price per month and for all time."""
    prices = ledger.select(
        _truncate_to_month(), col("breakeven_btc_price").alias("price")
    ).dropna()
    approx_quantiles = percentile_approx(
        "price", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    period_stats = prices.rollup("month_start").agg(
        count("*").alias("n"), approx_quantiles.alias("values")
    )
    return period_stats.select(
        coalesce(_format_month_period(), lit(ALL_TIME)).alias("period"),
        "n",
        *(get("values", index).alias(name) for index, name in enumerate(QUANTILES)),
    )


def build_monthly_fleet_sketches(ledger: DataFrame) -> DataFrame:
    """Return each month's row count and HyperLogLog sketches of active and unprofitable fleets."""
    unprofitable_fleet_id = when(col("gross_profit_usd") <= 0, col("fleet_id"))
    return ledger.groupBy(_truncate_to_month()).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("fleet_id", _SKETCH_BITS).alias("active_fleets"),
        hll_sketch_agg(unprofitable_fleet_id, _SKETCH_BITS).alias("losing_fleets"),
    )


def estimate_fleet_counts(sketches: DataFrame, period: Column) -> DataFrame:
    """Estimate distinct fleet counts per ``period``, any expression derived from ``month_start``.

    Merges the sketches produced by :func:`build_monthly_fleet_sketches`.
    """
    return (
        sketches.withColumn("period", period)
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("active_fleets", "losing_fleets")
            ),
        )
    )


def estimate_active_fleets(sketches: DataFrame) -> DataFrame:
    """Estimate distinct fleet counts per month, quarter and year, and for all time."""
    year = F.year("month_start").cast("string")
    periods = array(
        _format_month_period(), quarter_label("month_start"), year, lit(ALL_TIME)
    )
    return estimate_fleet_counts(sketches, explode(periods))
