"""Pre-aggregated subtotals from which all summaries can be derived without rescanning the ledger.

A subtotal row reuses the ledger's column names but stores sums, each with a non-null count. The
summaries accept either ledger rows or subtotals. Subtotals by month and by price band are separate
tables, because one table grouped by both would have too many rows and columns to save any time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    shiftrightunsigned,
    struct,
    trunc,
    try_divide,
    try_multiply,
    when,
    xxhash64,
    zeroifnull,
)

from rigbooks.cluster.distribution import (
    SAMPLES_PER_RANGE,
    get_shuffle_partitions,
    range_sort_by_sample,
)
from rigbooks.functions.numeric import exact_sum
from rigbooks.terms import FLEET_KEY, HALVING_2024

BAND_WIDTH_USD = 5_000

_BAND_SUM_COLUMNS = (
    "gross_profit_usd",
    "profit_margin_pct",
    "breakeven_btc_price",
    "roi_annualized_pct",
)
_SUM_COLUMNS = (
    *_BAND_SUM_COLUMNS,
    "btc_price_usd",
    "network_hashrate_ths",
    "block_reward_btc",
    "btc_mined_daily",
    "daily_revenue_usd",
    "daily_power_kwh",
    "daily_elec_cost_usd",
    "pool_fee_usd",
    "opex_other_usd",
    "total_cost_usd",
    "revenue_per_kwh",
    "fleet_hashrate_ths",
)
_MIN_MAX_COLUMNS = ("gross_profit_usd", "btc_price_usd")
_FIRST_VALUE_COLUMNS = (
    "difficulty",
    "network_hashrate_ths",
    "daily_revenue_usd",
    "btc_price_usd",
)
_ROW_COUNT_COLUMN = "subtotal_rows"


def date_of_min(value: Column, date_col: Column | str = "date") -> Column:
    """Aggregate to the earliest date with the minimum ``value``, or null if all values are null."""
    return min_by(date_col, when(value.isNotNull(), struct(value, date_col)))


class ExtremeAggregates(NamedTuple):
    """Aggregate expressions for a maximum or minimum and the earliest date on which it occurs."""

    value: Column
    date: Column


class RowAggregates:
    """Builds the aggregate expressions that the summaries use over ledger rows."""

    def days(self) -> Column:
        """Return the number of ledger rows."""
        return F.count("*")

    def last_date(self) -> Column:
        """Return the latest date."""
        return F.max("date")

    def count(self, col_name: str) -> Column:
        """Return the number of non-null values."""
        return F.count(col_name)

    def mean(self, col_name: str) -> Column:
        """Return the exact sum divided by the non-null count, or null if there are no values."""
        return try_divide(exact_sum(col_name), self.count(col_name))

    def profitable_days(self) -> Column:
        """Return the sum of the non-null ``is_profitable`` flags."""
        return zeroifnull(F.sum("is_profitable"))

    def highest(self, col_name: str) -> ExtremeAggregates:
        """Return the maximum profit or price and its earliest date."""
        return ExtremeAggregates(F.max(col_name), date_of_min(-col(col_name)))

    def lowest(self, col_name: str) -> ExtremeAggregates:
        """Return the minimum profit or price and its earliest date."""
        return ExtremeAggregates(F.min(col_name), date_of_min(col(col_name)))

    def opening(self, row_id: Sequence[str]) -> Column:
        """Return the market data and revenue of the earliest row as a struct."""
        return F.min(struct("date", *row_id, *_FIRST_VALUE_COLUMNS))

    def price_band(self, width: int) -> Column:
        """Return the lower bound of a row's BTC price band, for use as a grouping key."""
        return try_multiply(floor(col("btc_price_usd") / width), lit(width))


class SubtotalAggregates(RowAggregates):
    """Builds the same aggregates over :func:`subtotal_by_month` or :func:`subtotal_by_price_band`."""

    def days(self) -> Column:
        return zeroifnull(F.sum(_ROW_COUNT_COLUMN))

    def last_date(self) -> Column:
        return F.max("last_date")

    def count(self, col_name: str) -> Column:
        return F.sum(f"{col_name}_count")

    def highest(self, col_name: str) -> ExtremeAggregates:
        high = col(f"{col_name}_high")
        return ExtremeAggregates(
            F.max(high), date_of_min(-high, f"{col_name}_high_date")
        )

    def lowest(self, col_name: str) -> ExtremeAggregates:
        low = col(f"{col_name}_low")
        return ExtremeAggregates(F.min(low), date_of_min(low, f"{col_name}_low_date"))

    def opening(self, row_id: Sequence[str]) -> Column:
        return F.min("opening")

    def price_band(self, width: int) -> Column:
        if width != BAND_WIDTH_USD:
            raise ValueError(
                f"Subtotals have price bands of {BAND_WIDTH_USD}, not {width}."
            )
        return col("price_band")


def get_aggregates(df: DataFrame) -> RowAggregates:
    """Return the aggregate builder for ``df``, which may hold ledger rows or subtotals."""
    return SubtotalAggregates() if _ROW_COUNT_COLUMN in df.columns else RowAggregates()


def _sum_aggregates(col_names: Sequence[str]) -> dict[str, Column]:
    aggs = RowAggregates()
    agg_exprs = {
        _ROW_COUNT_COLUMN: aggs.days(),
        "is_profitable": aggs.profitable_days(),
        "is_profitable_count": aggs.count("is_profitable"),
    }
    for name in col_names:
        agg_exprs |= {name: exact_sum(name), f"{name}_count": aggs.count(name)}
    return agg_exprs


def subtotal_by_month(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Sum ledger rows by key, month and pre/post 2024 halving. ``date`` is each group's earliest."""
    agg_exprs = _sum_aggregates(_SUM_COLUMNS) | {
        "date": F.min("date"),
        "last_date": F.max("date"),
        "btc_price_usd_high": F.max("btc_price_usd"),
        "btc_price_usd_low": F.min("btc_price_usd"),
    }
    grouped = ledger.groupBy(
        *keys, trunc("date", "month"), col("date") < lit(HALVING_2024)
    )
    subtotals_df = grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    return subtotals_df.select(*keys, *agg_exprs)


def range_sort_by_date(
    ledger: DataFrame,
    subtotals_df: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Sort ledger rows by key and date, deriving range boundaries from their monthly subtotals.

    Dates are sampled from each subtotal in proportion to its row count, so hot keys are split too.
    """
    sample_size = SAMPLES_PER_RANGE * get_shuffle_partitions(ledger.sparkSession)
    weight = try_divide(
        _ROW_COUNT_COLUMN, subtotals_df.agg(F.sum(_ROW_COUNT_COLUMN)).scalar()
    )
    jitter = shiftrightunsigned(xxhash64(*keys, "date"), 32) / (1 << 32)
    counts_df = subtotals_df.withColumn(
        "draws", floor(weight * sample_size + jitter)
    ).filter("draws > 0")
    exploded_df = counts_df.withColumn(
        "draw", explode(sequence(lit(0), col("draws") - 1))
    )
    day_offset = (datediff("last_date", "date") + 1) * col("draw") / col("draws")
    sample_df = exploded_df.select(
        *keys, date_add("date", day_offset.cast("int")).alias("date")
    )
    return range_sort_by_sample(ledger, sample_df, [*keys, "date", *row_id])


def subtotal_by_price_band(
    ledger: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
    row_id: Sequence[str] = ("entry_id",),
) -> DataFrame:
    """Sum ledger rows by key and BTC price band, keeping each group's first, min and max days.

    Finding those days forces a sort-based aggregation, so they belong in this table, which has
    fewer sums than the monthly one.
    """
    aggs = RowAggregates()
    agg_exprs = _sum_aggregates(_BAND_SUM_COLUMNS) | {"opening": aggs.opening(row_id)}
    for name in _MIN_MAX_COLUMNS:
        agg_exprs[f"{name}_high"], agg_exprs[f"{name}_high_date"] = aggs.highest(name)
        agg_exprs[f"{name}_low"], agg_exprs[f"{name}_low_date"] = aggs.lowest(name)
    grouped = ledger.groupBy(*keys, aggs.price_band(BAND_WIDTH_USD).alias("price_band"))
    return grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
