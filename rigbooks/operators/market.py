"""Market data shared by all fleets: daily earnings per TH/s.

Every table here has at most one row per day. Its size is bounded by the calendar rather than by
data volume, so it is safe to collect into an array that any task can search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from rigbooks.functions.arrays import count_leading
from rigbooks.functions.mining import block_reward, expected_blocks
from rigbooks.terms import STANDARD_TERMS, MiningTerms


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Return the dates with a positive price. ``prices`` must have one row per date."""
    return prices.filter(col("btc_price_usd") > 0).select("date", "btc_price_usd")


def daily_difficulty(network: DataFrame) -> DataFrame:
    """Return the positive difficulty per sampled date, taking the maximum of multiple readings."""
    valid_readings = network.filter(col("difficulty") > 0)
    return valid_readings.groupBy("date").agg(F.max("difficulty").alias("difficulty"))


def to_sorted_array_literal(days: DataFrame, element: Column | str) -> Column:
    """Collect one element per day into an ascending array, as a scalar subquery for any DataFrame."""
    return days.agg(sort_array(collect_list(element))).scalar()


def collect_days_to_array(days: DataFrame, sort_key: Column) -> DataFrame:
    """Collect all rows into a single-row array column ``days``, ascending by ``sort_key``."""
    sorted_days = sort_array(
        collect_list(struct(sort_key, struct(*days.columns).alias("day")))
    )
    return days.agg(sorted_days["day"].alias("days"))


def with_position(days: DataFrame, sort_key: Column) -> DataFrame:
    """Add a zero-based row index ``position``, ascending by ``sort_key``."""
    exploded = collect_days_to_array(days, sort_key).select(
        posexplode("days").alias("position", "day")
    )
    return exploded.select("position", "day.*")


def join_difficulty_asof(days: DataFrame, difficulties: DataFrame) -> DataFrame:
    """As-of join the latest :func:`daily_difficulty` on or before each date, with no age limit.

    ``read_on`` holds the date of the matched reading. Dates before the first reading are dropped.
    """
    readings = to_sorted_array_literal(
        difficulties, struct(col("date").alias("read_on"), "difficulty")
    )
    num_readings = count_leading(
        "readings", lambda reading: reading["read_on"] <= col("date")
    )
    latest_reading = array_compact(array(get("readings", num_readings - 1)))
    return days.withColumn("readings", readings).select(
        *days.columns, inline(latest_reading)
    )


def coins_per_ths(terms: MiningTerms = STANDARD_TERMS) -> Column:
    """Return the coins mined per TH/s per day. Requires the ``date`` and ``difficulty`` columns."""
    return expected_blocks(lit(1.0)) * block_reward(terms=terms)


def market_days(
    prices: DataFrame, network: DataFrame, terms: MiningTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute ``net_yield`` for each date that has both a price and a difficulty.

    Net yield is the USD earned per TH/s, after fees and before electricity costs.
    """
    net_yield = coins_per_ths(terms) * col("btc_price_usd") * terms.net_share
    days = filter_valid_prices(prices).join(daily_difficulty(network), "date")
    return days.select("date", net_yield.alias("net_yield"))


def latest_net_yield(market: DataFrame) -> Column:
    """Return the latest net yield in :func:`market_days` as a scalar subquery, or null if empty."""
    return market.agg(max_by("net_yield", "date")).scalar()
