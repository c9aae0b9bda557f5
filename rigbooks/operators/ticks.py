"""Live price feed operators: daily aggregates, source reconciliation and break-even exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rigbooks.cluster.distribution import first_row_per_key, broadcast_or_salted_join
from rigbooks.cluster.folders import checkpoint
from rigbooks.cluster.running import with_running_totals
from rigbooks.functions.numeric import rounded, whole_number
from rigbooks.functions.periods import utc_date
from rigbooks.terms import FLEET_DAY_KEY

QUOTE_ORDER = ("timestamp_ms", "tick_id")
SOURCE_DAY = ("source_id", "date")


def with_quote_date(ticks: DataFrame) -> DataFrame:
    """Add the UTC ``date`` from event time, not arrival time, and drop ticks where it is null."""
    return ticks.withColumn("date", utc_date("timestamp_ms")).filter(
        col("date").isNotNull()
    )


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a positive price and apply :func:`with_quote_date`."""
    return with_quote_date(ticks.filter(col("btc_price_usd") > 0))


def to_partial_source_days(ticks: DataFrame) -> DataFrame:
    """Convert each deduplicated :func:`with_quote_date` tick to a mergeable partial aggregate."""
    price = col("btc_price_usd")
    sort_key = struct(*QUOTE_ORDER)
    return ticks.select(
        *SOURCE_DAY,
        lit(1).cast("bigint").alias("ticks"),
        rounded(price).alias("btc_price_usd"),
        whole_number("volume_usd").alias("volume_usd"),
        *(
            rounded(price).alias(name)
            for name in ("high_price", "low_price", "close_price")
        ),
        sort_key.alias("opened"),
        when(price.isNotNull(), sort_key).alias("closed"),
    )


def merge_source_days(partials_df: DataFrame) -> DataFrame:
    """Merge partial aggregates, however batched, into open, high, low and close per source and day."""
    return partials_df.groupBy(*SOURCE_DAY).agg(
        F.sum("ticks").alias("ticks"),
        min_by("btc_price_usd", "opened").alias("btc_price_usd"),
        min_by("volume_usd", "opened").alias("volume_usd"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "closed").alias("close_price"),
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
    )


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Return each day's latest valid price across all sources. Supports streaming input."""
    latest_price = max_by("btc_price_usd", struct(*QUOTE_ORDER))
    return (
        filter_priced_ticks(ticks)
        .groupBy("date")
        .agg(latest_price.alias("btc_price_usd"))
    )


def opening_prices(ticks: DataFrame) -> DataFrame:
    """Build price history rows from each day's first quote with price and volume, across sources."""
    complete_df = filter_priced_ticks(ticks).filter(col("volume_usd").isNotNull())
    return first_row_per_key(complete_df, ["date"], QUOTE_ORDER).select(
        "date",
        rounded("btc_price_usd").alias("btc_price_usd"),
        whole_number("volume_usd").alias("volume_usd"),
    )


def _daily_medians(openings_df: DataFrame) -> DataFrame:
    """Compute the exact median ``first_price`` per date without shuffling a date to one task."""
    quotes_df = openings_df.withColumn("quotes", lit(1))
    ranked_df = with_running_totals(quotes_df, "first_price", ["date"], sums=["quotes"])
    midpoint = col("quotes_overall") / 2
    middle_df = ranked_df.filter(
        midpoint.between(zeroifnull("quotes_below"), col("quotes_through"))
    )
    return middle_df.groupBy("date").agg(
        F.max("quotes_overall").alias("sources"),
        ((F.min("first_price") + F.max("first_price")) / 2).alias("median_price"),
    )


def price_feed_reconciliation(ticks: DataFrame, price_history: DataFrame) -> DataFrame:
    """Compare each source's daily opening price with the cross-source median and price history."""
    first_ticks_df = first_row_per_key(
        filter_priced_ticks(ticks), ["source_id", "date"], QUOTE_ORDER
    )
    openings_df = checkpoint(
        first_ticks_df.select(
            "source_id", "date", col("btc_price_usd").alias("first_price")
        )
    )
    reference_df = _daily_medians(openings_df).join(price_history, "date", "left")
    return broadcast_or_salted_join(
        openings_df, reference_df, ["date"], ["source_id"]
    ).select(
        *openings_df.columns,
        "sources",
        "median_price",
        try_divide("first_price", "median_price").alias("ratio_to_median"),
        try_divide("first_price", "btc_price_usd").alias("ratio_to_history"),
    )


def intraday_breakeven_exposure(ledger: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count the day's quotes below each ledger row's break-even price and find the earliest one.

    To avoid a many-to-many join, quotes and ledger rows are unioned and ordered by price. Each
    ledger row then takes its result from the running totals of the lower-priced quotes.
    """
    quotes_df = filter_priced_ticks(ticks)
    prices_df = quotes_df.dropDuplicates(["tick_id"]).select(
        *QUOTE_ORDER, "date", col("btc_price_usd").alias("price"), lit(1).alias("ticks")
    )
    breakeven_df = ledger.select(
        "entry_id", *FLEET_DAY_KEY, col("breakeven_btc_price").alias("price")
    )
    dates_df = quotes_df.select("date").distinct()
    matched_df = broadcast_or_salted_join(
        breakeven_df.dropna(subset="price"), dates_df, ["date"], ["entry_id"]
    )
    combined_df = prices_df.unionByName(matched_df, allowMissingColumns=True)
    totals_df = with_running_totals(
        combined_df, "price", ["date"], sums=["ticks"], minima=["timestamp_ms"]
    )
    return totals_df.filter(col("entry_id").isNotNull()).select(
        "entry_id",
        "fleet_id",
        "date",
        col("price").alias("breakeven_btc_price"),
        col("ticks_overall").alias("ticks"),
        zeroifnull("ticks_below").alias("ticks_below"),
        col("timestamp_ms_below").alias("first_below_ms"),
    )
