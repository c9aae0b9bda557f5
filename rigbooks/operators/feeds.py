"""Derive each collection run's status, daily prices and network readings from feed responses.

Throughout this module, ``parsed`` is the output of
:func:`rigbooks.sources.responses.parse_responses` applied to deduplicated responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
    min_by,
    nullif,
    when,
)

from rigbooks.cluster.distribution import (
    broadcast_or_salted_join,
    salted_many_to_many_join,
)
from rigbooks.functions.numeric import exact_sum_or_zero, rounded, whole_number
from rigbooks.sources.responses import (
    CANDLES,
    DIFFICULTY,
    HASHRATE,
    MARKET_CHART,
    NETWORK_FEEDS,
    explode_feed_points,
    filter_by_feeds,
)
from rigbooks.terms import DEFAULT_END, DEFAULT_START

RUN_DAY_KEY = ("request_id", "date")

# Including the metrics in the sort key lets a skewed day be split across several files.
READING_SORT_COLUMNS = (*RUN_DAY_KEY, "network_hashrate_ths", "difficulty")

# HTTP status codes that the primary price feed returns when access is denied.
ACCESS_DENIED_CODES = (401, 403)

PRICE_FAILURES = ("price_missing", "price_failed", "no_candles")


def resolve_date_ranges(runs: DataFrame) -> DataFrame:
    """Return each run's inclusive date range, filling null bounds with the defaults."""
    return runs.select(
        "request_id",
        coalesce("start_date", lit(DEFAULT_START)).alias("start_date"),
        coalesce("end_date", lit(DEFAULT_END)).alias("end_date"),
    )


def get_run_responses(runs: DataFrame, parsed: DataFrame, *feeds: str) -> DataFrame:
    """Return the runs' responses from the given feeds, joined with each run's date range."""
    return broadcast_or_salted_join(
        filter_by_feeds(parsed, *feeds),
        resolve_date_ranges(runs),
        ["request_id"],
        ["feed", "page"],
    )


def get_points_in_range(runs: DataFrame, parsed: DataFrame, *feeds: str) -> DataFrame:
    """Return the data points from the given feeds that fall within their run's date range."""
    points = explode_feed_points(get_run_responses(runs, parsed, *feeds))
    in_range = col("date").between(col("start_date"), col("end_date"))
    return points.filter(in_range).drop("start_date", "end_date")


def with_response_counts(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Add per-feed response and failure counts to each run."""
    feed = col("feed")
    is_failed = col("reason").isNotNull()
    counts = {
        "responses": count("*"),
        "refusals": count_if(
            (feed == MARKET_CHART) & col("status").isin(*ACCESS_DENIED_CODES)
        ),
        "filled_candle_pages": count_if("has_candles"),
    }
    for name in (MARKET_CHART, CANDLES, *NETWORK_FEEDS):
        counts[f"{name}_responses"] = count_if(feed == name)
        counts[f"{name}_failures"] = count_if((feed == name) & is_failed)
    run_counts = parsed.groupBy("request_id").agg(
        *(expr.alias(name) for name, expr in counts.items())
    )
    return runs.join(run_counts, "request_id", "left").fillna(0, list(counts))


def _any_failed(*feeds: str) -> Column:
    return sum(col(f"{feed}_failures") for feed in feeds) > 0


def _is_feed_missing(feed: str) -> Column:
    return col(f"{feed}_responses") == 0


def _price_failure_reason(feed: str) -> Column:
    return when(_is_feed_missing(feed), "price_missing").when(
        _any_failed(feed), "price_failed"
    )


def _candle_failure_reason() -> Column:
    return _price_failure_reason(CANDLES).when(
        col("filled_candle_pages") == 0, "no_candles"
    )


def _network_failure_reason() -> Column:
    missing_reason = when(
        _is_feed_missing(HASHRATE) | _is_feed_missing(DIFFICULTY), "network_missing"
    )
    return missing_reason.when(_any_failed(*NETWORK_FEEDS), "network_failed")


def run_status(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Add the price ``source``, the ``outcome`` and the number of ``responses`` to each run.

    A run falls back to candles only if the primary feed denies access; any other primary feed error
    fails the run. The outcome is ``ok`` or the first failure reason, with price failures taking
    precedence over network failures.
    """
    is_access_denied = col("refusals") > 0
    price_failure = when(is_access_denied, _candle_failure_reason()).otherwise(
        _price_failure_reason(MARKET_CHART)
    )
    return with_response_counts(runs, parsed).select(
        *runs.columns,
        when(is_access_denied, CANDLES).otherwise(MARKET_CHART).alias("source"),
        coalesce(price_failure, _network_failure_reason(), lit("ok")).alias("outcome"),
        "responses",
    )


def _select_failed_runs(runs: DataFrame, failure_reason: Column) -> DataFrame:
    return runs.select("request_id", "fleet_id", failure_reason.alias("reason")).dropna(
        subset="reason"
    )


def failed_runs(status: DataFrame) -> DataFrame:
    """Return the failed runs in a :func:`run_status` table, with their failure reason."""
    return _select_failed_runs(status, nullif("outcome", lit("ok")))


def failed_candle_runs(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the runs that requested candles and received a failed page or no candles."""
    return _select_failed_runs(
        with_response_counts(runs, parsed).filter(~_is_feed_missing(CANDLES)),
        _candle_failure_reason(),
    )


def failed_network_runs(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the runs with a missing or failed hashrate or difficulty response."""
    return _select_failed_runs(
        with_response_counts(runs, parsed), _network_failure_reason()
    )


def primary_prices(parsed: DataFrame) -> DataFrame:
    """Return the first price and volume pair per run and day, in response order.

    A price is used only if a volume point has the same millisecond timestamp. The two are matched
    with an aggregation rather than a join, so duplicate points cannot fan out.
    """
    volume_position = when(col("volume_only"), col("place"))
    price_position = when(~col("volume_only"), col("place"))
    matched = (
        explode_feed_points(filter_by_feeds(parsed, MARKET_CHART))
        .groupBy(*RUN_DAY_KEY, floor("time_ms"))
        .agg(
            F.min(price_position).alias("place"),
            min_by("value", price_position).alias("price"),
            min_by("volume", volume_position).alias("volume"),
            bool_or("volume_only").alias("has_volume"),
        )
        .filter(col("has_volume") & col("place").isNotNull())
    )
    return matched.groupBy(*RUN_DAY_KEY).agg(
        rounded(min_by("price", "place")).alias("btc_price_usd"),
        whole_number(min_by("volume", "place")).alias("volume_usd"),
    )


def candle_days(candles: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the candle count, last non-null close, volume and ``extra_aggs`` per run and day."""
    close_position = when(col("value").isNotNull(), col("place"))
    return candles.groupBy(*RUN_DAY_KEY).agg(
        count("*").alias("candles"),
        rounded(max_by("value", close_position)).alias("btc_price_usd"),
        whole_number(exact_sum_or_zero("volume")).alias("volume_usd"),
        *extra_aggs,
    )


def candle_prices(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return daily candle prices in each run's date range, excluding runs with any failed page."""
    failed_pages = filter_by_feeds(parsed, CANDLES).filter(col("reason").isNotNull())
    valid_runs = runs.join(
        failed_pages.select("request_id").distinct(), "request_id", "left_anti"
    )
    return candle_days(get_points_in_range(valid_runs, parsed, CANDLES)).drop("candles")


def prices_by_source(status: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return daily prices for each run in a :func:`run_status` table from its selected source."""
    priced_runs = status.filter(~col("outcome").isin(*PRICE_FAILURES))
    primary_runs = priced_runs.filter(col("source") == MARKET_CHART)
    candle_runs = priced_runs.filter(col("source") == CANDLES)
    primary = primary_prices(get_run_responses(primary_runs, parsed, MARKET_CHART))
    fallback = candle_days(get_points_in_range(candle_runs, parsed, CANDLES)).drop(
        "candles"
    )
    return primary.withColumn("source", lit(MARKET_CHART)).unionByName(
        fallback.withColumn("source", lit(CANDLES))
    )


def join_network_metrics(hashrate: DataFrame, difficulty: DataFrame) -> DataFrame:
    """Inner join hashrate and difficulty points on run and day.

    Days with only one metric are dropped, and duplicate points fan out; see :func:`network_gaps`.
    The join is salted to spread skewed days across several tasks.
    """

    def select_metric(points: DataFrame, name: str) -> DataFrame:
        non_null_points = points.dropna(subset="value")
        return non_null_points.select(
            *RUN_DAY_KEY, "place", rounded("value", 0).alias(name)
        )

    left = select_metric(hashrate, "network_hashrate_ths")
    right = select_metric(difficulty, "difficulty")
    return salted_many_to_many_join(
        left, right.drop("place"), RUN_DAY_KEY, ["place"]
    ).drop("place")


def network_readings(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the readings in each run's date range that have both hashrate and difficulty."""
    points = get_points_in_range(runs, parsed, *NETWORK_FEEDS)
    return join_network_metrics(
        filter_by_feeds(points, HASHRATE), filter_by_feeds(points, DIFFICULTY)
    )


def network_gaps(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the days with a missing or duplicate network metric, labelled with the ``problem``."""
    has_value = col("value").isNotNull()
    points = get_points_in_range(runs, parsed, *NETWORK_FEEDS)
    daily_counts = points.groupBy(*RUN_DAY_KEY).agg(
        count_if(has_value & (col("feed") == HASHRATE)).alias("hashrate_points"),
        count_if(has_value & (col("feed") == DIFFICULTY)).alias("difficulty_points"),
    )
    hashrate_count = col("hashrate_points")
    difficulty_count = col("difficulty_points")
    problem = (
        when(hashrate_count + difficulty_count == 0, "no_values")
        .when(hashrate_count == 0, "no_hashrate")
        .when(difficulty_count == 0, "no_difficulty")
        .otherwise("repeated")
    )
    return daily_counts.filter(
        (hashrate_count != 1) | (difficulty_count != 1)
    ).withColumn("problem", problem)
