"""Parse downloaded feed responses from JSON bodies into one row per data point."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    shiftleft,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from rigbooks.cluster.distribution import broadcast_or_salted_join
from rigbooks.functions.numeric import finite_or_null, parse_number
from rigbooks.functions.periods import utc_date

MARKET_CHART = "market_chart"
CANDLES = "candles"
HASHRATE = "hashrate"
DIFFICULTY = "difficulty"
PRICE_FEEDS = (MARKET_CHART, CANDLES)
NETWORK_FEEDS = (HASHRATE, DIFFICULTY)

HTTP_OK = 200

RESPONSE_KEY = ("request_id", "feed", "page")

# The JSON parser stops after the first complete value and ignores trailing content. To detect it,
# wrap each body in an array between two sentinels that cannot occur in the body.
_SENTINEL = uuid.uuid4().hex
_BEFORE = f'{{"sealed":[{{"seal":"{_SENTINEL}"}},'
_AFTER = f',{{"seal":"{_SENTINEL}"}}]}}'
_BODY_PATH = "$.sealed[1]"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UNLIMITED_LENGTH_OPTIONS = dict.fromkeys(["maxStringLen", "maxNumLen"], str(2**31 - 1))
_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# Target types for extracting JSON arrays and objects from a body.
_ARRAY_TYPE = "array<variant>"
_OBJECT_TYPE = "map<string, variant>"

# Schema of a typical market chart body, which contains only unquoted numbers.
_CHART_SCHEMA = "prices: array<array<double>>, total_volumes: array<array<double>>"


class _SeriesSpec(NamedTuple):
    """The JSON paths of one array in a response body and of the fields in each element."""

    feeds: tuple[str, ...]
    path: str
    time: tuple[str, ...]
    value: tuple[str, ...] = ()
    volume: tuple[str, ...] = ()
    ms_per_unit: int = 1


_PRICES = _SeriesSpec((MARKET_CHART,), ".prices", time=("[0]",), value=("[1]",))
_VOLUMES = _SeriesSpec(
    (MARKET_CHART,), ".total_volumes", time=("[0]",), volume=("[1]",)
)
# Use each candle's close time, close price and quote volume.
_CANDLES = _SeriesSpec((CANDLES,), "", time=("[6]",), value=("[4]",), volume=("[7]",))
_METRIC = _SeriesSpec(
    NETWORK_FEEDS, ".values", (".x", "[0]"), (".y", "[1]"), ms_per_unit=1000
)


def filter_by_feeds(df: DataFrame, *feeds: str) -> DataFrame:
    """Filter responses or data points to the given feeds."""
    return df.filter(col("feed").isin(*feeds))


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate redelivered responses by response key."""
    return responses.drop("received_at").dropDuplicates(list(RESPONSE_KEY))


def deduplicate_stored_responses(stored_df: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_responses`, for rows with large bodies read directly from Parquet.

    Duplicates are identified from the keys alone. The bodies are shuffled only if there are too
    many duplicate keys to broadcast.
    """
    file_metadata = stored_df.metadataColumn("_metadata")
    df = stored_df.withColumn(
        "row_id", xxhash64(file_metadata["file_path"], file_metadata["row_index"])
    )
    retained_id = when(count("*") > 1, F.min("row_id")).alias("kept_id")
    duplicate_keys = df.groupBy(*RESPONSE_KEY).agg(retained_id).dropna(subset="kept_id")
    joined_df = broadcast_or_salted_join(
        df, duplicate_keys, RESPONSE_KEY, ["row_id"], "left"
    )
    return joined_df.filter(coalesce("kept_id", "row_id") == col("row_id")).select(
        *stored_df.columns
    )


def _wrap_body_with_sentinel() -> Column:
    return concat(lit(_BEFORE), "body", lit(_AFTER))


def _parse_body_as(data_type: str, is_sentinel: Callable[[Column], Column]) -> Column:
    """Parse the body as ``data_type``, or return null unless all of it is valid JSON of that type."""

    def unwrap_body(parsed: Column) -> Column:
        first, body, last = (get(parsed["sealed"], index) for index in range(3))
        return when(
            parsed["flaw"].isNull() & is_sentinel(first) & is_sentinel(last), body
        )

    options = (
        _STRICT_JSON_OPTIONS
        | _UNLIMITED_LENGTH_OPTIONS
        | {"columnNameOfCorruptRecord": "flaw"}
    )
    parsed = from_json(
        _wrap_body_with_sentinel(), f"sealed array<{data_type}>, flaw string", options
    )
    return transform(array(parsed), unwrap_body)[0]


def _decode_bodies(responses: DataFrame) -> DataFrame:
    """Decode typical market chart bodies to a typed ``chart`` and others to a variant ``document``."""
    # For duplicate JSON keys, use the last value. Spark reads this setting only at execution time.
    responses.sparkSession.conf.set(_DUPLICATE_KEYS_SETTING, True)
    is_http_ok = col("status") == HTTP_OK
    typed_body = _parse_body_as(
        f"struct<{_CHART_SCHEMA}, seal: string>", lambda item: item["seal"] == _SENTINEL
    )
    chart = when(is_http_ok & (col("feed") == MARKET_CHART), typed_body)
    document = when(
        is_http_ok & isnull("chart"), try_parse_json(_wrap_body_with_sentinel())
    )
    return responses.withColumn("chart", chart).withColumn("document", document)


def _get_body_field(path: str, data_type: str = _ARRAY_TYPE) -> Column:
    return try_variant_get("document", _BODY_PATH + path, data_type)


def _rejection_reason() -> Column:
    """Return why a response is invalid. A metric body without its array is valid and has no points."""
    feed = col("feed")
    has_both_arrays = isnotnull(_get_body_field(_PRICES.path)) & isnotnull(
        _get_body_field(_VOLUMES.path)
    )
    is_complete_chart = isnotnull("chart.prices") & isnotnull("chart.total_volumes")
    matches_schema = (
        when(isnotnull("chart"), is_complete_chart)
        .when(feed == MARKET_CHART, has_both_arrays)
        .when(feed == CANDLES, isnotnull(_get_body_field(_CANDLES.path)))
        .otherwise(isnotnull(_get_body_field("", _OBJECT_TYPE)))
    )
    sentinels = (
        try_variant_get("document", f"$.sealed[{index}].seal", "string")
        for index in (0, 2)
    )
    parse_failed = isnull("chart") & ~concat(*sentinels).eqNullSafe(_SENTINEL * 2)
    # Variants are limited to 128 MiB, and their strings to 20 million characters. Parsing as a
    # string has no such limits, so it distinguishes oversized bodies from invalid JSON.
    is_valid_json = isnotnull(
        _parse_body_as("string", lambda item: item.contains(_SENTINEL))
    )
    return (
        when(~feed.isin(*PRICE_FEEDS, *NETWORK_FEEDS), "unknown_feed")
        .when(col("status") != HTTP_OK, format_string("http_%d", "status"))
        .when(isnull("body"), "no_body")
        .when(parse_failed, when(is_valid_json, "too_large").otherwise("invalid_json"))
        .when(~matches_schema, "wrong_shape")
    )


def _extract_raw_points(series: _SeriesSpec) -> Column:
    """Extract a series' points with string fields, because the feeds quote numbers inconsistently."""

    def extract_fields(item: Column) -> Column:
        def extract_string(paths: tuple[str, ...]) -> Column:
            candidates = (try_variant_get(item, f"${path}", "string") for path in paths)
            return coalesce(*candidates, expr("string(NULL)"))

        return struct(
            extract_string(series.time).alias("time"),
            extract_string(series.value).alias("value"),
            extract_string(series.volume).alias("volume"),
            lit(series.ms_per_unit).alias("ms_per_unit"),
            lit(series is _VOLUMES).alias("volume_only"),
        )

    items = when(col("feed").isin(*series.feeds), _get_body_field(series.path))
    return coalesce(transform(items, extract_fields), array())


def _make_point_struct(
    time_ms: Column, value: Column, volume: Column, volume_only: Column
) -> Column:
    return struct(time_ms, value, volume, volume_only).cast(
        "struct<time_ms: double, value: double, volume: double, volume_only: boolean>"
    )


def _extract_variant_points() -> Column:
    def parse_point(raw: Column) -> Column:
        time, value, volume = (
            parse_number(raw[name]) for name in ("time", "value", "volume")
        )
        return _make_point_struct(
            time * raw["ms_per_unit"], value, volume, raw["volume_only"]
        )

    return transform(
        concat(*map(_extract_raw_points, (_PRICES, _VOLUMES, _CANDLES, _METRIC))),
        parse_point,
    )


def _extract_typed_chart_points() -> Column:
    """Extract points from ``chart``, or return null. This fast path avoids string parsing for most points."""

    def to_price_point(pair: Column) -> Column:
        return _make_point_struct(
            get(pair, 0), finite_or_null(get(pair, 1)), lit(None), lit(False)
        )

    def to_volume_point(pair: Column) -> Column:
        return _make_point_struct(
            get(pair, 0), lit(None), finite_or_null(get(pair, 1)), lit(True)
        )

    return concat(
        transform("chart.prices", to_price_point),
        transform("chart.total_volumes", to_volume_point),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Validate and decode every response. Supports batch and streaming DataFrames.

    Valid responses get ``points``. Invalid responses get a ``reason`` instead, and only they
    retain their ``body``. A malformed point has null values and does not affect other points. To
    validate responses without the cost of extracting points, drop ``points`` from the result.

    If a body contains duplicate JSON keys, the last value is used. This enables
    ``spark.sql.variant.allowDuplicateKeys`` for the session as a side effect.
    """
    is_valid = isnull("reason")
    has_candles = (col("feed") == CANDLES) & isnotnull(
        _get_body_field("[0]", "variant")
    )
    return (
        _decode_bodies(responses)
        .withColumn("reason", _rejection_reason())
        .select(
            "request_id",
            "feed",
            "page",
            "status",
            "reason",
            when(~is_valid, col("body")).alias("body"),
            has_candles.alias("has_candles"),
            when(
                is_valid,
                coalesce(_extract_typed_chart_points(), _extract_variant_points()),
            ).alias("points"),
        )
    )


def get_invalid_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed responses to quarantine, with their rejection reason and body."""
    return parsed_df.filter(col("reason").isNotNull()).drop("has_candles", "points")


def explode_feed_points(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per data point with a valid timestamp.

    ``place`` is a sort key for a run's points in source order: by page, then by array position.
    Any columns the caller added to the responses are passed through to their points.
    """
    points = parsed_df.select(
        "*", posexplode_outer("points").alias("position", "point")
    )
    return (
        points.select(
            "*",
            (shiftleft(col("page").cast("bigint"), 32) + col("position")).alias(
                "place"
            ),
            utc_date("point.time_ms").alias("date"),
            "point.*",
        )
        .drop("status", "points", "reason", "body", "has_candles", "position", "point")
        .filter(col("date").isNotNull())
    )
