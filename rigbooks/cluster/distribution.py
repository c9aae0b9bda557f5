"""Join, partitioning and sorting helpers that keep tasks balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StringType, StructField

from rigbooks.cluster.folders import checkpoint, is_local

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
BROADCAST_THRESHOLD_KEY = "spark.rigbooks.broadcastBytes"
DEFAULT_BROADCAST_THRESHOLD = 32 * 1024 * 1024
SAMPLES_PER_RANGE = 20

_WORD_BYTES = 8

# A join key that produces at most this many rows is not worth salting.
_MIN_SKEWED_PAIRS = 10_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution (AQE) cannot choose it.

    Uses ``spark.sql.shuffle.partitions``, or the default parallelism if that is unset in local mode.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def _variable_length_bytes(field: StructField) -> Column | None:
    if isinstance(field.dataType, StringType):
        return octet_length(field.name)
    if isinstance(field.dataType, ArrayType):
        return array_size(field.name) * _WORD_BYTES
    return None


def _materialize_and_check_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint ``df`` and return it with whether it is small enough to broadcast.

    The size estimate supports scalar, string and flat array columns.
    """
    size_bytes = count("*") * (_WORD_BYTES * (len(df.columns) + 1))
    for variable_bytes in map(_variable_length_bytes, df.schema):
        if variable_bytes is not None:
            size_bytes += zeroifnull(F.sum(variable_bytes))
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, size_bytes.alias("bytes")))
    threshold = int(
        df.sparkSession.conf.get(
            BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_THRESHOLD)
        )
    )
    return checkpointed_df, observation.get["bytes"] <= threshold


def with_join_hint(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and hint broadcast if it fits, otherwise sort-merge.

    Assumes the larger side is not skewed. For hot keys, use :func:`broadcast_or_salted_join`.
    """
    checkpointed_df, can_broadcast = _materialize_and_check_broadcast(df)
    return (
        broadcast(checkpointed_df) if can_broadcast else checkpointed_df.hint("merge")
    )


def _join_with_skew_handling(
    left: DataFrame,
    right: DataFrame,
    key_loads: DataFrame,
    on: Sequence[str],
    row_id: Sequence[str],
    how: str,
) -> DataFrame:
    """Sort-merge join, salting each ``hashed_key`` whose ``load`` exceeds one task's share.

    There are fewer hot keys than tasks at any data size, so they are safe to broadcast.
    """
    load_per_task = key_loads.agg(F.sum("load")).scalar() / get_shuffle_partitions(
        left.sparkSession
    )
    salt_counts = key_loads.select(
        "hashed_key", ceil(try_divide("load", load_per_task)).alias("salts")
    )
    hot_keys = broadcast(salt_counts.filter(col("salts") > 1))
    num_salts = coalesce("salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.select("*", _hash_join_key(on)).join(
            hot_keys, "hashed_key", "left"
        )
        return joined_df.select(*df.columns, salt.alias("join_salt"))

    salted_left = add_salt(left, pmod(xxhash64(*row_id), num_salts))
    replicated_right = add_salt(right, explode(sequence(lit(0), num_salts - 1)))
    return salted_left.join(
        replicated_right.hint("merge"), [*on, "join_salt"], how
    ).drop("join_salt")


def _hash_join_key(on: Sequence[str]) -> Column:
    return xxhash64(*on).alias("hashed_key")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    row_id: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed DataFrame to a large lookup table with few rows per key.

    Rows with hot keys are salted by ``row_id``, and only those keys' lookup rows are replicated.
    AQE is not enough: it does not split a hot key when the next step also groups by that key.
    The join keys of ``df`` are evaluated twice, so they should be cheap to compute.
    """
    key_loads = df.groupBy(_hash_join_key(on)).agg(count("*").alias("load"))
    return _join_with_skew_handling(df, lookup_df, key_loads, on, row_id, how)


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys by the left side's ``row_id``.

    Skew is measured by output rows per key, whereas AQE only sees the input size.
    """
    tagged_keys = (
        side.select(_hash_join_key(on), lit(is_left).alias("is_left"))
        for side, is_left in ((left, True), (right, False))
    )
    pair_count = count_if("is_left").cast("double") * count_if(~col("is_left"))
    key_loads = (
        DataFrame.union(*tagged_keys)
        .groupBy("hashed_key")
        .agg(pair_count.alias("load"))
    )
    if key_loads.filter(col("load") > _MIN_SKEWED_PAIRS).isEmpty():
        return left.join(right.hint("merge"), list(on))
    return _join_with_skew_handling(left, right, key_loads, on, row_id, "inner")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    row_id: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the lookup table is small enough, otherwise :func:`salted_join`."""
    checkpointed_lookup, can_broadcast = _materialize_and_check_broadcast(lookup_df)
    if can_broadcast:
        return df.join(broadcast(checkpointed_lookup), list(on), how)
    return salted_join(df, checkpointed_lookup, on, row_id, how)


def repartition_for_explode(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before an explode.

    AQE sizes partitions by their input, so it would run the explode in only a few tasks.
    """
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), xxhash64(*keys))
        if keys
        else df
    )


def range_sort_by_sample(
    df: DataFrame, sample_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Sort globally using a precomputed sample, avoiding Spark's extra sampling pass.

    ``sample_df`` holds the leading columns of ``order_by``, with about ``SAMPLES_PER_RANGE`` rows
    per target partition, so its size is bounded by :func:`get_shuffle_partitions`. It only affects
    partition balance.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sorted_sample = sort_array(collect_list(struct(*sample_df.columns)))
    bounds = F.filter(sorted_sample, lambda _, i: (i + 1) % SAMPLES_PER_RANGE == 0)
    bounds = sample_df.agg(bounds).scalar()
    sort_key = struct(*sample_df.columns)
    ranged_df = df.withColumn("sort_range", lit(0))
    range_id = col("sort_range")
    for bit in reversed(range((num_partitions - 1).bit_length())):
        probe = range_id + (1 << bit)
        reaches_bound = (probe < num_partitions) & (get(bounds, probe - 1) <= sort_key)
        ranged_df = ranged_df.withColumn(
            "sort_range", when(reaches_bound, probe).otherwise(range_id)
        )
    return (
        ranged_df.repartitionById(num_partitions, range_id)
        .drop("sort_range")
        .sortWithinPartitions(*order_by)
    )


def join_aggregate(df: DataFrame, agg_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join an aggregate on its keys. With no keys, add its single row's columns to every row."""
    if keys:
        return df.join(agg_df, list(keys))
    global_agg = agg_df.select(struct("*")).scalar()
    return df.withColumn("only_row", global_agg).select(*df.columns, "only_row.*")


def expand_by_periods(
    df: DataFrame,
    periods_df: DataFrame,
    keys: Sequence[str],
    on: str = "date",
    in_order: bool = False,
) -> DataFrame:
    """Expand each keyed row into a time series with one row per row of ``periods_df``.

    Each row is exploded over the distinct days or months, a set bounded by the calendar, and then
    joined to its period. The input is range-partitioned by key first, so the much larger result
    can be sorted by key and period without a shuffle.

    ``in_order`` returns the result in that order and requires unique keys. Rows are sorted before
    the explode and the broadcast join preserves their order, so nothing spills. The result itself
    is sorted only if ``periods_df`` is too large to broadcast.
    """
    periods_df, can_broadcast = _materialize_and_check_broadcast(periods_df)
    distinct_periods = periods_df.agg(sort_array(collect_set(on))).scalar()
    if keys:
        df = df.repartitionByRange(get_shuffle_partitions(df.sparkSession), *keys)
        df = df.sortWithinPartitions(*keys) if in_order else df
    series_df = df.withColumn(on, distinct_periods).withColumn(on, explode(on))
    if can_broadcast:
        return series_df.join(broadcast(periods_df), on)
    series_df = series_df.join(periods_df.hint("merge"), on)
    return series_df.orderBy(*keys, on) if in_order else series_df


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``position``.

    Spark applies the limit within each input partition before the shuffle, so a hot key
    contributes only a few rows per partition.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1).drop("position")
