"""Running totals over groups that are too large to sort in a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from rigbooks.cluster.distribution import (
    broadcast_or_salted_join,
    get_shuffle_partitions,
)
from rigbooks.cluster.folders import checkpoint

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

# Slices are hash-partitioned, so several small slices per task balance better than one large one.
_SLICES_PER_TASK = 4


class _Aggregator(NamedTuple):
    """An aggregate function and a null-safe function that merges two of its partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


_SUM = _Aggregator(F.sum, lambda a, b: coalesce(a + b, a, b))
_MINIMUM = _Aggregator(F.min, least)


def with_slice_index(
    df: DataFrame, value: Column, boundaries: Sequence[float], output_col: str
) -> DataFrame:
    """Add a bucket index: the number of ascending ``boundaries`` less than or equal to ``value``.

    NaN, which Spark sorts last, goes into an extra final slice.
    """
    if not boundaries:
        return df.withColumn(output_col, lit(0))
    # Adding zero normalizes -0.0, which Bucketizer's binary search would distinguish from 0.0.
    splits = [-math.inf, *(boundary + 0.0 for boundary in boundaries), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="sliced_value", outputCol=output_col
    )
    bucketizer.setHandleInvalid("keep")
    sliced_df = bucketizer.transform(df.withColumn("sliced_value", value + 0.0))
    return sliced_df.withColumn(output_col, col(output_col).cast("int")).drop(
        "sliced_value"
    )


def _slice_by_quantiles(df: DataFrame, order_col: str, num_quantiles: int) -> DataFrame:
    """Bucket ``order_col`` by approximate quantiles and flag rows that equal a quantile.

    Any value too frequent for one slice must be a quantile. Each quantile therefore gets its own
    odd-numbered slice, whose rows are all tied and need no sorting.
    """
    quantiles = df.approxQuantile(
        order_col,
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)],
        0.25 / num_quantiles,
    )
    boundaries = []
    for value in quantiles:
        next_float = math.nextafter(value, math.inf)
        if (
            math.isfinite(value)
            and math.isfinite(next_float)
            and (not boundaries or value > boundaries[-1])
        ):
            boundaries += [value, next_float]
    sliced_df = with_slice_index(df, col(order_col), boundaries, "slice")
    return sliced_df.withColumn("all_tied", col("slice") % 2 == 1)


def _aggregate_slices(
    sliced_df: DataFrame, keys: Sequence[str], aggregators: Mapping[str, _Aggregator]
) -> DataFrame:
    """Compute aggregates for each slice, for the preceding slices in its group, and for the group."""
    group_window = Window.partitionBy(*keys).orderBy("slice")
    agg_exprs = []
    for name, aggregator in aggregators.items():
        slice_agg = aggregator.aggregate(name)
        agg_exprs += [
            slice_agg.alias(f"{name}_slice"),
            aggregator.aggregate(slice_agg)
            .over(group_window.rowsBetween(*_PRECEDING_FRAME))
            .alias(f"{name}_offset"),
            aggregator.aggregate(slice_agg)
            .over(group_window.rowsBetween(*_UNBOUNDED_FRAME))
            .alias(f"{name}_overall"),
        ]
    return sliced_df.groupBy(*keys, "slice").agg(*agg_exprs)


def _cumulative_columns(
    name: str, aggregator: _Aggregator, slice_window: WindowSpec
) -> dict[str, Column]:
    """Combine a slice's offset with its local running totals, excluding and including ties."""
    before_ties = when(col("is_new_value"), col(f"{name}_before"))
    tied_slice_total = when(col("all_tied"), col(f"{name}_slice"))
    local_totals = {
        f"{name}_below": last(before_ties, ignorenulls=True).over(slice_window),
        f"{name}_through": tied_slice_total.otherwise(
            aggregator.aggregate(name).over(slice_window)
        ),
    }
    return {
        alias: aggregator.combine(col(f"{name}_offset"), total)
        for alias, total in local_totals.items()
    }


def with_running_totals(
    df: DataFrame,
    order_col: str,
    keys: Sequence[str] = (),
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and minima, ordered by a numeric ``order_col`` and grouped by ``keys``.

    The order and key columns must be non-null. Three columns are added for each column in ``sums``
    and ``minima``, null where there are no values to aggregate: ``<name>_below`` covers rows with a
    strictly lower order value, ``<name>_through`` also includes the row and its ties, and
    ``<name>_overall`` covers the whole group.

    A plain window would sort each group in a single task. Instead, each task sorts one slice of the
    value range and adds the totals of the preceding slices. The result is exact; the quantiles only
    balance the load. Tied rows are salted by their other columns, so include an ID column.
    """
    aggregators = dict.fromkeys(sums, _SUM) | dict.fromkeys(minima, _MINIMUM)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sliced_df = _slice_by_quantiles(
        checkpoint(df), order_col, num_partitions * _SLICES_PER_TASK
    )
    salt = when(
        col("all_tied"), pmod(xxhash64(*df.columns), num_partitions * _SLICES_PER_TASK)
    )
    slice_window = Window.partitionBy(*keys, "slice", "salt").orderBy(order_col)
    helper_cols = {"is_new_value": col(order_col) > lag(order_col).over(slice_window)}
    result_cols = {}
    for name, aggregator in aggregators.items():
        helper_cols[f"{name}_before"] = aggregator.aggregate(name).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        )
        result_cols |= _cumulative_columns(name, aggregator, slice_window)
    return (
        broadcast_or_salted_join(
            sliced_df,
            _aggregate_slices(sliced_df, keys, aggregators),
            [*keys, "slice"],
            df.columns,
        )
        .withColumn("salt", salt)
        .withColumns(helper_cols)
        .withColumns(result_cols)
        .select(*df.columns, *result_cols, *(f"{name}_overall" for name in aggregators))
    )
