"""Mergeable quantile sketches with bounded relative error (DDSketch), stored as DataFrame rows.

A sketch counts values in logarithmically spaced bins (Masson et al., VLDB 2019). Its size depends
only on the range of the values. Sketches are merged by summing their counts, so the result is
independent of partitioning, and sketches stored on different days can be combined.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    log,
    sort_array,
    struct,
    when,
)

RELATIVE_ERROR = 0.005

_BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# A bin index low enough that its representative value underflows to exactly zero.
_ZERO_BIN = -(1 << 20)


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a sketch of finite, non-negative values per group, as rows of ``bin`` and ``count``."""
    bin_index = coalesce(
        ceil(log(value_col) / math.log(_BIN_GROWTH_FACTOR)), lit(_ZERO_BIN)
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, bin_index.alias("bin"))
        .count()
    )


def merge(sketches_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``group_cols`` values by summing their bin counts."""
    return sketches_df.groupBy(*group_cols, "bin").agg(F.sum("count").alias("count"))


def _quantile_from_bins(quantile: float) -> Column:
    """Return the value of the first of the sorted ``bins`` to reach rank ``quantile * count``."""

    def accumulate(acc: Column, entry: Column) -> Column:
        next_acc = entry.withField("lacking", acc["lacking"] - entry["count"])
        return when(acc["lacking"] > 0, next_acc).otherwise(acc)

    initial = get("bins", 0).withField("lacking", col("count") * quantile)
    return F.pow(
        lit(_BIN_GROWTH_FACTOR), aggregate("bins", initial, accumulate)["bin"]
    ) * (1 - RELATIVE_ERROR)


def estimate_quantiles(
    sketches_df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's ``count`` and one named estimate column per entry in ``quantiles``."""
    bins = sort_array(collect_list(struct("bin", "count"))).alias("bins")
    grouped_df = sketches_df.groupBy(*group_cols).agg(
        bins, F.sum("count").alias("count")
    )
    return grouped_df.select(
        *group_cols,
        "count",
        *(_quantile_from_bins(q).alias(name) for name, q in quantiles.items()),
    )
