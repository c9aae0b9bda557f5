"""Sensitivity of daily profit to the coin price: correlation and robust linear regression."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    asinh,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    element_at,
    floor,
    greatest,
    least,
    lit,
    regr_intercept,
    regr_slope,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
    width_bucket,
    xxhash64,
    zip_with,
)

from rigbooks.cluster.distribution import broadcast_or_salted_join
from rigbooks.cluster.folders import Stage, checkpoint, staging
from rigbooks.functions.median_line import fit_median_line_column
from rigbooks.functions.mining import reward_era
from rigbooks.functions.numeric import finite_or_null
from rigbooks.terms import FLEET_KEY, STANDARD_TERMS, MiningTerms

# A fit has converged once its error is provably within tolerance of the minimum. The tolerance is
# a relative term, plus USD per row, plus the double-precision resolution of the summed profits.
_RELATIVE_TOLERANCE = 1e-3
_TOLERANCE_PER_ROW = 1e-3
_RESOLUTION = 1e-12

_PRICE_BINS = 64


def price_profit_correlation(
    ledger: DataFrame, keys: Sequence[str] = FLEET_KEY
) -> DataFrame:
    """Compute the Pearson correlation over complete price/profit pairs; null unless both vary."""
    has_both = col("btc_price_usd").isNotNull() & col("gross_profit_usd").isNotNull()
    price, profit = (
        when(has_both, col(name)) for name in ("btc_price_usd", "gross_profit_usd")
    )
    has_variance = (F.min(price) < F.max(price)) & (F.min(profit) < F.max(profit))
    pearson = try_divide(
        covar_pop(price, profit), stddev_pop(price) * stddev_pop(profit)
    )
    return ledger.groupBy(*keys).agg(
        count_if(has_both).alias("pairs"),
        when(has_variance, greatest(lit(-1.0), least(lit(1.0), pearson))).alias(
            "correlation"
        ),
    )


def _residual(intercept: Column, slope: Column) -> Column:
    return col("profit") - intercept - slope * col("price")


def _aggregate_cells(points: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate points into weighted cells by price bin, latest residual bin and residual signs."""
    last_residual = _residual(element_at("intercepts", -1), element_at("slopes", -1))
    cell_keys = [
        width_bucket("price", "lowest_price", "highest_price", lit(_PRICE_BINS)),
        floor(asinh(last_residual / _TOLERANCE_PER_ROW) * 2),
        xxhash64(zip_with("intercepts", "slopes", lambda a, b: _residual(a, b) > 0)),
    ]
    return points.groupBy(
        *group_keys, *(key.alias(f"cell_{i}") for i, key in enumerate(cell_keys))
    ).agg(
        avg("price").alias("price"),
        avg("profit").alias("profit"),
        count("*").cast("double").alias("weight"),
    )


def _refine_fit(
    points: DataFrame, groups: DataFrame, group_keys: list[str], stage: Stage
) -> DataFrame:
    """Fit a line to each group's cells and compute its ``abs_error`` over the original points."""
    salt_cols = ["price", "profit"]
    finite_points = points.filter(
        finite_or_null(col("price") + col("profit")).isNotNull()
    )
    cells = _aggregate_cells(
        broadcast_or_salted_join(finite_points, groups, group_keys, salt_cols),
        group_keys,
    )
    cell_arrays = cells.groupBy(*group_keys).agg(
        sort_array(collect_list(struct("price", "profit", "weight"))).alias("cells")
    )
    line = fit_median_line_column("cells.price", "cells.profit", "cells.weight")
    lines = stage(
        cell_arrays.select(*group_keys, line.alias("line")).select(
            *group_keys, "line.*"
        )
    )
    abs_error = F.sum(F.abs(_residual(col("intercept"), col("slope"))))
    errors = (
        broadcast_or_salted_join(points, lines, group_keys, salt_cols)
        .groupBy(*group_keys)
        .agg(abs_error.alias("abs_error"))
    )
    return stage(errors.join(lines, group_keys).join(groups, group_keys))


def _needs_refinement() -> Column:
    """Check whether the error exceeds the tolerance and the line is new, so it can split cells."""
    max_error = col("error") * (1 + _RELATIVE_TOLERANCE) + col("slack")
    matches_current_line = zip_with(
        "intercepts",
        "slopes",
        lambda a, b: (a == col("intercept")) & (b == col("slope")),
    )
    exceeds_tolerance = coalesce(
        finite_or_null(col("abs_error")) > max_error, lit(False)
    )
    return exceeds_tolerance & ~array_contains(matches_current_line, True)


def robust_price_sensitivity(
    ledger: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
    terms: MiningTerms = STANDARD_TERMS,
) -> DataFrame:
    """Fit a least absolute deviations (LAD) regression of profit on price for each reward era.

    Unlike least squares, LAD is robust to outliers such as manually edited amounts. An era needs
    two distinct prices. An infinite amount makes the error infinite but does not affect the fit.

    Groups of all sizes use the aggregate and iterative disaggregate algorithm (Park and Klabjan,
    2016). A fit to the cell means can only understate the error, giving a lower bound on the
    minimum, while its error over the original points gives an upper bound. Each iteration splits
    the cells along the latest line, and a group converges once its bounds are within tolerance.
    Termination is guaranteed because a line that splits no cell has equal bounds.
    """
    group_keys = [*keys, "era"]
    points = ledger.select(
        *keys,
        reward_era(terms=terms).alias("era"),
        col("btc_price_usd").alias("price"),
        col("gross_profit_usd").alias("profit"),
    ).filter((col("price") > 0) & col("profit").isNotNull())
    updated_history = {
        f"{name}s": array_append(f"{name}s", col(name))
        for name in ("intercept", "slope")
    }
    with staging(ledger.sparkSession) as stage:
        groups = points.groupBy(*group_keys).agg(
            count("*").alias("observations"),
            F.sum(F.abs("profit") * _RESOLUTION + _TOLERANCE_PER_ROW).alias("slack"),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
            array(regr_intercept("profit", "price")).alias("intercepts"),
            array(regr_slope("profit", "price")).alias("slopes"),
        )
        groups, converged_fits = (
            stage(groups.filter("lowest_price < highest_price")),
            [],
        )
        while True:
            fits = _refine_fit(points, groups, group_keys, stage)
            converged_fits.append(fits.filter(~_needs_refinement()))
            groups = (
                fits.filter(_needs_refinement())
                .withColumns(updated_history)
                .select(*groups.columns)
            )
            if groups.isEmpty():
                break
            pending_groups = groups.select(*group_keys)
            points = stage(
                broadcast_or_salted_join(
                    points, pending_groups, group_keys, ["price", "profit"], "left_semi"
                )
            )
        lines = reduce(DataFrame.unionByName, converged_fits)
        return checkpoint(
            lines.select(*group_keys, "observations", "intercept", "slope", "abs_error")
        )
