"""Weighted least absolute deviations (median) regression over array columns."""

import sys
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so that Python workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOLERANCE = 1e-9


class _Tangent(NamedTuple):
    """A lower bound on the error as a linear function of the slope, exact at one slope."""

    height: float
    gradient: float
    median_residual: float


def fit_median_line(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray
) -> tuple[float, float, float]:
    """Return the intercept, the slope and the weighted sum of absolute residuals.

    For a given slope, the optimal intercept is the weighted median residual, and the remaining
    error is convex in the slope. A cutting-plane search brackets the minimum between a decreasing
    and an increasing tangent, and replaces one with the tangent at their intersection until the
    gap closes. If they intersect at either one's point of tangency, that slope is optimal, so
    every iteration either terminates or narrows the bracket.
    """
    x_mean = np.average(x, weights=weight)
    x = x - x_mean
    half_weight = weight.sum() / 2

    def compute_tangent(residual: np.ndarray) -> _Tangent:
        order = np.argsort(residual)
        cum_weight = np.cumsum(weight[order])
        signed_weight = (
            2 * np.clip(cum_weight - half_weight, 0, weight[order]) - weight[order]
        )
        median = residual[order[np.searchsorted(cum_weight, half_weight)]]
        return _Tangent(signed_weight @ y[order], -(signed_weight @ x[order]), median)

    # At slopes of minus and plus infinity, the order of the residuals depends only on x.
    left = compute_tangent(x)
    right = compute_tangent(-x)
    candidates = []
    min_slope = -np.inf
    max_slope = np.inf
    while True:
        gradient_diff = right.gradient - left.gradient
        slope = (
            (left.height - right.height) / gradient_diff if gradient_diff > 0 else 0.0
        )
        residual = y - slope * x
        tangent = compute_tangent(residual)
        error = weight @ np.abs(residual - tangent.median_residual)
        candidates.append((tangent.median_residual - slope * x_mean, slope, error))
        gap = error - (left.height + left.gradient * slope)
        if gap <= _TOLERANCE * (1 + error) or not min_slope < slope < max_slope:
            return min(candidates, key=lambda candidate: candidate[-1])
        if tangent.gradient < 0:
            left, min_slope = tangent, slope
        else:
            right, max_slope = tangent, slope


def _fit_median_line_batch(
    x: pd.Series, y: pd.Series, weight: pd.Series
) -> pd.DataFrame:
    return pd.DataFrame(
        map(fit_median_line, x, y, weight), columns=["intercept", "slope", "error"]
    )


def fit_median_line_column(
    x: Column | str, y: Column | str, weight: Column | str
) -> Column:
    """Apply :func:`fit_median_line` per row, returning a struct of intercept, slope and error."""
    return pandas_udf(
        _fit_median_line_batch, "intercept double, slope double, error double"
    )(x, y, weight)
