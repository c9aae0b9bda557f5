"""Daily revenue forecasts, with one time series per key.

A series has at most one value per date, so it is small enough to collect and aggregate as an array.
Dates with null revenue are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_min,
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    regr_avgx,
    regr_avgy,
    regr_slope,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    zip_with,
)

from rigbooks.cluster.distribution import repartition_for_explode
from rigbooks.functions import measures
from rigbooks.functions.arrays import array_sum
from rigbooks.functions.mining import block_reward
from rigbooks.operators.trends import MOVING_AVERAGE_DAYS
from rigbooks.terms import FLEET_KEY, STANDARD_TERMS, MiningTerms

HORIZON_DAYS = 180
BACKTEST_DAYS = 90

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 10))

# Relative tolerance within which two sums of squared errors are treated as equal.
_TIE_TOLERANCE = 1e-9

# Window size of the rolling median used to remove spikes.
_MEDIAN_WINDOW_SIZE = 3

# Half-width of the prediction interval, in standard deviations.
_BAND_STDDEVS = 2


def daily_revenue(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Return the total ``revenue`` per key and date, ignoring rows with null revenue."""
    revenue_rows = ledger.filter(col("daily_revenue_usd").isNotNull())
    return revenue_rows.groupBy(*keys, "date").agg(
        measures.total_revenue().alias("revenue")
    )


def _linear_trend_aggregates(revenue: Column) -> dict[str, Column]:
    """Return the aggregates for a least-squares fit, mean-centred for numerical stability."""
    day = unix_date("date")
    return {
        "slope_per_day": regr_slope(revenue, day),
        "mean_day": regr_avgx(revenue, day),
        "mean_revenue": regr_avgy(revenue, day),
    }


def _predict_trend_revenue() -> Column:
    days_from_mean = unix_date("date") - col("mean_day")
    return col("mean_revenue") + col("slope_per_day") * days_from_mean


def _explode_forecast_dates(fits: DataFrame, horizon_days: int) -> DataFrame:
    if horizon_days < 1:
        raise ValueError(f"The horizon must be at least one day, not {horizon_days}.")
    exploded = fits.withColumn("horizon", explode(sequence(lit(1), lit(horizon_days))))
    return exploded.withColumn("date", date_add("last_date", col("horizon")))


def revenue_forecast(
    ledger: DataFrame, keys: Sequence[str] = FLEET_KEY, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Extrapolate the linear trend of each series with at least two dates; it may go negative."""
    trend_aggs = _linear_trend_aggregates(col("revenue"))
    fits = (
        daily_revenue(ledger, keys)
        .groupBy(*keys)
        .agg(
            F.max("date").alias("last_date"),
            *(expr.alias(name) for name, expr in trend_aggs.items()),
        )
        .filter(col("slope_per_day").isNotNull())
    )
    return _explode_forecast_dates(
        repartition_for_explode(fits, keys), horizon_days
    ).select(
        *keys,
        "horizon",
        "date",
        _predict_trend_revenue().alias("forecast_revenue"),
        "slope_per_day",
    )


def forecast_backtest(
    ledger: DataFrame, keys: Sequence[str] = FLEET_KEY, test_days: int = BACKTEST_DAYS
) -> DataFrame:
    """Hold out each series' last ``test_days`` and compute the trend and moving-average MAE."""
    series_window = Window.partitionBy(*keys)
    day, revenue = col("date"), col("revenue")
    is_train = day <= col("cutoff")
    trend_columns = {
        name: expr.over(series_window)
        for name, expr in _linear_trend_aggregates(when(is_train, revenue)).items()
    }
    is_recent = is_train & (datediff("last_trained", day) < MOVING_AVERAGE_DAYS)

    def mean_absolute_error(forecast: Column) -> Column:
        return avg(when(~is_train, F.abs(revenue - forecast)))

    return (
        daily_revenue(ledger, keys)
        .withColumn("cutoff", date_sub(F.max(day).over(series_window), test_days))
        .withColumns(
            trend_columns
            | {"last_trained": F.max(when(is_train, day)).over(series_window)}
        )
        .withColumn("flat", avg(when(is_recent, revenue)).over(series_window))
        .groupBy(*keys, "cutoff")
        .agg(
            count_if(is_train).alias("train_days"),
            count_if(~is_train).alias("test_days"),
            mean_absolute_error(_predict_trend_revenue()).alias("trend_mae"),
            mean_absolute_error(col("flat")).alias("flat_mae"),
        )
        .filter(col("train_days") >= 2)
    )


def _collect_series(daily_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    sorted_points = sort_array(collect_list(struct("date", "revenue")))
    series = daily_totals.groupBy(*keys).agg(
        sorted_points["revenue"].alias("values"),
        count("*").alias("observations"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return repartition_for_explode(series, keys)


def _exponential_smoothing(alpha: Column) -> Column:
    def update_state(state: Column, value: Column) -> Column:
        error = value - state["level"]
        return struct(
            (state["level"] + alpha * error).alias("level"),
            (state["squared_errors"] + error * error).alias("squared_errors"),
        )

    initial_state = struct(
        get("values", 0).alias("level"), lit(0.0).alias("squared_errors")
    )
    return aggregate(
        "values",
        initial_state,
        update_state,
        lambda state: state.withField("alpha", alpha),
    )


def _fit_best_smoothing(series: DataFrame) -> DataFrame:
    """Add the best-fit ``alpha`` (lowest on ties), its final ``level`` and one-step ``rmse``."""
    sse_threshold = array_min("fits.squared_errors") * (1 + _TIE_TOLERANCE)
    best_fit = F.slice(
        F.filter("fits", lambda fit: fit["squared_errors"] <= sse_threshold), 1, 1
    )
    return (
        series.withColumn(
            "fits", transform(lit(list(SMOOTHING_WEIGHTS)), _exponential_smoothing)
        )
        .select(*series.columns, inline(best_fit))
        .withColumn("rmse", sqrt(try_divide("squared_errors", col("observations") - 1)))
    )


def revenue_smoothing(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Forecast the next value by exponential smoothing for series with at least three values."""
    series = _collect_series(daily_revenue(ledger, keys), keys).filter(
        col("observations") >= 3
    )
    return _fit_best_smoothing(series).select(
        *keys, "observations", "alpha", col("level").alias("forecast_revenue"), "rmse"
    )


def _median_filter(array_col: str) -> Column:
    """Apply a centred rolling median, using the nearest full window at each end of the array."""
    last_start = size(array_col) - _MEDIAN_WINDOW_SIZE + 1

    def window_median(_: Column, index: Column) -> Column:
        start = least(
            greatest(index + 1 - _MEDIAN_WINDOW_SIZE // 2, lit(1)), last_start
        )
        return get(
            sort_array(F.slice(array_col, start, _MEDIAN_WINDOW_SIZE)),
            _MEDIAN_WINDOW_SIZE // 2,
        )

    return when(last_start >= 1, transform(array_col, window_median)).otherwise(
        col(array_col)
    )


def _variance_per_step(array_col: str) -> Column:
    """Estimate the per-step variance of log returns for a median-filtered series.

    Values are compared at a lag of one median window, so their windows do not overlap.
    """
    lag = least(size(array_col) - 1, lit(_MEDIAN_WINDOW_SIZE))
    lead_values = F.slice(array_col, lag + 1, size(array_col))
    squared_log_returns = array_compact(
        zip_with(array_col, lead_values, lambda a, b: log(try_divide(b, a)) ** 2)
    )
    return try_divide(array_sum(squared_log_returns), size(squared_log_returns) * lag)


def forecast_curve(
    ledger: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
    horizon_days: int = HORIZON_DAYS,
    terms: MiningTerms = STANDARD_TERMS,
) -> DataFrame:
    """Return a forecast for charting, with a prediction interval that widens with the horizon.

    Halvings are known in advance and need no forecast. Revenue is therefore normalized by the block
    reward, median-filtered to remove isolated spikes such as a duplicated day, smoothed, and then
    multiplied by each future date's reward.

    The interval assumes that revenue keeps its historical volatility. It does not account for new
    machines, so its coverage is about 90%. The bounds are null for a series with fewer than two
    positive values.
    """
    reward = block_reward(terms=terms)
    normalized_revenue = daily_revenue(ledger, keys).withColumn(
        "revenue", try_divide("revenue", reward)
    )
    steps_per_day = try_divide(
        col("observations") - 1, datediff("last_date", "first_date")
    )
    series = (
        _collect_series(normalized_revenue, keys)
        .withColumn("values", _median_filter("values"))
        .withColumn("daily_variance", _variance_per_step("values") * steps_per_day)
    )
    forecast = col("level") * reward
    interval_factor = exp(_BAND_STDDEVS * sqrt(col("daily_variance") * col("horizon")))
    bounds = (forecast / interval_factor, forecast * interval_factor)
    return _explode_forecast_dates(_fit_best_smoothing(series), horizon_days).select(
        *keys,
        "horizon",
        "date",
        forecast.alias("forecast_revenue"),
        least(*bounds).alias("lower_bound"),
        greatest(*bounds).alias("upper_bound"),
    )
