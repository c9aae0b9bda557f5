"""Time series measures: cumulative profit, moving averages, period comparisons and loss streaks.

Each aggregates the ledger by day or month first, so window partitions are bounded by the number of
periods regardless of a fleet's row count. Missing dates are skipped, never filled with zero.

To restrict the data used, filter the input ledger. To view a date range while still including
earlier history in the calculation, filter the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    lit,
    unix_date,
    when,
    year,
)

from rigbooks.cluster.distribution import first_row_per_key
from rigbooks.functions import measures
from rigbooks.functions.numeric import (
    null_safe_subtract,
    exact_sum,
    exact_sum_over,
    divide_or_zero,
    rounded,
)
from rigbooks.functions.periods import epoch_month, month_index, quarter_label
from rigbooks.operators.pages import evaluate_measures
from rigbooks.terms import FLEET_KEY

MOVING_AVERAGE_DAYS = 30


def daily_totals(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Compute revenue, cost and gross profit for each date with data. Supports streaming input."""
    daily_df = ledger.groupBy(*keys, "date").agg(
        *measures.to_agg_columns(measures.total_revenue, measures.total_cost)
    )
    return daily_df.withColumn(
        "gross_profit", null_safe_subtract("total_revenue", "total_cost")
    )


def cumulative_profit(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Compute lifetime and year-to-date cumulative profit for each date."""
    lifetime_window = Window.partitionBy(*keys).orderBy("year", "date")
    ytd_window = Window.partitionBy(*keys, "year").orderBy("date")
    return (
        daily_totals(ledger, keys)
        .withColumn("year", year("date"))
        .withColumn(
            "cumulative_profit", exact_sum_over("gross_profit", lifetime_window)
        )
        .withColumn(
            "year_cumulative_profit", exact_sum_over("gross_profit", ytd_window)
        )
        .drop("total_revenue", "total_cost", "year")
    )


def with_moving_averages(
    daily_df: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
    window_days: int = MOVING_AVERAGE_DAYS,
) -> DataFrame:
    """Add trailing averages over ``window_days`` calendar days to :func:`daily_totals` output."""
    window = Window.partitionBy(*keys).orderBy("day").rangeBetween(1 - window_days, 0)
    averages = {
        "window_days": count("*").over(window),
        f"revenue_{window_days}d_ma": avg("total_revenue").over(window),
        f"profit_{window_days}d_ma": avg("gross_profit").over(window),
    }
    return (
        daily_df.withColumn("day", unix_date("date")).withColumns(averages).drop("day")
    )


def moving_averages(
    ledger: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
    window_days: int = MOVING_AVERAGE_DAYS,
) -> DataFrame:
    """Compute daily revenue and profit with their moving averages, weighting each date equally."""
    averages_df = with_moving_averages(daily_totals(ledger, keys), keys, window_days)
    return averages_df.drop("total_cost", "window_days")


def _revenue_change_pct(revenue_col: str) -> Column:
    return (
        divide_or_zero(
            null_safe_subtract(revenue_col, "prior_revenue"), "prior_revenue"
        )
        * 100
    )


def _with_prior_period_change(
    df: DataFrame, window: WindowSpec, output_col: str
) -> DataFrame:
    prior = F.max("total_revenue").over(window.rangeBetween(-1, -1))
    return df.withColumn("prior_revenue", prior).withColumn(
        output_col, _revenue_change_pct("total_revenue")
    )


def revenue_month_over_month(
    ledger: DataFrame, keys: Sequence[str] = FLEET_KEY
) -> DataFrame:
    """Compute the revenue change from the previous calendar month, or 0% if it had no revenue."""
    monthly_df = evaluate_measures(
        ledger, [measures.total_revenue], [*keys, "year", "month"]
    )
    window = Window.partitionBy(*keys).orderBy(month_index())
    return _with_prior_period_change(monthly_df, window, "revenue_mom_pct")


def revenue_year_over_year(
    ledger: DataFrame, keys: Sequence[str] = FLEET_KEY
) -> DataFrame:
    """Compute year-over-year revenue change per month and per year. Yearly rows have a null month."""
    year_keys = [*keys, "year"]
    periods_df = evaluate_measures(
        ledger, [measures.total_revenue], [*year_keys, "month"], totals_by=year_keys
    )
    window = Window.partitionBy(*keys, "month").orderBy("year")
    return _with_prior_period_change(periods_df, window, "revenue_yoy_pct")


def quarter_time_measures(
    ledger: DataFrame, keys: Sequence[str] = FLEET_KEY
) -> DataFrame:
    """Compute each date's cumulative profit and month-over-month revenue change within its quarter.

    Cumulative profit resets each quarter, and the first month of a quarter has no prior month.
    """
    quarter_window = Window.partitionBy(*keys, "quarter")
    month_window = quarter_window.orderBy("month")
    window_sums = {
        "cumulative_profit": exact_sum_over(
            "gross_profit", quarter_window.orderBy("month", "date")
        ),
        "month_revenue": exact_sum_over(
            "total_revenue", month_window.rangeBetween(0, 0)
        ),
        "prior_revenue": exact_sum_over(
            "total_revenue", month_window.rangeBetween(-1, -1)
        ),
    }
    return (
        daily_totals(ledger, keys)
        .withColumns({"quarter": quarter_label(), "month": epoch_month()})
        .withColumns(window_sums)
        .select(
            *keys,
            "quarter",
            "date",
            *window_sums,
            _revenue_change_pct("month_revenue").alias("revenue_mom_pct"),
        )
    )


def loss_streaks(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Find each streak of consecutive unprofitable dates, with its total loss and recovery date.

    Missing dates and dates with a null profit neither extend nor end a streak. Two unprofitable
    dates belong to the same streak if and only if they share the same next profitable date.
    """
    daily_df = ledger.groupBy(*keys, "date").agg(
        exact_sum("gross_profit_usd").alias("profit")
    )
    lookahead_window = Window.partitionBy(*keys).orderBy(desc("date"))
    recovery_date = F.min(when(col("profit") > 0, col("date"))).over(lookahead_window)
    return (
        daily_df.withColumn("recovery_date", recovery_date)
        .filter(col("profit") <= 0)
        .groupBy(*keys, "recovery_date")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("days"),
            exact_sum("profit").alias("total_profit"),
        )
        .select(
            *keys, "start_date", "end_date", "days", "total_profit", "recovery_date"
        )
    )


def profit_drawdowns(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Compute the maximum drawdown of cumulative booked profit, i.e. the cash reserve required.

    The balance starts at 0, so a fleet that loses from its first day has a null ``peak_date``.
    Fleets with no drawdown are omitted. ``recovery_date`` is the first date on which the balance
    regains its peak, or null if it never does.
    """
    daily_df = ledger.groupBy(*keys, "date").agg(
        exact_sum("gross_profit_usd").alias("profit")
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("date")
    lookahead_window = Window.partitionBy(*keys).orderBy(desc("date"))
    running_peak = greatest(F.max("balance").over(cumulative_window), lit(0.0))
    date_at_peak = when(col("drawdown") == 0, col("date"))
    date_cols = {
        "peak_date": F.max(date_at_peak).over(cumulative_window),
        "trough_date": col("date"),
        "recovery_date": F.min(date_at_peak).over(lookahead_window),
    }
    drawdowns_df = (
        daily_df.dropna(subset="profit")
        .withColumn("balance", exact_sum_over("profit", cumulative_window))
        .withColumn("drawdown", rounded(running_peak - col("balance")))
        .withColumns(date_cols)
        .filter(col("drawdown") > 0)
    )
    return first_row_per_key(drawdowns_df, keys, [desc("drawdown"), "date"]).select(
        *keys, "drawdown", *date_cols
    )
