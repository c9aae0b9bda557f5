"""Dashboard measures: aggregates over the master table, valid under any filter or grouping.

Measures are unrounded. A measure with no input values is null, a null operand in a subtraction is
treated as 0, and a ratio with a zero or null denominator is 0. Any function that returns an
aggregate column can be used alongside them in :func:`rigbooks.operators.pages.evaluate_measures`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rigbooks.functions.numeric import (
    null_safe_subtract,
    exact_mean,
    exact_sum,
    divide_or_zero,
)

Measure = Callable[[], Column]


def to_agg_columns(*measures: Measure) -> list[Column]:
    """Return the measures as aggregate columns, each aliased to its function name."""
    return [measure().alias(measure.__name__) for measure in measures]


def total_revenue() -> Column:
    """Return total revenue, valuing coins at the price on the day they were mined."""
    return exact_sum("daily_revenue_usd")


def total_cost() -> Column:
    """Return the total booked cost, which may differ from its components after manual edits."""
    return exact_sum("total_cost_usd")


def gross_profit() -> Column:
    """Return revenue minus cost. The booked daily profit is not used."""
    return null_safe_subtract(total_revenue(), total_cost())


def overall_margin_pct() -> Column:
    """Return total profit as a percentage of total revenue, so days are weighted by revenue."""
    return divide_or_zero(gross_profit(), total_revenue()) * 100


def total_btc_mined() -> Column:
    """Return the total BTC mined."""
    return exact_sum("btc_mined_daily")


def profitable_days() -> Column:
    """Count the rows flagged as profitable. Returns null rather than 0 if there are none."""
    return F.sum(when(col("is_profitable") == 1, 1))


def avg_btc_price() -> Column:
    """Return the mean BTC price."""
    return exact_mean("btc_price_usd")


def avg_breakeven_price() -> Column:
    """Return the mean daily break-even price (cost per BTC)."""
    return exact_mean("breakeven_btc_price")


def breakeven_gap_pct() -> Column:
    """Return the percentage by which the mean price exceeds the mean break-even price."""
    breakeven = avg_breakeven_price()
    return (
        divide_or_zero(null_safe_subtract(avg_btc_price(), breakeven), breakeven) * 100
    )


def annualized_roi_pct() -> Column:
    """Return the mean annualized ROI on daily operating cost, excluding hardware."""
    return exact_mean("roi_annualized_pct")


def profit_margin_pct() -> Column:
    """Return the unweighted mean of the daily profit margins."""
    return exact_mean("profit_margin_pct")


def total_electricity_cost() -> Column:
    """Return the total electricity cost."""
    return exact_sum("daily_elec_cost_usd")


def total_pool_fees() -> Column:
    """Return the total mining pool fees."""
    return exact_sum("pool_fee_usd")


def total_other_opex() -> Column:
    """Return total operating costs other than electricity and pool fees."""
    return exact_sum("opex_other_usd")


def electricity_pct_of_cost() -> Column:
    """Return electricity cost as a percentage of total cost."""
    return divide_or_zero(total_electricity_cost(), total_cost()) * 100


def cost_per_btc_mined() -> Column:
    """Return total cost divided by total BTC mined."""
    return divide_or_zero(total_cost(), total_btc_mined())


def avg_daily_btc() -> Column:
    """Return the mean BTC mined per day."""
    return exact_mean("btc_mined_daily")


def avg_daily_kwh() -> Column:
    """Return the mean daily energy consumption in kWh."""
    return exact_mean("daily_power_kwh")


def avg_daily_elec_cost() -> Column:
    """Return the mean daily electricity cost."""
    return exact_mean("daily_elec_cost_usd")


def avg_electricity_rate() -> Column:
    """Return the mean electricity rate, not weighted by consumption."""
    return exact_mean("avg_elec_cost_kwh")


def revenue_per_kwh() -> Column:
    """Return the mean of the daily revenue per kWh."""
    return exact_mean("revenue_per_kwh")
