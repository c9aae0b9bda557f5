"""What-if analyses that revalue daily averages at different BTC prices and electricity tariffs.

The ledger is first aggregated to one row of daily averages per key. That row is then exploded
along the scenario axes, so the grid is never joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from rigbooks.cluster.distribution import (
    broadcast_or_salted_join,
    repartition_for_explode,
)
from rigbooks.cluster.folders import checkpoint
from rigbooks.functions import measures
from rigbooks.functions.numeric import (
    commercial_cents,
    null_safe_subtract,
    exact_mean,
    exact_sum,
    to_indicator,
    divide_or_zero,
    rounded,
)
from rigbooks.functions.periods import year_and_month
from rigbooks.operators.pages import evaluate_measures
from rigbooks.operators.subtotals import get_aggregates
from rigbooks.terms import DAYS_PER_YEAR, FLEET_KEY, STANDARD_TERMS, MiningTerms

# Grid axes and slider defaults, in USD per BTC and cents per kWh.
SENSITIVITY_PRICES = range(20_000, 100_001, 5_000)
SENSITIVITY_CENTS = range(3, 11)
CURVE_PRICES = range(10_000, 100_001, 5_000)
SLIDER_PRICES = range(10_000, 100_001, 1_000)
SLIDER_CENTS = range(2, 13)
DEFAULT_PRICE = 30_000
DEFAULT_CENTS = 5

# Maps each market scenario to its BTC price, in display order.
MARKET_SCENARIOS = {"Bear Market": 20_000, "Base Case": 40_000, "Bull Market": 80_000}

# Maps each bar in the scenario chart to its metric column, in display order.
BAR_COLUMNS = {
    "Revenue": "daily_revenue",
    "Cost": "elec_cost",
    "Profit": "daily_profit",
}

SCENARIO_METRICS = (
    "daily_revenue",
    "elec_cost",
    "daily_profit",
    "margin_pct",
    "breakeven_price",
    "annual_profit",
)

_DAILY_AVERAGE_MEASURES = (measures.avg_daily_btc, measures.avg_daily_kwh)
_ALL_YEARS = "all"


def daily_averages(
    ledger: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
    where: Column | str | None = None,
) -> DataFrame:
    """Compute average daily BTC mined and energy used per key, over rows matching ``where``."""
    return evaluate_measures(ledger, _DAILY_AVERAGE_MEASURES, keys, where)


def _explode_values(values: Iterable[int]) -> Column:
    return explode(lit(list(values)).cast("array<bigint>"))


def _build_scenario_grid(
    averages_df: DataFrame,
    keys: Sequence[str],
    prices: Iterable[int],
    cents: Iterable[int],
) -> DataFrame:
    grid_df = repartition_for_explode(averages_df, keys).withColumn(
        "btc_price", _explode_values(prices)
    )
    return grid_df.withColumn("elec_rate_cents", _explode_values(cents))


def with_scenario_metrics(
    df: DataFrame, terms: MiningTerms = STANDARD_TERMS
) -> DataFrame:
    """Add :data:`SCENARIO_METRICS` to daily averages with ``btc_price`` and ``elec_rate_cents``.

    The metrics handle nulls the same way as measures. The break-even price applies the fee rate
    as a markup on the electricity cost, so it does not depend on the BTC price.
    """
    revenue, elec_cost, profit = map(col, SCENARIO_METRICS[:3])
    base_metrics = {
        "daily_revenue": col("btc_price") * col("avg_daily_btc"),
        "elec_cost": col("avg_daily_kwh") * (col("elec_rate_cents") / 100),
    }
    profit_expr = null_safe_subtract(
        revenue, elec_cost, revenue * terms.pool_rate, revenue * terms.other_rate
    )
    derived_metrics = {
        "margin_pct": divide_or_zero(profit, revenue) * 100,
        "breakeven_price": divide_or_zero(
            elec_cost * (1 + terms.fee_rate), "avg_daily_btc"
        ),
        "annual_profit": profit * DAYS_PER_YEAR,
    }
    return (
        df.withColumns(base_metrics)
        .withColumn("daily_profit", profit_expr)
        .withColumns(derived_metrics)
    )


def breakeven_sensitivity(
    ledger: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
    prices: Iterable[int] = SENSITIVITY_PRICES,
    cents: Iterable[int] = SENSITIVITY_CENTS,
    terms: MiningTerms = STANDARD_TERMS,
) -> DataFrame:
    """Build the published grid of daily profit by BTC price and tariff, rounding only the output.

    The break-even price is the cost per BTC, with fees calculated at the grid price. ``ledger``
    can also be the monthly subtotals.
    """
    aggs = get_aggregates(ledger)
    averages_df = ledger.groupBy(*keys).agg(
        aggs.mean("btc_mined_daily").alias("avg_daily_btc"),
        aggs.mean("daily_power_kwh").alias("avg_daily_kwh"),
    )
    btc_mined = col("avg_daily_btc")
    tariff = col("elec_rate_cents") / 100
    revenue = col("btc_price") * btc_mined
    cost = (
        col("avg_daily_kwh") * tariff
        + revenue * terms.pool_rate
        + revenue * terms.other_rate
    )
    profit = revenue - cost
    margin = when(revenue == 0, 0.0).otherwise(try_divide(profit, revenue) * 100)
    breakeven = when(btc_mined == 0, 0.0).otherwise(try_divide(cost, btc_mined))
    return _build_scenario_grid(averages_df, keys, prices, cents).select(
        *keys,
        "btc_price",
        tariff.alias("electricity_cost_kwh"),
        rounded(revenue).alias("daily_revenue"),
        rounded(cost).alias("daily_cost"),
        rounded(profit).alias("daily_profit"),
        rounded(margin, 1).alias("margin_pct"),
        rounded(breakeven).alias("breakeven_price"),
        to_indicator(profit > 0).alias("is_profitable"),
    )


def what_if_grid(
    ledger: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
    prices: Iterable[int] = SLIDER_PRICES,
    cents: Iterable[int] = SLIDER_CENTS,
    where: Column | str | None = None,
    terms: MiningTerms = STANDARD_TERMS,
) -> DataFrame:
    """Compute scenario metrics for every price and tariff pair, over rows matching ``where``."""
    grid_df = _build_scenario_grid(
        daily_averages(ledger, keys, where), keys, prices, cents
    )
    return with_scenario_metrics(grid_df, terms).select(
        *keys, "btc_price", "elec_rate_cents", *SCENARIO_METRICS
    )


def profit_curve(
    ledger: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
    prices: Iterable[int] = CURVE_PRICES,
    cents: Iterable[int] = SLIDER_CENTS,
    terms: MiningTerms = STANDARD_TERMS,
) -> DataFrame:
    """Compute daily profit by BTC price for each tariff. Slicer filters do not apply."""
    return what_if_grid(ledger, keys, prices, cents, terms=terms).select(
        *keys,
        "btc_price",
        "elec_rate_cents",
        col("daily_profit").alias("profit_at_price"),
    )


def _explode_mapping(
    mapping: Mapping[str, Column], label_col: str, value_col: str
) -> Column:
    """Explode a row into one row per mapping entry, with its name, ``sort_order`` and value."""
    entries = (
        struct(
            lit(name).alias(label_col),
            lit(order).alias("sort_order"),
            column.alias(value_col),
        )
        for order, (name, column) in enumerate(mapping.items(), start=1)
    )
    return inline(array(*entries))


def named_scenarios(
    ledger: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
    market_prices: Mapping[str, int | None] = MARKET_SCENARIOS,
    cents: Iterable[int] = SLIDER_CENTS,
    terms: MiningTerms = STANDARD_TERMS,
) -> DataFrame:
    """Compute revenue and profit per market scenario and tariff. Slicer filters do not apply.

    Annual profit is derived from the rounded daily profit so that the displayed values agree.
    """
    prices = {name: lit(price).cast("bigint") for name, price in market_prices.items()}
    grid_df = (
        repartition_for_explode(daily_averages(ledger, keys), keys)
        .select("*", _explode_mapping(prices, "scenario", "btc_price"))
        .withColumn("elec_rate_cents", _explode_values(cents))
    )
    profit = commercial_cents(col("daily_profit"))
    return with_scenario_metrics(grid_df, terms).select(
        *keys,
        "scenario",
        "sort_order",
        "btc_price",
        "elec_rate_cents",
        commercial_cents(col("daily_revenue")).alias("scenario_revenue"),
        profit.alias("scenario_profit"),
        (profit * DAYS_PER_YEAR).alias("scenario_annual"),
    )


def scenario_bars(
    ledger: DataFrame,
    keys: Sequence[str] = (*FLEET_KEY, "year"),
    price: int = DEFAULT_PRICE,
    cents: int = DEFAULT_CENTS,
    terms: MiningTerms = STANDARD_TERMS,
) -> DataFrame:
    """Build one scenario's bar chart rows. Cost is electricity only; Profit also deducts fees."""
    input_cols = {"btc_price": lit(price), "elec_rate_cents": lit(cents)}
    metrics_df = with_scenario_metrics(
        daily_averages(ledger, keys).withColumns(input_cols), terms
    )
    bars = {name: col(metric) for name, metric in BAR_COLUMNS.items()}
    return metrics_df.select(*keys, _explode_mapping(bars, "category", "bar_value"))


def _year_key(col_name: str) -> Column:
    return coalesce(col(col_name).cast("string"), lit(_ALL_YEARS))


def saved_scenario_results(
    scenarios: DataFrame, ledger: DataFrame, terms: MiningTerms = STANDARD_TERMS
) -> DataFrame:
    """Evaluate every saved scenario, using the default for a null price or tariff.

    The scenario metrics use the saved ``base_year``. ``profit_at_price`` is a point on the profit
    curve instead: it covers all years and is null unless the scenario specifies a price.
    """
    rollup_df = evaluate_measures(
        ledger, _DAILY_AVERAGE_MEASURES, ["fleet_id", "year"], totals_by=FLEET_KEY
    )
    averages_df = checkpoint(rollup_df.withColumn("year", _year_key("year")))

    def evaluate_for_year(df: DataFrame, year: Column) -> DataFrame:
        keyed_df = df.withColumn("year", year)
        joined_df = broadcast_or_salted_join(
            keyed_df, averages_df, ["fleet_id", "year"], ["scenario_id"], "left"
        )
        return with_scenario_metrics(joined_df, terms)

    filled_df = scenarios.withColumn("has_price", col("btc_price").isNotNull()).fillna(
        {"btc_price": DEFAULT_PRICE, "elec_rate_cents": DEFAULT_CENTS}
    )
    curve_df = evaluate_for_year(filled_df, lit(_ALL_YEARS)).select(
        *scenarios.columns,
        when(col("has_price"), col("daily_profit")).alias("profit_at_price"),
    )
    return evaluate_for_year(curve_df, _year_key("base_year")).select(
        "scenario_id", "fleet_id", "scenario", *SCENARIO_METRICS, "profit_at_price"
    )


def tariff_shock(
    ledger: DataFrame, keys: Sequence[str] = FLEET_KEY, increase: float = 0.01
) -> DataFrame:
    """Compute the daily cost of a tariff increase and the number of days it makes unprofitable."""
    profit = col("gross_profit_usd")
    # Floating-point tolerance: a profit equal to the extra cost in decimal may exceed it as a double.
    extra_cost = col("daily_power_kwh") * increase * (1 + 2.0**-50)
    avg_profit = exact_mean("gross_profit_usd")
    profit_change = 0.0 - increase * measures.avg_daily_kwh()
    return ledger.groupBy(*keys).agg(
        avg_profit.alias("avg_daily_profit"),
        profit_change.alias("daily_profit_change"),
        (avg_profit + profit_change).alias("shocked_daily_profit"),
        count_if((profit > 0) & (profit <= extra_cost)).alias("days_wiped_out"),
    )


def breakeven_limits(
    ledger: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
    terms: MiningTerms = STANDARD_TERMS,
) -> DataFrame:
    """Compute the price, tariff and difficulty increase at which each month's profit is zero.

    Also returns the two conventional break-even prices, which are approximate because fees scale
    with the price. Rows with a null in any required column are dropped so that all sums cover the
    same days.
    """
    required_cols = [
        "btc_mined_daily",
        "daily_revenue_usd",
        "daily_power_kwh",
        "daily_elec_cost_usd",
        "total_cost_usd",
    ]
    btc_mined, revenue, kwh, elec_cost, total_cost = map(exact_sum, required_cols)
    net_revenue = revenue * terms.net_share
    return (
        ledger.dropna(subset=required_cols)
        .groupBy(*keys, *year_and_month())
        .agg(
            count("*").alias("days"),
            try_divide(total_cost, btc_mined).alias("booked_breakeven"),
            try_divide(elec_cost * (1 + terms.fee_rate), btc_mined).alias(
                "markup_breakeven"
            ),
            try_divide(elec_cost, btc_mined * terms.net_share).alias(
                "zero_profit_price"
            ),
            try_divide(net_revenue, kwh).alias("zero_profit_tariff"),
            ((try_divide(net_revenue, elec_cost) - 1) * 100).alias(
                "difficulty_headroom_pct"
            ),
        )
    )
