"""Unrounded fleet-level valuations, including days with no network reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, trunc, try_divide, when

from rigbooks.cluster.distribution import (
    expand_by_periods,
    first_row_per_key,
    broadcast_or_salted_join,
)
from rigbooks.functions.mining import daily_kwh
from rigbooks.functions.numeric import to_indicator
from rigbooks.functions.periods import year_and_month
from rigbooks.operators.inventory import fleet_totals, planned_units_by_model
from rigbooks.operators.market import (
    coins_per_ths,
    daily_difficulty,
    latest_net_yield,
    filter_valid_prices,
    join_difficulty_asof,
)
from rigbooks.terms import FLEET_KEY, STANDARD_TERMS, MiningTerms


def _daily_electricity_cost(watts: Column | str = "total_watts") -> Column:
    return daily_kwh(watts) * col("tariff")


def gap_filled_monthly_profit(
    miners: DataFrame,
    prices: DataFrame,
    network: DataFrame,
    terms: MiningTerms = STANDARD_TERMS,
) -> DataFrame:
    """Compute each fleet's monthly profit over all days with a price, forward-filling difficulty.

    Earnings are proportional to hashrate, so daily values are pre-aggregated by month for 1 TH/s
    and fleets are joined only to the monthly rows.
    """
    daily_btc_per_ths = coins_per_ths(terms)
    monthly_yields = (
        join_difficulty_asof(filter_valid_prices(prices), daily_difficulty(network))
        .groupBy(trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("days"),
            count_if(col("read_on") < col("date")).alias("carried_days"),
            F.sum(daily_btc_per_ths).alias("coins_per_ths"),
            F.sum(daily_btc_per_ths * col("btc_price_usd")).alias("revenue_per_ths"),
        )
    )
    revenue = col("total_ths") * col("revenue_per_ths")
    cost = _daily_electricity_cost() * col("days") + revenue * terms.fee_rate
    return expand_by_periods(
        fleet_totals(miners), monthly_yields, FLEET_KEY, on="month_start"
    ).select(
        *FLEET_KEY,
        *year_and_month("month_start"),
        "days",
        "carried_days",
        (col("total_ths") * col("coins_per_ths")).alias("btc_mined"),
        revenue.alias("total_revenue"),
        cost.alias("total_cost"),
        (revenue - cost).alias("gross_profit"),
    )


def compute_daily_fleet_profit(
    fleets: DataFrame, market_days: DataFrame, terms: MiningTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute revenue, cost and profit from fleet totals for each day with a price and difficulty."""
    revenue = col("total_ths") * coins_per_ths(terms) * col("btc_price_usd")
    cost = _daily_electricity_cost() + revenue * terms.fee_rate
    return expand_by_periods(fleets, market_days, FLEET_KEY).select(
        *FLEET_KEY,
        "date",
        "btc_price_usd",
        "difficulty",
        revenue.alias("revenue"),
        cost.alias("cost"),
        (revenue - cost).alias("profit"),
        to_indicator(revenue - cost > 0).alias("is_profitable"),
    )


def purchase_plan_impact(
    plans: DataFrame, catalogue: DataFrame, miners: DataFrame, market: DataFrame
) -> DataFrame:
    """Compute each fleet's planned added capacity and its latest daily profit before and after.

    New miners are assumed to run at their rated specs and the fleet's mean tariff.
    """
    added_capacity = (
        planned_units_by_model(plans, catalogue)
        .groupBy(*FLEET_KEY)
        .agg(
            F.sum("units").alias("added_units"),
            F.sum(col("units") * col("hashrate_th")).alias("added_ths"),
            F.sum(col("units") * col("power_w")).alias("added_watts"),
        )
    )
    ths = col("total_ths")
    watts = col("total_watts")
    net_yield = col("net_yield")
    planned_profit = (ths + col("added_ths")) * net_yield - _daily_electricity_cost(
        watts + col("added_watts")
    )
    return (
        added_capacity.join(fleet_totals(miners), list(FLEET_KEY), "left")
        .withColumn("net_yield", latest_net_yield(market))
        .select(
            *added_capacity.columns,
            (ths * net_yield - _daily_electricity_cost()).alias("current_daily_profit"),
            planned_profit.alias("planned_daily_profit"),
        )
    )


def hardware_payback(
    plans: DataFrame,
    catalogue: DataFrame,
    price_list: DataFrame,
    miners: DataFrame,
    market: DataFrame,
) -> DataFrame:
    """Compute the payback period in days for each purchase plan line.

    Uses each model's most recent list price as of the latest market date, taking the lowest on ties.
    Miners are assumed to run at their rated specs and the fleet's mean tariff, with earnings fixed
    at that date's level. Payback is null for unprofitable lines, as is any metric with null inputs.
    """
    latest_market_date = market.agg(F.max("date")).scalar()
    valid_prices = price_list.filter(
        (col("unit_price_usd") > 0) & (col("valid_from") <= latest_market_date)
    )
    latest_prices = first_row_per_key(
        valid_prices, ["model"], [desc("valid_from"), "unit_price_usd"]
    )
    models = catalogue.join(latest_prices, "model", "left")
    plan_lines = broadcast_or_salted_join(
        plans.filter(col("units") > 0), models, ["model"], ["plan_id"]
    )
    tariffs = fleet_totals(miners).select(*FLEET_KEY, "tariff")
    cost = col("units") * col("unit_price_usd")
    profit = col("units") * (
        col("hashrate_th") * col("net_yield") - _daily_electricity_cost("power_w")
    )
    return (
        broadcast_or_salted_join(plan_lines, tariffs, FLEET_KEY, ["plan_id"], "left")
        .withColumn("net_yield", latest_net_yield(market))
        .select(
            *("plan_id", "fleet_id", "model", "units", "unit_price_usd"),
            cost.alias("purchase_cost"),
            profit.alias("daily_profit"),
            when(profit > 0, try_divide(cost, profit)).alias("payback_days"),
        )
    )
