"""Daily profit and loss model, computed from fleet totals and daily market data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide

from rigbooks.cluster.distribution import (
    expand_by_periods,
    broadcast_or_salted_join,
    salted_many_to_many_join,
)
from rigbooks.functions.mining import WATTS_PER_MEGAWATT, block_reward, expected_blocks
from rigbooks.functions.numeric import to_indicator, percent_of, percent_above, rounded
from rigbooks.functions.periods import calendar_labels
from rigbooks.operators.inventory import fleet_totals
from rigbooks.sources.schemas import MASTER_COLUMNS
from rigbooks.terms import DAYS_PER_YEAR, FLEET_KEY, STANDARD_TERMS, MiningTerms


def with_output(days: DataFrame, terms: MiningTerms = STANDARD_TERMS) -> DataFrame:
    """Add the expected blocks and BTC mined by ``total_ths`` at each day's difficulty."""
    block_columns = {
        "block_reward_btc": block_reward(terms=terms),
        "blocks_per_day_expected": expected_blocks("total_ths"),
    }
    btc_mined = col("blocks_per_day_expected") * col("block_reward_btc")
    return days.withColumns(block_columns).withColumn("btc_mined_daily", btc_mined)


def with_power(days: DataFrame) -> DataFrame:
    """Add the daily energy consumption from ``total_watts`` and its cost at ``tariff``."""
    with_consumption = days.withColumn(
        "daily_power_kwh", rounded(col("total_watts") * 24 / 1000)
    )
    electricity_cost = rounded(col("daily_power_kwh") * col("tariff"))
    return with_consumption.withColumn("daily_elec_cost_usd", electricity_cost)


def sum_cost_components() -> Column:
    """Return the sum of the daily electricity cost, pool fee and other operating expenses."""
    return col("daily_elec_cost_usd") + col("pool_fee_usd") + col("opex_other_usd")


def with_revenue_and_cost(
    days: DataFrame, terms: MiningTerms = STANDARD_TERMS
) -> DataFrame:
    """Add revenue at the day's BTC price, the revenue-based fees and the total cost."""
    revenue = col("daily_revenue_usd")
    fee_columns = {
        "pool_fee_usd": rounded(revenue * terms.pool_rate),
        "opex_other_usd": rounded(revenue * terms.other_rate),
    }
    revenue_expr = rounded(col("btc_mined_daily") * col("btc_price_usd"))
    return (
        days.withColumn("daily_revenue_usd", revenue_expr)
        .withColumns(fee_columns)
        .withColumn("total_cost_usd", rounded(sum_cost_components()))
    )


def with_outcome(days: DataFrame) -> DataFrame:
    """Add profit, break-even price and the ratios derived from revenue and cost.

    The break-even price is the cost per BTC, with fees charged at the actual price. ROI is based
    on one day's operating cost and excludes hardware cost, which is why it is so large.
    """
    revenue = col("daily_revenue_usd")
    cost = col("total_cost_usd")
    profit = col("gross_profit_usd")
    amount_columns = {
        "gross_profit_usd": rounded(revenue - cost),
        "breakeven_btc_price": rounded(try_divide(cost, "btc_mined_daily")),
        "revenue_per_kwh": rounded(try_divide(revenue, "daily_power_kwh"), 4),
    }
    ratio_columns = {
        "is_profitable": to_indicator(profit > 0),
        "profit_margin_pct": rounded(percent_of(profit, revenue)),
        "btc_premium_pct": rounded(
            percent_above("btc_price_usd", "breakeven_btc_price")
        ),
        "roi_annualized_pct": rounded(try_divide(profit, cost) * DAYS_PER_YEAR * 100),
    }
    return days.withColumns(amount_columns).withColumns(ratio_columns)


def compute_daily_financials(
    days: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
    terms: MiningTerms = STANDARD_TERMS,
) -> DataFrame:
    """Compute master table rows from fleet totals joined with daily market data.

    Following accounting practice, each amount is rounded before the next is derived from it. Only
    the fleet totals are used unrounded.
    """
    descriptive_columns = {
        "fleet_hashrate_ths": rounded("total_ths"),
        "fleet_power_mw": rounded(col("total_watts") / WATTS_PER_MEGAWATT, 4),
        "avg_elec_cost_kwh": rounded("tariff", 4),
        **calendar_labels(),
    }
    return (
        days.transform(with_output, terms)
        .transform(with_power)
        .transform(with_revenue_and_cost, terms)
        .transform(with_outcome)
        .withColumns(descriptive_columns)
        .select(*keys, *MASTER_COLUMNS)
    )


def daily_fact(
    miners: DataFrame,
    prices: DataFrame,
    network: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
    terms: MiningTerms = STANDARD_TERMS,
) -> DataFrame:
    """Build the daily fact table for all fleets from shared market data, sorted by fleet and date.

    A date needs both a price row and a network row. Missing values are not forward-filled, and a
    date with two network readings produces two rows. Every miner is assumed to run every day,
    regardless of its install date.
    """
    market = prices.join(network, "date")
    days = expand_by_periods(fleet_totals(miners, keys), market, keys, in_order=True)
    return compute_daily_financials(days, keys, terms)


def build_run_fact(
    runs: DataFrame,
    totals: DataFrame,
    prices: DataFrame,
    network: DataFrame,
    terms: MiningTerms = STANDARD_TERMS,
) -> DataFrame:
    """Build fact rows per collection run from its fleet's totals and the market data it fetched."""
    run_totals = broadcast_or_salted_join(
        runs.select("request_id", "fleet_id"), totals, FLEET_KEY, ["request_id"]
    )
    salt_columns = ["date", "network_hashrate_ths", "difficulty"]
    market = salted_many_to_many_join(
        network, prices, ["request_id", "date"], salt_columns
    )
    days = broadcast_or_salted_join(market, run_totals, ["request_id"], salt_columns)
    return compute_daily_financials(days, ["request_id", "fleet_id"], terms)
