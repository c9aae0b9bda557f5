"""What-if jobs: evaluate fleets under alternative BTC prices, tariffs and block rewards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigbooks.operators import network_effects, scenarios
from rigbooks.sources.tables import read_ledger, read_table


def what_if_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each fleet for every combination of the price and tariff slider values."""
    return scenarios.what_if_grid(read_ledger(spark, data_dir))


def scenario_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cost and profit bars per fleet and year, at the default price and tariff."""
    return scenarios.scenario_bars(read_ledger(spark, data_dir))


def profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's daily profit as a function of BTC price, for every tariff."""
    return scenarios.profit_curve(read_ledger(spark, data_dir))


def named_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each fleet under the bear, base and bull scenarios, for every tariff."""
    return scenarios.named_scenarios(read_ledger(spark, data_dir))


def saved_scenario_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved scenario against its fleet."""
    scenarios_df = read_table(spark, data_dir, "saved_scenarios")
    return scenarios.saved_scenario_results(scenarios_df, read_ledger(spark, data_dir))


def tariff_shock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's profit change and profitable days lost at one cent more per kWh."""
    return scenarios.tariff_shock(read_ledger(spark, data_dir))


def breakeven_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the break-even price, tariff and difficulty headroom per fleet and month."""
    return scenarios.breakeven_limits(read_ledger(spark, data_dir))


def halving_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each fleet's break-even price and margin of safety after the next halving."""
    return network_effects.halving_projection(read_ledger(spark, data_dir))


def reward_schedule_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each fleet's revenue under every alternative block reward schedule."""
    schedules_df = read_table(spark, data_dir, "reward_schedules")
    return network_effects.reward_schedule_revenue(
        read_ledger(spark, data_dir), schedules_df
    )
