"""Jobs that model owned fleets from their machine inventory and historical market data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigbooks.operators import daily_model, inventory, machines, peers, valuation
from rigbooks.operators.market import market_days
from rigbooks.sources.files import Outputs
from rigbooks.sources.tables import read_table


def _read_miners(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "miners")


def _read_history_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("price_history", "network_history")
    ]


def _read_purchase_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("purchase_plans", "hardware_models")
    ]


def _read_market_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_days(*_read_history_tables(spark, data_dir))


def miner_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fleet table: one row per machine with rounded hashrate, power and efficiency."""
    return Outputs(spark, out_dir).csv(
        "fleet", inventory.miner_inventory(_read_miners(spark, data_dir))
    )


def expand_fleet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row, with a generated miner ID, for each unit in the purchase plans."""
    planned_machines = inventory.explode_purchase_plans(
        *_read_purchase_tables(spark, data_dir)
    )
    return Outputs(spark, out_dir).csv("planned_machines", planned_machines)


def daily_fact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    compressed: bool = True,
) -> DataFrame:
    """Write each fleet's daily profit and loss, computed from the price and network history.

    Rows are sorted by fleet and date. With one row per fleet per day, the output is much larger
    than the input, so the CSV part files are gzipped unless ``compressed`` is false.
    """
    fact_table = daily_model.daily_fact(
        _read_miners(spark, data_dir), *_read_history_tables(spark, data_dir)
    )
    return Outputs(spark, out_dir).csv("daily_fact", fact_table, compressed=compressed)


def fleet_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each fleet's units, hashrate and power by hardware model and in total."""
    return inventory.fleet_by_model(_read_miners(spark, data_dir))


def inventory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag machines that have an unknown model or missing data, or are offline or out of spec."""
    hardware_models = read_table(spark, data_dir, "hardware_models")
    return inventory.inventory_audit(_read_miners(spark, data_dir), hardware_models)


def purchase_plan_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of planned purchases on each fleet's capacity and current daily profit."""
    return valuation.purchase_plan_impact(
        *_read_purchase_tables(spark, data_dir),
        _read_miners(spark, data_dir),
        _read_market_days(spark, data_dir),
    )


def hardware_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each planned purchase's payback period in days, using the latest market data."""
    hardware_prices = read_table(spark, data_dir, "hardware_prices")
    return valuation.hardware_payback(
        *_read_purchase_tables(spark, data_dir),
        hardware_prices,
        _read_miners(spark, data_dir),
        _read_market_days(spark, data_dir),
    )


def gap_filled_monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's monthly profit over all days with a price, forward-filling difficulty."""
    miners = _read_miners(spark, data_dir)
    return valuation.gap_filled_monthly_profit(
        miners, *_read_history_tables(spark, data_dir)
    )


def installed_capacity_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's capacity and daily profit from the machines installed as of each date."""
    return machines.installed_capacity_profit(
        _read_miners(spark, data_dir), _read_market_days(spark, data_dir)
    )


def miner_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's profitable day count, last profitable date and total profit."""
    return machines.miner_profitability(
        _read_miners(spark, data_dir), _read_market_days(spark, data_dir)
    )


def curtailment_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's monthly savings from switching machines off on unprofitable days."""
    return machines.curtailment_gain(
        _read_miners(spark, data_dir), _read_market_days(spark, data_dir)
    )


def location_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate capacity, tariffs and current daily profit by location, across all fleets."""
    return machines.location_economics(
        _read_miners(spark, data_dir), _read_market_days(spark, data_dir)
    )


def model_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hardware model's actual versus rated hashrate and its current daily profit."""
    hardware_models = read_table(spark, data_dir, "hardware_models")
    return machines.model_economics(
        _read_miners(spark, data_dir),
        hardware_models,
        _read_market_days(spark, data_dir),
    )


def hashrate_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's shutdown price and the cumulative hashrate running at that price."""
    network_history = read_table(spark, data_dir, "network_history")
    return machines.hashrate_cost_curve(_read_miners(spark, data_dir), network_history)


def fleet_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the fleets into five peer groups by size, efficiency and tariff."""
    return peers.fleet_peer_groups(_read_miners(spark, data_dir))
