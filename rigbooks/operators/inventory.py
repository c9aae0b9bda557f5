"""Miner inventory, fleet totals, planned purchases and validation against the catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    format_string,
    grouping,
    isnull,
    least,
    lit,
    lower,
    replace,
    sequence,
    trim,
    try_divide,
    when,
)

from rigbooks.cluster.distribution import (
    first_row_per_key,
    broadcast_or_salted_join,
    repartition_for_explode,
)
from rigbooks.functions.mining import WATTS_PER_MEGAWATT, daily_kwh
from rigbooks.functions.numeric import (
    all_positive,
    exact_mean,
    exact_sum_or_zero,
    percent_of,
    rounded,
)
from rigbooks.terms import FLEET_KEY, MACHINE_KEY

# Acceptable ranges for a miner's readings, as a percentage of its model's rated specs.
HASHRATE_TOLERANCE = (93, 102)
POWER_TOLERANCE = (97, 103)

_UNITS_PER_LOT = 10_000


def normalize_name(col_name: str) -> Column:
    """Trim and lowercase a manually entered name for comparison."""
    return lower(trim(col_name))


def _rounded_miner_metrics() -> dict[str, Column]:
    return {
        "hashrate_ths": rounded("hashrate_ths"),
        "power_watts": rounded("power_watts", 0),
        "efficiency_w_th": rounded(try_divide("power_watts", "hashrate_ths")),
    }


def miner_inventory(miners: DataFrame) -> DataFrame:
    """Return every miner with rounded readings and efficiency computed from unrounded values."""
    return miners.withColumns(_rounded_miner_metrics()).select(
        "fleet_id",
        "miner_id",
        "model",
        "hashrate_ths",
        "power_watts",
        "efficiency_w_th",
        "location",
        "elec_cost_kwh",
        "install_date",
    )


def fleet_totals(miners: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Aggregate total hashrate, total power, mean tariff and miner count per fleet.

    The tariff is not weighted by power, and is null if no miner has one.
    """
    return miners.groupBy(*keys).agg(
        exact_sum_or_zero("hashrate_ths").alias("total_ths"),
        exact_sum_or_zero("power_watts").alias("total_watts"),
        exact_mean("elec_cost_kwh").alias("tariff"),
        count("*").alias("total_miners"),
    )


def filter_working_miners(miners: DataFrame) -> DataFrame:
    """Keep miners with positive hashrate, power and tariff; add daily ``kwh`` and ``elec_cost``."""
    working_miners = miners.filter(
        all_positive("hashrate_ths", "power_watts", "elec_cost_kwh")
    )
    kwh = daily_kwh("power_watts")
    return working_miners.withColumns(
        {"kwh": kwh, "elec_cost": kwh * col("elec_cost_kwh")}
    )


def fleet_by_model(miners: DataFrame) -> DataFrame:
    """Aggregate units, hashrate and power by fleet and model, with a total row per fleet."""
    model_totals = miners.groupBy("fleet_id", "model").agg(
        count("*").alias("units"),
        exact_sum_or_zero("hashrate_ths").alias("ths"),
        exact_sum_or_zero("power_watts").alias("watts"),
    )
    rollup = model_totals.groupingSets(
        [["fleet_id", "model"], ["fleet_id"]], "fleet_id", "model"
    ).agg(
        (grouping("model") == 1).alias("is_total"),
        F.sum("units").alias("units"),
        exact_sum_or_zero("ths").alias("total_hashrate_ths"),
        (exact_sum_or_zero("watts") / WATTS_PER_MEGAWATT).alias("total_power_mw"),
    )
    return rollup.select(
        "fleet_id", "is_total", "model", "units", "total_hashrate_ths", "total_power_mw"
    )


def planned_units_by_model(plans: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Sum planned units per fleet and catalogued model, and add the model's rated specs."""
    grouped_orders = plans.filter(col("units") > 0).groupBy("fleet_id", "model")
    return grouped_orders.agg(F.sum("units").alias("units")).join(catalogue, "model")


def explode_purchase_plans(plans: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per planned unit, with a generated ``miner_id`` and its model's rated specs.

    Orders are split into lots and repartitioned first, so no single task explodes a large order.
    """
    lot_starts = sequence(lit(1), "units", lit(_UNITS_PER_LOT))
    lots = planned_units_by_model(plans, catalogue).withColumn(
        "first_unit", explode(lot_starts)
    )
    last_unit = least("units", col("first_unit") + (_UNITS_PER_LOT - 1))
    miner_id = format_string("%s_%03d", replace("model", lit(" "), lit("_")), "unit_no")
    return (
        repartition_for_explode(lots, ["fleet_id", "model", "first_unit"])
        .withColumnsRenamed({"hashrate_th": "hashrate_ths", "power_w": "power_watts"})
        .withColumns(_rounded_miner_metrics())
        .withColumn("unit_no", explode(sequence("first_unit", last_unit)))
        .select(
            "fleet_id",
            "model",
            "unit_no",
            miner_id.alias("miner_id"),
            *_rounded_miner_metrics(),
        )
    )


def with_rated_specs(miners: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``listed_model`` and its rated specs, matching models with :func:`normalize_name`."""
    listed_models = catalogue.withColumnRenamed("model", "listed_model")
    normalized_catalogue = listed_models.withColumn(
        "loose_model", normalize_name("listed_model")
    )
    rated_specs = first_row_per_key(
        normalized_catalogue, ["loose_model"], ["listed_model"]
    )
    normalized_miners = miners.withColumn("loose_model", normalize_name("model"))
    return broadcast_or_salted_join(
        normalized_miners, rated_specs, ["loose_model"], MACHINE_KEY, "left"
    )


def inventory_audit(miners: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Validate each miner against its model's rated specs and report the first failed check."""
    miners_with_specs = with_rated_specs(miners, catalogue)
    pct_columns = {
        "hashrate_pct": rounded(percent_of("hashrate_ths", "hashrate_th")),
        "power_pct": rounded(percent_of("power_watts", "power_w")),
    }
    hashrate_pct = col("hashrate_pct")
    power_pct = col("power_pct")
    finding = (
        when(isnull("listed_model"), "unknown_model")
        .when(
            hashrate_pct.isNull() | power_pct.isNull() | isnull("elec_cost_kwh"),
            "incomplete",
        )
        .when(hashrate_pct <= 0, "offline")
        .when(~hashrate_pct.between(*HASHRATE_TOLERANCE), "hashrate_off_spec")
        .when(~power_pct.between(*POWER_TOLERANCE), "power_off_spec")
        .otherwise("ok")
    )
    return miners_with_specs.withColumns(pct_columns).select(
        "fleet_id", "miner_id", "listed_model", *pct_columns, finding.alias("finding")
    )
