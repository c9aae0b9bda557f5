"""Tests for the machine, purchase plan and market history operators."""

import pytest

from rigbooks.operators import inventory, machines, market
from tests.support import parse_date, make_input_df, collect_tuples

CATALOGUE = [{"model": "Rig 2", "hashrate_th": 100, "power_w": 3000}]


def make_machine(miner_id, **overrides):
    """Build a miner row, defaulting to 1 TH/s and an electricity cost of $3 per day."""
    defaults = {"hashrate_ths": 1, "power_watts": 1000, "elec_cost_kwh": 0.125}
    return {"fleet_id": 1, "miner_id": miner_id, **defaults, **overrides}


@pytest.fixture
def market_days(spark):
    yields = {
        "2024-01-10": 5.0,
        "2024-01-20": 1.0,
        "2024-03-01": 4.0,
        "2024-03-02": 3.0,
    }
    rows = [(parse_date(date), net_yield) for date, net_yield in yields.items()]
    return spark.createDataFrame(rows, "date date, net_yield double")


def test_large_order_has_consecutive_unit_numbers_across_chunks(spark):
    order_lines = [
        {"fleet_id": 1, "model": "Rig 2", "units": units}
        for units in (20_000, 1, -5, None)
    ]
    plans = make_input_df(spark, "purchase_plans", order_lines)
    catalogue = make_input_df(spark, "hardware_models", CATALOGUE)
    assert collect_tuples(
        inventory.explode_purchase_plans(plans, catalogue), "unit_no", "miner_id"
    ) == [(unit_no, f"Rig_2_{unit_no:03d}") for unit_no in range(1, 20_002)]


def test_inventory_audit_tolerance_bounds_are_inclusive(spark):
    expected_findings = {
        (93, 3090): "ok",
        (102, 2910): "ok",
        (92.99, 9999): "hashrate_off_spec",
        (100, 3091): "power_off_spec",
        (0, 3000): "offline",
        (100, None): "incomplete",
    }
    rows = [
        make_machine(str(i), model=" RIG 2", hashrate_ths=ths, power_watts=watts)
        for i, (ths, watts) in enumerate(expected_findings)
    ]
    catalogue = make_input_df(spark, "hardware_models", CATALOGUE)
    audit = inventory.inventory_audit(make_input_df(spark, "miners", rows), catalogue)
    assert [finding for _, finding in collect_tuples(audit, "miner_id", "finding")] == [
        *expected_findings.values()
    ]


def test_profitability_starts_at_install_date_and_breakeven_is_not_profitable(
    spark, market_days
):
    install_dates = {"a": None, "b": "2024-01-20", "c": "2024-03-02", "d": "2024-03-03"}
    miners = make_input_df(
        spark,
        "miners",
        [
            make_machine(miner_id, install_date=date)
            for miner_id, date in install_dates.items()
        ],
    )
    assert collect_tuples(machines.miner_profitability(miners, market_days)) == [
        (1, "a", 4, 2, parse_date("2024-03-01"), 1),
        (1, "b", 3, 1, parse_date("2024-03-01"), -1),
        (1, "c", 1, 0, None, 0),
        (1, "d", 0, 0, None, 0),
    ]


def test_machine_at_breakeven_is_not_curtailed(spark, market_days):
    miners = make_input_df(
        spark, "miners", [make_machine("a"), make_machine("b", hashrate_ths=3)]
    )
    gain = machines.curtailment_gain(miners, market_days)
    assert collect_tuples(
        gain, "month", "idle_machine_days", "avoided_loss", "saved_kwh"
    ) == [
        (1, 1, 2, 24),
        (3, 0, 0, 0),
    ]


def test_difficulty_is_forward_filled_but_not_backfilled(spark):
    readings = [("2024-01-02", 5), ("2024-01-02", 7), ("2024-01-03", 0)]
    rows = [{"date": date, "difficulty": difficulty} for date, difficulty in readings]
    difficulty_df = market.daily_difficulty(
        make_input_df(spark, "network_history", rows)
    )
    prices_df = make_input_df(
        spark, "price_history", [{"date": f"2024-01-0{day}"} for day in (1, 2, 9)]
    )
    assert collect_tuples(
        market.join_difficulty_asof(prices_df, difficulty_df), "date", "difficulty"
    ) == [
        (parse_date("2024-01-02"), 7),
        (parse_date("2024-01-09"), 7),
    ]
