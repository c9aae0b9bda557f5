"""Job tests on small datasets with manually calculated expected values."""

import math

import pytest

from rigbooks.plans import analysis, dashboard, fleets, outlook, upkeep, what_if
from rigbooks.sources.uploads import HEADER
from tests.support import (
    parse_date,
    make_ledger_rows,
    make_master_line,
    collect_tuples,
    write_tables,
)

COLUMNS = (
    *(
        "date",
        "btc_price_usd",
        "btc_mined_daily",
        "daily_revenue_usd",
        "daily_elec_cost_usd",
    ),
    *(
        "pool_fee_usd",
        "opex_other_usd",
        "total_cost_usd",
        "gross_profit_usd",
        "profit_margin_pct",
    ),
    *("difficulty", "fleet_hashrate_ths", "received_at"),
)
DAYS = [
    (
        "2023-01-10",
        20_000,
        0.05,
        1000,
        400,
        20,
        50,
        470,
        530,
        53,
        4e13,
        100,
        "2023-01-10T23:59",
    ),
    (
        "2023-01-20",
        80_000,
        0.05,
        4000,
        400,
        80,
        200,
        680,
        3320,
        83,
        4e13,
        100,
        "2023-01-21T00:00",
    ),
    (
        "2023-02-05",
        8_000,
        0.025,
        200,
        400,
        4,
        10,
        414,
        -214,
        -107,
        16e13,
        200,
        "2023-02-07T12:00",
    ),
    (
        "2024-01-15",
        40_000,
        0.05,
        2000,
        500,
        40,
        100,
        640,
        1360,
        68,
        4e13,
        100,
        "2024-02-24T12:00",
    ),
]

# At this difficulty, 1 TH/s finds a block every ten million days. With a 6.25 BTC block reward, a
# price of $160,000 and 7% fees, that is $0.093 per day.
DIFFICULTY = 86_400e12 / 2**32 * 1e7


def make_machine(miner_id, model, hashrate_ths, power_watts, tariff):
    readings = {
        "hashrate_ths": hashrate_ths,
        "power_watts": power_watts,
        "elec_cost_kwh": tariff,
    }
    return {"fleet_id": 1, "miner_id": miner_id, "model": model, **readings}


def make_upload(upload_id, received_at, *lines):
    content = "\n".join([HEADER, *lines])
    return {
        "upload_id": upload_id,
        "fleet_id": 1,
        "content": content,
        "received_at": received_at,
    }


def rows_to_dicts(columns, rows):
    return [dict(zip(columns, row)) for row in rows]


@pytest.fixture(scope="module")
def books(tmp_path_factory):
    common_fields = {
        "daily_power_kwh": 10_000,
        "block_reward_btc": 6.25,
        "is_profitable": 1,
    }
    return write_tables(
        tmp_path_factory.mktemp("books"),
        daily_ledger=make_ledger_rows(
            *(row | common_fields for row in rows_to_dicts(COLUMNS, DAYS))
        ),
        ledger_uploads=[
            make_upload(
                1,
                "2023-01-01T00:00",
                make_master_line(date="2023-01-10", gross_profit_usd=9),
            ),
            make_upload(
                2,
                "2025-01-01T00:00",
                make_master_line(
                    date="2023-02-05", gross_profit_usd=-14, daily_revenue_usd=400
                ),
                make_master_line(date="2023-02-06", gross_profit_usd=50.25),
                make_master_line(date="2023-02-30", gross_profit_usd=1e6),
            ),
        ],
        miners=[
            make_machine("a", "Rig", 100, 3000, 0.05),
            make_machine("b", "Rig", 50, 3000, 0.10),
            make_machine("c", None, None, 500, None),
        ],
        hardware_models=rows_to_dicts(
            ("model", "hashrate_th", "power_w"), [("Rig", 100, 3000), ("Old", 10, 1000)]
        ),
        hardware_prices=rows_to_dicts(
            ("model", "valid_from", "unit_price_usd"),
            [
                ("Rig", "2022-01-01", 100),
                ("Rig", "2023-06-01", 800),
                ("Rig", "2023-06-01", 780),
                ("Rig", "2023-06-01", 0),
                ("Rig", "2023-06-02", 1),
                ("Old", "2022-01-01", 50),
            ],
        ),
        purchase_plans=rows_to_dicts(
            ("plan_id", "fleet_id", "model", "units"),
            [(1, 1, "Rig", 2), (2, 1, "Old", 1), (3, 9, "Rig", 1), (4, 1, "rig", 1)],
        ),
        price_history=[{"date": "2023-06-01", "btc_price_usd": 160_000}],
        network_history=[{"date": "2023-06-01", "difficulty": DIFFICULTY}],
    )


def approx_rows(*rows):
    return [pytest.approx(row, abs=0.005) for row in rows]


def write_revenue_ledger(data_dir, revenue_by_date):
    rows = (
        {"date": date, "daily_revenue_usd": revenue}
        for date, revenue in revenue_by_date.items()
    )
    return write_tables(data_dir, daily_ledger=make_ledger_rows(*rows))


def test_cost_breakdown(spark, books):
    assert collect_tuples(analysis.cost_breakdown(spark, books)) == [
        (1, "Feb 2023", 400, 4, 10, 414, 200, 2023, 2, 96.6, 1.0, 2.4),
        (1, "Jan 2023", 800, 100, 250, 1150, 5000, 2023, 1, 69.6, 8.7, 21.7),
        (1, "Jan 2024", 500, 40, 100, 640, 2000, 2024, 1, 78.1, 6.2, 15.6),
    ]


def test_cost_breakdown_long(spark, books):
    costs_df = analysis.cost_breakdown_long(spark, books)
    assert costs_df.count() == 9
    assert collect_tuples(
        costs_df.filter("month_name = 'Jan 2023'"), "cost_type", "amount_usd"
    ) == [
        ("electricity", 800),
        ("other_opex", 250),
        ("pool_fees", 100),
    ]


def test_cumulative_profit(spark, books):
    assert [
        row[2:] for row in collect_tuples(dashboard.cumulative_profit(spark, books))
    ] == [
        (530, 530, 530),
        (3320, 3850, 3850),
        (-214, 3636, 3636),
        (1360, 4996, 1360),
    ]


def test_quarter_time_measures(spark, books):
    assert [
        row[1:] for row in collect_tuples(dashboard.quarter_time_measures(spark, books))
    ] == [
        ("2023Q1", parse_date("2023-01-10"), 530, 5000, None, 0),
        ("2023Q1", parse_date("2023-01-20"), 3850, 5000, None, 0),
        ("2023Q1", parse_date("2023-02-05"), 3636, 200, 5000, -96),
        ("2024Q1", parse_date("2024-01-15"), 1360, 2000, None, 0),
    ]


def test_revenue_year_over_year(spark, books):
    assert collect_tuples(
        dashboard.revenue_year_over_year(spark, books)
    ) == approx_rows(
        (1, 2023, 1, 5000, None, 0),
        (1, 2023, 2, 200, None, 0),
        (1, 2023, None, 5200, None, 0),
        (1, 2024, 1, 2000, 5000, -60),
        (1, 2024, None, 2000, 5200, -61.54),
    )


def test_extreme_months(spark, books):
    expected = (1, "Jan 2023", 3850, 77, "Feb 2023", -214, -107)
    assert collect_tuples(analysis.extreme_months(spark, books)) == [expected]


def test_scenario_bars(spark, books):
    bars_df = what_if.scenario_bars(spark, books)
    assert collect_tuples(
        bars_df, "year", "sort_order", "category", "bar_value"
    ) == approx_rows(
        (2023, 1, "Revenue", 1250),
        (2023, 2, "Cost", 500),
        (2023, 3, "Profit", 662.5),
        (2024, 1, "Revenue", 1500),
        (2024, 2, "Cost", 500),
        (2024, 3, "Profit", 895),
    )


def test_operator_slicer_totals(spark, books):
    totals_2023 = (1, 5200, 1564, 3636, 0.125, 12_512, 69.92, 9.67)
    totals_2024 = (1, 2000, 640, 1360, 0.05, 12_800, 68, 68)
    totals_by_period = {
        **dict.fromkeys(["2023", "2023Q1"], totals_2023),
        **dict.fromkeys(["2024", "2024Q1"], totals_2024),
        "All": (1, 7200, 2204, 4996, 0.175, 12_594.29, 69.39, 24.25),
    }
    assert collect_tuples(
        dashboard.operator_slicer_totals(spark, books)
    ) == approx_rows(
        *(
            (operator, period, *totals)
            for operator in (1, None)
            for period, totals in totals_by_period.items()
        )
    )


def test_revenue_attribution(spark, books):
    expected = (1, 2023, 2, 0.1, 0.2, 0.25, 1, 2, 1)
    assert collect_tuples(analysis.revenue_attribution(spark, books)) == [
        pytest.approx(expected)
    ]


def test_breakeven_limits(spark, books):
    assert collect_tuples(what_if.breakeven_limits(spark, books)) == approx_rows(
        (1, 2023, 1, 2, 11_500, 8_560, 8_602.15, 0.2325, 481.25),
        (1, 2023, 2, 1, 16_560, 17_120, 17_204.30, 0.0186, -53.5),
        (1, 2024, 1, 1, 12_800, 10_700, 10_752.69, 0.186, 272),
    )


def test_revenue_smoothing(spark, tmp_path):
    # With a smoothing factor of 0.5, the level is 15 after day two, so day three has zero error.
    data_dir = write_revenue_ledger(
        tmp_path, {"2023-01-01": 10, "2023-01-02": 20, "2023-03-01": 15}
    )
    expected = (1, 3, 0.5, 15, math.sqrt(50))
    assert collect_tuples(outlook.revenue_smoothing(spark, data_dir)) == [
        pytest.approx(expected)
    ]


def test_forecast_backtest(spark, tmp_path):
    # The trend rises by $1 per day to 230. Only the last training day is within the 30-day window.
    revenue_by_date = {
        "2023-01-01": 100,
        "2023-01-11": 110,
        "2023-02-10": 140,
        "2023-05-11": 200,
    }
    scores_df = outlook.forecast_backtest(
        spark, write_revenue_ledger(tmp_path, revenue_by_date)
    )
    assert collect_tuples(scores_df, "cutoff") == [(parse_date("2023-02-10"),)]
    assert collect_tuples(scores_df.drop("cutoff")) == approx_rows((1, 3, 1, 30, 60))


def test_ledger_arrival_delays(spark, books):
    assert collect_tuples(upkeep.ledger_arrival_delays(spark, books)) == [
        (1, 4, 1, 40, 40, 40)
    ]


def test_upload_restatements(spark, books):
    expected = (1, 2023, 2, 1, 1, -214, 36.25, 250.25)
    assert collect_tuples(upkeep.upload_restatements(spark, books)) == [expected]


def test_analyze_merged_ledger(spark, books):
    assert [
        row[1:] for row in collect_tuples(analysis.analyze_merged_ledger(spark, books))
    ] == [
        # The average day mines 0.05 BTC using 10,000 kWh, unprofitable only at $20,000 and $0.10/kWh.
        ("breakeven_sensitivity", 136, 135),
        ("cost_breakdown", 3, 1790),
        ("cost_breakdown_long", 9, 1790),
        ("difficulty_impact", 5, 740),
        ("fleet_reports", 1, 4),
        ("halving_comparison", 1, 596.67),
        ("kpi_summary", 1, 5246.25),
        ("monthly_summary", 3, 7400),
        ("profitability_bands", 4, 3),
    ]


def test_ledger_price_backfill(spark, tmp_path):
    common_fields = {
        "btc_mined_daily": 0.05,
        "daily_power_kwh": 10_000,
        "daily_elec_cost_usd": 430,
    }
    ledger_rows = make_ledger_rows(
        {"date": "2023-01-10", "btc_price_usd": 0, **common_fields},
        {
            "date": "2023-01-10",
            "btc_price_usd": 5,
            "daily_revenue_usd": 7,
            **common_fields,
        },
        {
            "date": "2023-01-11",
            "btc_price_usd": math.nan,
            "daily_revenue_usd": 8,
            **common_fields,
        },
    )
    price_rows = [
        {"date": "2023-01-10", "btc_price_usd": 20_000},
        {"date": "2023-01-11"},
    ]
    data_dir = write_tables(
        tmp_path / "in", daily_ledger=ledger_rows, price_history=price_rows
    )
    backfilled_rows = [
        row[3:]
        for row in collect_tuples(
            upkeep.ledger_price_backfill(spark, data_dir, tmp_path)
        )
    ]
    default_values = (None, None, None, None, None, 0, None, None, None, None)
    assert backfilled_rows == [
        ("filled", 20_000, 1000, 20, 50, 500, 500, 50, 1, 10_000, 100, 36_500, 0.1),
        ("booked", 5, 7, *default_values),
        ("unpriced", None, 8, *default_values),
    ]
    stored_rows = (
        spark.read.parquet(str(tmp_path / "repaired_ledger")).toArrow().to_pylist()
    )
    data_dir = write_tables(
        tmp_path / "again", daily_ledger=stored_rows, price_history=price_rows
    )
    rerun_rows = collect_tuples(upkeep.ledger_price_backfill(spark, data_dir))
    assert [row[4:] for row in rerun_rows] == [row[1:] for row in backfilled_rows]


def test_fleet_by_model(spark, books):
    assert collect_tuples(fleets.fleet_by_model(spark, books)) == [
        (1, False, "Rig", 2, 150, 0.006),
        (1, False, None, 1, 0, 0.0005),
        (1, True, None, 3, 150, 0.0065),
    ]


def test_model_economics(spark, books):
    # Daily profit is $9.30 - $3.60 for one machine and $4.65 - $7.20 for the other.
    assert collect_tuples(fleets.model_economics(spark, books)) == approx_rows(
        ("Rig", 2, 150, 75, 40, 1, 1.575)
    )


def test_hardware_payback(spark, books):
    # At the fleet's mean tariff of $0.075/kWh, a new rig's daily profit is $9.30 - $5.40.
    assert collect_tuples(fleets.hardware_payback(spark, books)) == approx_rows(
        (1, 1, "Rig", 2, 780, 1560, 7.8, 200),
        (2, 1, "Old", 1, 50, 50, -0.87, None),
        (3, 9, "Rig", 1, 780, 780, None, None),
    )
