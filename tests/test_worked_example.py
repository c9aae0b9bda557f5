"""Worked example for one fleet on seven dates, checked against precomputed expected values.

The dates cover both halvings, a zero price, losses and long gaps. No grouping keys are used,
matching the single-fleet use case.
"""

import pytest
from pyspark.sql.functions import col

from rigbooks.functions import measures
from rigbooks.operators import (
    daily_model,
    network_effects,
    pages,
    scenarios,
    summaries,
    trends,
)
from rigbooks.sources.schemas import MASTER_COLUMNS
from rigbooks.terms import MiningTerms
from tests.support import parse_date, make_input_df, collect_tuples

NO_GROUP_KEYS = ()

MACHINES = [
    {"hashrate_ths": 10_000, "power_watts": 300_000, "elec_cost_kwh": 0.04},
    {"hashrate_ths": 5_000, "power_watts": 140_000, "elec_cost_kwh": 0.06},
]
MARKET = [
    {"date": "2023-04-19", "btc_price_usd": 30_000, "difficulty": 5e13},
    {"date": "2024-03-19", "btc_price_usd": 60_000, "difficulty": 8e13},
    {"date": "2024-04-19", "btc_price_usd": 64_000, "difficulty": 8e13},
    {"date": "2024-04-20", "btc_price_usd": 65_000, "difficulty": 8e13},
    {"date": "2024-06-30", "btc_price_usd": 20_000, "difficulty": 8e13},
    {"date": "2028-02-29", "btc_price_usd": 0, "difficulty": 1e14},
    {"date": "2028-03-01", "btc_price_usd": 100_000, "difficulty": 1e14},
]


def book(spark, miners=MACHINES, market=MARKET, **options):
    history_dfs = (
        make_input_df(spark, table_name, market)
        for table_name in ("price_history", "network_history")
    )
    return daily_model.daily_fact(
        make_input_df(spark, "miners", miners), *history_dfs, NO_GROUP_KEYS, **options
    )


@pytest.fixture(scope="module")
def master(spark):
    return book(spark).checkpoint()


def collect_sorted_by_date(df, *columns):
    return [row[1:] for row in collect_tuples(df, "date", *columns)]


def test_daily_fact_matches_declared_schema(master):
    assert master.dtypes == list(MASTER_COLUMNS.items())


def test_daily_amounts_match_expected_values_to_the_cent(master):
    assert set(collect_tuples(master, "daily_power_kwh", "daily_elec_cost_usd")) == {
        (10_560, 528)
    }
    amount_columns = [
        "daily_revenue_usd",
        "pool_fee_usd",
        "opex_other_usd",
        "total_cost_usd",
    ]
    assert collect_sorted_by_date(
        master, "block_reward_btc", *amount_columns, "gross_profit_usd"
    ) == [
        (6.25, 1131.56, 22.63, 56.58, 607.21, 524.35),
        (6.25, 1414.45, 28.29, 70.72, 627.01, 787.44),
        (6.25, 1508.74, 30.17, 75.44, 633.61, 875.13),
        (3.125, 766.16, 15.32, 38.31, 581.63, 184.53),
        (3.125, 235.74, 4.71, 11.79, 544.50, -308.76),
        (3.125, 0.00, 0.00, 0.00, 528.00, -528.00),
        (1.5625, 471.48, 9.43, 23.57, 561.00, -89.52),
    ]


def test_ratios_are_computed_from_rounded_amounts(master):
    ratio_columns = [
        "profit_margin_pct",
        "breakeven_btc_price",
        "btc_premium_pct",
        "roi_annualized_pct",
    ]
    assert collect_sorted_by_date(
        master, *ratio_columns, "revenue_per_kwh", "is_profitable"
    ) == [
        (46.34, 16098.44, 86.35, 31519.20, 0.1072, 1),
        (55.67, 26597.41, 125.59, 45839.08, 0.1339, 1),
        (58.00, 26877.38, 138.12, 50413.10, 0.1429, 1),
        (24.09, 49344.83, 31.73, 11580.12, 0.0726, 1),
        (-130.97, 46194.76, -56.71, -20697.41, 0.0223, 0),
        (None, 55993.65, -100.00, -36500.00, 0.0, 0),
        (-18.99, 118986.50, -15.96, -5824.39, 0.0446, 0),
    ]


def test_zero_hashrate_and_zero_difficulty_return_nulls_without_raising(spark):
    idle_miners = [{"hashrate_ths": 0, "power_watts": 1000, "elec_cost_kwh": 0.05}]
    daily_df = book(spark, idle_miners, [MARKET[0], MARKET[1] | {"difficulty": 0}])
    columns = [
        "daily_revenue_usd",
        "gross_profit_usd",
        "breakeven_btc_price",
        "is_profitable",
    ]
    assert collect_sorted_by_date(daily_df, *columns) == [
        (0, -1.2, None, 0),
        (None, None, None, 0),
    ]


def test_custom_mining_terms_override_fees_and_rewards(spark):
    terms = MiningTerms(pool_rate=0.1, other_rate=0, first_reward=12.5, halvings=())
    daily_df = book(spark, market=MARKET[3:4], terms=terms)
    assert collect_sorted_by_date(
        daily_df, "daily_revenue_usd", "pool_fee_usd", "opex_other_usd"
    ) == [(3064.63, 306.46, 0)]


def test_monthly_summary_compares_with_previous_available_month(master):
    monthly_df = summaries.monthly_summary(master, NO_GROUP_KEYS).orderBy(
        "year", "month"
    )
    columns = ["month_name", "revenue_mom_pct", "profit_mom_pct", "cumulative_profit"]
    assert monthly_df.select(*columns).collect() == [
        ("Apr 2023", None, None, 524.35),
        ("Mar 2024", 25.0, 50.2, 1311.79),
        ("Apr 2024", 60.8, 34.6, 2371.45),
        ("Jun 2024", -89.6, -129.1, 2062.69),
        ("Feb 2028", -100.0, 71.0, 1534.69),
        ("Mar 2028", None, -83.0, 1445.17),
    ]


def test_revenue_month_over_month_compares_with_previous_calendar_month(master):
    monthly_df = trends.revenue_month_over_month(master, NO_GROUP_KEYS)
    pct_changes = [
        row[-1]
        for row in collect_tuples(monthly_df, "year", "month", "revenue_mom_pct")
    ]
    assert pct_changes == pytest.approx([0, 0, 60.83, 0, 0, 0], abs=0.005)


def test_overall_margin_differs_from_average_daily_margin(master):
    selected_measures = [
        measures.gross_profit,
        measures.overall_margin_pct,
        measures.profit_margin_pct,
    ]
    assert pages.evaluate_measures(master, selected_measures).first() == pytest.approx(
        (1445.17, 26.14, 5.69), abs=0.005
    )


def test_evaluate_measures_supports_custom_measures_and_filters(master):
    def fees():
        return measures.total_pool_fees() + measures.total_other_opex()

    result_df = pages.evaluate_measures(
        master, [fees, measures.profitable_days], ["quarter"], "year = 2028"
    )
    assert result_df.columns == ["quarter", "fees", "profitable_days"]
    assert collect_tuples(result_df) == [("2028Q1", 33.0, None)]


def test_kpi_summary_matches_expected_values(master):
    kpis = summaries.kpi_summary(master, NO_GROUP_KEYS).first()
    assert kpis.period == "2023-04-19 to 2028-03-01"
    assert (kpis.total_revenue_usd, kpis.total_cost_usd) == (5528.13, 4082.96)
    assert (kpis.profitable_days, kpis.unprofitable_days, kpis.profitability_rate) == (
        4,
        3,
        57.1,
    )
    assert (kpis.best_day, kpis.worst_day) == (
        parse_date("2024-04-19"),
        parse_date("2028-02-29"),
    )
    assert summaries.kpi_summary(master.limit(0), NO_GROUP_KEYS).isEmpty()


def test_moving_average_ignores_missing_dates(master):
    average_by_date = dict(
        collect_tuples(
            trends.moving_averages(master, NO_GROUP_KEYS), "date", "revenue_30d_ma"
        )
    )
    assert average_by_date[parse_date("2024-04-19")] == pytest.approx(1508.74)
    assert average_by_date[parse_date("2024-04-20")] == pytest.approx(1137.45)


def test_difficulty_drag_includes_halving_effect(master):
    impact_df = network_effects.difficulty_impact(master, NO_GROUP_KEYS, row_id=())
    indices = collect_sorted_by_date(
        impact_df, "revenue_index", "revenue_vs_price", "difficulty_drag"
    )
    assert (indices[0], indices[3]) == ((100, 100, 0), (67.71, 216.67, -148.96))


def test_revenue_change_requires_pre_and_post_halving_data(master):
    def collect_revenue_change(df):
        comparison_df = network_effects.halving_comparison(df, NO_GROUP_KEYS)
        return collect_tuples(
            network_effects.halving_revenue_change(comparison_df, NO_GROUP_KEYS)
        )

    assert collect_revenue_change(master) == [(1351.58, 368.34, -72.7)]
    assert collect_revenue_change(master.filter("year = 2023")) == []


def test_breakeven_price_differs_between_sensitivity_and_what_if_grid(master):
    grid_params = {"prices": [40_000], "cents": [5]}
    sensitivity_row = scenarios.breakeven_sensitivity(
        master, NO_GROUP_KEYS, **grid_params
    ).first()
    assert sensitivity_row == (40_000, 0.05, 700.49, 577.03, 123.45, 17.6, 32950.43, 1)
    what_if_row = scenarios.what_if_grid(master, NO_GROUP_KEYS, **grid_params).first()
    assert what_if_row.breakeven_price == pytest.approx(32260.96, abs=0.005)


def test_what_if_grid_applies_filter(master):
    filtered_df = scenarios.what_if_grid(
        master, NO_GROUP_KEYS, [30_000], [5], where=col("year") == 2023
    )
    assert filtered_df.first().daily_revenue == pytest.approx(1131.56, abs=0.005)


def test_named_scenario_with_null_price_reports_electricity_cost_as_loss(master):
    scenario_row = scenarios.named_scenarios(
        master, NO_GROUP_KEYS, {"Closed": None}, [5]
    ).first()
    assert (scenario_row.scenario_revenue, scenario_row.scenario_profit) == (None, -528)
    assert scenario_row.scenario_annual == -528 * 365
