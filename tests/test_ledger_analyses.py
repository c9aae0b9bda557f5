"""Tests for boundary cases, tie-breaking and reconciliation across ledger analyses."""

import math

import numpy as np
from pyspark.sql.functions import array, col, explode, lit, max_by, mode, struct

from rigbooks.functions.numeric import exact_sum
from rigbooks.operators import benchmarks, network_effects, scenarios, summaries, trends
from rigbooks.operators.price_response import price_profit_correlation
from rigbooks.sources.tables import read_ledger
from tests.support import parse_date, make_ledger_rows, make_input_df, collect_tuples


def make_ledger_series(spark, column, dated_values, **constants):
    """Build a single-fleet ledger DataFrame from (date, value) pairs for one column."""
    rows = ({"date": date, column: value, **constants} for date, value in dated_values)
    return make_input_df(spark, "daily_ledger", make_ledger_rows(*rows))


def with_january_dates(*values):
    return [(f"2024-01-{day:02d}", value) for day, value in enumerate(values, start=1)]


def test_price_band_includes_lower_bound_and_excludes_upper_bound(spark):
    ledger = make_ledger_series(
        spark, "btc_price_usd", with_january_dates(19999.99, 20000, None, math.nan)
    )
    assert collect_tuples(
        summaries.profitability_bands(ledger), "price_band_label", "days"
    ) == [
        ("$15,000–$20,000", 1),
        ("$20,000–$25,000", 1),
        (None, 2),
    ]


def test_extreme_days_breaks_ties_by_earliest_date_and_ignores_nulls(spark):
    ledger = make_ledger_series(
        spark,
        "gross_profit_usd",
        reversed(with_january_dates(None, 5, -1, 5, -1, math.nan)),
    )
    assert collect_tuples(
        summaries.extreme_days(ledger), "best_day", "worst_day", "peak_price_date"
    ) == [(parse_date("2024-01-02"), parse_date("2024-01-03"), None)]


def test_month_over_month_change_forward_fills_missing_prices(spark):
    prices = [("2024-01-05", 100), ("2024-02-05", None), ("2024-05-05", 150)]
    monthly_df = summaries.monthly_summary(
        make_ledger_series(spark, "btc_price_usd", prices)
    )
    assert collect_tuples(monthly_df, "month", "price_mom_pct") == [
        (1, None),
        (2, 0),
        (5, 50),
    ]


def test_moving_average_window_includes_only_29_preceding_days(spark):
    revenues = [
        ("2024-01-01", 1000),
        ("2024-01-02", 10),
        ("2024-01-31", 5),
        ("2024-01-31", 15),
    ]
    averages = trends.moving_averages(
        make_ledger_series(spark, "daily_revenue_usd", revenues)
    )
    assert collect_tuples(averages, "date", "revenue_30d_ma")[-1] == (
        parse_date("2024-01-31"),
        15,
    )


def test_loss_streaks_skip_null_days_and_count_zero_as_loss(spark):
    zero_sum_profits = [("2024-01-08", 0.1), ("2024-01-08", 0.2), ("2024-01-08", -0.3)]
    ledger = make_ledger_series(
        spark,
        "gross_profit_usd",
        with_january_dates(1, -2, None, 0, 3) + zero_sum_profits,
    )
    assert collect_tuples(trends.loss_streaks(ledger)) == [
        (
            1,
            parse_date("2024-01-02"),
            parse_date("2024-01-04"),
            2,
            -2,
            parse_date("2024-01-05"),
        ),
        (1, parse_date("2024-01-08"), parse_date("2024-01-08"), 1, 0, None),
    ]


def test_max_drawdown_continues_through_partial_recovery(spark):
    ledger = make_ledger_series(
        spark, "gross_profit_usd", with_january_dates(-1, 11, -4, 1, -3, None, 6, -5)
    )
    assert collect_tuples(trends.profit_drawdowns(ledger)) == [
        (
            1,
            6,
            parse_date("2024-01-02"),
            parse_date("2024-01-05"),
            parse_date("2024-01-07"),
        )
    ]


def test_tariff_shock_counts_only_days_with_profit_at_most_added_cost(spark):
    ledger = spark.range(1, 30_000).select(
        explode(array(lit(0), lit(1))).alias("fleet_id"),
        col("id").cast("double").alias("daily_power_kwh"),
    )
    profit = (col("daily_power_kwh") + col("fleet_id")) / 100
    shock = scenarios.tariff_shock(ledger.withColumn("gross_profit_usd", profit))
    assert collect_tuples(shock, "fleet_id", "days_wiped_out") == [(0, 29_999), (1, 0)]


def test_correlation_is_null_for_constant_column(spark):
    ledger = make_ledger_series(
        spark, "btc_price_usd", with_january_dates(1, 2, 3), gross_profit_usd=0.1
    )
    assert collect_tuples(price_profit_correlation(ledger)) == [(1, 3, None)]


def test_reward_schedule_uses_latest_overlapping_era_and_leaves_gaps_uncovered(spark):
    eras = [
        {"schedule": "s", "valid_to": "2024-01-04", "block_reward_btc": 100},
        {"schedule": "s", "valid_from": "2024-01-02", "valid_to": "2024-01-03"},
        {"schedule": "s", "valid_from": "2024-01-05", "block_reward_btc": 1},
    ]
    eras[1]["block_reward_btc"] = 10
    ledger = make_ledger_series(
        spark, "blocks_per_day_expected", with_january_dates(1, 1, 1, 1, 1)
    )
    result = network_effects.reward_schedule_revenue(
        ledger, make_input_df(spark, "reward_schedules", eras)
    )
    assert collect_tuples(result, "covered_days", "uncovered_days", "btc_mined") == [
        (4, 1, 211)
    ]


def test_tied_fleets_share_rank_and_prior_rank_uses_previous_calendar_month(spark):
    costs = [(1, "01", 5), (2, "01", 5), (3, "01", 7), (3, "02", 1), (1, "03", 9)]
    rows = (
        {"fleet_id": fleet_id, "date": f"2024-{month}-09", "total_cost_usd": cost}
        for fleet_id, month, cost in costs
    )
    ledger = make_input_df(spark, "daily_ledger", make_ledger_rows(*rows)).withColumn(
        "btc_mined_daily", lit(1.0)
    )
    ranking = benchmarks.rank_fleets_by_cost(ledger)
    assert collect_tuples(
        ranking, "month", "fleet_id", "cost_rank", "fleets", "prior_rank"
    ) == [
        (1, 1, 1, 3, None),
        (1, 2, 1, 3, None),
        (1, 3, 3, 3, None),
        (2, 3, 1, 1, 3),
        (3, 1, 1, 1, None),
    ]


def test_monthly_and_band_totals_reconcile_with_kpi_summary(spark, sample_dir):
    ledger = read_ledger(spark, sample_dir)
    kpis = summaries.kpi_summary(ledger)
    months_by_fleet = summaries.monthly_summary(ledger).groupBy("fleet_id")
    final_profit = max_by("cumulative_profit", struct("year", "month"))
    bands_by_fleet = summaries.profitability_bands(ledger).groupBy("fleet_id")
    assert collect_tuples(
        months_by_fleet.agg(exact_sum("total_revenue"), final_profit)
    ) == collect_tuples(kpis, "fleet_id", "total_revenue_usd", "gross_profit_usd")
    assert collect_tuples(
        bands_by_fleet.sum("days", "profitable_days")
    ) == collect_tuples(kpis, "fleet_id", "total_days", "profitable_days")


def test_scenario_profit_increases_with_price_and_decreases_with_tariff(
    spark, sample_dir
):
    active_days_df = read_ledger(spark, sample_dir).filter(
        "btc_mined_daily > 0 AND daily_power_kwh > 0"
    )
    grid_shape = (len(scenarios.CURVE_PRICES), len(scenarios.SLIDER_CENTS))
    profits = np.array(collect_tuples(scenarios.profit_curve(active_days_df)))[
        :, -1
    ].reshape(-1, *grid_shape)
    assert (np.diff(profits, axis=1) > 0).all() and (np.diff(profits, axis=2) < 0).all()


def test_monthly_summary_is_independent_of_other_fleets_and_partitioning(
    spark, sample_dir
):
    ledger = read_ledger(spark, sample_dir)
    is_largest_fleet = col("fleet_id") == ledger.agg(mode("fleet_id")).first()[0]
    expected_df = (
        summaries.monthly_summary(ledger).filter(is_largest_fleet).drop("fleet_id")
    )
    single_fleet_df = summaries.monthly_summary(
        ledger.filter(is_largest_fleet).repartition(7), keys=()
    )
    assert collect_tuples(single_fleet_df) == collect_tuples(expected_df)
