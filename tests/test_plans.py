"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from unittest import mock

import pytest

from rigbooks.cluster.distribution import BROADCAST_THRESHOLD_KEY
from rigbooks.functions import measures
from rigbooks.functions.periods import calendar_labels
from rigbooks.operators import daily_model, pages, summaries
from rigbooks.plans import (
    collection,
    comparisons,
    comparisons_sql,
    dashboard,
    fleets,
    fleets_sql,
    outlook,
    upkeep,
    what_if,
    what_if_sql,
)
from rigbooks.sources import files
from rigbooks.sources.tables import read_ledger, read_table
from tests.support import assert_matches_sql, settings, collect_tuples


@pytest.fixture
def plan_of(capsys, spark):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield explain


def find_shuffles(plan):
    return re.findall(r"Exchange (hash|range)partitioning", plan)


@pytest.mark.parametrize(
    "job",
    [
        collection.network_feed_gaps,
        comparisons.fleet_cost_ranking,
        dashboard.moving_averages_30d,
        fleets.gap_filled_monthly_profit,
        fleets.installed_capacity_profit,
        fleets.location_economics,
        outlook.dashboard_forecast_curve,
        what_if.reward_schedule_revenue,
        what_if.what_if_grid,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_joins_or_python_udfs(
    spark, awkward_dir, plan_of, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", plan_of(job(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "job, statement",
    [
        (
            comparisons.intraday_breakeven_exposure,
            comparisons_sql.INTRADAY_BREAKEVEN_EXPOSURE,
        ),
        (fleets.curtailment_gain, fleets_sql.CURTAILMENT_GAIN),
        (fleets.miner_profitability, fleets_sql.MINER_PROFITABILITY),
        (what_if.saved_scenario_results, what_if_sql.SAVED_SCENARIO_RESULTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_are_unchanged_with_broadcast_thresholds_disabled(
    spark, awkward_dir, plan_of, job, statement
):
    no_broadcast_conf = {
        BROADCAST_THRESHOLD_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf):
        result = job(spark, awkward_dir)
        # There are fewer hot keys than tasks, so the hot key list is always broadcast.
        assert not re.search(
            r"Broadcast\w+Join (?!\[hashed_key)|Cartesian", plan_of(result)
        )
        assert_matches_sql(result, awkward_dir, statement)


def test_measure_prunes_columns_and_shuffles_once(spark, awkward_dir, plan_of):
    plan = plan_of(what_if.halving_projection(spark, awkward_dir))
    assert (
        "struct<fleet_id:bigint,btc_price_usd:double,breakeven_btc_price:double>"
        in plan
    )
    assert find_shuffles(plan) == ["hash"]


def test_feed_filter_is_pushed_down_and_json_is_parsed_once(
    spark, awkward_dir, plan_of
):
    plan = plan_of(collection.network_feed_gaps(spark, awkward_dir))
    assert "In(feed, [difficulty,hashrate])" in plan
    assert plan.count("parseJson") == 1


@pytest.mark.parametrize(
    "slicer, first, last",
    [
        ("year = 2024", "2024-01-01", "2024-12-31"),
        ("quarter IN ('2021Q4', '2024Q1')", "2021-10-01", "2024-03-31"),
        ("year = 2024 AND fleet_id = 1", None, None),
        ("year = 2024 OR Date IS NOT NULL", None, None),
    ],
)
def test_calendar_slicer_is_pushed_down_as_date_range_without_dropping_rows(
    spark, awkward_dir, plan_of, slicer, first, last
):
    ledger = read_ledger(spark, awkward_dir)
    selected_measures = [measures.total_revenue]
    sliced_df = pages.evaluate_measures(
        ledger, selected_measures, ["date"], where=slicer
    )
    pushed_filters = f"GreaterThanOrEqual(date,{first}), LessThanOrEqual(date,{last})"
    assert (pushed_filters in plan_of(sliced_df)) == (first is not None)
    baseline_df = ledger.withColumns(calendar_labels()).where(slicer)
    assert (
        collect_tuples(sliced_df)
        == collect_tuples(
            pages.evaluate_measures(baseline_df, selected_measures, ["date"])
        )
        != []
    )


def test_positive_price_filter_is_pushed_down(spark, awkward_dir, plan_of):
    positive_ticks = read_table(
        spark, awkward_dir, "price_ticks", positive=["btc_price_usd"]
    )
    assert "GreaterThan(btc_price_usd,0.0)" in plan_of(positive_ticks)
    all_ticks = read_table(spark, awkward_dir, "price_ticks")
    assert collect_tuples(positive_ticks) == collect_tuples(
        all_ticks.where("btc_price_usd > 0")
    )


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of):
    pre_shuffle_plan = plan_of(upkeep.latest_days(spark, awkward_dir)).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_sorting_monthly_summary_adds_no_shuffle(spark, awkward_dir, plan_of):
    monthly_df = summaries.monthly_summary(read_ledger(spark, awkward_dir))
    assert find_shuffles(plan_of(monthly_df.orderBy("fleet_id", "year", "month"))) == [
        "range",
        "hash",
    ]


def test_sorting_daily_fact_adds_no_shuffle_after_explode(spark, awkward_dir, plan_of):
    table_names = ("miners", "price_history", "network_history")
    fact_df = daily_model.daily_fact(
        *(read_table(spark, awkward_dir, name) for name in table_names)
    )
    post_explode_plan = plan_of(fact_df.orderBy("fleet_id", "date")).split("Generate")[
        0
    ]
    assert not find_shuffles(post_explode_plan)


def test_writing_daily_fact_adds_no_sort_or_shuffle_after_explode(
    spark, awkward_dir, plan_of
):
    with mock.patch.object(files, "replacing", wraps=files.replacing) as write_spy:
        fleets.daily_fact(spark, awkward_dir)
    post_explode_plan, pre_explode_plan = plan_of(write_spy.call_args.args[0]).split(
        "Generate"
    )
    assert (
        "Sort" in pre_explode_plan
        and "Sort" not in post_explode_plan
        and not find_shuffles(post_explode_plan)
    )
