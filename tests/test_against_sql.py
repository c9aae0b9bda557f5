"""Test every job that can be expressed in SQL against its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rigbooks.plans import (
    analysis,
    analysis_sql,
    collection,
    collection_sql,
    comparisons,
    comparisons_sql,
    dashboard,
    dashboard_sql,
    fleets,
    fleets_sql,
    outlook,
    outlook_sql,
    upkeep,
    upkeep_sql,
    what_if,
    what_if_sql,
)
from rigbooks.streaming import ledger, prices, responses, results_sql
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, write_tables

REFERENCE_QUERIES = {
    analysis.analyze_master_data: analysis_sql.OUTPUT_CONTROLS,
    analysis.analyze_merged_ledger: analysis_sql.MERGED_OUTPUT_CONTROLS,
    analysis.kpi_summary: analysis_sql.KPI_SUMMARY,
    analysis.monthly_summary: analysis_sql.MONTHLY_SUMMARY,
    analysis.profitability_bands: analysis_sql.PROFITABILITY_BANDS,
    analysis.cost_breakdown: analysis_sql.COST_BREAKDOWN,
    analysis.cost_breakdown_long: analysis_sql.COST_BREAKDOWN_LONG,
    analysis.difficulty_impact: analysis_sql.DIFFICULTY_IMPACT,
    analysis.halving_comparison: analysis_sql.HALVING_COMPARISON,
    analysis.breakeven_sensitivity: analysis_sql.BREAKEVEN_SENSITIVITY,
    analysis.top_price_bands: analysis_sql.TOP_PRICE_BANDS,
    analysis.halving_revenue_change: analysis_sql.HALVING_REVENUE_CHANGE,
    analysis.extreme_months: analysis_sql.EXTREME_MONTHS,
    analysis.revenue_attribution: analysis_sql.REVENUE_ATTRIBUTION,
    collection.collect_master_data: collection_sql.RUN_MASTER_ROWS,
    collection.daily_prices: collection_sql.PRIMARY_PRICES,
    collection.daily_prices_from_candles: collection_sql.CANDLE_PRICES,
    collection.prices_with_fallback: collection_sql.PRICES_WITH_FALLBACK,
    collection.daily_network: collection_sql.DAILY_NETWORK,
    collection.collection_run_status: collection_sql.RUN_STATUS,
    collection.feeds_to_kpis: collection_sql.RUN_KPIS,
    collection.network_feed_gaps: collection_sql.NETWORK_FEED_GAPS,
    collection.feed_points: collection_sql.FEED_POINTS,
    comparisons.fleet_cost_ranking: comparisons_sql.FLEET_COST_RANKING,
    comparisons.price_feed_reconciliation: comparisons_sql.PRICE_FEED_RECONCILIATION,
    comparisons.intraday_breakeven_exposure: comparisons_sql.INTRADAY_BREAKEVEN_EXPOSURE,
    dashboard.dashboard_import: dashboard_sql.TABLE_PROFILES,
    dashboard.dashboard_cards: dashboard_sql.DASHBOARD_CARDS,
    dashboard.executive_by_year: dashboard_sql.EXECUTIVE_BY_YEAR,
    dashboard.profitability_by_quarter: dashboard_sql.PROFITABILITY_BY_QUARTER,
    dashboard.monthly_matrix: dashboard_sql.MONTHLY_MATRIX,
    dashboard.cost_measures: dashboard_sql.COST_MEASURES,
    dashboard.cost_mix: dashboard_sql.COST_MIX,
    dashboard.energy_trend: dashboard_sql.ENERGY_TREND,
    dashboard.cumulative_profit: dashboard_sql.CUMULATIVE_PROFIT,
    dashboard.revenue_month_over_month: dashboard_sql.REVENUE_MONTH_OVER_MONTH,
    dashboard.moving_averages_30d: dashboard_sql.MOVING_AVERAGES,
    dashboard.revenue_year_over_year: dashboard_sql.REVENUE_YEAR_OVER_YEAR,
    dashboard.quarter_time_measures: dashboard_sql.QUARTER_TIME_MEASURES,
    dashboard.operator_slicer_totals: dashboard_sql.OPERATOR_SLICER_TOTALS,
    dashboard.loss_streaks: dashboard_sql.LOSS_STREAKS,
    dashboard.profit_drawdowns: dashboard_sql.PROFIT_DRAWDOWNS,
    fleets.expand_fleet: fleets_sql.PLANNED_MACHINES,
    fleets.miner_inventory: fleets_sql.MINER_INVENTORY,
    fleets.daily_fact: fleets_sql.DAILY_FACT,
    fleets.purchase_plan_impact: fleets_sql.PURCHASE_PLAN_IMPACT,
    fleets.hardware_payback: fleets_sql.HARDWARE_PAYBACK,
    fleets.fleet_by_model: fleets_sql.FLEET_BY_MODEL,
    fleets.inventory_audit: fleets_sql.INVENTORY_AUDIT,
    fleets.gap_filled_monthly_profit: fleets_sql.GAP_FILLED_MONTHLY_PROFIT,
    fleets.installed_capacity_profit: fleets_sql.INSTALLED_CAPACITY_PROFIT,
    fleets.miner_profitability: fleets_sql.MINER_PROFITABILITY,
    fleets.curtailment_gain: fleets_sql.CURTAILMENT_GAIN,
    fleets.location_economics: fleets_sql.LOCATION_ECONOMICS,
    fleets.model_economics: fleets_sql.MODEL_ECONOMICS,
    fleets.hashrate_cost_curve: fleets_sql.HASHRATE_COST_CURVE,
    outlook.price_profit_correlation: outlook_sql.PRICE_PROFIT_CORRELATION,
    outlook.revenue_forecast: outlook_sql.REVENUE_FORECAST,
    outlook.revenue_smoothing: outlook_sql.REVENUE_SMOOTHING,
    outlook.forecast_backtest: outlook_sql.FORECAST_BACKTEST,
    upkeep.load_master_csv: upkeep_sql.ACCEPTED_LINES,
    upkeep.upload_restatements: upkeep_sql.UPLOAD_RESTATEMENTS,
    upkeep.ledger_profile: upkeep_sql.LEDGER_PROFILE,
    upkeep.ledger_arrival_delays: upkeep_sql.ARRIVAL_DELAYS,
    upkeep.latest_days: upkeep_sql.LATEST_DAYS,
    upkeep.price_history_upsert: upkeep_sql.MERGED_PRICE_HISTORY,
    upkeep.ledger_upsert: upkeep_sql.MERGED_LEDGER,
    upkeep.monthly_totals_refresh: upkeep_sql.MONTHLY_TOTALS,
    upkeep.ledger_audit: upkeep_sql.LEDGER_FINDINGS,
    upkeep.ledger_price_backfill: upkeep_sql.REPAIRED_LEDGER,
    what_if.what_if_grid: what_if_sql.WHAT_IF_GRID,
    what_if.scenario_bars: what_if_sql.SCENARIO_BARS,
    what_if.profit_curve: what_if_sql.PROFIT_CURVE,
    what_if.named_scenarios: what_if_sql.NAMED_SCENARIOS,
    what_if.saved_scenario_results: what_if_sql.SAVED_SCENARIO_RESULTS,
    what_if.tariff_shock: what_if_sql.TARIFF_SHOCK,
    what_if.halving_projection: what_if_sql.HALVING_PROJECTION,
    what_if.reward_schedule_revenue: what_if_sql.REWARD_SCHEDULE_REVENUE,
    what_if.breakeven_limits: what_if_sql.BREAKEVEN_LIMITS,
    ledger.stream_fleet_kpis: results_sql.FLEET_KPIS,
    ledger.stream_moving_averages: results_sql.OPERATOR_AVERAGES,
    ledger.stream_profitability_alerts: results_sql.PROFITABILITY_ALERTS,
    prices.stream_daily_prices: results_sql.SOURCE_DAYS,
    prices.stream_fleet_profit: results_sql.LIVE_FLEET_PROFIT,
    responses.stream_candle_days: results_sql.CANDLE_DAYS,
    responses.stream_network_alignment: results_sql.NETWORK_PAIRS,
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons_under_way(request, spark):
    """Run the selected comparisons concurrently, since small jobs mostly wait on Spark scheduling."""
    data_dir = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    selected_jobs = [case["job"] for case in cases if request.param in case.values()]

    def compare(job):
        assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_QUERIES[job])

    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(compare, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons_under_way, job):
    comparisons_under_way[job].result()


@pytest.mark.parametrize(
    "job, emptied",
    [
        (analysis.analyze_merged_ledger, "daily_ledger"),
        (collection.collection_run_status, "feed_responses"),
        (collection.collect_master_data, "miners"),
        (comparisons.intraday_breakeven_exposure, "price_ticks"),
        (comparisons.price_feed_reconciliation, "price_history"),
        (fleets.curtailment_gain, "price_history"),
        (fleets.daily_fact, "price_history"),
        (fleets.gap_filled_monthly_profit, "network_history"),
        (fleets.hardware_payback, "hardware_prices"),
        (fleets.hardware_payback, "price_history"),
        (fleets.hashrate_cost_curve, "network_history"),
        (fleets.installed_capacity_profit, "network_history"),
        (fleets.inventory_audit, "hardware_models"),
        (fleets.location_economics, "price_history"),
        (fleets.miner_profitability, "network_history"),
        (fleets.purchase_plan_impact, "price_history"),
        (prices.stream_fleet_profit, "network_history"),
        (upkeep.ledger_upsert, "daily_ledger"),
        (upkeep.price_history_upsert, "price_ticks"),
        (what_if.reward_schedule_revenue, "reward_schedules"),
        (what_if.saved_scenario_results, "daily_ledger"),
    ],
)
def test_job_matches_reference_sql_with_one_empty_input(spark, tmp_path, job, emptied):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables() | {emptied: []})
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_QUERIES[job])
