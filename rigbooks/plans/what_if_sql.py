"""DuckDB SQL reference queries for the jobs in :mod:`rigbooks.plans.what_if`."""

from __future__ import annotations

from rigbooks.plans.common_sql import (
    LEDGER,
    nan_to_null,
    to_decimal,
    safe_divide,
    divide_or_zero,
    mean,
    null_safe_subtract,
)

_MEANS = f"{mean('btc_mined_daily')} AS btc, {mean('daily_power_kwh')} AS kwh"
_FLEET_MEANS = f"(SELECT fleet_id, {_MEANS} FROM {LEDGER} GROUP BY fleet_id)"
_TARIFFS = "range(2, 13) tariffs(elec_rate_cents)"

_REVENUE = "(btc_price * btc)"
_ELECTRICITY_COST = "(kwh * (elec_rate_cents / 1e2))"
_PROFIT = null_safe_subtract(
    _REVENUE, _ELECTRICITY_COST, f"{_REVENUE} * 2e-2", f"{_REVENUE} * 5e-2"
)
_SCENARIO_METRICS = f"""
    {_REVENUE} AS daily_revenue, {_ELECTRICITY_COST} AS elec_cost, {_PROFIT} AS daily_profit,
    {divide_or_zero(_PROFIT, _REVENUE)} * 100 AS margin_pct,
    {divide_or_zero(_ELECTRICITY_COST + " * 107e-2", "btc")} AS breakeven_price,
    {_PROFIT} * 365 AS annual_profit"""


def _round_to_cents(expr: str) -> str:
    return f"(round({expr} * 100 + sign({expr}) * 1e-7) / 100 + 0e0)"


WHAT_IF_GRID = f"""
SELECT fleet_id, btc_price, elec_rate_cents, {_SCENARIO_METRICS}
FROM {_FLEET_MEANS}, range(10000, 100001, 1000) prices(btc_price), {_TARIFFS}"""

PROFIT_CURVE = f"""
SELECT fleet_id, btc_price, elec_rate_cents, {_PROFIT} AS profit_at_price
FROM {_FLEET_MEANS}, range(10000, 100001, 5000) prices(btc_price), {_TARIFFS}"""

SCENARIO_BARS = f"""
SELECT fleet_id, year, unnest(['Revenue', 'Cost', 'Profit']) AS category,
    unnest([1, 2, 3]) AS sort_order, unnest([{_REVENUE}, {_ELECTRICITY_COST}, {_PROFIT}]) AS bar_value
FROM (
    SELECT fleet_id, year, {_MEANS}, 30000 AS btc_price, 5 AS elec_rate_cents
    FROM {LEDGER} GROUP BY fleet_id, year)"""

NAMED_SCENARIOS = f"""
SELECT fleet_id, scenario, sort_order, btc_price::BIGINT AS btc_price, elec_rate_cents,
    {_round_to_cents(_REVENUE)} AS scenario_revenue, {_round_to_cents(_PROFIT)} AS scenario_profit,
    scenario_profit * 365 AS scenario_annual
FROM {_FLEET_MEANS}, {_TARIFFS},
    (VALUES ('Bear Market', 20000, 1), ('Base Case', 40000, 2), ('Bull Market', 80000, 3))
        markets(scenario, btc_price, sort_order)"""

SAVED_SCENARIO_RESULTS = f"""
WITH settings AS (
    SELECT * REPLACE (coalesce(btc_price, 30000) AS btc_price,
        coalesce(elec_rate_cents, 5) AS elec_rate_cents), s.btc_price IS NOT NULL AS has_price
    FROM saved_scenarios s
), sliced AS (
    SELECT scenario_id, {_MEANS}
    FROM settings s LEFT JOIN {LEDGER} l
        ON l.fleet_id = s.fleet_id AND l.year = coalesce(base_year, l.year)
    GROUP BY scenario_id
), curve AS (
    SELECT scenario_id, if(has_price, {_PROFIT}, NULL) AS profit_at_price
    FROM settings LEFT JOIN {_FLEET_MEANS} USING (fleet_id)
)
SELECT scenario_id, fleet_id, scenario, {_SCENARIO_METRICS}, profit_at_price
FROM settings JOIN sliced USING (scenario_id) JOIN curve USING (scenario_id)"""

TARIFF_SHOCK = f"""
SELECT fleet_id, avg(gross_profit_usd) AS avg_daily_profit,
    -1e-2 * avg(daily_power_kwh) AS daily_profit_change,
    avg_daily_profit + daily_profit_change AS shocked_daily_profit,
    count(*) FILTER (gross_profit_usd > 0
        AND {to_decimal("gross_profit_usd")} * 100 <= {to_decimal("daily_power_kwh")}) AS days_wiped_out
FROM {LEDGER} GROUP BY fleet_id"""

HALVING_PROJECTION = f"""
SELECT fleet_id, avg(btc_price_usd) AS avg_btc_price,
    avg(breakeven_btc_price) AS avg_breakeven_price,
    avg_breakeven_price * 2 AS projected_breakeven_price,
    {safe_divide("avg_btc_price - projected_breakeven_price", "projected_breakeven_price")} * 100
        AS projected_gap_pct
FROM {LEDGER} GROUP BY fleet_id"""

REWARD_SCHEDULE_REVENUE = f"""
WITH revalued AS (
    SELECT l.*, era.schedule IS NOT NULL AS covered,
        blocks_per_day_expected * era.block_reward_btc AS btc
    FROM (SELECT * FROM {LEDGER}, (SELECT DISTINCT schedule FROM reward_schedules)) l
    LEFT JOIN {nan_to_null("reward_schedules")} era ON era.schedule = l.schedule
        AND date >= coalesce(valid_from, '-infinity') AND date < coalesce(valid_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY entry_id, l.schedule
        ORDER BY valid_from DESC NULLS LAST, era.block_reward_btc) = 1
)
SELECT fleet_id, schedule, count(*) FILTER (covered) AS covered_days,
    count(*) FILTER (NOT covered) AS uncovered_days, coalesce(sum(btc), 0) AS btc_mined,
    coalesce(sum(btc * btc_price_usd), 0) AS revenue,
    coalesce(sum(daily_revenue_usd) FILTER (covered), 0) AS booked_revenue
FROM revalued GROUP BY fleet_id, schedule"""

BREAKEVEN_LIMITS = f"""
SELECT fleet_id, year, month, days, {safe_divide("cost", "btc")} AS booked_breakeven,
    {safe_divide("107e-2 * elec", "btc")} AS markup_breakeven,
    {safe_divide("elec", "93e-2 * btc")} AS zero_profit_price,
    {safe_divide("93e-2 * revenue", "kwh")} AS zero_profit_tariff,
    ({safe_divide("93e-2 * revenue", "elec")} - 1) * 100 AS difficulty_headroom_pct
FROM (
    SELECT fleet_id, year, month, count(*) AS days, sum(btc_mined_daily) AS btc,
        sum(daily_revenue_usd) AS revenue, sum(daily_power_kwh) AS kwh,
        sum(daily_elec_cost_usd) AS elec, sum(total_cost_usd) AS cost
    FROM {LEDGER}
    WHERE btc_mined_daily + daily_revenue_usd + daily_power_kwh + daily_elec_cost_usd
        + total_cost_usd IS NOT NULL
    GROUP BY fleet_id, year, month)"""
