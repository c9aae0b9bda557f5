"""DuckDB reference queries for the jobs in :mod:`rigbooks.plans.dashboard`."""

from __future__ import annotations

from rigbooks.plans.analysis_sql import (
    BREAKEVEN_SENSITIVITY,
    COST_BREAKDOWN,
    MONTHLY_SUMMARY,
)
from rigbooks.plans.common_sql import (
    LEDGER,
    safe_divide,
    divide_or_zero,
    decimal_sum,
    null_safe_subtract,
    round_half_even,
    sum_or_zero,
)

_REVENUE = decimal_sum("daily_revenue_usd")
_COST = decimal_sum("total_cost_usd")
_PROFIT = null_safe_subtract(_REVENUE, _COST)

TABLE_PROFILES = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT fleet_id) AS fleets,
        min({date_expr}) AS first_date, max({date_expr}) AS last_date FROM {relation}"""
    for name, relation, date_expr in [
        ("MiningData", "daily_ledger", "date"),
        ("MonthlySummary", f"({MONTHLY_SUMMARY})", "make_date(year, month, 1)"),
        ("CostBreakdown", f"({COST_BREAKDOWN})", "make_date(year, month, 1)"),
        ("BreakevenScenarios", f"({BREAKEVEN_SENSITIVITY})", "NULL::DATE"),
        ("MinerFleet", "miners", "install_date"),
    ]
)

EXECUTIVE_BY_YEAR = f"""
SELECT fleet_id, year, {_REVENUE} AS total_revenue, {_COST} AS total_cost,
    {_PROFIT} AS gross_profit, {divide_or_zero(_PROFIT, _REVENUE)} * 100 AS overall_margin_pct,
    sum(btc_mined_daily) AS total_btc_mined,
    nullif(count(*) FILTER (is_profitable = 1), 0) AS profitable_days,
    avg(btc_price_usd) AS avg_btc_price, avg(breakeven_btc_price) AS avg_breakeven_price
FROM {LEDGER} GROUP BY fleet_id, ROLLUP (year)"""

PROFITABILITY_BY_QUARTER = f"""
SELECT fleet_id, quarter, avg(btc_price_usd) AS avg_btc_price,
    avg(breakeven_btc_price) AS avg_breakeven_price,
    {divide_or_zero(null_safe_subtract("avg_btc_price", "avg_breakeven_price"), "avg_breakeven_price")} * 100
        AS breakeven_gap_pct,
    avg(roi_annualized_pct) AS annualized_roi_pct, avg(profit_margin_pct) AS profit_margin_pct
FROM {LEDGER} GROUP BY fleet_id, quarter"""

MONTHLY_MATRIX = f"""
SELECT fleet_id, coalesce(l.month_name, 'Total') AS month_name, year, month,
    {_REVENUE} AS total_revenue, {_COST} AS total_cost, {_PROFIT} AS gross_profit,
    avg(profit_margin_pct) AS profit_margin_pct
FROM {LEDGER} l GROUP BY GROUPING SETS ((fleet_id, l.month_name, year, month), (fleet_id))"""

COST_MEASURES = f"""
SELECT fleet_id, year, sum(daily_elec_cost_usd) AS total_electricity_cost,
    sum(pool_fee_usd) AS total_pool_fees, sum(opex_other_usd) AS total_other_opex,
    {_COST} AS total_cost,
    {divide_or_zero("total_electricity_cost", _COST)} * 100 AS electricity_pct_of_cost,
    {divide_or_zero(_COST, "sum(btc_mined_daily)")} AS cost_per_btc_mined
FROM {LEDGER} GROUP BY fleet_id, ROLLUP (year)"""

COST_MIX = f"""
SELECT *, {safe_divide("amount_usd", "sum(amount_usd) OVER (PARTITION BY fleet_id)")} * 100 AS share_pct
FROM (
    SELECT fleet_id, unnest(['electricity', 'pool_fees', 'other_opex']) AS cost_type,
        unnest([{sum_or_zero("daily_elec_cost_usd")}, {sum_or_zero("pool_fee_usd")}, {sum_or_zero("opex_other_usd")}])
            AS amount_usd
    FROM {LEDGER} GROUP BY fleet_id)"""

ENERGY_TREND = f"""
SELECT fleet_id, year, month, avg(daily_power_kwh) AS avg_daily_kwh,
    avg(daily_elec_cost_usd) AS avg_daily_elec_cost, avg(avg_elec_cost_kwh) AS avg_electricity_rate,
    avg(revenue_per_kwh) AS revenue_per_kwh
FROM {LEDGER} GROUP BY fleet_id, year, month"""

OPERATOR_SLICER_TOTALS = f"""
SELECT operator_id, coalesce(quarter, year::VARCHAR, 'All') AS period,
    count(DISTINCT fleet_id) AS fleets, {_REVENUE} AS total_revenue, {_COST} AS total_cost,
    {_PROFIT} AS gross_profit, sum(btc_mined_daily) AS total_btc_mined,
    {divide_or_zero(_COST, "total_btc_mined")} AS cost_per_btc_mined,
    {divide_or_zero(_PROFIT, _REVENUE)} * 100 AS overall_margin_pct,
    avg(profit_margin_pct) AS profit_margin_pct
FROM {LEDGER} GROUP BY ROLLUP (operator_id), ROLLUP (year, quarter) HAVING count(*) > 0"""


def _windowed_profit(window: str) -> str:
    return null_safe_subtract(
        decimal_sum("daily_revenue_usd", window), decimal_sum("total_cost_usd", window)
    )


CUMULATIVE_PROFIT = f"""
SELECT DISTINCT fleet_id, date,
    {_windowed_profit("OVER (PARTITION BY fleet_id, date)")} AS gross_profit,
    {_windowed_profit("OVER (PARTITION BY fleet_id ORDER BY date)")} AS cumulative_profit,
    {_windowed_profit("OVER (PARTITION BY fleet_id, year ORDER BY date)")} AS year_cumulative_profit
FROM {LEDGER}"""


def thirty_day_windows(key: str) -> str:
    """Return a subquery of daily revenue and profit per key, with trailing 30-day averages."""
    return f"""(
    WITH days AS (
        SELECT {key}, date, {_REVENUE} AS revenue, {_PROFIT} AS profit
        FROM {LEDGER} GROUP BY {key}, date
    )
    SELECT d.{key}, d.date, d.revenue AS total_revenue, d.profit AS gross_profit,
        count(*) AS window_days, avg(w.revenue) AS revenue_30d_ma, avg(w.profit) AS profit_30d_ma
    FROM days d JOIN days w ON w.{key} = d.{key} AND w.date BETWEEN d.date - 29 AND d.date
    GROUP BY 1, 2, 3, 4)"""


MOVING_AVERAGES = (
    f"SELECT * EXCLUDE (window_days) FROM {thirty_day_windows('fleet_id')}"
)

_REVENUE_CHANGE_PCT = (
    f"{divide_or_zero('coalesce(t.revenue, 0) - p.revenue', 'p.revenue')} * 100"
)

REVENUE_MONTH_OVER_MONTH = f"""
WITH months AS (
    SELECT fleet_id, year, month, {_REVENUE} AS revenue FROM {LEDGER} GROUP BY fleet_id, year, month
)
SELECT t.fleet_id, t.year, t.month, t.revenue AS total_revenue, p.revenue AS prior_revenue,
    {_REVENUE_CHANGE_PCT} AS revenue_mom_pct
FROM months t LEFT JOIN months p
    ON p.fleet_id = t.fleet_id AND p.year * 12 + p.month + 1 = t.year * 12 + t.month"""

REVENUE_YEAR_OVER_YEAR = f"""
WITH periods AS (
    SELECT fleet_id, year, month, {_REVENUE} AS revenue
    FROM {LEDGER} GROUP BY fleet_id, year, ROLLUP (month)
)
SELECT t.fleet_id, t.year, t.month, t.revenue AS total_revenue, p.revenue AS prior_revenue,
    {_REVENUE_CHANGE_PCT} AS revenue_yoy_pct
FROM periods t LEFT JOIN periods p
    ON p.fleet_id = t.fleet_id AND p.year + 1 = t.year AND p.month IS NOT DISTINCT FROM t.month"""

LOSS_STREAKS = f"""
WITH days AS (
    SELECT fleet_id, date, {decimal_sum("gross_profit_usd")} AS profit FROM {LEDGER}
    WHERE gross_profit_usd IS NOT NULL GROUP BY fleet_id, date
), marked AS (
    SELECT *, count(*) FILTER (profit > 0) OVER w AS gains_so_far, lead(date) OVER w AS next_date
    FROM days WINDOW w AS (PARTITION BY fleet_id ORDER BY date)
)
SELECT fleet_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
    sum(profit) AS total_profit, last(next_date ORDER BY date) AS recovery_date
FROM marked WHERE profit <= 0 GROUP BY fleet_id, gains_so_far"""

PROFIT_DRAWDOWNS = f"""
WITH balances AS (
    SELECT DISTINCT fleet_id, date,
        {decimal_sum("gross_profit_usd", "OVER (PARTITION BY fleet_id ORDER BY date)")} AS balance
    FROM {LEDGER} WHERE gross_profit_usd IS NOT NULL
), falls AS (
    SELECT b.fleet_id, b.date, {round_half_even("greatest(max(e.balance), 0) - b.balance")} AS drawdown
    FROM balances b JOIN balances e ON e.fleet_id = b.fleet_id AND e.date <= b.date
    GROUP BY b.fleet_id, b.date, b.balance
), deepest AS (
    SELECT * FROM falls WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY fleet_id ORDER BY drawdown DESC, date) = 1
)
SELECT d.fleet_id, d.drawdown, max(h.date) FILTER (h.date < d.date) AS peak_date,
    d.date AS trough_date, min(h.date) FILTER (h.date > d.date) AS recovery_date
FROM deepest d LEFT JOIN falls h ON h.fleet_id = d.fleet_id AND h.drawdown = 0
GROUP BY d.fleet_id, d.drawdown, d.date"""

DASHBOARD_CARDS = f"""
SELECT e.* EXCLUDE (year),
    {divide_or_zero(null_safe_subtract("avg_btc_price", "avg_breakeven_price"), "avg_breakeven_price")} * 100
        AS breakeven_gap_pct,
    annualized_roi_pct, profit_margin_pct, c.* EXCLUDE (fleet_id, year, total_cost), avg_daily_kwh,
    avg_daily_elec_cost, avg_electricity_rate, revenue_per_kwh
FROM ({EXECUTIVE_BY_YEAR}) e JOIN ({COST_MEASURES}) c USING (fleet_id) JOIN (
    SELECT fleet_id, avg(roi_annualized_pct) AS annualized_roi_pct,
        avg(profit_margin_pct) AS profit_margin_pct, avg(daily_power_kwh) AS avg_daily_kwh,
        avg(daily_elec_cost_usd) AS avg_daily_elec_cost,
        avg(avg_elec_cost_kwh) AS avg_electricity_rate, avg(revenue_per_kwh) AS revenue_per_kwh
    FROM {LEDGER} GROUP BY fleet_id
) USING (fleet_id)
WHERE e.year IS NULL AND c.year IS NULL"""

QUARTER_TIME_MEASURES = f"""
WITH months AS (
    SELECT fleet_id, quarter, month, {_REVENUE} AS revenue FROM {LEDGER} GROUP BY 1, 2, 3
), days AS (
    SELECT DISTINCT fleet_id, quarter, month, date,
        {_windowed_profit("OVER (PARTITION BY fleet_id, quarter ORDER BY date)")} AS cumulative_profit
    FROM {LEDGER}
)
SELECT t.fleet_id, t.quarter, date, cumulative_profit, t.revenue AS month_revenue,
    p.revenue AS prior_revenue, {_REVENUE_CHANGE_PCT} AS revenue_mom_pct
FROM days JOIN months t USING (fleet_id, quarter, month)
LEFT JOIN months p ON (p.fleet_id, p.quarter, p.month + 1) = (t.fleet_id, t.quarter, t.month)"""
