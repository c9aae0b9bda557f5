"""DuckDB reference queries for the jobs in :mod:`rigbooks.plans.analysis`."""

from __future__ import annotations

from rigbooks.plans.common_sql import (
    LEDGER,
    safe_divide,
    divide_or_zero,
    decimal_sum,
    extreme_day,
    mean,
    pct,
    round_half_even,
    sum_or_zero,
)
from rigbooks.plans.upkeep_sql import MERGED_LEDGER


def kpi_query(relation: str, keys: str) -> str:
    """Build the KPI summary query over a relation of master rows, grouped by ``keys``."""
    return f"""
    SELECT {keys}, min(date) || ' to ' || max(date) AS period, count(*) AS total_days,
        sum(is_profitable)::BIGINT AS profitable_days,
        (count(*) - sum(is_profitable))::BIGINT AS unprofitable_days,
        {pct("sum(is_profitable)", "count(*)", 1)} AS profitability_rate,
        {round_half_even(sum_or_zero("daily_revenue_usd"))} AS total_revenue_usd,
        {round_half_even(sum_or_zero("total_cost_usd"))} AS total_cost_usd,
        {round_half_even(sum_or_zero("gross_profit_usd"))} AS gross_profit_usd,
        {round_half_even(sum_or_zero("btc_mined_daily"), 6)} AS total_btc_mined,
        {round_half_even(divide_or_zero(sum_or_zero("gross_profit_usd"), sum_or_zero("daily_revenue_usd")) + " * 100")}
            AS avg_profit_margin_pct,
        {round_half_even(mean("btc_price_usd"))} AS avg_btc_price_usd,
        {round_half_even(mean("breakeven_btc_price"))} AS avg_breakeven_price,
        {pct(_CUSHION, mean("breakeven_btc_price"), 1)} AS breakeven_gap_pct,
        {round_half_even(mean("roi_annualized_pct"), 1)} AS avg_annualized_roi,
        {round_half_even(mean("revenue_per_kwh"), 4)} AS avg_revenue_per_kwh,
        {extreme_day("gross_profit_usd", "DESC")} AS best_day,
        {round_half_even("max(gross_profit_usd)")} AS best_day_profit,
        {extreme_day("gross_profit_usd", "ASC")} AS worst_day,
        {round_half_even("min(gross_profit_usd)")} AS worst_day_profit,
        {round_half_even("max(btc_price_usd)")} AS peak_btc_price,
        {extreme_day("btc_price_usd", "DESC")} AS peak_price_date,
        {round_half_even("min(btc_price_usd)")} AS lowest_btc_price,
        {extreme_day("btc_price_usd", "ASC")} AS lowest_price_date
    FROM {relation} GROUP BY {keys}"""


_CUSHION = f"{mean('btc_price_usd')} - {mean('breakeven_btc_price')}"

KPI_SUMMARY = kpi_query(LEDGER, "fleet_id")


def _pct_change(value: str) -> str:
    return round_half_even(
        f"({safe_divide(value, f'lag({value}) OVER w')} - 1) * 100", 1
    )


MONTHLY_SUMMARY = f"""
WITH months AS (
    SELECT fleet_id, year, month, month_name, count(*) AS days,
        sum(is_profitable)::BIGINT AS profitable_days, {sum_or_zero("daily_revenue_usd")} AS revenue,
        {sum_or_zero("total_cost_usd")} AS cost, {sum_or_zero("daily_elec_cost_usd")} AS elec,
        {sum_or_zero("pool_fee_usd")} AS pool, {sum_or_zero("opex_other_usd")} AS other_opex,
        {sum_or_zero("gross_profit_usd")} AS profit, {sum_or_zero("btc_mined_daily")} AS btc,
        {mean("btc_price_usd")} AS price, max(btc_price_usd) AS high, min(btc_price_usd) AS low,
        {mean("breakeven_btc_price")} AS breakeven, {mean("fleet_hashrate_ths")} AS avg_hashrate,
        {mean("network_hashrate_ths")} AS avg_difficulty, {mean("roi_annualized_pct")} AS roi,
        {sum_or_zero("daily_power_kwh")} AS kwh, {mean("revenue_per_kwh")} AS avg_rev_kwh
    FROM {LEDGER} GROUP BY fleet_id, year, month, month_name
), filled AS (
    SELECT *, last_value(price IGNORE NULLS) OVER (
        PARTITION BY fleet_id ORDER BY year, month) AS known_price
    FROM months
)
SELECT fleet_id, year, month, month_name, days, profitable_days, {round_half_even("revenue")} AS total_revenue,
    {round_half_even("cost")} AS total_cost, {round_half_even("elec")} AS elec_cost, {round_half_even("pool")} AS pool_fees, other_opex,
    {round_half_even("profit")} AS gross_profit, {round_half_even("btc", 6)} AS btc_mined, {round_half_even("price")} AS avg_btc_price,
    {round_half_even("high")} AS max_btc_price, {round_half_even("low")} AS min_btc_price,
    {round_half_even("breakeven")} AS avg_breakeven, avg_hashrate, avg_difficulty, {round_half_even("roi", 1)} AS avg_roi,
    {round_half_even("kwh", 0)} AS total_kwh, avg_rev_kwh, {pct("profit", "revenue", 2)} AS profit_margin_pct,
    {pct("profitable_days", "days", 1)} AS profitability_rate_pct,
    {pct("elec", "cost", 1)} AS elec_pct_of_cost, {round_half_even(safe_divide("cost", "btc"))} AS cost_per_btc,
    {round_half_even(safe_divide("revenue", "btc"))} AS revenue_per_btc,
    {pct("price - breakeven", "breakeven", 1)} AS breakeven_gap_pct,
    {_pct_change("revenue")} AS revenue_mom_pct, {_pct_change("profit")} AS profit_mom_pct,
    {_pct_change("known_price")} AS price_mom_pct, {round_half_even(decimal_sum("profit", "OVER w"))} AS cumulative_profit,
    {round_half_even(decimal_sum("revenue", "OVER w"))} AS cumulative_revenue
FROM filled WINDOW w AS (PARTITION BY fleet_id ORDER BY year, month)"""

PROFITABILITY_BANDS = f"""
SELECT fleet_id, price_band,
    format('${{:,}}–${{:,}}', price_band, price_band + 5000) AS price_band_label,
    count(*) AS days, sum(is_profitable)::BIGINT AS profitable_days,
    {round_half_even(mean("gross_profit_usd"))} AS avg_profit, {round_half_even(mean("profit_margin_pct"))} AS avg_margin,
    {round_half_even(mean("breakeven_btc_price"))} AS avg_breakeven,
    {round_half_even(mean("roi_annualized_pct"), 1)} AS avg_roi,
    {pct("sum(is_profitable)", "count(*)", 1)} AS profitability_rate_pct
FROM (SELECT *, floor(btc_price_usd / 5000)::BIGINT * 5000 AS price_band FROM {LEDGER})
GROUP BY fleet_id, price_band"""

TOP_PRICE_BANDS = f"""
SELECT fleet_id,
    row_number() OVER (PARTITION BY fleet_id ORDER BY avg_profit DESC, price_band)::INT AS position,
    price_band, price_band_label, avg_profit, avg_margin, profitability_rate_pct
FROM ({PROFITABILITY_BANDS}) WHERE price_band IS NOT NULL AND avg_profit IS NOT NULL
QUALIFY "position" <= 3"""

COST_BREAKDOWN = f"""
SELECT *, {pct("electricity", "total_cost", 1)} AS elec_pct,
    {pct("pool_fees", "total_cost", 1)} AS pool_pct,
    {pct("other_opex", "total_cost", 1)} AS other_pct
FROM (
    SELECT fleet_id, month_name, {round_half_even(sum_or_zero("daily_elec_cost_usd"))} AS electricity,
        {round_half_even(sum_or_zero("pool_fee_usd"))} AS pool_fees, {round_half_even(sum_or_zero("opex_other_usd"))} AS other_opex,
        {round_half_even(sum_or_zero("total_cost_usd"))} AS total_cost, {round_half_even(sum_or_zero("daily_revenue_usd"))} AS revenue,
        year, month
    FROM {LEDGER} GROUP BY fleet_id, year, month, month_name)"""

COST_BREAKDOWN_LONG = f"""
SELECT fleet_id, month_name, year, month,
    unnest(['electricity', 'pool_fees', 'other_opex']) AS cost_type,
    unnest([electricity, pool_fees, other_opex]) AS amount_usd
FROM ({COST_BREAKDOWN})"""


def _index_to_first(value: str) -> str:
    return pct(value, f"first_value({value}) OVER w", 2)


DIFFICULTY_IMPACT = f"""
SELECT entry_id, fleet_id, date, btc_price_usd, difficulty, network_hashrate_ths,
    {_index_to_first("difficulty")} AS difficulty_index, {_index_to_first("network_hashrate_ths")} AS hashrate_index,
    {_index_to_first("daily_revenue_usd")} AS revenue_index, {_index_to_first("btc_price_usd")} AS revenue_vs_price,
    {round_half_even("revenue_index - revenue_vs_price")} AS difficulty_drag,
    {round_half_even(safe_divide("btc_mined_daily", "fleet_hashrate_ths"), 10)} AS btc_per_ths,
    btc_mined_daily, daily_revenue_usd
FROM {LEDGER} WINDOW w AS (PARTITION BY fleet_id ORDER BY date, entry_id)"""

HALVING_COMPARISON = f"""
SELECT fleet_id,
    if(date < DATE '2024-04-20', 'Pre-Halving (6.25 BTC)', 'Post-Halving (3.125 BTC)') AS period,
    count(*) AS days, {round_half_even(mean("daily_revenue_usd"))} AS avg_daily_revenue,
    {round_half_even(mean("total_cost_usd"))} AS avg_daily_cost,
    {round_half_even(mean("gross_profit_usd"))} AS avg_daily_profit,
    {round_half_even(mean("profit_margin_pct"))} AS avg_margin_pct,
    {round_half_even(mean("btc_price_usd"))} AS avg_btc_price,
    {round_half_even(mean("btc_mined_daily"), 6)} AS avg_btc_mined,
    {round_half_even(mean("breakeven_btc_price"))} AS avg_breakeven_price,
    {pct("sum(is_profitable)", "count(*)", 1)} AS profitability_rate,
    {round_half_even(mean("block_reward_btc"), 4)} AS block_reward
FROM {LEDGER} GROUP BY 1, 2"""

HALVING_REVENUE_CHANGE = f"""
WITH sides AS (SELECT fleet_id, period, avg_daily_revenue AS revenue FROM ({HALVING_COMPARISON}))
SELECT fleet_id, pre.revenue AS pre_avg_revenue, post.revenue AS post_avg_revenue,
    {pct("post.revenue - pre.revenue", "pre.revenue", 1)} AS revenue_change_pct
FROM sides pre JOIN sides post USING (fleet_id)
WHERE pre.period LIKE 'Pre%' AND post.period LIKE 'Post%'"""

BREAKEVEN_SENSITIVITY = f"""
WITH fleets AS (
    SELECT fleet_id, {mean("btc_mined_daily")} AS btc, {mean("daily_power_kwh")} AS kwh
    FROM {LEDGER} GROUP BY fleet_id
), grid AS (
    SELECT *, cents / 1e2 AS electricity_cost_kwh, btc_price * btc AS revenue,
        kwh * electricity_cost_kwh + revenue * 2e-2 + revenue * 5e-2 AS cost
    FROM fleets, range(20000, 100001, 5000) p(btc_price), range(3, 11) c(cents)
)
SELECT fleet_id, btc_price, electricity_cost_kwh, {round_half_even("revenue")} AS daily_revenue,
    {round_half_even("cost")} AS daily_cost, {round_half_even("revenue - cost")} AS daily_profit,
    if(revenue = 0, 0, {pct("revenue - cost", "revenue", 1)}) AS margin_pct,
    if(btc = 0, 0, {round_half_even(safe_divide("cost", "btc"))}) AS breakeven_price,
    if(revenue - cost > 0, 1, 0) AS is_profitable
FROM grid"""


def _control_totals_query(*outputs: tuple[str, str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT fleet_id, '{name}' AS output, count(*) AS row_count,
            {sum_or_zero(control_column)} AS control_total FROM ({query}) GROUP BY fleet_id"""
        for name, query, control_column in outputs
    )


_COMMON_CONTROLS = (
    ("monthly_summary", MONTHLY_SUMMARY, "total_revenue"),
    ("cost_breakdown", COST_BREAKDOWN, "total_cost"),
    ("cost_breakdown_long", COST_BREAKDOWN_LONG, "amount_usd"),
    ("breakeven_sensitivity", BREAKEVEN_SENSITIVITY, "is_profitable"),
)

OUTPUT_CONTROLS = _control_totals_query(
    *_COMMON_CONTROLS,
    ("kpi_summary", KPI_SUMMARY, "total_revenue_usd"),
    ("profitability_bands", PROFITABILITY_BANDS, "days"),
    ("difficulty_impact", DIFFICULTY_IMPACT, "daily_revenue_usd"),
    ("halving_comparison", HALVING_COMPARISON, "days"),
)

_SECTIONS = (
    f"SELECT fleet_id, 3 + count(*) AS sections FROM ({HALVING_COMPARISON}) GROUP BY 1"
)

_MERGED_CONTROLS = _control_totals_query(
    *_COMMON_CONTROLS,
    ("kpi_summary", KPI_SUMMARY, "gross_profit_usd"),
    ("profitability_bands", PROFITABILITY_BANDS, "profitable_days"),
    ("difficulty_impact", DIFFICULTY_IMPACT, "revenue_index"),
    ("halving_comparison", HALVING_COMPARISON, "avg_daily_cost"),
    ("fleet_reports", _SECTIONS, "sections"),
)

MERGED_OUTPUT_CONTROLS = f"""
WITH merged AS MATERIALIZED (SELECT *, 0 AS entry_id FROM ({MERGED_LEDGER}))
{_MERGED_CONTROLS.replace("daily_ledger", "merged")}"""

EXTREME_MONTHS = f"""
SELECT fleet_id, first(month_name ORDER BY profit DESC, year, month) AS best_month,
    max(profit) AS best_profit, first(margin ORDER BY profit DESC, year, month) AS best_margin_pct,
    first(month_name ORDER BY profit, year, month) AS worst_month,
    min(profit) AS worst_profit, first(margin ORDER BY profit, year, month) AS worst_margin_pct
FROM (
    SELECT fleet_id, year, month, month_name, gross_profit AS profit, profit_margin_pct AS margin
    FROM ({MONTHLY_SUMMARY}))
GROUP BY fleet_id"""

REVENUE_ATTRIBUTION = f"""
WITH months AS (
    SELECT fleet_id, year, month, geomean(daily_revenue_usd) AS revenue,
        geomean(btc_price_usd) AS price, geomean(difficulty) AS difficulty,
        geomean(block_reward_btc) AS reward, geomean(fleet_hashrate_ths) AS hashrate
    FROM {LEDGER}
    WHERE daily_revenue_usd > 0 AND btc_price_usd > 0 AND difficulty > 0 AND block_reward_btc > 0
        AND fleet_hashrate_ths > 0
    GROUP BY fleet_id, year, month
)
SELECT m.fleet_id, m.year, m.month, m.revenue / p.revenue AS revenue_factor,
    m.price / p.price AS price_factor, p.difficulty / m.difficulty AS difficulty_factor,
    m.reward / p.reward AS reward_factor, m.hashrate / p.hashrate AS hashrate_factor,
    revenue_factor / (price_factor * difficulty_factor * reward_factor * hashrate_factor)
        AS other_factor
FROM months m JOIN months p
    ON m.fleet_id = p.fleet_id AND m.year * 12 + m.month = p.year * 12 + p.month + 1"""
