"""DuckDB reference queries for the jobs in :mod:`rigbooks.plans.fleets`."""

from __future__ import annotations

from rigbooks.plans.common_sql import (
    DAILY_DIFFICULTY,
    FLEETS,
    MINERS,
    NETWORK,
    PRICES,
    BLOCK_REWARD,
    nan_to_null,
    safe_divide,
    pct,
    round_half_even,
    sum_or_zero,
)

_CATALOGUE = nan_to_null("hardware_models")

_MARKET_DAYS = f"""(
    SELECT date, 93e-2 * btc_price_usd * {BLOCK_REWARD} * 86400e12 / (difficulty * 4294967296) AS y
    FROM {PRICES} JOIN {DAILY_DIFFICULTY} USING (date) WHERE btc_price_usd > 0)"""

_WORKING_MINERS = f"""(
    SELECT *, power_watts * 24e-3 * elec_cost_kwh AS e FROM {MINERS}
    WHERE hashrate_ths > 0 AND power_watts > 0 AND elec_cost_kwh > 0)"""


def master_rows_query(relation: str, key_columns: str) -> str:
    """Build the daily fact query over a relation of fleet totals joined with daily market data."""
    return f"""
    WITH mined AS (
        SELECT *, {BLOCK_REWARD} AS reward,
            {safe_divide("ths * 1e12 * 86400", "difficulty * 4294967296")} AS blocks,
            blocks * reward AS btc, {round_half_even("btc * btc_price_usd")} AS revenue,
            {round_half_even("watts * 24 / 1000")} AS kwh
        FROM {relation}
    ), charged AS (
        SELECT *, {round_half_even("kwh * tariff")} AS elec, {round_half_even("revenue * 2e-2")} AS pool,
            {round_half_even("revenue * 5e-2")} AS other
        FROM mined
    ), costed AS (
        SELECT *, {round_half_even("elec + pool + other")} AS cost FROM charged
    ), closed AS (
        SELECT *, {round_half_even("revenue - cost")} AS profit, {round_half_even(safe_divide("cost", "btc"))} AS breakeven
        FROM costed
    )
    SELECT {key_columns}, date, btc_price_usd, volume_usd, network_hashrate_ths, difficulty,
        reward AS block_reward_btc, blocks AS blocks_per_day_expected, btc AS btc_mined_daily,
        revenue AS daily_revenue_usd, kwh AS daily_power_kwh, elec AS daily_elec_cost_usd,
        pool AS pool_fee_usd, other AS opex_other_usd, cost AS total_cost_usd,
        profit AS gross_profit_usd, {pct("profit", "revenue", 2)} AS profit_margin_pct,
        if(profit > 0, 1, 0) AS is_profitable, breakeven AS breakeven_btc_price,
        {pct("btc_price_usd - breakeven", "breakeven", 2)} AS btc_premium_pct,
        {round_half_even(safe_divide("profit", "cost") + " * 365 * 100")} AS roi_annualized_pct,
        {round_half_even(safe_divide("revenue", "kwh"), 4)} AS revenue_per_kwh, {round_half_even("ths")} AS fleet_hashrate_ths,
        {round_half_even("watts / 1e6", 4)} AS fleet_power_mw, {round_half_even("tariff", 4)} AS avg_elec_cost_kwh,
        total_miners, year(date)::INT AS year, month(date)::INT AS month,
        strftime(date, '%b %Y') AS month_name, year(date) || 'Q' || quarter(date) AS quarter
    FROM closed"""


DAILY_FACT = master_rows_query(
    f"{PRICES} JOIN {NETWORK} USING (date), {FLEETS}", "fleet_id"
)

MINER_INVENTORY = f"""
SELECT fleet_id, miner_id, model, {round_half_even("m.hashrate_ths")} AS hashrate_ths,
    {round_half_even("m.power_watts", 0)} AS power_watts,
    {round_half_even(safe_divide("m.power_watts", "m.hashrate_ths"))} AS efficiency_w_th,
    location, elec_cost_kwh, install_date
FROM {MINERS} m"""

PLANNED_MACHINES = f"""
SELECT fleet_id, model, unit_no, printf('%s_%03d', replace(model, ' ', '_'), unit_no) AS miner_id,
    {round_half_even("hashrate_th")} AS hashrate_ths, {round_half_even("power_w", 0)} AS power_watts,
    {round_half_even(safe_divide("power_w", "hashrate_th"))} AS efficiency_w_th
FROM (
    SELECT fleet_id, model, unnest(generate_series(1, sum(units)::BIGINT)) AS unit_no
    FROM purchase_plans WHERE units > 0 GROUP BY fleet_id, model
) JOIN {_CATALOGUE} USING (model)"""

FLEET_BY_MODEL = f"""
SELECT fleet_id, grouping(model) = 1 AS is_total, model, count(*) AS units,
    {sum_or_zero("hashrate_ths")} AS total_hashrate_ths, {sum_or_zero("power_watts")} / 1e6 AS total_power_mw
FROM {MINERS} GROUP BY fleet_id, ROLLUP (model)"""

INVENTORY_AUDIT = f"""
SELECT fleet_id, miner_id, c.model AS listed_model,
    {pct("hashrate_ths", "hashrate_th", 2)} AS hashrate_pct,
    {pct("power_watts", "power_w", 2)} AS power_pct,
    CASE WHEN listed_model IS NULL THEN 'unknown_model'
        WHEN hashrate_pct IS NULL OR power_pct IS NULL OR elec_cost_kwh IS NULL THEN 'incomplete'
        WHEN hashrate_pct <= 0 THEN 'offline'
        WHEN hashrate_pct < 93 OR hashrate_pct > 102 THEN 'hashrate_off_spec'
        WHEN power_pct < 97 OR power_pct > 103 THEN 'power_off_spec' ELSE 'ok' END AS finding
FROM {MINERS} m LEFT JOIN {_CATALOGUE} c ON lower(trim(m.model, ' ')) = lower(trim(c.model, ' '))
QUALIFY row_number() OVER (PARTITION BY fleet_id, miner_id ORDER BY c.model) = 1"""

PURCHASE_PLAN_IMPACT = f"""
WITH added AS (
    SELECT fleet_id, sum(units)::BIGINT AS added_units, sum(units * hashrate_th) AS added_ths,
        sum(units * power_w) AS added_watts
    FROM purchase_plans JOIN {_CATALOGUE} USING (model) WHERE units > 0 GROUP BY fleet_id
)
SELECT added.*, ths * y - watts * 24e-3 * tariff AS current_daily_profit,
    (ths + added_ths) * y - (watts + added_watts) * 24e-3 * tariff AS planned_daily_profit
FROM added LEFT JOIN {FLEETS} USING (fleet_id),
    (SELECT arg_max(y, date) AS y FROM {_MARKET_DAYS})"""

GAP_FILLED_MONTHLY_PROFIT = f"""
WITH market AS (
    SELECT p.date, btc_price_usd, difficulty, d.date < p.date AS carried
    FROM {PRICES} p ASOF JOIN {DAILY_DIFFICULTY} d ON p.date >= d.date WHERE btc_price_usd > 0
), valued AS (
    SELECT *, ths * 86400e12 / (difficulty * 4294967296) * {BLOCK_REWARD} AS btc,
        btc * btc_price_usd AS revenue, watts * 24e-3 * tariff + 7e-2 * revenue AS cost
    FROM market, {FLEETS}
)
SELECT fleet_id, year(date)::INT AS year, month(date)::INT AS month, count(*) AS days,
    count(*) FILTER (carried) AS carried_days, sum(btc) AS btc_mined, sum(revenue) AS total_revenue,
    sum(cost) AS total_cost, sum(revenue) - sum(cost) AS gross_profit
FROM valued GROUP BY 1, 2, 3"""

INSTALLED_CAPACITY_PROFIT = f"""
SELECT fleet_id, date, count(*) AS machines, sum(m.hashrate_ths) AS hashrate_ths,
    sum(e) AS elec_cost, sum(m.hashrate_ths * y - e) AS gross_profit
FROM {_WORKING_MINERS} m JOIN {_MARKET_DAYS} ON date >= coalesce(install_date, '-infinity')
GROUP BY fleet_id, date"""

MINER_PROFITABILITY = f"""
SELECT fleet_id, miner_id, count(date) AS days,
    count(*) FILTER (hashrate_ths * y - e > 0) AS profitable_days,
    max(date) FILTER (hashrate_ths * y - e > 0) AS last_profitable_date,
    coalesce(sum(hashrate_ths * y - e), 0) AS total_profit
FROM {_WORKING_MINERS} LEFT JOIN {_MARKET_DAYS} ON date >= coalesce(install_date, '-infinity')
GROUP BY fleet_id, miner_id"""

CURTAILMENT_GAIN = f"""
SELECT fleet_id, year(date)::INT AS year, month(date)::INT AS month, count(*) AS machine_days,
    count(*) FILTER (profit < 0) AS idle_machine_days, sum(profit) AS always_on_profit,
    coalesce(sum(-profit) FILTER (profit < 0), 0) AS avoided_loss,
    coalesce(sum(power_watts * 24e-3) FILTER (profit < 0), 0) AS saved_kwh
FROM (SELECT *, hashrate_ths * y - e AS profit FROM {_WORKING_MINERS}, {_MARKET_DAYS})
GROUP BY 1, 2, 3"""

LOCATION_ECONOMICS = f"""
SELECT nullif(lower(trim(m.location, ' ')), '') AS location, count(DISTINCT fleet_id) AS fleets,
    count(*) AS machines, sum(m.hashrate_ths) AS hashrate_ths, sum(power_watts) / 1e6 AS power_mw,
    avg(elec_cost_kwh) AS plain_tariff,
    sum(elec_cost_kwh * power_watts) / sum(power_watts) AS weighted_tariff,
    sum(m.hashrate_ths * y - e) AS daily_profit
FROM {_WORKING_MINERS} m, (SELECT arg_max(y, date) AS y FROM {_MARKET_DAYS}) GROUP BY 1"""

HASHRATE_COST_CURVE = f"""
WITH priced AS (
    SELECT *, hashrate_ths * 86400e12 / (difficulty * 4294967296) * {BLOCK_REWARD} AS btc,
        {round_half_even("e / (93e-2 * btc)")} AS shutdown_price
    FROM {_WORKING_MINERS}, (SELECT * FROM {DAILY_DIFFICULTY} ORDER BY date DESC LIMIT 1)
)
SELECT fleet_id, miner_id, shutdown_price,
    sum(hashrate_ths) OVER (ORDER BY shutdown_price) AS cumulative_ths,
    cumulative_ths / sum(hashrate_ths) OVER () * 100 AS cumulative_pct
FROM priced"""

MODEL_ECONOMICS = f"""
SELECT listed_model AS model, count(*) AS machines, sum(m.hashrate_ths) AS hashrate_ths,
    {safe_divide("sum(m.hashrate_ths)", "sum(hashrate_th)")} * 100 AS pct_of_rated_hashrate,
    sum(power_watts) / sum(m.hashrate_ths) AS efficiency_w_th,
    count(*) FILTER (m.hashrate_ths * y < e) AS losing_machines,
    avg(m.hashrate_ths * y - e) AS daily_profit_per_machine
FROM {_WORKING_MINERS} m JOIN ({INVENTORY_AUDIT}) USING (fleet_id, miner_id)
    LEFT JOIN {_CATALOGUE} c ON c.model = listed_model,
    (SELECT arg_max(y, date) AS y FROM {_MARKET_DAYS})
GROUP BY listed_model"""

HARDWARE_PAYBACK = f"""
WITH today AS (SELECT max(date) AS date, arg_max(y, date) AS y FROM {_MARKET_DAYS}),
listed AS (
    SELECT model, first(unit_price_usd ORDER BY valid_from DESC, unit_price_usd) AS unit_price_usd
    FROM {nan_to_null("hardware_prices")}, today WHERE unit_price_usd > 0 AND valid_from <= date
    GROUP BY model
)
SELECT plan_id, fleet_id, model, units, unit_price_usd, units * unit_price_usd AS purchase_cost,
    units * (hashrate_th * y - power_w * 24e-3 * tariff) AS daily_profit,
    if(daily_profit > 0, purchase_cost / daily_profit, NULL) AS payback_days
FROM purchase_plans JOIN {_CATALOGUE} USING (model) LEFT JOIN listed USING (model)
    LEFT JOIN {FLEETS} USING (fleet_id), today
WHERE units > 0"""
