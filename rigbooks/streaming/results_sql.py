"""DuckDB SQL for the expected output of each streaming job after it has processed all input."""

from __future__ import annotations

from rigbooks.plans import collection_sql
from rigbooks.plans.common_sql import (
    DAILY_DIFFICULTY,
    FLEETS,
    LEDGER,
    BLOCK_REWARD,
    LATEST_DAY_VERSIONS,
    TICKS,
    extreme_day,
    round_half_even,
    sum_or_zero,
)
from rigbooks.plans.dashboard_sql import thirty_day_windows

CANDLE_DAYS = collection_sql.CANDLE_DAYS
NETWORK_PAIRS = collection_sql.NETWORK_PAIRS

_ORDER_BY_TICK = "ORDER BY timestamp_ms, tick_id"

SOURCE_DAYS = f"""
SELECT source_id, date, count(*) AS ticks, {round_half_even(f"first(price {_ORDER_BY_TICK})")} AS btc_price_usd,
    TRY_CAST({round_half_even(f"first(volume_usd {_ORDER_BY_TICK})", 0)} AS BIGINT) AS volume_usd,
    {round_half_even("max(price)")} AS high_price, {round_half_even("min(price)")} AS low_price,
    {round_half_even(f"last(price {_ORDER_BY_TICK}) FILTER (price IS NOT NULL)")} AS close_price
FROM (SELECT *, btc_price_usd AS price FROM {TICKS}) GROUP BY source_id, date"""

LIVE_FLEET_PROFIT = f"""
WITH closes AS (
    SELECT date, last(btc_price_usd {_ORDER_BY_TICK}) AS btc_price_usd
    FROM {TICKS} WHERE btc_price_usd > 0 GROUP BY date
), market AS (
    SELECT c.*, difficulty FROM closes c ASOF JOIN {DAILY_DIFFICULTY} d ON c.date >= d.date
)
SELECT fleet_id, date, btc_price_usd, difficulty,
    ths * 86400e12 / (difficulty * 4294967296) * {BLOCK_REWARD} * btc_price_usd AS revenue,
    watts * 24e-3 * tariff + 7e-2 * revenue AS cost, revenue - cost AS profit,
    if(profit > 0, 1, 0) AS is_profitable
FROM market, {FLEETS}"""

FLEET_KPIS = f"""
SELECT fleet_id, count(*) AS total_days, sum(is_profitable)::BIGINT AS profitable_days,
    {sum_or_zero("daily_revenue_usd")} AS total_revenue, {sum_or_zero("total_cost_usd")} AS total_cost,
    {sum_or_zero("gross_profit_usd")} AS gross_profit, avg(breakeven_btc_price) AS avg_breakeven_price,
    {extreme_day("gross_profit_usd", "DESC")} AS best_day,
    {extreme_day("gross_profit_usd", "ASC")} AS worst_day, max(date) AS last_date
FROM {LATEST_DAY_VERSIONS} GROUP BY fleet_id"""

OPERATOR_AVERAGES = f"""
SELECT * EXCLUDE (total_revenue, gross_profit) FROM {thirty_day_windows("operator_id")}"""

PROFITABILITY_ALERTS = f"""
WITH counting AS (
    SELECT *, gross_profit_usd > 0 AS earns FROM {LEDGER}
    WHERE received_at::DATE <= date + 3 AND gross_profit_usd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fleet_id, date ORDER BY received_at, entry_id) = 1
)
SELECT fleet_id, date, entry_id, if(earns, 'recovered', 'loss') AS alert,
    lag(date) OVER w AS previous_date, gross_profit_usd
FROM counting WINDOW w AS (PARTITION BY fleet_id ORDER BY date)
QUALIFY earns <> lag(earns) OVER w"""
