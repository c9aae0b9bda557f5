"""DuckDB reference queries for the non-approximate jobs in :mod:`rigbooks.plans.comparisons`."""

from __future__ import annotations

from rigbooks.plans.common_sql import (
    LEDGER,
    PRICES,
    TICKS,
    safe_divide,
    decimal_sum,
    round_half_even,
)

FLEET_COST_RANKING = f"""
WITH costs AS (
    SELECT year, month, fleet_id,
        {round_half_even(safe_divide(decimal_sum("total_cost_usd"), decimal_sum("btc_mined_daily")))} AS cost_per_btc
    FROM {LEDGER} WHERE total_cost_usd > 0 AND btc_mined_daily > 0 GROUP BY year, month, fleet_id
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY year, month ORDER BY cost_per_btc) AS cost_rank,
        count(*) OVER (PARTITION BY year, month) AS fleets
    FROM costs
)
SELECT r.*, p.cost_rank AS prior_rank
FROM ranked r LEFT JOIN ranked p
    ON p.fleet_id = r.fleet_id AND p.year * 12 + p.month + 1 = r.year * 12 + r.month"""

PRICE_FEED_RECONCILIATION = f"""
SELECT source_id, date, first_price, count(*) OVER (PARTITION BY date) AS sources,
    median(first_price) OVER (PARTITION BY date) AS median_price,
    first_price / median_price AS ratio_to_median,
    {safe_divide("first_price", "btc_price_usd")} AS ratio_to_history
FROM (
    SELECT source_id, date, first(btc_price_usd ORDER BY timestamp_ms, tick_id) AS first_price
    FROM {TICKS} WHERE btc_price_usd > 0 GROUP BY source_id, date
) LEFT JOIN {PRICES} USING (date)"""

INTRADAY_BREAKEVEN_EXPOSURE = f"""
SELECT entry_id, fleet_id, date, breakeven_btc_price, count(*) AS ticks,
    count(*) FILTER (t.btc_price_usd < breakeven_btc_price) AS ticks_below,
    min(timestamp_ms) FILTER (t.btc_price_usd < breakeven_btc_price) AS first_below_ms
FROM {LEDGER} JOIN {TICKS} t USING (date)
WHERE t.btc_price_usd > 0 AND breakeven_btc_price IS NOT NULL GROUP BY 1, 2, 3, 4"""
