"""DuckDB SQL reference queries for the jobs in :mod:`rigbooks.plans.upkeep`."""

from __future__ import annotations

from rigbooks.plans.common_sql import (
    LEDGER,
    PRICES,
    LATEST_DAY_VERSIONS,
    TICKS,
    safe_divide,
    number,
    pct,
    round_half_even,
    sum_or_zero,
)
from rigbooks.sources.schemas import DAILY_RECORD_COLUMNS, MASTER_COLUMNS

LEDGER_PROFILE = """
SELECT fleet_id, count(*) AS row_count, count(DISTINCT date) AS distinct_days,
    min(date) AS first_date, max(date) AS last_date, nullif(max(gap), 0)::INT AS longest_gap_days
FROM (
    SELECT *, date - lag(date) OVER (PARTITION BY fleet_id ORDER BY date) AS gap FROM daily_ledger)
GROUP BY fleet_id"""

LATEST_DAYS = f"""
SELECT fleet_id,
    row_number() OVER (PARTITION BY fleet_id ORDER BY date DESC, entry_id DESC)::INT AS position,
    entry_id, date, btc_price_usd, daily_revenue_usd, total_cost_usd, gross_profit_usd,
    breakeven_btc_price
FROM {LEDGER} QUALIFY "position" <= 5"""

LEDGER_FINDINGS = f"""
SELECT * FROM (
    SELECT entry_id,
        unnest(['revenue', 'pool_fee', 'other_opex', 'total_cost', 'profit', 'flag']) AS rule,
        fleet_id, date,
        unnest([daily_revenue_usd, pool_fee_usd, opex_other_usd, total_cost_usd, gross_profit_usd,
            is_profitable]) AS booked,
        unnest([btc_mined_daily * btc_price_usd, daily_revenue_usd * 2e-2, daily_revenue_usd * 5e-2,
            daily_elec_cost_usd + pool_fee_usd + opex_other_usd, daily_revenue_usd - total_cost_usd,
            if(gross_profit_usd > 0, 1, 0)]) AS expected
    FROM {LEDGER})
WHERE abs(booked - expected) > 51e-4
UNION ALL
SELECT entry_id, 'missing_value', fleet_id, date, NULL, NULL FROM {LEDGER}
WHERE list_count([daily_revenue_usd, btc_mined_daily, btc_price_usd, pool_fee_usd, opex_other_usd,
    total_cost_usd, daily_elec_cost_usd, gross_profit_usd]) < 8
UNION ALL
SELECT entry_id, 'repeated_day', fleet_id, date, NULL, NULL FROM daily_ledger
QUALIFY row_number() OVER (PARTITION BY fleet_id, date ORDER BY entry_id) > 1"""


def _try_cast_field(expr: str, data_type: str) -> str:
    if data_type == "string":
        return f"nullif({expr}, '')"
    if data_type == "double":
        return number(expr)
    pattern = r"\d{4}-\d\d-\d\d" if data_type == "date" else r"-?\d+"
    return f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST({expr} AS {data_type}), NULL)"


_FIELDS = {
    name: f"fields[{index}]" for index, name in enumerate(MASTER_COLUMNS, start=1)
}
_TYPED_COLUMNS = ", ".join(
    f"{_try_cast_field(expr, MASTER_COLUMNS[name])} AS {name}"
    for name, expr in _FIELDS.items()
)
_VALID_ROW_PREDICATE = " AND ".join(
    f"({expr} = '' OR {name} IS NOT NULL)" for name, expr in _FIELDS.items()
)

_UPLOADED_LINES = rf"""(
    WITH files AS (
        SELECT DISTINCT upload_id, fleet_id, received_at,
            regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
        FROM ledger_uploads
    ), split AS (
        SELECT upload_id, generate_subscripts(lines, 1)::INT AS line_no, fleet_id, received_at,
            string_split(unnest(lines), ',') AS fields
        FROM files WHERE lines[1] = '{",".join(MASTER_COLUMNS)}'
    )
    SELECT * EXCLUDE (fields) FROM (SELECT *, {_TYPED_COLUMNS} FROM split)
    WHERE len(fields) = 29 AND date >= DATE '0001-01-01' AND {_VALID_ROW_PREDICATE})"""

ACCEPTED_LINES = f"SELECT * EXCLUDE (received_at) FROM {_UPLOADED_LINES}"

MERGED_LEDGER = f"""
SELECT fleet_id, {", ".join(DAILY_RECORD_COLUMNS)}, origin, origin_id
FROM (
    SELECT *, 'ledger' AS origin, entry_id AS origin_id FROM {LEDGER}
    UNION ALL BY NAME SELECT *, 'upload' AS origin, upload_id AS origin_id FROM {_UPLOADED_LINES})
QUALIFY row_number() OVER (PARTITION BY fleet_id, date
    ORDER BY received_at DESC, origin = 'ledger', origin_id DESC, line_no DESC) = 1"""

MERGED_PRICE_HISTORY = f"""
WITH opening AS (
    SELECT date, {round_half_even("btc_price_usd")} AS btc_price_usd,
        TRY_CAST({round_half_even("volume_usd", 0)} AS BIGINT) AS volume_usd
    FROM {TICKS} t WHERE t.btc_price_usd > 0 AND t.volume_usd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY timestamp_ms, tick_id) = 1
)
SELECT *, if(date IN (SELECT date FROM price_history), 'updated', 'inserted') AS origin FROM opening
UNION ALL SELECT *, 'kept' FROM {PRICES} WHERE date NOT IN (SELECT date FROM opening)"""

MONTHLY_TOTALS = f"""
SELECT fleet_id, year, month, days, total_revenue, total_cost, gross_profit,
    sum(gross_profit) OVER (PARTITION BY fleet_id ORDER BY year, month) AS cumulative_profit,
    last_batch
FROM (
    SELECT fleet_id, year, month, count(*) AS days, {sum_or_zero("daily_revenue_usd")} AS total_revenue,
        {sum_or_zero("total_cost_usd")} AS total_cost, {sum_or_zero("gross_profit_usd")} AS gross_profit
    FROM {LATEST_DAY_VERSIONS} GROUP BY fleet_id, year, month
) JOIN (
    SELECT fleet_id, year, month, max(year(received_at))::INT AS last_batch
    FROM {LEDGER} GROUP BY fleet_id, year, month
) USING (fleet_id, year, month)"""

ARRIVAL_DELAYS = """
SELECT operator_id, count(*) AS row_count, quantile_disc(delay, 0.5) AS median_delay_days,
    quantile_disc(delay, 0.95) AS p95_delay_days, quantile_disc(delay, 0.99) AS p99_delay_days,
    max(delay) AS max_delay_days
FROM (SELECT operator_id, (received_at::DATE - date)::INT AS delay FROM daily_ledger)
GROUP BY operator_id"""

UPLOAD_RESTATEMENTS = f"""
SELECT fleet_id, year(date)::INT AS year, month(date)::INT AS month,
    count(*) - count(entry_id) AS added_days, count(entry_id) AS restated_days,
    {sum_or_zero("b.gross_profit_usd")} AS booked_profit,
    {sum_or_zero("m.gross_profit_usd")} AS uploaded_profit,
    {round_half_even("uploaded_profit - booked_profit")} AS profit_change
FROM ({MERGED_LEDGER}) m LEFT JOIN {LATEST_DAY_VERSIONS} b USING (fleet_id, date)
WHERE origin = 'upload' GROUP BY 1, 2, 3"""

REPAIRED_LEDGER = f"""
WITH marked AS (
    SELECT l.*, p.btc_price_usd AS price, CASE WHEN l.btc_price_usd > 0 THEN 'booked'
        WHEN price > 0 THEN 'filled' ELSE 'unpriced' END AS status
    FROM {LEDGER} l LEFT JOIN {PRICES} p USING (date)
), earned AS (
    SELECT *, {round_half_even("btc_mined_daily * price")} AS revenue FROM marked WHERE status = 'filled'
), charged AS (
    SELECT *, {round_half_even("revenue * 2e-2")} AS pool, {round_half_even("revenue * 5e-2")} AS other FROM earned
), costed AS (
    SELECT *, {round_half_even("daily_elec_cost_usd + pool + other")} AS cost FROM charged
), closed AS (
    SELECT *, {round_half_even("revenue - cost")} AS profit, {round_half_even(safe_divide("cost", "btc_mined_daily"))} AS breakeven
    FROM costed
)
SELECT entry_id, fleet_id, date, status, btc_price_usd, daily_revenue_usd, pool_fee_usd,
    opex_other_usd, total_cost_usd, gross_profit_usd, profit_margin_pct, is_profitable,
    breakeven_btc_price, btc_premium_pct, roi_annualized_pct, revenue_per_kwh
FROM marked WHERE status <> 'filled'
UNION ALL
SELECT entry_id, fleet_id, date, status, price, revenue, pool, other, cost, profit,
    {pct("profit", "revenue", 2)}, if(profit > 0, 1, 0), breakeven,
    {pct("price - breakeven", "breakeven", 2)}, {round_half_even(safe_divide("profit", "cost") + " * 365 * 100")},
    {round_half_even(safe_divide("revenue", "daily_power_kwh"), 4)}
FROM closed"""
