"""DuckDB reference queries for the jobs in :mod:`rigbooks.plans.collection`."""

from __future__ import annotations

from rigbooks.plans.analysis_sql import kpi_query
from rigbooks.plans.common_sql import (
    FLEET_TOTALS,
    number,
    round_half_even,
    sum_or_zero,
    epoch_ms_to_date,
)
from rigbooks.plans.fleets_sql import MINER_INVENTORY, master_rows_query

_RUNS = """(
    SELECT request_id, fleet_id, coalesce(start_date, DATE '2022-01-01') AS start_date,
        coalesce(end_date, DATE '2024-01-01') AS end_date
    FROM collection_runs)"""

_RUN_RANGE_JOIN = (
    f"JOIN {_RUNS} USING (request_id) WHERE date BETWEEN start_date AND end_date"
)

_RESPONSES = """(
    SELECT *, coalesce(CASE feed
        WHEN 'market_chart' THEN json_type(doc, '$.prices') = 'ARRAY'
            AND json_type(doc, '$.total_volumes') = 'ARRAY'
        WHEN 'candles' THEN json_type(doc) = 'ARRAY'
        ELSE json_type(doc) = 'OBJECT' END, false) AS sound
    FROM (
        SELECT DISTINCT request_id, feed, page, status,
            if(status = 200 AND json_valid(body), body, NULL) AS doc
        FROM feed_responses))"""


def _unnest_json_items(feeds: str, path: str) -> str:
    return f"""(
        SELECT request_id, feed, page, unnest(items) AS item,
            generate_subscripts(items, 1) AS place
        FROM (SELECT *, json_extract(doc, '{path}[*]') AS items FROM {_RESPONSES}
            WHERE sound AND feed IN ({feeds})))"""


def _numeric_json_field(*paths: str) -> str:
    extract_exprs = ", ".join(f"json_extract_string(item, '{path}')" for path in paths)
    return number(f"coalesce({extract_exprs})")


def _chart_points(series_name: str) -> str:
    return f"""(
        SELECT request_id, page, place, floor({_numeric_json_field("$[0]")}) AS ms, {_numeric_json_field("$[1]")} AS amount
        FROM {_unnest_json_items("'market_chart'", "$." + series_name)})"""


PRIMARY_PRICES = f"""
SELECT request_id, {epoch_ms_to_date("ms")} AS date, {round_half_even("p.amount")} AS btc_price_usd,
    TRY_CAST({round_half_even("v.amount", 0)} AS BIGINT) AS volume_usd
FROM {_chart_points("prices")} p JOIN {_chart_points("total_volumes")} v USING (request_id, ms)
WHERE date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY request_id, date ORDER BY p.page, p.place, v.page, v.place) = 1"""

CANDLE_DAYS = f"""
SELECT request_id, date, count(*) AS candles,
    {round_half_even("last(price ORDER BY page, place) FILTER (price IS NOT NULL)")} AS btc_price_usd,
    TRY_CAST({round_half_even(sum_or_zero("volume"), 0)} AS BIGINT) AS volume_usd
FROM (
    SELECT *, {epoch_ms_to_date(_numeric_json_field("$[6]"))} AS date, {_numeric_json_field("$[4]")} AS price,
        {_numeric_json_field("$[7]")} AS volume
    FROM {_unnest_json_items("'candles'", "$")})
WHERE date IS NOT NULL GROUP BY request_id, date"""

CANDLE_PRICES = f"""
SELECT request_id, date, btc_price_usd, volume_usd FROM ({CANDLE_DAYS}) {_RUN_RANGE_JOIN}
    AND request_id NOT IN (
        SELECT request_id FROM {_RESPONSES} WHERE feed = 'candles' AND NOT sound)"""

RUN_STATUS = f"""
WITH answered AS (
    SELECT *, if(bool_or(feed = 'market_chart' AND status IN (401, 403))
        OVER (PARTITION BY request_id), 'candles', 'market_chart') AS source
    FROM {_RUNS} LEFT JOIN {_RESPONSES} USING (request_id)
)
SELECT request_id, fleet_id, source,
    CASE WHEN count(*) FILTER (feed = source) = 0 THEN 'price_missing'
        WHEN bool_or(feed = source AND NOT sound) THEN 'price_failed'
        WHEN source = 'candles' AND max(json_array_length(doc)) FILTER (feed = source) = 0
            THEN 'no_candles'
        WHEN count(DISTINCT feed) FILTER (feed IN ('hashrate', 'difficulty')) < 2
            THEN 'network_missing'
        WHEN bool_or(feed IN ('hashrate', 'difficulty') AND NOT sound) THEN 'network_failed'
        ELSE 'ok' END AS outcome,
    count(feed) AS responses
FROM answered GROUP BY request_id, fleet_id, source"""

PRICES_WITH_FALLBACK = f"""
SELECT request_id, date, btc_price_usd, volume_usd, source
FROM (
    SELECT *, 'market_chart' AS source FROM ({PRIMARY_PRICES})
    UNION ALL SELECT *, 'candles' FROM ({CANDLE_PRICES})
) JOIN ({RUN_STATUS}) USING (request_id, source)
WHERE outcome <> 'price_failed'"""

_METRIC_POINTS = f"""(
    SELECT request_id, feed, {epoch_ms_to_date(_numeric_json_field("$.x", "$[0]") + " * 1000")} AS date,
        {_numeric_json_field("$.y", "$[1]")} AS y
    FROM {_unnest_json_items("'hashrate', 'difficulty'", "$.values")})"""

NETWORK_PAIRS = f"""
SELECT request_id, date, {round_half_even("h.y", 0)} AS network_hashrate_ths, {round_half_even("d.y", 0)} AS difficulty
FROM {_METRIC_POINTS} h JOIN {_METRIC_POINTS} d USING (request_id, date)
WHERE h.feed = 'hashrate' AND d.feed = 'difficulty' AND h.y IS NOT NULL AND d.y IS NOT NULL"""

DAILY_NETWORK = f"""
SELECT request_id, date, network_hashrate_ths, difficulty FROM ({NETWORK_PAIRS}) {_RUN_RANGE_JOIN}"""

NETWORK_FEED_GAPS = f"""
SELECT request_id, date, count(y) FILTER (feed = 'hashrate') AS hashrate_points,
    count(y) FILTER (feed = 'difficulty') AS difficulty_points,
    CASE WHEN count(y) = 0 THEN 'no_values' WHEN hashrate_points = 0 THEN 'no_hashrate'
        WHEN difficulty_points = 0 THEN 'no_difficulty' ELSE 'repeated' END AS problem
FROM {_METRIC_POINTS} {_RUN_RANGE_JOIN}
GROUP BY request_id, date HAVING NOT (hashrate_points = 1 AND difficulty_points = 1)"""

RUN_MASTER_ROWS = master_rows_query(
    f"""(SELECT request_id, fleet_id FROM ({RUN_STATUS}) WHERE outcome = 'ok')
    JOIN ({PRICES_WITH_FALLBACK}) USING (request_id)
    JOIN ({DAILY_NETWORK}) USING (request_id, date)
    JOIN (SELECT {FLEET_TOTALS} FROM ({MINER_INVENTORY}) GROUP BY fleet_id) USING (fleet_id)""",
    "request_id, fleet_id",
)

RUN_KPIS = kpi_query(f"({RUN_MASTER_ROWS})", "request_id, fleet_id")

FEED_POINTS = f"""
SELECT request_id, feed, page, {epoch_ms_to_date("ms")} AS date,
    TRY_CAST(floor(ms) AS BIGINT) AS timestamp_ms, value, volume
FROM (
    SELECT request_id, 'market_chart' AS feed, page, ms, amount AS value, NULL::DOUBLE AS volume
    FROM {_chart_points("prices")}
    UNION ALL
    SELECT request_id, 'market_chart', page, ms, NULL, amount FROM {_chart_points("total_volumes")}
    UNION ALL
    SELECT request_id, feed, page, {_numeric_json_field("$[6]")}, {_numeric_json_field("$[4]")}, {_numeric_json_field("$[7]")}
    FROM {_unnest_json_items("'candles'", "$")}
    UNION ALL
    SELECT request_id, feed, page, {_numeric_json_field("$.x", "$[0]")} * 1000, {_numeric_json_field("$.y", "$[1]")}, NULL
    FROM {_unnest_json_items("'hashrate', 'difficulty'", "$.values")})
WHERE date IS NOT NULL"""
