"""DuckDB reference queries for the SQL-expressible jobs in :mod:`rigbooks.plans.outlook`."""

from __future__ import annotations

from rigbooks.plans.common_sql import LEDGER, decimal_sum

_DAILY_REVENUE = f"""(
    SELECT fleet_id, date, date - DATE '2025-01-01' AS day, {decimal_sum("daily_revenue_usd")} AS revenue
    FROM {LEDGER} WHERE daily_revenue_usd IS NOT NULL GROUP BY fleet_id, date)"""

REVENUE_FORECAST = f"""
SELECT fleet_id, ahead::INT AS horizon, last_date + ahead::INT AS date,
    intercept + slope_per_day * (last_day + ahead) AS forecast_revenue, slope_per_day
FROM (
    SELECT fleet_id, max(date) AS last_date, max(day) AS last_day,
        regr_slope(revenue, day) AS slope_per_day, regr_intercept(revenue, day) AS intercept
    FROM {_DAILY_REVENUE} GROUP BY fleet_id HAVING count(*) >= 2
), range(1, 181) horizons(ahead)"""

REVENUE_SMOOTHING = f"""
WITH RECURSIVE series AS (
    SELECT fleet_id, revenue, row_number() OVER (PARTITION BY fleet_id ORDER BY date) AS step,
        count(*) OVER (PARTITION BY fleet_id) AS observations
    FROM {_DAILY_REVENUE}
), smoothed AS (
    SELECT fleet_id, observations, step, tenths / 1e1 AS alpha, revenue AS level, 0e0 AS squares
    FROM series, range(1, 10) weights(tenths) WHERE step = 1 AND observations >= 3
    UNION ALL
    SELECT s.fleet_id, s.observations, s.step, alpha, level + alpha * (revenue - level),
        squares + (revenue - level) * (revenue - level)
    FROM smoothed p JOIN series s ON s.fleet_id = p.fleet_id AND s.step = p.step + 1
)
SELECT fleet_id, observations, min(alpha) AS alpha, arg_min(level, alpha) AS forecast_revenue,
    sqrt(arg_min(squares, alpha) / (observations - 1)) AS rmse
FROM (
    SELECT * FROM smoothed WHERE step = observations
    QUALIFY squares <= min(squares) OVER (PARTITION BY fleet_id) * (1 + 1e-9))
GROUP BY fleet_id, observations"""

FORECAST_BACKTEST = f"""
WITH days AS (
    SELECT *, max(date) OVER (PARTITION BY fleet_id) - 90 AS cutoff FROM {_DAILY_REVENUE}
), fits AS (
    SELECT fleet_id, count(*) AS train_days, regr_slope(revenue, day) AS slope,
        regr_intercept(revenue, day) AS intercept,
        avg(revenue) FILTER (day >= last_day - 29) AS flat
    FROM (
        SELECT *, max(day) OVER (PARTITION BY fleet_id) AS last_day FROM days WHERE date <= cutoff)
    GROUP BY fleet_id HAVING count(*) >= 2
)
SELECT fleet_id, cutoff, train_days, count(*) AS test_days,
    avg(abs(revenue - intercept - slope * day)) AS trend_mae, avg(abs(revenue - flat)) AS flat_mae
FROM days JOIN fits USING (fleet_id) WHERE date > cutoff GROUP BY fleet_id, cutoff, train_days"""

PRICE_PROFIT_CORRELATION = f"""
SELECT fleet_id, count(*) FILTER (paired) AS pairs,
    if(count(DISTINCT btc_price_usd) FILTER (paired) > 1
        AND count(DISTINCT gross_profit_usd) FILTER (paired) > 1,
        corr(btc_price_usd, gross_profit_usd), NULL) AS correlation
FROM (SELECT *, btc_price_usd + gross_profit_usd IS NOT NULL AS paired FROM {LEDGER})
GROUP BY fleet_id"""
