"""SQL fragments shared by the ``*_sql`` modules.

Those modules define a DuckDB reference query for each job, favoring simplicity over scalability.
The tests run them on the input tables and compare the results with the job output. The jobs
themselves do not use them.
"""

from __future__ import annotations

from rigbooks.sources.schemas import TABLE_SCHEMAS


def nan_to_null(table: str) -> str:
    """Return a subquery over an input table that replaces NaN with null."""
    double_columns = [
        name for name, dtype in TABLE_SCHEMAS[table].items() if dtype == "double"
    ]
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in double_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def round_half_even(value: str, places: int = 2) -> str:
    """Round to ``places`` decimals by scaling, rounding half to even and scaling back."""
    return f"(round_even(({value}) * 1e{places}, 0) / 1e{places} + 0e0)"


def safe_divide(dividend: str, divisor: str) -> str:
    """Divide, returning null if the divisor is zero."""
    return f"(({dividend}) / nullif({divisor}, 0))"


def divide_or_zero(dividend: str, divisor: str) -> str:
    """Divide, returning 0 if the divisor is zero or null."""
    return f"if(coalesce({divisor}, 0) = 0, 0e0, {safe_divide(dividend, divisor)})"


def pct(part: str, base: str, places: int) -> str:
    """Express ``part`` as a percentage of ``base``, rounded to ``places`` decimals."""
    return round_half_even(f"{safe_divide(part, base)} * 100", places)


def null_safe_subtract(*terms: str) -> str:
    """Subtract terms, treating null as 0; return null if all terms are null."""
    difference = " - ".join(f"coalesce({term}, 0)" for term in terms)
    return f"if(coalesce({', '.join(terms)}) IS NULL, NULL, {difference})"


def to_decimal(value: str) -> str:
    """Cast a double to decimal via its string representation, returning null on overflow."""
    return f"TRY_CAST(({value})::VARCHAR AS DECIMAL(38, 20))"


def decimal_sum(value: str, over: str = "") -> str:
    """Sum exactly as decimals, adding overflowing values as doubles; null if there are no values."""
    exact_sum = f"(sum({to_decimal(value)}) {over})::VARCHAR::DOUBLE"
    overflow_sum = f"sum(if(abs({value}) < 1e18, 0, {value})) {over}"
    return f"(coalesce({exact_sum}, 0) + {overflow_sum})"


def sum_or_zero(value: str) -> str:
    """Return the exact decimal sum, or 0 if there are no values."""
    return f"coalesce({decimal_sum(value)}, 0)"


def mean(value: str) -> str:
    """Divide the exact decimal sum by the count of non-null values."""
    return safe_divide(decimal_sum(value), f"count({value})")


def number(text: str) -> str:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    is_decimal = rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"if({is_decimal} AND isfinite({value}), {value}, NULL)"


def epoch_ms_to_date(epoch_ms: str) -> str:
    """Convert epoch milliseconds to a UTC date, returning null outside the years 1 to 9999."""
    epoch_days = f"TRY_CAST(floor(({epoch_ms}) / 86400000) AS INT)"
    return f"(DATE '1970-01-01' + if({epoch_days} BETWEEN -719162 AND 2932896, {epoch_days}, NULL))"


LEDGER = f"""(
    SELECT *, year(date)::INT AS year, month(date)::INT AS month,
        strftime(date, '%b %Y') AS month_name, year(date) || 'Q' || quarter(date) AS quarter
    FROM {nan_to_null("daily_ledger")})"""

MINERS = nan_to_null("miners")
PRICES = nan_to_null("price_history")
NETWORK = nan_to_null("network_history")
TICKS = f"(SELECT DISTINCT *, {epoch_ms_to_date('timestamp_ms')} AS date FROM {nan_to_null('price_ticks')})"

BLOCK_REWARD = """(CASE WHEN date < DATE '2024-04-20' THEN 6.25 WHEN date < DATE '2028-03-01' THEN 3.125
    ELSE 1.5625 END)::DOUBLE"""

FLEET_TOTALS = f"""
    fleet_id, {sum_or_zero("hashrate_ths")} AS ths, {sum_or_zero("power_watts")} AS watts,
    {mean("elec_cost_kwh")} AS tariff, count(*) AS total_miners"""

FLEETS = f"(SELECT {FLEET_TOTALS} FROM {MINERS} GROUP BY fleet_id)"

DAILY_DIFFICULTY = f"""(
    SELECT date, max(difficulty) AS difficulty FROM {NETWORK} WHERE difficulty > 0 GROUP BY date)"""

LATEST_DAY_VERSIONS = f"""(
    SELECT * FROM {LEDGER}
    QUALIFY row_number() OVER (
        PARTITION BY fleet_id, date ORDER BY received_at DESC, entry_id DESC) = 1)"""


def extreme_day(column: str, direction: str) -> str:
    """Return the earliest date of a column's maximum (``DESC``) or minimum (``ASC``)."""
    return (
        f"first(date ORDER BY {column} {direction}, date) FILTER ({column} IS NOT NULL)"
    )
