"""Date, month and quarter expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    month,
    monthname,
    quarter,
    when,
    year,
)

from rigbooks.functions.numeric import as_column

MS_PER_DAY = 86_400_000

# The first and last epoch millisecond of the years 1 to 9999.
_MIN_TIMESTAMP_MS = -62_135_596_800_000
_MAX_TIMESTAMP_MS = 253_402_300_799_999


def utc_date(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date. Returns null outside the years 1 to 9999."""
    timestamp_ms = as_column(epoch_ms)
    epoch_day = floor(timestamp_ms / MS_PER_DAY).try_cast("int")
    return when(
        timestamp_ms.between(_MIN_TIMESTAMP_MS, _MAX_TIMESTAMP_MS),
        date_from_unix_date(epoch_day),
    )


def year_and_month(date_col: Column | str = "date") -> list[Column]:
    """Return the ``year`` and ``month`` grouping columns for a date."""
    return [year(date_col).alias("year"), month(date_col).alias("month")]


def month_index() -> Column:
    """Combine the ``year`` and ``month`` columns into an index where adjacent months differ by 1."""
    return col("year") * 12 + col("month")


def epoch_month(date_col: Column | str = "date") -> Column:
    """Return the number of months from January 1970 to a date's month."""
    return (year(date_col) - 1970) * 12 + month(date_col) - 1


def month_start() -> Column:
    """Return the first day of the month given by the ``year`` and ``month`` columns."""
    return make_date("year", "month", lit(1))


def month_label(date_col: Column | str = "date") -> Column:
    """Format a date as an English month label, such as ``Apr 2022``."""
    return concat(monthname(date_col), lit(" "), year(date_col).cast("string"))


def quarter_label(date_col: Column | str = "date") -> Column:
    """Format a date as a quarter label, such as ``2022Q2``."""
    return concat(
        year(date_col).cast("string"), lit("Q"), quarter(date_col).cast("string")
    )


def calendar_labels(date_col: Column | str = "date") -> dict[str, Column]:
    """Return the four calendar dimension columns of the master table."""
    return {
        "year": year(date_col),
        "month": month(date_col),
        "month_name": month_label(date_col),
        "quarter": quarter_label(date_col),
    }
