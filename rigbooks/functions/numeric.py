"""Accounting arithmetic: rounding, safe division and order-independent sums."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    nanvl,
    rint,
    signum,
    try_divide,
    when,
    zeroifnull,
)

# A decimal number with an optional sign and exponent.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. Column inputs are returned unchanged."""
    return col(value) if isinstance(value, str) else value


def rounded(value: Column | str, places: int = 2) -> Column:
    """Round half to even at ``places`` decimals, scaling in double precision.

    Used for every booked amount. ``F.round`` and ``F.bround`` round the decimal representation
    instead and are off by a cent on up to 2% of fees. Adding zero normalizes -0.0 to 0.0.
    """
    scale = 10.0**places
    return rint(as_column(value) * scale) / scale + 0.0


def whole_number(value: Column | str) -> Column:
    """Round half to even and cast to bigint, returning null on overflow."""
    return rint(value).try_cast("bigint")


def commercial_cents(value: Column) -> Column:
    """Round to cents, half away from zero. Values within 1e-9 of a half cent count as ties."""
    return signum(value) * floor(F.abs(value) * 100 + (0.5 + 1e-7)) / 100 + 0.0


def percent_of(part: Column | str, base: Column | str) -> Column:
    """Return ``part`` as a percentage of ``base``, or null if the base is zero or null."""
    return try_divide(part, base) * 100


def percent_above(value: Column | str, base: Column | str) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if the base is zero or null."""
    return percent_of(as_column(value) - as_column(base), base)


def divide_or_zero(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide, returning 0 where the divisor is zero or null."""
    return when(as_column(divisor) != 0, try_divide(dividend, divisor)).otherwise(0.0)


def null_safe_subtract(*operands: Column | str) -> Column:
    """Subtract the remaining operands from the first. Nulls count as 0 unless all are null."""
    zero = lit(0.0)
    result = reduce(operator.sub, (coalesce(operand, zero) for operand in operands))
    return when(coalesce(*operands).isNotNull(), result)


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def all_positive(*col_names: str) -> Column:
    """Return a condition that is true where all named columns are non-null and positive."""
    return reduce(operator.and_, (col(name) > 0 for name in col_names))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null, evaluating ``value`` only once.

    Taking a value modulo infinity leaves finite numbers unchanged and turns the rest into NaN.
    """
    return nanvl(value % math.inf, lit(None))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double. A plain cast would also accept padding, hex and suffixes."""
    return when(
        text.rlike(rf"\A{DECIMAL_PATTERN}\z"), finite_or_null(text.try_cast("double"))
    )


def _split_summands_sql(name: str) -> tuple[str, str, str]:
    """Return SQL expressions that split a value into whole units, millionths and a remainder."""
    value = f"`{name}`"
    fraction = f"nanvl({value} - rint({value}), 0d)"
    # Above a few billion, a double can no longer resolve millionths but can still resolve cents.
    is_large = f"abs({value}) > 4e9"
    millionths = f"rint({fraction} * 1e6)"
    use_cents = f"{is_large} AND {value} = rint({value} * 1e2) / 1e2"
    has_no_remainder = f"{is_large} OR {value} = rint({value} * 1e6) / 1e6"
    return (
        f"rint({value})",
        f"if({use_cents}, rint({fraction} * 1e2) * 1e4, {millionths})",
        f"if({has_no_remainder}, 0d, {fraction} - {millionths} / 1e6)",
    )


def exact_sum(name: str) -> Column:
    """Sum a double column as the decimal values it represents. Returns null if it has no values.

    The last bit of a plain sum depends on row order, which can shift a rounded mean by a cent.
    Whole units and millionths are therefore summed separately, as integers that doubles represent
    exactly up to 9e15. Only digits beyond the sixth decimal place are subject to floating-point
    error. This is about ten times faster than casting to ``decimal`` and cannot overflow.

    Small sums are recombined in millionths, and large ones by adding the fraction to the units.
    In both cases, only the final rounding affects the result.
    """
    units, millionths, remainder = (
        f"sum({part})" for part in _split_summands_sql(name)
    )
    small_units = f"if(abs({units}) < 4e9, {units}, 0d)"
    return expr(
        f"({small_units} * 1e6 + {millionths}) / 1e6 + ({units} - {small_units}) + {remainder}"
    )


def exact_sum_over(name: str, window: WindowSpec) -> Column:
    """Compute :func:`exact_sum` over a window."""
    units, millionths, remainder = (
        F.sum(expr(part)).over(window) for part in _split_summands_sql(name)
    )
    small_units = when(F.abs(units) < 4e9, units).otherwise(0.0)
    return (small_units * 1e6 + millionths) / 1e6 + (units - small_units) + remainder


def exact_sum_or_zero(name: str) -> Column:
    """Return :func:`exact_sum`, or 0 if the column has no values."""
    return zeroifnull(exact_sum(name))


def exact_mean(name: str) -> Column:
    """Return :func:`exact_sum` divided by the non-null count, or null if there are no values."""
    return try_divide(exact_sum(name), count(name))
