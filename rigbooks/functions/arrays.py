"""Search and sum helpers for array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    greatest,
    lit,
    log2,
    sequence,
    size,
    try_element_at,
    when,
)


def count_leading(
    array_col: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Count the elements that satisfy ``predicate``. All matching elements must come first.

    Uses binary search: the step size halves on each iteration, and a step is taken only if the
    element it reaches still satisfies the predicate.
    """
    top_bit = ceil(log2(greatest(size(array_col), lit(1)))).cast("int")

    def advance(count: Column, bit: Column) -> Column:
        probe = count + call_function("shiftleft", lit(1), bit)
        return when(predicate(try_element_at(array_col, probe)), probe).otherwise(count)

    return aggregate(sequence(top_bit, lit(0)), lit(0), advance)


def array_sum(array_col: Column | str) -> Column:
    """Return the sum of an array of doubles, or 0 if it is empty."""
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + x)
