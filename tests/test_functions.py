"""Tests for column expressions against plain Python reference results."""

import bisect
import math
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col

from rigbooks.functions import numeric, periods
from rigbooks.functions.arrays import count_leading
from rigbooks.functions.mining import block_reward
from rigbooks.terms import MiningTerms
from tests.support import parse_date, epoch_ms, collect_tuples


def apply_column_function(spark, function, values, data_type="double"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    )
    return [
        result
        for _, result in collect_tuples(df.select("position", function(col("value"))))
    ]


def test_rounding_matches_numpy_on_half_cent_ties(spark):
    fees_df = spark.range(-50_000, 50_000).select(
        "id", numeric.rounded(col("id") / 100 * 0.05)
    )
    expected = np.round(np.arange(-50_000, 50_000) / 100 * 0.05, 2)
    assert [fee for _, fee in collect_tuples(fees_df)] == expected.tolist()


def test_rounding_normalizes_negative_zero(spark):
    assert [
        repr(value) for value in apply_column_function(spark, numeric.rounded, [-0.001])
    ] == ["0.0"]


def test_whole_number_rounds_half_to_even_and_returns_null_on_overflow(spark):
    assert apply_column_function(
        spark, numeric.whole_number, [2.5, 3.5, 1e30, None]
    ) == [2, 4, None, None]


def test_commercial_cents_rounds_half_away_from_zero(spark):
    amounts = [1.005, -1.005, 0.125, 2.0049, 123456789.125, None]
    expected = [1.01, -1.01, 0.13, 2.0, 123456789.13, None]
    assert apply_column_function(spark, numeric.commercial_cents, amounts) == expected


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid_cases = {"1": 1.0, "-1.50": -1.5, "+.5": 0.5, "7.": 7.0, "9.4E+8": 9.4e8}
    invalid_cases = [
        "",
        " 1",
        "1\n",
        "1d",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "1e",
        ".",
        "١",
        None,
    ]
    parsed = apply_column_function(
        spark, numeric.parse_number, [*valid_cases, *invalid_cases], "string"
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_cases)]


def test_subtract_and_divide_handle_nulls_and_zero(spark):
    rows = [
        (0, 6.0, 2.0),
        (1, None, 2.0),
        (2, 6.0, None),
        (3, None, None),
        (4, 6.0, 0.0),
    ]
    df = spark.createDataFrame(rows, "position int, a double, b double")
    result_df = df.select(
        "position",
        numeric.null_safe_subtract("a", "b"),
        numeric.divide_or_zero("a", "b"),
    )
    assert [row[1:] for row in collect_tuples(result_df)] == [
        (4, 3),
        (-2, None),
        (6, 0),
        (None, 0),
        (6, 0),
    ]


AMOUNTS = st.one_of(
    st.integers(0, 6).flatmap(
        lambda places: st.decimals(-(10**9), 10**9, places=places)
    ),
    st.decimals(-(10**13), 10**13, places=2),
)


@settings(max_examples=8)
@given(st.lists(st.lists(AMOUNTS, min_size=1, max_size=12), min_size=15, max_size=30))
def test_exact_sum_matches_decimal_sum(spark, groups):
    values = [
        (key, float(amount)) for key, amounts in enumerate(groups) for amount in amounts
    ]
    df = spark.createDataFrame(values, "key int, amount double").repartition(5)
    sums_df = df.groupBy("key").agg(numeric.exact_sum("amount"))
    assert collect_tuples(sums_df) == [
        (key, float(sum(amounts))) for key, amounts in enumerate(groups)
    ]


def test_exact_sum_and_running_sum_match_decimal_above_one_trillion(spark):
    amounts = [
        Decimal(n * 7_919_000_003 % 10**15) / 10**6 for n in range(100_000, 104_000)
    ]
    df = spark.createDataFrame(
        enumerate(map(float, amounts)), "position int, amount double"
    )
    running_sum = numeric.exact_sum_over("amount", Window.orderBy("position"))
    assert sum(amounts) > 10**12
    assert collect_tuples(df.agg(numeric.exact_sum("amount"))) == [
        (float(sum(amounts)),)
    ]
    assert collect_tuples(df.select(running_sum)) == [
        (float(total),) for total in accumulate(amounts)
    ]


def test_exact_sum_preserves_tiny_huge_and_infinite_values(spark):
    groups = [
        [1.234567890123e-9, 3e-12],
        [1e300, 1e300],
        [math.inf, 1.5],
        [None],
        [0.1] * 10,
    ]
    values = [(key, amount) for key, amounts in enumerate(groups) for amount in amounts]
    df = spark.createDataFrame(values, "key int, amount double")
    sums = [
        total
        for _, total in collect_tuples(
            df.groupBy("key").agg(numeric.exact_sum("amount"))
        )
    ]
    assert sums == [1.234567890123e-9 + 3e-12, 2e300, math.inf, None, 1.0]


def test_binary_search_matches_bisect_across_array_lengths(spark):
    cases = [
        ([i // 2 for i in range(size)], bound)
        for size in range(34)
        for bound in range(-1, 19)
    ]
    df = spark.createDataFrame(cases, "items array<int>, bound int")
    result_df = df.withColumn(
        "count", count_leading("items", lambda item: item < col("bound"))
    )
    assert all(
        count == bisect.bisect_left(items, bound)
        for items, bound, count in result_df.collect()
    )


def test_epoch_ms_converts_to_utc_date(spark):
    midnight_ms = epoch_ms("2024-04-20")
    dates = apply_column_function(
        spark,
        periods.utc_date,
        [midnight_ms - 1, midnight_ms, -1, 2**62, None],
        "bigint",
    )
    assert dates == [
        parse_date("2024-04-19"),
        parse_date("2024-04-20"),
        parse_date("1969-12-31"),
        None,
        None,
    ]


def test_block_reward_halves_on_each_halving_date(spark):
    dates = map(
        parse_date,
        ["2009-01-03", "2024-04-19", "2024-04-20", "2028-02-29", "2028-03-01"],
    )
    assert apply_column_function(spark, block_reward, dates, "date") == [
        6.25,
        6.25,
        3.125,
        3.125,
        1.5625,
    ]


def test_mining_terms_rejects_unsorted_halvings():
    with pytest.raises(ValueError, match="date order"):
        MiningTerms(
            halvings=((parse_date("2028-01-01"), 1.0), (parse_date("2024-01-01"), 2.0))
        )
