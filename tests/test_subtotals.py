"""Tests for range-sorting daily fact rows using partition boundaries derived from subtotals."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from rigbooks.operators import subtotals
from rigbooks.sources.files import Outputs
from rigbooks.sources.tables import read_ledger


def read_output_parts(ledger_df, keys, output_dir):
    """Write the sorted ledger and return each part file's keys, dates and IDs in filename order."""
    entries_df = ledger_df.select(*keys, "date", "entry_id")
    sorted_df = subtotals.range_sort_by_date(
        entries_df, subtotals.subtotal_by_month(ledger_df, keys), keys, ["entry_id"]
    )
    Outputs(ledger_df.sparkSession, output_dir).csv("days", sorted_df)
    parts = (
        path.read_text().splitlines()[1:]
        for path in sorted(Path(output_dir).glob("days/*.csv"))
    )
    return [
        [
            (*map(int, key), date, int(entry_id))
            for *key, date, entry_id in csv.reader(lines)
        ]
        for lines in parts
    ]


@pytest.mark.parametrize("keys", [["fleet_id"], []])
def test_partitions_are_sorted_and_balanced_with_skewed_fleet_id(
    spark, sample_dir, tmp_path, keys
):
    skewed_fleet_id = when(col("entry_id") % 2 == 0, 1).otherwise(col("fleet_id"))
    ledger_df = read_ledger(spark, sample_dir).withColumn("fleet_id", skewed_fleet_id)
    parts = read_output_parts(ledger_df, keys, tmp_path)
    rows = [row for part in parts for row in part]
    assert rows == sorted(rows) and len(rows) == ledger_df.count()
    assert max(map(len, parts)) < 0.3 * len(rows)


def test_sorting_empty_ledger_writes_no_rows(spark, empty_dir, tmp_path):
    assert not any(
        read_output_parts(read_ledger(spark, empty_dir), ["fleet_id"], tmp_path)
    )


def test_range_sort_matches_order_by_with_many_partitions_and_null_dates(
    spark, sample_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 300)
    date_with_nulls = when(col("entry_id") % 50 > 0, col("date"))
    ledger_df = read_ledger(session, sample_dir).withColumn("date", date_with_nulls)
    entries_df = ledger_df.select("fleet_id", "date", "entry_id")
    subtotals_df = subtotals.subtotal_by_month(ledger_df)
    sorted_df = subtotals.range_sort_by_date(
        entries_df, subtotals_df, row_id=["entry_id"]
    )
    assert sorted_df.collect() == entries_df.orderBy(*entries_df.columns).collect()
