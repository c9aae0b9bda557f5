"""Tests for writing and reading output files."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import expr

from rigbooks.sources.files import Outputs, read_csv
from rigbooks.sources.tables import MissingInputError
from tests.support import parse_date, read_part_lines, collect_tuples

TEXTS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    "#c",
    "雾",
    "null",
]


def test_csv_round_trips_strings(spark, tmp_path):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, location string")
    assert collect_tuples(Outputs(spark, tmp_path).csv("t", df)) == list(
        enumerate(TEXTS)
    )


def test_csv_round_trips_numbers_dates_and_timestamps(spark, tmp_path):
    values = [
        (0.1 + 0.2, 2**63 - 1, parse_date("0001-01-01")),
        (5e-324, None, parse_date("9999-12-31")),
    ]
    df = spark.createDataFrame(values, "amount double, count bigint, date date")
    df = df.withColumn(
        "received_at", expr("TIMESTAMP_NTZ '2028-01-02 03:04:05.678901'")
    )
    assert collect_tuples(Outputs(spark, tmp_path).csv("t", df)) == collect_tuples(df)


def test_csv_overwrites_existing_output_and_sorts_across_part_files(spark, tmp_path):
    writer = Outputs(spark, tmp_path)
    writer.csv("t", spark.range(-50, 0, numPartitions=8))
    writer.csv("t", spark.range(999, -1, -1).repartitionByRange(4, "id"), order=["id"])
    parts = read_part_lines(tmp_path / "t")
    assert len(parts) > 1 and all(part[0] == "id" for part in parts)
    assert [int(line) for part in parts for line in part[1:]] == list(range(1000))


def test_json_keeps_null_fields(spark, tmp_path):
    Outputs(spark, tmp_path).json(
        "t", spark.createDataFrame([(1, None)], "id int, best_day date")
    )
    records = [
        json.loads(line) for part in read_part_lines(tmp_path / "t") for line in part
    ]
    assert records == [{"id": 1, "best_day": None}]


def test_read_csv_distinguishes_missing_from_incomplete_output(spark, tmp_path):
    schema = Outputs(spark, tmp_path).csv("t", spark.range(3)).schema
    (tmp_path / "t" / "_SUCCESS").unlink()
    with pytest.raises(MissingInputError, match="unfinished"):
        read_csv(spark, str(tmp_path / "t"), schema)
    with pytest.raises(MissingInputError, match="absent"):
        read_csv(spark, str(tmp_path / "other"), schema)


def test_read_csv_raises_on_header_schema_mismatch(spark, tmp_path):
    Outputs(spark, tmp_path).csv("t", spark.range(3))
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(
            spark, str(tmp_path / "t"), spark.range(1).toDF("other").schema
        ).collect()
