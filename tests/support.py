"""Test helpers for building small tables and comparing results."""

import gzip
import itertools
import math
import os
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rigbooks.sources.keyed_table import KeyedTable
from rigbooks.sources.schemas import MASTER_COLUMNS, TABLE_SCHEMAS
from rigbooks.sources.tables import nan_as_null

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

parse_date = date.fromisoformat


def epoch_ms(iso_timestamp):
    """Convert an ISO date or timestamp, interpreted as UTC, to epoch milliseconds."""
    return round(
        datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc).timestamp()
        * 1000
    )


def make_arrow_table(table_name, rows):
    """Build an Arrow input table from dicts. Missing columns are null; dates and timestamps may be ISO strings."""
    parsers = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}
    columns = {}
    for column, dtype in TABLE_SCHEMAS[table_name].items():
        values = [row.get(column) for row in rows]
        if dtype in parsers:
            values = [parsers[dtype](v) if isinstance(v, str) else v for v in values]
        columns[column] = pa.array(values, ARROW_TYPES[dtype])
    return pa.table(columns)


def make_input_df(spark, table_name, rows):
    """Build an input DataFrame as the source readers would return it, with NaN replaced by null."""
    return nan_as_null(spark.createDataFrame(make_arrow_table(table_name, rows)))


def make_ledger_rows(*rows):
    """Build ledger rows with sequential entry IDs and defaults for non-nullable columns."""
    defaults = {"operator_id": 1, "fleet_id": 1, "is_profitable": 0}
    return [
        {"entry_id": entry_id, "received_at": f"{row['date']}T23:00", **defaults, **row}
        for entry_id, row in enumerate(rows, start=1)
    ]


def write_tables(data_dir, **tables):
    """Append a Parquet part file to each named table, with a later mtime than its existing files."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        path = table_dir / f"part-{part_index:03d}.parquet"
        pq.write_table(make_arrow_table(name, rows), path)
        os.utime(path, (1_700_000_000 + part_index,) * 2)
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def collect_tuples(df, *columns):
    """Collect the given columns of a DataFrame (all by default) as sorted tuples."""
    return sorted_rows((df.select(*columns) if columns else df).toArrow())


def sorted_rows(table):
    """Return an Arrow table's rows as sorted tuples, with floating-point columns last in the sort key."""
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    sort_order = sorted(range(table.num_columns), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_order])


def assert_same_table(actual, expected):
    """Assert equal column names, types and rows, tolerating floating-point error from summation order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        for name, actual_value, expected_value in zip(
            actual.schema.names, actual_row, expected_row
        ):
            if isinstance(actual_value, float) and isinstance(expected_value, float):
                matches = math.isclose(
                    actual_value, expected_value, rel_tol=1e-10, abs_tol=1e-8
                )
            else:
                matches = actual_value == expected_value
            assert (
                matches
            ), f"{name} is {actual_value!r}, not {expected_value!r}, in {actual_row}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that a job's output matches the result of its reference SQL query."""
    assert_same_table(df.toArrow(), run_sql(data_dir, sql))


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_file_text(path):
    """Read a UTF-8 text file, decompressing it if it has a .gz extension."""
    content = path.read_bytes()
    return (gzip.decompress(content) if path.suffix == ".gz" else content).decode(
        "utf-8"
    )


def read_part_lines(output_dir):
    """Return the lines of each part file in an output directory, ordered by file name."""
    return [
        read_file_text(path).splitlines()
        for path in sorted(Path(output_dir).glob("part-*"))
    ]


def make_master_line(**fields):
    """Build a master CSV line from the given fields and a default date, leaving other fields empty."""
    return ",".join(
        str({"date": "2024-01-01", **fields}.get(name, "")) for name in MASTER_COLUMNS
    )


def split_into_chunks(rows, num_chunks):
    """Split a list into consecutive chunks of roughly equal size."""
    return [
        rows[len(rows) * i // num_chunks : len(rows) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


@contextmanager
def crashing(table, commit=1):
    """Inject a crash right after the named KeyedTable's Nth commit and assert that the block raises it."""
    original_commit = KeyedTable._commit
    commit_counter = itertools.count(1)

    def commit_then_crash(self, *args, **kwargs):
        original_commit(self, *args, **kwargs)
        if Path(self.folder).name == table and next(commit_counter) == commit:
            raise RuntimeError("simulated crash")

    with mock.patch.object(KeyedTable, "_commit", commit_then_crash):
        with pytest.raises(
            (RuntimeError, StreamingQueryException), match="simulated crash"
        ):
            yield


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
