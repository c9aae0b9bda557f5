"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnan

from rigbooks.cluster import folders
from rigbooks.functions.numeric import finite_or_null
from rigbooks.sources.schemas import MASTER_COLUMNS, TABLE_SCHEMAS, to_ddl


class MissingInputError(FileNotFoundError):
    """Raised when a required table is missing or its upstream job did not finish."""


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark propagates NaN through sums and sorts it above all numbers."""
    return df.selectExpr(
        *(
            (
                f"nanvl(`{name}`, NULL) AS `{name}`"
                if data_type == "double"
                else f"`{name}`"
            )
            for name, data_type in df.dtypes
        )
    )


def resolve_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the path of an input table. Raises :class:`MissingInputError` if it does not exist."""
    path = folders.join_path(data_dir, f"{table_name}.parquet")
    if not folders.exists(spark, path):
        raise MissingInputError(
            f"The input table {table_name} is absent: there is nothing at {path}."
        )
    return path


def _select_and_filter(
    df: DataFrame, table_name: str, positive: Sequence[str]
) -> DataFrame:
    """Filter on raw values to allow Parquet predicate pushdown, and drop undeclared partition columns."""
    for column in positive:
        df = df.filter(df[column] > 0).filter(~isnan(column))
    return nan_as_null(df.select(*TABLE_SCHEMAS[table_name]))


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, positive: Sequence[str] = ()
) -> DataFrame:
    """Read an input table with its declared schema, keeping rows whose ``positive`` columns are > 0.

    Files are listed once, at call time, so everything derived from the returned DataFrame sees
    the same snapshot of the table, even while new files arrive.
    """
    reader = spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name]))
    return _select_and_filter(
        reader.parquet(resolve_table_path(spark, data_dir, table_name)),
        table_name,
        positive,
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily ledger as submitted by operators. This is the input to most jobs."""
    return read_table(spark, data_dir, "daily_ledger")


def read_master_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one fleet's master CSV file, or a directory of them, failing on malformed rows.

    Infinite values, which other tools write on division by zero, are read as null.
    """
    if not folders.exists(spark, path):
        raise MissingInputError(
            f"The master file is absent: there is nothing at {path}."
        )
    options = {"positiveInf": "inf", "negativeInf": "-inf", "mode": "FAILFAST"}
    df = spark.read.csv(
        path, to_ddl(MASTER_COLUMNS), header=True, enforceSchema=False, **options
    )
    double_columns = (
        name for name, data_type in MASTER_COLUMNS.items() if data_type == "double"
    )
    return df.withColumns({name: finite_or_null(df[name]) for name in double_columns})


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
    positive: Sequence[str] = (),
) -> DataFrame:
    """Read the same rows as :func:`read_table` as a file stream, oldest file first."""
    path = resolve_table_path(spark, data_dir, table_name)
    if not folders.is_directory(spark, path):
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        path = folders.join_path(data_dir, f"{{{table_name}.parquet}}")
    # By default, Spark silently skips files more than a week older than the newest file.
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name])).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _select_and_filter(reader.parquet(path), table_name, positive)
