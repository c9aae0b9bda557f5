"""Column expressions and small lookup tables shared by all document operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from rigbooks.sources.tables import resolve_table_path

ROW_KEY = ["id_hash", "text_hash"]
ROW_KEY_SCHEMA = "id_hash long, text_hash long"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<table_name>.parquet`` with all of its columns."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, table_name))


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def row_key_columns() -> list[Column]:
    """Return the ``ROW_KEY`` columns, which identify a document even with a null or duplicate id.

    Rows share a key only if both id and text match. Duplicate texts with different ids do not.
    """
    return [
        xxhash64("doc_id").alias("id_hash"),
        xxhash64(text_bytes()).alias("text_hash"),
    ]


def pack_row_without_text() -> Column:
    """Pack all columns into a struct to avoid name collisions, emptying any non-null text."""
    return struct("*").withField("text", when(col("text").isNotNull(), lit("")))


def unpack_row_with_text(df: DataFrame, struct_col: str, text_col: str) -> DataFrame:
    """Invert :func:`pack_row_without_text` using the bytes in ``text_col``, keeping null texts."""
    restored_text = concat(col(struct_col)["text"], col(text_col).cast("string"))
    return df.select(
        col(struct_col).withField("text", restored_text).alias("row")
    ).select("row.*")


def create_slot_table(
    spark: SparkSession, values: Sequence[int], value_col: str
) -> DataFrame:
    """Create ``slot`` and value rows from a non-empty integer list, without Python workers."""
    values_array = split(lit(",".join(map(str, values))), ",").cast("array<int>")
    return spark.range(1, numPartitions=1).select(
        posexplode(values_array).alias("slot", value_col)
    )
