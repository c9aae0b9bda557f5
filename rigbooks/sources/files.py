"""Job outputs: directories of CSV, JSON, text or Parquet part files, written in parallel.

Every write overwrites the directory and adds a ``_SUCCESS`` marker as its last step.
Every read requires that marker, so a partial output is never mistaken for a complete one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructType

from rigbooks.cluster import folders
from rigbooks.sources.tables import MissingInputError

# Escape quotes by doubling, as spreadsheets expect, and preserve whitespace and microseconds.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# The fastest gzip level compresses nearly as well as the default.
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# A nullValue sentinel absent from real data, so an empty field reads as null and "" as a string.
_UNUSED_TEXT = "\uffff\ufffe"

# String columns generated by this library, which therefore never contain line breaks.
_LABELS = frozenset(
    {"cost_type", "month_name", "period", "price_band_label", "quarter", "source"}
)


def replacing(rows: DataFrame) -> DataFrameWriter:
    """Return a static-overwrite writer that adds a success marker, regardless of cluster config."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def require_complete_output(spark: SparkSession, folder: str) -> None:
    """Raise :class:`MissingInputError` unless the directory has a success marker."""
    if not folders.has_success_marker(spark, folder):
        state = "unfinished" if folders.exists(spark, folder) else "absent"
        raise MissingInputError(
            f"The table at {folder} is {state}. Run the job that writes it."
        )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV output, failing on any header or field that does not match the schema.

    Free-text columns may contain quoted line breaks, so files with them are read in multiline mode.
    Multiline and compressed files are not splittable; all others are.
    """
    require_complete_output(spark, folder)
    string_columns = {
        field.name for field in schema if isinstance(field.dataType, StringType)
    }
    return spark.read.options(**_CSV_DIALECT).csv(
        folder,
        schema=schema,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue=_UNUSED_TEXT,
        multiLine=not string_columns <= _LABELS,
    )


class Outputs:
    """Writes tables to a job's output directory and returns each one read back from storage.

    If ``out_dir`` is omitted, a new directory under ``spark.checkpoint.dir`` is used.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            folders.new_staging_path(spark, "output")
            if out_dir is None
            else str(out_dir)
        )

    def path(self, *names: str) -> str:
        """Return the path of the named output."""
        return folders.join_path(self.folder, *names)

    def csv(
        self,
        name: str,
        rows: DataFrame,
        order: Sequence[str] = (),
        compressed: bool = False,
    ) -> DataFrame:
        """Write CSV with a header, as ``.csv.gz`` if ``compressed``.

        Across part files in filename order, rows are sorted by ``order``, or keep the input order.
        """
        writer = replacing(rows.orderBy(*order) if order else rows)
        writer.options(**_CSV_DIALECT, **(_GZIP if compressed else {})).csv(
            self.path(name)
        )
        return read_csv(self.spark, self.path(name), rows.schema)

    def json(self, name: str, rows: DataFrame) -> DataFrame:
        """Write JSON Lines, including null fields."""
        replacing(rows).json(self.path(name), ignoreNullFields=False)
        return self.spark.read.json(
            self.path(name), schema=rows.schema, mode="FAILFAST"
        )

    def parquet(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table."""
        replacing(rows).parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def text(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a single string column as plain text. The result has one row per line."""
        replacing(rows).text(self.path(name))
        return self.spark.read.text(self.path(name))
