"""Parse uploaded master CSV files, each stored as one string value, into typed, validated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    rlike,
    size,
    split,
    transform,
    when,
    zip_with,
)

from rigbooks.functions.numeric import DECIMAL_PATTERN, finite_or_null
from rigbooks.sources.schemas import MASTER_COLUMNS

HEADER = ",".join(MASTER_COLUMNS)

_UPLOAD_COLUMNS = ("upload_id", "fleet_id", "received_at")
_HEADER_PATTERN = rf"\A\x{{FEFF}}?{HEADER}(?:\r?\n|\z)"

# Regex that a field of each data type must match. Only the date is required.
_FIELD_PATTERNS = {
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "double": f"(?:{DECIMAL_PATTERN})?",
    "bigint": "(?:-?[0-9]++)?",
    "int": "(?:-?[0-9]++)?",
    "string": "[^,]*+",
}
_DATA_LINE_PATTERN = (
    r"\A"
    + ",".join(_FIELD_PATTERNS[data_type] for data_type in MASTER_COLUMNS.values())
    + r"\z"
)


def _cast_field(position: int, data_type: str) -> Column:
    """Cast a well-formed field to ``data_type``, returning null if it is empty or out of range."""
    value = expr(f"try_cast(fields[{position}] AS {data_type})")
    return finite_or_null(value) if data_type == "double" else value


def _explode_lines(uploads: DataFrame) -> DataFrame:
    """Explode files with a valid header into non-empty data lines. Other files yield one row each."""
    content = col("content")
    file_reason = when(content.isNull() | (content == ""), "empty_file").when(
        ~content.rlike(_HEADER_PATTERN), "wrong_header"
    )
    files_df = uploads.dropDuplicates(["upload_id"]).withColumn(
        "file_reason", file_reason
    )
    is_rejected = col("file_reason").isNotNull()
    lines = when(is_rejected, array(content)).otherwise(split(content, r"\r?\n"))
    return (
        files_df.select(
            *_UPLOAD_COLUMNS, "file_reason", posexplode(lines).alias("position", "text")
        )
        .filter(is_rejected | ((col("position") > 0) & (col("text") != "")))
        .withColumn("line_no", when(~is_rejected, col("position") + 1))
    )


def _malformed_line_reason(raw_fields: Column) -> Column:
    """Return the rejection reason for a line that does not match the data line pattern."""
    patterns = lit(
        [rf"\A{_FIELD_PATTERNS[data_type]}\z" for data_type in MASTER_COLUMNS.values()]
    )
    first_mismatch = array_position(zip_with(raw_fields, patterns, rlike), False)
    reason = get(lit([f"bad_{name}" for name in MASTER_COLUMNS]), first_mismatch - 1)
    return when(size(raw_fields) != len(MASTER_COLUMNS), "wrong_field_count").otherwise(
        reason
    )


def _first_invalid_field() -> Column:
    """Return the reason for the first well-formed field that fails to cast (e.g. February 30), or null."""
    return coalesce(
        *(
            expr(
                f"if(`{name}` IS NULL AND fields[{position}] IS NOT NULL, 'bad_{name}', NULL)"
            )
            for position, name in enumerate(MASTER_COLUMNS)
        )
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Split the files into lines and return each line's typed fields or rejection reason.

    A file without the exact header is rejected entirely and has a null ``line_no``. Quoting is not
    supported, fields are not trimmed, and only the date is required. Redelivered files are
    deduplicated by ``upload_id``.
    """
    raw_fields = split("text", ",")
    fields = transform(raw_fields, lambda field: when(field != "", field))
    lines_df = _explode_lines(uploads).withColumn(
        "fields", when(col("text").rlike(_DATA_LINE_PATTERN), fields)
    )
    typed_df = lines_df.withColumns(
        {
            name: _cast_field(i, MASTER_COLUMNS[name])
            for i, name in enumerate(MASTER_COLUMNS)
        }
    )
    reason = coalesce(
        "file_reason",
        when(isnull("fields"), _malformed_line_reason(raw_fields)).otherwise(
            _first_invalid_field()
        ),
    )
    return typed_df.withColumn("reason", reason).select(
        *_UPLOAD_COLUMNS,
        "line_no",
        *MASTER_COLUMNS,
        "reason",
        when(col("reason").isNotNull(), col("text")).alias("text"),
    )


def get_accepted_lines(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    accepted_df = validated_df.filter(col("reason").isNull())
    return accepted_df.select(
        "upload_id", "line_no", "fleet_id", *MASTER_COLUMNS, "received_at"
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the files and lines to quarantine, with their rejection reason and raw text."""
    rejected_df = validated_df.filter(col("reason").isNotNull())
    return rejected_df.select(
        "upload_id", "line_no", "fleet_id", "received_at", "reason", "text"
    )
