"""Per-document token counts for flat token files that have no index.

Each file is an array of token ids with an end-of-document (EOD) token after every document. Files
are split into blocks, which tasks scan for that token independently. A document may span many
blocks, so a prefix scan over per-block summaries gives each block the previous document's end
offset and the number of preceding documents. Token ids are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from rigbooks.cluster.distribution import repartition_for_explode
from rigbooks.cluster.folders import checkpoint
from rigbooks.llm.batches import Batches, map_batches
from rigbooks.llm.raw_files import open_file

BLOCK_TOKENS = 1 << 21

_BLOCK_KEY = ["path", "first"]


def _find_document_ends(
    files_df: DataFrame, eod_token_id: int, id_type: np.dtype, block_tokens: int
) -> DataFrame:
    """Return one row per file block with the token offsets of the document ends in that block."""

    def scan_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                start = block["first"]
                end = min(block["first"] + block_tokens, block["size"])
                with open_file(block["path"]) as file:
                    data = file.read_at(
                        (end - start) * id_type.itemsize, start * id_type.itemsize
                    )
                is_eod = np.frombuffer(data, id_type, end - start) == eod_token_id
                doc_ends = start + np.flatnonzero(is_eod)
                if end == block["size"] and not is_eod[-1]:
                    doc_ends = np.append(doc_ends, end)
                ends_array = pa.ListArray.from_arrays([0, len(doc_ends)], doc_ends)
                yield batch.slice(row_index, 1).append_column("ends", ends_array)

    file_sizes_df = files_df.select(
        "path", expr(f"length div {id_type.itemsize}").alias("size")
    )
    file_sizes_df = file_sizes_df.filter(
        col("path").isNotNull() & (col("size") > 0)
    ).distinct()
    block_starts = sequence(lit(0), col("size") - 1, lit(block_tokens))
    blocks_df = repartition_for_explode(
        file_sizes_df.withColumn("first", explode(block_starts)), _BLOCK_KEY
    )
    return map_batches(
        blocks_df, scan_blocks, "path string, size long, first long, ends array<long>"
    )


def count_tokens(
    files_df: DataFrame,
    eod_token_id: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count tokens per document in token files, given as rows of ``path`` and ``length`` in bytes.

    Returns ``path``, ``document`` (zero-based index in the file), ``start`` (token offset),
    ``n_tokens`` (excluding the EOD token) and ``terminated`` (whether it ends with an EOD token).
    ``id_type`` is the NumPy dtype of a token id. ``block_tokens`` does not affect the result.

    Two consecutive EOD tokens delimit a document of 0 tokens. Tokens after the last EOD token form
    an unterminated document, and trailing bytes that do not form a complete id are ignored. A
    document may span any number of blocks. Duplicate file entries are counted once. Empty files,
    rows with a null path or length, and empty input produce no rows. Other columns are ignored.
    """
    blocks_df = checkpoint(
        _find_document_ends(files_df, eod_token_id, np.dtype(id_type), block_tokens)
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries_df = blocks_df.select(
        *_BLOCK_KEY,
        size("ends").alias("documents"),
        array_max("ends").alias("last_end"),
    )
    prefix_scan_df = summaries_df.select(
        *_BLOCK_KEY,
        coalesce(F.sum("documents").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    documents = transform(
        "ends",
        lambda end, index: struct(
            (col("documents_before") + index).alias("document"),
            (coalesce(get("ends", index - 1), "end_before") + 1).alias("start"),
            end.alias("end"),
        ),
    )
    joined_df = blocks_df.join(prefix_scan_df.hint("merge"), _BLOCK_KEY)
    return joined_df.select("path", "size", inline(documents)).select(
        "path",
        "document",
        "start",
        (col("end") - col("start")).alias("n_tokens"),
        (col("end") < col("size")).alias("terminated"),
    )
