"""Working on Arrow batches inside tasks, in portions of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from rigbooks.cluster.shipping import ship_library
from rigbooks.llm.documents import text_bytes

TARGET_BATCH_BYTES = 2 << 20

Batches = Iterable[pa.RecordBatch]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive parts begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Count from 0 within each of consecutive parts: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Mark the first of every run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def chunk_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items that pass ``limit`` by no more than their last item."""
    firsts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return pairwise([*firsts.tolist(), len(sizes)])


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and their offsets."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    texts = texts.cast(pa.large_binary())
    _, starts, data = texts.buffers()
    first = np.frombuffer(starts, np.int64)[texts.offset]
    return np.frombuffer(data, np.uint8, offsets[-1], first), offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_batches(
    batches: Batches, column: str, size: int = TARGET_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each holds about ``size`` bytes of a binary column."""
    for batch in batches:
        for first, end in chunk_ranges_by_size(
            pc.binary_length(batch[column]).to_numpy(), size
        ):
            yield batch.slice(first, end - first)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by a numeric key, so that no key lies in two of them."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply a function of this library to the Arrow batches of each partition."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_texts(
    docs: DataFrame,
    keep: Sequence[Column | str],
    compute: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    added: str,
) -> DataFrame:
    """Select ``keep`` and the columns that ``compute`` derives from an array of texts in UTF-8.

    ``added`` declares those columns. A null text is passed as an empty one.
    """
    rows = docs.select(*keep, text_bytes().alias("text_bytes"))
    schema = StructType([*rows.schema.fields[:-1], *StructType.fromDDL(added).fields])
    names = schema.names

    def add_columns(batches: Batches) -> Iterator[pa.RecordBatch]:
        for portion in split_batches(batches, "text_bytes"):
            *kept, texts = portion.columns
            yield pa.record_batch([*kept, *compute(texts)], names=names)

    return map_batches(rows, add_columns, schema)
