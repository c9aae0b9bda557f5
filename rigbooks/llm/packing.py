"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Only documents longer than a sequence are split. The resulting pieces are placed in rounds:

1. The pending pieces and the gaps (free space) of open sequences are range-partitioned and sorted
   by size (:mod:`rigbooks.llm.packing_ranges`).
2. Each task scans its range from the longest piece down and assigns every piece its best fit: the
   smallest gap that can hold it. If pieces compete for a gap, the higher-ranked one gets it.
3. The remaining gaps and the unplaced pieces are materialized as input to the next round.

Each round places most of the pending pieces, so there are few rounds, each smaller than the last.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rigbooks.cluster import folders
from rigbooks.cluster.distribution import get_shuffle_partitions
from rigbooks.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    sizes_to_offsets,
    segment_positions,
    split_batches,
)
from rigbooks.llm.documents import text_bytes
from rigbooks.llm.packing_ranges import RETIRED, PackingRanges
from rigbooks.llm.word_tokens import WordTokenizer

MAX_SEQUENCE_LENGTH = 4096

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MIN_PIECES_PER_RANGE = 512
_MIN_SEQUENCES_PER_RANGE = 16
_ROWS_PER_BATCH = 10_000
_GAP, _WAITING, _PLACED = range(3)
# A gap is keyed by its sequence id, which is the key of the piece that opened the sequence.
_STATE_SCHEMA = pa.schema(
    dict.fromkeys(["kind", "size", "key", "sequence_id", "offset"], pa.int64()).items()
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it every ``capacity`` tokens.

    Returns ``doc_id``, the ``piece`` number, its ``start`` in the document, its ``length``, and its
    ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields one piece with
    only the end id. Each row is processed independently, regardless of its id or any duplicates.
    Other columns are ignored, and empty input returns no rows.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
            ids = np.insert(ids.astype(_TOKEN_ID_DTYPE), offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = segment_positions(piece_counts)
            lengths = np.minimum(
                doc_lengths[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(
                        ids.view(np.uint8),
                        sizes_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize,
                    ),
                }
            )

    texts = docs.select("doc_id", text_bytes().alias("text"))
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return map_batches(
        texts,
        tokenize_batches,
        StructType([texts.schema.fields[0], *piece_schema.fields]),
    )


class _OpenSequences:
    """The open sequences of a range, indexed by gap size."""

    def __init__(self):
        self.sizes: list[int] = []
        self.sequences: dict[int, list[int]] = defaultdict(list)

    def add(self, size: int, sequence_id: int) -> None:
        if size:
            if not self.sequences[size]:
                insort(self.sizes, size)
            self.sequences[size].append(sequence_id)

    def take_successor(self, length: int) -> tuple[int, int] | None:
        """Pop the smallest gap of at least ``length`` and return its size and sequence id."""
        index = bisect_left(self.sizes, length)
        if index == len(self.sizes):
            return None
        size = self.sizes[index]
        if len(self.sequences[size]) == 1:
            del self.sizes[index]
        return size, self.sequences[size].pop()


def _pack_sorted_ranges(
    rows: Iterator[tuple], ranges: PackingRanges, capacity: int
) -> Iterator[tuple]:
    """Place pieces by best fit. Rows must be sorted by range, with each range's gaps first."""
    for range_id, range_rows in groupby(rows, lambda row: row[0]):
        gaps = _OpenSequences()
        sequence_quota = ranges.openings(range_id)
        for _, kind, size, key in range_rows:
            if kind == _GAP:
                gaps.add(size, key)
                continue
            best_fit = gaps.take_successor(size)
            if best_fit is None and sequence_quota:
                best_fit = (capacity, key)
                sequence_quota = sequence_quota - 1
            if best_fit is None:
                yield _WAITING, size, key, 0, 0
            else:
                gap_size, sequence_id = best_fit
                gaps.add(gap_size - size, sequence_id)
                yield _PLACED, size, key, sequence_id, capacity - gap_size
        for size, sequence_ids in gaps.sequences.items():
            yield from ((_GAP, size, sequence_id, 0, 0) for sequence_id in sequence_ids)


def _run_packing_round(
    state: DataFrame, ranges: PackingRanges, capacity: int
) -> DataFrame:
    """Range-partition and sort the gaps and pending pieces, then pack each range."""

    def assign_ranges(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, sizes, _, hash_fractions = (
                column.to_numpy() for column in batch.columns
            )
            yield batch.set_column(
                3, "range", pa.array(ranges.of(sizes, kinds == _GAP, hash_fractions))
            )

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = _pack_sorted_ranges(rows, ranges, capacity)
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=_STATE_SCHEMA)

    hash_fraction = shiftrightunsigned(xxhash64("key", "size"), 32) / (1 << 32)
    return (
        state.select("kind", "size", "key", hash_fraction)
        .transform(
            map_batches, assign_ranges, "kind long, size long, key long, range int"
        )
        .where(col("range") != RETIRED)
        .select("range", "kind", "size", "key")
        .repartitionById(ranges.count, "range")
        .sortWithinPartitions("range", "kind", desc("size"), "key")
        .transform(map_batches, pack_partition, from_arrow_schema(_STATE_SCHEMA))
    )


def _max_range_count(pending_counts: Mapping[int, int], capacity: int) -> int:
    """Return the most ranges that leave each with enough pending pieces to fill whole sequences."""
    total_tokens = sum(length * count for length, count in pending_counts.items())
    max_by_tokens = total_tokens // (_MIN_SEQUENCES_PER_RANGE * capacity)
    return max(
        1, min(max_by_tokens, sum(pending_counts.values()) // _MIN_PIECES_PER_RANGE)
    )


def _compute_placements(pieces: DataFrame, capacity: int) -> DataFrame:
    """Compute the ``sequence_id`` and ``offset`` for each ``key``, given its piece's ``size``."""
    num_partitions = get_shuffle_partitions(pieces.sparkSession)
    initial_values = {"kind": _WAITING, "sequence_id": 0, "offset": 0}
    pending = pieces.withColumns(
        {name: lit(value).cast("long") for name, value in initial_values.items()}
    )
    states = [pending.select(*_STATE_SCHEMA.names)]
    with folders.staging(pieces.sparkSession) as stage:
        while True:
            state = states[-1].where(col("kind") != _PLACED)
            counts: dict[int, dict[int, int]] = {_GAP: {}, _WAITING: {}}
            for kind, size, count in state.groupBy("kind", "size").count().collect():
                counts[kind][size] = count
            if not counts[_WAITING]:
                break
            count = min(num_partitions, _max_range_count(counts[_WAITING], capacity))
            ranges = PackingRanges(counts[_WAITING], counts[_GAP], capacity, count)
            states.append(stage(_run_packing_round(state, ranges, capacity)))
        placed = reduce(DataFrame.union, states).where(col("kind") == _PLACED)
        return folders.checkpoint(placed.select("key", "sequence_id", "offset"))


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Pack rows contiguously by ``length``, adding each one's ``sequence_id`` and ``offset``.

    Every row is placed once, including duplicates, and rows of equal length in no particular order.
    A row whose length is null, below 1 or above ``capacity`` gets nulls. Existing ``sequence_id``
    and ``offset`` columns are replaced, and all others are preserved. Empty input returns no rows.
    """
    keyed = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        col("length").cast("long").alias("size"),
        monotonically_increasing_id().alias("key"),
    )
    # Materialize the generated keys before use, so that a task retry cannot change them.
    keyed = folders.materialize_parquet(
        keyed, folders.new_staging_path(pieces.sparkSession, "pieces")
    )
    placements = _compute_placements(
        keyed.where(col("size").between(1, capacity)), capacity
    )
    return keyed.join(placements.hint("merge"), "key", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` with its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("members"))
    return grouped.select(
        "sequence_id",
        aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("members.doc_id").alias("doc_ids"),
        col("members.length").alias("lengths"),
    )
