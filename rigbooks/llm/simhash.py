"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each distinct fingerprint gets a vector of Hamming distances to fixed reference fingerprints, the
*pivots*. By the triangle inequality, the difference between two vectors in any coordinate is a
lower bound on the distance between their fingerprints. Pairs whose bound exceeds the threshold are
pruned, and the remaining candidates are verified with the exact Hamming distance.

A single table over all fingerprints would still leave a constant fraction of all pairs to compare.
Fingerprints are therefore partitioned into overlapping *cells*, each with its own table: if ``k``
bits differ, at least one of ``k + 1`` bit groups matches. Oversized cells are split recursively on
the bits that vary within them, which keeps cells small without missing any pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from rigbooks.cluster.distribution import (
    broadcast_or_salted_join,
    salted_join,
    get_shuffle_partitions,
)
from rigbooks.cluster.folders import Stage, checkpoint, staging
from rigbooks.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    run_start_mask,
    rebatch_by_key,
)
from rigbooks.llm.components import connected_components, find_local_roots
from rigbooks.llm.documents import ROW_KEY, row_key_columns

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
CELL_SIZE = 1024

_FINGERPRINT_BITS = 64
_SEED = 42
_PIVOTS = np.array([xxh64_intdigest(b"pivot", seed) for seed in range(16)], np.uint64)
_CELL_KEY = ["mask", "masked"]


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle of ``shingle_words`` consecutive words.

    A text with fewer words forms a single shingle. Words are split on ASCII whitespace, and only
    ASCII letters are lowercased.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed long: the strict bitwise majority of :func:`hash_shingles`."""
    hashes = hash_shingles(text, shingle_words)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def find_close_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all same-cell pairs that differ in at most ``max_distance`` bits.

    The rows of a cell must be contiguous. Rows are sorted by distance to the first pivot, and each
    is compared with subsequent rows only while that distance differs by at most ``max_distance``.
    """
    fingerprints = fingerprints.view(np.uint64)
    pivot_table = np.bitwise_count(fingerprints[:, None] ^ _PIVOTS).astype(np.int8)
    sort_keys = (
        np.cumsum(run_start_mask(cells)) * (2 * _FINGERPRINT_BITS + 1)
        + pivot_table[:, 0]
    )
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    pivot_table = pivot_table[order]
    fingerprints = fingerprints[order]
    active, pairs = np.arange(len(sort_keys)), []
    for step in count(1):
        active = active[active + step < len(sort_keys)]
        active = active[sort_keys[active + step] - sort_keys[active] <= max_distance]
        left = active[
            np.abs(pivot_table[active] - pivot_table[active + step]).max(axis=1)
            <= max_distance
        ]
        distances = np.bitwise_count(fingerprints[left] ^ fingerprints[left + step])
        left = left[distances <= max_distance]
        pairs.append(np.stack([left, left + step]))
        if not len(active):
            return tuple(order[np.concatenate(pairs, axis=1)])


def _build_group_masks(num_groups: int) -> Column:
    """Split the ``varying`` bits into groups and return a mask of each plus all constant bits."""
    bit_positions = f"filter(sequence(0, {_FINGERPRINT_BITS - 1}), place -> getbit(varying, place) = 1)"
    return expr(f"""transform(sequence(0, {num_groups - 1}), chosen -> aggregate(
            filter({bit_positions}, (place, turn) -> turn % {num_groups} = chosen),
            ~varying,
            (bits, place) -> bits | shiftleft(1L, place)))""")


def _explode_by_masks(fingerprints_df: DataFrame, masks: Column) -> DataFrame:
    exploded_df = fingerprints_df.select("fingerprint", explode(masks).alias("mask"))
    return exploded_df.withColumn("masked", col("fingerprint").bitwiseAND(col("mask")))


def _assign_cells(
    fingerprints_df: DataFrame, max_distance: int, cell_size: int, stage: Stage
) -> DataFrame:
    """Assign distinct fingerprints to cells so that any two within ``max_distance`` share a cell."""
    masks = _build_group_masks(max_distance + 1).alias("masks")
    initial_masks = (
        fingerprints_df.sparkSession.sql("SELECT -1L AS varying")
        .select(masks)
        .first()[0]
    )
    cells_df = _explode_by_masks(
        fingerprints_df, lit(initial_masks).cast("array<long>")
    )
    finalized_dfs = []
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    # A cell with at most max_distance varying bits cannot be split, but is small anyway.
    needs_split = (col("size") > cell_size) & (bit_count("varying") > max_distance)
    while True:
        cell_stats_df = cells_df.groupBy(*_CELL_KEY).agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized_df = stage(
            cell_stats_df.filter(needs_split).select(*_CELL_KEY, masks)
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, finalized_dfs, cells_df)
        with_masks_df = stage(
            broadcast_or_salted_join(
                cells_df, oversized_df, _CELL_KEY, ["fingerprint"], "left"
            )
        )
        finalized_dfs.append(with_masks_df.filter(col("masks").isNull()).drop("masks"))
        cells_df = stage(_explode_by_masks(with_masks_df, col("masks")).distinct())


def _build_spanning_edges(cells_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges with the same connectivity as the close pairs, at most one per cell member."""

    def find_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell"):
            fingerprints = batch["fingerprint"].to_numpy()
            pairs = find_close_pairs(
                batch["cell"].to_numpy(), fingerprints, max_distance
            )
            roots = fingerprints[find_local_roots(len(batch), *pairs)]
            is_non_root = roots != fingerprints
            yield pa.record_batch(
                {"left": fingerprints[is_non_root], "right": roots[is_non_root]}
            )

    return (
        cells_df.select(xxhash64(*_CELL_KEY).alias("cell"), "fingerprint")
        .repartition(get_shuffle_partitions(cells_df.sparkSession), "cell")
        .sortWithinPartitions("cell", "fingerprint")
        .transform(map_batches, find_edges, "left long, right long")
    )


def cluster_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Add ``component_id``, ``component_size`` and ``is_first`` to fingerprinted documents.

    ``df`` must contain ``doc_id``, ``fingerprint`` and the ``ROW_KEY`` columns. ``cell_size`` limits
    the size of each pivot table and does not affect the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must lie between 0 and {_FINGERPRINT_BITS - 1}."
        )
    with staging(df.sparkSession) as stage:
        df = stage(df)
        cells_df = _assign_cells(
            stage(df.select("fingerprint").distinct()), max_distance, cell_size, stage
        )
        roots_df = connected_components(
            _build_spanning_edges(cells_df, max_distance), stage
        ).toDF("fingerprint", "root")
        with_root_df = salted_join(df, roots_df, ["fingerprint"], ROW_KEY, "left")
        with_root_df = stage(
            with_root_df.withColumn("root", coalesce("root", "fingerprint"))
        )
        sort_key = struct(
            col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_hash"
        )
        components_df = with_root_df.groupBy("root").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("component_size")
        )
        return checkpoint(
            salted_join(with_root_df, components_df, ["root"], ROW_KEY).select(
                *df.columns,
                col("first.doc_id").alias("component_id"),
                "component_size",
                (sort_key == col("first")).alias("is_first"),
            )
        )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents connected by fingerprints that differ in at most ``max_distance`` bits.

    Returns one row per input row with ``doc_id``, the row key, ``fingerprint`` (see
    :func:`compute_simhash`), ``component_id`` (the smallest id in the cluster), ``component_size``
    and ``is_first`` (whether the row sorts first in its cluster by id).

    Null and empty texts have fingerprint 0, which is matched like any other. Long texts are not
    truncated. Duplicate rows each produce an output row. Null ids sort last, so ``component_id`` is
    null only if every id in the cluster is null. Equal ids alone do not connect documents. Other
    columns are ignored, and empty input returns no rows.
    """

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        fingerprints = [
            compute_simhash(text, shingle_words) for text in texts.to_pylist()
        ]
        return [pa.array(fingerprints, pa.int64())]

    fingerprints_df = map_texts(
        docs, ["doc_id", *row_key_columns()], compute_fingerprints, "fingerprint long"
    )
    return cluster_fingerprints(fingerprints_df, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first row of each :func:`find_near_duplicates` cluster, with all its columns."""
    representatives_df = find_near_duplicates(docs, shingle_words, max_distance).filter(
        "is_first"
    )
    keyed_df = docs.select(*row_key_columns(), struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    return (
        keyed_df.join(
            representatives_df.select(*ROW_KEY).hint("merge"), ROW_KEY, "left_semi"
        )
        .withColumn("repeat_number", row_number)
        .filter(col("repeat_number") == 1)
        .select("row.*")
    )
