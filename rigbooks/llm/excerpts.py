"""Extract excerpts for runs of windows, splitting hot anchors so that each fits in a task's sort.

An anchor is *hot* if the total size of its distinct excerpts exceeds a byte limit, as happens when
many texts quote the same passage in different contexts. Those excerpts are split again using
progressively longer anchors, which include more of the context. The longest anchor is the window
itself, which leaves one distinct excerpt per anchor. Identical windows share an anchor at every
length, so they are split the same number of times and remain co-located.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    length,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from rigbooks.cluster.distribution import with_join_hint, broadcast_or_salted_join
from rigbooks.cluster.folders import Stage
from rigbooks.llm import anchors
from rigbooks.llm.batches import Batches, map_batches, split_batches
from rigbooks.llm.documents import ROW_KEY, ROW_KEY_SCHEMA
from rigbooks.llm.windows import Windows

SPAN_COLUMNS = [*ROW_KEY, "start", "end"]
SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, end int"

_EXCERPT_SCHEMA = f"{SPAN_SCHEMA}, anchor long, excerpt binary"
_MAX_CACHE_BYTES = 32 << 20
# Splitting excerpts multiplies the data size, so use small batches.
_SPLIT_BATCH_BYTES = 1 << 17


class DuplicateCounter:
    """Counts excerpt occurrences within a task, resetting whenever the cache exceeds its limit."""

    def __init__(self) -> None:
        self._copies: dict[bytes, int] = {}
        self._bytes = 0

    def is_needed(self, excerpt: bytes) -> bool:
        """Count an occurrence; return True for the first two. Later ones are known duplicates."""
        if self._bytes > _MAX_CACHE_BYTES:
            self._copies, self._bytes = {}, 0
        count = self._copies[excerpt] = self._copies.get(excerpt, 0) + 1
        if count == 1:
            self._bytes += len(excerpt)
        return count <= 2


class _ExcerptExtractor:
    """Emits one row per run. Third and later copies get a null excerpt and a salted anchor."""

    def __init__(self, window: Windows) -> None:
        self._window = window
        self._copies = DuplicateCounter()

    def cut(
        self,
        batch: pa.RecordBatch,
        row_indices: np.ndarray,
        start: np.ndarray,
        window_counts: np.ndarray,
        anchor: np.ndarray,
    ) -> pa.RecordBatch:
        """Extract each run from its row's ``text``, which starts at document offset ``base``."""
        end = start + window_counts + np.int32(self._window.length - 1)
        spans = zip(row_indices.tolist(), start.tolist(), end.tolist())
        excerpts = self._window.excerpts(batch["text"], spans)
        deduped = [
            excerpt if self._copies.is_needed(excerpt) else None for excerpt in excerpts
        ]
        payload = pa.array(deduped, pa.binary())
        keys = batch.select(ROW_KEY).take(row_indices)
        base = batch["base"].to_numpy()[row_indices]
        anchor = np.where(
            payload.is_null(), keys["id_hash"].to_numpy() ^ (base + start), anchor
        )
        return pa.record_batch(
            [*keys.columns, base + start, base + end, anchor, payload],
            [*SPAN_COLUMNS, "anchor", "excerpt"],
        )


def _extract_excerpt_batches(
    batches: Batches, window: Windows
) -> Iterator[pa.RecordBatch]:
    extractor = _ExcerptExtractor(window)
    for batch in split_batches(batches, "text"):
        row_indices, runs = (
            pc.list_parent_indices(batch["runs"]),
            batch["runs"].flatten(),
        )
        yield extractor.cut(
            batch, *(column.to_numpy() for column in (row_indices, *runs.flatten()))
        )


def _split_excerpt_batches(
    batches: Batches, window: Windows, gram: int
) -> Iterator[pa.RecordBatch]:
    extractor = _ExcerptExtractor(window)
    for batch in split_batches(batches, "text", _SPLIT_BATCH_BYTES):
        runs = anchors.find_anchor_runs(
            *window.symbols(batch["text"]), window.length, gram=gram
        )
        yield extractor.cut(batch, runs.text, runs.start, runs.windows, runs.anchor)


def _extract_excerpts(texts: DataFrame, runs: DataFrame, window: Windows) -> DataFrame:
    """Extract excerpts in document and run order, so a retried task partitions them identically."""
    sorted_runs = sort_array(collect_set(struct("start", "windows", "anchor"))).alias(
        "runs"
    )
    return (
        texts.join(runs.groupBy(*ROW_KEY).agg(sorted_runs).hint("merge"), ROW_KEY)
        .withColumn("base", lit(0))
        .transform(
            map_batches,
            partial(_extract_excerpt_batches, window=window),
            _EXCERPT_SCHEMA,
        )
    )


def _find_hot_anchors(runs: DataFrame, max_anchor_bytes: int) -> DataFrame:
    """Return the anchors whose total ``size`` over distinct ``content`` exceeds the limit."""
    distinct_runs = runs.select("anchor", "content", "size").distinct()
    flagged = distinct_runs.groupBy("anchor").agg(
        (F.sum("size") > max_anchor_bytes).alias("is_busy")
    )
    return flagged.filter("is_busy")


def _separate_hot_anchors(
    df: DataFrame, hot_anchors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows without a hot anchor and the rows with one, in that order."""
    flagged = broadcast_or_salted_join(
        df, hot_anchors, ["anchor"], [*ROW_KEY, "start"], "left"
    )
    return flagged.filter("is_busy IS NULL").drop("is_busy"), flagged.filter(
        "is_busy"
    ).drop("is_busy")


def _split_hot_excerpts(
    excerpts: DataFrame, window: Windows, max_anchor_bytes: int, stage: Stage
) -> list[DataFrame]:
    """Split the excerpts of hot anchors, repeating for those whose new anchor is also hot."""
    results, excerpts = [], stage(excerpts)
    for gram in anchors.fallback_gram_lengths(window.length):
        results.append(excerpts.filter(col("excerpt").isNull()))
        texts = excerpts.select(*ROW_KEY, "start", "excerpt").toDF(
            *ROW_KEY, "base", "text"
        )
        split_fn = partial(_split_excerpt_batches, window=window, gram=gram)
        splits = stage(map_batches(texts.dropna(), split_fn, _EXCERPT_SCHEMA))
        if gram == window.length:
            break
        sized = splits.withColumns(
            {"content": xxhash64("excerpt"), "size": length("excerpt")}
        )
        cold_excerpts, excerpts = _separate_hot_anchors(
            splits, _find_hot_anchors(sized.dropna(), max_anchor_bytes)
        )
        results.append(cold_excerpts)
    return [*results, splits]


def cut_excerpts(
    texts: DataFrame,
    runs: DataFrame,
    window: Windows,
    max_anchor_bytes: int,
    stage: Stage,
) -> DataFrame:
    """Return ``SPAN_COLUMNS``, ``anchor`` and ``excerpt`` rows covering each run's windows once.

    An anchor's distinct excerpts total at most ``max_anchor_bytes``, unless it has only one. A null
    excerpt marks a known duplicate. ``runs`` should be materialized, as it is read more than once.
    """
    hot_anchors = stage(_find_hot_anchors(runs.filter("may_be_busy"), max_anchor_bytes))
    if hot_anchors.isEmpty():
        return _extract_excerpts(texts, runs, window)
    cold_runs, hot_runs = _separate_hot_anchors(runs, hot_anchors)
    hot_texts = texts.join(
        with_join_hint(hot_runs.select(*ROW_KEY).distinct()), ROW_KEY, "left_semi"
    )
    splits = _split_hot_excerpts(
        _extract_excerpts(hot_texts, hot_runs, window), window, max_anchor_bytes, stage
    )
    return reduce(
        DataFrame.unionByName, splits, _extract_excerpts(texts, cold_runs, window)
    )
