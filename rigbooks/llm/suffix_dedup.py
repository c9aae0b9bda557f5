"""Exact substring deduplication of long passages using a partitioned suffix array.

A *window* is a substring of ``min_bytes`` bytes within one text. The suffix array is partitioned by
the anchor of each suffix's first window (:mod:`rigbooks.llm.anchors`), since suffixes with
different anchors cannot share a prefix of that length:

1. Each text is split into runs of windows with the same anchor. Runs whose anchor occurs nowhere
   else are pruned.
2. The remaining runs are extracted as *excerpts* and shuffled by anchor. A task sends the same
   excerpt at most twice, because any further copy is already known to be a duplicate. Anchors with
   too many distinct excerpts are split first (:mod:`rigbooks.llm.excerpts`).
3. Each task sorts the suffixes of its excerpts by bucket-pointer refinement
   (:mod:`rigbooks.llm.suffix_buckets`). Suffixes that still share a bucket start a repeated window.
4. The repeated spans are joined back to their documents, merged and removed.

Windows of ``min_words`` words follow the same steps, using words instead of bytes as symbols
(:mod:`rigbooks.llm.windows`).

Hashes only determine where bytes are compared, so the result is exact. Full texts are shuffled
once, and a second time only for anchors that need to be split.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    length,
    lit,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from rigbooks.cluster.distribution import get_shuffle_partitions
from rigbooks.cluster.folders import new_staging_path, staged, materialize_parquet
from rigbooks.llm import anchors
from rigbooks.llm.batches import (
    Batches,
    chunk_ranges_by_size,
    flatten_binary_array,
    map_batches,
    split_batches,
    run_start_mask,
    rebatch_by_key,
)
from rigbooks.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    pack_row_without_text,
    unpack_row_with_text,
    row_key_columns,
    text_bytes,
)
from rigbooks.llm.excerpts import (
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    DuplicateCounter,
    cut_excerpts,
)
from rigbooks.llm.suffix_buckets import find_suffixes_with_shared_prefix
from rigbooks.llm.windows import ByteWindows, Spans, Windows, WordWindows, to_byte_spans

MIN_BYTES = 400
# Passages of more than 50 words also count as long, even if shorter than ``MIN_BYTES``.
MIN_WORDS = 51
# Sorting uses about 50 bytes of memory per byte of an anchor's distinct excerpts.
ANCHOR_BYTES = 4 << 20

# Frequent q-grams are only used for load balancing. This limit gives a 16 MiB broadcast filter.
_MAX_CROWDED = (1 << 20) - 1
_CROWDED_SAMPLES = 3
_SORTED_BYTES = 1 << 15
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _find_frequent_grams(docs: DataFrame, window: Windows) -> np.ndarray:
    """Return the hashes of the most frequent q-grams in a sample of all text positions."""

    def sample_grams(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            data, _ = window.symbols(batch["text"])
            yield pa.record_batch(
                {"gram": anchors.sample_gram_hashes(data, window.length)}
            )

    grams_df = docs.select(text_bytes().alias("text")).transform(
        map_batches, sample_grams, "gram long"
    )
    counts_df = grams_df.groupBy("gram").agg(count("*").alias("samples"))
    with staged(counts_df.filter(col("samples") >= _CROWDED_SAMPLES)) as frequent_df:
        min_samples, remaining_capacity = _CROWDED_SAMPLES, _MAX_CROWDED
        for num_samples, num_grams in sorted(
            frequent_df.groupBy("samples").count().collect()
        )[::-1]:
            remaining_capacity -= num_grams
            if remaining_capacity < 0:
                min_samples = num_samples + 1
                break
        return (
            frequent_df.filter(col("samples") >= min_samples)
            .toArrow()["gram"]
            .to_numpy()
        )


def _hash_segments(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return a 32-bit hash of each segment of symbols, used to count distinct segments."""
    view = memoryview(data)
    bounds = zip(starts.tolist(), (starts + sizes).tolist())
    hashes = (xxh3_64_intdigest(view[start:end]) for start, end in bounds)
    return np.fromiter(hashes, np.uint64, len(starts)).astype(np.int32)


def _find_candidate_runs(
    docs: DataFrame, window: Windows, anchor_bytes: int
) -> DataFrame:
    """Return window runs with non-unique anchors, flagging possible hot keys as ``may_be_busy``."""
    gram_filter = anchors.build_frequent_gram_filter(_find_frequent_grams(docs, window))
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(gram_filter)

    def split_into_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            data, offsets = window.symbols(batch["text"])
            runs = anchors.find_anchor_runs(
                data, offsets, window.length, broadcast_filter.value
            )
            sizes = runs.windows + (window.length - 1)
            content_hashes = _hash_segments(
                data, offsets[runs.text] + runs.start, sizes
            )
            yield pa.record_batch(
                [
                    *batch.select(ROW_KEY).take(runs.text).columns,
                    *runs[1:],
                    content_hashes,
                ],
                [*ROW_KEY, *anchors.AnchorRuns._fields[1:], "content"],
            )

    schema = f"{ROW_KEY_SCHEMA}, start int, windows int, anchor long, recurs boolean, content int"
    runs_df = map_batches(
        docs.select(*row_key_columns(), text_bytes().alias("text")),
        split_into_runs,
        schema,
    )
    run_bytes = (col("windows") + (window.length - 1)) * window.symbol_bytes
    # Frequent anchors do not need counting, so spread their runs across partitions to avoid skew.
    is_frequent = col("anchor") < 0
    partition_key = when(is_frequent, xxhash64("id_hash", "start")).otherwise(
        col("anchor")
    )
    return (
        runs_df.withColumns(
            {
                "size": run_bytes,
                "load": F.sum(run_bytes).over(Window.partitionBy(partition_key)),
            }
        )
        .filter((col("load") > col("size")) | is_frequent | col("recurs"))
        .withColumn("may_be_busy", (col("load") > anchor_bytes) | is_frequent)
        .drop("load", "recurs")
    )


def _find_repeats_in_excerpts(
    excerpts: pa.Array, window: Windows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the excerpt index and relative start and end of each run of repeated windows."""
    data, offsets = window.exact_symbols(excerpts)
    suffixes = np.sort(find_suffixes_with_shared_prefix(data, offsets, window.length))
    excerpt_indices = np.searchsorted(offsets, suffixes, "right") - 1
    is_run_start = run_start_mask(suffixes - np.arange(len(suffixes)) + excerpt_indices)
    positions = (suffixes - offsets[excerpt_indices]).astype(np.int32)
    ends = positions[np.roll(is_run_start, -1)] + np.int32(window.length)
    return excerpt_indices[is_run_start], positions[is_run_start], ends


def _find_repeated_span_batches(
    batches: Batches, window: Windows
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans by suffix-sorting each anchor's excerpts, a few anchors at a time."""
    span_batches: list[pa.RecordBatch] = []

    def filter_known_duplicates() -> Iterator[pa.RecordBatch]:
        counter = DuplicateCounter()
        for batch in batches:
            excerpts = batch["excerpt"].to_pylist()
            is_needed = np.array(
                [
                    excerpt is not None and counter.is_needed(excerpt)
                    for excerpt in excerpts
                ],
                bool,
            )
            span_batches.append(batch.select(SPAN_COLUMNS).filter(~is_needed))
            yield batch.filter(is_needed)

    for batch in rebatch_by_key(filter_known_duplicates(), "anchor"):
        codes = batch["excerpt"].dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        # Suffixes of identical excerpts share all their buckets, so only one copy needs sorting.
        span_batches.append(batch.select(SPAN_COLUMNS).filter(counts[codes] > 1))
        batch = batch.take(first_indices)
        anchor_keys = batch["anchor"].to_numpy()
        batch = batch.filter(np.isin(anchor_keys, anchor_keys[counts == 1]))
        group_bounds = np.append(
            np.flatnonzero(run_start_mask(batch["anchor"].to_numpy())), len(batch)
        )
        _, offsets = flatten_binary_array(batch["excerpt"])
        for start_group, end_group in chunk_ranges_by_size(
            np.diff(offsets[group_bounds]), _SORTED_BYTES
        ):
            chunk = batch[group_bounds[start_group] : group_bounds[end_group]]
            excerpt_indices, starts, ends = _find_repeats_in_excerpts(
                chunk["excerpt"], window
            )
            *keys, base_offsets = (
                chunk.select([*ROW_KEY, "start"]).take(excerpt_indices).columns
            )
            base_offsets = base_offsets.to_numpy()
            span_batches.append(
                pa.record_batch(
                    [*keys, base_offsets + starts, base_offsets + ends],
                    span_batches[0].schema,
                )
            )
        yield pa.concat_batches(span_batches)
        span_batches.clear()
    yield from span_batches


def _merge_spans(spans: Spans) -> Spans:
    """Merge overlapping or adjacent spans."""
    merged: Spans = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged


def _expand_to_char_boundaries(start: int, end: int, text: bytes) -> tuple[int, int]:
    """Expand a byte span to UTF-8 character boundaries."""
    while start and text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def _remove_spans(
    batches: Batches, whole_characters: bool, cut_words: bool
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        all_byte_spans = []
        all_word_spans = []
        cleaned_texts = []
        for text, repeated_spans in zip(
            batch["text"].to_pylist(), batch["spans"].to_pylist()
        ):
            byte_spans, word_spans = [], []
            for span in repeated_spans or []:
                (word_spans if span["in_words"] else byte_spans).append(
                    (span["start"], span["end"])
                )
            if whole_characters:
                byte_spans = [
                    _expand_to_char_boundaries(*span, text) for span in byte_spans
                ]
            byte_spans, word_spans = _merge_spans(byte_spans), to_byte_spans(
                _merge_spans(word_spans), text
            )
            spans_to_remove = (
                _merge_spans(byte_spans + word_spans) if cut_words else byte_spans
            )
            bounds = [
                0,
                *(bound for span in spans_to_remove for bound in span),
                len(text),
            ]
            all_byte_spans.append(byte_spans)
            all_word_spans.append(word_spans)
            cleaned_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "spans": pa.array(all_byte_spans, _SPANS),
                "kept": pa.array(cleaned_texts, pa.binary()),
                "word_spans": pa.array(all_word_spans, _SPANS),
            }
        )


def _materialize(rows: DataFrame) -> DataFrame:
    return materialize_parquet(rows, new_staging_path(rows.sparkSession, "passages"))


def _find_repeated_spans(
    docs: DataFrame, texts_df: DataFrame, window: Windows, anchor_bytes: int
) -> DataFrame:
    """Return spans covering all repeated windows, as ``SPAN_COLUMNS`` plus an ``in_words`` flag."""
    runs_df = _materialize(_find_candidate_runs(docs, window, anchor_bytes))
    return (
        cut_excerpts(texts_df, runs_df, window, anchor_bytes, _materialize)
        .repartition(get_shuffle_partitions(docs.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .transform(
            map_batches,
            partial(_find_repeated_span_batches, window=window),
            SPAN_SCHEMA,
        )
        .withColumn("in_words", lit(isinstance(window, WordWindows)))
    )


def find_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    anchor_bytes: int = ANCHOR_BYTES,
    min_words: int | None = None,
    cut_words: bool = True,
) -> DataFrame:
    """Find all bytes covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Returns one row per document with ``row`` (a struct of its non-text columns), ``spans`` (the
    maximal repeated byte ranges, ``end`` exclusive) and ``kept`` (the remaining bytes). Every
    occurrence counts, including overlapping ones and repeats within a single text, but matches never
    cross document boundaries. ``whole_characters`` expands spans to character boundaries so that
    valid UTF-8 stays valid. ``anchor_bytes`` limits how much a task sorts at once and does not
    affect the result.

    Setting ``min_words`` adds ``word_spans``: the byte range, from first word to last, of each
    maximal region covered by repeated sequences of that many words, regardless of spacing. These
    ranges are also removed from ``kept`` unless ``cut_words`` is false. Words are split on ASCII
    whitespace.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` have no ``spans``. Long
    texts are not truncated. Ids do not affect matching, so they may be null or duplicated; duplicate
    rows count as repeats of each other. Other columns may have any name. Empty input returns no rows.
    """
    windows: dict[str, Windows] = {"min_bytes": ByteWindows(min_bytes)}
    if min_words is not None:
        windows["min_words"] = WordWindows(min_words)
    for name, window in windows.items():
        if not 1 <= window.length <= anchors.MAX_WINDOW:
            raise ValueError(f"{name} must lie between 1 and {anchors.MAX_WINDOW}.")
    # Every join uses all columns of texts_df, so Spark can reuse a single shuffle for them.
    texts_df = docs.select(
        *row_key_columns(),
        text_bytes().alias("text"),
        pack_row_without_text().alias("row"),
    )
    texts_df = texts_df.repartition(get_shuffle_partitions(docs.sparkSession), *ROW_KEY)
    span_dfs = (
        _find_repeated_spans(docs, texts_df, window, anchor_bytes)
        for window in windows.values()
    )
    spans_df = (
        reduce(DataFrame.union, span_dfs)
        .groupBy(*ROW_KEY)
        .agg(collect_set(struct("start", "end", "in_words")).alias("spans"))
    )
    spans_type = "array<struct<start: long, end: long>>"
    added_schema = StructType.fromDDL(
        f"spans {spans_type}, kept binary, word_spans {spans_type}"
    )
    result_df = map_batches(
        texts_df.join(spans_df.hint("merge"), ROW_KEY, "left"),
        partial(_remove_spans, whole_characters=whole_characters, cut_words=cut_words),
        StructType([texts_df.schema["row"], *added_schema.fields]),
    )
    return result_df.drop("word_spans") if min_words is None else result_df


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_passages`, expanded to character boundaries.

    Documents whose entire text is removed are dropped. Those with null or empty text are unchanged.
    """
    passages_df = find_repeated_passages(
        docs, min_bytes, whole_characters=True, min_words=min_words
    )
    spans = col("spans") if min_words is None else concat("spans", "word_spans")
    return unpack_row_with_text(
        passages_df.filter((length("kept") > 0) | (size(spans) == 0)), "row", "kept"
    )
