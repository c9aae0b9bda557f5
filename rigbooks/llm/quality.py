"""Quality filters with thresholds that adapt to each language and source.

Typical word lengths and symbol rates vary between languages and sources. Each signal's distribution
is therefore sketched per group (:mod:`rigbooks.llm.sketches`), outlier bounds are derived from its
interquartile range (IQR), and the documents are joined with the bounds of their group. Unlike a
percentile cutoff, this drops nothing from a group without outliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    to_json,
    try_divide,
    when,
)

from rigbooks.cluster.distribution import first_row_per_key, broadcast_or_salted_join
from rigbooks.cluster.folders import checkpoint, staged
from rigbooks.llm import sketches
from rigbooks.llm.batches import flatten_binary_array, map_texts
from rigbooks.llm.documents import pack_row_without_text, unpack_row_with_text

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_WINDOW_WORDS = 3
_BYTES = np.arange(256)
_IS_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_IS_NON_WORD_BYTE = np.isin(_BYTES, list(b" \t\n\v\f\r")) | (_BYTES & 0xC0 == 0x80)


class QualitySignal(NamedTuple):
    """A ratio of two count columns, used to compare documents."""

    name: str
    count: str
    per: str
    least_spread: float
    """Minimum IQR, which takes effect when most documents have nearly the same value."""
    can_be_too_low: bool = False

    def value(self) -> Column:
        """Return the ratio, which is null for a text without words."""
        return try_divide(self.count, self.per)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.6, can_be_too_low=True),
    QualitySignal("symbol_rate", "n_symbols", "n_words", 0.04),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.17),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.12),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for document quality filtering."""

    by: tuple[str, ...] = ("lang", "source")
    """Grouping columns, from coarsest to finest."""
    min_words: int = 50
    max_repeat_percent: int = 50
    fence_width: float = 3.0
    """How far beyond the quartiles a signal may lie, as a multiple of the IQR."""
    min_group_size: int = 100
    """Smaller groups fall back to the next coarser group's thresholds, and finally the corpus's."""
    signals: tuple[QualitySignal, ...] = SIGNALS


def _repeated_word_mask(words: pa.Array, row_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in their text."""
    codes = words.dictionary_encode().indices.to_numpy()
    num_ngrams = max(0, len(codes) - _WINDOW_WORDS + 1)
    starts = np.flatnonzero(
        row_indices[:num_ngrams] == row_indices[_WINDOW_WORDS - 1 :]
    )
    ngram_ids = row_indices[starts]
    for offset in range(_WINDOW_WORDS):
        ngram_ids, _ = pd.factorize(ngram_ids * len(codes) + codes[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(codes), bool)
    mask[starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return mask


def _compute_text_counts(texts: pa.Array) -> list[np.ndarray]:
    """Compute one array of per-text counts for each of ``COUNT_COLUMNS``."""
    data, offsets = flatten_binary_array(texts)

    def count_matching_bytes(lookup_table: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(lookup_table[data]), offsets))

    tokens = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    row_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    is_repeated = _repeated_word_mask(tokens.flatten().filter(is_word), row_indices)
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n"))) for text in texts.to_pylist()
    ]
    return [
        np.bincount(row_indices, minlength=len(texts)),
        np.diff(offsets) - count_matching_bytes(_IS_NON_WORD_BYTE),
        count_matching_bytes(_IS_SYMBOL),
        np.array([len(lines) for lines in lines_per_text], np.int64),
        np.array([len(lines) - len(set(lines)) for lines in lines_per_text], np.int64),
        np.bincount(row_indices[is_repeated], minlength=len(texts)),
    ]


def _with_text_counts(
    docs: DataFrame,
    rules: QualityRules,
    passthrough_cols: Sequence[Column | str],
    with_text: bool = False,
) -> DataFrame:
    group = array(*(col(name).cast("string") for name in rules.by)).cast(
        "array<string>"
    )
    counts = map_texts(
        docs,
        [*passthrough_cols, group.alias("group")],
        lambda texts: _compute_text_counts(texts) + [texts] * with_text,
        ", ".join(
            [f"{name} long" for name in COUNT_COLUMNS] + ["text binary"] * with_text
        ),
    )
    is_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return counts.withColumn("base_failed", is_short | is_repetitive)


def compute_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's id, ``group``, ``COUNT_COLUMNS`` and ``base_failed`` flag.

    Words are split on ASCII whitespace. The counts are: words, code points in words, the symbols
    ``#*$%&|<>``, non-blank lines, non-blank lines that duplicate an earlier one, and words covered
    by a trigram that occurs more than once in the text. The base rules reject a text with too few
    words or too many repeated words.
    """
    return _with_text_counts(docs, rules, ["doc_id"])


def build_signal_sketches(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a sketch per ``group`` and ``signal`` from the documents that pass the base rules."""
    signal_values = metrics.where(~col("base_failed")).select(
        "group", *(signal.value().alias(signal.name) for signal in rules.signals)
    )
    unpivoted = signal_values.unpivot("group", None, "signal", "value")
    return sketches.build_sketches(unpivoted, ["group", "signal"], "value")


def _outlier_bounds(signal: QualitySignal, iqr_multiplier: float) -> Sequence[Column]:
    q1, q3 = (
        F.max(when(col("signal") == signal.name, col(quartile)))
        for quartile in ("lower", "upper")
    )
    margin = iqr_multiplier * greatest(q3 - q1, lit(signal.least_spread))
    lower_bound = q1 - margin if signal.can_be_too_low else lit(0.0)
    return lower_bound.alias(f"min_{signal.name}"), (q3 + margin).alias(
        f"max_{signal.name}"
    )


def compute_thresholds(
    signal_sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each group's ``min_`` and ``max_`` bounds per signal from any union of its sketches.

    ``group_key`` identifies the group, and ``scope`` the possibly coarser one the bounds come from.
    """
    scopes = array(
        *(to_json(F.slice("group", 1, depth)) for depth in range(len(rules.by) + 1))
    )
    group_cols = ["scope", "signal"]
    merged = sketches.merge(
        signal_sketches.withColumn("scope", explode(scopes)), group_cols
    )
    bounds = (
        sketches.estimate_quantiles(merged, group_cols, {"lower": 0.25, "upper": 0.75})
        .groupBy("scope")
        .agg(
            F.max("count").alias("scope_size"),
            *(
                bound
                for signal in rules.signals
                for bound in _outlier_bounds(signal, rules.fence_width)
            ),
        )
    )
    groups = signal_sketches.select("group").distinct()
    candidates = groups.select(
        to_json("group").alias("group_key"), posexplode(scopes).alias("detail", "scope")
    )
    eligible = broadcast_or_salted_join(
        candidates, bounds, ["scope"], ["group_key"]
    ).where((col("scope_size") >= rules.min_group_size) | (col("detail") == 0))
    return first_row_per_key(eligible, ["group_key"], [desc("detail")]).drop("detail")


def _apply_thresholds(
    df: DataFrame, metrics: DataFrame, rules: QualityRules
) -> DataFrame:
    """Check the counts in ``df`` against thresholds derived from all documents in ``metrics``."""
    with staged(build_signal_sketches(metrics, rules)) as signal_sketches:
        keyed = df.withColumn("group_key", to_json("group"))
        joined = broadcast_or_salted_join(
            keyed,
            compute_thresholds(signal_sketches, rules),
            ["group_key"],
            ["doc_id"],
            "left",
        )

    def label_outlier(signal: QualitySignal) -> Column:
        bounds = col(f"min_{signal.name}"), col(f"max_{signal.name}")
        return when(~signal.value().between(*bounds), lit(signal.name))

    outliers = array_compact(array(*map(label_outlier, rules.signals)))
    flagged = joined.select(*df.columns, outliers.alias("outliers"))
    return flagged.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Extend :func:`compute_quality_metrics` with the ``outliers`` signal names and ``kept`` flag.

    Bounds are inclusive. A null or empty text has no words and fails the base rules; long texts are
    not truncated. A null language or source forms a group like any other. Every row is evaluated
    and counted, regardless of its id or any duplicates. Other columns are ignored, and empty input
    returns no rows.
    """
    metrics = checkpoint(compute_quality_metrics(docs, rules))
    return _apply_thresholds(metrics, metrics, rules)


def drop_low_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` keeps, with all their columns.

    The counts are computed twice, which is cheaper than shuffling the texts to join the results.
    """
    docs_with_counts = _with_text_counts(
        docs, rules, ["doc_id", pack_row_without_text().alias("row")], with_text=True
    )
    return unpack_row_with_text(
        _apply_thresholds(
            docs_with_counts, compute_quality_metrics(docs, rules), rules
        ).where("kept"),
        "row",
        "text",
    )
