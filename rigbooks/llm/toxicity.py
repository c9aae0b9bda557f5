"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar (:mod:`rigbooks.llm.clause_grammar`) defines the closed word classes. The insult lexicon
and the pattern weights are learned from labelled documents:

1. Near-duplicate examples are deduplicated, since they repeat the same evidence.
2. Every *stem* (a whole word, or a four- to eight-letter prefix of a longer one) is counted in toxic
   and clean examples. It is classed as an insult if it is significantly associated with toxic ones.
3. The weights are fitted by logistic regression, starting from the grammar's priors.

Scoring is a single pass with no shuffle and depends only on the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    log,
    min_by,
    shiftrightunsigned,
    size,
    sqrt,
    try_divide,
    xxhash64,
    zeroifnull,
)

from rigbooks.cluster.folders import checkpoint, staged
from rigbooks.llm.batches import Batches, map_batches, map_texts, split_batches
from rigbooks.llm.clause_grammar import (
    PRIOR_WEIGHTS,
    WORD_CLASSES,
    Symbol,
    match_clauses,
)
from rigbooks.llm.documents import text_bytes
from rigbooks.llm.simhash import hash_shingles

MAX_EXAMPLES = 50_000
MAX_INSULTS = 20_000

_CLAUSE_DELIMITERS = ".!?;\n"
_TOKEN_PATTERN = re.compile(
    rf"""\w+(?:'\w+)?|[{_CLAUSE_DELIMITERS}]["”»]?|[,:"“”„«»]"""
)
_SHINGLE_WORDS, _SKETCH_SIZE = 5, 8
_STEM_LENGTHS = range(4, 9)
_END_OF_WORD = "$"
_CONFIDENCE = 2.0
_MIN_PRECISION = 0.5
_SHORT_TEXT_TOKENS = 100
_PRIOR_BIAS = -4.0
_PRIOR_STRENGTH = 0.1


class _TokenizedTexts(NamedTuple):
    """Lowercased word and punctuation tokens of a batch. Each text ends with a clause delimiter."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedTexts:
        tokens, token_counts = [], []
        for text in texts.to_pylist():
            text_tokens = _TOKEN_PATTERN.findall(
                text.decode(errors="replace").lower().replace("’", "'") + "."
            )
            tokens += text_tokens
            token_counts.append(len(text_tokens))
        encoded = pa.array(tokens, pa.string()).dictionary_encode()
        text_indices = np.repeat(np.arange(len(texts)), token_counts)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices)

    def symbols(self) -> np.ndarray:
        """Return the grammar symbol of each distinct token, without applying the insult lexicon."""
        class_indices = pc.index_in(
            self.distinct, pa.array(list(WORD_CLASSES))
        ).fill_null(-1)
        symbols = np.array([*WORD_CLASSES.values(), Symbol.WORD], np.int8)[
            class_indices.to_numpy()
        ]
        first_chars = pc.utf8_slice_codeunits(self.distinct, 0, 1)
        symbols[
            np.asarray(pc.is_in(first_chars, pa.array(list(_CLAUSE_DELIMITERS))))
        ] = Symbol.END
        return symbols

    def stems(self) -> Iterator[pa.Array]:
        """Yield the distinct tokens' stems, one array per stem type; null except for plain words."""
        words = pc.if_else(self.symbols() == Symbol.WORD, self.distinct, None)
        yield pc.binary_join_element_wise(words, _END_OF_WORD, "")
        lengths = pc.utf8_length(words)
        for prefix_length in _STEM_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(words, 0, prefix_length)
            yield pc.if_else(pc.greater(lengths, prefix_length), prefixes, None)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class ToxicityModel:
    """The insult lexicon and pattern weights for the grammar, either trained or set manually."""

    insults: Sequence[str]
    """Lowercase stems: whole words suffixed with ``$``, and prefixes of four to eight letters."""
    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    bias: float = _PRIOR_BIAS
    length_weight: float = 0.0
    """Weight of log(text length / short text length), to correct for chance matches in long texts."""

    @cached_property
    def _insults(self) -> pa.Array:
        return pa.array(self.insults, pa.string())

    def _symbols(self, tokens: _TokenizedTexts) -> np.ndarray:
        symbols = tokens.symbols()
        for stems in tokens.stems():
            symbols[np.asarray(pc.is_in(stems, self._insults))] = Symbol.INSULT
        return symbols[tokens.codes]

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature matrix for :attr:`coefficients` and each text's matched clause count."""
        tokens = _TokenizedTexts.of(texts)
        clause_ends, clause_features = match_clauses(self._symbols(tokens))
        pattern_features = np.zeros((len(texts), len(PRIOR_WEIGHTS)))
        np.add.at(pattern_features, tokens.owners[clause_ends], clause_features)
        match_counts = np.bincount(tokens.owners[clause_ends], minlength=len(texts))
        log_lengths = np.log(
            np.maximum(np.bincount(tokens.owners) / _SHORT_TEXT_TOKENS, 1)
        )
        return (
            np.column_stack([np.ones(len(texts)), log_lengths, pattern_features]),
            match_counts,
        )

    @property
    def coefficients(self) -> np.ndarray:
        """The coefficient vector: bias, length weight, then the grammar's pattern weights."""
        return np.array(
            [self.bias, self.length_weight, *map(self.weights.get, PRIOR_WEIGHTS)]
        )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label using bottom-k sketches of shingle hashes.

    An example is kept only if it has the lowest example id for most of the hashes in its sketch.
    """

    def compute_sketches(texts: pa.Array) -> list[pa.Array]:
        shingle_hashes = (
            hash_shingles(text, _SHINGLE_WORDS).view(np.int64)
            for text in texts.to_pylist()
        )
        return [
            pa.array(
                [np.unique(hashes)[:_SKETCH_SIZE] for hashes in shingle_hashes],
                pa.list_(pa.int64()),
            )
        ]

    examples = examples.withColumn("example", xxhash64("text"))
    sketches = map_texts(
        examples, ["example", "toxic"], compute_sketches, "lowest array<long>"
    )
    first_per_shingle = (
        sketches.select(
            "example", "toxic", size("lowest").alias("size"), explode("lowest")
        )
        .groupBy("col", "toxic")
        .agg(F.min("example").alias("example"), min_by("size", "example").alias("size"))
    )
    representatives = (
        first_per_shingle.groupBy("example", "size")
        .count()
        .where(2 * col("count") > col("size"))
    )
    return examples.join(broadcast(checkpoint(representatives)), "example", "left_semi")


def _count_stems(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield partial stem counts by label, counting each distinct word once per example."""
    for chunk in split_batches(batches, "text"):
        tokens = _TokenizedTexts.of(chunk["text"])
        text_indices, word_codes = np.divmod(
            pd.unique(tokens.owners << 32 | tokens.codes), 1 << 32
        )
        is_toxic = chunk["toxic"].to_numpy()[text_indices] == 1
        for stems in tokens.stems():
            encoded = stems.dictionary_encode()
            stem_codes, num_stems = encoded.indices.fill_null(-1).to_numpy()[
                word_codes
            ] + 1, len(encoded.dictionary)
            codes_by_label = stem_codes[is_toxic], stem_codes[~is_toxic]
            counts = (
                np.bincount(codes, minlength=num_stems + 1)[1:]
                for codes in codes_by_label
            )
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["stem", "toxic", "clean"]
            )


def _log_likelihood_ratio() -> Column:
    """Return the log-likelihood ratio of a stem's counts against the toxic base rate."""
    total = col("toxic") + col("clean")
    expected = {"toxic": total * col("chance"), "clean": total * (1 - col("chance"))}
    return sum(
        zeroifnull(col(label) * log(try_divide(label, expected[label])))
        for label in expected
    )


def _is_insult() -> Column:
    """Test whether a stem is mostly toxic, with under one false positive expected over all stems."""
    toxic = col("toxic")
    total = col("toxic") + col("clean")
    z_squared = _CONFIDENCE**2
    margin = _CONFIDENCE * sqrt(toxic * col("clean") / total + z_squared / 4)
    wilson_bound = (toxic + z_squared / 2 - margin) / (total + z_squared)
    is_reliable = wilson_bound > greatest(lit(_MIN_PRECISION), "chance")
    return is_reliable & (_log_likelihood_ratio() > log("stems"))


def _prune_redundant_stems(stem_counts: Sequence[tuple[str, int, int]]) -> list[str]:
    """Keep a stem only if its occurrences not covered by longer selected stems are mostly toxic."""
    selected = []
    covered_counts = defaultdict(lambda: np.zeros(2, np.int64))
    for stem, *counts in sorted(stem_counts, key=lambda row: -len(row[0])):
        toxic, clean = marginal_counts = counts - covered_counts[stem]
        if toxic > clean:
            selected.append(stem)
            for prefix_length in range(len(stem.removesuffix(_END_OF_WORD))):
                covered_counts[stem[:prefix_length]] += marginal_counts
    return sorted(selected)


def _learn_insults(examples: DataFrame, max_insults: int) -> list[str]:
    partial_counts = map_batches(
        examples, _count_stems, "stem string, toxic long, clean long"
    )
    sums = (F.sum(name).alias(name) for name in ("toxic", "clean"))
    with staged(partial_counts.groupBy("stem").agg(*sums)) as counts:
        toxic_rate = try_divide(F.sum("toxic"), F.sum("toxic") + F.sum("clean"))
        num_stems, base_rate = counts.agg(count("*"), zeroifnull(toxic_rate)).first()
        counts = counts.withColumns({"stems": lit(num_stems), "chance": lit(base_rate)})
        candidates = (
            counts.where(_is_insult())
            .orderBy(-_log_likelihood_ratio(), "stem")
            .limit(max_insults)
        )
        return _prune_redundant_stems(
            candidates.select("stem", "toxic", "clean").collect()
        )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with a Gaussian prior, using Newton's method with step halving."""

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        penalty = _PRIOR_STRENGTH * np.square(coefficients - prior).sum() / 2
        return (np.logaddexp(0, log_odds) - labels * log_odds).sum() + penalty

    fitted = prior
    while True:
        probabilities = _sigmoid(features @ fitted)
        gradient = features.T @ (probabilities - labels) + _PRIOR_STRENGTH * (
            fitted - prior
        )
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        while loss(fitted - step) > loss(fitted):
            step /= 2
        if loss(fitted) - loss(fitted - step) < 1e-9:
            return fitted - step
        fitted = fitted - step


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Return one label for each of the ``sample_size`` ids with the lowest hashes."""
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    uniform_hash = shiftrightunsigned(xxhash64("doc_id"), 1) / 2.0**63
    # Prefilter with a wide margin; otherwise every task would emit its own ``sample_size`` ids.
    candidates = labels_by_id.where(
        uniform_hash * labels_by_id.agg(count("*")).scalar() < 2 * sample_size + 100
    )
    return candidates.orderBy(uniform_hash).limit(sample_size)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_insults: int = MAX_INSULTS,
) -> ToxicityModel:
    """Train a model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 0 or 1.

    Samples at most ``max_examples`` labelled ids by hash and keeps at most ``max_insults`` stems.
    These two limits bound all broadcast and collected data. Duplicate texts count as one example,
    and conflicting labels resolve to toxic. Null ids, other label values and texts without words
    are ignored. With no examples, the model has no insults and uses the grammar's prior weights.
    """
    sampled_labels = _sample_labels(labels, max_examples)
    labelled_docs = docs.select("doc_id", text_bytes().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    with staged(
        labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    ) as distinct_texts:
        examples = _deduplicate_examples(distinct_texts)
        initial_model = ToxicityModel(_learn_insults(examples, max_insults))
        features_df = map_texts(
            examples,
            ["toxic"],
            lambda texts: [pa.array(initial_model.features(texts)[0].tolist())],
            "features array<double>",
        )
        rows = sorted([toxic, *features] for toxic, features in features_df.collect())
    matrix = np.array(rows).reshape(-1, 1 + len(initial_model.coefficients))
    bias, length_weight, *weights = _fit_logistic_regression(
        matrix[:, 1:], matrix[:, 0], initial_model.coefficients
    ).tolist()
    return ToxicityModel(
        initial_model.insults, dict(zip(PRIOR_WEIGHTS, weights)), bias, length_weight
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` (0 to 1) and ``matched_clauses`` count.

    The log-odds are the sum of the clause weights, the bias and the length term. Null or empty
    texts are scored on the bias alone, and long texts are not truncated. Each input row produces
    one output row, regardless of its id or any duplicates, and identical texts get identical
    scores. Other columns are ignored, and empty input produces no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features, match_counts = broadcast_model.value.features(texts)
        return [
            _sigmoid((features * broadcast_model.value.coefficients).sum(axis=1)),
            match_counts,
        ]

    return map_texts(
        docs, ["doc_id"], score_batch, "score double, matched_clauses long"
    )
