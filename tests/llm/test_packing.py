"""Tests for document chunking and sequence packing, with sequential best fit as the baseline."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rigbooks.llm import jobs, packing
from rigbooks.llm.packing_ranges import RETIRED, PackingRanges
from rigbooks.llm.word_tokens import WordTokenizer, resolve_tokenizer_path
from tests.llm.brute_force import best_fit_decreasing
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, to_sorted_tuples
from tests.support import collect_tuples

LENGTH_HISTOGRAMS = st.dictionaries(st.integers(1, 20), st.integers(1, 50))


def count_gapless_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert None not in sequence_lengths and max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.text("aJST'sl 1.,!-\n\x0b\x1c ̌́éΣİ雾", max_size=25), max_size=8))
@example(["<|endoftext|> <|ENDOFTEXT|>", "J̌", "a", ".", "A"])
def test_per_word_tokenization_matches_full_text_tokenization(
    word_tokenizer, library_ids, texts
):
    ids, offsets = word_tokenizer.encode(pa.array(texts, pa.binary()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [library_ids(text) for text in texts]


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))


@given(LENGTH_HISTOGRAMS.filter(bool), LENGTH_HISTOGRAMS, st.integers(1, 9))
def test_longer_pieces_map_to_earlier_ranges_and_only_gaps_are_retired(
    piece_counts, gap_counts, num_ranges
):
    ranges = PackingRanges(piece_counts, gap_counts, 20, num_ranges)

    def get_range_ids(sizes, is_gap):
        rows = [
            (size, fraction)
            for size in sorted(sizes, reverse=True)
            for fraction in (0, 0.5, 0.999)
        ]
        sizes, fractions = np.array(rows).reshape(-1, 2).T
        return ranges.of(sizes, is_gap, fractions).tolist()

    assert get_range_ids(piece_counts, False) == sorted(
        get_range_ids(piece_counts, False)
    )
    assert (
        set(get_range_ids(piece_counts, False)) <= set(range(num_ranges))
        and get_range_ids(piece_counts, False)[0] == 0
    )
    assert (
        set(get_range_ids(gap_counts, True)) <= {RETIRED, *range(num_ranges)}
        and ranges.openings(0) >= 1
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: min(512, int(rng.lognormvariate(4.5, 1)) + 1),
        lambda rng: rng.choice([1, rng.randint(1, 512), rng.randint(1, 512)]),
        lambda rng: rng.choice([171, 257, 129, 512]),
        lambda rng: 3,
    ],
    ids=["skewed", "a third tiny", "awkward sizes", "all equal"],
)
def test_packing_efficiency_is_close_to_sequential_best_fit(spark, draw):
    rng = random.Random(1)
    lengths = [draw(rng) for _ in range(8000)]
    pieces_df = spark.createDataFrame(
        pa.table({"id": range(len(lengths)), "length": lengths})
    )
    packed_df = packing.pack_pieces(pieces_df, 512)
    assert collect_tuples(packed_df, "id", "length") == list(enumerate(lengths))
    assert (
        count_gapless_sequences(packed_df, 512)
        <= 1.005 * best_fit_decreasing(lengths, 512) + 1
    )


def test_sample_documents_are_chunked_and_packed(
    spark, sample_dir, sample_texts, library_ids
):
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array([*library_ids(text), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected.append(
                (doc_id, piece_index, start, len(piece), zlib.crc32(piece.tobytes()))
            )
    packed_df = jobs.packed_pieces(spark, sample_dir)
    assert (
        collect_tuples(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    lengths = [row[3] for row in expected]
    assert (
        count_gapless_sequences(packed_df, 4096)
        <= best_fit_decreasing(lengths, 4096) + 1
    )


def test_edge_case_rows_round_trip_through_packed_sequences(
    odd_docs, word_tokenizer, library_ids
):
    packed_df = packing.pack_pieces(
        packing.tokenize_and_chunk(odd_docs, word_tokenizer, 7, 1000), 1000
    )
    actual = [
        (doc_id, piece.tolist())
        for _, ids, doc_ids, lengths in packing.assemble_sequences(packed_df).collect()
        for doc_id, piece in zip(
            doc_ids, np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths))
        )
    ]
    encoded = [(doc_id, [*library_ids(text), 7]) for doc_id, text in EDGE_CASE_ROWS]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, ids[i : i + 1000])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 1000)
    )


def test_rows_with_invalid_length_are_retained_with_null_offset(spark):
    pieces_df = spark.createDataFrame([(None,), (0,), (11,), (5,), (5,)], "length int")
    conflicting_cols = (
        lit("clash").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name != "length"
    )
    actual = collect_tuples(
        packing.pack_pieces(pieces_df.select("*", *conflicting_cols), 10),
        "length",
        "offset",
        "key",
    )
    expected = [(0, None), (5, 0), (5, 5), (11, None), (None, None)]
    assert actual == [(*row, "clash") for row in expected]


def test_packing_handles_empty_input(no_docs):
    assert packing.pack_pieces(jobs.tokenize_into_pieces(no_docs)).collect() == []
