"""Tests for byte-level BPE, covering parity with tiktoken and lossless round trips."""

import hashlib
import random
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from rigbooks.llm import byte_bpe, jobs
from rigbooks.llm.word_tokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples
from tests.support import get_final_plan, collect_tuples

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.load(resolve_tokenizer_path(jobs.BYTE_RANKS))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary)


def make_tiktoken_encoder(vocabulary):
    options = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", special_tokens={}, **options).encode_ordinary


def encode_texts(vocabulary, texts):
    return vocabulary.encode(pa.array(texts, pa.binary())).to_pylist()


@given(st.lists(st.text("aeinrst'ld 01.=\n\t \x1c\x85é雾🙂", max_size=60), max_size=40))
def test_token_ids_match_tiktoken(vocabulary, expected_ids, texts):
    assert encode_texts(vocabulary, texts) == [expected_ids(text) for text in texts]


def test_pretokenization_matches_tiktoken_for_assigned_code_points(
    vocabulary, expected_ids
):
    assigned_chars = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts = ["".join(f"a{c}1 {c}" for c in assigned_chars[i::50]) for i in range(50)]
    assert encode_texts(vocabulary, texts) == [expected_ids(text) for text in texts]


@pytest.mark.parametrize("pieces", [3, 400], ids=["alone", "in step"])
def test_merges_match_tiktoken_with_ties_and_shuffled_ranks(pieces):
    rng = random.Random(pieces)
    words = {
        "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(80)
    }
    ranks = dict(zip(rng.sample(sorted(words), len(words)), range(300, 999)))
    vocabulary = byte_bpe.Vocabulary(BYTE_RANKS | ranks)
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 70))) for _ in range(pieces)]
    assert encode_texts(vocabulary, texts) == list(
        map(make_tiktoken_encoder(vocabulary), texts)
    )


def test_very_long_pieces_are_merged_without_splitting(vocabulary, expected_ids):
    texts = [
        "a" * 50_001,
        "".join(random.Random(1).choices("ther", k=2**15)),
        " " * 3000 + "x",
    ]
    assert encode_texts(vocabulary, texts) == [expected_ids(text) for text in texts]


def test_sample_document_digests_match_tiktoken(
    spark, sample_dir, sample_texts, expected_ids
):
    def expected_row(doc_id, text):
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    digests_df = jobs.byte_bpe_digests(spark, sample_dir)
    assert collect_tuples(digests_df) == [
        expected_row(*item) for item in sorted(sample_texts.items())
    ]
    assert "Exchange" not in get_final_plan(digests_df)


def test_edge_case_rows_round_trip_losslessly(odd_docs, no_docs, vocabulary):
    decoded_df = byte_bpe.decode(byte_bpe.encode(odd_docs, vocabulary), vocabulary)
    expected = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert to_sorted_tuples(decoded_df.collect()) == to_sorted_tuples(expected)
    assert byte_bpe.encode_and_decode(no_docs, vocabulary).collect() == []


def test_unknown_ids_decode_to_the_replacement_character(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [97, None, -1, 256, 2**40])], ["doc_id", "ids"]
    )
    decoded_df = byte_bpe.decode(
        encoded_df, byte_bpe.Vocabulary(BYTE_RANKS | {b"ab": 300})
    )
    assert collect_tuples(decoded_df) == [(1, b""), (2, ("a" + "�" * 4).encode())]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        byte_bpe.Vocabulary({b"a": 0})
