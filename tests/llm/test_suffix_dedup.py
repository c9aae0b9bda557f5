"""Test repeated passage detection against a brute-force count of every window."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rigbooks.llm import anchors, excerpts, jobs, suffix_dedup
from rigbooks.llm.batches import flatten_binary_array
from rigbooks.llm.suffix_buckets import find_suffixes_with_shared_prefix
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    to_sorted_tuples,
    generate_text,
)
from tests.support import get_final_plan, collect_tuples

TEXTS = st.lists(st.text("ab", max_size=60).map(str.encode), max_size=6)
EMPTY_HOT_KEY_FILTER = anchors.build_frequent_gram_filter(np.empty(0, np.int64))


def flatten_texts(texts):
    return flatten_binary_array(pa.array(texts, pa.binary()))


def all_windows(texts, window):
    return {
        (text_index, pos): text[pos : pos + window]
        for text_index, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    }


def assert_matches_brute_force(spark, texts, window, **options):
    results = suffix_dedup.find_repeated_passages(
        make_documents(spark, texts), window, **options
    ).collect()
    actual = sorted(
        (row.doc_id, list(map(tuple, spans)), deduped)
        for row, spans, deduped in results
    )
    expected = brute_force.find_repeated_spans(
        [text.encode() for text in texts], window
    )
    assert [row[1:] for row in actual] == expected


def assert_word_spans_match_brute_force(spark, texts, window, min_words, **options):
    docs_df, texts = make_documents(spark, texts), [
        (text or "").encode() for text in texts
    ]
    results = suffix_dedup.find_repeated_passages(
        docs_df, window, min_words=min_words, **options
    ).collect()
    expected_by_bytes = brute_force.find_repeated_spans(texts, window)
    expected_by_words = brute_force.find_repeated_word_spans(texts, min_words)
    assert any(expected_by_words) and sorted(row.doc_id for row, *_ in results) == list(
        range(len(texts))
    )
    for row, spans, deduped, word_spans in results:
        assert list(map(tuple, spans)) == expected_by_bytes[row.doc_id][0]
        assert list(map(tuple, word_spans)) == expected_by_words[row.doc_id]
        removed = {pos for span in spans + word_spans for pos in range(*span)}
        assert deduped == bytes(
            byte for pos, byte in enumerate(texts[row.doc_id]) if pos not in removed
        )


@given(TEXTS, st.integers(1, 40))
def test_finds_suffixes_with_shared_prefix_in_sorted_order(texts, depth):
    texts = [*texts, *(text[3:] + b"c" for text in texts[:2])]
    data, offsets = flatten_texts(texts)
    windows = {
        offsets[n] + pos: window
        for (n, pos), window in all_windows(texts, depth).items()
    }
    counts = Counter(windows.values())
    actual = find_suffixes_with_shared_prefix(data, offsets, depth).tolist()
    assert sorted(actual) == [
        pos for pos, window in windows.items() if counts[window] > 1
    ]
    assert [windows[pos] for pos in actual] == sorted(windows[pos] for pos in actual)


@given(TEXTS, st.integers(1, 20), st.lists(st.booleans(), min_size=4, max_size=4))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(
    texts, window, hot_key_filter
):
    windows = all_windows(texts, window)
    anchor_by_window = {}
    for text_index, start, count, anchor, may_repeat in zip(
        *anchors.find_anchor_runs(
            *flatten_texts(texts), window, np.array(hot_key_filter)
        )
    ):
        run_windows = [
            windows.pop((text_index, pos)) for pos in range(start, start + count)
        ]
        assert {
            anchor_by_window.setdefault(content, anchor) for content in run_windows
        } == {anchor}
        assert may_repeat or len(set(run_windows)) == len(run_windows)
    assert not windows


@given(TEXTS, st.integers(1, 40))
def test_equal_windows_share_anchor_at_fallback_gram_lengths(texts, window):
    for gram_length in anchors.fallback_gram_lengths(window):
        windows, anchor_by_window = all_windows(texts, window), {}
        runs = anchors.find_anchor_runs(*flatten_texts(texts), window, gram=gram_length)
        for text_index, start, count, anchor, _ in zip(*runs):
            run_windows = {
                windows.pop((text_index, pos)) for pos in range(start, start + count)
            }
            assert {
                anchor_by_window.setdefault(content, anchor) for content in run_windows
            } == {anchor}
        assert not windows
    assert len(set(anchor_by_window.values())) == len(anchor_by_window)


def test_frequent_gram_filter_prevents_anchor_skew_from_shared_line():
    line = generate_text("common line", 50)
    data, offsets = flatten_texts(
        [
            f"{generate_text(n, 45)}\n{line}\n{generate_text(-n, 45)}"
            for n in range(1, 3000)
        ]
    )
    grams, sample_counts = np.unique(
        anchors.sample_gram_hashes(data, 400), return_counts=True
    )

    def max_runs_per_anchor(hot_key_filter):
        return max(
            Counter(
                anchors.find_anchor_runs(data, offsets, 400, hot_key_filter).anchor
            ).values()
        )

    assert max_runs_per_anchor(EMPTY_HOT_KEY_FILTER) > 1000
    assert (
        max_runs_per_anchor(
            anchors.build_frequent_gram_filter(grams[sample_counts >= 3])
        )
        < 300
    )


@pytest.mark.parametrize("window", [1, 9, 25])
def test_two_letter_alphabet_matches_brute_force(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("aaaab", k=rng.randrange(120))) for _ in range(60)]
    assert_matches_brute_force(spark, texts, window)


def test_boundary_length_overlapping_and_periodic_passages_match_brute_force(spark):
    letters = "".join(random.Random(1).choices("abcdefgh", k=3000))
    at_threshold = letters[:400]
    too_short = letters[400:799]
    split_passage = letters[800:1400]
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}",
        f"4{too_short}5",
        f"6{too_short}7",
    ]
    texts += [
        split_passage[:300],
        split_passage[300:],
        split_passage,
        f"{letters[2000:2500]}|{letters[2000:2450]}",
    ]
    texts += ["x" * 400, "y" * 401, "z" * 100_000, "-" + letters[2600:2650] * 9 + "+"]
    assert_matches_brute_force(spark, texts, 400)


def test_heavily_duplicated_passage_and_document_match_brute_force(spark):
    passage = generate_text("common passage", 90)
    texts = [
        f"{generate_text(n, n % 40)} {passage} {generate_text(-n, n % 70)}"
        for n in range(1, 900)
    ]
    assert_matches_brute_force(
        spark, [*texts, *[generate_text("common text")] * 900], 400
    )


def test_anchor_size_stays_within_limit_when_sampling_misses_frequent_passage(
    spark, monkeypatch
):
    captured_dfs = []
    limit = 5_000
    passage = generate_text("quoted passage", 90)

    def spy_cut_excerpts(*args):
        captured_dfs.append(excerpts.cut_excerpts(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(suffix_dedup, "cut_excerpts", spy_cut_excerpts)
    monkeypatch.setattr(suffix_dedup, "_MAX_CROWDED", 0)
    texts = [
        f"{generate_text(n % 110, 40)} {passage} {generate_text(-(n % 130), 40)}"
        for n in range(1, 200)
    ]
    assert_matches_brute_force(spark, texts, 400, anchor_bytes=limit)
    bytes_per_anchor = Counter()
    for anchor, excerpt in (
        captured_dfs[0].select("anchor", "excerpt").dropna().distinct().collect()
    ):
        bytes_per_anchor[anchor] += len(excerpt)
    assert max(bytes_per_anchor.values()) <= limit


def test_splitting_every_anchor_preserves_results(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aaaab", k=rng.randrange(120))) for _ in range(60)]
    assert_matches_brute_force(
        spark, [*texts, texts[0], "z" * 9000, "xy" * 99], 25, anchor_bytes=0
    )


@pytest.mark.parametrize("anchor_bytes", [suffix_dedup.ANCHOR_BYTES, 0])
def test_word_spans_with_mixed_whitespace_match_brute_force(spark, anchor_bytes):
    rng = random.Random(3)
    words = ["a", "a", "a", "é\x1c", "雾\xa0b"]
    separators = [" ", " ", "  ", "\r\n", "\t\v\f"]
    texts = [
        "".join(
            rng.choice(separators) + rng.choice(words) for _ in range(rng.randrange(90))
        )
        for _ in range(60)
    ]
    texts += [None, " ", "c " * 13, "d " * 14, "e f " * 5000, "g" * 500]
    assert_word_spans_match_brute_force(
        spark, texts, 400, 13, anchor_bytes=anchor_bytes
    )


def test_sample_corpus_report_matches_brute_force_and_reuses_exchange(
    spark, sample_dir, sample_texts
):
    texts = {doc_id: text.encode() for doc_id, text in sorted(sample_texts.items())}
    report_df = jobs.repeated_passage_report(spark, sample_dir)
    assert collect_tuples(report_df) == [
        (
            doc_id,
            len(text),
            len(text) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        + (sum(end - start for start, end in word_spans),)
        for (doc_id, text), (spans, deduped), word_spans in zip(
            texts.items(),
            brute_force.find_repeated_spans(texts.values(), 400),
            brute_force.find_repeated_word_spans(texts.values(), 51),
        )
    ]
    assert "ReusedExchange" in get_final_plan(report_df)


def test_report_counts_word_span_bytes_separately_from_removed_bytes(spark, tmp_path):
    # Synthetic numbered words, short enough that 51 of them stay under the 400-byte window.
    words = [f"w{n}" for n in range(51)]
    passage = " ".join(words)
    texts = [f"one {passage}", f"{passage} two", " ".join(words[:50])]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_tuples(jobs.repeated_passage_report(spark, str(tmp_path))) == [
        (
            doc_id,
            len(text),
            0,
            0,
            hashlib.sha256(text.encode()).hexdigest(),
            word_span_bytes,
        )
        for doc_id, (text, word_span_bytes) in enumerate(
            zip(texts, [len(passage), len(passage), 0])
        )
    ]


def test_drops_only_duplicated_edge_case_rows(odd_docs):
    deduped_df = suffix_dedup.drop_repeated_passages(odd_docs)
    assert deduped_df.columns == odd_docs.columns and len(EDGE_CASE_ROWS[6][1]) > 400
    expected = [row for row in odd_docs.collect() if row.doc_id != 7]
    assert to_sorted_tuples(deduped_df.collect()) == to_sorted_tuples(expected)


def test_removes_whole_multibyte_character_at_passage_boundary(spark):
    # In UTF-8, the characters before the passage share their last byte, and those after it their first.
    docs_df = make_documents(
        spark, [f"aä{generate_text(1)}éb", f"cŤ{generate_text(1)}èd"]
    )
    assert collect_tuples(suffix_dedup.drop_repeated_passages(docs_df), "text") == [
        ("ab",),
        ("cd",),
    ]


def test_empty_input_returns_no_passages(no_docs):
    assert suffix_dedup.find_repeated_passages(no_docs).collect() == []
