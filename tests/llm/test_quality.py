"""Tests for document quality metrics and adaptive per-group thresholds."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from rigbooks.llm import jobs, quality, sketches
from rigbooks.llm.documents import read_corpus_table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    to_sorted_tuples,
    generate_text,
)
from tests.support import collect_tuples

COUNT_COLUMNS = list(brute_force.quality_counts(""))


def expected_quality_counts(rows):
    return to_sorted_tuples(
        (doc_id, *brute_force.quality_counts(text).values()) for doc_id, text in rows
    )


def make_text_with_symbols(seed):
    return generate_text(seed).replace(" ", "# ")


def test_counts_match_brute_force_on_repetitive_text(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "é",
        "#",
        "<>",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        " ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([0, 3, 9, 40, 400])))
        for _ in range(500)
    ]
    metrics_df = quality.compute_quality_metrics(make_documents(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert to_sorted_tuples(metrics_df.collect()) == expected_quality_counts(
        enumerate(texts)
    )


def test_base_rules_fail_just_past_thresholds(spark):
    def make_text(num_unique, num_repeated):
        return " ".join(
            [f"u{n}" for n in range(num_unique)]
            + [f"r{n}" for n in range(num_repeated)] * 2
        )

    docs = make_documents(
        spark,
        [make_text(49, 0), make_text(50, 0), make_text(30, 15), make_text(29, 15)],
    )
    results = collect_tuples(
        quality.compute_quality_metrics(docs), "doc_id", "base_failed"
    )
    assert [base_failed for _, base_failed in results] == [True, False, False, True]


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = [0.0] * 300 + np.random.default_rng(1).lognormal(0, 4, 2000).tolist()
    df = spark.createDataFrame(
        [(n % 7, v) for n, v in enumerate([*values, None])], ["part", "v"]
    )
    probabilities = {"zero": 0.1, "low": 0.25, "middle": 0.5, "top": 1.0}
    merged_df = sketches.merge(sketches.build_sketches(df, ["part"], "v"), [])
    assert collect_tuples(merged_df) == collect_tuples(
        sketches.build_sketches(df, [], "v")
    )
    count, *estimates = sketches.estimate_quantiles(
        merged_df, [], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == len(values) and estimates == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )


def test_thresholds_are_per_group_and_small_groups_fall_back_to_language(spark):
    rows = [(generate_text(n), "en", "news") for n in range(400)]
    rows += [(make_text_with_symbols(n), "en", None) for n in range(100)]
    rows += [(make_text_with_symbols(n), None, "code") for n in range(100)]
    expected_by_group = {
        ("en", "news"): False,
        ("en", None): True,
        ("en", "new"): False,
        (None, "new"): True,
    }
    texts, langs, sources = zip(
        *rows,
        *((make_text_with_symbols("probe"), *group) for group in expected_by_group),
    )
    evaluated_df = quality.evaluate_quality(
        make_documents(spark, texts, lang=langs, source=sources)
    )
    kept_flags = [kept for _, kept in collect_tuples(evaluated_df, "doc_id", "kept")]
    assert kept_flags == [True] * len(rows) + list(expected_by_group.values())


def test_drops_low_quality_and_retains_clean_sample_documents(
    spark, sample_dir, sample_texts
):
    evaluated_df = jobs.quality_verdicts(spark, sample_dir)
    actual_counts = evaluated_df.select("doc_id", *COUNT_COLUMNS).collect()
    assert to_sorted_tuples(actual_counts) == expected_quality_counts(
        sample_texts.items()
    )
    assert evaluated_df.filter("base_failed AND kept").isEmpty()
    labeled_df = evaluated_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates_df = (
        labeled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    (_, junk_pass_rate), (_, clean_pass_rate) = collect_tuples(pass_rates_df)
    assert junk_pass_rate < 0.02 and clean_pass_rate > 0.99


def test_edge_case_rows_are_all_evaluated_and_retained_rows_are_unchanged(odd_docs):
    evaluated_df = quality.evaluate_quality(odd_docs).select("doc_id", *COUNT_COLUMNS)
    assert to_sorted_tuples(evaluated_df.collect()) == expected_quality_counts(
        EDGE_CASE_ROWS
    )
    expected = [
        row
        for row in odd_docs.collect()
        if len(brute_force.split_words(row.text)) >= 50
    ]
    actual = quality.drop_low_quality_documents(odd_docs).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_evaluate_quality_handles_empty_input(no_docs):
    assert quality.evaluate_quality(no_docs).collect() == []
