"""Test the clause grammar and trained toxicity models. The abusive sentences are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, crc32, when

from rigbooks.llm import jobs, toxicity
from rigbooks.llm.clause_grammar import CASCADE, PRIOR_WEIGHTS, Symbol, match_clauses
from rigbooks.llm.documents import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    to_sorted_tuples,
    generate_text,
)
from tests.support import collect_tuples

HANDCRAFTED_MODEL = toxicity.ToxicityModel(["fool$", "nitwi"])


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    "text, patterns",
    [
        ("A foolproof plan will kill no time", {"threat": 1}),
        ("A foolproof plan to kill time", {}),
        ("What a FOOL", {"insult": 1}),
        ("No, you fool", {"insult": 1, "targeted": 1}),
        (
            "You nitwits and your fool",
            {"insult": 1, "further_insult": 1, "targeted": 1},
        ),
        ("Thank you. What a fool! A fool", {"insult": 2}),
        ("You are not a fool", {"insult": 1, "negated": 1}),
        ("You’re not kind but a fool", {"insult": 1, "targeted": 1}),
        ("She said that you are a fool", {"insult": 1, "reported": 1}),
        (
            'The note read "you fool." You fool',
            {"insult": 2, "reported": 1, "targeted": 1},
        ),
        ("I will hurt you", {"threat": 1, "targeted": 1}),
        ("I will never hurt you", {"threat": 1, "negated": 1}),
        ("He wrote: “I will hurt you”", {"threat": 1, "reported": 1}),
        ("Ich werde dich töten", {"threat": 1, "targeted": 1}),
        ("Shoes can hurt you", {}),
    ],
)
def test_grammar_extracts_features_from_clause_context(text, patterns):
    features, _ = HANDCRAFTED_MODEL.features(pa.array([text], pa.binary()))
    assert {name: n for name, n in zip(PRIOR_WEIGHTS, features[0, 2:]) if n} == patterns


@given(
    st.lists(st.sampled_from([symbol for symbol in Symbol if symbol != Symbol.ATTACK]))
)
def test_composed_transducer_matches_sequential_cascade(symbols):
    symbols, emitted_weights = [*symbols, Symbol.END], []
    _, counts_by_clause = match_clauses(np.array(symbols))
    for transducer in CASCADE:
        state = transducer.start
        for i, symbol in enumerate(symbols):
            state, symbols[i], weights = transducer.step(state, symbol)
            emitted_weights += weights
    assert counts_by_clause.sum(axis=0).tolist() == [
        emitted_weights.count(name) for name in PRIOR_WEIGHTS
    ]


def test_training_learns_insults_and_negation(spark):
    rng = random.Random(1)
    label_by_template = {
        "You are a friend.": 0,
        "You are a {}.": 1,
        "A {}!": 1,
        "You are not a {}.": 0,
    }
    templates = rng.choices(list(label_by_template), [12, 3, 3, 1], k=600)
    insults = ["zorblat", "zorbling", "zorbly", "xyzzy"]
    texts = [
        f"{generate_text(n, 30)}. {template.format(rng.choice(insults))}"
        for n, template in enumerate(templates)
    ]
    texts += [f"{generate_text('copied')} {n}. You xyzzy" for n in range(40)]
    labels_df = labels(
        spark, enumerate([*map(label_by_template.get, templates), *[1] * 40])
    )
    model = toxicity.train(make_documents(spark, texts), labels_df)
    learned_stems = {stem.removesuffix("$") for stem in model.insults}
    assert learned_stems >= set(insults) and len(learned_stems) <= len(insults) + 1
    assert not any(stem in generate_text("copied") for stem in learned_stems)
    unseen_df = make_documents(
        spark, ["Zorbly you", "You are not a xyzzy", generate_text("unseen")]
    )
    assert [
        s >= 0.5 for _, s, _ in collect_tuples(toxicity.score(unseen_df, model))
    ] == [True, False, False]


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark, sample_dir):
    larger_dir = sample_dir.replace("sf0.01", "sf0.1")
    scored_df = jobs.toxicity_scores(spark, larger_dir).filter("held_out")
    labeled_df = scored_df.join(
        read_corpus_table(spark, larger_dir, "labels"), "doc_id"
    )
    (_, false_positive_rate), (_, recall) = collect_tuples(
        labeled_df.groupBy("toxic").agg(avg("predicted"))
    )
    assert false_positive_rate < 0.01 and recall > 0.85


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, sample_dir, tmp_path
):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    flipped_df = read_corpus_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    text_only_df = (
        read_corpus_table(spark, sample_dir).select("doc_id", "text").repartition(5)
    )
    text_only_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_tuples(jobs.toxicity_scores(spark, str(tmp_path))) == collect_tuples(
        jobs.toxicity_scores(spark, sample_dir)
    )


def test_detects_insult_at_end_of_long_text(spark):
    docs_df = make_documents(spark, [generate_text("long", 100_000) + ". You fool"])
    ((_, score, clause_count),) = toxicity.score(docs_df, HANDCRAFTED_MODEL).collect()
    assert score > 0.5 and clause_count == 1


def test_scores_every_row_with_edge_case_documents_and_labels(spark, odd_docs):
    labels_df = labels(
        spark, [(1, 0), (2, 0), (4, None), (7, 0), (7, 1), (8, 0), (None, 1), (5, 3)]
    )
    scored_rows = toxicity.score(
        odd_docs, toxicity.train(odd_docs, labels_df)
    ).collect()
    assert to_sorted_tuples(row[:1] for row in scored_rows) == to_sorted_tuples(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(0 < row.score < 1 for row in scored_rows)
    assert len({row.score for row in scored_rows if row.doc_id in (1, 2)}) == 1


def test_empty_training_set_falls_back_to_priors(spark, no_docs):
    model = toxicity.train(no_docs, labels(spark, []))
    assert (
        model == toxicity.ToxicityModel([])
        and toxicity.score(no_docs, model).collect() == []
    )
