"""End-to-end and per-stage tests for the pipeline from raw documents to packed sequences."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents, to_sorted_tuples, generate_text
from tests.support import collect_tuples

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_drops_expected_documents(spark, tmp_path, library_ids):
    passage = generate_text("passage", 100)
    long_text = generate_text("long", 3000)
    texts = dict(enumerate(generate_text(seed) for seed in range(20)))
    texts |= {
        20: "too short",
        21: generate_text("symbols").replace(" ", "$$$ "),
        22: texts[0],
    }
    texts |= {23: long_text, 24: long_text + " more"}
    texts |= {
        25: f"{generate_text(25)}1{passage}",
        26: f"{passage}2{generate_text(26)}",
        27: passage,
    }
    docs = make_documents(spark, list(texts.values()))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    for stage_name, dropped_ids in zip(STAGES, [(20, 21), (0,), (24,), (27,)]):
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage_name))
        assert stage_df.dtypes == docs.dtypes and collect_tuples(
            stage_df, "doc_id"
        ) == [(n,) for n in texts]
    texts |= {25: f"{generate_text(25)}1", 26: f"2{generate_text(26)}"}
    assert collect_tuples(stage_df, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in texts.items()
    ]
    expected_token_counts = [
        (doc_id, len(library_ids(text)) + 1) for doc_id, text in texts.items()
    ]
    assert (
        collect_tuples(packed_df.groupBy("doc_id").sum("length"))
        == expected_token_counts
    )


def test_removes_duplicate_span_over_50_words_even_if_under_400_bytes(spark):
    # Use synthetic numbered words, short enough that 51 of them stay under 400 bytes.
    long_span, short_span = (
        " ".join(f"{c}{n}" for n in range(size)) for c, size in (("é", 51), ("b", 50))
    )
    texts = [
        f"one {long_span} two",
        "three " + long_span.replace(" ", "\n"),
        long_span,
        f"x {short_span}",
        short_span,
    ]
    assert len(long_span.encode()) < 400
    deduped_df = STAGES["suffix_array_dedup"](
        spark, make_documents(spark, texts), "unused"
    )
    expected = {0: "one  two", 1: "three ", 3: texts[3], 4: short_span}
    assert collect_tuples(deduped_df, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in expected.items()
    ]


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [7, 7, 8, 8, None, -9]),
        ("exact_dedup", [2, 3, 4, 5, 6, 7, 8, 8, None, -9]),
        ("simhash_near_dedup", [1, 4, 5, 6, 7, 8, 8, None, -9]),
        ("suffix_array_dedup", [1, 2, 3, 4, 5, 6, 8, 8, None, None, -9]),
        ("best_fit_packing", [1, 2, 3, 4, 5, 6, 7, 7, 8, 8, None, None, -9]),
    ],
)
def test_stage_handles_edge_case_rows(spark, odd_docs, name, ids):
    result_df = STAGES[name](spark, odd_docs, "unused")
    if name == "best_fit_packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == odd_docs.dtypes
    assert to_sorted_tuples(result_df.select("doc_id").collect()) == to_sorted_tuples(
        zip(ids)
    )


def test_pipeline_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_job_runs_when_package_is_not_on_worker_pythonpath(sample_dir, tmp_path):
    script = f"""
import runpy, sys
from pyspark.sql import SparkSession
SparkSession.builder.master("local[2]").config("spark.ui.enabled", False).getOrCreate()
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
runpy.run_module("rigbooks.llm", run_name="__main__")
"""
    command = [sys.executable, "-c", script, "byte_bpe_digests", sample_dir]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True
    )
    assert "decoded_sha256" in result.stdout, result.stderr
