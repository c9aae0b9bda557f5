"""Tests for the shard lookup table and shard assignment."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from xxhash import xxh64_digest

from rigbooks.llm import jobs, sharding
from rigbooks.llm.sharding import build_lookup_table, generate_shard_names
from tests.llm.corpus import to_sorted_tuples
from tests.support import get_final_plan, collect_tuples


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    table = build_lookup_table(generate_shard_names(100))
    assert set(Counter(table).values()) == {655, 656}
    assert build_lookup_table(generate_shard_names(100)[::-1]) == table


def test_adding_a_shard_remaps_few_slots_between_existing_shards():
    before = build_lookup_table(generate_shard_names(20))
    after = build_lookup_table(generate_shard_names(21))
    unnecessary_remaps = sum(
        old != new != "shard-00020" for old, new in zip(before, after)
    )
    assert unnecessary_remaps < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, size",
    [(["a"], 9), (["a"], 2**31 - 1), ([], 7), (["a", "a"], 7), (list("abc"), 2)],
)
def test_lookup_table_rejects_invalid_shards_or_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_shard_assignment_matches_lookup_table(spark, sample_dir, sample_texts):
    def expected_row(doc_id, text):
        key_hash = int.from_bytes(
            xxh64_digest(doc_id.to_bytes(8, "little"), 42), "big", signed=True
        )
        return (
            doc_id,
            key_hash % len(table),
            table[key_hash % len(table)],
            len(text.encode()),
        )

    table = build_lookup_table(generate_shard_names(jobs.SHARDS))
    expected = [expected_row(*item) for item in sorted(sample_texts.items())]
    assert collect_tuples(jobs.shard_documents(spark, sample_dir)) == expected


def test_assign_shards_uses_broadcast_join_without_shuffle_or_python_udfs(spark):
    plan = get_final_plan(sharding.assign_shards(spark.range(10), ["a", "b"], "id"))
    assert "BroadcastHashJoin" in plan and not re.search(
        "partitioning|Python|Arrow|RDD", plan
    )


def test_hot_key_shard_is_written_by_multiple_tasks(spark, tmp_path):
    source = when(col("id") % 2 == 0, -1).otherwise(col("id")).alias("source")
    docs = spark.range(20_000).select(col("id").alias("doc_id"), source)
    written_df = sharding.write_shards(
        docs, str(tmp_path / "out"), generate_shard_names(8), "source"
    )
    assert written_df.filter("source = -1").select("shard").distinct().count() == 1
    assert (
        written_df.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]
        < 5_000
    )


def test_edge_case_rows_are_written_unchanged_and_colocated_by_id(odd_docs, tmp_path):
    docs = odd_docs.withColumn("Shard", lit("stale"))
    written_df = sharding.write_shards(
        docs, str(tmp_path / "out"), ["01", "b", "c"], table_size=101
    )
    assert to_sorted_tuples(
        written_df.drop("slot", "shard").collect()
    ) == to_sorted_tuples(odd_docs.drop("slot").collect())
    assignments = set(written_df.select("doc_id", "shard").collect())
    assert len(assignments) == len(dict(assignments)) and {
        shard for _, shard in assignments
    } <= {"01", "b", "c"}


def test_write_shards_handles_empty_input(no_docs, tmp_path):
    assert sharding.write_shards(no_docs, str(tmp_path / "out"), ["a"]).collect() == []
