"""Tests for exact deduplication with an extendible hash index."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, shiftleft, when, xxhash64

from rigbooks.llm import jobs, jobs_sql
from rigbooks.llm.exact_dedup import TextIndex, drop_exact_duplicates, grow_directory
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    to_sorted_tuples,
    generate_text,
)
from tests.support import assert_matches_sql, get_final_plan, collect_tuples


def colliding_hash(text):
    return shiftleft(length(text).cast("long"), 62)


def test_directory_doubles_and_splits_only_overflowing_buckets():
    assert grow_directory(set()) == [1]
    assert grow_directory({1, 3, 6}) == [2, 2, 2, 2, 12, 13, 7, 7]


def test_sample_duplicate_groups_match_sql_without_python_udfs(spark, sample_dir):
    groups_df = jobs.exact_copy_groups(spark, sample_dir)
    assert_matches_sql(groups_df, sample_dir, jobs_sql.EXACT_COPY_GROUPS)
    assert not re.search("Python|Arrow|RDD", get_final_plan(groups_df))


@pytest.mark.parametrize("hash_of", [xxhash64, colliding_hash])
def test_texts_are_compared_bytewise_across_buckets_and_pages(spark, hash_of):
    texts = [generate_text(n % 90 if n % 3 else "hot", 5) for n in range(600)] + [
        "a",
        "A",
        "a ",
        "a",
    ]
    index = TextIndex.build(
        make_documents(spark, texts), bucket_bytes=1500, hash_of=hash_of
    )
    last_ids = {text: i for i, text in enumerate(texts)}
    group_sizes = Counter(texts)
    expected = [
        (i, last_ids[text], group_sizes[text], i == last_ids[text])
        for i, text in enumerate(texts)
    ]
    assert collect_tuples(index.groups().drop("row")) == expected
    assert collect_tuples(index.kept_documents(), "text", "doc_id") == sorted(
        last_ids.items()
    )


def test_hot_key_is_split_into_pages_without_growing_directory(spark):
    text = when(col("id") % 3 == 0, "copy").otherwise(col("id").cast("string"))
    index = TextIndex.build(
        spark.range(30_000).select("id", text).toDF("doc_id", "text")
    )
    page_sizes_df = (
        spark.read.parquet(f"{index.folder}/buckets").groupBy("bucket", "page").count()
    )
    assert page_sizes_df.agg(F.max("count")).first()[0] < 2_000
    assert 16 <= index.directory().count() <= 128
    assert collect_tuples(index.groups().filter("doc_id = 0").drop("row")) == [
        (0, 29_997, 10_000, False)
    ]


def test_persisted_index_identifies_unseen_documents(spark, tmp_path):
    TextIndex.build(make_documents(spark, ["old", None]), str(tmp_path))
    incoming_docs = make_documents(spark, ["old", "new", "", "new"])
    assert collect_tuples(
        TextIndex(spark, str(tmp_path)).unseen(incoming_docs), "doc_id"
    ) == [(1,), (3,)]


def test_edge_case_rows_deduplicate_to_one_unchanged_row_per_group(odd_docs):
    index = TextIndex.build(odd_docs)
    duplicates = [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (None, 2, 3, False),
        (7, 7, 2, True),
    ]
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, 6, 8, 8, None, -9)]
    groups = index.groups().drop("row").collect()
    assert to_sorted_tuples(groups) == to_sorted_tuples(
        [*duplicates, (7, 7, 2, False), *singletons]
    )

    deduped_df = index.kept_documents()
    assert deduped_df.columns == odd_docs.columns and set(deduped_df.collect()) <= set(
        odd_docs.collect()
    )
    expected = set(EDGE_CASE_ROWS) - {(1, None), (None, None)}
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_deduplication_preserves_null_text(spark):
    assert collect_tuples(
        drop_exact_duplicates(make_documents(spark, ["", None])), "doc_id", "text"
    ) == [(1, None)]


def test_deduplication_handles_empty_input(no_docs):
    assert drop_exact_duplicates(no_docs).collect() == []
