"""Test SimHash fingerprints, pivot search and clustering against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rigbooks.cluster.folders import staging
from rigbooks.llm import jobs, simhash
from rigbooks.llm.components import connected_components, find_local_roots
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    to_sorted_tuples,
    generate_text,
)
from tests.support import collect_tuples


def generate_fingerprint_cluster(rng, size, num_variable_bits, max_flips):
    """Generate signed fingerprints by flipping bits of a random centre within a fixed set of positions."""
    centre = rng.getrandbits(64)
    bits = rng.sample(range(64), num_variable_bits)
    flip_sets = (rng.sample(bits, rng.randint(0, max_flips)) for _ in range(size))
    return [
        (centre ^ sum(1 << bit for bit in flip_set)) - (1 << 63)
        for flip_set in flip_sets
    ]


@given(st.text("aAbÉ \t\n\x0b\x1c ", max_size=30), st.integers(1, 5))
def test_simhash_is_bitwise_majority_of_shingle_hashes(text, shingle_words):
    actual = simhash.compute_simhash(text.encode(), shingle_words)
    assert actual % 2**64 == brute_force.simhash(text, shingle_words)


@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_pivot_search_finds_all_close_pairs_within_each_cell(max_distance):
    values = generate_fingerprint_cluster(random.Random(1), 150, 64, 5) * 2
    cells = np.repeat([7, 9], [100, 200])
    left, right = simhash.find_close_pairs(cells, np.array(values), max_distance)
    assert sorted(map(sorted, zip(left, right))) == [
        [a, b]
        for a, b in combinations(range(300), 2)
        if cells[a] == cells[b]
        and ((values[a] ^ values[b]) % 2**64).bit_count() <= max_distance
    ]


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_root_is_smallest_node_in_component(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(enumerate(find_local_roots(20, left, right))) == brute_force.components(
        range(20), edges
    )


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = [(n, n + 1) for n in range(200)]
    star = [(1000, 1000 + n) for n in range(300)]
    with staging(spark) as stage:
        roots_df = connected_components(
            spark.createDataFrame(chain + star, ["left", "right"]), stage
        )
        components_df = (
            roots_df.groupBy("root").agg(F.min("node"), count("*")).drop("root")
        )
        assert collect_tuples(components_df) == [(0, 201), (1000, 300)]


def test_splitting_oversized_cells_preserves_clusters(spark):
    rng = random.Random(2)
    values = (
        generate_fingerprint_cluster(rng, 250, 20, 7)
        + generate_fingerprint_cluster(rng, 40, 3, 3)
        + generate_fingerprint_cluster(rng, 60, 64, 30)
    )
    df = spark.createDataFrame(enumerate(values), "doc_id long, fingerprint long")
    df = df.withColumns({"id_hash": col("doc_id"), "text_hash": lit(0)})
    clustered_df = simhash.cluster_fingerprints(df, cell_size=60)
    expected = brute_force.group_fingerprints(
        {i: v % 2**64 for i, v in enumerate(values)}
    )
    assert dict(collect_tuples(clustered_df, "doc_id", "component_id")) == expected
    assert 60 < len(set(expected.values())) < 250


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in sample_texts.items()
    }
    clusters = brute_force.group_fingerprints(fingerprints)
    result_df = jobs.near_duplicate_groups(spark, sample_dir)
    assert collect_tuples(result_df, "doc_id", "fingerprint", "component_id") == [
        (doc_id, f"{fingerprints[doc_id]:016x}", clusters[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_every_edge_case_row_is_assigned_a_cluster(odd_docs):
    result_df = simhash.find_near_duplicates(odd_docs).select(
        "doc_id", "component_id", "component_size"
    )
    blank_rows = [(doc_id, 1, 4) for doc_id in (1, 2, 3, None)]
    singletons = [(doc_id, doc_id, 1) for doc_id in (4, 5, 6, 8, 8, None, -9)]
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        [*blank_rows, *singletons, *[(7, 7, 2)] * 2]
    )


def test_dedup_keeps_one_row_per_cluster_with_all_columns(odd_docs):
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns and set(deduped_df.collect()) <= set(
        odd_docs.collect()
    )
    expected = set(EDGE_CASE_ROWS) - {
        EDGE_CASE_ROWS[1],
        EDGE_CASE_ROWS[2],
        (None, None),
    }
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_drops_near_duplicates_and_keeps_distinct_text(spark):
    text = generate_text("original", 3000)
    docs_df = make_documents(
        spark,
        [generate_text("other", 3000), text + " more", text.upper().lower(), text],
    )
    assert collect_tuples(simhash.drop_near_duplicates(docs_df), "doc_id") == [
        (0,),
        (1,),
    ]


def test_empty_input_returns_no_clusters(no_docs):
    assert simhash.find_near_duplicates(no_docs).collect() == []
