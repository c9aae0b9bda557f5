"""Connected components, computed locally within a task or distributed across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from rigbooks.cluster.folders import Stage


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node from 0 to ``num_nodes - 1`` to the smallest node in its component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return edges.filter(col("left") != col("right")).select(*endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest hash among itself and its neighbours."""
    hashes = {name: xxhash64(lit(seed), name) for name in ("left", "right", "root")}
    min_endpoint = when(hashes["left"] < hashes["right"], col("left")).otherwise(
        col("right")
    )
    candidates = edges.select(
        explode(array("left", "right")).alias("node"), min_endpoint.alias("root")
    )
    return candidates.groupBy("node").agg(min_by("root", hashes["root"]).alias("root"))


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    joined_df = df.join(leaders.toDF(column, "leader"), column, "left")
    return joined_df.withColumn(column, coalesce("leader", column)).select(*df.columns)


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map every ``node`` in a ``left``/``right`` edge list to the ``root`` of its component.

    Uses randomized contraction: each round replaces every node with a leader from its neighbourhood
    under a new random ordering, until no edges remain. This takes a logarithmic number of rounds on
    a shrinking graph, even for a long chain (Bögeholz et al., ICDE 2020). No round collects a
    component in one task: a high-degree node's edges are partially aggregated before the shuffle,
    and adaptive query execution can split the joins if they are skewed.
    """
    leaders_by_round = []
    edges = stage(_normalize_edges(edges))
    while not leaders_by_round or not edges.isEmpty():
        leaders = stage(_select_leaders(edges, seed=len(leaders_by_round)))
        edges = stage(
            _normalize_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "left", leaders), "right", leaders
                )
            )
        )
        leaders_by_round.append(leaders)
    roots = leaders_by_round.pop()
    for leaders in reversed(leaders_by_round):
        roots = _replace_with_leaders(leaders, "root", roots)
    return roots
