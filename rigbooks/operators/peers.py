"""Peer groups: fleets clustered by size, efficiency and tariff."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_list,
    get,
    lit,
    log,
    sort_array,
    stddev_pop,
    struct,
    zeroifnull,
)

from rigbooks.cluster.folders import checkpoint
from rigbooks.functions.numeric import finite_or_null
from rigbooks.operators.inventory import fleet_totals, filter_working_miners
from rigbooks.terms import FLEET_KEY

NUM_PEER_GROUPS = 5
FEATURE_COLUMNS = ("log_hashrate", "efficiency_w_th", "tariff")

# A clustering that leaves more than this fraction of the variance unexplained may be a poor local
# optimum, so k-means is restarted with a different initialization.
_GOOD_FIT_THRESHOLD = 0.5
_NUM_RESTARTS = 8

# A standard deviation within this fraction of a feature's mean is treated as floating-point noise.
_EPSILON = 1e-12


def build_fleet_features(miners: DataFrame) -> DataFrame:
    """Compute the :data:`FEATURE_COLUMNS` of each fleet from its working machines."""
    return fleet_totals(filter_working_miners(miners)).select(
        *FLEET_KEY,
        log("total_ths").alias("log_hashrate"),
        (col("total_watts") / col("total_ths")).alias("efficiency_w_th"),
        "tariff",
    )


def _z_score(name: str, mean: float | None, stddev: float | None) -> Column:
    """Standardize a feature. Null and non-finite values are imputed as 0, i.e. the mean."""
    if not stddev or stddev <= _EPSILON * abs(mean):
        return lit(0.0)
    return zeroifnull(finite_or_null((col(name) - mean) / stddev))


def _with_scaled_features(fleets: DataFrame) -> DataFrame:
    features = (finite_or_null(col(name)) for name in FEATURE_COLUMNS)
    moments = fleets.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled = (
        _z_score(name, *stats)
        for name, stats in zip(FEATURE_COLUMNS, moments, strict=True)
    )
    return fleets.withColumn("point", array(*scaled))


def _assign_clusters(fleets: DataFrame, k: int) -> DataFrame:
    """Assign a ``cluster`` by k-means, or one per distinct point if there are at most ``k``."""
    distinct_points = [
        row.point for row in fleets.select("point").distinct().take(k + 1)
    ]
    if len(distinct_points) <= k:
        points = array(*map(lit, distinct_points)).cast("array<array<double>>")
        return fleets.withColumn("cluster", array_position(points, col("point")))

    squared_norm = sum(get("point", axis) ** 2 for axis in range(len(FEATURE_COLUMNS)))
    total_sum_of_squares = fleets.agg(F.sum(squared_norm)).first()[0]
    fleets = fleets.withColumn("features", array_to_vector(col("point")))
    kmeans = KMeans(k=k, predictionCol="cluster", maxIter=200, tol=2e-3)
    attempts = []
    for seed in range(_NUM_RESTARTS):
        model = kmeans.setSeed(seed).setInitSteps(2 + seed).fit(fleets)
        num_empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        unexplained_ratio = model.summary.trainingCost / total_sum_of_squares
        attempts.append((num_empty_clusters, unexplained_ratio, seed, model))
        if not num_empty_clusters and unexplained_ratio <= _GOOD_FIT_THRESHOLD:
            break
    return min(attempts)[-1].transform(fleets)


def fleet_peer_groups(
    miners: DataFrame, num_groups: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Cluster the fleets on their standardized features. Group 1 is the most efficient."""
    fleets = _assign_clusters(
        _with_scaled_features(checkpoint(build_fleet_features(miners))), num_groups
    )
    clusters = fleets.groupBy("cluster").agg(avg("efficiency_w_th").alias("efficiency"))
    sorted_clusters = sort_array(collect_list(struct("efficiency", "cluster")))[
        "cluster"
    ]
    ranking = clusters.agg(sorted_clusters).scalar()
    peer_group = array_position(ranking, col("cluster")).cast("int")
    return fleets.select(*FLEET_KEY, *FEATURE_COLUMNS, peer_group.alias("peer_group"))
