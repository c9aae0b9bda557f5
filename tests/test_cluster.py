"""Tests for shared storage, size-based broadcast joins and running totals under data skew."""

import math
import os
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from rigbooks.cluster import folders
from rigbooks.cluster.concurrency import run_concurrently
from rigbooks.cluster.distribution import (
    BROADCAST_THRESHOLD_KEY,
    with_join_hint,
    broadcast_or_salted_join,
    salted_many_to_many_join,
)
from rigbooks.cluster.running import with_running_totals
from tests.support import get_final_plan, settings, collect_tuples

LOW_BROADCAST_LIMIT_CONF = {
    BROADCAST_THRESHOLD_KEY: "1000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def max_values_per_task(df, column):
    """Return the largest count of non-null values of a column in any single partition."""
    partition_counts_df = df.groupBy(spark_partition_id()).agg(
        count(column).alias("rows")
    )
    return partition_counts_df.agg(F.max("rows")).first()[0]


def make_skewed_df(spark, num_rows=30_000):
    """Build a DataFrame in which a third of the rows share one hot key."""
    key = when(col("id") % 3 == 0, 500).otherwise(col("id") * 7919 % 1009)
    return spark.range(num_rows, numPartitions=8).withColumn("key", key)


def test_staging_and_checkpoints_use_configured_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert folders.new_staging_path(spark, "x").startswith(shared_dir)
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_shared_dir_raises():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_dir(cluster_session)


def test_staging_dir_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), folders.staged(spark.range(3)) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staging_dir.exists()
        raise ZeroDivisionError
    assert not staging_dir.exists()


def test_run_concurrently_raises_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    def get_join_plan(text_length):
        lookup_df = spark.range(10).select(
            col("id").alias("key"), repeat(lit("x"), text_length)
        )
        return get_final_plan(
            make_skewed_df(spark, 100).join(with_join_hint(lookup_df), "key")
        )

    with settings(spark, {BROADCAST_THRESHOLD_KEY: "1000"}):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(1000)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join(spark, how):
    df = make_skewed_df(spark, 3_000).withColumn(
        "key", when(col("id") % 4 > 0, col("key"))
    )
    lookup_df = spark.range(400, 1_600).select(
        (col("id") % 900).alias("key"), F.hex("id")
    )
    with settings(spark, LOW_BROADCAST_LIMIT_CONF):
        assert collect_tuples(
            broadcast_or_salted_join(df, lookup_df, ["key"], ["id"], how)
        ) == collect_tuples(df.join(lookup_df, "key", how))


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(spark):
    df = make_skewed_df(spark)
    with settings(spark, LOW_BROADCAST_LIMIT_CONF | MANY_PARTITIONS_CONF):
        joined_df = broadcast_or_salted_join(
            df, df.groupBy("key").count(), ["key"], ["id"]
        )
        assert max_values_per_task(joined_df, "count") < 30_000 / 10


def test_many_to_many_join_distributes_high_fan_out_key_across_tasks(spark):
    df = spark.range(100_000).withColumn("key", greatest("id", lit(999)))
    with settings(spark, MANY_PARTITIONS_CONF):
        joined_df = salted_many_to_many_join(
            df, df.toDF("other", "key"), ["key"], ["id"]
        )
        assert joined_df.count() == 1_000 * 1_000 + 99_000
        assert max_values_per_task(joined_df, "other") < 1_000 * 1_000 / 10


def test_fingerprint_detects_same_size_overwrite(spark, tmp_path):
    part_file = tmp_path / "year=2024" / "part-0"
    part_file.parent.mkdir()

    def write_and_fingerprint(path, mtime):
        path.write_text("same length")
        os.utime(path, (mtime, mtime))
        return folders.fingerprint_path(spark, str(tmp_path))

    initial = write_and_fingerprint(part_file, 1)
    overwritten = write_and_fingerprint(part_file, 2)
    appended = write_and_fingerprint(part_file.with_name("part-1"), 3)
    assert len({initial[1], overwritten[1], appended[1]}) == 3
    assert folders.fingerprint_path(spark, str(tmp_path), until_ms=2_000) == overwritten


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_totals_match_plain_window(spark, by):
    amount = when(col("id") % 5 > 0, col("id") * 31 % 97)
    df = make_skewed_df(spark, 3_000).withColumns(
        {"group": col("id") % 4, "a": amount, "b": amount}
    )
    frame_ends = {"below": -1, "through": 0, "overall": Window.unboundedFollowing}
    window = Window.partitionBy(*by).orderBy("key")
    expected_cols = {
        f"{name}_{suffix}": agg_func(name).over(
            window.rangeBetween(Window.unboundedPreceding, end)
        )
        for name, agg_func in (("a", F.sum), ("b", F.min))
        for suffix, end in frame_ends.items()
    }
    totals_df = with_running_totals(df, "key", by, sums=["a"], minima=["b"])
    assert collect_tuples(totals_df, "id", *expected_cols) == collect_tuples(
        df.withColumns(expected_cols), "id", *expected_cols
    )


def test_running_totals_follow_spark_ordering_of_special_floats(spark):
    values = [-math.inf, -0.0, 0.0, 1.0, math.inf, math.inf, math.nan, math.nan]
    df = spark.createDataFrame(list(enumerate(values)), "id int, value double")
    totals_df = with_running_totals(
        df.withColumn("rows", lit(1)), "value", sums=["rows"]
    )
    assert [rank for _, rank in collect_tuples(totals_df, "id", "rows_through")] == [
        1,
        3,
        3,
        4,
        6,
        6,
        8,
        8,
    ]


@pytest.mark.parametrize(
    "limits", [{}, LOW_BROADCAST_LIMIT_CONF], ids=["broadcast", "salted"]
)
def test_running_totals_distribute_hot_key_across_tasks(spark, limits):
    with settings(spark, limits | MANY_PARTITIONS_CONF):
        totals_df = with_running_totals(make_skewed_df(spark), "key", sums=["id"])
        assert max_values_per_task(totals_df, "id_through") < 30_000 / 10
