"""Tests for KeyedTable upserts on plain Parquet."""

import random
import shutil

import pytest
from pyspark.sql.functions import col, expr

from rigbooks.sources.keyed_table import KeyedTable
from tests.support import collect_tuples

SCHEMA = "key int, version int, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that reopens the table on every call, simulating a job restart."""
    return lambda **options: KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], **options
    )


def test_new_table_is_empty_with_declared_schema(table, rows):
    assert table().is_new()
    assert (table().read().dtypes, collect_tuples(table().read())) == (
        rows().dtypes,
        [],
    )


def test_upsert_replaces_entire_row(table, rows):
    table().replace(rows((1, 9, "old"), (2, 9, "kept")), "seed")
    table().upsert(rows((1, 0, None), (3, 0, "new")))
    assert collect_tuples(table().read()) == [
        (1, 0, None),
        (2, 9, "kept"),
        (3, 0, "new"),
    ]


def test_replayed_batch_is_skipped(table, rows):
    table().upsert(rows((1, 0, "first")), "a")
    table().upsert(rows((1, 0, "second")), "b")
    table().upsert(rows((1, 0, "again")), "a")
    assert collect_tuples(table().changes("a")) == [(1, 0, "first")]
    assert collect_tuples(table().read()) == [(1, 0, "second")]


def test_incomplete_commit_is_ignored_and_can_be_retried(table, rows, tmp_path):
    table().upsert(rows((1, 0, "safe")), "a")
    table().upsert(rows((1, 0, "torn"), (2, 0, "torn")), "b")
    next(tmp_path.glob("*-b/_SUCCESS")).unlink()
    assert collect_tuples(table().read()) == [(1, 0, "safe")]
    table().upsert(rows((3, 0, "retried")), "b")
    assert collect_tuples(table().read()) == [(1, 0, "safe"), (3, 0, "retried")]


def test_superseding_returns_only_new_keys_and_higher_versions(table, rows):
    versioned_table = table(precedence=["version"])
    versioned_table.replace(rows((1, 5, ""), (2, 5, ""), (3, 5, "")), "seed")
    updates_df = rows((1, 4, "older"), (2, 5, "same"), (3, 6, "newer"), (4, 0, "new"))
    assert collect_tuples(versioned_table.superseding(updates_df), "value") == [
        ("new",),
        ("newer",),
    ]


def test_compaction_preserves_precedence_for_out_of_order_updates(
    table, rows, tmp_path
):
    rng = random.Random(3)
    updates = [
        (rng.randrange(12), version, str(version))
        for version in rng.sample(range(70), 70)
    ]
    for end in range(10, 71, 10):
        versioned_table = table(precedence=["version"], compact_after=2)
        versioned_table.upsert(rows(*updates[end - 10 : end]))
        latest_by_key = {row[0]: row for row in sorted(updates[:end])}
        assert collect_tuples(versioned_table.read()) == list(latest_by_key.values())
    assert len(list(tmp_path.glob("*-compacted-*"))) == 3


def make_partitioned_table(table_factory, **options):
    return table_factory(partition=expr("key div 10"), **options)


def test_insert_adds_only_new_keys(table, rows):
    make_partitioned_table(table).insert(
        rows((1, 0, "first"), (1, 0, "first"), (-25, 0, "far")), "a"
    )
    make_partitioned_table(table).insert(rows((1, 0, "again"), (2, 0, "new")), "b")
    assert collect_tuples(make_partitioned_table(table).changes("b"), "value") == [
        ("new",)
    ]
    assert collect_tuples(make_partitioned_table(table).read([0]), "value") == [
        ("first",),
        ("new",),
    ]


def test_upsert_reads_and_rewrites_only_affected_partition(table, rows, tmp_path):
    versioned_table = make_partitioned_table(
        table, precedence=["version"], compact_after=1
    )
    versioned_table.replace(rows(*((key, 0, "old") for key in range(30))), "seed")
    # Corrupt the other partitions so that any attempt to read them fails.
    for part_file in tmp_path.glob("*/part=[02]/*.parquet"):
        part_file.write_text("unreadable")
    versioned_table.upsert(rows((15, 1, "new")), "one row")
    assert [path.name for path in tmp_path.glob("0000000[23]-*/part=*")] == [
        "part=1"
    ] * 2
    assert collect_tuples(versioned_table.read([1]).groupBy("value").count()) == [
        ("new", 1),
        ("old", 9),
    ]


@pytest.mark.parametrize("is_partitioned", [False, True])
def test_noop_upsert_creates_no_commit(table, rows, tmp_path, is_partitioned):
    versioned_table = table(
        precedence=["version"], partition=col("key") if is_partitioned else None
    )
    for _ in range(3):
        versioned_table.upsert(rows((1, 5, "same")))
    assert len(list(tmp_path.iterdir())) == 1


def test_run_deletes_own_superseded_commits_and_lists_those_of_other_runs(
    table, rows, tmp_path
):
    make_partitioned_table(table).replace(rows((1, 0, "seed"), (11, 0, "seed")), "seed")
    active_table = make_partitioned_table(table, compact_after=2)
    for version in range(1, 8):
        active_table.upsert(rows((1, version, "new")), f"batch-{version}")
    assert len(list(tmp_path.glob("*/part=0"))) == 4

    (seed_dir,) = tmp_path.glob("*-seed")
    assert str(seed_dir / "part=0") in make_partitioned_table(table).superseded()
    for folder in make_partitioned_table(table).superseded():
        shutil.rmtree(folder)
    assert make_partitioned_table(table).has("batch-7")
    assert collect_tuples(make_partitioned_table(table).read()) == [
        (1, 7, "new"),
        (11, 0, "seed"),
    ]


def test_commit_expiry_does_not_restore_replaced_rows(table, rows):
    make_partitioned_table(table).replace(rows((11, 0, "replaced")), "earlier run")
    active_table = make_partitioned_table(table)
    active_table.replace(rows(), "cleared")
    for version in range(3):
        active_table.upsert(rows((1, version, "new")), f"batch-{version}")
    assert collect_tuples(make_partitioned_table(table).read()) == [(1, 2, "new")]


def test_opening_unpartitioned_table_as_partitioned_raises(table, rows):
    table().upsert(rows((1, 0, "flat")), "a")
    with pytest.raises(ValueError, match="without partitions"):
        make_partitioned_table(table)
