"""Upserts on plain Parquet."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, desc, lit, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from rigbooks.cluster import folders
from rigbooks.cluster.distribution import first_row_per_key
from rigbooks.sources.files import replacing

# Commit kinds: a full snapshot, compacted partitions, inserts of new keys, or upserts of any keys.
_FULL, _COMPACTED, _ADDED, _CHANGES = _KINDS = ("full", "compacted", "added", "changes")
_COMMIT_DIR_PATTERN = re.compile(rf"(\d{{8}})-({'|'.join(_KINDS)})-(.+)")
_COMMIT_NO_COLUMN = "commit_no"
_PARTITION_COLUMN = "part"


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str
    folder: str
    pieces: dict[int, str]
    """The directory of each partition written by this commit."""


class KeyedTable:
    """A merge-on-read table with one row per key. Supports only one writer at a time.

    Each commit is a new, numbered directory that becomes visible only once it has a success marker.
    Data files are immutable, so a crash at any point loses no data. A batch writes only its own
    rows and reads at most the affected partitions. A partition spread across more than
    ``compact_after`` commits is compacted to keep reads fast.

    Directories written by this instance are deleted one commit after they are superseded. Those
    from earlier runs are never deleted, only listed by :meth:`superseded`.

    Args:
        key: The primary key columns. They must not be null.
        precedence: Non-null columns that order the versions of a row. The highest version wins, and
            ties keep the stored row. If empty, the last write wins.
        partition: An integer expression derived from the key. It must not change for a given table
            directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        partition: Column | None = None,
        compact_after: int = 32,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.precedence = list(precedence)
        self.partition = partition
        self.compact_after = compact_after
        self._commits = self._finished_commits()
        self._own_folders: set[str] = set()

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._commits

    def labels(self) -> list[str]:
        """Return the labels of committed batches, oldest first. The latest is always included."""
        return [commit.label for commit in self._commits if commit.kind != _COMPACTED]

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return label in self.labels()

    def partitions_of(self, df: DataFrame) -> list[int] | None:
        """Return the partitions to scan for the keys in ``df``, or None for all partitions."""
        if self.partition is None or self.is_new():
            return None
        return df.agg(collect_set(self.partition)).first()[0]

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the current rows, scanning each file once and joining only changed partitions."""
        unchanged_paths = []
        base_paths = []
        delta_paths = []
        for part, (first, *later) in self._live(partitions).items():
            deltas = [
                commit.pieces[part] for commit in later if commit.kind == _CHANGES
            ]
            base_commits = [
                first,
                *(commit for commit in later if commit.kind != _CHANGES),
            ]
            (base_paths if deltas else unchanged_paths).extend(
                commit.pieces[part] for commit in base_commits
            )
            delta_paths += deltas
        df = self._load(unchanged_paths)
        if delta_paths:
            delta_df = self._load(delta_paths)
            unmatched_df = self._load(base_paths).join(
                delta_df.select(*self.key), self.key, "left_anti"
            )
            df = df.unionByName(unmatched_df).unionByName(
                self._highest(delta_df, _COMMIT_NO_COLUMN)
            )
        return df.drop(_COMMIT_NO_COLUMN)

    def versions(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return current and outdated row versions, so callers can filter before deduplicating."""
        return self._load(self._live_pieces(partitions)).drop(_COMMIT_NO_COLUMN)

    def changes(self, label: str) -> DataFrame:
        """Return the rows committed by a batch, which must be the latest or not yet superseded."""
        commits = (
            c for c in self._commits if c.label == label and c.kind != _COMPACTED
        )
        return self._load([path for c in commits for path in c.pieces.values()]).drop(
            _COMMIT_NO_COLUMN
        )

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with ``df``. Duplicate keys are allowed only with ``precedence``."""
        self._commit(self._highest(df) if self.precedence else df, label, _FULL)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert rows. With ``precedence``, keys may repeat and only winning versions are written.

        A batch whose ``label`` is already committed is skipped, so replays are idempotent. An
        unlabelled batch with no rows to write leaves no commit.
        """
        if not self.has(label):
            self._commit(
                self.superseding(df) if self.precedence else df, label, _CHANGES
            )
        self._compact()

    def insert(self, df: DataFrame, label: str) -> None:
        """Insert one row for each new key, unless the batch is already committed."""
        if not self.has(label):
            existing_keys_df = self.versions(self.partitions_of(df)).select(*self.key)
            self.append(
                df.dropDuplicates(self.key).join(
                    existing_keys_df, self.key, "left_anti"
                ),
                label,
            )

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows whose keys are known to be new, unless the batch is already committed."""
        if not self.has(label):
            self._commit(df, label, _ADDED)
        self._compact()

    def superseding(self, df: DataFrame) -> DataFrame:
        """Return the highest-precedence row per key, if it is new or outranks the stored row."""
        rank = struct(*self.precedence)
        existing_df = self.versions(self.partitions_of(df)).select(
            struct(*self.key).alias("stored_key"), rank.alias("stored_rank")
        )
        join_conditions = [col(name) == col("stored_key")[name] for name in self.key]
        join_conditions.append(rank <= col("stored_rank"))
        return self._highest(df).join(existing_df, join_conditions, "left_anti")

    def superseded(self) -> list[str]:
        """Return the obsolete directories, which are safe to delete at any time."""
        live_paths = set(self._live_pieces())
        obsolete_paths = []
        latest = max(
            (c.number for c in self._commits if c.kind != _COMPACTED), default=0
        )
        last_full = max((c.number for c in self._commits if c.kind == _FULL), default=0)
        for commit in (c for c in self._commits if c.number < latest):
            partition_paths = set(commit.pieces.values())
            # Retain the last full commit, even if empty, while any earlier commit still exists.
            shadows_earlier_commits = (
                self._commits[0].number < commit.number == last_full
            )
            if partition_paths & live_paths or shadows_earlier_commits:
                obsolete_paths += sorted(partition_paths - live_paths - {commit.folder})
            else:
                obsolete_paths.append(commit.folder)
        return obsolete_paths

    def _finished_commits(self) -> list[_Commit]:
        names = filter(
            _COMMIT_DIR_PATTERN.fullmatch,
            folders.list_directory(self.spark, self.folder),
        )
        paths = (folders.join_path(self.folder, name) for name in names)
        return [
            self._describe(path)
            for path in paths
            if folders.has_success_marker(self.spark, path)
        ]

    def _describe(self, path: str) -> _Commit:
        number, kind, label = _COMMIT_DIR_PATTERN.fullmatch(
            path.rsplit("/", 1)[1]
        ).groups()
        if self.partition is None:
            return _Commit(int(number), kind, label, path, {0: path})
        names = [
            name
            for name in folders.list_directory(self.spark, path)
            if name[0] not in "._"
        ]
        if not all(name.startswith(f"{_PARTITION_COLUMN}=") for name in names):
            raise ValueError(
                f"The table at {self.folder} was written without partitions."
            )
        partition_paths = {
            int(name.partition("=")[2]): folders.join_path(path, name) for name in names
        }
        return _Commit(int(number), kind, label, path, partition_paths)

    def _live(
        self, partitions: Collection[int] | None = None
    ) -> dict[int, list[_Commit]]:
        """Map each partition to the commits that make up its current state, oldest first."""
        live_commits: dict[int, list[_Commit]] = {}
        for commit in self._commits:
            if commit.kind == _FULL:
                live_commits = {}
            for part in commit.pieces:
                earlier = (
                    () if commit.kind == _COMPACTED else live_commits.get(part, ())
                )
                live_commits[part] = [*earlier, commit]
        return {
            part: live_commits[part]
            for part in live_commits
            if partitions is None or part in partitions
        }

    def _live_pieces(self, partitions: Collection[int] | None = None) -> list[str]:
        live_commits = self._live(partitions)
        return [
            commit.pieces[part]
            for part, commits in live_commits.items()
            for commit in commits
        ]

    def _load(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(
            [*self.schema, StructField(_COMMIT_NO_COLUMN, IntegerType())]
        )
        if not paths:
            empty_df = (
                self.spark.range(1).limit(0).select(lit(None).cast(schema).alias("row"))
            )
            return empty_df.select("row.*")
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _highest(self, df: DataFrame, *tie_breakers: str) -> DataFrame:
        return first_row_per_key(
            df, self.key, [*map(desc, (*self.precedence, *tie_breakers))]
        )

    def _compact(self) -> None:
        fragmented_partitions = [
            part
            for part, commits in self._live().items()
            if len(commits) > self.compact_after
        ]
        if fragmented_partitions:
            self._commit(self.read(fragmented_partitions), "partitions", _COMPACTED)

    def _write(self, df: DataFrame, path: str) -> None:
        if self.partition is None:
            replacing(df).parquet(path)
        else:
            # Rebalance so a small partition gets one file and a large one is split across tasks.
            rebalanced_df = df.withColumn(_PARTITION_COLUMN, self.partition).hint(
                "rebalance", _PARTITION_COLUMN
            )
            replacing(rebalanced_df).parquet(path, partitionBy=_PARTITION_COLUMN)

    def _commit(self, df: DataFrame, label: str | None, kind: str) -> None:
        expired_paths = self._own_folders.intersection(self.superseded())
        number = self._commits[-1].number + 1 if self._commits else 1
        path = folders.join_path(
            self.folder, f"{number:08d}-{kind}-{label or uuid.uuid4().hex}"
        )
        self._write(
            df.select(*self.schema.names, lit(number).alias(_COMMIT_NO_COLUMN)), path
        )
        commit = self._describe(path)
        if label is None and self._holds_nothing(commit):
            expired_paths = {path}
        self._commits.append(commit)
        self._own_folders |= {path, *commit.pieces.values()}
        self._expire(expired_paths)

    def _holds_nothing(self, commit: _Commit) -> bool:
        if self.partition is None:
            return self._load([commit.folder]).isEmpty()
        return not commit.pieces

    def _expire(self, expired_paths: set[str]) -> None:
        for path in sorted(expired_paths):
            folders.delete_directory(self.spark, path)
        self._own_folders -= expired_paths
        self._commits = [
            commit._replace(
                pieces={
                    n: p for n, p in commit.pieces.items() if p not in expired_paths
                }
            )
            for commit in self._commits
            if commit.folder not in expired_paths
        ]
