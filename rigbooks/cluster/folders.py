"""Hadoop file system helpers and shared staging storage for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, unix_millis, xxhash64, zeroifnull

SUCCESS_MARKER = "_SUCCESS"

Stage = Callable[..., DataFrame]


def join_path(directory: str, *parts: str) -> str:
    """Join path components. Works for URIs as well as local paths."""
    return "/".join([str(directory).rstrip("/"), *parts])


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory. The path must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker, meaning its write completed."""
    return exists(spark, join_path(directory, SUCCESS_MARKER))


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, by default an empty marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def delete_directory(spark: SparkSession, directory: str) -> None:
    """Delete a directory recursively. Use only on directories the caller wrote in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.delete(hadoop_path, True)


def fingerprint_path(
    spark: SparkSession, path: str, until_ms: int | None = None
) -> tuple[int, str]:
    """Return the latest mtime under a path and a hash of every file's path, size and mtime.

    Files modified after ``until_ms``, if given, are excluded.
    """
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    mtime_ms = unix_millis("modificationTime")
    if until_ms is not None:
        files_df = files_df.filter(mtime_ms <= until_ms)
    digest = bit_xor(xxhash64("path", "length", mtime_ms))
    return tuple(
        files_df.agg(zeroifnull(F.max(mtime_ms)), F.hex(zeroifnull(digest))).first()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder, which is
    removed with all that it holds when the program ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="rigbooks-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_staging_path(spark: SparkSession, namespace: str) -> str:
    """Return a unique path in the shared directory, under a subdirectory for ``namespace``."""
    return join_path(get_shared_dir(spark), "rigbooks", namespace, uuid.uuid4().hex)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.parquet(path, partitionBy=partition_by or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages DataFrames in the shared directory via :func:`materialize_parquet`.

    All staged data is deleted when the block exits. Unlike a checkpoint, a staged table supports
    column pruning for each reader.
    """
    staging_dir = new_staging_path(spark, "stage")
    try:
        yield lambda rows, *partition_by: materialize_parquet(
            rows, join_path(staging_dir, uuid.uuid4().hex), *partition_by
        )
    finally:
        delete_directory(spark, staging_dir)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage one DataFrame in the shared directory and delete it when the block exits."""
    with staging(rows.sparkSession) as stage:
        yield stage(rows)
