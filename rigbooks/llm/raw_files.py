"""File I/O for formats with no Spark reader: files are listed by Spark and opened inside tasks."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_URI_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9]+):(?://(?P<host>[^/]*))?)?(?P<path>.*)", re.DOTALL
)
# Map Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def list_files(spark: SparkSession, directory: str, pattern: str = "*") -> DataFrame:
    """Recursively list the ``path`` and ``length`` of non-empty files matching a glob pattern."""
    reader = spark.read.format("binaryFile")
    files = reader.load(directory, pathGlobFilter=pattern, recursiveFileLookup=True)
    return files.select("path", "length")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, host, path = _URI_PATTERN.fullmatch(uri).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}://{host or ''}{quote(path)}"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``uri`` once it is complete.

    A failed task leaves no partial file visible to readers, and its retry writes to the same path.
    """
    filesystem, path = _resolve_filesystem(uri)
    directory, filename = posixpath.split(path)
    filesystem.create_dir(directory)
    temp_path = posixpath.join(directory, f".{filename}.{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
