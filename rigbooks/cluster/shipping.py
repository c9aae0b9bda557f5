"""Make this library importable in the executors' Python workers."""

from __future__ import annotations

import io
import zipfile
from functools import lru_cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from rigbooks.cluster import folders

_PACKAGE = __name__.partition(".")[0]


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it with ``addPyFile``, so workers need not have it installed."""
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        _add_sources(archive, files(_PACKAGE), _PACKAGE)
    path = folders.new_staging_path(spark, "library") + ".zip"
    folders.write_file(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
