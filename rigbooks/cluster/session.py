"""SparkSession configuration for applications that run only this library's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that reduce planning overhead for many small queries. None of them affects results.
FAST_PLANNING_CONFIG = {
    # A single-user application does not need per-session class loaders, which slow compilation.
    "spark.sql.artifact.isolation.enabled": False,
    # Merges and streams run the same plans for every batch, so generated classes are worth caching.
    "spark.sql.codegen.cache.maxEntries": 1000,
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def create_session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder configured for fast planning and automatic checkpoint cleanup."""
    builder = SparkSession.builder.appName(app_name).config(map=FAST_PLANNING_CONFIG)
    return builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
