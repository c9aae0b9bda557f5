"""Helpers for building streaming queries and running them with the ``availableNow`` trigger."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rigbooks.cluster.distribution import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from rigbooks.sources.files import Outputs
from rigbooks.sources.keyed_table import KeyedTable

BatchHandler = Callable[[DataFrame, str], None]

# State holds at most one entry per output row, but is never evicted because there is no watermark.
# RocksDB keeps it on disk instead of on the heap, and checkpoints only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. Queries copy them at startup."""
    with _SETTINGS_LOCK:
        defaults = {
            **_STATE_SETTINGS,
            SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark)),
        }
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def build_batch_writer(stream: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's new or updated rows and its label to ``handler``.

    After a crash, the last batch is replayed with the same label, which tables use for idempotency.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, f"batch-{batch_id}")

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def build_upsert_writer(
    stream: DataFrame, table: KeyedTable, then: BatchHandler | None = None
) -> DataStreamWriter:
    """Build a writer that upserts each batch's changed rows and passes the stored changes to ``then``."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if table.has(label):
            # Force evaluation on replay, since Spark commits state only after computing the batch.
            batch_df.write.format("noop").mode("overwrite").save()
        table.upsert(batch_df, label)
        if then is not None:
            then(table.changes(label), label)

    return build_batch_writer(stream, upsert_batch)


def build_append_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends each row to a Parquet table exactly once."""
    return stream.writeStream.format("parquet").option("path", path)


def run_available_now(out: Outputs, **writers: DataStreamWriter) -> None:
    """Run the streaming queries concurrently until all currently available files are processed.

    Each query checkpoints its progress and state under its name in the output directory.
    """
    queries = []
    try:
        with _default_state_settings(out.spark):
            for name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", out.path("checkpoints", name)
                )
                queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
