"""Exact deduplication using an extendible hash index on shared storage.

The leading bits of a text's hash select a slot in the *directory*, which points to a *bucket*: a
range of hashes. While any bucket is over capacity, the directory doubles and that bucket splits in
two. Each bucket is then routed to one owner task, which chains texts with the same hash, resolves
collisions by comparing bytes and writes the bucket. Texts are shuffled once, and everything runs in
the JVM.

Splitting cannot separate duplicates of one text. A bucket skewed by duplicates is instead salted
into overflow *pages*, each with its own owner. Only the rows retained on each page are then
compared across pages.

Buckets use binary heap numbering: 1 covers all hashes, and ``n`` splits into ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    dense_rank,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from rigbooks.cluster import folders
from rigbooks.cluster.distribution import get_shuffle_partitions
from rigbooks.llm.documents import (
    pack_row_without_text,
    unpack_row_with_text,
    create_slot_table,
    text_bytes,
)

# Caps the directory at about a million slots, since it is built in memory and broadcast.
MAX_DEPTH = 20

_ENTRY_BYTES = 64
_BUCKETS_PER_TASK = 4
_SMALLEST_BUCKET = 64 << 10
_LARGEST_BUCKET = 256 << 20
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

Hash = Callable[[Column], Column]


def _directory_slot(key: Column, depth: int) -> Column:
    return shiftright(shiftrightunsigned(key, 64 - MAX_DEPTH), MAX_DEPTH - depth).cast(
        "int"
    )


def grow_directory(overfull_buckets: Collection[int]) -> list[int]:
    """Return each slot's bucket, doubling the directory until no slot points to an overfull one."""
    directory = [1]
    while any(bucket in overfull_buckets for bucket in directory):
        directory = [
            2 * bucket + bit if bucket in overfull_buckets else bucket
            for bucket in directory
            for bit in (0, 1)
        ]
    return directory


def _candidate_bucket_sizes(slot_sizes: DataFrame, capacity: int) -> DataFrame:
    """Compute the byte size of every bucket at every depth, and whether it should be split."""
    leaf_bucket = col("slot") + (1 << MAX_DEPTH)
    ancestors = array(
        *(shiftright(leaf_bucket, shift) for shift in range(MAX_DEPTH + 1))
    )
    # Cap each slot at half the capacity, or a single skewed slot would force the maximum depth.
    capped_bytes = F.sum(least("bytes", lit(capacity // 2)))
    return (
        slot_sizes.select(explode(ancestors).alias("bucket"), "bytes")
        .groupBy("bucket")
        .agg(F.sum("bytes").alias("bytes"), (capped_bytes > capacity).alias("overfull"))
    )


def _write_directory(
    entries: DataFrame, path: str, capacity: int | None
) -> tuple[DataFrame, int]:
    """Write each slot's ``bucket`` and ``pages`` count, and return them with the global depth."""
    spark = entries.sparkSession
    size_bytes = F.sum(octet_length("text") + _ENTRY_BYTES).alias("bytes")
    with folders.staging(spark) as stage:
        slot_sizes = stage(
            entries.groupBy(_directory_slot(col("key"), MAX_DEPTH).alias("slot")).agg(
                size_bytes
            )
        )
        if capacity is None:
            total_bytes = slot_sizes.agg(zeroifnull(F.sum("bytes"))).first()[0]
            target_bytes = total_bytes // (
                _BUCKETS_PER_TASK * get_shuffle_partitions(spark)
            )
            capacity = min(max(target_bytes, _SMALLEST_BUCKET), _LARGEST_BUCKET)
        bucket_sizes = stage(_candidate_bucket_sizes(slot_sizes, capacity))
        overfull_buckets = (
            bucket_sizes.filter("overfull").agg(collect_list("bucket")).first()[0]
        )
        slots = grow_directory(set(overfull_buckets))
        num_pages = greatest(floor(col("bytes") / capacity), lit(1)).alias("pages")
        directory = create_slot_table(spark, slots, "bucket").join(
            bucket_sizes, "bucket", "left"
        )
        materialized_df = folders.materialize_parquet(
            directory.select("slot", "bucket", num_pages), path
        )
    return materialized_df, len(slots).bit_length() - 1


def _assign_task(num_tasks: int) -> Column:
    """Assign a bucket to the task whose hash range it starts in. Extra pages go round-robin."""
    range_start = col("bucket") / F.pow(lit(2), length(F.bin("bucket")) - 1) - 1
    return ((floor(range_start * num_tasks) + col("page")) % num_tasks).cast("int")


def _group_duplicates(partitioned_df: DataFrame) -> DataFrame:
    """Group duplicates within each page, and number the distinct texts that share a hash."""
    chain_cols = ["owner", "bucket", "page", "key"]
    dedup_window = Window.partitionBy(*chain_cols, "text").orderBy(
        desc_nulls_last("doc_id")
    )
    grouped_df = partitioned_df.withColumns(
        {
            "keep_id": F.max("doc_id").over(
                dedup_window.rowsBetween(*_UNBOUNDED_FRAME)
            ),
            "group_size": count("*").over(dedup_window.rowsBetween(*_UNBOUNDED_FRAME)),
            "kept": row_number().over(dedup_window) == 1,
        }
    )
    chain_position = dense_rank().over(Window.partitionBy(*chain_cols).orderBy("text"))
    ranked_df = grouped_df.withColumn("link", chain_position).drop("owner")
    return ranked_df.withColumn("text", when(col("kept"), col("text")))


@dataclass(frozen=True)
class TextIndex:
    """A persisted index with one entry per document, storing each distinct text once per page.

    Texts of any length are compared byte for byte, and null equals the empty text. Among duplicates
    the row with the largest ``doc_id`` is kept, with null ordered lowest. Identical rows also count
    as duplicates, so exactly one row per group is kept. Other columns pass through unchanged,
    regardless of their names and values. An empty table produces an empty index.
    """

    spark: SparkSession
    folder: str
    hash_of: Hash = xxhash64

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        bucket_bytes: int | None = None,
        hash_of: Hash = xxhash64,
    ) -> TextIndex:
        """Index the documents in a new folder, by default below ``spark.checkpoint.dir``.

        Unless ``bucket_bytes`` is given, buckets are sized so that each task owns a few. Neither
        that nor the 64-bit ``hash_of`` has any effect on the result.
        """
        spark = docs.sparkSession
        num_tasks = get_shuffle_partitions(docs.sparkSession)
        folder = folder or folders.new_staging_path(spark, "text-index")
        entries = docs.select(
            hash_of(text_bytes()).alias("key"),
            text_bytes().alias("text"),
            "doc_id",
            pack_row_without_text().alias("row"),
        )
        directory, depth = _write_directory(
            entries, folders.join_path(folder, "directory"), bucket_bytes
        )
        partitioned_df = (
            entries.withColumn("slot", _directory_slot(col("key"), depth))
            .join(broadcast(directory), "slot")
            .withColumn("page", pmod(xxhash64("doc_id"), "pages"))
            .withColumn("owner", _assign_task(num_tasks))
            .drop("slot")
            .repartitionById(num_tasks, "owner")
        )
        _group_duplicates(partitioned_df).write.parquet(
            folders.join_path(folder, "buckets"), compression="zstd"
        )
        return cls(spark, folder, hash_of)

    def directory(self) -> DataFrame:
        """Return every ``slot`` with its ``bucket`` and that bucket's number of ``pages``."""
        return self.spark.read.parquet(folders.join_path(self.folder, "directory"))

    def _entries(self) -> DataFrame:
        return self.spark.read.parquet(folders.join_path(self.folder, "buckets"))

    def _resolved(self) -> DataFrame:
        """Return the entries, merging duplicate groups that span multiple pages."""
        entries = self._entries()
        join_keys = ["key", "page", "link"]
        overflow_df = entries.filter(col("pages") > 1)
        dedup_window = Window.partitionBy("key", "text").orderBy(
            desc_nulls_last("doc_id"), "page"
        )
        cross_page_df = overflow_df.filter("kept").select(
            *join_keys,
            F.max("doc_id")
            .over(dedup_window.rowsBetween(*_UNBOUNDED_FRAME))
            .alias("keep_id"),
            F.sum("group_size")
            .over(dedup_window.rowsBetween(*_UNBOUNDED_FRAME))
            .alias("group_size"),
            (row_number().over(dedup_window) == 1).alias("page_wins"),
        )
        merged_df = (
            overflow_df.drop("keep_id", "group_size")
            .join(cross_page_df.hint("merge"), join_keys)
            .withColumn("kept", col("kept") & col("page_wins"))
            .drop("page_wins")
        )
        return entries.filter(col("pages") == 1).unionByName(merged_df)

    def groups(self) -> DataFrame:
        """Return each document's ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.

        The document's other columns are in the ``row`` struct.
        """
        return self._resolved().select("doc_id", "keep_id", "group_size", "kept", "row")

    def kept_documents(self) -> DataFrame:
        """Return one document per distinct text, with all of its columns."""
        return unpack_row_with_text(self._resolved().filter("kept"), "row", "text")

    def unseen(self, docs: DataFrame) -> DataFrame:
        """Return the documents in ``docs`` whose text is not already in the index."""
        incoming_df = docs.select(
            self.hash_of(text_bytes()).alias("key"),
            text_bytes().alias("text"),
            pack_row_without_text().alias("row"),
        )
        indexed_df = self._entries().filter("kept").select("key", "text").hint("merge")
        return unpack_row_with_text(
            incoming_df.join(indexed_df, ["key", "text"], "left_anti"), "row", "text"
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by exact text. See :class:`TextIndex` for which row is kept."""
    return TextIndex.build(docs).kept_documents()
