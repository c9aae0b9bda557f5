"""Consistent sharding with a Maglev hashing lookup table.

Each shard has a preference list: a permutation of the slots of a prime-sized table, derived only
from the shard name. Shards claim their next preferred free slot in round-robin order. Slot counts
differ by at most one, and adding or removing a shard reassigns few slots among the other shards
(Eisenbud et al., NSDI 2016). Each row is assigned with a single lookup in the broadcast table.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    get,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rigbooks.cluster.distribution import get_shuffle_partitions
from rigbooks.llm.documents import create_slot_table

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 21


def generate_shard_names(count: int) -> list[str]:
    """Return ``count`` sequential shard names. Increasing the count preserves existing names."""
    return [f"shard-{index:05d}" for index in range(count)]


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def _slot_permutation(shard: str, size: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. The size is prime, so any step visits all."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8], "big") % size
    step = int.from_bytes(digest[8:16], "big") % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))


def build_lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard assigned to each slot, independent of the order of ``shards``."""
    if size > MAX_TABLE_SIZE or not _is_prime(size):
        raise ValueError(
            f"The table size must be a prime of at most {MAX_TABLE_SIZE}, not {size}."
        )
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(f"There must be 1 to {size} shards, all with different names.")
    slot_to_shard: dict[int, str] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, size)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, size):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def assign_shards(
    docs: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    Only ``key`` is hashed, so texts may be null, empty or of any length. Rows with equal keys go to
    the same shard, as do all rows with a null key. Duplicate rows are preserved. Existing ``slot``
    or ``shard`` columns are overwritten. Empty input returns no rows.
    """
    shard_to_index = {shard: index for index, shard in enumerate(shards)}
    shard_indices = [
        shard_to_index[shard] for shard in build_lookup_table(shards, table_size)
    ]
    lookup_df = create_slot_table(docs.sparkSession, shard_indices, "shard")
    lookup_df = lookup_df.withColumn("shard", get(lit(list(shards)), "shard"))
    with_slot_df = docs.withColumn("slot", pmod(xxhash64(key), table_size).cast("int"))
    packed_df = with_slot_df.drop("shard").select(struct("*").alias("row"), "slot")
    return packed_df.join(broadcast(lookup_df), "slot").select("row.*", "shard")


def write_shards(
    docs: DataFrame,
    output_path: str,
    shards: Sequence[str],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write :func:`assign_shards` output to a new directory, partitioned by shard, and read it back.

    Cumulative shard row counts are used to give every task an equally sized range of rows. Within a
    shard, rows are distributed by ``doc_id``, so a shard skewed by a hot key just gets more files.
    """
    spark = docs.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    assigned_df = assign_shards(docs, shards, key, table_size)
    packed_df = assigned_df.select(struct("*").alias("row"), "shard")
    # There is at most one shard per slot, so a single-partition window and a broadcast are safe.
    shard_ranges_df = packed_df.groupBy("shard").agg(
        F.count("*").alias("size"),
        F.sum(F.count("*")).over(Window.orderBy("shard")).alias("end"),
        F.sum(F.count("*")).over(Window.partitionBy()).alias("total"),
    )
    position = col("end") - 1 - pmod(xxhash64("shard", "row.doc_id"), "size")
    partition_id = floor(position * num_partitions / col("total")).cast("int")
    balanced_df = packed_df.join(broadcast(shard_ranges_df), "shard").repartitionById(
        num_partitions, partition_id
    )
    balanced_df.select("row.*").write.parquet(
        output_path, partitionBy="shard", compression="zstd"
    )
    return spark.read.schema(assigned_df.schema).parquet(output_path)
