"""Materialized monthly totals, updated incrementally with each ledger batch."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, pmod, xxhash64

from rigbooks.cluster.distribution import broadcast_or_salted_join
from rigbooks.functions.periods import epoch_month
from rigbooks.operators import restatements
from rigbooks.sources.keyed_table import KeyedTable
from rigbooks.terms import FLEET_KEY

FLEET_BUCKETS = 16


def fleet_bucket() -> Column:
    """Return the hash bucket used to partition tables that are read by fleet."""
    return pmod(xxhash64(*FLEET_KEY), FLEET_BUCKETS)


def affected_partition_aggregates() -> list[Column]:
    """Return aggregates that collect the distinct ``months`` and ``buckets`` of ledger rows."""
    partition_exprs = {"months": epoch_month(), "buckets": fleet_bucket()}
    return [collect_set(expr).alias(name) for name, expr in partition_exprs.items()]


class MonthlyTotalsTable:
    """Monthly totals and cumulative profit per fleet, based on the latest version of each day.

    A restated day cannot be retracted from a maximum, so months are never updated with deltas.
    Months affected by a batch are recomputed from their daily rows; daily rows for other months
    are not read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = restatements.MONTH_SCHEMA
        key = restatements.FLEET_MONTH
        self.table = KeyedTable(spark, path, schema, key, partition=fleet_bucket())

    def merge(
        self,
        batch_label: str,
        ledger: DataFrame,
        buckets: Collection[int],
        fleets: DataFrame | None = None,
    ) -> None:
        """Upsert the monthly totals for a batch, skipping it if it is already committed.

        Args:
            ledger: All ledger rows for the affected months, up to and including this batch.
            buckets: The :func:`fleet_bucket` of each fleet in the batch. Only these are read.
            fleets: The fleets in the batch. If given, other fleets are filtered out, which avoids
                recomputing them for a small batch.
        """
        if self.table.has(batch_label):
            return
        ledger = ledger.filter(fleet_bucket().isin(list(buckets)))
        existing_totals = self.table.read(buckets)
        if fleets is not None:
            ledger = broadcast_or_salted_join(
                ledger, fleets, FLEET_KEY, ["entry_id"], "left_semi"
            )
            existing_totals = existing_totals.join(fleets, "fleet_id", "left_semi")
        recomputed_totals = restatements.aggregate_by_month(
            restatements.get_latest_day_versions(ledger)
        )
        self.table.upsert(
            restatements.get_months_to_upsert(existing_totals, recomputed_totals),
            batch_label,
        )
