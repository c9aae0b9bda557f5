"""Incremental alerts for fleets that fall below break-even or recover.

Ledger rows are processed in arrival order and may arrive up to ``grace_days`` after their date.
During this grace period a day is pending, since a late row for that day or an earlier one could
still change its alert. Afterwards the day is settled and its alert is final.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lag, lit, to_date, when

from rigbooks.cluster.distribution import first_row_per_key
from rigbooks.terms import FLEET_KEY, FLEET_DAY_KEY

GRACE_DAYS = 3

STATE_COLUMNS = (*FLEET_DAY_KEY, "entry_id", "received_at", "gross_profit_usd")
ALERT_COLUMNS = (
    *FLEET_DAY_KEY,
    "entry_id",
    "alert",
    "previous_date",
    "gross_profit_usd",
)


def is_past_grace_period(
    arrival_time: Column | str = "received_at", grace_days: int = GRACE_DAYS
) -> Column:
    """Return whether ``arrival_time`` is more than ``grace_days`` after the row's date."""
    return datediff(to_date(arrival_time), "date") > grace_days


def merge_batch_into_state(
    state: DataFrame, batch: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Merge a batch into the alert state and assign each fleet-day a ``stage``.

    ``anchor``: the fleet's latest previously settled day, kept as the baseline for the next one.
    ``settling``: settled by this batch. ``pending``: still within the grace period.
    ``out_of_order``: on time by its own timestamp, but delivered after a later day for the same
    fleet was settled.
    """
    on_time_rows = batch.filter(~is_past_grace_period(grace_days=grace_days)).dropna(
        subset="gross_profit_usd"
    )
    combined = state.unionByName(
        on_time_rows.select(*STATE_COLUMNS, lit(False).alias("is_settled"))
    )
    deduplicated = first_row_per_key(
        combined, FLEET_DAY_KEY, [desc("is_settled"), "received_at", "entry_id"]
    )
    last_settled_date = F.max(when(col("is_settled"), col("date")))
    latest_arrival = batch.agg(F.max("received_at")).scalar()
    stage = (
        when(col("is_settled"), "anchor")
        .when(
            col("date") < last_settled_date.over(Window.partitionBy(*FLEET_KEY)),
            "out_of_order",
        )
        .when(is_past_grace_period(latest_arrival, grace_days), "settling")
        .otherwise("pending")
    )
    return deduplicated.withColumn("stage", stage)


def _is_settled() -> Column:
    return col("stage").isin("anchor", "settling")


def detect_breakeven_alerts(merged_state: DataFrame) -> DataFrame:
    """Return the days on which a fleet crossed break-even relative to its previous recorded day.

    Takes the output of :func:`merge_batch_into_state`. Alerts for pending days are flagged
    ``is_provisional``; the rest were finalized by this batch.
    """
    fleet_window = Window.partitionBy(*FLEET_KEY).orderBy("date")
    is_profitable = col("gross_profit_usd") > 0
    crossed_breakeven = is_profitable != lag(is_profitable).over(fleet_window)
    alert = when(crossed_breakeven & is_profitable, "recovered").when(
        crossed_breakeven, "loss"
    )
    return (
        merged_state.filter(col("stage") != "out_of_order")
        .withColumns({"alert": alert, "previous_date": lag("date").over(fleet_window)})
        .dropna(subset="alert")
        .select(*ALERT_COLUMNS, (col("stage") == "pending").alias("is_provisional"))
    )


def get_next_state(merged_state: DataFrame) -> DataFrame:
    """Return the state for the next batch: each fleet's last settled day and its pending days."""
    last_settled_date = F.max(when(_is_settled(), col("date"))).over(
        Window.partitionBy(*FLEET_KEY)
    )
    return (
        merged_state.withColumn("is_settled", col("date").eqNullSafe(last_settled_date))
        .filter(col("is_settled") | (col("stage") == "pending"))
        .select(*STATE_COLUMNS, "is_settled")
    )
