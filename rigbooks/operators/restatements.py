"""Monthly totals that can be updated incrementally when daily rows arrive late or are restated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    struct,
    try_divide,
)

from rigbooks.cluster.distribution import first_row_per_key
from rigbooks.functions.numeric import exact_sum, exact_sum_over, exact_sum_or_zero
from rigbooks.functions.periods import month_index, year_and_month
from rigbooks.operators.subtotals import date_of_min
from rigbooks.terms import FLEET_KEY, FLEET_DAY_KEY

FLEET_MONTH = (*FLEET_KEY, "year", "month")

# Maps each total to the daily column it sums.
AMOUNT_COLUMNS = {
    "total_revenue": "daily_revenue_usd",
    "total_cost": "total_cost_usd",
    "gross_profit": "gross_profit_usd",
}

# Deduplication order: for each fleet and date, keep the row that sorts highest on these columns.
ARRIVAL_ORDER = ("received_at", "entry_id")

# The ledger columns required for the monthly totals, and the schema of those totals.
DAY_COLUMNS = (
    *FLEET_DAY_KEY,
    *ARRIVAL_ORDER,
    *AMOUNT_COLUMNS.values(),
    "is_profitable",
    "breakeven_btc_price",
)
MONTH_SCHEMA = """
    fleet_id bigint, year int, month int, days bigint, total_revenue double, total_cost double,
    gross_profit double, profitable_days bigint, breakeven_sum double, breakeven_days bigint,
    best_profit double, best_day date, worst_profit double, worst_day date, last_date date,
    last_received_at timestamp_ntz, cumulative_profit double
"""


def get_latest_day_versions(ledger: DataFrame) -> DataFrame:
    """Deduplicate the ledger, keeping the latest row for each fleet and date."""
    return first_row_per_key(
        ledger, FLEET_DAY_KEY, [desc(name) for name in ARRIVAL_ORDER]
    )


def aggregate_by_month(daily_df: DataFrame) -> DataFrame:
    """Aggregate :func:`get_latest_day_versions` output by month, with all inputs the KPIs need."""
    profit = col("gross_profit_usd")
    return daily_df.groupBy(*FLEET_KEY, *year_and_month()).agg(
        count("*").alias("days"),
        *(
            exact_sum_or_zero(daily_col).alias(name)
            for name, daily_col in AMOUNT_COLUMNS.items()
        ),
        F.sum("is_profitable").alias("profitable_days"),
        exact_sum("breakeven_btc_price").alias("breakeven_sum"),
        count("breakeven_btc_price").alias("breakeven_days"),
        F.max(profit).alias("best_profit"),
        date_of_min(-profit).alias("best_day"),
        F.min(profit).alias("worst_profit"),
        date_of_min(profit).alias("worst_day"),
        F.max("date").alias("last_date"),
        F.max("received_at").alias("last_received_at"),
    )


def get_months_to_upsert(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge new :func:`aggregate_by_month` rows with the stored ones and return the rows to upsert.

    The result holds each fleet's first new or changed month and all later months, because their
    cumulative profit depends on it.
    """
    versions_df = updates_df.withColumn("is_fresh", lit(True)).unionByName(
        stored_df.select(*updates_df.columns, lit(False).alias("is_fresh"))
    )
    window = Window.partitionBy(*FLEET_KEY).orderBy("year", "month", "is_fresh")
    month = month_index()
    row_struct = struct(*updates_df.columns)
    change_flags = {
        "is_replaced": month.eqNullSafe(lead(month).over(window)),
        "differs": col("is_fresh")
        & ~row_struct.eqNullSafe(lag(row_struct).over(window)),
    }
    cumulative_cols = {
        "cumulative_profit": exact_sum_over("gross_profit", window),
        "is_affected": bool_or("differs").over(window),
    }
    return (
        versions_df.withColumns(change_flags)
        .filter("NOT is_replaced")
        .withColumns(cumulative_cols)
        .filter("is_affected")
        .select(*stored_df.columns)
    )


def lifetime_kpis(monthly_df: DataFrame) -> DataFrame:
    """Compute each fleet's lifetime KPIs using only :func:`aggregate_by_month` output."""
    avg_breakeven = try_divide(exact_sum("breakeven_sum"), F.sum("breakeven_days"))
    return monthly_df.groupBy(*FLEET_KEY).agg(
        F.sum("days").alias("total_days"),
        F.sum("profitable_days").alias("profitable_days"),
        *(exact_sum_or_zero(name).alias(name) for name in AMOUNT_COLUMNS),
        avg_breakeven.alias("avg_breakeven_price"),
        date_of_min(-col("best_profit"), "best_day").alias("best_day"),
        date_of_min(col("worst_profit"), "worst_day").alias("worst_day"),
        F.max("last_date").alias("last_date"),
    )
