"""Ledger profiling, consistency checks, price backfills and daily record versioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    desc,
    explode,
    isnull,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from rigbooks.cluster.distribution import (
    first_row_per_key,
    broadcast_or_salted_join,
    top_n_per_key,
)
from rigbooks.functions.numeric import exact_sum_or_zero, to_indicator, rounded
from rigbooks.functions.periods import year_and_month
from rigbooks.operators.daily_model import (
    sum_cost_components,
    with_outcome,
    with_revenue_and_cost,
)
from rigbooks.operators.market import filter_valid_prices
from rigbooks.sources.schemas import DAILY_RECORD_COLUMNS
from rigbooks.terms import FLEET_KEY, FLEET_DAY_KEY, STANDARD_TERMS, MiningTerms

# The version of a daily record that sorts highest on these columns takes precedence. Origins
# compare lexicographically, so "upload" ranks above "ledger".
VERSION_ORDER = ("received_at", "origin", "origin_id", "line_no")

# Rounding error is at most half a cent; the remainder allows for floating-point error.
AUDIT_TOLERANCE = 0.0051

# The daily price and every column derived from it.
PRICE_DEPENDENT_COLUMNS = (
    "btc_price_usd",
    "daily_revenue_usd",
    "pool_fee_usd",
    "opex_other_usd",
    "total_cost_usd",
    "gross_profit_usd",
    "profit_margin_pct",
    "is_profitable",
    "breakeven_btc_price",
    "btc_premium_pct",
    "roi_annualized_pct",
    "revenue_per_kwh",
)

_AUDITED_COLUMNS = (
    "btc_mined_daily",
    "btc_price_usd",
    "daily_revenue_usd",
    "daily_elec_cost_usd",
    "pool_fee_usd",
    "opex_other_usd",
    "total_cost_usd",
    "gross_profit_usd",
)


def ledger_profile(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Return the row count, distinct days, date range and longest gap between dates per key."""
    daily_counts = ledger.groupBy(*keys, "date").count()
    gap_days = datediff(
        "date", lag("date").over(Window.partitionBy(*keys).orderBy("date"))
    )
    return (
        daily_counts.withColumn("step", gap_days)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("step").alias("longest_gap_days"),
        )
    )


def arrival_delays(
    ledger: DataFrame, keys: Sequence[str] = ("operator_id",)
) -> DataFrame:
    """Compute arrival delay quantiles in days, to help decide how long to accept late data.

    Rows are counted per whole day of delay, so the exact quantiles come from a small histogram.
    """
    delay = datediff(to_date("received_at"), "date").alias("delay")
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("delay"))
    total_count = F.sum("count").over(Window.partitionBy(*keys))
    histogram = (
        ledger.groupBy(*keys, delay)
        .count()
        .withColumn("share", cumulative_count / total_count)
    )

    def quantile(probability: float) -> Column:
        return F.min(when(col("share") >= probability, col("delay")))

    return histogram.groupBy(*keys).agg(
        F.sum("count").alias("row_count"),
        quantile(0.5).alias("median_delay_days"),
        quantile(0.95).alias("p95_delay_days"),
        quantile(0.99).alias("p99_delay_days"),
        F.max("delay").alias("max_delay_days"),
    )


def latest_days(
    ledger: DataFrame, keys: Sequence[str] = FLEET_KEY, count: int = 5
) -> DataFrame:
    """Return the latest ``count`` rows per key, ranked by descending date, then ``entry_id``."""
    return top_n_per_key(ledger, keys, [desc("date"), desc("entry_id")], count).select(
        *keys,
        "position",
        "entry_id",
        "date",
        "btc_price_usd",
        "daily_revenue_usd",
        "total_cost_usd",
        "gross_profit_usd",
        "breakeven_btc_price",
    )


def _finding_struct(
    rule: str, booked: Column | None = None, expected: Column | None = None
) -> Column:
    return struct(
        lit(rule).alias("rule"),
        lit(booked).cast("double").alias("booked"),
        lit(expected).cast("double").alias("expected"),
    )


def _row_level_findings(ledger: DataFrame, terms: MiningTerms) -> DataFrame:
    revenue = col("daily_revenue_usd")
    profit = col("gross_profit_usd")
    rules = {
        "revenue": (revenue, col("btc_mined_daily") * col("btc_price_usd")),
        "pool_fee": (col("pool_fee_usd"), revenue * terms.pool_rate),
        "other_opex": (col("opex_other_usd"), revenue * terms.other_rate),
        "total_cost": (col("total_cost_usd"), sum_cost_components()),
        "profit": (profit, revenue - col("total_cost_usd")),
        "flag": (col("is_profitable"), to_indicator(profit > 0)),
    }
    findings = [
        when(
            F.abs(booked - expected) > AUDIT_TOLERANCE,
            _finding_struct(rule, booked, expected),
        )
        for rule, (booked, expected) in rules.items()
    ]
    findings.append(
        when(isnull(sum(map(col, _AUDITED_COLUMNS))), _finding_struct("missing_value"))
    )
    check_results = ledger.select(
        "entry_id", *FLEET_DAY_KEY, explode(array(*findings)).alias("finding")
    )
    return check_results.filter(col("finding").isNotNull())


def _duplicate_day_findings(ledger: DataFrame) -> DataFrame:
    duplicate_days = (
        ledger.groupBy(*FLEET_DAY_KEY)
        .agg(F.min("entry_id").alias("first_entry"), F.count("*").alias("entries"))
        .filter(col("entries") > 1)
    )
    return (
        broadcast_or_salted_join(ledger, duplicate_days, FLEET_DAY_KEY, ["entry_id"])
        .filter(col("entry_id") > col("first_entry"))
        .select(
            "entry_id", *FLEET_DAY_KEY, _finding_struct("repeated_day").alias("finding")
        )
    )


def ledger_audit(ledger: DataFrame, terms: MiningTerms = STANDARD_TERMS) -> DataFrame:
    """Validate ledger entries against the daily model and return one row per rule violation.

    Each amount is checked against the booked amounts it is derived from, so a bad edit is reported
    where it was made instead of cascading through the whole row.
    """
    findings = _row_level_findings(ledger, terms).unionByName(
        _duplicate_day_findings(ledger)
    )
    return findings.select(
        "entry_id", "finding.rule", *FLEET_DAY_KEY, "finding.booked", "finding.expected"
    )


def backfill_prices(
    ledger: DataFrame, prices: DataFrame, terms: MiningTerms = STANDARD_TERMS
) -> DataFrame:
    """Backfill null or non-positive prices by date and recompute the price-dependent columns.

    The ``status`` is ``filled`` for backfilled rows, ``booked`` for rows that already have a price
    and ``unpriced`` if no stored price exists. The last two keep their original values. The
    backfill is idempotent apart from ``status``.
    """
    stored_prices = filter_valid_prices(prices).withColumnRenamed(
        "btc_price_usd", "stored_price"
    )
    status = (
        when(col("btc_price_usd") > 0, "booked")
        .when(col("stored_price").isNotNull(), "filled")
        .otherwise("unpriced")
    )
    recomputed = (
        broadcast_or_salted_join(ledger, stored_prices, ["date"], ["entry_id"], "left")
        .withColumns({"status": status, "as_booked": struct(*PRICE_DEPENDENT_COLUMNS)})
        .withColumn("btc_price_usd", col("stored_price"))
        .transform(with_revenue_and_cost, terms)
        .transform(with_outcome)
    )
    is_filled = col("status") == "filled"
    original_values = col("as_booked")
    final_columns = {
        name: when(is_filled, col(name)).otherwise(original_values[name])
        for name in PRICE_DEPENDENT_COLUMNS
    }
    return recomputed.withColumns(final_columns).select(
        *ledger.drop("status").columns, "status"
    )


def _to_versions(records: DataFrame, origin: str, origin_id_col: str) -> DataFrame:
    labelled = records.withColumns(
        {"origin": lit(origin), "origin_id": col(origin_id_col)}
    )
    return labelled.select("fleet_id", *DAILY_RECORD_COLUMNS, *VERSION_ORDER)


def ledger_to_versions(ledger: DataFrame) -> DataFrame:
    """Convert ledger rows to the versioned daily record schema."""
    return _to_versions(ledger.withColumn("line_no", lit(0)), "ledger", "entry_id")


def uploads_to_versions(upload_lines: DataFrame) -> DataFrame:
    """Convert accepted upload lines to the versioned daily record schema."""
    return _to_versions(upload_lines, "upload", "upload_id")


def upload_restatements(ledger: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """Preview an upload merge: added days, restated days and profit change per fleet and month."""
    newest_first = [desc(name) for name in VERSION_ORDER]
    version_key = struct(*VERSION_ORDER)
    latest_uploaded = first_row_per_key(
        uploads_to_versions(upload_lines), FLEET_DAY_KEY, newest_first
    )
    latest_booked = first_row_per_key(
        ledger_to_versions(ledger), FLEET_DAY_KEY, newest_first
    ).select(
        *FLEET_DAY_KEY,
        version_key.alias("booked_rank"),
        col("gross_profit_usd").alias("booked_profit"),
    )
    is_new = col("booked_rank").isNull()
    profit_before = exact_sum_or_zero("booked_profit")
    profit_after = exact_sum_or_zero("gross_profit_usd")
    return (
        latest_uploaded.join(latest_booked, list(FLEET_DAY_KEY), "left")
        .filter(is_new | (version_key > col("booked_rank")))
        .groupBy(*FLEET_KEY, *year_and_month())
        .agg(
            count_if(is_new).alias("added_days"),
            count_if(~is_new).alias("restated_days"),
            profit_before.alias("booked_profit"),
            profit_after.alias("uploaded_profit"),
            rounded(profit_after - profit_before).alias("profit_change"),
        )
    )
