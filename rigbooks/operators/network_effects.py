"""Impact of rising network difficulty, halvings and alternative reward schedules on earnings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    exp,
    explode,
    lit,
    log,
    sequence,
    try_divide,
    unix_date,
    when,
)

from rigbooks.cluster.distribution import (
    first_row_per_key,
    broadcast_or_salted_join,
    join_aggregate,
)
from rigbooks.cluster.running import with_slice_index
from rigbooks.functions import measures
from rigbooks.functions.numeric import (
    all_positive,
    exact_sum_or_zero,
    percent_of,
    percent_above,
    rounded,
)
from rigbooks.functions.periods import month_index, year_and_month
from rigbooks.operators.subtotals import get_aggregates
from rigbooks.terms import FLEET_KEY, HALVING_2024

# Labels for the periods before and after the 2024 halving. The second also covers later halvings.
HALVING_LABELS = ("Pre-Halving (6.25 BTC)", "Post-Halving (3.125 BTC)")

# Maps each index name to its source column.
_INDEX_COLUMNS = {
    "difficulty_index": "difficulty",
    "hashrate_index": "network_hashrate_ths",
    "revenue_index": "daily_revenue_usd",
    "revenue_vs_price": "btc_price_usd",
}

# Maps each revenue factor to its source column and its exponent in the revenue formula.
_REVENUE_FACTORS = {
    "price_factor": ("btc_price_usd", 1),
    "difficulty_factor": ("difficulty", -1),
    "reward_factor": ("block_reward_btc", 1),
    "hashrate_factor": ("fleet_hashrate_ths", 1),
}


def difficulty_impact(
    ledger: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
    row_id: Sequence[str] = ("entry_id",),
    subtotals: DataFrame | None = None,
) -> DataFrame:
    """Rebase network metrics, revenue and price to 100 on the first day.

    ``difficulty_drag`` is the revenue index minus the price index, so it also reflects halvings.
    A zero or null base value makes the whole index null. The ``row_id`` columns are passed through
    and break ties on the first day; without them, the row with the lowest difficulty is used.
    Passing precomputed price band ``subtotals`` saves a ledger scan.
    """
    base_source = ledger if subtotals is None else subtotals
    first_row = get_aggregates(base_source).opening(row_id)
    base_values = base_source.groupBy(*keys).agg(
        *(
            first_row[column].alias(f"base_{column}")
            for column in _INDEX_COLUMNS.values()
        )
    )
    indexes = {
        name: rounded(percent_of(column, f"base_{column}"))
        for name, column in _INDEX_COLUMNS.items()
    }
    if keys:
        joined = broadcast_or_salted_join(ledger, base_values, keys, ["date", *row_id])
    else:
        joined = join_aggregate(ledger, base_values, keys)
    return joined.withColumns(indexes).select(
        *row_id,
        *keys,
        "date",
        "btc_price_usd",
        "difficulty",
        "network_hashrate_ths",
        *indexes,
        rounded(col("revenue_index") - col("revenue_vs_price")).alias(
            "difficulty_drag"
        ),
        rounded(try_divide("btc_mined_daily", "fleet_hashrate_ths"), 10).alias(
            "btc_per_ths"
        ),
        "btc_mined_daily",
        "daily_revenue_usd",
    )


def revenue_attribution(
    ledger: DataFrame, keys: Sequence[str] = FLEET_KEY
) -> DataFrame:
    """Decompose the month-over-month change in daily revenue into multiplicative factors.

    Revenue is a product of the factors, so its geometric mean is the product of their geometric
    means. The residual is ``other_factor``, which stays near 1 if the ledger is consistent.
    """
    columns = [
        "daily_revenue_usd",
        *(column for column, _ in _REVENUE_FACTORS.values()),
    ]
    monthly_log_means = (
        ledger.filter(all_positive(*columns))
        .groupBy(*keys, *year_and_month())
        .agg(*(avg(log(column)).alias(column) for column in columns))
    )
    prev_month_window = (
        Window.partitionBy(*keys).orderBy(month_index()).rangeBetween(-1, -1)
    )
    factors = {
        name: exp((col(column) - F.max(column).over(prev_month_window)) * exponent)
        for name, (column, exponent) in {
            "revenue_factor": (columns[0], 1),
            **_REVENUE_FACTORS,
        }.items()
    }
    residual = try_divide("revenue_factor", math.prod(map(col, _REVENUE_FACTORS)))
    return (
        monthly_log_means.withColumns(factors)
        .filter(col("revenue_factor").isNotNull())
        .select(*keys, "year", "month", *factors, residual.alias("other_factor"))
    )


def halving_comparison(
    ledger: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
    event_date: date = HALVING_2024,
    labels: tuple[str, str] = HALVING_LABELS,
) -> DataFrame:
    """Compare daily averages before ``event_date`` with those on or after it.

    A period with no rows is omitted. If ``event_date`` is the 2024 halving or the first of a
    month, the monthly subtotals can be passed in place of the ledger.
    """
    aggregates = get_aggregates(ledger)
    profitable_ratio = try_divide(
        aggregates.profitable_days(), aggregates.count("is_profitable")
    )
    metrics = {
        "days": aggregates.days(),
        "avg_daily_revenue": rounded(aggregates.mean("daily_revenue_usd")),
        "avg_daily_cost": rounded(aggregates.mean("total_cost_usd")),
        "avg_daily_profit": rounded(aggregates.mean("gross_profit_usd")),
        "avg_margin_pct": rounded(aggregates.mean("profit_margin_pct")),
        "avg_btc_price": rounded(aggregates.mean("btc_price_usd")),
        "avg_btc_mined": rounded(aggregates.mean("btc_mined_daily"), 6),
        "avg_breakeven_price": rounded(aggregates.mean("breakeven_btc_price")),
        "profitability_rate": rounded(profitable_ratio * 100, 1),
        "block_reward": rounded(aggregates.mean("block_reward_btc"), 4),
    }
    period_metrics = (
        ledger.filter(col("date").isNotNull())
        .groupBy(*keys, (col("date") < lit(event_date)).alias("is_before"))
        .agg(*(value.alias(name) for name, value in metrics.items()))
    )
    period = when(col("is_before"), labels[0]).otherwise(labels[1])
    return period_metrics.select(*keys, period.alias("period"), *metrics)


def halving_revenue_change(
    comparison: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
    labels: tuple[str, str] = HALVING_LABELS,
) -> DataFrame:
    """Compute the change in daily revenue for keys with both :func:`halving_comparison` periods."""
    pre_revenue, post_revenue = (
        F.max(when(col("period") == label, col("avg_daily_revenue")))
        for label in labels
    )
    changes = comparison.groupBy(*keys).agg(
        pre_revenue.alias("pre_avg_revenue"),
        post_revenue.alias("post_avg_revenue"),
        rounded(percent_above(post_revenue, pre_revenue), 1).alias(
            "revenue_change_pct"
        ),
        count("*").alias("sides"),
    )
    return changes.filter(col("sides") == len(labels)).drop("sides")


def halving_projection(
    ledger: DataFrame, keys: Sequence[str] = FLEET_KEY, reward_factor: float = 0.5
) -> DataFrame:
    """Project the break-even price and gap for a scaled block reward, holding costs constant."""
    projected_breakeven = try_divide("avg_breakeven_price", lit(reward_factor))
    return (
        ledger.groupBy(*keys)
        .agg(
            *measures.to_agg_columns(
                measures.avg_btc_price, measures.avg_breakeven_price
            )
        )
        .withColumn("projected_breakeven_price", projected_breakeven)
        .withColumn(
            "projected_gap_pct", percent_above("avg_btc_price", projected_breakeven)
        )
    )


def _rewards_by_interval(schedules: DataFrame, boundaries: Sequence[int]) -> DataFrame:
    """Return the reward per schedule and interval between boundaries; null if no era covers it."""
    first_day = coalesce(unix_date("valid_from"), lit(-math.inf))
    last_day = coalesce(unix_date("valid_to") - 1, lit(math.inf))
    eras = with_slice_index(
        with_slice_index(schedules, first_day, boundaries, "first"),
        last_day,
        boundaries,
        "last",
    )
    first, last = col("first"), col("last")
    candidates = eras.filter(first <= last).withColumn(
        "span", explode(sequence(first, last))
    )
    effective_eras = first_row_per_key(
        candidates, ["schedule", "span"], [desc("valid_from"), "block_reward_btc"]
    )
    interval_index = explode(sequence(lit(0), lit(len(boundaries))))
    intervals = (
        schedules.select("schedule").distinct().withColumn("span", interval_index)
    )
    return intervals.join(effective_eras, ["schedule", "span"], "left").select(
        "schedule", "span", col("block_reward_btc").alias("reward")
    )


def reward_schedule_revenue(
    ledger: DataFrame, schedules: DataFrame, keys: Sequence[str] = FLEET_KEY
) -> DataFrame:
    """Recompute revenue from the ledger's expected blocks under each block reward schedule.

    An era is the half-open interval ``[valid_from, valid_to)``, and a null bound is unbounded.
    Where eras overlap, the latest start takes precedence, then the lowest reward.

    Rewards are constant between consecutive era boundaries, so the ledger is pre-aggregated per
    interval before the join with the schedules. The boundaries are distinct dates, so the calendar
    limits how many are collected to the driver.
    """
    era_bounds = schedules.select(
        explode(array("valid_from", "valid_to")).alias("bound")
    )
    boundaries = sorted(era_bounds.agg(collect_set(unix_date("bound"))).first()[0])
    blocks = col("blocks_per_day_expected")
    interval_totals = (
        with_slice_index(ledger, unix_date("date"), boundaries, "span")
        .groupBy(*keys, "span")
        .agg(
            count("*").alias("days"),
            F.sum(blocks).alias("blocks"),
            F.sum(blocks * col("btc_price_usd")).alias("priced_blocks"),
            exact_sum_or_zero("daily_revenue_usd").alias("booked"),
        )
    )
    reward = col("reward")
    amounts = {
        "btc_mined": col("blocks") * reward,
        "revenue": col("priced_blocks") * reward,
        "booked_revenue": when(reward.isNotNull(), col("booked")),
    }
    return (
        broadcast_or_salted_join(
            interval_totals,
            _rewards_by_interval(schedules, boundaries),
            ["span"],
            [*keys, "span"],
        )
        .withColumns(amounts)
        .groupBy(*keys, "schedule")
        .agg(
            F.sum(when(reward.isNotNull(), col("days")).otherwise(0)).alias(
                "covered_days"
            ),
            F.sum(when(reward.isNull(), col("days")).otherwise(0)).alias(
                "uncovered_days"
            ),
            *(exact_sum_or_zero(name).alias(name) for name in amounts),
        )
    )
