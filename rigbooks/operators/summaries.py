"""Published ledger summaries: KPIs, monthly totals, cost breakdowns and price bands.

Rows are not deduplicated, so "days" is a row count and a duplicated day counts twice. Nulls are
ignored. A sum of no values is 0, while a mean of no values and a ratio with a zero or null
denominator are null.

Each summary also accepts :mod:`rigbooks.operators.subtotals` in place of ledger rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    format_string,
    last,
    lit,
    min_by,
    struct,
    trunc,
    try_add,
    try_divide,
    when,
)

from rigbooks.cluster.distribution import join_aggregate, top_n_per_key
from rigbooks.functions.numeric import (
    exact_sum_over,
    exact_sum_or_zero,
    percent_of,
    percent_above,
    divide_or_zero,
    rounded,
)
from rigbooks.functions.periods import month_label, month_start, year_and_month
from rigbooks.operators.subtotals import BAND_WIDTH_USD, get_aggregates
from rigbooks.terms import FLEET_KEY

# Maps each cost type to its daily ledger column.
COST_TYPES = {
    "electricity": "daily_elec_cost_usd",
    "pool_fees": "pool_fee_usd",
    "other_opex": "opex_other_usd",
}

# Decimal places for the monthly aggregates. Unlisted columns are not rounded.
_MONTHLY_DECIMAL_PLACES = {
    "total_revenue": 2,
    "total_cost": 2,
    "elec_cost": 2,
    "pool_fees": 2,
    "gross_profit": 2,
    "btc_mined": 6,
    "avg_btc_price": 2,
    "max_btc_price": 2,
    "min_btc_price": 2,
    "avg_breakeven": 2,
    "avg_roi": 1,
    "total_kwh": 0,
}


def _profitability_rate() -> Column:
    return rounded(percent_of("profitable_days", "days"), 1)


def period_totals(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Compute totals, means and ratios over the whole period. The margin is a ratio of sums."""
    aggs = get_aggregates(ledger)
    days = aggs.days()
    profitable_days = aggs.profitable_days()
    revenue = exact_sum_or_zero("daily_revenue_usd")
    profit = exact_sum_or_zero("gross_profit_usd")
    avg_price = aggs.mean("btc_price_usd")
    avg_breakeven = aggs.mean("breakeven_btc_price")
    return ledger.groupBy(*keys).agg(
        concat_ws(" to ", F.min("date"), aggs.last_date()).alias("period"),
        days.alias("total_days"),
        profitable_days.alias("profitable_days"),
        (days - profitable_days).alias("unprofitable_days"),
        rounded(percent_of(profitable_days, days), 1).alias("profitability_rate"),
        rounded(revenue).alias("total_revenue_usd"),
        rounded(exact_sum_or_zero("total_cost_usd")).alias("total_cost_usd"),
        rounded(profit).alias("gross_profit_usd"),
        rounded(exact_sum_or_zero("btc_mined_daily"), 6).alias("total_btc_mined"),
        rounded(divide_or_zero(profit, revenue) * 100).alias("avg_profit_margin_pct"),
        rounded(avg_price).alias("avg_btc_price_usd"),
        rounded(avg_breakeven).alias("avg_breakeven_price"),
        rounded(percent_above(avg_price, avg_breakeven), 1).alias("breakeven_gap_pct"),
        rounded(aggs.mean("roi_annualized_pct"), 1).alias("avg_annualized_roi"),
        rounded(aggs.mean("revenue_per_kwh"), 4).alias("avg_revenue_per_kwh"),
    )


def extreme_days(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Find the days with the highest and lowest profit and price. Ties go to the earliest date."""
    aggs = get_aggregates(ledger)
    max_profit, max_profit_date = aggs.highest("gross_profit_usd")
    min_profit, min_profit_date = aggs.lowest("gross_profit_usd")
    max_price, max_price_date = aggs.highest("btc_price_usd")
    min_price, min_price_date = aggs.lowest("btc_price_usd")
    return ledger.groupBy(*keys).agg(
        max_profit_date.alias("best_day"),
        rounded(max_profit).alias("best_day_profit"),
        min_profit_date.alias("worst_day"),
        rounded(min_profit).alias("worst_day_profit"),
        rounded(max_price).alias("peak_btc_price"),
        max_price_date.alias("peak_price_date"),
        rounded(min_price).alias("lowest_btc_price"),
        min_price_date.alias("lowest_price_date"),
    )


def kpi_summary(
    ledger: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
    band_subtotals: DataFrame | None = None,
) -> DataFrame:
    """Join :func:`period_totals` and :func:`extreme_days` into one KPI row per key.

    Tie-breaking forces a sort-based aggregation. Running it separately sorts three columns instead
    of ten, which is twice as fast despite the second scan. Monthly subtotals lack the extreme
    days, so pass the price band subtotals as ``band_subtotals`` when using them.
    """
    extremes_df = extreme_days(
        ledger if band_subtotals is None else band_subtotals, keys
    )
    kpis_df = join_aggregate(period_totals(ledger, keys), extremes_df, keys)
    return kpis_df.filter(col("total_days") > 0)


def monthly_aggregates(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Compute unrounded sums and means per month.

    For compatibility with existing dashboards, ``avg_difficulty`` holds the mean network hashrate.
    """
    aggs = get_aggregates(ledger)
    return ledger.groupBy(*keys, *year_and_month()).agg(
        aggs.days().alias("days"),
        aggs.profitable_days().alias("profitable_days"),
        exact_sum_or_zero("daily_revenue_usd").alias("total_revenue"),
        exact_sum_or_zero("total_cost_usd").alias("total_cost"),
        exact_sum_or_zero("daily_elec_cost_usd").alias("elec_cost"),
        exact_sum_or_zero("pool_fee_usd").alias("pool_fees"),
        exact_sum_or_zero("opex_other_usd").alias("other_opex"),
        exact_sum_or_zero("gross_profit_usd").alias("gross_profit"),
        exact_sum_or_zero("btc_mined_daily").alias("btc_mined"),
        aggs.mean("btc_price_usd").alias("avg_btc_price"),
        aggs.highest("btc_price_usd").value.alias("max_btc_price"),
        aggs.lowest("btc_price_usd").value.alias("min_btc_price"),
        aggs.mean("breakeven_btc_price").alias("avg_breakeven"),
        aggs.mean("fleet_hashrate_ths").alias("avg_hashrate"),
        aggs.mean("network_hashrate_ths").alias("avg_difficulty"),
        aggs.mean("roi_annualized_pct").alias("avg_roi"),
        exact_sum_or_zero("daily_power_kwh").alias("total_kwh"),
        aggs.mean("revenue_per_kwh").alias("avg_rev_kwh"),
    )


def _monthly_ratios() -> dict[str, Column]:
    return {
        "profit_margin_pct": rounded(percent_of("gross_profit", "total_revenue")),
        "profitability_rate_pct": _profitability_rate(),
        "elec_pct_of_cost": rounded(percent_of("elec_cost", "total_cost"), 1),
        "cost_per_btc": rounded(try_divide("total_cost", "btc_mined")),
        "revenue_per_btc": rounded(try_divide("total_revenue", "btc_mined")),
        "breakeven_gap_pct": rounded(
            percent_above("avg_btc_price", "avg_breakeven"), 1
        ),
    }


def _monthly_trends(keys: Sequence[str]) -> dict[str, Column]:
    month_window = Window.partitionBy(*keys).orderBy("year", "month")
    cumulative_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = month_window.rowsBetween(Window.unboundedPreceding, -1)

    def pct_change(col_name: str) -> Column:
        last_non_null = last(col_name, ignorenulls=True)
        ratio = try_divide(
            last_non_null.over(cumulative_window), last_non_null.over(preceding_window)
        )
        return rounded((ratio - 1) * 100, 1)

    return {
        "revenue_mom_pct": pct_change("total_revenue"),
        "profit_mom_pct": pct_change("gross_profit"),
        "price_mom_pct": pct_change("avg_btc_price"),
        "cumulative_profit": rounded(exact_sum_over("gross_profit", cumulative_window)),
        "cumulative_revenue": rounded(
            exact_sum_over("total_revenue", cumulative_window)
        ),
    }


def monthly_summary(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Compute monthly totals, ratios, percent changes and running totals from unrounded values.

    Percent changes compare against the previous month with data, regardless of any gap. They use
    a plain ratio, so a loss that halves is reported as -50%.
    """
    monthly_df = monthly_aggregates(ledger, keys)
    if keys:
        # Range partitioning lets the windows and any later sort by key share a single shuffle.
        monthly_df = monthly_df.repartitionByRange(*keys)
    month_keys = [*keys, "year", "month"]
    derived_cols = _monthly_ratios() | _monthly_trends(keys)
    return (
        monthly_df.withColumns(
            derived_cols | {"month_name": month_label(month_start())}
        )
        .withColumns(
            {
                name: rounded(name, places)
                for name, places in _MONTHLY_DECIMAL_PLACES.items()
            }
        )
        .select(
            *month_keys,
            "month_name",
            *monthly_df.columns[len(month_keys) :],
            *derived_cols,
        )
    )


def extreme_months(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Find the best and worst months by profit, with margins. Ties go to the earliest month."""
    profit = exact_sum_or_zero("gross_profit_usd")
    monthly_df = ledger.groupBy(*keys, trunc("date", "month").alias("start")).agg(
        rounded(profit).alias("profit"),
        rounded(percent_of(profit, exact_sum_or_zero("daily_revenue_usd"))).alias(
            "margin_pct"
        ),
    )
    output_cols = {
        "month": month_label("start"),
        "profit": "profit",
        "margin_pct": "margin_pct",
    }
    sort_keys = {
        "best": struct(-col("profit"), "start"),
        "worst": struct("profit", "start"),
    }
    return monthly_df.groupBy(*keys).agg(
        *(
            min_by(column, sort_key).alias(f"{prefix}_{name}")
            for prefix, sort_key in sort_keys.items()
            for name, column in output_cols.items()
        )
    )


def cost_breakdown(monthly_df: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Compute costs and their shares by type from :func:`monthly_aggregates` or a monthly summary.

    The shares may not sum to 100, because a day can have an electricity cost but a null total.
    """
    amounts = {
        "electricity": rounded("elec_cost"),
        "pool_fees": rounded("pool_fees"),
        "other_opex": rounded("other_opex"),
        "total_cost": rounded("total_cost"),
        "revenue": rounded("total_revenue"),
    }
    return monthly_df.withColumns(amounts).select(
        *keys,
        month_label(month_start()).alias("month_name"),
        *amounts,
        "year",
        "month",
        rounded(percent_of("electricity", "total_cost"), 1).alias("elec_pct"),
        rounded(percent_of("pool_fees", "total_cost"), 1).alias("pool_pct"),
        rounded(percent_of("other_opex", "total_cost"), 1).alias("other_pct"),
    )


def cost_breakdown_long(
    costs_df: DataFrame, keys: Sequence[str] = FLEET_KEY
) -> DataFrame:
    """Unpivot :func:`cost_breakdown` output to one row per month and cost type."""
    id_cols = [*keys, "month_name", "year", "month"]
    return costs_df.unpivot(id_cols, list(COST_TYPES), "cost_type", "amount_usd")


def profitability_bands(
    ledger: DataFrame, keys: Sequence[str] = FLEET_KEY, width: int = BAND_WIDTH_USD
) -> DataFrame:
    """Compute the profitability rate and average profit metrics for each BTC price band.

    Bands include their lower bound and exclude their upper bound. Days with a null price form a
    separate band with a null bound and label. The margin is the mean of the daily margins.
    """
    if width <= 0:
        raise ValueError(f"The band width must be positive, not {width}.")
    aggs = get_aggregates(ledger)
    agg_exprs = {
        "days": aggs.days(),
        "profitable_days": aggs.profitable_days(),
        "avg_profit": rounded(aggs.mean("gross_profit_usd")),
        "avg_margin": rounded(aggs.mean("profit_margin_pct")),
        "avg_breakeven": rounded(aggs.mean("breakeven_btc_price")),
        "avg_roi": rounded(aggs.mean("roi_annualized_pct"), 1),
    }
    bands_df = ledger.groupBy(*keys, aggs.price_band(width).alias("price_band")).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    upper_bound = try_add("price_band", lit(width))
    label = when(
        upper_bound.isNotNull(), format_string("$%,d–$%,d", "price_band", upper_bound)
    )
    return bands_df.select(
        *keys,
        "price_band",
        label.alias("price_band_label"),
        *agg_exprs,
        _profitability_rate().alias("profitability_rate_pct"),
    )


def top_price_bands(
    bands_df: DataFrame, keys: Sequence[str] = FLEET_KEY, n: int = 3
) -> DataFrame:
    """Return the top ``n`` :func:`profitability_bands` by daily profit. Ties go to the lower band."""
    valid_df = bands_df.dropna(subset=["price_band", "avg_profit"])
    return top_n_per_key(valid_df, keys, [desc("avg_profit"), "price_band"], n).select(
        *keys,
        "position",
        "price_band",
        "price_band_label",
        "avg_profit",
        "avg_margin",
        "profitability_rate_pct",
    )
