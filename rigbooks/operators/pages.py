"""Aggregate tables for the dashboard pages, computed for all slicer values in one pass."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    expr,
    last_day,
    lit,
    trunc,
    try_divide,
    unix_date,
    year,
)

from rigbooks.functions import measures
from rigbooks.functions.measures import Measure
from rigbooks.functions.numeric import exact_sum, exact_sum_or_zero, percent_of
from rigbooks.functions.periods import (
    calendar_labels,
    month_label,
    month_start,
    quarter_label,
)
from rigbooks.operators.summaries import COST_TYPES
from rigbooks.terms import FLEET_KEY

# Groups of measures that are displayed together.
EXECUTIVE_MEASURES = (
    measures.total_revenue,
    measures.total_cost,
    measures.gross_profit,
    measures.overall_margin_pct,
    measures.total_btc_mined,
    measures.profitable_days,
    measures.avg_btc_price,
    measures.avg_breakeven_price,
)
PROFITABILITY_MEASURES = (
    measures.avg_btc_price,
    measures.avg_breakeven_price,
    measures.breakeven_gap_pct,
    measures.annualized_roi_pct,
    measures.profit_margin_pct,
)
MATRIX_MEASURES = (
    measures.total_revenue,
    measures.total_cost,
    measures.gross_profit,
    measures.profit_margin_pct,
)
COST_MEASURES = (
    measures.total_electricity_cost,
    measures.total_pool_fees,
    measures.total_other_opex,
    measures.total_cost,
    measures.electricity_pct_of_cost,
    measures.cost_per_btc_mined,
)
ENERGY_MEASURES = (
    measures.avg_daily_kwh,
    measures.avg_daily_elec_cost,
    measures.avg_electricity_rate,
    measures.revenue_per_kwh,
)

# Number of months in the years 1 to 9999.
_CALENDAR_MONTH_COUNT = 9999 * 12


def _date_pruning_predicate(ledger: DataFrame, condition: Column | str) -> Column:
    """Convert a filter on calendar labels into a date range predicate that enables file skipping.

    The filter is evaluated against every calendar month. If it references any other ledger
    column, the predicate is always true and nothing is pruned.
    """
    labels = calendar_labels()
    tokens = set(re.findall(r"\w+", str(condition).lower()))
    if tokens & {name.lower() for name in ledger.columns} - labels.keys():
        return lit(True)
    first_day = expr("add_months(DATE '0001-01-01', int(id))")
    months = ledger.sparkSession.range(_CALENDAR_MONTH_COUNT).select(
        first_day.alias("date")
    )
    bounds = unix_date(F.min("date")), unix_date(last_day(F.max("date")))
    min_day, max_day = months.withColumns(labels).filter(condition).agg(*bounds).first()
    return col("date").between(
        *(date_from_unix_date(lit(bound)) for bound in (min_day, max_day))
    )


def evaluate_measures(
    ledger: DataFrame,
    measure_fns: Sequence[Measure],
    group_by: Sequence[str] = (),
    where: Column | str | None = None,
    totals_by: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate measures for each group of master ledger rows.

    Args:
        measure_fns: Functions from :mod:`rigbooks.functions.measures`, or custom measures.
        group_by: Ledger columns, or the labels ``year``, ``month``, ``month_name`` and ``quarter``.
        where: Row filter (slicer) applied before aggregation. It may also reference those labels;
            if it references nothing else, files outside its date range are skipped.
        totals_by: Subset of ``group_by``. Adds total rows with the other grouping columns null.
            Totals are aggregated from the ledger rows, so a mean is not a mean of means.
    """
    df = ledger.withColumns(calendar_labels())
    if where is not None:
        df = df.filter(_date_pruning_predicate(ledger, where)).filter(where)
    grouped = (
        df.groupBy(*group_by)
        if totals_by is None
        else df.groupingSets([group_by, totals_by], *group_by)
    )
    return grouped.agg(*measures.to_agg_columns(*measure_fns))


def dashboard_cards(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Compute the card value of every dashboard measure, with no slicer applied."""
    unique_measures = dict.fromkeys(
        (*EXECUTIVE_MEASURES, *PROFITABILITY_MEASURES, *COST_MEASURES, *ENERGY_MEASURES)
    )
    return evaluate_measures(ledger, list(unique_measures), keys)


def executive_by_year(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Compute the executive measures per year, plus a total row with a null year."""
    return evaluate_measures(
        ledger, EXECUTIVE_MEASURES, [*keys, "year"], totals_by=keys
    )


def profitability_by_quarter(
    ledger: DataFrame, keys: Sequence[str] = FLEET_KEY
) -> DataFrame:
    """Compute the break-even gap, ROI and mean daily margin per quarter."""
    return evaluate_measures(ledger, PROFITABILITY_MEASURES, [*keys, "quarter"])


def monthly_matrix(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Compute revenue, cost, profit and mean daily margin per month, plus a ``Total`` row."""
    label = coalesce(month_label(month_start()), lit("Total")).alias("month_name")
    matrix = evaluate_measures(
        ledger, MATRIX_MEASURES, [*keys, "year", "month"], totals_by=keys
    )
    return matrix.select(*keys, label, *matrix.columns[len(keys) :])


def cost_measures(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Compute cost components and unit costs per year, plus a total row with a null year."""
    return evaluate_measures(ledger, COST_MEASURES, [*keys, "year"], totals_by=keys)


def energy_trend(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Compute average daily energy use, electricity cost, tariff and revenue per kWh by month."""
    return evaluate_measures(ledger, ENERGY_MEASURES, [*keys, "year", "month"])


def cost_mix(ledger: DataFrame, keys: Sequence[str] = FLEET_KEY) -> DataFrame:
    """Compute each cost type's total over the whole period and its share of the combined cost."""
    totals = ledger.groupBy(*keys).agg(
        *(
            exact_sum_or_zero(daily_col).alias(name)
            for name, daily_col in COST_TYPES.items()
        )
    )
    return (
        totals.withColumn("all_types", sum(map(col, COST_TYPES)))
        .unpivot([*keys, "all_types"], list(COST_TYPES), "cost_type", "amount_usd")
        .withColumn("share_pct", percent_of("amount_usd", "all_types"))
        .drop("all_types")
    )


def operator_slicer_totals(ledger: DataFrame) -> DataFrame:
    """Roll up headline measures per operator and for all operators, by quarter, year and overall.

    The ledger is pre-aggregated per fleet and quarter, so only those subtotals feed the six
    grouping sets and the distinct fleet count. This also avoids skew from the largest operator.
    """
    sum_cols = [
        "daily_revenue_usd",
        "total_cost_usd",
        "btc_mined_daily",
        "profit_margin_pct",
    ]
    quarterly_totals = (
        ledger.groupBy(
            "operator_id", "fleet_id", trunc("date", "quarter").alias("start")
        )
        .agg(
            *(exact_sum(name).alias(name) for name in sum_cols),
            count("profit_margin_pct").alias("margins"),
        )
        .withColumns(
            {"year": year("start").cast("string"), "quarter": quarter_label("start")}
        )
    )
    periods = [["quarter"], ["year"], []]
    grouping_sets = periods + [["operator_id", *period] for period in periods]
    metrics = [
        count_distinct("fleet_id").alias("fleets"),
        *measures.to_agg_columns(
            measures.total_revenue,
            measures.total_cost,
            measures.gross_profit,
            measures.total_btc_mined,
            measures.cost_per_btc_mined,
            measures.overall_margin_pct,
        ),
        try_divide(exact_sum("profit_margin_pct"), F.sum("margins")).alias(
            "profit_margin_pct"
        ),
    ]
    totals = quarterly_totals.groupingSets(
        grouping_sets, "operator_id", "year", "quarter"
    ).agg(*metrics)
    period = coalesce("quarter", "year", lit("All")).alias("period")
    return totals.select("operator_id", period, *totals.columns[-len(metrics) :])
