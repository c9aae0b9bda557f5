"""Jobs that import the dashboard's five tables and compute the dataset for each visual."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from rigbooks.cluster.concurrency import run_concurrently
from rigbooks.functions.periods import calendar_labels, month_start
from rigbooks.operators import inventory, pages, scenarios, summaries, trends
from rigbooks.sources.files import Outputs, read_csv, replacing
from rigbooks.sources.tables import read_ledger, read_table


def dashboard_tables(ledger: DataFrame, miners: DataFrame) -> dict[str, DataFrame]:
    """Build the dashboard's tables, keyed by the names that its measures reference."""
    return {
        "MiningData": ledger.withColumns(calendar_labels()),
        "MonthlySummary": summaries.monthly_summary(ledger),
        "CostBreakdown": summaries.cost_breakdown(summaries.monthly_aggregates(ledger)),
        "BreakevenScenarios": scenarios.breakeven_sensitivity(ledger),
        "MinerFleet": inventory.miner_inventory(miners),
    }


def export_tables(out: Outputs, tables: dict[str, DataFrame]) -> None:
    """Write each table as CSV under ``export``."""
    export_tasks = (
        partial(out.csv, f"export/{name}", df) for name, df in tables.items()
    )
    run_concurrently(out.spark, *export_tasks)


def import_tables(out: Outputs, schemas: dict[str, StructType]) -> None:
    """Load the CSV exports into the current database, overwriting tables with the same names.

    If any export is missing or incomplete, no table is modified.
    """
    exports = {
        name: read_csv(out.spark, out.path("export", name), schema)
        for name, schema in schemas.items()
    }

    def save_table(name: str) -> None:
        replacing(exports[name]).saveAsTable(
            name, format="parquet", path=out.path("tables", name)
        )

    run_concurrently(out.spark, *(partial(save_table, name) for name in exports))


def _date_column(df: DataFrame) -> Column:
    for name in ("date", "install_date"):
        if name in df.columns:
            return col(name)
    return month_start() if "month" in df.columns else lit(None).cast("date")


def _profile_table(spark: SparkSession, name: str) -> DataFrame:
    df = spark.table(name)
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct("fleet_id").alias("fleets"),
        F.min(_date_column(df)).alias("first_date"),
        F.max(_date_column(df)).alias("last_date"),
    )


def dashboard_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the dashboard's five tables, load them into the catalog and profile each."""
    out = Outputs(spark, out_dir)
    tables = dashboard_tables(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "miners")
    )
    export_tables(out, tables)
    import_tables(out, {name: df.schema for name, df in tables.items()})
    return reduce(
        DataFrame.unionByName, (_profile_table(spark, name) for name in tables)
    )


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measures of all dashboard pages for each fleet, with no slicer applied."""
    return pages.dashboard_cards(read_ledger(spark, data_dir))


def executive_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's KPIs by year and overall."""
    return pages.executive_by_year(read_ledger(spark, data_dir))


def profitability_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's break-even gap, ROI and profit margin by quarter."""
    return pages.profitability_by_quarter(read_ledger(spark, data_dir))


def monthly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's revenue, cost, profit and margin by month, with a total row."""
    return pages.monthly_matrix(read_ledger(spark, data_dir))


def cost_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's cost components and cost per BTC by year and overall."""
    return pages.cost_measures(read_ledger(spark, data_dir))


def cost_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each fleet's costs into electricity, pool fees and other opex."""
    return pages.cost_mix(read_ledger(spark, data_dir))


def energy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's energy use, tariff and revenue per kWh by month."""
    return pages.energy_trend(read_ledger(spark, data_dir))


def operator_slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up KPIs across fleets for every combination of operator, year and quarter."""
    return pages.operator_slicer_totals(read_ledger(spark, data_dir))


def cumulative_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's lifetime and year-to-date cumulative profit by day."""
    return trends.cumulative_profit(read_ledger(spark, data_dir))


def moving_averages_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day moving averages of each fleet's daily revenue and profit."""
    return trends.moving_averages(read_ledger(spark, data_dir))


def revenue_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fleet's monthly revenue with the previous calendar month."""
    return trends.revenue_month_over_month(read_ledger(spark, data_dir))


def revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fleet's monthly and yearly revenue with the same period a year earlier."""
    return trends.revenue_year_over_year(read_ledger(spark, data_dir))


def quarter_time_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's cumulative profit and monthly revenue change within each quarter."""
    return trends.quarter_time_measures(read_ledger(spark, data_dir))


def loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fleet's streaks of unprofitable days and their recovery dates."""
    return trends.loss_streaks(read_ledger(spark, data_dir))


def profit_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fleet's maximum drawdown in cumulative profit, i.e. the cash reserve it needed."""
    return trends.profit_drawdowns(read_ledger(spark, data_dir))
