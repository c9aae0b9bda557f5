"""Analysis jobs: the published summaries of the ledger, one by one or all together."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rigbooks.cluster.concurrency import run_concurrently
from rigbooks.cluster.folders import staging
from rigbooks.functions.numeric import as_column, exact_sum_or_zero
from rigbooks.operators import network_effects, reports, scenarios, subtotals, summaries
from rigbooks.plans import upkeep
from rigbooks.sources.files import Outputs
from rigbooks.sources.tables import read_ledger, read_master_files
from rigbooks.terms import FLEET_KEY

# Each output, and the column whose sum a reader can reconcile with the ledger.
CONTROL_COLUMNS = {
    "kpi_summary": "total_revenue_usd",
    "monthly_summary": "total_revenue",
    "profitability_bands": "days",
    "cost_breakdown": "total_cost",
    "cost_breakdown_long": "amount_usd",
    "difficulty_impact": "daily_revenue_usd",
    "halving_comparison": "days",
    "breakeven_sensitivity": "is_profitable",
}


class AnalysisPublisher:
    """Publishes the analyses of one set of master rows, each in its own format and order.

    Args:
        keys: The columns that tell fleets apart; none if the rows are all one fleet's.
        row_id: The columns that identify a master row, if there are any.
        months: The master rows' subtotals by month, to be read in their place where possible.
        bands: Their subtotals by price band, likewise.
    """

    def __init__(
        self,
        master: DataFrame,
        out_dir: str | None = None,
        keys: Sequence[str] = FLEET_KEY,
        row_id: Sequence[str] = ("entry_id",),
        months: DataFrame | None = None,
        bands: DataFrame | None = None,
    ) -> None:
        self.master = master
        self.months = master if months is None else months
        self.bands = master if bands is None else bands
        self.out = Outputs(master.sparkSession, out_dir)
        self.keys = keys
        self.row_id = row_id

    def kpi_summary(self) -> DataFrame:
        """Publish the headline figures as JSON."""
        figures = summaries.kpi_summary(self.months, self.keys, self.bands)
        return self.out.json("kpi_summary", figures)

    def monthly_summary(self) -> DataFrame:
        """Publish the monthly summary as CSV, in month order."""
        months = summaries.monthly_summary(self.months, self.keys)
        return self.out.csv("monthly_summary", months, [*self.keys, "year", "month"])

    def profitability_bands(self) -> DataFrame:
        """Publish the price bands as CSV, in price order."""
        bands = summaries.profitability_bands(self.bands, self.keys)
        return self.out.csv("profitability_bands", bands, [*self.keys, "price_band"])

    def _costs(self) -> DataFrame:
        months = summaries.monthly_aggregates(self.months, self.keys)
        return summaries.cost_breakdown(months, self.keys)

    def cost_breakdown(self) -> DataFrame:
        """Publish the monthly costs as CSV, in month order."""
        return self.out.csv(
            "cost_breakdown", self._costs(), [*self.keys, "year", "month"]
        )

    def cost_breakdown_long(self) -> DataFrame:
        """Publish the monthly costs as CSV, in long form."""
        costs = summaries.cost_breakdown_long(self._costs(), self.keys)
        return self.out.csv("cost_breakdown_long", costs)

    def difficulty_impact(self) -> DataFrame:
        """Publish the daily indices as CSV, in date order."""
        days = network_effects.difficulty_impact(
            self.master, self.keys, self.row_id, self.bands
        )
        if self.months is self.master:
            return self.out.csv(
                "difficulty_impact", days, [*self.keys, "date", *self.row_id]
            )
        days = subtotals.range_sort_by_date(days, self.months, self.keys, self.row_id)
        return self.out.csv("difficulty_impact", days)

    def halving_comparison(self) -> DataFrame:
        """Publish the two sides of the halving as CSV."""
        sides = network_effects.halving_comparison(self.months, self.keys)
        return self.out.csv("halving_comparison", sides)

    def breakeven_sensitivity(self) -> DataFrame:
        """Publish the grid of prices and tariffs as CSV."""
        grid = scenarios.breakeven_sensitivity(self.months, self.keys)
        return self.out.csv("breakeven_sensitivity", grid)

    def reports(
        self, kpis: DataFrame, comparison: DataFrame, bands: DataFrame
    ) -> DataFrame:
        """Publish the reports as a table to look them up in, and as plain text in key order."""
        rendered = reports.fleet_reports(kpis, comparison, bands, self.keys)
        stored = self.out.parquet("reports", rendered)
        self.out.text(
            "reports_text", stored.orderBy(*self.keys, "report").select("report")
        )
        return stored

    def everything(self) -> dict[str, DataFrame]:
        """Publish the eight tables and the reports, and return them by name as they were written.

        The master rows are scanned twice for their subtotals, from which all but the daily indices
        follow. Those take a third scan, and get the ranges of their sort from the subtotals.
        """
        spark = self.out.spark
        with staging(spark) as stage:
            months, bands = run_concurrently(
                spark,
                lambda: stage(subtotals.subtotal_by_month(self.master, self.keys)),
                lambda: stage(
                    subtotals.subtotal_by_price_band(
                        self.master, self.keys, self.row_id
                    )
                ),
            )
            of = AnalysisPublisher(
                self.master, self.out.folder, self.keys, self.row_id, months, bands
            )

            def reported_tables() -> dict[str, DataFrame]:
                steps = (of.kpi_summary, of.halving_comparison, of.profitability_bands)
                tables = dict(
                    zip(
                        (step.__name__ for step in steps),
                        run_concurrently(spark, *steps),
                    )
                )
                return tables | {"fleet_reports": of.reports(*tables.values())}

            others = (
                of.difficulty_impact,
                of.monthly_summary,
                of.cost_breakdown,
                of.cost_breakdown_long,
                of.breakeven_sensitivity,
            )
            reported, *tables = run_concurrently(spark, reported_tables, *others)
        return reported | dict(zip((step.__name__ for step in others), tables))


def control_totals(
    tables: Mapping[str, DataFrame],
    keys: Sequence[str] = FLEET_KEY,
    controls: Mapping[str, Column | str] = CONTROL_COLUMNS,
) -> DataFrame:
    """Each key's number of rows in each output, and its sum of the output's control column."""
    values = (
        tables[name].select(
            *keys, lit(name).alias("output"), as_column(control).alias("control")
        )
        for name, control in controls.items()
    )
    return (
        reduce(DataFrame.unionByName, values)
        .groupBy(*keys, "output")
        .agg(
            count("*").alias("row_count"),
            exact_sum_or_zero("control").alias("control_total"),
        )
    )


def analyze_master_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all analyses and the report of every fleet, and return control totals per table.

    The ledger's files are listed once, so all outputs describe the same state of it.
    """
    return control_totals(
        AnalysisPublisher(read_ledger(spark, data_dir), out_dir).everything()
    )


def analyze_merged_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the uploads into the ledger, then publish all analyses and reports of these books.

    Each day counts once, in its latest version. The control total of a report is its number of
    sections.
    """
    out = Outputs(spark, out_dir)
    merged = upkeep.ledger_upsert(spark, data_dir, out.folder)
    tables = AnalysisPublisher(merged, out.folder, row_id=()).everything()
    controls = CONTROL_COLUMNS | {
        "kpi_summary": "gross_profit_usd",
        "profitability_bands": "profitable_days",
        "difficulty_impact": "revenue_index",
        "halving_comparison": "avg_daily_cost",
        "fleet_reports": reports.section_count(),
    }
    return control_totals(tables, FLEET_KEY, controls)


def analyze_master_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all analyses and the report of a single fleet, straight from its master CSV.

    Here ``data_dir`` is that file, or a folder of its parts, with just the 29 master columns.
    """
    master = read_master_files(spark, data_dir)
    return control_totals(
        AnalysisPublisher(master, out_dir, keys=(), row_id=()).everything(), keys=()
    )


def kpi_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each fleet's totals, ratios and extreme days over its whole period."""
    return AnalysisPublisher(read_ledger(spark, data_dir), out_dir).kpi_summary()


def monthly_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish in which months each fleet was profitable, and by how much."""
    return AnalysisPublisher(read_ledger(spark, data_dir), out_dir).monthly_summary()


def profitability_bands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish how often and how much each fleet earns in each $5,000 band of the coin price."""
    return AnalysisPublisher(
        read_ledger(spark, data_dir), out_dir
    ).profitability_bands()


def cost_breakdown(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each fleet's monthly costs by type, with their shares."""
    return AnalysisPublisher(read_ledger(spark, data_dir), out_dir).cost_breakdown()


def cost_breakdown_long(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each fleet's monthly costs with one row per type, for stacked charts."""
    return AnalysisPublisher(
        read_ledger(spark, data_dir), out_dir
    ).cost_breakdown_long()


def difficulty_impact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish how each fleet's revenue fell behind the coin price as difficulty rose."""
    return AnalysisPublisher(read_ledger(spark, data_dir), out_dir).difficulty_impact()


def halving_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each fleet's average day before and after the halving of April 2024."""
    return AnalysisPublisher(read_ledger(spark, data_dir), out_dir).halving_comparison()


def breakeven_sensitivity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each fleet's daily profit over a grid of coin prices and tariffs."""
    return AnalysisPublisher(
        read_ledger(spark, data_dir), out_dir
    ).breakeven_sensitivity()


def fleet_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a plain-text report on every fleet."""
    ledger = read_ledger(spark, data_dir)
    return AnalysisPublisher(ledger, out_dir).reports(
        summaries.kpi_summary(ledger),
        network_effects.halving_comparison(ledger),
        summaries.profitability_bands(ledger),
    )


def top_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the three price bands in which each fleet earns most per day."""
    return summaries.top_price_bands(
        summaries.profitability_bands(read_ledger(spark, data_dir))
    )


def halving_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each fleet's daily revenue changed with the halving of April 2024."""
    comparison = network_effects.halving_comparison(read_ledger(spark, data_dir))
    return network_effects.halving_revenue_change(comparison)


def extreme_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name each fleet's best and worst month."""
    return summaries.extreme_months(read_ledger(spark, data_dir))


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly changes in revenue into price, difficulty, reward and own hashrate."""
    return network_effects.revenue_attribution(read_ledger(spark, data_dir))
