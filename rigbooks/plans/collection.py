"""Collection jobs that transform raw feed responses into prices, network readings and master rows.

Failed runs are recorded with a failure reason and do not block other runs.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

from rigbooks.cluster import folders
from rigbooks.cluster.concurrency import run_concurrently
from rigbooks.operators import daily_model, feeds, inventory, summaries
from rigbooks.operators.feeds import READING_SORT_COLUMNS
from rigbooks.plans.analysis import AnalysisPublisher, control_totals
from rigbooks.sources import responses
from rigbooks.sources.files import Outputs, read_csv
from rigbooks.sources.schemas import MASTER_COLUMNS, to_ddl
from rigbooks.sources.tables import read_table, resolve_table_path

RUN = ("request_id", "fleet_id")
PHASES = ("collect", "summarize", "both")

_INPUTS = ("collection_runs", "feed_responses", "miners")


def _read_parsed_responses(
    spark: SparkSession, data_dir: str, *only_feeds: str
) -> DataFrame:
    raw_responses = read_table(spark, data_dir, "feed_responses")
    if only_feeds:
        raw_responses = responses.filter_by_feeds(raw_responses, *only_feeds)
    return responses.parse_responses(
        responses.deduplicate_stored_responses(raw_responses)
    )


def _stage_parsed_responses(
    spark: SparkSession, data_dir: str, *only_feeds: str
) -> AbstractContextManager[DataFrame]:
    """Stage the parsed responses so jobs with multiple outputs run the expensive parse only once."""
    return folders.staged(_read_parsed_responses(spark, data_dir, *only_feeds))


def feed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dated data points from valid responses, to trace daily values to their source."""
    points = responses.explode_feed_points(_read_parsed_responses(spark, data_dir))
    timestamp_ms = floor("time_ms").alias("timestamp_ms")
    return points.select(
        "request_id", "feed", "page", "date", timestamp_ms, "value", "volume"
    )


def daily_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the first price and volume per run and day from the primary feed."""
    # Duplicates cannot change which point is first, so skip deduplication to avoid shuffling bodies.
    parsed = responses.parse_responses(read_table(spark, data_dir, "feed_responses"))
    return Outputs(spark, out_dir).csv("prices", feeds.primary_prices(parsed))


def daily_prices_from_candles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the last close and total traded volume per run and day from the candle feed."""
    out = Outputs(spark, out_dir)
    runs = read_table(spark, data_dir, "collection_runs")
    with _stage_parsed_responses(spark, data_dir, responses.CANDLES) as parsed:
        prices, _ = run_concurrently(
            spark,
            lambda: out.csv("prices", feeds.candle_prices(runs, parsed)),
            lambda: out.csv("failed_runs", feeds.failed_candle_runs(runs, parsed)),
        )
    return prices


def prices_with_fallback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each run's daily prices, falling back to candles if the primary feed denied access."""
    out = Outputs(spark, out_dir)
    runs = read_table(spark, data_dir, "collection_runs")
    with _stage_parsed_responses(spark, data_dir, *responses.PRICE_FEEDS) as parsed:
        with folders.staged(feeds.run_status(runs, parsed)) as status:
            price_failures = status.filter(col("outcome").isin(*feeds.PRICE_FAILURES))
            prices, _ = run_concurrently(
                spark,
                lambda: out.csv("prices", feeds.prices_by_source(status, parsed)),
                lambda: out.csv("failed_runs", feeds.failed_runs(price_failures)),
            )
    return prices


def daily_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each run's network readings for days that have both a hashrate and a difficulty."""
    out = Outputs(spark, out_dir)
    runs = read_table(spark, data_dir, "collection_runs")
    with _stage_parsed_responses(spark, data_dir, *responses.NETWORK_FEEDS) as parsed:
        network, _ = run_concurrently(
            spark,
            lambda: out.csv(
                "network", feeds.network_readings(runs, parsed), READING_SORT_COLUMNS
            ),
            lambda: out.csv("failed_runs", feeds.failed_network_runs(runs, parsed)),
        )
    return network


def network_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that joining a run's hashrate and difficulty would drop or duplicate."""
    runs = read_table(spark, data_dir, "collection_runs")
    return feeds.network_gaps(
        runs, _read_parsed_responses(spark, data_dir, *responses.NETWORK_FEEDS)
    )


def _publish_status(out: Outputs, runs: DataFrame, parsed: DataFrame) -> DataFrame:
    status, _ = run_concurrently(
        out.spark,
        lambda: out.parquet("run_status", feeds.run_status(runs, parsed)),
        lambda: out.parquet(
            "quarantined_responses", responses.get_invalid_responses(parsed)
        ),
    )
    return status


def collection_run_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each run's outcome and price source, and quarantine invalid responses."""
    runs = read_table(spark, data_dir, "collection_runs")
    # Validate before deduplicating, so valid responses are only a few bytes each in the shuffle.
    parsed = responses.parse_responses(read_table(spark, data_dir, "feed_responses"))
    with folders.staged(
        responses.deduplicate_responses(parsed.drop("points"))
    ) as deduplicated:
        status = _publish_status(Outputs(spark, out_dir), runs, deduplicated)
    return status.select(*RUN, "source", "outcome", "responses")


def collect_master_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the price, network, fleet and master tables for all successful runs.

    Fleet totals use the published, rounded miner values, so the four tables stay consistent.
    Failed runs are written to ``failed_runs`` with their failure reason.
    """
    out = Outputs(spark, out_dir)
    runs = read_table(spark, data_dir, "collection_runs")
    fleet = inventory.miner_inventory(read_table(spark, data_dir, "miners"))
    with folders.staging(spark) as stage:
        parsed, totals, _ = run_concurrently(
            spark,
            lambda: stage(_read_parsed_responses(spark, data_dir)),
            lambda: stage(inventory.fleet_totals(fleet)),
            lambda: out.csv("fleet", fleet),
        )
        status = _publish_status(out, runs, parsed)
        successful_runs = status.filter(col("outcome") == "ok")
        prices, network, _ = run_concurrently(
            spark,
            lambda: stage(feeds.prices_by_source(successful_runs, parsed)),
            lambda: stage(feeds.network_readings(successful_runs, parsed)),
            lambda: out.csv("failed_runs", feeds.failed_runs(status)),
        )

        def publish_master() -> DataFrame:
            daily_fact = daily_model.build_run_fact(
                successful_runs, totals, prices, network
            )
            return out.csv("master", daily_fact, READING_SORT_COLUMNS)

        master, _, _ = run_concurrently(
            spark,
            publish_master,
            lambda: out.csv("prices", prices),
            lambda: out.csv("network", network, READING_SORT_COLUMNS),
        )
    return master


def read_collected_master(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the master table written by :func:`collect_master_data`, raising if it is incomplete."""
    schema = StructType.fromDDL(to_ddl(dict.fromkeys(RUN, "bigint") | MASTER_COLUMNS))
    return read_csv(spark, folders.join_path(out_dir, "master"), schema)


def _input_marker_name(spark: SparkSession, data_dir: str) -> str:
    """Return the marker file name that encodes the fingerprints of the master table's inputs."""
    fingerprints = (
        folders.fingerprint_path(spark, resolve_table_path(spark, data_dir, name))
        for name in _INPUTS
    )
    return "-".join(["_inputs", *(digest for _, digest in fingerprints)])


def feeds_to_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, phase: str = "both"
) -> DataFrame:
    """Build the master table, then read it back and publish each run's KPIs.

    Set ``phase`` to ``collect`` (returns the master table) or ``summarize`` to run only that step.
    A complete master table built from the same inputs is reused, so a restart does not rebuild it.
    """
    if phase not in PHASES:
        raise ValueError(
            f"The phase must be one of {', '.join(PHASES)}, not {phase!r}."
        )
    out = Outputs(spark, out_dir)
    if phase != "summarize":
        marker_path = out.path("master", _input_marker_name(spark, data_dir))
        if not (
            folders.exists(spark, marker_path)
            and folders.has_success_marker(spark, out.path("master"))
        ):
            collect_master_data(spark, data_dir, out.folder)
            folders.write_file(spark, marker_path)
    master = read_collected_master(spark, out.folder)
    if phase == "collect":
        return master
    return out.json("run_kpis", summaries.kpi_summary(master, RUN))


def analyze_collected_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from raw responses to all analyses and per-run reports."""
    out = Outputs(spark, out_dir)
    master = feeds_to_kpis(spark, data_dir, out.folder, phase="collect")
    with folders.staged(master) as staged_master:
        tables = AnalysisPublisher(
            staged_master, out.path("analysis"), RUN, row_id=()
        ).everything()
    return control_totals(tables, RUN)
