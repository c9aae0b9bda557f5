"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rigbooks.cluster.session import create_session_builder
from rigbooks.plans import (
    analysis,
    collection,
    comparisons,
    dashboard,
    fleets,
    outlook,
    upkeep,
    what_if,
)
from rigbooks.sources.files import Outputs
from rigbooks.sources.tables import MissingInputError
from rigbooks.streaming import ledger, prices, responses

Job = Callable[..., DataFrame]

_BATCH_JOB_MODULES = (
    collection,
    fleets,
    analysis,
    dashboard,
    what_if,
    comparisons,
    outlook,
    upkeep,
)
_MINING_JOB_MODULES = (*_BATCH_JOB_MODULES, prices, responses, ledger)

# Job-specific options, keyed by parameter name.
_CLI_OPTIONS = {
    "phase": {"choices": collection.PHASES, "help": "the phase to run (default: both)"},
    "files_per_batch": {
        "type": int,
        "metavar": "N",
        "help": "files per batch (default: all)",
    },
    "compressed": {
        "action": argparse.BooleanOptionalAction,
        "help": "gzip the CSV (default: yes)",
    },
}


def discover_jobs(
    modules: Sequence[ModuleType] = _MINING_JOB_MODULES,
) -> dict[str, Job]:
    """Return the modules' public functions that take ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rigbooks", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--out", metavar="DIR", help="where to keep outputs and state"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        for option in inspect.signature(job).parameters.keys() & _CLI_OPTIONS.keys():
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, **_CLI_OPTIONS[option]
            )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job. If it writes no output itself and ``--out`` is set, save its result as CSV."""
    job = args.job
    options = {
        name: value for name, value in vars(args).items() if name in _CLI_OPTIONS
    }
    writes_output = "out_dir" in inspect.signature(job).parameters
    if not writes_output and args.out is None:
        return job(spark, args.data_dir)
    writer = Outputs(spark, args.out)
    print(f"Writing to {writer.folder}", file=sys.stderr)
    if writes_output:
        return job(spark, args.data_dir, writer.folder, **options)
    return writer.csv(job.__name__, job(spark, args.data_dir))


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _MINING_JOB_MODULES,
) -> int:
    """Run one job, print the first rows of its result and return the exit code."""
    args = _build_parser(modules).parse_args(argv)
    spark = create_session_builder(f"rigbooks {args.job.__name__}").getOrCreate()
    try:
        result_df = _run_job(spark, args)
    except MissingInputError as error:
        print(error, file=sys.stderr)
        return 1
    if args.show:
        result_df.show(args.show, truncate=False)
    return 0
