"""Command-line interface for building the warehouse and running or listing jobs."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillworks.jobs import all_jobs
from tillworks.models.facts import FACT
from tillworks.models.staging import CURRENT_TIMESTAMP_SQL
from tillworks.period import DEFAULT_PERIOD, Period, utc_instant
from tillworks.plans.build import Build
from tillworks.quality.declared import BLOCKING_CHECKS
from tillworks.session import start_session
from tillworks.sources.tables import is_catalog_source
from tillworks.sources.warehouse import Warehouse

BLOCKED_EXIT_CODE = 3


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _create_parser().parse_args(argv)
    return arguments.command(arguments)


def _create_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="An online shop's analytics warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    build_parser = subparsers.add_parser(
        "build", help="load, stage, check and store the revenue fact"
    )
    build_parser.add_argument(
        "--source",
        required=True,
        help="folder of the src_*.parquet tables, or catalog:<schema>",
    )
    build_parser.add_argument("--target", required=True, help="folder of the warehouse")
    build_parser.add_argument(
        "--cutoff",
        type=utc_instant,
        default=DEFAULT_PERIOD.cutoff,
        help="start of the history, UTC",
    )
    build_parser.add_argument(
        "--as-of",
        type=utc_instant,
        help="the moment taken as now, UTC (default: the clock)",
    )
    build_parser.add_argument(
        "--no-gate",
        action="store_true",
        help="publish the fact even if checks on its inputs fail",
    )
    build_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables finished for this source and period",
    )
    build_parser.add_argument(
        "--schema",
        help="existing catalog schema in which to publish the views and the fact",
    )
    build_parser.set_defaults(command=_build)

    run_parser = subparsers.add_parser(
        "run", help="run one job and show or save its result"
    )
    run_parser.add_argument("job", metavar="JOB", help="a name from 'tillworks jobs'")
    run_parser.add_argument(
        "--source",
        required=True,
        help="folder of the source tables or, for a report, of a warehouse",
    )
    run_parser.add_argument(
        "--target",
        help="warehouse in which the job keeps its tables (default: a scratch folder)",
    )
    run_parser.add_argument(
        "--cutoff",
        type=utc_instant,
        help="default: that of the warehouse read, else 2024-01-01",
    )
    run_parser.add_argument(
        "--as-of",
        type=utc_instant,
        help="default: that of the warehouse read, else 2025-07-01",
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet (default: show its first rows)",
    )
    run_parser.set_defaults(command=_run)

    leftovers_parser = subparsers.add_parser(
        "leftovers", help="list the old table versions that may be deleted"
    )
    leftovers_parser.add_argument(
        "--target", required=True, help="folder of the warehouse"
    )
    leftovers_parser.set_defaults(command=_list_leftovers)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _build(arguments: argparse.Namespace) -> int:
    if arguments.resume and arguments.as_of is None:
        raise SystemExit("--resume needs the --as-of that the stopped build printed")
    period = Period.of(arguments.cutoff, arguments.as_of)
    print(
        f"Building from {period.cutoff.isoformat()} as of {period.as_of.isoformat()}",
        flush=True,
    )
    build = Build(
        start_session(), arguments.source, arguments.target, period, arguments.resume
    )
    result = build.run(
        not arguments.no_gate,
        arguments.schema,
        clock=None if arguments.as_of else CURRENT_TIMESTAMP_SQL,
    )
    print(f"{len(result.failed())} of {len(result.failures)} checks failed")
    for check in result.failed():
        print(
            f"  {check}: {result.failures[check]}{' (blocking)' if check in BLOCKING_CHECKS else ''}"
        )
    if not result.published:
        print(f"{FACT} was not replaced")
        return BLOCKED_EXIT_CODE
    num_years = period.last_day.year - period.first_day.year + 1
    result.headline_figures().orderBy("month").show(12 * num_years)
    return 0


def _resolve_period(spark: SparkSession, arguments: argparse.Namespace) -> Period:
    is_warehouse = not is_catalog_source(arguments.source) and Warehouse.exists(
        spark, arguments.source
    )
    fact_labels = is_warehouse and Warehouse(spark, arguments.source).labels(FACT)
    default_period = (
        Period.of(fact_labels["cutoff"], fact_labels["as_of"])
        if fact_labels
        else DEFAULT_PERIOD
    )
    return Period.of(
        arguments.cutoff or default_period.cutoff,
        arguments.as_of or default_period.as_of,
    )


def _run(arguments: argparse.Namespace) -> int:
    job = all_jobs().get(arguments.job)
    if job is None:
        raise SystemExit(
            f"there is no job {arguments.job!r}; 'tillworks jobs' lists them"
        )
    job_params = inspect.signature(job).parameters
    if arguments.target and "target" not in job_params:
        raise SystemExit(
            f"{arguments.job} keeps no table; save its result with --output"
        )

    spark = start_session()
    period = _resolve_period(spark, arguments)
    options = {"period": period, "periods": [period], "target": arguments.target}
    result_df = job(
        spark,
        arguments.source,
        **{name: value for name, value in options.items() if name in job_params},
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(50, truncate=40)
    return 0


def _list_leftovers(arguments: argparse.Namespace) -> int:
    spark = start_session()
    if not Warehouse.exists(spark, arguments.target):
        raise SystemExit(f"{arguments.target} is no warehouse")
    for folder in Warehouse(spark, arguments.target).leftovers():
        print(folder.path)
    return 0


def _list_jobs(arguments: argparse.Namespace) -> int:
    module = None
    for name, job in all_jobs().items():
        if job.__module__ != module:
            module = job.__module__
            print(module)
        print(f"  {name:32}{inspect.getdoc(job).splitlines()[0]}")
    return 0
