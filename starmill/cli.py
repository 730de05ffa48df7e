"""Command-line interface to list jobs, run a single job, or run the end-to-end load against external systems."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmill.catalog import discover_jobs
from starmill.plans.star_load import load_star_from_files
from starmill.plans.transfers import extract_reviews, extract_users
from starmill.runtime import logger, temporary_scratch, write_scratch
from starmill.schemas import FOOD_CATEGORIES
from starmill.session import build_session
from starmill.sinks.database import DatabaseTarget
from starmill.sinks.types import DECIMAL_NUMBERS, NATIVE_NUMBERS
from starmill.sinks.warehouse import Warehouse
from starmill.sources.csv_files import STANDARD_CSV, CsvDialect
from starmill.sources.jdbc import Database

SOURCE_ENV_VAR = "STARMILL_SOURCE"
TARGET_ENV_VAR = "STARMILL_TARGET"


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(args.master)
    with temporary_scratch(spark):
        result = (
            _run_job(spark, args) if args.command == "run" else _run_load(spark, args)
        )
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=not args.whole_text)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    job_kwargs = dict(args.set)
    if args.warehouse:
        job_kwargs["warehouse"] = Warehouse(spark, args.warehouse)
    accepted = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(job_kwargs.keys() - accepted):
        raise SystemExit(
            f"{args.job} takes no {', '.join(unknown)}; it takes: {', '.join(accepted) or 'nothing'}"
        )
    return job(spark, args.data_dir, **job_kwargs)


def _parse_parameter(assignment: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to a plain string."""
    name, _, value = assignment.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.warehouse:
        target = Warehouse(spark, args.warehouse)
    else:
        type_policy = NATIVE_NUMBERS if args.native_numbers else DECIMAL_NUMBERS
        database = Database.from_environment(TARGET_ENV_VAR)
        target = DatabaseTarget(
            spark, database, type_policy, args.target_schema, args.in_place
        )
    source = Database.from_environment(SOURCE_ENV_VAR)
    return load_star_from_files(
        args.businesses,
        args.checkins,
        args.tips,
        write_scratch(extract_reviews(spark, source, args.review_query)),
        write_scratch(extract_users(spark, source, args.user_query)),
        target,
        args.category or FOOD_CATEGORIES,
        CsvDialect(
            args.separator,
            args.null_token,
            args.date_pattern,
            multi_line=not args.single_line,
        ),
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument("--warehouse", help="folder of Parquet tables to store into")
    common.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of previewing it",
    )
    common.add_argument(
        "--whole-text",
        action="store_true",
        help="don't shorten long values in the preview",
    )

    parser = argparse.ArgumentParser(prog="starmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    run = subparsers.add_parser(
        "run", parents=[common], help="run one job on a folder of raw Parquet tables"
    )
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="a job parameter; repeatable",
    )

    load = subparsers.add_parser(
        "load",
        parents=[common],
        help="load the star from delivered files and a source database",
        epilog=f"The source database is named by {SOURCE_ENV_VAR}_URL, _USER and _PASSWORD in the environment."
        f" Without --warehouse, the target is the database named likewise by {TARGET_ENV_VAR}_URL.",
    )
    load.add_argument("--businesses", required=True, help="JSON-lines file or folder")
    load.add_argument("--checkins", required=True, help="JSON-lines file or folder")
    load.add_argument("--tips", required=True, help="CSV file or folder")
    load.add_argument("--review-query", required=True, help="SELECT for the reviews")
    load.add_argument("--user-query", required=True, help="SELECT for the users")
    load.add_argument(
        "--category",
        action="append",
        help="a category to keep; repeatable (default: Food, Fast Food)",
    )
    load.add_argument("--separator", default=STANDARD_CSV.separator)
    load.add_argument("--null-token", default=STANDARD_CSV.null_token)
    load.add_argument("--date-pattern", default=STANDARD_CSV.date_pattern)
    load.add_argument(
        "--single-line",
        action="store_true",
        help="no tip spans lines, so large files can be split",
    )
    load.add_argument(
        "--in-place",
        action="store_true",
        help="refill the target's tables, keeping grants and indexes",
    )
    load.add_argument("--target-schema", help="schema in the target database")
    load.add_argument(
        "--native-numbers",
        action="store_true",
        help="don't convert numbers and flags to decimals",
    )
    return parser
