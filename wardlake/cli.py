"""The command line: one subcommand per job, for a scheduler or a person to call."""

from __future__ import annotations

import argparse
import json
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.catalog import (
    QUERIES,
    get_query_description,
    options,
    get_query_summary,
    run_query,
)
from wardlake.entities import ENTITIES, OBSERVATIONS, PATIENTS
from wardlake.functions.file_names import is_delivery_of
from wardlake.functions.times import time_literal
from wardlake.maintenance import compact_lake
from wardlake.models import length_of_stay, readmission
from wardlake.plans import (
    backfill,
    deliveries,
    extracts,
    merges,
    resources,
    warehousing,
)
from wardlake.plans.daily import run_daily
from wardlake.plans.full_run import run_bronze_to_gold
from wardlake.plans.gold import GOLD_TABLES, PATIENT_360
from wardlake.plans.ingest import DEFAULT_SOURCE, ingest_folder
from wardlake.plans.silver import filter_landed_between, read_bronze, rebuild_silver
from wardlake.quality import suites
from wardlake.quality.expectations import QualityError, require
from wardlake.session import map_concurrently, start_session
from wardlake.sources.lake import Lake
from wardlake.sources.landing import read_document_folder
from wardlake.sources.scratch import checkpoint
from wardlake.sources.warehouse import CatalogWarehouse, JdbcWarehouse, Warehouse

_ENTITIES = {entity.name: entity for entity in ENTITIES}
_GOLD_TABLES = {table.name: table for table in GOLD_TABLES}
_STREAMS = [name for name in QUERIES if name.startswith("stream_")]
_MAX_DISPLAY_ROWS = 40


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Copy new files from a landing folder to bronze, log them, and unpack their records."""
    lake = Lake(spark, args.lake)
    ingest_folder(lake, args.landing, args.source_name)
    deliveries.unpack_bronze_files(lake, ENTITIES)


def clean(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver folders from bronze."""
    lake = Lake(spark, args.lake)
    map_concurrently(
        spark,
        args.entity or _ENTITIES,
        lambda name: rebuild_silver(lake, _ENTITIES[name]),
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Replace the rows of the warehouse's silver tables."""
    warehousing.load_silver(Lake(spark, args.lake), _warehouse(spark, args))


def gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a gold table from silver."""
    _GOLD_TABLES[args.table].rebuild(Lake(spark, args.lake))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Fold newly landed bronze rows into silver, and update only the gold rows that have changed."""
    _GOLD_TABLES[args.table].apply_bronze(Lake(spark, args.lake))


def run(spark: SparkSession, args: Namespace) -> None:
    """Clean, load and build the gold patient table. Repeat a run's name to resume it."""
    run_bronze_to_gold(Lake(spark, args.lake), _warehouse(spark, args), args.run_name)


def daily(spark: SparkSession, args: Namespace) -> None:
    """Ingest, rebuild every layer up to the marts, run all checks, and fail if one does."""
    lake = Lake(spark, args.lake)
    checks = run_daily(
        lake,
        _warehouse(spark, args),
        partial(ingest_folder, lake, args.landing, args.source_name),
    )
    for report in checks:
        report.show(_MAX_DISPLAY_ROWS, truncate=False)
    checks.require()


def models(spark: SparkSession, args: Namespace) -> None:
    """Build the staging views and marts, test them, and fail if a test does."""
    warehouse = _warehouse(spark, args)
    warehousing.build_models(spark, warehouse)
    _enforce_quality_gate(checkpoint(suites.check_models(warehouse)).rows, "passed")


def validate(spark: SparkSession, args: Namespace) -> None:
    """Check the warehouse's silver tables, and fail if an expectation does."""
    _enforce_quality_gate(suites.validate_silver(_warehouse(spark, args)), "success")


def merge_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Overwrite silver rows with the last record delivered for their id."""
    lake = Lake(spark, args.lake)
    entity = _ENTITIES[args.entity]
    chosen = is_delivery_of(entity) & (
        col("landed_at") >= time_literal(args.since or datetime.min)
    )
    merges.upsert_deliveries(lake, entity, deliveries.bronze_texts(lake, chosen))


def by_day(spark: SparkSession, args: Namespace) -> None:
    """Store the observations by the day they were measured, or backfill the days that later deliveries change."""
    lake = Lake(spark, args.lake)
    job = backfill.backfill if args.since else backfill.store_by_day
    job(lake, filter_landed_between(read_bronze(lake, OBSERVATIONS), args.since))


def merge_resources(spark: SparkSession, args: Namespace) -> None:
    """Upsert silver patients from a folder of Patient JSON documents."""
    merges.merge_resources(
        Lake(spark, args.lake), read_document_folder(spark, args.documents)
    )


def export_resources(spark: SparkSession, args: Namespace) -> None:
    """Write the silver patients as Patient JSON documents."""
    resources.export_resources(
        Lake(spark, args.lake).silver(PATIENTS).read(), args.output, args.limit
    )


def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Write the silver tables as CSV extracts."""
    lake = Lake(spark, args.lake)
    extracts.export_extracts(
        spark, lambda entity: lake.silver(entity).read(), args.output
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the tables that have changed as plain Parquet folders, and free the space of superseded rows."""
    compact_lake(Lake(spark, args.lake))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that have arrived since it last ran against this lake."""
    QUERIES[args.name](spark, args.data, Lake(spark, args.lake))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a data folder or a lake, and show its first rows or write them all."""
    _write_or_show(run_query(spark, args.name, args.data, dict(args.set)), args.output)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score the silver encounters with a stored model, without training."""
    lake = Lake(spark, args.lake)
    model = PipelineModel.load(args.model)
    patients, encounters, observations = (
        lake.silver(entity).read() for entity in ENTITIES
    )
    if args.kind == "readmission":
        scored = readmission.score(
            model, readmission.discharge_features(patients, encounters, observations)
        )
    else:
        scored = length_of_stay.score(
            model, length_of_stay.admission_features(patients, encounters)
        )
    _write_or_show(scored, args.output)


def _format_query_help(name: str | None) -> str:
    if name is None:
        return "\n".join(f"{each:33} {get_query_summary(each)}" for each in QUERIES)
    settings = (
        f"\n  --set {option} (default: {default})"
        for option, default in options(name).items()
    )
    return get_query_description(name) + "".join(settings)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _enforce_quality_gate(report: DataFrame, passed: str) -> None:
    report.show(_MAX_DISPLAY_ROWS, truncate=False)
    require(report, passed)


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.jdbc:
        return JdbcWarehouse(spark, **json.loads(args.jdbc.read_text(encoding="utf-8")))
    return CatalogWarehouse(spark, args.database, args.warehouse)


def _build_parser() -> argparse.ArgumentParser:
    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="the lake's root: a path or URI")
    warehouse = argparse.ArgumentParser(add_help=False)
    kind = warehouse.add_mutually_exclusive_group(required=True)
    kind.add_argument(
        "--warehouse", help="where a warehouse in Spark's catalog keeps its tables"
    )
    kind.add_argument(
        "--jdbc",
        type=Path,
        help="a JSON file with a database's url, options and table_options",
    )
    warehouse.add_argument(
        "--database",
        default="warehouse",
        help="the name of a warehouse in Spark's catalog",
    )
    since = argparse.ArgumentParser(add_help=False)
    since.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="take only what landed from this time on (UTC)",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="a new Parquet folder for the result; default: show the first rows",
    )

    parser = argparse.ArgumentParser(
        prog="wardlake", description="A clinical lakehouse on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    command = commands.add_parser(
        "list", help="List the queries, or describe one with its options."
    )
    command.add_argument("name", nargs="?", choices=QUERIES, metavar="name")

    def add(
        job: Callable[..., None], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(
            name, parents=shared, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        return command

    for command in (add(daily, lake, warehouse), add(ingest, lake)):
        command.add_argument(
            "--landing", required=True, help="the folder in which files are dropped"
        )
        command.add_argument(
            "--source-name",
            default=DEFAULT_SOURCE,
            help="recorded in the registry and the log",
        )

    command = add(clean, lake)
    command.add_argument(
        "--entity",
        action="append",
        choices=_ENTITIES,
        help="may be repeated; default: all",
    )

    add(load, lake, warehouse)

    for job in (gold, refresh):
        add(job, lake).add_argument(
            "--table", choices=_GOLD_TABLES, default=PATIENT_360.name
        )

    command = add(run, lake, warehouse)
    command.add_argument("--run-name", help="default: a new run")

    add(models, warehouse)
    add(validate, warehouse)

    add(merge_deliveries, lake, since).add_argument(
        "--entity", required=True, choices=_ENTITIES
    )
    add(by_day, lake, since)

    command = add(merge_resources, lake)
    command.add_argument(
        "--documents", required=True, help="a folder with one document per .json file"
    )

    command = add(export_resources, lake)
    command.add_argument("--output", required=True, help="gets the subfolder Patient")
    command.add_argument(
        "--limit",
        type=int,
        help="export only this many patients, those with the smallest ids",
    )

    command = add(export_csv, lake)
    command.add_argument(
        "--output", required=True, help="gets one subfolder per entity"
    )

    add(compact, lake)

    command = add(stream, lake)
    command.add_argument("name", choices=_STREAMS)
    command.add_argument(
        "--data", required=True, help="the folder of the datasets to follow"
    )

    command = add(query, output)
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    command.add_argument(
        "--data", required=True, help="a folder of Parquet datasets, or a lake's root"
    )
    command.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("OPTION", "VALUE")
    )

    command = add(score, lake, output)
    command.add_argument("kind", choices=["readmission", "length-of-stay"])
    command.add_argument(
        "--model", required=True, help="the model_path that the model was trained with"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status, which is 1 if a quality check failed."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(_format_query_help(args.name))
        return 0
    try:
        args.job(
            SparkSession.getActiveSession()
            or start_session(f"wardlake {args.command}"),
            args,
        )
    except QualityError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
