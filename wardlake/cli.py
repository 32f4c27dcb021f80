"""The command line: one command per job, for a scheduler or a person to call."""

from __future__ import annotations

import inspect
import logging
import os
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.datasets import DATASETS, Dataset, get_dataset, run_year
from wardlake.jobs import Job, discover_jobs, parse_job_settings
from wardlake.models.readers import read_keyed_lots, read_staged_licenses
from wardlake.plans.compaction import compact_dataset
from wardlake.plans.ingest import PageSource, ingest_year, replay_source
from wardlake.plans.transform import model_sizes, refresh_warehouse, register_warehouse
from wardlake.plans.whole_year import run_whole_year
from wardlake.quality.checks import CheckFailed, assert_checks_passed, run_checks
from wardlake.quality.landing import audit_lake, require_landed
from wardlake.session import build_session
from wardlake.sources.api import ApiSettings, LiveApi
from wardlake.sources.files import Folder
from wardlake.sources.inputs import RESPONSE_SCHEMA
from wardlake.sources.lake import RawLake
from wardlake.sources.scratch import cleanup_scratch
from wardlake.sources.warehouse import Warehouse, drop_scratch_schemas
from wardlake.streaming.job import StreamJob, has_completed_batch
from wardlake.streaming.landing import PageLanding, RequestUpsert, VersionDedup
from wardlake.streaming.live_marts import LiveComplaintMart, SlidingComplaintCounts
from wardlake.streaming.tracking import (
    LOT_ATTRIBUTE_COLUMNS,
    LotEnrichment,
    OverdueList,
    StatusTracker,
)

STREAM_JOBS = {
    "pages": PageLanding,
    "dedup": VersionDedup,
    "upsert": RequestUpsert,
    "mart": LiveComplaintMart,
    "sliding": SlidingComplaintCounts,
    "status": StatusTracker,
    "overdue": OverdueList,
    "enrich": LotEnrichment,
}

KEY_ID_VARIABLE = "WARDLAKE_API_KEY_ID"
SECRET_VARIABLE = "WARDLAKE_API_SECRET"

DATASET_NAMES = [dataset.name for dataset in DATASETS]

MAX_DISPLAY_ROWS = 50


def _show(frame: DataFrame) -> None:
    frame.show(MAX_DISPLAY_ROWS, truncate=False)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_get_or_create_session(), options.root, options.schema_prefix)


def _build_page_source(options: Namespace) -> PageSource:
    if options.responses:
        return replay_source(
            _get_or_create_session()
            .read.schema(RESPONSE_SCHEMA)
            .parquet(options.responses)
        )
    resources = dict(options.resource)
    if missing := [name for name in DATASET_NAMES if name not in resources]:
        raise SystemExit(f"--resource DATASET=ID is needed for {', '.join(missing)}")
    credentials = (
        (os.environ[KEY_ID_VARIABLE], os.environ[SECRET_VARIABLE])
        if KEY_ID_VARIABLE in os.environ
        else None
    )
    settings = ApiSettings(
        options.api_url,
        resources,
        credentials,
        page_size=options.page_size,
        connections=options.connections,
        requests_per_second=options.requests_per_second,
    )
    return LiveApi(settings).pull


def _configure_datasets(options: Namespace) -> list[Dataset]:
    """The datasets with the cursor columns, row caps and year windows that the command line gives them."""
    cursors = dict(options.cursor)
    caps = dict(options.row_cap)

    def configured(dataset: Dataset) -> Dataset:
        settings = {"created_in_run_year": dataset.name in options.created_in_run_year}
        if dataset.name in cursors:
            settings |= {"cursor": cursors[dataset.name], "start_cursor": None}
        return replace(
            dataset,
            row_cap=int(caps[dataset.name]) if dataset.name in caps else None,
            **settings,
        )

    try:
        return list(map(configured, DATASETS))
    except ValueError as problem:
        raise SystemExit(str(problem)) from None


def adopt(options: Namespace) -> None:
    """Copy the years that another system has landed, and that the lake lacks, into the lake."""
    warehouse = _build_warehouse(options)
    if options.data:
        warehouse.import_folder(options.data)
    for name, folder in options.years:
        parent, _, leaf = Folder(warehouse.spark, folder).uri().rpartition("/")
        dataset = get_dataset(name)
        warehouse.lake.adopt(
            dataset, RawLake(warehouse.spark, parent).read(replace(dataset, name=leaf))
        )


def ingest(options: Namespace) -> None:
    """Skip, resume or load each dataset for the run year, verify the files and register the raw tables."""
    _show(
        ingest_year(
            _build_warehouse(options),
            _build_page_source(options),
            options.run_date,
            datasets=_configure_datasets(options),
        )
    )


def transform(options: Namespace) -> None:
    """Build or refresh the three staging models and five marts."""
    warehouse = _build_warehouse(options)
    warehouse.register_lake()
    refresh_warehouse(warehouse, options.full_refresh, options.fractional)
    _show(model_sizes(warehouse))


def check(options: Namespace) -> None:
    """Run the declared checks on the built models; exit with 1 if any fails."""
    warehouse = _build_warehouse(options)
    register_warehouse(warehouse)
    report = warehouse.report("model_checks").replace(run_checks(warehouse.model))
    _show(report)
    assert_checks_passed(report)


def year(options: Namespace) -> None:
    """Ingest, transform and check in one run, and show the flagship mart."""
    _show(
        run_whole_year(
            _build_warehouse(options),
            _build_page_source(options),
            options.run_date,
            datasets=_configure_datasets(options),
        )
    )


def audit(options: Namespace) -> None:
    """List the landed years and their sizes; exit with 1 if a dataset lacks the run year."""
    lake = _build_warehouse(options).lake
    _show(audit_lake(lake, run_year(options.run_date)))
    require_landed(lake, run_year(options.run_date))


def compact(options: Namespace) -> None:
    """Rewrite a dataset's years into fewer files, without rows that were landed twice."""
    _show(compact_dataset(_build_warehouse(options).lake, get_dataset(options.dataset)))


def unused(options: Namespace) -> None:
    """Print the superseded and abandoned batch folders, which may be expired while no job is running."""
    for table in _build_warehouse(options).stored_tables():
        for path in table.unused_batches():
            print(path)


def _build_stream_job(
    warehouse: Warehouse, name: str, run_date: date | None, inbox: str | None = None
) -> StreamJob:
    kind = STREAM_JOBS[name]
    spark = warehouse.spark
    folders = (warehouse.stream_root(name), inbox)
    if kind is PageLanding:
        return PageLanding(spark, *folders, run_date, warehouse.lake)
    if kind is LotEnrichment:
        lots = read_keyed_lots(spark, warehouse.root, *LOT_ATTRIBUTE_COLUMNS)
        licenses = read_staged_licenses(spark, warehouse.root)
        return LotEnrichment(spark, lots, licenses, *folders)
    return kind(spark, *folders)


def sql(options: Namespace) -> None:
    """Run a SQL query on the raw, staging and marts schemas, and on each stream job's result as stream_NAME."""
    warehouse = _build_warehouse(options)
    register_warehouse(warehouse)
    for name in STREAM_JOBS:
        if has_completed_batch(warehouse.spark, warehouse.stream_root(name)):
            _build_stream_job(
                warehouse, name, options.run_date
            ).result().createOrReplaceTempView(f"stream_{name}")
    _show(warehouse.spark.sql(options.query))


def stream(options: Namespace) -> None:
    """Run a stream job over an inbox: once to catch up, or continuously with --every."""
    warehouse = _build_warehouse(options)
    job = _build_stream_job(warehouse, options.name, options.run_date, options.inbox)
    if isinstance(job, RequestUpsert):
        job.seed_from(warehouse.lake)
    if options.every:
        job.follow(options.every)
    else:
        job.catch_up()


def jobs(options: Namespace) -> None:
    """List the jobs that `run` knows, or describe one in full with its settings."""
    if options.name:
        job = _get_job(options.name)
        defaults = [
            f"{name}={value}" for name, value in parse_job_settings(job, ()).items()
        ]
        print(f"{inspect.getdoc(job)}\n\nSettings: {' '.join(defaults) or 'none'}")
        return
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _get_job(name: str) -> Job:
    if job := discover_jobs().get(name):
        return job
    raise SystemExit(f"there is no job {name}; `wardlake jobs` lists them")


def run(options: Namespace) -> None:
    """Run one report, audit or model on a warehouse root or an export."""
    job = _get_job(options.name)
    try:
        settings = parse_job_settings(job, options.set)
    except ValueError as problem:
        raise SystemExit(str(problem)) from None
    result = job(_get_or_create_session(), options.data, **settings)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _dataset_setting(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if name not in DATASET_NAMES or not value:
        raise ArgumentTypeError(
            f"expected DATASET=VALUE with a dataset out of {', '.join(DATASET_NAMES)}"
        )
    return name, value


def _build_source_parser() -> ArgumentParser:
    source = ArgumentParser(add_help=False)
    origin = source.add_mutually_exclusive_group(required=True)
    origin.add_argument("--responses", help="a Parquet log of API responses")
    origin.add_argument(
        "--api-url",
        help=f"the live API; {KEY_ID_VARIABLE} and {SECRET_VARIABLE} hold its credentials",
    )
    add = source.add_argument
    per_dataset = {"nargs": "+", "default": [], "type": _dataset_setting}
    add("--resource", **per_dataset, metavar="DATASET=ID", help="the API's dataset ids")
    add(
        "--cursor",
        **per_dataset,
        metavar="DATASET=COLUMN",
        help="the column to page and resume by",
    )
    add(
        "--row-cap",
        **per_dataset,
        metavar="DATASET=ROWS",
        help="stop a live pull here; the next run continues",
    )
    add("--page-size", type=int, default=ApiSettings.page_size)
    add("--connections", type=int, default=ApiSettings.connections, help="per dataset")
    add(
        "--requests-per-second",
        type=float,
        default=ApiSettings.requests_per_second,
        help="per dataset",
    )
    add(
        "--created-in-run-year",
        nargs="+",
        default=[],
        choices=DATASET_NAMES,
        help="pull only the run year's records",
    )
    return source


def _build_parser() -> ArgumentParser:
    place = ArgumentParser(add_help=False)
    place.add_argument(
        "--root",
        required=True,
        help="the warehouse folder, on storage that all executors share",
    )
    place.add_argument(
        "--schema-prefix",
        default="",
        help="put in front of the schema names raw, staging and marts",
    )
    dated = ArgumentParser(add_help=False)
    dated.add_argument(
        "--run-date", type=date.fromisoformat, help="YYYY-MM-DD; today by default"
    )
    source = _build_source_parser()

    parser = ArgumentParser(
        "wardlake", description="Jobs for municipal open data on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__,
            parents=parents,
            help=action.__doc__,
            description=action.__doc__,
        )
        added.set_defaults(action=action)
        return added

    adopted = command(adopt, place).add_mutually_exclusive_group(required=True)
    adopted.add_argument("--data", help="an export with raw tables and resume tokens")
    adopted.add_argument(
        "--years",
        nargs="+",
        default=[],
        type=_dataset_setting,
        metavar="DATASET=FOLDER",
        help="folders of bare years",
    )
    command(ingest, place, dated, source)
    builds = command(transform, place)
    builds.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the staging tables from all years",
    )
    builds.add_argument(
        "--fractional",
        action="store_true",
        help="do not truncate ratios and mean years",
    )
    command(check, place)
    command(year, place, dated, source)
    command(audit, place, dated)
    command(compact, place).add_argument("dataset", choices=DATASET_NAMES)
    command(unused, place)
    command(sql, place, dated).add_argument("query")
    streams = command(stream, place, dated)
    streams.add_argument("name", choices=STREAM_JOBS)
    streams.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    streams.add_argument("--every", metavar="INTERVAL", help="for example '5 minutes'")
    command(jobs).add_argument("name", nargs="?")
    single = command(run)
    single.add_argument("name")
    single.add_argument("--data", required=True, help="a warehouse root or an export")
    single.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    single.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="settings; `jobs NAME` lists them",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. A command that starts the session also clears up after it."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    callers_session = SparkSession.getActiveSession()
    try:
        options.action(options)
    except CheckFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    finally:
        if callers_session is None and (own_session := SparkSession.getActiveSession()):
            drop_scratch_schemas(own_session)
            cleanup_scratch(own_session)
    return 0
