"""End-to-end yearly pipeline: ingest, transform and run data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.datasets import DATASETS, Dataset, run_year
from wardlake.operators.combine import union_by_name
from wardlake.plans.ingest import PageSource, ingest_year, lost_pages, replay_source
from wardlake.plans.transform import refresh_warehouse
from wardlake.quality.checks import run_checks
from wardlake.session import run_concurrently
from wardlake.sources.inputs import PULL_DATE, read_responses
from wardlake.sources.warehouse import Warehouse, output_warehouse


def run_whole_year(
    warehouse: Warehouse,
    source: PageSource,
    run_date: date | None = None,
    allow_missing: bool = False,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Complete ingestion for the run year, refresh and check the models, and return the flagship mart.

    Lost pages and failed checks do not fail the run; they are written to the `lost_pages` and
    `model_checks` reports. Every step commits atomically, so an interrupted job is safe to rerun.
    """
    run_date = run_date or date.today()
    ingest_year(warehouse, source, run_date, allow_missing, datasets)
    refresh_warehouse(warehouse)
    lost_pages_df = union_by_name(
        lost_pages(warehouse.lake.year(dataset, run_year(run_date)))
        for dataset in datasets
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.report("model_checks").replace(run_checks(warehouse.model)),
        lambda: warehouse.report("lost_pages").replace(lost_pages_df),
    )
    return warehouse.model("complaints_by_land_value")


def api_to_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Initialize a warehouse from `data_dir`, run the yearly pipeline on its response log, and return the flagship mart.

    The models are first built from the existing raw data, then refreshed incrementally with the newly ingested rows.
    The result is equivalent to a full rebuild from the updated raw tables.
    """
    warehouse = output_warehouse(spark, output_dir).import_folder(data_dir)
    warehouse.register_lake()
    refresh_warehouse(warehouse)
    return run_whole_year(
        warehouse,
        replay_source(read_responses(spark, data_dir)),
        run_date,
        allow_missing=True,
    )
