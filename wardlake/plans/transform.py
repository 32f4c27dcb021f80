"""Transform job: publish the staging models and rebuild the marts."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from wardlake.datasets import LICENSES, LOTS, REQUESTS
from wardlake.models import marts
from wardlake.models.extracts import Extracts, extract_year
from wardlake.models.readers import get_merged_batches
from wardlake.models.staging import (
    STAGED_LICENSES,
    STAGED_LOTS,
    STAGED_REQUESTS,
    StagingModel,
)
from wardlake.operators.combine import union_by_name
from wardlake.operators.incremental import (
    KEYLESS_ROW_ID,
    incremental_filter,
    merge_upsert,
    add_keyless_row_id,
)
from wardlake.quality.checks import run_checks
from wardlake.session import run_concurrently, create_local_df
from wardlake.sources.catalog import publish_view, get_registered_batches
from wardlake.sources.inputs import read_raw
from wardlake.sources.lake import all_batches_immutable
from wardlake.sources.stored import StoredTable, output_table
from wardlake.sources.warehouse import MODELS, Warehouse, output_warehouse

logger = logging.getLogger(__name__)


def merge_extracts(
    model: StagingModel, target_df: DataFrame, raw_df: DataFrame, first_year: int
) -> DataFrame:
    """Upsert the extracts from `first_year` onward into `target_df` without reading older raw files.

    Rows with a null key cannot be matched, so they are replaced for the reloaded years.
    """
    incremental_df = incremental_filter(
        raw_df, extract_year(), first_year, inclusive=True
    )
    batch_df = model.current(incremental_df, *target_df.columns, KEYLESS_ROW_ID)
    retained_df = target_df.filter(
        f"{model.key} IS NOT NULL OR extract_date IS NULL OR extract_date < {first_year:d}"
    )
    return merge_upsert(
        add_keyless_row_id(retained_df, model.key), batch_df, model.key, KEYLESS_ROW_ID
    ).drop(KEYLESS_ROW_ID)


def _last_staged_year(table: StoredTable) -> int | None:
    return table.head().notes.get("last_year")


def _replace_staged(table: StoredTable, df: DataFrame, **metadata: object) -> DataFrame:
    return table.replace(df, last_year=F.max("extract_date"), **metadata)


def merge_staging(
    model: StagingModel, raw_df: DataFrame, table: StoredTable
) -> DataFrame:
    """Incrementally merge `raw_df` into a keyed staging table and return its rows.

    A missing or empty table is built from all years. Otherwise the last staged year is reprocessed along with
    later years, because a resumed load may have appended to it. The merge is idempotent.
    """
    watermark = _last_staged_year(table)
    staged_df = (
        model.current(raw_df)
        if watermark is None
        else merge_extracts(model, table.read(), raw_df, watermark)
    )
    return _replace_staged(table, staged_df)


def _first_year_to_merge(
    table: StoredTable, raw_batches: set[tuple[str, str]]
) -> int | None:
    """Return the earliest year an incremental merge must read, or None if a full rebuild is required.

    Replaced batches and new batches for a year before the watermark require a rebuild, as a merge would miss them.
    """
    watermark = _last_staged_year(table)
    merged_batches = get_merged_batches(table)
    if watermark is None or not merged_batches <= raw_batches:
        return None
    new_years = {year for year, _ in raw_batches - merged_batches}
    if not all(
        re.fullmatch("[0-9]{4}", year) and int(year) >= watermark for year in new_years
    ):
        return None
    return (
        min(map(int, new_years), default=watermark)
        if all_batches_immutable(raw_batches)
        else watermark
    )


def refresh_staging(
    warehouse: Warehouse, name: str, model: StagingModel, full_refresh: bool = False
) -> DataFrame:
    """Merge the batches loaded since the last run into a keyed staging table and publish it."""
    table = warehouse.storage(name)
    raw_df = warehouse.raw(model.dataset)
    raw_batches = get_registered_batches(
        warehouse.spark, warehouse.raw_name(model.dataset)
    )
    if (
        full_refresh
        or not all_batches_immutable(raw_batches)
        or raw_batches != get_merged_batches(table)
    ):
        first_year = None if full_refresh else _first_year_to_merge(table, raw_batches)
        if first_year is None:
            logger.info("%s: building from all years", name)
            staged_df = model.current(raw_df, *model.fields, *model.carried)
        else:
            logger.info("%s: merging the years from %d on", name, first_year)
            staged_df = merge_extracts(model, table.read(), raw_df, first_year)
        _replace_staged(
            table, staged_df, raw_batches=sorted(raw_batches), unpublished=model.carried
        )
    warehouse.publish(name)
    return warehouse.model(name)


def publish_licenses(warehouse: Warehouse) -> DataFrame:
    """Publish the staged licenses as a view over their raw table."""
    select_list = STAGED_LICENSES.expressions(warehouse.raw(LICENSES).columns)
    publish_view(
        warehouse.spark,
        warehouse.model_name("stage_licenses"),
        warehouse.raw_name(LICENSES),
        select_list,
    )
    return warehouse.model("stage_licenses")


def replace_mart(warehouse: Warehouse, name: str, mart_df: DataFrame) -> DataFrame:
    """Atomically overwrite a mart; readers see the old table until the new one is complete."""
    warehouse.storage(name).replace(mart_df)
    warehouse.publish(name)
    return warehouse.model(name)


def refresh_warehouse(
    warehouse: Warehouse, full_refresh: bool = False, fractional: bool = False
) -> None:
    """Build or refresh all eight models from the registered raw tables and their published upstream models.

    The three datasets are processed concurrently. Every step is idempotent, so an interrupted job can be rerun.
    """

    def refresh_license_models() -> DataFrame:
        return replace_mart(
            warehouse,
            "business_density_by_zip",
            marts.business_density(publish_licenses(warehouse)),
        )

    def refresh_request_models() -> DataFrame:
        staged_df = refresh_staging(
            warehouse, "merge_requests", STAGED_REQUESTS, full_refresh
        )
        return replace_mart(
            warehouse, "complaints_by_zip", marts.complaint_counts(staged_df)
        )

    def refresh_lot_models() -> DataFrame:
        staged_df = refresh_staging(warehouse, "merge_lots", STAGED_LOTS, full_refresh)
        return replace_mart(
            warehouse, "lot_profile_by_zip", marts.lot_profile(staged_df, fractional)
        )

    density, complaints, profile = run_concurrently(
        warehouse.spark,
        refresh_license_models,
        refresh_request_models,
        refresh_lot_models,
    )
    ratios = replace_mart(
        warehouse,
        "complaints_per_business",
        marts.complaint_ratio(density, complaints, fractional),
    )
    replace_mart(
        warehouse,
        "complaints_by_land_value",
        marts.land_value_comparison(ratios, profile),
    )


def register_warehouse(warehouse: Warehouse) -> None:
    """Re-register an existing warehouse in the catalog. Required for sessions without a persistent metastore."""
    warehouse.register_lake()
    publish_licenses(warehouse)
    for model in MODELS:
        if warehouse.storage(model).exists():
            warehouse.publish(model)


def model_sizes(warehouse: Warehouse) -> DataFrame:
    """Summarize a transform run with the row count and distinct ZIP count of each published model."""
    names_df = create_local_df(
        warehouse.spark, [(model,) for model in MODELS], "model string"
    )
    model_dfs = (
        warehouse.model(model).selectExpr(
            f"'{model}' AS model", "zip_code", "true AS is_row"
        )
        for model in MODELS
    )
    return (
        union_by_name([*model_dfs, names_df])
        .groupBy("model")
        .agg(
            count("is_row").alias("row_count"),
            count_distinct("zip_code").alias("zip_count"),
        )
    )


def stage_licenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the license staging view, with columns cast and renamed and ZIPs normalized.

    Keeps all raw rows from all years; unparseable dates and coordinates become null. The view is not
    materialized, so it reflects rows loaded later.
    """
    return publish_licenses(
        output_warehouse(spark, output_dir).register_folder(data_dir, (LICENSES,))
    )


def stage_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare raw requests for the staging merge by casting and renaming columns and normalizing ZIPs.

    Keeps all versions and duplicates. Timestamps have no time zone, and unparseable values become null.
    """
    return STAGED_REQUESTS.stage(read_raw(spark, data_dir, REQUESTS))


def stage_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw tax lots by casting and renaming columns, normalizing ZIPs and expanding borough codes.

    Keeps all years and duplicates. Unparseable values become null, but a year built of 0 is preserved.
    """
    return STAGED_LOTS.stage(read_raw(spark, data_dir, LOTS))


def merge_year_by_year(
    model: StagingModel, raw_df: DataFrame, table: StoredTable
) -> DataFrame:
    """Merge the extracts into a staging table oldest first, with one commit per extract, and return its rows.

    Each extract is read once. If the table already exists, merging resumes from its last staged year.
    """
    extracts = Extracts(raw_df)
    watermark = _last_staged_year(table)
    pending_years = [
        year for year in extracts.years if watermark is None or year >= watermark
    ]
    staged_df = merge_staging(
        model, extracts.through(pending_years[0]) if pending_years else raw_df, table
    )
    for year in pending_years[1:]:
        staged_df = _replace_staged(
            table, merge_extracts(model, staged_df, extracts.of(year), year)
        )
    return staged_df


def merge_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each yearly extract into the request staging table by request ID and return the table.

    Keeps one whole row per ID, ranked by extract year, then cursor, then the remaining raw columns, all descending.
    Requests absent from later extracts retain their last version, and all rows with a null ID are kept. The result
    is identical to a full build over all years.
    """
    raw_df = read_raw(spark, data_dir, REQUESTS)
    return merge_year_by_year(
        STAGED_REQUESTS, raw_df, output_table(spark, output_dir, "requests")
    )


def merge_lots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each yearly extract into the tax lot staging table by lot ID and return the table.

    Keeps one whole row per `bbl`, ranked by extract year, then the remaining raw columns, all descending. Retired
    lots retain their last version, and all rows with a null `bbl` are kept.
    """
    raw_df = read_raw(spark, data_dir, LOTS)
    return merge_year_by_year(
        STAGED_LOTS, raw_df, output_table(spark, output_dir, "lots")
    )


def build_and_check_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all models from a data directory and run the ten declared data quality checks.

    Returns one row per check, whether it passed or failed. `failures` counts null rows or duplicated values. Pass
    the report to `assert_checks_passed` to fail the run if any check failed.
    """
    warehouse = output_warehouse(spark, output_dir).register_folder(data_dir)
    refresh_warehouse(warehouse)
    return run_checks(warehouse.model)
