"""Readers for the staged and current rows in a data directory, which are the inputs to every report.

Selecting the current version of each key requires a shuffle of the raw table. If the warehouse's staging table is
up to date, it is read directly to avoid that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlake.datasets import LICENSES
from wardlake.models.extracts import Extracts
from wardlake.models.staging import (
    IS_ACTIVE,
    STAGED_LICENSES,
    STAGED_LOTS,
    STAGED_REQUESTS,
    StagingModel,
)
from wardlake.sources.inputs import find_lake, read_raw
from wardlake.sources.lake import all_batches_immutable
from wardlake.sources.stored import StoredTable
from wardlake.sources.warehouse import STAGING


def get_merged_batches(table: StoredTable) -> set[tuple[str, str]]:
    """Return the lake's (year, batch) pairs merged into a staging table as of its last update."""
    return {(year, batch) for year, batch in table.head().notes.get("raw_batches", [])}


def _read_staging_if_current(
    spark: SparkSession, data_dir: str, model: StagingModel, columns: Sequence[str]
) -> DataFrame | None:
    """Read the staging table if it is up to date with all landed batches and has the requested columns, else return None."""
    lake = find_lake(spark, data_dir)
    if lake is None:
        return None
    table = StoredTable(spark, f"{data_dir}/{STAGING}/{model.dataset.name}")
    required_cols = columns or model.fields
    batches = lake.batches(model.dataset)
    if (
        all_batches_immutable(batches)
        and get_merged_batches(table) == batches
        and set(required_cols) <= set(table.head().schema.names)
    ):
        return table.read().select(*required_cols)
    return None


def _current(
    spark: SparkSession, data_dir: str, model: StagingModel, columns: Sequence[str]
) -> DataFrame:
    if (
        staging_df := _read_staging_if_current(spark, data_dir, model, columns)
    ) is not None:
        return staging_df
    return model.current(read_raw(spark, data_dir, model.dataset), *columns)


def _read_keyed_records(
    spark: SparkSession, data_dir: str, model: StagingModel, columns: Sequence[str]
) -> DataFrame:
    if (
        staging_df := _read_staging_if_current(
            spark, data_dir, model, [model.key, *columns]
        )
    ) is not None:
        return staging_df.filter(f"{model.key} IS NOT NULL")
    return model.winners(read_raw(spark, data_dir, model.dataset), model.key, *columns)


def current_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the latest version of each request, plus all requests with a null id."""
    return _current(spark, data_dir, STAGED_REQUESTS, columns)


def current_lots(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the latest version of each tax lot, plus all lots with a null id."""
    return _current(spark, data_dir, STAGED_LOTS, columns)


def read_keyed_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read `request_id` and the given columns of the current requests, with one row per non-null `request_id`."""
    return _read_keyed_records(spark, data_dir, STAGED_REQUESTS, columns)


def read_keyed_lots(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read `bbl` and the given columns of the current lots, with one row per non-null `bbl`."""
    return _read_keyed_records(spark, data_dir, STAGED_LOTS, columns)


def read_staged_licenses(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read and stage all license rows from every extract."""
    return STAGED_LICENSES.stage(read_raw(spark, data_dir, LICENSES), *columns)


def read_latest_active_licenses(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read and stage the active licenses from the latest extract."""
    return STAGED_LICENSES.stage(
        Extracts(read_raw(spark, data_dir, LICENSES)).latest().filter(IS_ACTIVE),
        *columns,
    )
