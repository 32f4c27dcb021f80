"""Individual ingest and transform steps that can be run in isolation for debugging."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlake.datasets import (
    LICENSES,
    LOTS,
    REQUESTS,
    INITIAL_CURSOR,
    Dataset,
    run_year,
)
from wardlake.models.extracts import Extracts, extract_year
from wardlake.models.marts import active_licenses, with_known_zip
from wardlake.models.readers import current_requests, read_staged_licenses
from wardlake.models.staging import STAGED_LOTS, STAGED_REQUESTS, STAGING_MODELS
from wardlake.operators.combine import union_by_name
from wardlake.operators.cursors import CursorIndex, CursorPosition, keyset_scan
from wardlake.operators.incremental import incremental_filter, merge_upsert
from wardlake.plans.cursor_loads import ROW_CAP
from wardlake.plans.transform import stage_requests
from wardlake.quality.checks import Check, repeated_values, run_checks
from wardlake.quality.landing import table_row_counts
from wardlake.sources.inputs import PULL_DATE, read_feed, read_raw, read_responses
from wardlake.sources.lake import RAW
from wardlake.sources.pages import column_to_key, parse_response_records
from wardlake.sources.stored import merge_schemas
from wardlake.sources.warehouse import Warehouse


def _read_declared_records(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    responses = read_responses(spark, data_dir).filter(col("dataset") == dataset.name)
    return parse_response_records(
        responses, [column_to_key(name) for name in dataset.columns]
    ).drop("dataset")


def snapshot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the full license snapshot from deduplicated API pages without writing it to the lake."""
    return _read_declared_records(spark, data_dir, LICENSES)


def request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the semi-structured request records into a table without applying the cursor filter."""
    return _read_declared_records(spark, data_dir, REQUESTS)


def feed_above_cursor(
    spark: SparkSession, data_dir: str, after: str = INITIAL_CURSOR
) -> DataFrame:
    """Return the feed rows that a load starting from the given cursor would read."""
    return keyset_scan(read_feed(spark, data_dir), after)


def next_capped_run(
    spark: SparkSession, data_dir: str, after: str = INITIAL_CURSOR, cap: int = ROW_CAP
) -> DataFrame:
    """Return the feed rows for the next row-capped run, with the resume cursor it would save."""
    feed = read_feed(spark, data_dir)
    (end_cursor,) = CursorIndex(feed).end_of_run(
        CursorPosition(after), cap
    ) or CursorPosition(None)
    return keyset_scan(feed, after, end_cursor).withColumn(
        "resume_cursor", lit(end_cursor).cast("string")
    )


def land_feed(
    spark: SparkSession, data_dir: str, run_date: date = PULL_DATE
) -> DataFrame:
    """Write the full feed to the requests partition for the run year and read it back."""
    landed = Warehouse.scratch(spark).lake.year(REQUESTS, run_year(run_date))
    feed = read_feed(spark, data_dir)
    landed.land(feed)
    return landed.read().to(merge_schemas([feed.schema, REQUESTS.schema]))


def append_feed(
    spark: SparkSession, data_dir: str, run_date: date = PULL_DATE
) -> DataFrame:
    """Append the feed to the run year's partition without rewriting it, and read all years back."""
    lake = Warehouse.scratch(spark).lake
    feed = read_feed(spark, data_dir)
    lake.import_rows(REQUESTS, read_raw(spark, data_dir, REQUESTS))
    lake.year(REQUESTS, run_year(run_date)).append(feed)
    return lake.read(REQUESTS).to(merge_schemas([REQUESTS.schema, feed.schema]))


def all_request_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw and feed request versions by column name, keeping duplicates."""
    return union_by_name(
        [read_raw(spark, data_dir, REQUESTS), read_feed(spark, data_dir)]
    )


def requests_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw request files in the catalog and read them by table name."""
    return Warehouse.scratch(spark).register_folder(data_dir, (REQUESTS,)).raw(REQUESTS)


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of every table in the raw schema."""
    return table_row_counts(
        spark, Warehouse.scratch(spark).register_folder(data_dir).schema(RAW)
    )


def requests_after_first_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged requests from all extracts after the first."""
    raw_df = read_raw(spark, data_dir, REQUESTS)
    return STAGED_REQUESTS.stage(
        incremental_filter(
            raw_df, extract_year(), min(Extracts(raw_df).years, default=None)
        )
    )


def upsert_latest_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest extract's keyed lots into those from earlier extracts without persisting the result."""
    extracts = Extracts(read_raw(spark, data_dir, LOTS))
    return merge_upsert(
        STAGED_LOTS.winners(extracts.before_latest()),
        STAGED_LOTS.winners(extracts.latest()),
        "bbl",
    )


def countable_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the business density mart: active licenses with a ZIP."""
    return active_licenses(read_staged_licenses(spark, data_dir))


def countable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the complaint mart: current request versions with a ZIP."""
    return with_known_zip(current_requests(spark, data_dir))


def missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run not-null checks on each dataset's staged key before merging."""
    staged_dfs = {
        model.dataset.name: model.stage(read_raw(spark, data_dir, model.dataset))
        for model in STAGING_MODELS
    }
    return run_checks(
        staged_dfs.get,
        [Check(model.dataset.name, model.key, "not_null") for model in STAGING_MODELS],
    )


def duplicate_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request IDs that would fail the uniqueness check if the extracts were staged without a merge."""
    return repeated_values(stage_requests(spark, data_dir), "request_id")
