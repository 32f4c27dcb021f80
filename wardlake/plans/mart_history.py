"""Complaint mart history: changes from the latest extract and point-in-time snapshots for each extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, explode, lead, lit

from wardlake.datasets import REQUESTS
from wardlake.models.extracts import Extracts
from wardlake.models.marts import (
    AREA_KEYS,
    REQUEST_INPUT_COLUMNS,
    complaint_counts,
    with_known_zip,
)
from wardlake.models.staging import STAGED_REQUESTS
from wardlake.operators.combine import join_null_safe
from wardlake.operators.incremental import KEYLESS_ROW_ID
from wardlake.session import run_concurrently
from wardlake.sources.inputs import read_raw
from wardlake.sources.scratch import materialize
from wardlake.sources.stored import output_table


def diff_marts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two versions of the complaint mart."""
    old_df = old_df.toDF(*AREA_KEYS, "old_count", "old_types")
    new_df = new_df.toDF(*AREA_KEYS, "new_count", "new_types")
    joined_df = join_null_safe(old_df, new_df, AREA_KEYS, "full")
    return joined_df.filter(
        "NOT (old_count <=> new_count AND old_types <=> new_types)"
    ).selectExpr(
        *AREA_KEYS,
        "CASE WHEN old_count IS NULL THEN 'insert' WHEN new_count IS NULL THEN 'delete' ELSE 'update' END AS change",
        "old_count",
        "new_count",
        "old_types",
        "new_types",
    )


def apply_changes(mart_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of `diff_marts` to a mart. Idempotent, because the changes hold final values."""
    unchanged_df = join_null_safe(
        mart_df, changes.select(*AREA_KEYS), AREA_KEYS, "left_anti"
    )
    return unchanged_df.union(
        changes.filter("change <> 'delete'").select(
            *AREA_KEYS, "new_count", "new_types"
        )
    )


def complaint_mart_delta(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored complaint mart with the latest extract and publish only the changed rows.

    Returns one row per inserted, updated or deleted ZIP and borough, with its old and new counts, so downstream
    consumers can avoid a full reload.
    """
    raw_df = read_raw(spark, data_dir, REQUESTS)
    table = output_table(spark, output_dir, "complaints_by_zip")

    def build_mart(df: DataFrame) -> DataFrame:
        return complaint_counts(STAGED_REQUESTS.current(df, *REQUEST_INPUT_COLUMNS))

    old_df, new_df = run_concurrently(
        spark,
        lambda: table.replace(build_mart(Extracts(raw_df).before_latest())),
        lambda: materialize(build_mart(raw_df)),
    )
    changes = output_table(spark, output_dir, "complaint_mart_delta").replace(
        diff_marts(old_df, new_df)
    )
    table.replace(apply_changes(old_df, changes))
    return changes


def complaint_mart_as_of(raw_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute a snapshot of the complaint mart as of each given extract year in a single pass over the requests.

    A version is valid from its extract year until the request's next version. Versions are pre-aggregated by
    validity interval, so only the aggregates are exploded per year.
    """
    columns = (*REQUEST_INPUT_COLUMNS, "extract_date")
    version_window = Window.partitionBy("request_id", KEYLESS_ROW_ID).orderBy(
        "extract_date"
    )
    return (
        STAGED_REQUESTS.yearly(raw_df, "request_id", KEYLESS_ROW_ID, *columns)
        .withColumn("superseded_in", lead("extract_date").over(version_window))
        .transform(with_known_zip)
        .groupBy(*columns, "superseded_in")
        .count()
        .withColumn("as_of_year", explode(lit(list(years)).cast("array<int>")))
        .filter(
            "as_of_year >= extract_date AND (superseded_in IS NULL OR as_of_year < superseded_in)"
        )
        .groupBy("as_of_year", *AREA_KEYS)
        .agg(
            F.sum("count").alias("complaint_count"),
            count_distinct("complaint_type").alias("distinct_complaint_types"),
        )
    )


def backfill_complaint_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Backfill complaint mart snapshots for every extract, or only `years`, so past reports can be reproduced.

    Each `as_of_year` partition uses the latest version of each request up to that extract; later corrections do
    not affect earlier snapshots.
    """
    raw_df = read_raw(spark, data_dir, REQUESTS)
    history = complaint_mart_as_of(
        raw_df, Extracts(raw_df).years if years is None else years
    )
    return output_table(spark, output_dir, "complaint_mart_history").replace_partitions(
        history, "as_of_year", years
    )
