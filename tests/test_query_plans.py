"""Tests for physical plan properties that matter at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import get_physical_plan, create_raw_df
from wardlake.datasets import REQUESTS, YEAR_COL
from wardlake.jobs import discover_jobs
from wardlake.models.extracts import extract_year
from wardlake.models.readers import current_requests, read_latest_active_licenses
from wardlake.models.staging import STAGED_REQUESTS
from wardlake.operators.incremental import incremental_filter
from wardlake.plans.cursor_loads import ordered_page
from wardlake.plans.transform import merge_extracts
from wardlake.reports.agencies import HAS_VALID_TIMESTAMPS
from wardlake.sources.inputs import read_raw
from wardlake.sources.scratch import materialize

JOBS = discover_jobs()


@pytest.mark.parametrize(
    "name",
    [
        "borough_rollup",
        "cast_loss_audit",
        "complaint_spikes",
        "complaints_at_business_address",
        "complaints_per_business_in_force",
        "heavy_hitter_addresses",
        "repeat_complaint_episodes",
        "request_records",
        "zip_scorecard",
    ],
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, tiny_dir, name):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop",
        get_physical_plan(JOBS[name](spark, tiny_dir)),
    )


def test_dedup_scans_once_prunes_columns_and_reduces_rows_before_single_shuffle(
    spark, tiny_dir
):
    plan = get_physical_plan(current_requests(spark, tiny_dir))
    assert "row_number(), 1, Partial" in plan
    assert plan.count("ReadSchema") == plan.count("hashpartitioning(") == 1
    assert "resolution_description" not in plan


def test_filter_does_not_reparse_timestamps(spark, tiny_dir):
    plan = get_physical_plan(
        current_requests(spark, tiny_dir, "created_at", "closed_at").where(
            HAS_VALID_TIMESTAMPS
        )
    )
    assert plan.count("RLIKE(created_date") == plan.count("RLIKE(closed_date") == 1


def test_year_and_cursor_filters_are_pushed_down(spark, tiny_dir):
    assert f"EqualTo({YEAR_COL},2026)" in get_physical_plan(
        read_latest_active_licenses(spark, tiny_dir)
    )
    page_plan = get_physical_plan(ordered_page(spark, tiny_dir))
    assert (
        "GreaterThan(updated_at" in page_plan and "TakeOrderedAndProject" in page_plan
    )


def test_incremental_read_prunes_old_year_partitions(spark, warehouse):
    warehouse.lake.import_rows(
        REQUESTS,
        create_raw_df(spark, REQUESTS, [{YEAR_COL: "2024"}, {YEAR_COL: "2025"}]),
    )
    warehouse.register_lake()
    incremental_df = incremental_filter(
        warehouse.raw(REQUESTS), extract_year(), 2025, inclusive=True
    )
    assert re.search(
        rf"PartitionFilters: \[.*{YEAR_COL}.*>= 2025", get_physical_plan(incremental_df)
    )


def test_merge_scans_and_shuffles_source_and_target_once_each(spark, tiny_dir):
    raw_df = read_raw(spark, tiny_dir, REQUESTS)
    target_df = materialize(STAGED_REQUESTS.current(raw_df))
    plan = get_physical_plan(merge_extracts(STAGED_REQUESTS, target_df, raw_df, 2025))
    assert plan.count("ReadSchema") == plan.count("hashpartitioning(") == 2


def test_identical_null_key_rows_are_preserved_without_partition_skew(
    spark, like_a_cluster
):
    null_key_df = spark.range(8_000).selectExpr(
        "string(NULL) AS unique_key", f"'2025' AS {YEAR_COL}"
    )
    sizes = [
        size
        for _, size in STAGED_REQUESTS.current(null_key_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == 8_000 and max(sizes) < 1_500
