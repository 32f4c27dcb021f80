"""Tests that jobs return the same results on a warehouse as on its source export."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    create_raw_df,
    collect_sorted_rows,
)
from wardlake.datasets import LOTS, YEAR_COL
from wardlake.jobs import discover_jobs
from wardlake.models.readers import current_requests, read_keyed_lots
from wardlake.models.staging import STAGED_LOTS
from wardlake.plans.transform import refresh_staging, refresh_warehouse
from wardlake.portable_sql import load_statement
from wardlake.sources.warehouse import Warehouse

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    warehouse = Warehouse.scratch(spark).import_folder(odd_dir)
    warehouse.register_lake()
    refresh_warehouse(warehouse)
    return warehouse


@pytest.mark.parametrize(
    "name",
    [
        "business_churn_by_zip",
        "complaints_at_business_address",
        "complaints_by_building_kind",
        "repeated_keys",
        "zip_scorecard",
    ],
)
def test_job_on_warehouse_root_matches_sql(spark, odd_dir, built, name):
    assert_matches_sql(JOBS[name](spark, built.root), odd_dir, load_statement(name))


def test_current_requests_reads_staging_table_without_shuffle(spark, built):
    plan = get_physical_plan(current_requests(spark, built.root, "zip_code", "bbl"))
    assert "staging/requests" in plan and "Exchange" not in plan


def test_stale_staging_table_is_bypassed(spark, warehouse):
    warehouse.lake.import_rows(
        LOTS, create_raw_df(spark, LOTS, [{"bbl": "a", YEAR_COL: "2024"}])
    )
    warehouse.register_lake()
    refresh_staging(warehouse, "merge_lots", STAGED_LOTS)
    warehouse.lake.import_rows(
        LOTS, create_raw_df(spark, LOTS, [{"bbl": "a", YEAR_COL: "2025"}])
    )
    assert collect_sorted_rows(
        read_keyed_lots(spark, warehouse.root, "extract_date")
    ) == [("a", 2025)]


def test_staging_table_is_bypassed_when_unmanaged_files_may_have_changed(
    spark, tmp_path
):
    year_dir = tmp_path / "raw" / "lots" / "2025"
    year_dir.mkdir(parents=True)
    pq.write_table(pa.table({"bbl": ["a"]}), year_dir / "first.parquet")
    warehouse = Warehouse(spark, str(tmp_path), "loose_")
    warehouse.register_lake()
    refresh_staging(warehouse, "merge_lots", STAGED_LOTS)
    pq.write_table(pa.table({"bbl": ["b"]}), year_dir / "second.parquet")
    assert collect_sorted_rows(read_keyed_lots(spark, warehouse.root)) == [
        ("a",),
        ("b",),
    ]
