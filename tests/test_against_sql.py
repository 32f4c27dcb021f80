"""Check that jobs with a reference SQL statement match DuckDB's result for that statement."""

import pytest

from tests.support import assert_matches_sql
from wardlake.jobs import discover_jobs
from wardlake.portable_sql import load_statement, list_statement_names

JOBS = discover_jobs()
JOBS["model_checks"] = JOBS["build_and_check_models"]

JOBS_WITH_SQL = sorted(JOBS.keys() & list_statement_names())

SAMPLE_DATA_JOBS = (
    "business_owner_groups",
    "complaint_hotspot_regions",
    "complaint_spikes",
    "complaint_type_itemsets",
    "complaints_by_land_value",
    "complaints_near_businesses",
    "fetch_retry_report",
    "lot_lineage",
    "merge_requests",
    "resume_request_ingest",
    "schema_drift_report",
    "yearly_ingest",
    "zip_scorecard",
)

JOBS_WITH_LARGE_DATA_PATHS = (
    "agency_resolution_times",
    "business_owner_groups",
    "complaints_by_value_decile",
    "extract_requests",
    "fetch_retry_report",
    "fill_missing_zip",
    "lot_value_growth",
    "stream_enrich_with_lots",
    "stream_status_changes",
)

EMPTY_INPUT_JOBS = (
    "backfill_complaint_mart",
    "capped_ingest",
    "complaint_hotspot_regions",
    "complaint_type_itemsets",
    "complaints_near_businesses",
    "extract_drift",
    "extract_lots",
    "fill_missing_zip",
    "merge_lots",
    "stream_enrich_with_lots",
    "stream_land_pages",
    "stream_overdue_requests",
    "year_window_scan",
)

NULL_INPUT_JOBS = (
    "business_owner_groups",
    "complaints_by_land_value",
    "merge_requests",
    "quarantine_requests",
    "stream_complaints_by_zip",
    "yearly_ingest",
)


@pytest.mark.parametrize("name", SAMPLE_DATA_JOBS)
def test_job_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), sample_dir, load_statement(name))
