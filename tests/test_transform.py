"""Tests for merges, refreshes and history tables across multiple runs."""

from datetime import date

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_raw_df,
    collect_sorted_rows,
    run_sql,
    stopping_at_commit,
    write_data_dir,
)
from wardlake.datasets import CURSOR_COL, DATASETS, LOTS, REQUESTS, YEAR_COL
from wardlake.models.staging import STAGED_LOTS, STAGED_REQUESTS
from wardlake.plans.change_history import license_history
from wardlake.plans.ingest import replay_source
from wardlake.plans.mart_history import (
    apply_changes,
    backfill_complaint_mart,
    complaint_mart_delta,
)
from wardlake.plans.transform import (
    merge_staging,
    merge_year_by_year,
    refresh_staging,
    refresh_warehouse,
)
from wardlake.plans.whole_year import run_whole_year
from wardlake.portable_sql import resolve_dependencies, load_statement
from wardlake.quality.checks import Check, CheckFailed, assert_checks_passed, run_checks
from wardlake.quality.raw_audits import quarantine_requests
from wardlake.session import create_local_df
from wardlake.sources.inputs import read_raw, read_responses
from wardlake.sources.stored import StoredTable
from wardlake.sources.warehouse import MODELS


def test_merge_staging_upserts_and_picks_up_late_rows_from_latest_year(spark, tmp_path):
    table, rows = StoredTable(spark, str(tmp_path / "requests")), []

    def merge():
        merged_df = merge_staging(
            STAGED_REQUESTS, create_raw_df(spark, REQUESTS, rows), table
        )
        return collect_sorted_rows(
            merged_df, "request_id", "request_status", "extract_date"
        )

    assert merge() == []
    rows += [
        {"unique_key": "1", YEAR_COL: "2024"},
        {"unique_key": "2", "status": "Open", YEAR_COL: "2024"},
        {YEAR_COL: "2024"},
    ]
    assert merge() == [("1", None, 2024), ("2", "Open", 2024), (None, None, 2024)]

    rows += [{"unique_key": "2"}, {"unique_key": "3", "status": "Open"}, {}, {}]
    with stopping_at_commit("requests"):
        merge()
    assert table.read().count() == 3
    merge()

    rows += [
        {"unique_key": "3", "status": "Closed", CURSOR_COL: "2024-12-01T00:00:00.000"},
        {},
    ]
    null_key_rows = [(None, None, 2024), *[(None, None, 2025)] * 3]
    assert (
        merge()
        == merge()
        == [("1", None, 2024), ("2", None, 2025), ("3", "Closed", 2025), *null_key_rows]
    )

    rows += [{"unique_key": "not read", YEAR_COL: "2024"}]
    assert len(merge()) == 7


def test_merge_year_by_year_resumes_from_last_staged_year(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "lots"))
    rows = [
        {"bbl": lot, YEAR_COL: year}
        for year in ("2023", "2024", "2025")
        for lot in ("a", year, None)
    ]
    merge_year_by_year(STAGED_LOTS, create_raw_df(spark, LOTS, rows[:-4]), table)
    merged_df = merge_year_by_year(STAGED_LOTS, create_raw_df(spark, LOTS, rows), table)
    assert_rows(merged_df, STAGED_LOTS.current(create_raw_df(spark, LOTS, rows)))
    assert table.head().number == 4


def test_interrupted_incremental_refresh_matches_full_build_after_retry(
    spark, warehouse, odd_dir
):
    def ingest_rows(condition):
        for dataset in DATASETS:
            warehouse.lake.import_rows(
                dataset, read_raw(spark, odd_dir, dataset).filter(condition)
            )
        warehouse.register_lake()

    ingest_rows(f"{YEAR_COL} <> '2026'")
    refresh_warehouse(warehouse)
    published_rows = collect_sorted_rows(warehouse.model("complaints_by_zip"))
    ingest_rows(f"{YEAR_COL} = '2026'")
    with stopping_at_commit("marts/complaints_by_zip"):
        refresh_warehouse(warehouse)
    assert collect_sorted_rows(warehouse.model("complaints_by_zip")) == published_rows

    refresh_warehouse(warehouse)
    for model in MODELS:
        assert_matches_sql(warehouse.model(model), odd_dir, load_statement(model))


def test_refresh_reads_only_changed_years_and_skips_write_without_new_files(
    spark, warehouse, caplog
):
    def refresh(*rows):
        warehouse.lake.import_rows(LOTS, create_raw_df(spark, LOTS, rows))
        warehouse.register_lake()
        return refresh_staging(warehouse, "merge_lots", STAGED_LOTS)

    with caplog.at_level("INFO", "wardlake"):
        refresh({"bbl": "a", YEAR_COL: "2024"}, {YEAR_COL: "2024"})
        refresh({"bbl": "b"}, {})
        files = refresh({"bbl": "a"}).inputFiles()
        staged_df = refresh()
    steps = [
        message.partition(": ")[2]
        for message in caplog.messages
        if message.startswith("merge_lots")
    ]
    assert steps == ["building from all years", *["merging the years from 2025 on"] * 2]
    assert collect_sorted_rows(staged_df, "bbl", "extract_date") == [
        ("a", 2025),
        ("b", 2025),
        (None, 2024),
        (None, 2025),
    ]
    assert sorted(staged_df.inputFiles()) == sorted(files)


def test_refresh_stages_overwritten_and_backfilled_years_and_supports_fractional_averages(
    spark, warehouse
):
    def ingest_and_refresh_lots(year, *lot_ids, **options):
        rows = [(lot_id, "20001", str(1920 + i)) for i, lot_id in enumerate(lot_ids)]
        warehouse.lake.year(LOTS, year).land(
            create_local_df(spark, rows, "bbl string, zipcode string, yearbuilt string")
        )
        warehouse.register_lake()
        refresh_warehouse(warehouse, **options)
        return collect_sorted_rows(warehouse.model("merge_lots"), "bbl", "extract_date")

    ingest_and_refresh_lots("2025", "a", "b")
    assert ingest_and_refresh_lots("2025", "a") == [("a", 2025)]
    assert ingest_and_refresh_lots("2023", "a", "c", fractional=True) == [
        ("a", 2025),
        ("c", 2023),
    ]
    assert collect_sorted_rows(
        warehouse.model("complaints_by_land_value"), "avg_year_built"
    ) == [(1920.5,)]


def test_run_whole_year_matches_full_rebuild_and_is_idempotent(
    spark, warehouse, odd_dir, tmp_path
):
    def query_rows(sql):
        columns, rows = run_sql(
            odd_dir,
            resolve_dependencies(f"-- uses: appended_requests, extract_lots\n{sql}"),
        )
        return [dict(zip(columns, row)) for row in rows]

    combined_dir = write_data_dir(
        tmp_path,
        raw_licenses=query_rows("FROM raw_licenses"),
        raw_requests=query_rows("FROM raw_requests UNION ALL FROM appended_requests"),
        raw_lots=query_rows(
            "FROM raw_lots WHERE partition_0 <> '2026' UNION ALL FROM extract_lots"
        ),
    )
    warehouse.import_folder(odd_dir).register_lake()
    refresh_warehouse(warehouse)
    for _ in range(2):
        mart_df = run_whole_year(
            warehouse, replay_source(read_responses(spark, odd_dir)), date(2026, 1, 1)
        )
        assert_matches_sql(
            mart_df, combined_dir, load_statement("complaints_by_land_value")
        )
    assert_matches_sql(
        warehouse.report("model_checks").read(),
        combined_dir,
        load_statement("model_checks"),
    )
    lost_pages_sql = """-- uses: fetch_retry_report
        SELECT dataset, page_id FROM fetch_retry_report WHERE outcome = 'lost' AND dataset IN ('requests', 'lots')"""
    assert_matches_sql(
        warehouse.report("lost_pages").read(),
        odd_dir,
        resolve_dependencies(lost_pages_sql),
    )


def test_all_checks_run_and_error_lists_every_failure(spark):
    model_df = create_local_df(
        spark,
        [("a", ""), ("a", ""), ("a", "x"), (None, "y"), (None, "z")],
        "id string, name string",
    )
    checks = [
        Check("m", "id", "not_null"),
        Check("m", "id", "unique"),
        Check("m", "name", "not_null"),
    ]
    report_df = run_checks(lambda _: model_df, checks)
    assert_rows(
        report_df,
        [(*checks[0], 2, False), (*checks[1], 1, False), (*checks[2], 0, True)],
    )
    with pytest.raises(
        CheckFailed, match=r"not_null on m.id \(2\), unique on m.id \(1\)"
    ):
        assert_checks_passed(report_df)
    assert_checks_passed(report_df.filter("passed"))


def test_mart_delta_updates_stored_mart_and_is_idempotent(spark, odd_dir, tmp_path):
    changes_df = complaint_mart_delta(spark, odd_dir, str(tmp_path))
    mart_df = StoredTable(spark, f"{tmp_path}/complaints_by_zip").read()
    assert_matches_sql(mart_df, odd_dir, load_statement("complaints_by_zip"))
    assert_rows(apply_changes(mart_df, changes_df), mart_df)


def test_single_year_backfill_rewrites_only_that_partition(spark, tiny_dir, tmp_path):
    first_df = backfill_complaint_mart(spark, tiny_dir, str(tmp_path))
    second_df = backfill_complaint_mart(spark, tiny_dir, str(tmp_path), years=[2024])
    assert_rows(second_df, first_df)
    rewritten_files = set(first_df.inputFiles()) ^ set(second_df.inputFiles())
    assert rewritten_files and all("=2024/" in path for path in rewritten_files)


def test_license_history_is_idempotent(spark, tiny_dir, tmp_path):
    first_rows, second_rows = (
        collect_sorted_rows(license_history(spark, tiny_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first_rows == second_rows


def test_each_request_is_accepted_or_quarantined_exactly_once_after_rerun(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        quarantined_df = quarantine_requests(spark, odd_dir, str(tmp_path))
    accepted_df = StoredTable(spark, f"{tmp_path}/accepted_requests").read()
    assert accepted_df.columns == list(STAGED_REQUESTS.fields)
    assert (
        accepted_df.count() + quarantined_df.count()
        == read_raw(spark, odd_dir, REQUESTS).count()
    )
