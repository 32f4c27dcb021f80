"""Tests that streaming results are unaffected by crashes, restarts, replays and arrival order."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    create_raw_df,
    collect_sorted_rows,
    run_sql,
    stopping_at_commit,
    write_data_dir,
)
from wardlake.datasets import REQUESTS, YEAR_COL
from wardlake.portable_sql import resolve_dependencies, load_statement
from wardlake.sources.files import Folder
from wardlake.sources.inputs import read_feed
from wardlake.streaming.job import STATE_PARTITIONS, deduplicate_stream
from wardlake.streaming.landing import (
    PageLanding,
    RequestUpsert,
    VersionDedup,
    stream_dedup_requests,
)
from wardlake.streaming.live_marts import LiveComplaintMart


def split_table_in_half(data_dir: str, table_name: str, sort_key: tuple[str, str]):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by([sort_key])
    return rows[: len(rows) // 2], rows[len(rows) // 2 :]


def split_feed_newest_first(data_dir: str):
    return split_table_in_half(data_dir, "request_feed", ("received_at", "descending"))


def run_with_crash_and_replay(
    job_factory, root: Path, batches, crash_at: str | None = None
):
    """Run a new job instance per batch, optionally crash mid-batch, then replay the last batch."""
    (root / "inbox").mkdir()
    for batch_id, rows in enumerate(batches):
        pq.write_table(rows, root / "inbox" / f"{batch_id}.parquet")
        if batch_id and crash_at:
            with stopping_at_commit(crash_at):
                job_factory().catch_up()
        job_factory().catch_up()
    for commit_file in root.glob(f"_checkpoints/*/commits/*{len(batches) - 1}*"):
        commit_file.unlink()
    job_factory().catch_up()
    job_factory().catch_up()
    return job_factory().result()


def test_mart_retracts_superseded_versions_using_only_state_store(spark, tmp_path):
    batches = [
        [
            ("1", "a", "10009"),
            ("1", "b", "10001"),
            ("2", None, "10001"),
            ("3", "a", "10003"),
        ],
        [("1", "a", "10009"), ("2", "a", "10002"), ("3", "a", None)],
        [("1", "c", "10002"), ("2", "b", "10002"), ("2", None, "10009")],
    ]
    root = tmp_path / "job"
    (root / "inbox").mkdir(parents=True)
    for batch_id, versions in enumerate(batches):
        feed = [
            {
                "feed_id": 10 * batch_id + i,
                "unique_key": key,
                "updated_at": cursor,
                "incident_zip": zip_code,
            }
            for i, (key, cursor, zip_code) in enumerate(versions)
        ]
        data_dir = write_data_dir(tmp_path / str(batch_id), request_feed=feed)
        pq.write_table(
            pq.read_table(f"{data_dir}/request_feed.parquet"),
            root / "inbox" / f"{batch_id}.parquet",
        )
        if batch_id == 1:
            with stopping_at_commit("/complaints_by_zip"):
                LiveComplaintMart(spark, str(root)).catch_up()
        LiveComplaintMart(spark, str(root)).catch_up()
    assert collect_sorted_rows(
        LiveComplaintMart(spark, str(root)).result(), "zip_code", "complaint_count"
    ) == [("10002", 2)]
    assert (root / "_checkpoints/mart/state").is_dir() and not (
        root / "requests"
    ).exists()


def test_seeding_upserts_later_extract_idempotently(spark, warehouse):
    job = RequestUpsert(spark)
    for year, status in (("2025", "Open"), ("2026", "Closed")):
        extract_df = create_raw_df(
            spark, REQUESTS, [{"unique_key": "1", "status": status, YEAR_COL: year}]
        )
        warehouse.lake.import_rows(REQUESTS, extract_df)
        job.seed_from(warehouse.lake)
        job.seed_from(warehouse.lake)
        assert collect_sorted_rows(job.result(), "request_id", "request_status") == [
            ("1", status)
        ]
    assert job.requests.table.head().number == 2


def test_page_landing_matches_sql_and_records_failed_responses(
    spark, odd_dir, tmp_path
):
    batches = split_table_in_half(odd_dir, "api_pages", ("response_id", "ascending"))
    result_df = run_with_crash_and_replay(
        lambda: PageLanding(spark, str(tmp_path), run_date=date(2026, 1, 1)),
        tmp_path,
        batches,
        "lots/2026",
    )
    assert_matches_sql(result_df, odd_dir, load_statement("stream_land_pages"))
    failed_sql = resolve_dependencies(
        "-- uses: judged_responses\nSELECT response_id FROM judged_responses WHERE records IS NULL"
    )
    assert_matches_sql(
        PageLanding(spark, str(tmp_path)).failed.read().select("response_id"),
        odd_dir,
        failed_sql,
    )


DISTINCT_VERSIONS_SQL = "SELECT DISTINCT unique_key, updated_at FROM request_feed WHERE unique_key IS NOT NULL"


def test_dedup_keeps_one_complete_row_per_version(spark, odd_dir, tmp_path):
    deduped_df = run_with_crash_and_replay(
        lambda: VersionDedup(spark, str(tmp_path)),
        tmp_path,
        split_feed_newest_first(odd_dir),
    )
    feed_df = read_feed(spark, odd_dir)
    assert_matches_sql(
        deduped_df.select("unique_key", "updated_at"), odd_dir, DISTINCT_VERSIONS_SQL
    )
    assert set(collect_sorted_rows(deduped_df)) <= set(collect_sorted_rows(feed_df))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/keyless"), feed_df.filter("unique_key IS NULL")
    )


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("wardlake.streaming.job.INBOX_BYTES_PER_PARTITION", 1)
    (tmp_path / "inbox").mkdir()
    for batch_id, rows in enumerate(split_feed_newest_first(odd_dir)):
        pq.write_table(rows, tmp_path / "inbox" / f"{batch_id}.parquet")
    job = RequestUpsert(spark, str(tmp_path))
    job.catch_up()
    assert job.requests.table.head().number == 2


def test_replay_preserves_session_config(spark, tiny_dir):
    original_conf = spark.conf.getAll
    assert_rows(
        stream_dedup_requests(spark, tiny_dir).drop("feed_id"),
        run_sql(tiny_dir, DISTINCT_VERSIONS_SQL)[1],
    )
    assert spark.conf.getAll == original_conf


def test_state_partitions_match_default_parallelism_unless_configured(spark, tiny_dir):
    default_session = spark.newSession()
    default_session.conf.unset(STATE_PARTITIONS)
    configured_session = spark.newSession()
    configured_session.conf.set(STATE_PARTITIONS, 3)
    for session, expected in (
        (default_session, spark.sparkContext.defaultParallelism),
        (configured_session, 3),
    ):
        job = VersionDedup(session)
        job.replay(read_feed(session, tiny_dir), deliveries=1)
        assert (
            len(Folder(spark, job.root).subfolders("_checkpoints/versions/state/0"))
            == expected
        )


def test_hot_key_duplicates_are_filtered_before_shuffle(spark):
    df = spark.range(30_000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, 'hot', nullif(string(id % 7), '0')) AS key"
    )
    deduped_df = deduplicate_stream(df, ["key"])
    assert_rows(deduped_df, df.distinct())
    plan_tree = get_physical_plan(deduplicate_stream(df, ["key"])).partition("\n\n")[0]
    assert (
        plan_tree.index("Exchange")
        < plan_tree.index("Filter")
        < plan_tree.index("ArrowEvalPython")
    )
