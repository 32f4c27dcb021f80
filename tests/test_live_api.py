"""Tests for the live API reader using a mock transport. The URL, credentials and records are fake."""

import json
import re
import sqlite3
import subprocess
import sys
from collections import Counter
from contextlib import closing
from dataclasses import replace
from io import BytesIO
from urllib.error import HTTPError
from urllib.request import Request

import pytest
from pyspark import cloudpickle

from tests.support import collect_sorted_rows
from wardlake.datasets import LOTS, REQUESTS, INITIAL_CURSOR
from wardlake.plans.ingest import ingest_dataset
from wardlake.quality.api_audits import fetch_retry_report
from wardlake.sources.api import (
    PAGES_PER_RANGE,
    ApiError,
    ApiSettings,
    ApiConnection,
    LiveApi,
    send,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SETTINGS = ApiSettings(
    "https://api.invalid/views/",
    {"requests": "aaaa-1111", "lots": "bbbb-2222"},
    ("user", "word"),
    page_size=2,
    connections=2,
    requests_per_second=float("inf"),
    sleep=lambda seconds: None,
)

COLUMNS = (":id", ":updated_at", "unique_key", "created_date")
CREATED = [
    "2025-12-31T23:59:59.999",
    "2026-01-01T00:00:00.000",
    *["2027-01-01T00:00:00.000"] * 8,
]
RECORDS = [
    (f"row-{key}'", f"2025-01-0{day}T00:00:00.000", key, created)
    for key, day, created in zip("abcdefghij", "1222223449", CREATED)
]


def answer_query(request, timeout):
    query = re.sub(r":(id|updated_at)\b", r'":\1"', json.loads(request.data)["query"])
    with closing(sqlite3.connect(":memory:")) as database:
        database.row_factory = sqlite3.Row
        database.execute(f"CREATE TABLE records {COLUMNS}")
        database.executemany(
            "INSERT INTO records VALUES (?, ?, ?, ?)", reversed(RECORDS)
        )
        rows = database.execute(
            re.sub(r"(?= WHERE| ORDER|$)", " FROM records", query, count=1)
        )
        return 200, json.dumps([dict(row) for row in rows])


def make_failing_transport(*keys):
    """Return a transport that responds with HTTP 503 for pages containing any of the given record keys."""

    def transport(request, timeout):
        status, body = answer_query(request, timeout)
        return (
            (503, "busy")
            if any(f'"unique_key": "{key}"' in body for key in keys)
            else (status, body)
        )

    return transport


def make_row_limited_transport(max_rows):
    def transport(request, timeout):
        status, body = answer_query(request, timeout)
        return status, (
            json.dumps(json.loads(body)[:max_rows])
            if b"SELECT *" in request.data
            else body
        )

    return transport


def ingest(partition, transport=answer_query, **overrides):
    action, result = ingest_dataset(
        partition, LiveApi(replace(SETTINGS, transport=transport, **overrides)).pull
    )
    return (
        action,
        result.lost_pages,
        "".join(key for (key,) in collect_sorted_rows(partition.read(), "unique_key")),
    )


@pytest.mark.parametrize(
    ("dataset", "page_size"), [(REQUESTS, 2), (REQUESTS, 50), (LOTS, 3)]
)
def test_pulls_each_row_once_when_cursor_ties_span_pages(warehouse, dataset, page_size):
    assert ingest(warehouse.lake.year(dataset, "2026"), page_size=page_size) == (
        "load",
        0,
        "abcdefghij",
    )


def test_pull_resumes_from_lost_page(warehouse):
    partition = warehouse.lake.year(REQUESTS, "2026")
    assert ingest(partition, make_failing_transport("d")) == ("load", 1, "abefghij")
    assert partition.resume_token() == INITIAL_CURSOR
    assert ingest(partition) == ("resume", 0, "abcdefghij")
    assert partition.resume_token() is None


@pytest.mark.parametrize(("day", "keys"), [(3, "hij"), (9, "")])
def test_pull_starts_after_saved_cursor_and_completes_load(warehouse, day, keys):
    partition = warehouse.lake.year(REQUESTS, "2026")
    partition.save_token(f"2025-01-0{day}T00:00:00.000")
    assert ingest(partition) == ("resume", 0, keys)
    assert partition.resume_token() is None


def test_capped_pulls_keep_cursor_ties_together_and_retry_lost_pages_before_advancing(
    warehouse,
):
    partition = warehouse.lake.year(replace(REQUESTS, row_cap=3), "2026")
    assert ingest(partition, make_failing_transport("d")) == ("load", 1, "abef")
    assert ingest(partition) == ("resume", 0, "abcdef")
    assert partition.resume_token() == "2025-01-02T00:00:00.000"
    assert ingest(partition) == ("resume", 0, "abcdefghi")
    assert ingest(partition) == ("resume", 0, "abcdefghij")
    assert ingest(partition) == ("skip", 0, "abcdefghij")


def test_retry_report_reads_live_pull_from_warehouse(spark, warehouse):
    ingest(warehouse.lake.year(REQUESTS, "2026"), make_failing_transport("d"))
    report_df = fetch_retry_report(spark, warehouse.root)
    assert collect_sorted_rows(report_df, "dataset", "response_count", "outcome") == [
        ("requests", 3, "lost")
    ]


def test_year_window_includes_start_and_excludes_end(warehouse):
    assert ingest(
        warehouse.lake.year(replace(REQUESTS, created_in_run_year=True), "2026")
    ) == ("load", 0, "b")


def test_paginates_and_resumes_with_custom_cursor_column(warehouse):
    partition = warehouse.lake.year(
        replace(LOTS, cursor="created_date", row_cap=2), "2026"
    )
    assert (ingest(partition), partition.resume_token()) == (
        ("load", 0, "ab"),
        CREATED[1],
    )
    assert (ingest(partition), partition.resume_token()) == (
        ("resume", 0, "abcdefghij"),
        None,
    )


@pytest.mark.parametrize("dataset", [LOTS, REQUESTS], ids=["snapshot", "cursor"])
def test_fetches_remaining_rows_of_partial_pages(warehouse, dataset):
    assert ingest(
        warehouse.lake.year(dataset, "2026"), make_row_limited_transport(3), page_size=5
    ) == ("load", 0, "abcdefghij")


def test_snapshot_below_expected_row_count_stays_incomplete(warehouse):
    partition = warehouse.lake.year(replace(LOTS, columns=("unique_key",)), "2026")
    assert ingest(partition, make_row_limited_transport(0), page_size=5) == (
        "load",
        2,
        "",
    )
    assert ingest(partition, page_size=5) == ("resume", 0, "abcdefghij")


def test_resumed_snapshot_fetches_only_lost_pages(warehouse):
    partition = warehouse.lake.year(LOTS, "2026")
    assert ingest(partition, make_failing_transport("a", "c")) == ("load", 2, "efghij")
    assert ingest(partition, make_failing_transport(*"cegi")) == (
        "resume",
        1,
        "abefghij",
    )
    assert ingest(partition, make_failing_transport(*"aegi")) == (
        "resume",
        0,
        "abcdefghij",
    )


def test_cursor_ranges_are_balanced_despite_skewed_cursor_values(warehouse):
    partition = warehouse.lake.year(REQUESTS, "2026")
    ingest(partition)
    rows_per_range = Counter()
    for page in partition.response_log().read().collect():
        rows_per_range[page.page_id // PAGES_PER_RANGE] += len(json.loads(page.body))
    assert list(rows_per_range.values()) == [2] * 5


def make_mock_connection(outcomes, **settings):
    """Return a connection that replays `outcomes` in order, plus lists recording its requests and sleep durations."""
    requests = []
    delays = []
    remaining_outcomes = iter(outcomes)

    def transport(request, timeout):
        requests.append((request, timeout))
        if isinstance(outcome := next(remaining_outcomes), Exception):
            raise outcome
        return outcome

    settings = replace(SETTINGS, transport=transport, sleep=delays.append, **settings)
    return ApiConnection(settings, replace(LOTS, retries=4), "2026"), requests, delays


def test_retries_use_exponential_backoff_and_reset_per_request():
    failures = [TimeoutError(), (400, "{}"), (429, "[]"), (200, '[{"a": NaN}]')]
    connection, requests, delays = make_mock_connection(
        [*failures, (200, "[{}]"), *failures, (500, "")]
    )
    assert [response.records for response in connection.ask("first")] == [None] * 4 + [
        [{}]
    ]
    assert [response.status for response in connection.ask("second")] == [
        None,
        400,
        429,
        200,
        500,
    ]
    assert delays == [5, 10, 20, 40] * 2

    request, timeout = requests[0]
    assert (request.get_method(), request.full_url) == (
        "POST",
        "https://api.invalid/views/bbbb-2222/query.json",
    )
    assert (request.get_header("Authorization"), timeout) == ("Basic dXNlcjp3b3Jk", 30)
    assert "word" not in repr(SETTINGS)


def test_connection_unpickles_on_executor_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(ApiConnection(SETTINGS, REQUESTS, "2026").fetch)
    unpickle_script = "import pickle, sys; sys.modules['wardlake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
    )


def test_connections_share_rate_limit():
    connection, _, delays = make_mock_connection(
        [(200, "[]")] * 2, connections=4, requests_per_second=0.1
    )
    for query in ("first", "second"):
        list(connection.ask(query))
    assert delays == [pytest.approx(40, abs=1)]


@pytest.mark.parametrize(
    ("outcomes", "attempts"), [([(403, "")], 1), ([(404, "")], 1), ([(503, "")] * 5, 5)]
)
def test_row_count_raises_on_non_retryable_status_or_exhausted_retries(
    outcomes, attempts
):
    connection, requests, _ = make_mock_connection(outcomes)
    with pytest.raises(ApiError):
        connection.row_count({})
    assert len(requests) == attempts


def test_send_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(request, timeout):
        raise HTTPError(
            request.full_url, 429, "Too Many Requests", {}, BytesIO(b"slow down")
        )

    monkeypatch.setattr("wardlake.sources.api.urlopen", raise_http_error)
    assert send(Request("https://api.invalid"), 30) == (429, "slow down")
