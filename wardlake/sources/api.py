"""Extract datasets from the live HTTP API, fetching pages on the executors.

A pull is planned as a DataFrame of start pages. A snapshot is split into offset ranges, and paging continues after
a short page until its range is complete. A dataset with a cursor is split into ranges of equal row count, each read
with keyset pagination on (cursor, row id), so neither ties nor concurrent updates cause other rows to be skipped.
Every response, including failures, is written to a response log. Rows are landed from that log, and an incomplete
pull reuses it and refetches only its failed pages.
"""

from __future__ import annotations

import base64
import json
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import islice, pairwise
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit, monotonically_increasing_id

from wardlake.datasets import EMPTY_CURSOR, Dataset
from wardlake.operators.incremental import get_high_water_mark
from wardlake.session import create_local_df
from wardlake.sources.lake import LandedYear
from wardlake.sources.pages import Pull

ROW_ID = ":id"
"""The API's unique row id. Dataset keys may be null or duplicated, so they do not give a stable page order."""

RETRYABLE_STATUSES = frozenset({None, 200, 400, 408, 429, *range(500, 600)})
"""None is a timeout; 200 is retried if the body is malformed; the API returns 400 when it is not ready."""

AUTH_FAILURE_STATUSES = frozenset({401, 403})
"""Rejected credentials abort the whole pull. Any other non-retryable status fails only its page."""

RANGES_PER_CONNECTION = 8
PAGES_PER_RANGE = 2**32
MAX_BUFFERED_RESPONSES = 32

FETCH_SCHEMA = (
    "page_id bigint, position string, attempt int, fetched_at timestamp_ntz, http_status int, body string,"
    " answered boolean"
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PagePosition = dict[str, Any]


class ApiError(RuntimeError):
    """Raised when the API rejects the credentials or a pull cannot be planned."""


def send(request: Request, timeout: float) -> tuple[int, str]:
    """Send one HTTP request and return its status and body."""
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, error.read().decode(errors="replace")


@dataclass(frozen=True)
class ApiSettings:
    """API connection settings. `resources` maps dataset names to API resource ids.

    Each dataset's pull uses at most `connections` tasks, which share the `requests_per_second` rate limit.
    """

    base_url: str
    resources: Mapping[str, str]
    credentials: tuple[str, str] | None = field(default=None, repr=False)
    page_size: int = 1_000
    connections: int = 8
    requests_per_second: float = 8.0
    timeout_seconds: float = 30.0
    first_wait_seconds: float = 5.0
    transport: Callable[[Request, float], tuple[int, str]] = send
    sleep: Callable[[float], None] = time.sleep


class ApiResponse(NamedTuple):
    """A single API response. `records` is None unless the request succeeded with a valid body."""

    status: int | None
    body: str | None
    records: list[dict[str, Any]] | None


def _parse_records(body: str | None) -> list[dict[str, Any]] | None:
    try:
        # int() raises on NaN and Infinity, which Python would otherwise accept although they are not valid JSON.
        parsed = json.loads(body or "", parse_constant=int)
    except ValueError:
        return None
    return (
        parsed
        if isinstance(parsed, list)
        and all(isinstance(record, dict) for record in parsed)
        else None
    )


def _quote_literal(value: object) -> str:
    return "'" + str(value).replace("'", "''") + "'"


class ApiConnection:
    """Per-task API client for one dataset and run year, with rate limiting and a per-request retry limit.

    A page's `position` defines the rows it requests: cursor values above `after` and up to `through`, with ties
    broken by `after_id` and `through_id`, and rows from `offset` up to `end`. All of these keys are optional.
    A position with an offset and no end is a single page.
    """

    def __init__(self, settings: ApiSettings, dataset: Dataset, year: str):
        self._settings = settings
        self._url = f"{settings.base_url.rstrip('/')}/{settings.resources[dataset.name]}/query.json"
        self._retries = dataset.retries
        self._cursor = dataset.cursor_key
        self._order = ", ".join(filter(None, (self._cursor, ROW_ID)))
        created_col = dataset.created_column
        year_conditions = [
            f"{created_col} >= '{year}-01-01'",
            f"{created_col} < '{int(year) + 1}-01-01'",
        ]
        self._conditions = year_conditions if dataset.created_in_run_year else []
        self._free_at = 0.0

    def _ask_once(self, query: str) -> ApiResponse:
        settings = self._settings
        if (wait_seconds := self._free_at - time.time()) > 0:
            settings.sleep(wait_seconds)
        self._free_at = (
            time.time() + settings.connections / settings.requests_per_second
        )

        request = Request(
            self._url,
            json.dumps({"query": query}).encode(),
            {"Content-Type": "application/json"},
        )
        if settings.credentials:
            encoded_credentials = base64.b64encode(
                ":".join(settings.credentials).encode()
            ).decode()
            request.add_unredirected_header(
                "Authorization", f"Basic {encoded_credentials}"
            )
        try:
            status, body = settings.transport(request, settings.timeout_seconds)
        except (OSError, HTTPException):
            status, body = None, None
        if status in AUTH_FAILURE_STATUSES:
            raise ApiError(f"{self._url} answered with status {status}")
        return ApiResponse(
            status, body, _parse_records(body) if status == 200 else None
        )

    def ask(self, query: str) -> Iterator[ApiResponse]:
        """Send a query and yield each attempt's response, retrying transient failures with exponential backoff."""
        for attempt in range(self._retries + 1):
            if attempt:
                self._settings.sleep(
                    self._settings.first_wait_seconds * 2 ** (attempt - 1)
                )
            response = self._ask_once(query)
            yield response
            if (
                response.records is not None
                or response.status not in RETRYABLE_STATUSES
            ):
                return

    def _records_for_planning(self, query: str) -> list[dict[str, Any]]:
        *_, response = self.ask(query)
        if response.records is None:
            raise ApiError(
                f"{self._url} gave no usable answer to plan with (status {response.status})"
            )
        return response.records

    def row_count(self, position: PagePosition) -> int:
        """Return the API's current row count within the cursor bounds of `position`."""
        records = self._records_for_planning(
            f"SELECT count(*) AS row_count{self._where(position)}"
        )
        if not records:
            raise ApiError(f"{self._url} answered a count with no record")
        return int(records[0]["row_count"])

    def nth_row(self, n: int, position: PagePosition) -> tuple[str, str]:
        """Return the cursor and row id of the nth row (1-based) within the cursor bounds of `position`."""
        query = f"SELECT {self._order}{self._where(position)} ORDER BY {self._order} LIMIT 1 OFFSET {n - 1}"
        records = self._records_for_planning(query)
        if not records:
            raise ApiError(f"{self._url} has lost rows while the pull was planned")
        return records[0][self._cursor], records[0][ROW_ID]

    def _above(self, position: PagePosition, bound: str) -> str:
        cursor = _quote_literal(position[bound])
        if f"{bound}_id" not in position:
            return f"({self._cursor} > {cursor})"
        tiebreaker = f"{self._cursor} = {cursor} AND {ROW_ID} > {_quote_literal(position[f'{bound}_id'])}"
        return f"({self._cursor} > {cursor} OR ({tiebreaker}))"

    def _where(self, position: PagePosition) -> str:
        conditions = list(self._conditions)
        if "after" in position:
            conditions.append(self._above(position, "after"))
        if "through" in position:
            conditions.append(f"NOT {self._above(position, 'through')}")
        return f" WHERE {' AND '.join(conditions)}" if conditions else ""

    def _page_query(self, position: PagePosition) -> str:
        limit = (
            position["end"] - position["offset"]
            if "end" in position
            else self._settings.page_size
        )
        offset_clause = f" OFFSET {position['offset']}" if "offset" in position else ""
        return f"SELECT *, {self._order}{self._where(position)} ORDER BY {self._order} LIMIT {limit}{offset_clause}"

    def _next_position(
        self, position: PagePosition, records: list[dict[str, Any]]
    ) -> PagePosition | None:
        if "offset" not in position:
            return position | {
                "after": records[-1][self._cursor],
                "after_id": records[-1][ROW_ID],
            }
        offset = position["offset"] + len(records)
        return (
            position | {"offset": offset} if offset < position.get("end", 0) else None
        )

    def _ends_early(self, position: PagePosition) -> bool:
        """Return whether an empty page is missing planned rows that the API's row count still includes."""
        return "end" in position and self.row_count(position) > position["offset"]

    def _follow(self, page_id: int, position: PagePosition | None) -> Iterator[tuple]:
        """Paginate from `position`, yielding every response until the range is exhausted or a page fails."""
        while position:
            for attempt, (status, body, records) in enumerate(
                self.ask(self._page_query(position))
            ):
                if records == [] and self._ends_early(position):
                    body = records = None
                fetched_at = datetime.now(UTC).replace(tzinfo=None)
                yield page_id, json.dumps(
                    position
                ), attempt, fetched_at, status, body, records is not None
            page_id = page_id + 1
            position = self._next_position(position, records) if records else None

    def fetch(
        self, start_page_batches: Iterable[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        """Fetch one partition of the plan and yield the responses in small batches."""
        responses = (
            response
            for batch in start_page_batches
            for page_id, position in zip(batch["page_id"], batch["position"])
            for response in self._follow(page_id, json.loads(position))
        )
        while chunk := list(islice(responses, MAX_BUFFERED_RESPONSES)):
            yield pd.DataFrame(chunk)


def to_response_log(
    responses_df: DataFrame, dataset: Dataset, first_id: int = 0
) -> DataFrame:
    """Add the dataset name and a response id that increases in attempt order to the fetched responses."""
    response_id = monotonically_increasing_id() + first_id
    return responses_df.withColumns(
        {"dataset": lit(dataset.name), "response_id": response_id}
    )


class LiveApi:
    """Response log source backed by the live API. Pass `LiveApi(settings).pull` to the ingest job.

    The API cannot paginate past a null cursor, so cursor-based pulls fetch only rows with a non-null cursor.
    """

    def __init__(self, settings: ApiSettings):
        self._settings = settings

    def pull(self, landed_year: LandedYear) -> Pull:
        """Fetch a year's outstanding pages and return all responses since its saved cursor."""
        spark = landed_year.spark
        dataset = landed_year.dataset
        log = landed_year.response_log()
        connection = ApiConnection(self._settings, dataset, landed_year.year)
        token = landed_year.resume_token()
        after = (
            max(token or EMPTY_CURSOR, dataset.start_cursor or EMPTY_CURSOR)
            if dataset.has_cursor
            else None
        )

        def fetch_pages(start_pages_df: DataFrame, first_id: int = 0) -> DataFrame:
            partitioned_df = start_pages_df.repartition(
                self._settings.connections
            ).sortWithinPartitions("page_id")
            return to_response_log(
                partitioned_df.mapInPandas(connection.fetch, FETCH_SCHEMA),
                dataset,
                first_id,
            )

        if (
            token is not None
            and log.exists()
            and (notes := log.head().notes).get("after") == after
        ):
            log_df = log.read()
            failed_df = (
                log_df.groupBy("page_id", "position")
                .agg(bool_or("answered").alias("ok"))
                .where("NOT ok")
            )
            log.append(
                fetch_pages(
                    failed_df, (get_high_water_mark(log_df, "response_id") or 0) + 1
                ),
                **notes,
            )
        elif dataset.has_cursor:
            ranges_df, stopped_at = self._cursor_ranges(
                spark, connection, after, dataset.row_cap
            )
            log.replace(fetch_pages(ranges_df), after=after, stopped_at=stopped_at)
        else:
            log.replace(fetch_pages(self._snapshot_pages(spark, connection)))
        return Pull(log.read(), log.head().notes.get("stopped_at"))

    def _snapshot_pages(
        self, spark: SparkSession, connection: ApiConnection
    ) -> DataFrame:
        """Plan page-sized offset ranges covering all current rows of a dataset without a cursor."""
        row_count = connection.row_count({})
        page_size = self._settings.page_size
        return spark.range(0, row_count, page_size).selectExpr(
            "id AS page_id",
            f"to_json(map('offset', id, 'end', least(id + {page_size}, {row_count}))) AS position",
        )

    def _cursor_ranges(
        self,
        spark: SparkSession,
        connection: ApiConnection,
        after: str,
        cap: int | None,
    ) -> tuple[DataFrame, str | None]:
        """Return the planned ranges above the cursor `after`, and the end cursor if the row cap truncates the pull.

        The upper bound is fixed at planning time so a retried task reads the same range. If there are no rows,
        one empty range is planned so the load still receives a response and can complete.
        """
        backlog = connection.row_count({"after": after})
        end = (
            connection.nth_row(min(cap or backlog, backlog), {"after": after})[0]
            if backlog
            else after
        )
        full_range = {"after": after, "through": end}
        total = connection.row_count(full_range)
        num_ranges = min(
            self._settings.connections * RANGES_PER_CONNECTION,
            total // self._settings.page_size,
        )
        split_points = [
            connection.nth_row(total * index // num_ranges, full_range)
            for index in range(1, num_ranges)
        ]
        positions = (
            dict(
                [
                    *zip(("after", "after_id"), lower),
                    *zip(("through", "through_id"), upper),
                ]
            )
            for lower, upper in pairwise([[after], *split_points, [end]])
        )
        plan = [
            (index * PAGES_PER_RANGE, json.dumps(position))
            for index, position in enumerate(positions)
        ]
        return create_local_df(spark, plan, "page_id bigint, position string"), (
            end if cap and total < backlog else None
        )
