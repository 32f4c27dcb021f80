"""Streaming jobs that track request status history, flag overdue requests and enrich deliveries with lot data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lag, max_by, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from wardlake.datasets import CURSOR_COL, REQUESTS
from wardlake.functions.periods import MICROS_PER_DAY, micros_between
from wardlake.models.deliveries import HAS_KEY, VERSION_ORDER, stage_deliveries
from wardlake.models.readers import read_keyed_lots, read_staged_licenses
from wardlake.models.staging import STAGED_REQUESTS
from wardlake.operators.lookup import LookupTable
from wardlake.reports.zips import businesses_per_zip
from wardlake.session import cached, run_concurrently
from wardlake.sources.inputs import read_feed
from wardlake.sources.keyed import KeyedTable
from wardlake.sources.scratch import passing_scratch
from wardlake.sources.stored import StoredTable
from wardlake.streaming.job import StreamJob, foreach_batch

OVERDUE_DAYS = 30
LOT_ATTRIBUTE_COLUMNS = ("year_built", "land_use_code", "assessed_total_value")

_CURSOR_MINUTE_EXPR = f"left({CURSOR_COL}, 16)"
_CURSOR_MONTH_EXPR = f"left({CURSOR_COL}, 7)"


def _merge_status_spans(
    spans: DataFrame, group_keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge consecutive status spans into one per group, counting status changes at span boundaries."""
    previous_status = lag("last_status").over(
        Window.partitionBy(*group_keys).orderBy(order_col)
    )
    return (
        spans.withColumn("before", previous_status)
        .groupBy(*group_keys)
        .agg(
            F.sum("version_count").alias("version_count"),
            min_by("first_status", order_col).alias("first_status"),
            max_by("last_status", order_col).alias("last_status"),
            expr(
                "sum(change_count) + count_if(before <> first_status) AS change_count"
            ),
            expr(
                "sum(reopen_count) + count_if(before <> first_status AND before = 'CLOSED') AS reopen_count"
            ),
        )
    )


def summarize_status_history(versions: DataFrame) -> DataFrame:
    """Return each request's first and last status, change count and reopen count from deduplicated versions.

    Versions are aggregated by minute, then by month, then by request. A minute has at most 60,000 cursor values and
    a month has fewer than 60,000 minutes, which bounds each window partition however many versions a request has.
    """
    spans = versions.selectExpr(
        "request_id",
        CURSOR_COL,
        f"{_CURSOR_MINUTE_EXPR} AS minute",
        f"{_CURSOR_MONTH_EXPR} AS month",
        "1 AS version_count",
        "status AS first_status",
        "status AS last_status",
        "0 AS change_count",
        "0 AS reopen_count",
    )
    minute_spans = _merge_status_spans(
        spans, ["request_id", "month", "minute"], CURSOR_COL
    )
    return _merge_status_spans(
        _merge_status_spans(minute_spans, ["request_id", "month"], "minute"),
        ["request_id"],
        "month",
    )


class StatusTracker(StreamJob):
    """Maintains a status history summary per request. Versions are persisted so late arrivals are ordered correctly."""

    @cached_property
    def versions(self) -> KeyedTable:
        return self.keyed_table("versions", ["request_id", CURSOR_COL], ["feed_id"])

    @cached_property
    def summaries(self) -> KeyedTable:
        return self.keyed_table("summaries", ["request_id"])

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        versions = stream.filter(f"{HAS_KEY} AND status IS NOT NULL").selectExpr(
            f"{REQUESTS.key} AS request_id", *VERSION_ORDER, "upper(status) AS status"
        )
        return {"summaries": foreach_batch(versions, self.update)}

    def update(self, batch_df: DataFrame) -> None:
        self.versions.merge(batch_df)
        with cached(
            summarize_status_history(self.versions.matching(batch_df, "request_id"))
        ) as summaries:
            self.summaries.merge(summaries)

    def result(self) -> DataFrame:
        return self.summaries.read()


class OverdueList(StreamJob):
    """Tracks requests that have been open for more than 30 days as of the latest arrival time.

    The state store holds the latest version of each request. Open requests stay in the waiting table until they move
    to the overdue table, so a batch scans only open requests from the last 30 days and the partitions it modifies.
    """

    columns = ("agency", "zip_code", "created_at")

    @cached_property
    def waiting(self) -> KeyedTable:
        return self.keyed_table("waiting_requests", ["request_id"])

    @cached_property
    def overdue(self) -> KeyedTable:
        return self.keyed_table("overdue_requests", ["request_id"])

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        staging_exprs = STAGED_REQUESTS.expressions(
            stream.columns, ["request_id", *self.columns, "closed_at"]
        )
        latest_versions = (
            stream.selectExpr("received_at", *VERSION_ORDER, *staging_exprs)
            .groupBy("request_id")
            .agg(
                F.max(struct(*VERSION_ORDER, *self.columns, "closed_at")).alias(
                    "version"
                ),
                F.max("received_at").alias("received_at"),
            )
            .select("request_id", "received_at", "version.*")
            .drop(*VERSION_ORDER)
        )
        return {"overdue": foreach_batch(latest_versions, self.update, "update")}

    def _clock(self) -> str | None:
        return self.overdue.table.head().notes.get("clock")

    @staticmethod
    def _age(as_of: str | None) -> Column:
        return micros_between(
            "created_at", f"TIMESTAMP_NTZ '{as_of}'" if as_of else "NULL::timestamp_ntz"
        )

    def update(self, batch_df: DataFrame) -> None:
        max_received_at = batch_df.agg(F.max("received_at").cast("string")).first()[0]
        as_of = max(filter(None, [max_received_at, self._clock()]), default=None)
        is_open = isnull("closed_at")
        is_past_due = self._age(as_of) > OVERDUE_DAYS * MICROS_PER_DAY
        updates = batch_df.filter("request_id IS NOT NULL").drop("received_at")
        if self.waiting.table.exists():
            updates = updates.unionByName(
                self.waiting.read()
                .filter(is_past_due)
                .join(updates, "request_id", "left_anti")
            )
        # Commit the overdue table first, so a retry after a crash still finds newly overdue rows in the waiting table.
        with cached(updates):
            self.overdue.merge(updates, is_open & is_past_due, clock=as_of)
            self.waiting.merge(updates, is_open & ~is_past_due)

    def result(self) -> DataFrame:
        overdue_with_age = self.overdue.read().withColumn(
            "age", self._age(self._clock())
        )
        return overdue_with_age.selectExpr(
            "request_id", *self.columns, f"age div {MICROS_PER_DAY} AS days_open"
        )


class LotEnrichment(StreamJob):
    """Enriches each delivery with lot attributes and its ZIP code's business count, and appends the result.

    `lots` must have one row per `bbl`, and `licenses` must be staged. Both are materialized as lookup tables once, on
    first use, rather than per batch. Each batch filters the lot lookup to its own join keys and detects its own hot keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        lots: DataFrame,
        licenses: DataFrame,
        root: str | None = None,
        inbox: str | None = None,
    ):
        super().__init__(spark, root, inbox)
        self._lots, self._licenses = lots, licenses

    @cached_property
    def _lookups(self) -> list[LookupTable]:
        return run_concurrently(
            self.spark,
            lambda: LookupTable(
                self._lots.dropna(subset="bbl").selectExpr(
                    "bbl", "true AS is_lot", *LOT_ATTRIBUTE_COLUMNS
                ),
                ["bbl"],
            ),
            lambda: LookupTable(businesses_per_zip(self._licenses), ["zip_code"]),
        )

    @cached_property
    def enriched(self) -> StoredTable:
        return self.table("enriched_requests")

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        deliveries = stage_deliveries(stream, "request_id", "zip_code", "bbl")
        return {"enriched": deliveries.writeStream.foreachBatch(self.append)}

    def append(self, deliveries: DataFrame, batch_id: int) -> None:
        if self.enriched.head().notes.get("batch_id") != batch_id:
            lots, business_counts = self._lookups
            with passing_scratch(self.spark):
                self.enriched.append(
                    self._enrich(
                        deliveries, lots.narrowed(deliveries), business_counts
                    ),
                    batch_id=batch_id,
                )

    @staticmethod
    def _enrich(
        deliveries: DataFrame, lots: LookupTable, business_counts: LookupTable
    ) -> DataFrame:
        return business_counts.join(lots.join(deliveries, stored=True)).selectExpr(
            "feed_id",
            "request_id",
            "zip_code",
            "is_lot IS NOT NULL AS lot_found",
            *LOT_ATTRIBUTE_COLUMNS,
            "IF(zip_code IS NULL, NULL, coalesce(business_count, 0)) AS zip_business_count",
        )

    def result(self) -> DataFrame:
        return self.enriched.read()


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return each request's status change count, reopen count and current status.

    Versions are ordered by cursor rather than arrival time, and statuses are compared in upper case. A reopen is any
    transition from 'CLOSED' to another status.
    """
    return StatusTracker(spark).replay(read_feed(spark, data_dir))


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the requests that are still open after 30 days.

    The latest version determines a request's state, so closed requests are removed and reopened ones are added back.
    `days_open` is the number of whole days from creation to the latest arrival time.
    """
    return OverdueList(spark).replay(read_feed(spark, data_dir))


def stream_enrich_with_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each feed delivery with its lot's year built, land use and assessed value, and its ZIP's business count.

    Returns one row per delivery. `lot_found` distinguishes an unmatched lot from a matched lot with null attributes.
    """
    job = LotEnrichment(
        spark,
        read_keyed_lots(spark, data_dir, *LOT_ATTRIBUTE_COLUMNS),
        read_staged_licenses(spark, data_dir),
    )
    return job.replay(read_feed(spark, data_dir))
