"""Streaming jobs that keep complaint counts up to date."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    isnull,
    struct,
    to_json,
    window,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardlake.datasets import CURSOR_COL
from wardlake.models.deliveries import HAS_KEY, VERSION_ORDER, stage_deliveries
from wardlake.models.marts import AREA_KEYS, with_known_zip
from wardlake.operators.combine import union_by_name
from wardlake.sources.inputs import read_feed
from wardlake.sources.keyed import KeyedTable
from wardlake.sources.stored import StoredTable
from wardlake.streaming.job import StreamJob, foreach_batch, thin_copies, thin_versions

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"

_GROUP_KEYS = (*AREA_KEYS, "complaint_type", "is_open")
_DELTA_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in _GROUP_KEYS[:-1]),
        "is_open boolean",
        "requests bigint",
    ]
)

_STATE_KEY_EXPR = r"regexp_replace(request_id, '[0-9]{1,3}$', '')"
"""Request IDs that differ only in the last three digits share a state key, avoiding one Python call per request."""


def _nulls_first_key(version: list) -> list[tuple]:
    return [(value is not None, value) for value in version]


def _update_state_and_emit_deltas(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store each request's latest version in state and emit the resulting count delta for each group."""
    latest_versions = json.loads(state.get[0]) if state.exists else {}
    deltas = Counter()
    for pdf in arrivals:
        for request_id, version_json in zip(
            pdf["request_id"].tolist(), pdf["version"].tolist()
        ):
            version = list(json.loads(version_json).values())
            if previous := latest_versions.get(request_id):
                if _nulls_first_key(version) <= _nulls_first_key(previous):
                    continue
                deltas[tuple(previous[len(VERSION_ORDER) :])] -= 1
            deltas[tuple(version[len(VERSION_ORDER) :])] += 1
            latest_versions[request_id] = version
    if deltas:
        state.update((json.dumps(latest_versions),))
        yield pd.DataFrame(
            [(*group, delta) for group, delta in deltas.items()],
            columns=[*_GROUP_KEYS, "requests"],
        )


class LiveComplaintMart(StreamJob):
    """Incrementally maintains the complaint mart, moving requests between groups as corrections arrive.

    The state store holds each request's latest version. Each micro-batch updates running counts by ZIP, borough,
    complaint type and open status, retracting superseded versions and adding the new ones. The mart is rebuilt
    from those counts without rescanning all requests.
    """

    @cached_property
    def tally(self) -> StoredTable:
        return self.table("tally")

    @cached_property
    def mart(self) -> StoredTable:
        return self.table("complaints_by_zip")

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        versions = (
            stage_deliveries(
                stream.where(HAS_KEY),
                "request_id",
                CURSOR_COL,
                *AREA_KEYS,
                "complaint_type",
                "closed_at",
            )
            .withColumn("is_open", isnull("closed_at"))
            .transform(thin_versions, ["request_id"], VERSION_ORDER)
            .select(
                expr(_STATE_KEY_EXPR).alias("neighbours"),
                "request_id",
                to_json(
                    struct(*VERSION_ORDER, *_GROUP_KEYS), {"ignoreNullFields": "false"}
                ).alias("version"),
            )
        )
        deltas = versions.groupBy("neighbours").applyInPandasWithState(
            _update_state_and_emit_deltas,
            _DELTA_SCHEMA,
            "newest string",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        return {
            "mart": deltas.writeStream.outputMode("update").foreachBatch(self.update)
        }

    def update(self, deltas: DataFrame, batch_id: int) -> None:
        if self.tally.head().notes.get("batch_id") == batch_id:
            # Don't double-count a replayed batch, but still execute it so that the state store commits it.
            deltas.write.format("noop").mode("append").save()
        else:
            existing_counts = [self.tally.read()] if self.tally.exists() else []
            grouped = union_by_name([with_known_zip(deltas), *existing_counts]).groupBy(
                *_GROUP_KEYS
            )
            self.tally.replace(
                grouped.agg(F.sum("requests").alias("requests")).where("requests > 0"),
                batch_id=batch_id,
            )
        self._publish()

    def _publish(self) -> None:
        self.mart.replace(
            self.tally.read()
            .groupBy(*AREA_KEYS)
            .agg(
                F.sum("requests").alias("complaint_count"),
                count_distinct("complaint_type").alias("distinct_complaint_types"),
                expr("sum(IF(is_open, requests, 0)) AS open_count"),
            )
        )

    def result(self) -> DataFrame:
        return self.mart.read()


class SlidingComplaintCounts(StreamJob):
    """Counts distinct new requests per borough in 24-hour event-time windows that slide every six hours."""

    @cached_property
    def counts(self) -> KeyedTable:
        return self.keyed_table(
            "counts",
            ["window_start", "borough"],
            block="trunc(date(window_start), 'month')",
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # Timestamps in one slide interval fall in the same windows, so most versions of a request are duplicates here.
        counts = (
            stage_deliveries(
                stream.where(HAS_KEY), "request_id", "borough", "created_at"
            )
            .withColumn("slide", window("created_at", WINDOW_SLIDE)["start"])
            .transform(thin_copies, ["request_id", "borough", "slide"])
            .select(
                "request_id",
                "borough",
                window("created_at", WINDOW_LENGTH, WINDOW_SLIDE),
            )
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "borough",
                "request_id",
            )
            .dropDuplicates(["window_start", "borough", "request_id"])
            .groupBy("window_start", "window_end", "borough")
            .agg(count("*").alias("complaint_count"))
        )
        return {"counts": foreach_batch(counts, self.counts.merge, "update")}

    def result(self) -> DataFrame:
        return self.counts.read()


def stream_complaints_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the live complaint mart.

    Only the latest version of each request is counted, and groups emptied by corrections are removed.
    `open_count` is the number of requests with a null `closed_at`.
    """
    return LiveComplaintMart(spark).replay(read_feed(spark, data_dir))


def stream_sliding_complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the 24-hour sliding window counts per borough.

    A request is counted once in each of the four windows containing its creation time, regardless of duplicates.
    """
    return SlidingComplaintCounts(spark).replay(read_feed(spark, data_dir))
