"""Streaming ingestion of API pages into the lake and of request versions into raw and staging tables."""

from __future__ import annotations

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from wardlake.datasets import CURSOR_COL, REQUESTS, get_dataset, run_year
from wardlake.models.deliveries import HAS_KEY, VERSION_ORDER, stage_deliveries
from wardlake.models.staging import STAGED_REQUESTS
from wardlake.operators.combine import union_by_name
from wardlake.plans.ingest import add_streamed_pages
from wardlake.session import cached, run_concurrently, create_local_df
from wardlake.sources.inputs import (
    PULL_DATE,
    RESPONSE_SCHEMA,
    read_feed,
    read_raw,
    read_responses,
)
from wardlake.sources.keyed import KeyedTable
from wardlake.sources.lake import RawLake
from wardlake.sources.pages import RESPONSE, Pull
from wardlake.sources.scratch import passing_scratch
from wardlake.streaming.job import StreamJob, foreach_batch, deduplicate_stream


class PageLanding(StreamJob):
    """Ingests each API page once, from its first valid response, and quarantines failed responses.

    Each year's commit lists its ingested pages, so later responses and replayed batches add no duplicates. The
    year's batch load progress is never modified, so batch and streaming loads can alternate on the same pull.
    """

    schema = RESPONSE_SCHEMA
    arrival_order = "response_id"
    tags = ("page_id", "response_id")

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        inbox: str | None = None,
        run_date: date | None = None,
        lake: RawLake | None = None,
    ):
        super().__init__(spark, root, inbox)
        self.lake = lake or RawLake(spark, f"{self.root}/raw")
        self.year = run_year(run_date)
        self.failed = self.table("failed_responses")

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"pages": stream.writeStream.foreachBatch(self.land)}

    def land(self, responses: DataFrame, batch_id: int) -> None:
        """Validate a micro-batch once, then ingest each dataset's new pages and quarantine failed responses."""
        pull = Pull(responses)

        def ingest_dataset(name: str) -> None:
            with passing_scratch(self.spark):
                add_streamed_pages(
                    self.lake.year(get_dataset(name), self.year), pull, self.tags
                )

        def quarantine_failures() -> None:
            if self.failed.head().notes.get("batch_id") != batch_id:
                failures = responses.join(
                    pull.verdicts.filter("NOT good"), RESPONSE, "left_semi"
                )
                self.failed.append(
                    failures.select(*responses.columns), batch_id=batch_id
                )

        with cached(pull.verdicts) as validated_responses:
            names = [
                row.dataset
                for row in validated_responses.select("dataset").distinct().collect()
            ]
            run_concurrently(
                self.spark,
                quarantine_failures,
                *(partial(ingest_dataset, name) for name in names),
            )

    def result(self) -> DataFrame:
        dfs = [
            create_local_df(
                self.spark, [], "dataset string, page_id bigint, response_id bigint"
            )
        ]
        for dataset in self.lake.datasets():
            year_table = self.lake.year(dataset, self.year)
            if year_table.has_rows():
                dfs.append(
                    year_table.read().select(
                        lit(dataset.name).alias("dataset"), *self.tags
                    )
                )
        return (
            union_by_name(dfs)
            .groupBy("dataset", *self.tags)
            .agg(count("*").alias("record_count"))
        )


class VersionDedup(StreamJob):
    """Appends each request version once, dropping duplicates from overlapping polls."""

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "versions": self.file_sink(
                deduplicate_stream(stream.filter(HAS_KEY), [REQUESTS.key, CURSOR_COL]),
                "versions",
            ),
            "keyless": self.file_sink(stream.filter(f"NOT {HAS_KEY}"), "keyless"),
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/versions")


class RequestUpsert(StreamJob):
    """Upserts the latest version of each request into staging. Late-arriving older versions never overwrite it."""

    columns = (
        *(name for name in STAGED_REQUESTS.fields if name != "extract_date"),
        CURSOR_COL,
    )

    @cached_property
    def requests(self) -> KeyedTable:
        return self.keyed_table("requests", ["request_id"], VERSION_ORDER)

    def seed(self, raw_df: DataFrame, **metadata: object) -> None:
        """Upsert the current requests from the yearly extracts. Feed records take precedence on cursor ties."""
        current_requests = STAGED_REQUESTS.winners(raw_df, *self.columns)
        self.requests.merge(
            current_requests.withColumn("feed_id", expr("bigint(NULL)")), **metadata
        )

    def seed_from(self, lake: RawLake) -> None:
        """Seed from `lake`, unless its request tables have no new commits since the last seed."""
        commits = {
            year_table.year: year_table.head().number
            for year_table in lake.years(REQUESTS)
        }
        if commits != self.requests.table.head().notes.get("seeded_at"):
            self.seed(lake.read(REQUESTS), seeded_at=commits)

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "requests": foreach_batch(
                stage_deliveries(stream.filter(HAS_KEY), *self.columns), self.merge
            ),
            "keyless": self.file_sink(stream.filter(f"NOT {HAS_KEY}"), "keyless"),
        }

    def merge(self, versions: DataFrame) -> None:
        self.requests.merge(
            versions, seeded_at=self.requests.table.head().notes.get("seeded_at")
        )

    def result(self) -> DataFrame:
        return self.requests.read().drop("feed_id")


def stream_land_pages(
    spark: SparkSession, data_dir: str, run_date: date = PULL_DATE
) -> DataFrame:
    """Stream a response log into the lake and return each ingested page with its response ID and record count.

    The result is derived from the ingested records, so it excludes failed and empty pages.
    """
    return PageLanding(spark, run_date=run_date).replay(read_responses(spark, data_dir))


def stream_dedup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into raw storage and return each distinct version with the `feed_id` of the retained record.

    A version is identified by request ID and cursor. Records without an ID are quarantined.
    """
    return (
        VersionDedup(spark)
        .replay(read_feed(spark, data_dir))
        .select(REQUESTS.key, CURSOR_COL, "feed_id")
    )


def stream_upsert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed feed into the current requests and return the resulting staging table.

    Keeps the version with the highest cursor for each ID, regardless of arrival order. Records without an ID are
    quarantined.
    """
    job = RequestUpsert(spark)
    return job.replay(
        read_feed(spark, data_dir),
        partial(job.seed, read_raw(spark, data_dir, REQUESTS)),
    )
