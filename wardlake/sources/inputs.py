"""Readers for a job's input directory, which is either an export or a warehouse root.

An export contains one Parquet file or directory per table: `raw_licenses`, `raw_requests` and `raw_lots`
(all landed years), `api_pages` (the API response log), `request_feed` (request versions delivered by polling)
and `resume_tokens` (incomplete loads). It may also contain `hotline_calls` (complaints made by phone).

A warehouse root contains a lake, which provides the same tables except for the feed and the hotline calls.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.datasets import DATASETS, REQUESTS, Dataset, build_string_schema
from wardlake.session import create_local_df
from wardlake.sources.files import Folder
from wardlake.sources.lake import RAW, RawLake

PULL_DATE = date(2026, 1, 1)
"""Default run date for the response log and feed in an input directory."""

RESPONSE_SCHEMA = (
    "response_id bigint, dataset string, page_id bigint, attempt int,"
    " fetched_at timestamp_ntz, http_status int, body string"
)
FEED_SCHEMA = "feed_id bigint, received_at timestamp_ntz, " + ", ".join(
    f"{name} string" for name in REQUESTS.columns
)
TOKEN_SCHEMA = "dataset string, run_year string, last_cursor string"


def find_lake(spark: SparkSession, data_dir: str) -> RawLake | None:
    """Return the lake under a warehouse root, or None if `data_dir` is an export."""
    folder = Folder(spark, data_dir)
    return RawLake(spark, f"{folder.uri()}/{RAW}") if folder.exists(RAW) else None


def raw_path(data_dir: str, dataset: Dataset) -> str:
    """Return the path of a raw table in an export."""
    return f"{data_dir}/raw_{dataset.name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a raw table with at least its declared string columns. Columns missing from the files are null."""
    if lake := find_lake(spark, data_dir):
        return lake.read(dataset)
    return spark.read.schema(dataset.schema).parquet(raw_path(data_dir, dataset))


def read_raw_as_stored(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    """Read a raw table with the merged schema of its files, for jobs that need every stored column."""
    if lake := find_lake(spark, data_dir):
        return lake.read(dataset)
    return spark.read.option("mergeSchema", True).parquet(raw_path(data_dir, dataset))


def _latest_pull_paths(lake: RawLake, dataset: Dataset) -> list[str]:
    logs = [
        log for landed in lake.years(dataset) if (log := landed.response_log()).exists()
    ]
    return [
        log.folder.path_of(batch) for log in logs[-1:] for batch in log.head().batches
    ]


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of the latest API pull, with one row per HTTP response, including failures."""
    reader = spark.read.schema(RESPONSE_SCHEMA)
    if lake := find_lake(spark, data_dir):
        return reader.parquet(
            *(
                path
                for dataset in DATASETS
                for path in _latest_pull_paths(lake, dataset)
            )
        )
    return reader.parquet(f"{data_dir}/api_pages.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request feed, with one row per delivered request version."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/request_feed.parquet")


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read nuisance hotline calls, with one row per complaint holding its raw timestamp and coordinates."""
    schema = build_string_schema("created_date", "latitude", "longitude")
    return spark.read.schema(schema).parquet(f"{data_dir}/hotline_calls.parquet")


def read_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read resume tokens, with one row per incomplete load holding the cursor to resume after."""
    if lake := find_lake(spark, data_dir):
        landed_years = [
            landed for dataset in DATASETS for landed in lake.years(dataset)
        ]
        tokens = [
            (landed.dataset.name, landed.year, landed.resume_token())
            for landed in landed_years
        ]
        return create_local_df(spark, tokens, TOKEN_SCHEMA).filter(
            "last_cursor IS NOT NULL"
        )
    return spark.read.schema(TOKEN_SCHEMA).parquet(f"{data_dir}/resume_tokens.parquet")
