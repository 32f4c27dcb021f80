"""Yearly ingestion: load API records by dataset and run year, and register the raw tables.

Each year partition's commit records the pages it has loaded. A load with missing pages remains incomplete, and
resuming it appends only those pages, so reruns and restarts neither lose nor duplicate rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from wardlake.datasets import (
    DATASETS,
    EMPTY_CURSOR,
    LICENSES,
    LOTS,
    REQUESTS,
    YEAR_COL,
    Dataset,
    run_year,
)
from wardlake.functions.measures import sum_or_zero
from wardlake.operators.combine import union_by_name
from wardlake.quality.checks import CheckFailed
from wardlake.quality.landing import require_landed, require_raw_tables
from wardlake.session import map_concurrently, create_local_df
from wardlake.sources.inputs import (
    PULL_DATE,
    read_raw_as_stored,
    read_responses,
    read_tokens,
)
from wardlake.sources.lake import LandedYear, output_lake
from wardlake.sources.page_log import IS_LOST, PageLog
from wardlake.sources.pages import (
    Pull,
    records_to_table,
    collect_record_keys,
    select_page_responses,
)
from wardlake.sources.warehouse import Warehouse, output_warehouse

PageSource = Callable[[LandedYear], Pull]
"""Callable that returns the API responses for a load. Only invoked for datasets that need pages."""

_LOAD_SCHEMA = "dataset string, run_year string, action string, rows_landed bigint, lost_pages bigint"

logger = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """Counts of rows written and pages still missing for one load."""

    rows: int = 0
    lost_pages: int = 0


def replay_source(responses: DataFrame) -> PageSource:
    """Return a page source that replays a stored response log for every load."""
    return lambda _: Pull(responses)


def lost_pages(landed: LandedYear) -> DataFrame:
    """Return the pages of a load that have no successful response yet."""
    return PageLog.of(landed).lost()


def _log_and_extract_new_records(
    landed: LandedYear,
    page_log: PageLog,
    pull: Pull,
    after: str | None,
    tag_columns: Sequence[str] = (),
) -> tuple[DataFrame | None, int, int]:
    """Record a pull in the page log and extract the records of its new pages, keeping all JSON keys.

    If `after` is set, only records with a greater cursor are included. Returns the records (or None), the number
    of pages with no earlier successful response, and how many of those are still missing.
    """
    dataset = landed.dataset
    has_records = expr("record_count > 0")
    if after:
        pull = replace(pull, cursor_key=dataset.cursor_key)
        has_records = col("last_cursor") > after
    matches_dataset = col("dataset") == dataset.name
    counts = page_log.add(
        pull.verdicts.filter(matches_dataset),
        lost=expr(f"count_if({IS_LOST})"),
        to_land=count_if(has_records),
    )
    records = None
    if counts["to_land"]:
        pages = page_log.latest().filter(has_records)
        page_responses = select_page_responses(
            pull.responses.filter(matches_dataset), pages
        )
        records = records_to_table(
            page_responses, collect_record_keys(pages) or [dataset.key], tag_columns
        )
        records = records.filter(col(dataset.cursor) > after) if after else records
    return records, counts["rows"], counts["lost"]


def _land_pull(
    landed: LandedYear, pull: Pull, after: str | None, append: bool
) -> LoadResult:
    """Append new pages to a year partition or overwrite it, committing the checkpoint together with the rows.

    If there are no records to write, existing rows are preserved and only the checkpoint is updated.
    """
    page_log = PageLog.of(landed) if append else PageLog(landed)
    records, page_count, missing_count = _log_and_extract_new_records(
        landed, page_log, pull, after
    )
    if missing_count:
        checkpoint = {
            "resume_token": after or EMPTY_CURSOR,
            "page_logs": page_log.parts,
        }
    elif pull.stopped_at is not None:
        # Reset the page log: the next pull starts after all pages loaded so far and restarts page numbering.
        checkpoint = {"resume_token": pull.stopped_at, "page_logs": []}
    else:
        checkpoint = {"resume_token": None, "page_logs": page_log.parts}

    if records is not None:
        return LoadResult(
            (landed.append if append else landed.land)(records, **checkpoint),
            missing_count,
        )
    if page_count or landed.resume_token() is not None:
        landed.save_progress(
            **checkpoint, needs_load=bool(missing_count) and not append
        )
    else:
        page_log.take_back()
    return LoadResult(0, missing_count)


def add_streamed_pages(
    landed: LandedYear, pull: Pull, tag_columns: Sequence[str]
) -> None:
    """Append new pages to a year partition, copying the response's `tag_columns` onto each record.

    A stream cannot tell whether it has seen every page, so the load status (complete, incomplete or pending)
    is left unchanged. A later resume skips these pages.
    """
    page_log = PageLog.of(landed)
    token = landed.resume_token()
    checkpoint = {"resume_token": token, "needs_load": _needs_full_load(landed)}
    records, page_count, _ = _log_and_extract_new_records(
        landed, page_log, pull, None, tag_columns
    )
    if records is not None:
        landed.append(records, **checkpoint, page_logs=page_log.parts)
    elif page_count:
        landed.save_progress(**checkpoint, page_logs=page_log.parts)
    else:
        page_log.take_back()


def _needs_full_load(landed: LandedYear) -> bool:
    """Return whether the year partition is flagged for a full load or has neither a resume token nor rows."""
    metadata = landed.head().notes
    return metadata.get("needs_load") or (
        metadata.get("resume_token") is None and not landed.has_rows()
    )


def load_year(landed: LandedYear, pull: Pull) -> LoadResult:
    """Overwrite a year partition with a full pull of its dataset."""
    return _land_pull(landed, pull, landed.dataset.start_cursor, append=False)


def ingest_dataset(landed: LandedYear, source: PageSource) -> tuple[str, LoadResult]:
    """Resume a year partition's load if incomplete, skip it if complete, and run a full load otherwise.

    Snapshot datasets have no cursor, so resuming one reloads it in full.
    """
    dataset = landed.dataset
    token = landed.resume_token()
    if token is None:
        return (
            ("load", load_year(landed, source(landed)))
            if _needs_full_load(landed)
            else ("skip", LoadResult())
        )
    if dataset.has_cursor and not _needs_full_load(landed):
        return "resume", _land_pull(
            landed,
            source(landed),
            max(token, dataset.start_cursor or token),
            append=True,
        )
    return "resume", load_year(landed, source(landed))


def _count_rows_by_year(
    read_dataset: Callable[[Dataset], DataFrame], count_column: str
) -> DataFrame:
    combined_df = union_by_name(
        read_dataset(dataset).selectExpr(
            f"'{dataset.name}' AS dataset", f"coalesce({YEAR_COL}, '') AS run_year"
        )
        for dataset in DATASETS
    )
    return combined_df.groupBy("dataset", "run_year").agg(
        count("*").alias(count_column)
    )


def ingest_year(
    warehouse: Warehouse,
    source: PageSource,
    run_date: date | None = None,
    allow_missing: bool = False,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Ingest each dataset's run year into the lake, validate it and refresh the raw tables.

    Returns one summary row per dataset and year. Fails if a raw table is empty or a dataset has no files for
    the run year; `allow_missing` downgrades the latter to a warning. Use `datasets` to configure each dataset's
    cursor column, row cap and year filter.
    """
    spark = warehouse.spark
    lake = warehouse.lake
    year = run_year(run_date)
    counts_before = _count_rows_by_year(lake.read, "rows_before")

    def ingest(dataset: Dataset) -> tuple:
        action, result = ingest_dataset(lake.year(dataset, year), source)
        logger.info(
            "%s/%s: %s, %d rows landed, %d pages lost",
            dataset.name,
            year,
            action,
            *result,
        )
        return dataset.name, year, action, *result

    results = map_concurrently(spark, ingest, datasets)
    try:
        require_landed(lake, year)
    except CheckFailed as exc:
        if not allow_missing:
            raise
        logger.warning("%s", exc)
    warehouse.register_lake()
    require_raw_tables(warehouse)

    results_df = create_local_df(spark, results, _LOAD_SCHEMA)
    agg_exprs = [
        sum_or_zero(name).alias(name)
        for name in ("rows_before", "rows_landed", "rows_after", "lost_pages")
    ]
    return (
        union_by_name(
            [
                counts_before,
                results_df,
                _count_rows_by_year(warehouse.raw, "rows_after"),
            ]
        )
        .groupBy("dataset", "run_year")
        .agg(expr("coalesce(max(action), 'keep') AS action"), *agg_exprs)
    )


def yearly_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Resume a data directory's loads from its response log and return a summary per dataset and year.

    Each dataset's run year is resumed if it has a token, skipped if it has rows, and loaded otherwise; other years
    are reported as 'keep'. The summary includes row counts before and after, rows written by this run, and missing
    pages. Rerunning into the same `output_dir` neither loses nor duplicates rows.
    """
    warehouse = output_warehouse(spark, output_dir).import_folder(data_dir)
    return ingest_year(
        warehouse,
        replay_source(read_responses(spark, data_dir)),
        run_date,
        allow_missing=True,
    )


def _extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    dataset: Dataset,
    run_date: date,
) -> DataFrame:
    landed = output_lake(spark, output_dir).year(dataset, run_year(run_date))
    load_year(landed, Pull(read_responses(spark, data_dir)))
    return landed.read().selectExpr(*dataset.columns, YEAR_COL)


def extract_licenses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Load the full license dataset from its JSON pages and return the loaded rows.

    Overwrites only the run year, storing values as raw strings and keeping duplicates. Undeclared JSON keys are
    written but not returned. Missing pages leave the load incomplete; see `lost_pages`.
    """
    return _extract(spark, data_dir, output_dir, LICENSES, run_date)


def extract_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Load all requests after the start cursor from their JSON pages and return the loaded rows.

    Records without a cursor are dropped. Records with equal cursors are all kept, even across page boundaries.
    Otherwise behaves like `extract_licenses`.
    """
    return _extract(spark, data_dir, output_dir, REQUESTS, run_date)


def extract_lots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Load the full tax lot dataset from JSON pages with varying schemas and return the loaded rows.

    Truncated pages yield no records, and declared columns missing from every record are filled with nulls.
    Otherwise behaves like `extract_licenses`.
    """
    return _extract(spark, data_dir, output_dir, LOTS, run_date)


def resume_request_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Resume a partial request load from its saved cursor and return all rows for the year.

    Appends records strictly after the cursor without rewriting existing files. The resume token is cleared in the
    same commit unless pages are missing. Without a token, a non-empty partition is skipped and an empty one is
    loaded in full.
    """
    lake = output_lake(spark, output_dir)
    year = run_year(run_date)
    existing_df = read_raw_as_stored(spark, data_dir, REQUESTS).filter(
        col(YEAR_COL) == year
    )
    lake.adopt(
        REQUESTS,
        existing_df,
        read_tokens(spark, data_dir).filter(col("run_year") == year),
    )
    landed = lake.year(REQUESTS, year)
    ingest_dataset(landed, replay_source(read_responses(spark, data_dir)))
    return landed.read().selectExpr(*REQUESTS.columns, YEAR_COL)
