"""Load a cursor-ordered source by creation year, in row-capped runs, or as a single page."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, row_number, xxhash64

from wardlake.datasets import (
    CURSOR_COL,
    EMPTY_CURSOR,
    LICENSES,
    LOTS,
    REQUESTS,
    INITIAL_CURSOR,
    YEAR_COL,
    Dataset,
    run_year,
)
from wardlake.operators.combine import union_by_name
from wardlake.operators.cursors import (
    CursorIndex,
    CursorPosition,
    between,
    filter_created_in_year,
    keyset_scan,
)
from wardlake.operators.ranking import paginate
from wardlake.session import map_concurrently
from wardlake.sources.inputs import PULL_DATE, read_feed, read_raw_as_stored
from wardlake.sources.lake import LandedYear, RawLake, output_lake
from wardlake.sources.scratch import materialize

# Maximum rows per run for requests and lots, and the number of rows per API page.
ROW_CAP = 500_000
LOT_ROW_CAP = 1_000_000
PAGE_SIZE = 1_000

RUNS_WORTH_SORTING = 16
"""Above this many runs, sorting the source once is cheaper than a full scan per run."""


def load_created_in_year(landed: LandedYear, source_df: DataFrame) -> int:
    """Overwrite a year partition with the source rows created in that year and return the row count."""
    return landed.land(
        filter_created_in_year(
            keyset_scan(source_df), landed.dataset.created_column, int(landed.year)
        )
    )


class TableLoad:
    """Load one year partition from a source table using the dataset's cursor column, row cap and year filter.

    Each run depends only on the saved checkpoint and commits a new checkpoint together with its rows.
    """

    def __init__(self, landed: LandedYear, source_df: DataFrame):
        dataset = landed.dataset
        df = source_df.drop(YEAR_COL)
        if dataset.start_cursor is not None:
            df = between(df, dataset.cursor, CursorPosition(dataset.start_cursor))
        if dataset.created_in_run_year:
            df = filter_created_in_year(df, dataset.created_column, int(landed.year))
        self._landed = landed
        self._dataset = dataset
        self._wanted = df

    @cached_property
    def _index(self) -> CursorIndex:
        return CursorIndex(self._wanted, self._dataset.cursor)

    @cached_property
    def _cap(self) -> int:
        return self._dataset.row_cap or self._index.source_rows

    @cached_property
    def _rows(self) -> DataFrame:
        if self._index.source_rows > RUNS_WORTH_SORTING * self._cap:
            return materialize(
                self._wanted.orderBy(self._dataset.cursor, xxhash64(self._dataset.key))
            )
        return self._wanted

    def run_once(self) -> bool:
        """Append the next batch. If no rows remain, mark the load complete and return False."""
        landed = self._landed
        metadata = self._landed.head().notes
        token = metadata.get("resume_token")
        if token is None and landed.has_rows():
            return False
        if not self._dataset.has_cursor:
            return landed.land(self._wanted) > 0
        # An empty token can mean a null or an empty cursor; `last_cursor` distinguishes the two.
        start = (
            None
            if token is None
            else CursorPosition(token or metadata.get("last_cursor"))
        )
        end = self._index.end_of_run(start, self._cap)
        if end is not None:
            batch_df = between(self._rows, self._dataset.cursor, start, end)
            landed.append(
                batch_df,
                resume_token=end.cursor or EMPTY_CURSOR,
                last_cursor=end.cursor,
            )
        elif token is not None:
            landed.save_token(None)
        return end is not None

    def run_to_end(self) -> None:
        while self.run_once():
            continue


def run_history(landed: LandedYear) -> DataFrame:
    """Return one row of metrics per `TableLoad` run, computed from the files it wrote."""
    dataset = landed.dataset
    cursor = col(dataset.cursor) if dataset.has_cursor else lit(None).cast("string")
    runs = (
        landed.read_batches(
            landed.head().batches, f"{dataset.cursor or dataset.key} string"
        )
        .groupBy(expr("split_part(_metadata.file_path, '/', -2)"))
        .agg(F.max(cursor).alias("end_cursor"), count("*").alias("rows_landed"))
    )
    cursor_window = Window.orderBy("end_cursor")
    return runs.select(
        row_number().over(cursor_window).alias("run_number"),
        lag("end_cursor", default=dataset.start_cursor)
        .over(cursor_window)
        .alias("start_cursor"),
        "end_cursor",
        "rows_landed",
        F.sum("rows_landed").over(cursor_window).alias("total_rows"),
    )


def load_tables(
    lake: RawLake, sources: Mapping[Dataset, DataFrame], run_date: date | None = None
) -> DataFrame:
    """Fully load the datasets concurrently, each with its own settings, and return all runs that wrote rows.

    Safe to rerun: completed loads are skipped and incomplete loads are resumed.
    """

    def load_dataset(dataset: Dataset) -> DataFrame:
        landed = lake.year(dataset, run_year(run_date))
        TableLoad(landed, sources[dataset]).run_to_end()
        return run_history(landed).withColumn("dataset", lit(dataset.name))

    runs = union_by_name(map_concurrently(lake.spark, load_dataset, sources))
    return runs.select(
        "dataset", "run_number", "rows_landed", "end_cursor", "total_rows"
    )


def _compute_row_cap(source_df: DataFrame, num_runs: int, max_rows: int) -> int:
    """Return the row cap needed to load a table in `num_runs` runs, limited to `max_rows`."""
    return min(max_rows, max(-(-source_df.count() // num_runs), 1))


def year_window_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Load and return the feed requests created in the run year.

    Keeps every row after the start cursor, including duplicates, unless its creation time is unparseable or in
    another year. All columns are written, but only the main ones are returned.
    """
    landed = output_lake(spark, output_dir).year(REQUESTS, run_year(run_date))
    feed = read_feed(spark, data_dir)
    loaded_df = (
        landed.read()
        if load_created_in_year(landed, feed)
        else feed.limit(0).withColumn(YEAR_COL, lit(landed.year))
    )
    columns = (
        "feed_id",
        "unique_key",
        "created_date",
        "complaint_type",
        "incident_zip",
        "status",
    )
    return loaded_df.select(*columns, CURSOR_COL, YEAR_COL)


def capped_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Load the full feed in runs of a quarter of its rows, capped at `ROW_CAP`, and return the run history.

    Each run includes all rows tied on its last cursor, so resuming after that cursor loses no rows. The history
    lists each run's start and end cursors, row count and running total.
    """
    feed = read_feed(spark, data_dir)
    dataset = replace(REQUESTS, row_cap=_compute_row_cap(feed, 4, ROW_CAP))
    landed = output_lake(spark, output_dir).year(dataset, run_year(run_date))
    TableLoad(landed, feed).run_to_end()
    return run_history(landed)


def configured_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Load three tables, each with its own cursor column, row cap and year filter, and return the run history.

    Licenses load in one run. Requests created in the run year load by update cursor, a third of the feed at a time.
    Lots load by split date, a tenth at a time. Row caps affect only the batch size, not which rows are loaded.
    """
    feed = read_feed(spark, data_dir)
    lots = read_raw_as_stored(spark, data_dir, LOTS)
    sources = {
        LICENSES: read_raw_as_stored(spark, data_dir, LICENSES),
        replace(
            REQUESTS,
            row_cap=_compute_row_cap(feed, 3, ROW_CAP),
            created_in_run_year=True,
        ): feed,
        replace(
            LOTS, cursor="appdate", row_cap=_compute_row_cap(lots, 10, LOT_ROW_CAP)
        ): lots,
    }
    return load_tables(output_lake(spark, output_dir), sources, run_date)


def ordered_page(
    spark: SparkSession,
    data_dir: str,
    cursor: str = INITIAL_CURSOR,
    page_size: int = PAGE_SIZE,
    offset: int = 200,
) -> DataFrame:
    """Return one page of the feed after a cursor, breaking ties by `feed_id` so pages have no overlaps or gaps.

    `row_position` is the 1-based position in the overall ordering. Intended for inspection; loads use cursor
    ranges, which need no offset.
    """
    feed = keyset_scan(read_feed(spark, data_dir), cursor).select(
        "feed_id", "unique_key", "status", CURSOR_COL
    )
    page = paginate(feed, [CURSOR_COL, "feed_id"], page_size, offset)
    return page.selectExpr("bigint(place) AS row_position", *feed.columns)
