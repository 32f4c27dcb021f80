"""The raw data lake: Parquet files under `ROOT/DATASET/YEAR`, with load progress stored alongside the data."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from wardlake.datasets import YEAR_COL, Dataset, get_dataset, build_string_schema
from wardlake.operators.combine import union_by_name
from wardlake.sources.files import Folder, unique_name
from wardlake.sources.scratch import scratch_path, write_with_metrics
from wardlake.sources.stored import Batches, Commit, StoredTable, merge_schemas

RAW = "raw"
"""Name of the lake directory under a warehouse root."""

UNBATCHED_FILES = ""
"""Batch name for files stored directly in a year directory."""

_EMPTY_NAME = "%"


def _encode_folder_name(name: str) -> str:
    """Percent-encode a name as a non-hidden directory name. Ordinary dataset names and years are unchanged."""
    return (
        re.sub("^[_.]", lambda match: f"%{ord(match[0]):X}", quote(name, safe=""))
        or _EMPTY_NAME
    )


def _decode_folder_name(folder: str) -> str:
    return "" if folder == _EMPTY_NAME else unquote(folder)


def all_batches_immutable(batches: set[tuple[str, str]]) -> bool:
    """Return whether a dataset has batches and all are write-once, so rows cannot change without a new batch."""
    return bool(batches) and all(batch != UNBATCHED_FILES for _, batch in batches)


class LandedYear(StoredTable):
    """The raw data for one dataset and run year.

    The resume token is saved or cleared in the same commit that makes rows visible, so load progress is always
    consistent with the data. Parquet files written directly to the year directory by another tool are treated
    as a completed load.
    """

    def __init__(self, spark: SparkSession, root: str, dataset: Dataset, year: str):
        self._place = f"{_encode_folder_name(dataset.name)}/{_encode_folder_name(year)}"
        super().__init__(spark, f"{root}/{self._place}")
        self.root = root
        self.dataset = dataset
        self.year = year

    def head(self) -> Commit:
        head = super().head()
        return (
            self._loose_files
            if head.number == 0 and self.folder.has_data_files()
            else head
        )

    @cached_property
    def _loose_files(self) -> Commit:
        schema = (
            self.spark.read.option("mergeSchema", True).parquet(self.folder.path).schema
        )
        return Commit(batches=Batches((UNBATCHED_FILES,)), schema=schema)

    def has_rows(self) -> bool:
        return bool(self.head().batches)

    def resume_token(self) -> str | None:
        """Return the cursor that an incomplete load resumes after, without clearing it."""
        return self.head().notes.get("resume_token")

    def save_token(self, cursor: str | None) -> None:
        """Save `cursor` as the resume token, or mark the load as complete if it is None."""
        self.save_progress(**self.head().notes | {"resume_token": cursor})

    def save_progress(self, **notes: object) -> None:
        """Replace the load's progress metadata without changing its data."""
        head = self.head()
        self.commit(head, head.batches, head.schema, notes)

    def response_log(self) -> StoredTable:
        """Return the table of all live API responses received while pulling this year."""
        return StoredTable(self.spark, f"{self.root}/_responses/{self._place}")

    def read(self) -> DataFrame:
        """Read the year's rows with the declared columns, any additional landed columns and the year column."""
        head = self.head()
        schema = merge_schemas(
            [build_string_schema(*self.dataset.columns), head.schema]
        )
        return self.read_batches(head.batches, schema).withColumn(
            YEAR_COL, lit(self.year)
        )

    def land(self, rows: DataFrame, **notes: object) -> int:
        """Overwrite the year with `rows` and return the row count. Empty input is a no-op."""
        head, batch = self.head(), unique_name("batch")
        row_count = write_with_metrics(rows, self.folder.path_of(batch))["rows"]
        if row_count:
            self.commit(head, Batches((batch,)), rows.schema, notes)
        else:
            self.folder.remove(batch)
        return row_count


@dataclass(frozen=True)
class RawLake:
    """All landed years of all datasets under one root directory."""

    spark: SparkSession
    root: str

    def year(self, dataset: Dataset, year: str) -> LandedYear:
        return LandedYear(self.spark, self.root, dataset, year)

    def years(self, dataset: Dataset) -> list[LandedYear]:
        """List a dataset's years from its subdirectory names."""
        folders = Folder(self.spark, self.root).subfolders(
            _encode_folder_name(dataset.name)
        )
        return [self.year(dataset, _decode_folder_name(folder)) for folder in folders]

    def datasets(self) -> list[Dataset]:
        """List all datasets that have a directory, including undeclared ones."""
        return [
            get_dataset(_decode_folder_name(folder))
            for folder in Folder(self.spark, self.root).subfolders()
        ]

    def batches(self, dataset: Dataset) -> set[tuple[str, str]]:
        """Return the (year, batch) pairs that currently make up a dataset."""
        return {
            (landed.year, batch)
            for landed in self.years(dataset)
            for batch in landed.head().batches
        }

    def read(self, dataset: Dataset) -> DataFrame:
        """Read all years as one DataFrame. Filtering on the year prunes the other years' files from the plan."""
        empty_df = self.spark.read.schema(dataset.schema).parquet()
        return union_by_name(
            [empty_df, *(landed.read() for landed in self.years(dataset))]
        )

    def import_rows(
        self, dataset: Dataset, rows: DataFrame, tokens: Mapping[str, str] | None = None
    ) -> None:
        """Append exported raw rows to their year partitions in a single pass over the export.

        `tokens` maps incomplete years to their cursors; each is saved in the same commit as its year's rows.
        """
        root = Folder(self.spark, self.root)
        staging_dir = unique_name("_import")
        # The prefix keeps Spark from writing an empty year as a null partition value.
        prefixed_df = rows.withColumn(YEAR_COL, concat(lit("y"), YEAR_COL))
        prefixed_df.write.partitionBy(YEAR_COL).parquet(root.path_of(staging_dir))
        schema = rows.drop(YEAR_COL).schema
        for partition_dir in root.subfolders(staging_dir):
            landed_year = self.year(
                dataset, unquote(partition_dir.removeprefix(f"{YEAR_COL}=y"))
            )
            head = landed_year.head()
            batch = unique_name("batch")
            root.move(
                f"{staging_dir}/{partition_dir}", landed_year.folder.path_of(batch)
            )
            progress = (
                {"resume_token": tokens[landed_year.year]}
                if tokens and landed_year.year in tokens
                else {}
            )
            merged_schema = merge_schemas([head.schema, schema])
            landed_year.commit(
                head,
                head.batches.with_name(batch),
                merged_schema,
                head.notes | progress,
            )
        root.remove(staging_dir)

    def adopt(
        self, dataset: Dataset, rows: DataFrame, tokens_df: DataFrame | None = None
    ) -> None:
        """Import years landed by another system that are missing from this lake. The operation is idempotent.

        `tokens_df` holds that system's resume tokens, at most one per dataset and run year.
        """
        tokens = {}
        if tokens_df is not None:
            dataset_tokens_df = tokens_df.filter(col("dataset") == dataset.name)
            tokens = dict(dataset_tokens_df.select("run_year", "last_cursor").collect())
        existing_years = [
            landed.year for landed in self.years(dataset) if landed.has_rows()
        ]
        self.import_rows(
            dataset, rows.filter(~col(YEAR_COL).isin(existing_years)), tokens
        )
        for year, cursor in tokens.items():
            landed_year = self.year(dataset, year)
            if not landed_year.exists() and not landed_year.has_rows():
                landed_year.save_token(cursor)


def output_lake(spark: SparkSession, output_dir: str | None) -> RawLake:
    """Return the lake under `output_dir`, or an empty lake in scratch space if no output directory is given."""
    return RawLake(
        spark, f"{output_dir}/{RAW}" if output_dir else scratch_path(spark, RAW)
    )
