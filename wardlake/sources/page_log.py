"""Track which API pages a load has landed and which are still missing.

The log is stored as Parquet alongside the lake data, and each year's commit references its log parts. A page is
therefore marked as landed atomically with its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlake.operators.combine import union_by_name
from wardlake.sources.files import Folder, unique_name
from wardlake.sources.lake import LandedYear
from wardlake.sources.pages import PAGE, page_outcomes
from wardlake.sources.scratch import write_with_metrics

IS_LOST = "response_id IS NULL"

MAX_PARTS = 32
"""Streaming adds one part per micro-batch; above this threshold, the older parts are compacted."""

_SCHEMA = "dataset string, page_id bigint, response_id bigint, record_count bigint, keys array<string>, last_cursor string"


class PageLog:
    """Log of a load's `page_outcomes`, with one part per attempt. The last part lists all pages still missing."""

    def __init__(self, landed_year: LandedYear, parts: Sequence[str] = ()):
        self._spark = landed_year.spark
        self._folder = Folder(landed_year.spark, f"{landed_year.root}/_pages")
        self.parts = list(parts)

    @classmethod
    def of(cls, landed_year: LandedYear) -> PageLog:
        """Return the log as of the year's latest commit."""
        return cls(landed_year, landed_year.head().notes.get("page_logs", ()))

    def latest(self) -> DataFrame:
        """Return the pages that succeeded in the latest attempt or were still missing after it."""
        return self._read(self.parts[-1:])

    def lost(self) -> DataFrame:
        """Return the pages that have no successful response yet."""
        return self.latest().filter(IS_LOST).select(*PAGE)

    def add(self, validation_df: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Write a part for the pages that had not already succeeded, and return its `rows` count and `metrics`."""
        if len(self.parts) > MAX_PARTS:
            compacted_part = unique_name("log")
            self._served(self.parts[:-1]).write.parquet(
                self._folder.path_of(compacted_part)
            )
            self.parts[:-1] = [compacted_part]
        if self.parts:
            # Pages arrive roughly in order, so Parquet min/max statistics let this range filter skip most parts.
            min_page_id, max_page_id = validation_df.agg(
                F.min("page_id"), F.max("page_id")
            ).first()
            landed_df = self._served(self.parts).filter(
                col("page_id").between(min_page_id, max_page_id)
            )
            outcomes_df = page_outcomes(
                union_by_name([validation_df, self.lost()])
            ).join(landed_df, PAGE, "left_anti")
        else:
            outcomes_df = page_outcomes(validation_df)
        self.parts.append(unique_name("log"))
        return write_with_metrics(
            outcomes_df, self._folder.path_of(self.parts[-1]), **metrics
        )

    def take_back(self) -> None:
        """Roll back the last `add` by deleting the part it wrote."""
        self._folder.remove(self.parts.pop())

    def _served(self, parts: Sequence[str]) -> DataFrame:
        return self._read(parts).filter(f"NOT {IS_LOST}")

    def _read(self, parts: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(_SCHEMA).parquet(
            *map(self._folder.path_of, parts)
        )
