"""Helpers for filtering and comparing the yearly extracts in a raw table."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from wardlake.datasets import YEAR_COL
from wardlake.functions.casts import as_text, try_int


def extract_year() -> Column:
    """Parse a raw row's extract year as an integer, or null if it cannot be parsed."""
    return expr(try_int(as_text(YEAR_COL)))


class Extracts:
    """An index of the extracts in a raw table, collected once, with one small entry per yearly run.

    Filters compare the raw year column with literals, so they are pushed down to the scan for any table layout.
    """

    def __init__(self, raw_df: DataFrame):
        self._raw = raw_df
        self._year_of = dict(
            raw_df.select(YEAR_COL)
            .distinct()
            .withColumn("year", extract_year())
            .collect()
        )
        self.years: list[int] = sorted(set(self._year_of.values()) - {None})

    def _where(self, predicate: Callable[[int | None], bool]) -> DataFrame:
        return self._raw.filter(
            col(YEAR_COL).isin(
                [
                    raw_year
                    for raw_year, year in self._year_of.items()
                    if predicate(year)
                ]
            )
        )

    def of(self, target_year: int) -> DataFrame:
        """Return the rows for `target_year`."""
        return self._where(lambda year: year == target_year)

    def latest(self) -> DataFrame:
        """Return the rows for the latest year."""
        return self._where(lambda year: year in self.years[-1:])

    def before_latest(self) -> DataFrame:
        """Return all rows except those for the latest year."""
        return self._where(lambda year: year not in self.years[-1:])

    def through(self, end_year: int) -> DataFrame:
        """Return the rows up to and including `end_year`. Unparseable years are treated as the oldest."""
        return self._where(lambda year: year is None or year <= end_year)

    def next_year(self) -> Column:
        """Return the next extract's year for each staged row, or null for rows in the latest extract."""
        when_clauses = " ".join(
            f"WHEN {earlier} THEN {later}" for earlier, later in pairwise(self.years)
        )
        return expr(
            f"CASE extract_date {when_clauses} END" if when_clauses else "int(NULL)"
        )

    def in_comparisons(self, staged: DataFrame) -> DataFrame:
        """Reshape staged rows so consecutive extracts can be compared with a group-by instead of a join.

        Each row is emitted under its own `extract_date` with `is_later` true, and under the next with `is_later` false.
        """
        stack_expr = "stack(2, own_extract, true, next_extract, false) AS (extract_date, is_later)"
        return (
            staged.withColumn("next_extract", self.next_year())
            .withColumnRenamed("extract_date", "own_extract")
            .selectExpr("* EXCEPT (own_extract, next_extract)", stack_expr)
            .filter(col("extract_date").isin(self.years[1:]))
        )
