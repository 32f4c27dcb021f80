"""Keyset pagination over a source's cursor column."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlake.datasets import CURSOR_COL, INITIAL_CURSOR
from wardlake.functions.casts import try_timestamp
from wardlake.operators.ranking import cumulative_counts
from wardlake.sources.scratch import materialize_measured


def keyset_scan(
    df: DataFrame, lower_bound: str = INITIAL_CURSOR, upper_bound: str | None = None
) -> DataFrame:
    """Return rows whose cursor is greater than `lower_bound` and, if given, at most `upper_bound`."""
    filtered_df = df.filter(col(CURSOR_COL) > lower_bound)
    return (
        filtered_df
        if upper_bound is None
        else filtered_df.filter(col(CURSOR_COL) <= upper_bound)
    )


def filter_created_in_year(df: DataFrame, created_column: str, year: int) -> DataFrame:
    """Return rows whose raw creation timestamp is valid and falls in the given calendar year."""
    return df.filter(f"year({try_timestamp(created_column)}) = {year:d}")


class CursorPosition(NamedTuple):
    """The position just after all rows with a given cursor value. Null cursors sort first and compare equal."""

    cursor: str | None

    def is_before(self, column: str) -> Column:
        """Return a predicate matching rows after this position."""
        return (
            col(column).isNotNull()
            if self.cursor is None
            else col(column) > self.cursor
        )

    def is_behind(self, column: str) -> Column:
        """Return a predicate matching rows up to and including this cursor value."""
        return col(column).isNull() | (col(column) <= self.cursor)


def between(
    df: DataFrame,
    column: str,
    start: CursorPosition | None,
    end: CursorPosition | None = None,
) -> DataFrame:
    """Return the rows between two cursor positions; None leaves that side unbounded."""
    filtered_df = df if start is None else df.filter(start.is_before(column))
    return filtered_df if end is None else filtered_df.filter(end.is_behind(column))


class CursorIndex:
    """Cumulative source row counts for each value of a cursor column.

    The index is materialized once in cursor order, so a run with a row limit finds its end position by reading
    only the relevant range, without sorting or counting the source.
    """

    def __init__(self, df: DataFrame, column: str = CURSOR_COL):
        counts = cumulative_counts(
            df.groupBy(col(column).alias("cursor")).count(), [], "cursor", "count"
        )
        materialized = materialize_measured(
            counts.selectExpr("cursor", "below", "below + count AS through"),
            source_rows=F.max("through"),
        )
        self.source_rows = materialized.measures["source_rows"] or 0
        self._positions = materialized.frame
        self._rows_behind: dict[CursorPosition | None, int] = {None: 0}

    def end_of_run(
        self, start: CursorPosition | None, row_limit: int
    ) -> CursorPosition | None:
        """Return the position after the next `row_limit` rows, including ties, or None if no rows remain."""
        remaining_positions = between(self._positions, "cursor", start)
        if start not in self._rows_behind:
            self._rows_behind[start] = (
                remaining_positions.agg(F.min("below")).first()[0] or 0
            )
        run_positions = remaining_positions.filter(
            col("below") < self._rows_behind[start] + row_limit
        )
        cursor, end_offset = run_positions.agg(
            F.max("cursor"), F.max("through")
        ).first()
        if end_offset is None:
            return None
        self._rows_behind = {CursorPosition(cursor): end_offset}
        return CursorPosition(cursor)
