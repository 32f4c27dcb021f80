"""Ratios, means and other helper expressions shared by marts and reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    concat_ws,
    expr,
    lit,
    nullif,
    try_divide,
    when,
)

Z_SCORE_95 = 1.96
"""Critical value for a two-sided 95% confidence interval."""


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding; return null if either operand is null or the denominator is 0."""
    return try_divide(numerator, denominator)


def safe_count_ratio(
    numerator: str, denominator: str, fractional: bool = False
) -> Column:
    """Return a count ratio for the marts, truncated to a whole number or rounded to two decimals if `fractional`.

    The result is null if either count is null or the denominator is 0.
    """
    if fractional:
        return F.round(safe_divide(numerator, denominator), 2)
    return expr(f"double({numerator} div nullif({denominator}, 0))")


def integer_mean(column: str, fractional: bool = False) -> Column:
    """Return the mean of an integer column for the marts, truncated toward zero unless `fractional`."""
    return (
        avg(column)
        if fractional
        else expr(f"sum({column}) div nullif(count({column}), 0)")
    )


def coalesce_zero(column: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce_zero(F.sum(column))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, comma-separated in input order, or null if none match."""
    labels = concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )
    return nullif(labels, lit(""))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the most frequent non-null value, breaking ties by the smallest value."""
    return expr(
        f"min(struct(-{count_col}, {value_col})) FILTER (WHERE {value_col} IS NOT NULL)"
    )[value_col]
