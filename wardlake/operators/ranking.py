"""Ranking, pagination and percentile operators that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from wardlake.operators.combine import join_null_safe
from wardlake.sources.scratch import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based row number in `place`.

    Spark applies the limit before and after the shuffle, so each map task emits at most `limit` rows per group,
    however large the group is.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {limit}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the first row per key, sorting by the `order_by` columns descending with nulls last."""
    order_sql = ", ".join(f"`{name}` DESC" for name in order_by)
    partition_sql = ", ".join(f"`{name}`" for name in keys)
    row_number = f"row_number() OVER (PARTITION BY {partition_sql} ORDER BY {order_sql}) AS _place"
    return df.selectExpr("*", row_number).filter("_place = 1").drop("_place")


def paginate(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, offset: int = 0
) -> DataFrame:
    """Return `limit` sorted rows after skipping `offset`, with their 1-based global row number in `place`.

    Each task keeps only its own top rows, and only the returned page is numbered.
    """
    page = df.orderBy(*order_by).offset(offset).limit(limit)
    return page.withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by)) + offset
    )


def cumulative_counts(
    counts: DataFrame, group_keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute cumulative counts over the sorted distinct values of each group.

    `counts` has one row per group and value. The result adds `below`, the total count of the group's
    smaller values, and `group_total`. Rows are range-partitioned; each partition is summed independently
    and offset by the totals of the preceding partitions, so a large group is spread over many tasks.
    """
    partitioned = materialize(
        counts.repartitionByRange(*group_keys, value_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    keys = [*group_keys, "_range"]
    group_window = Window.partitionBy(*group_keys)
    offsets = (
        partitioned.groupBy(*keys)
        .agg(F.sum(count_col).alias("_size"))
        .select(
            *keys,
            (F.sum("_size").over(group_window.orderBy("_range")) - col("_size")).alias(
                "_offset"
            ),
            F.sum("_size").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    count_below = (
        col("_offset") + F.sum(count_col).over(running_window) - col(count_col)
    )
    return (
        join_null_safe(partitioned, offsets, keys)
        .withColumn("below", count_below)
        .drop("_range", "_offset")
    )


def value_at(position: str, value_col: str, count_col: str) -> Column:
    """Aggregate `cumulative_counts` output to the group's value at a 1-based position.

    `position` is a SQL expression and may reference `group_total`.
    """
    return expr(f"min({value_col}) FILTER (WHERE below + {count_col} >= {position})")


def exact_percentile(percent: int, value_col: str, count_col: str) -> Column:
    """Aggregate `cumulative_counts` output to the group's nearest-rank percentile."""
    return value_at(f"(group_total * {percent} + 99) div 100", value_col, count_col)


def exact_median(value_col: str, count_col: str) -> Column:
    """Aggregate `cumulative_counts` output to the median: the middle value, or the mean of the middle two."""
    return (
        value_at("(group_total + 1) div 2", value_col, count_col)
        + value_at("group_total div 2 + 1", value_col, count_col)
    ) / 2
