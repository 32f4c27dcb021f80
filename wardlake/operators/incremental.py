"""Building blocks for incremental loads."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

KEYLESS_ROW_ID = "_keyless_row"


def get_high_water_mark(df: DataFrame, column: Column | str) -> Any:
    """Return the maximum value of `column` loaded so far, or None if there is none."""
    return df.agg(F.max(column)).first()[0]


def incremental_filter(
    df: DataFrame, column: Column, high_water_mark: Any, inclusive: bool = False
) -> DataFrame:
    """Return rows above the high-water mark, or at or above it if `inclusive`. If it is None, return all rows."""
    if high_water_mark is None:
        return df
    return df.filter(
        column >= high_water_mark if inclusive else column > high_water_mark
    )


def add_keyless_row_id(df: DataFrame, key: str) -> DataFrame:
    """Add `KEYLESS_ROW_ID`: a unique id for each null-key row and an empty string for all others.

    Grouping or joining on both columns keeps null-key rows distinct and spreads them across tasks, so they need
    no separate scan. `df` should be read directly from files, so that a retried task generates the same ids.
    """
    return df.withColumn(
        KEYLESS_ROW_ID,
        expr(f"IF({key} IS NULL, string(monotonically_increasing_id()), '')"),
    )


def merge_upsert(target: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Upsert `batch` into `target`, replacing matched rows in full and inserting unmatched ones.

    Both must have one row per key; null keys never match. No rows are deleted. Each side is read once, and a batch
    that was just deduplicated by key is not shuffled again.
    """
    value_columns = ", ".join(
        f"`{name}`" for name in target.columns if name not in keys
    )
    existing_df = target.selectExpr(*keys, f"struct({value_columns}) AS old")
    incoming_df = batch.selectExpr(*keys, f"struct({value_columns}) AS new")
    merged_df = existing_df.join(incoming_df, list(keys), "full").selectExpr(
        *keys, "coalesce(new, old) AS kept"
    )
    return merged_df.selectExpr(
        *(name if name in keys else f"kept.`{name}`" for name in target.columns)
    )
