"""Union and join helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys`, treating null keys as equal, as `groupBy` does."""

    def pack_keys(df: DataFrame) -> DataFrame:
        return df.withColumn("_keys", struct(*keys)).drop(*keys)

    return (
        pack_keys(left)
        .join(pack_keys(right), "_keys", how)
        .select("_keys.*", "*")
        .drop("_keys")
    )
