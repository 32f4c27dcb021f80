"""Weighted rendezvous hashing of record keys over shards, using only Spark built-in functions.

Each key is scored against every shard and assigned to the highest-scoring one. A score depends only on the key, the
shard id and its weight. Adding, removing or reweighting a shard therefore moves records only into or out of that shard.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from wardlake.llm.frames import bind_once, add_group_row_numbers

Weights = Mapping[int, float]
"""Mapping of shard id to weight. A shard's expected share of the keys is its share of the total weight."""


def equal_shards(num_shards: int) -> Weights:
    """Return equal weights for `num_shards` shards numbered from 0."""
    return dict.fromkeys(range(num_shards), 1.0)


def _hash_key(key_col: str) -> Column:
    return xxhash64(col(key_col).cast("string"))


def shard_for_key(key_col: str, weights: Weights) -> Column:
    """Return the shard id for a key column.

    Keys are hashed as strings, so widening their type does not change assignments. Nulls are treated as a single key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and weights must be positive and finite"
        )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard: Column, weight: Column) -> Column:
            uniform = (shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5) / 2**52
            return struct((weight / -log(uniform)).alias("bid"), shard.alias("shard"))

        return array_max(
            zip_with(
                lit(list(weights)), lit(list(map(float, weights.values()))), score_shard
            )
        )["shard"]

    return bind_once(_hash_key(key_col), select_shard)


def assign_shards(records: DataFrame, key_col: str, weights: Weights) -> DataFrame:
    """Add each record's `shard` and its `slot`, a contiguous 0-based position within the shard.

    Slots are ordered by key hash, so each shard has a deterministic pseudorandom order. Records with the same key,
    including null, share a shard and get consecutive slots. Numbering does not force a shard through a single task.
    """
    sharded_df = records.withColumn("shard", shard_for_key(key_col, weights))
    return add_group_row_numbers(
        sharded_df, "shard", [_hash_key(key_col), key_col], "slot"
    )


def find_moved_records(
    records: DataFrame, key_col: str, old_weights: Weights, new_weights: Weights
) -> DataFrame:
    """Return the records reassigned by resharding, with `from_shard` and `to_shard`."""
    assignments_df = records.withColumns(
        {
            "from_shard": shard_for_key(key_col, old_weights),
            "to_shard": shard_for_key(key_col, new_weights),
        }
    )
    return assignments_df.filter("from_shard <> to_shard")


def write_shards(records: DataFrame, key_col: str, weights: Weights, path: str) -> None:
    """Write the records and their slots to a new directory as Parquet, partitioned by shard."""
    assign_shards(records, key_col, weights).write.partitionBy("shard").parquet(path)
