"""Many-to-one joins that handle skewed join keys on the fact side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id, xxhash64

from wardlake.sources.files import Folder
from wardlake.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_measured,
)

BROADCAST_BYTES = 16 * 1024 * 1024
BROADCAST_ROWS = 500_000
ROWS_PER_TASK = 2_000_000


class LookupTable:
    """A table with at most a few rows per key, materialized once and joined to any number of fact tables.

    It is broadcast if its row count and size are within the thresholds. Otherwise the join is salted: each hot key's
    facts are spread over as many tasks as needed, and only hot keys' lookup rows are replicated. A table with long,
    highly compressible values should provide the `unpacked_bytes` measure.
    """

    def __init__(self, table: DataFrame | MaterializedResult, keys: Sequence[str]):
        materialized = (
            table
            if isinstance(table, MaterializedResult)
            else materialize_measured(table)
        )
        self.rows = materialized.frame
        self._keys = list(keys)
        self._is_small = (
            materialized.rows <= BROADCAST_ROWS
            and (materialized.measures.get("unpacked_bytes") or 0) <= BROADCAST_BYTES
            and Folder(self.rows.sparkSession, materialized.path).size()
            <= BROADCAST_BYTES
        )

    def narrowed(self, facts: DataFrame) -> LookupTable:
        """Prune a large lookup to the keys in `facts` if they can be broadcast, so it is scanned but not shuffled."""
        if self._is_small:
            return self
        fact_keys = LookupTable(facts.select(*self._keys).distinct(), self._keys)
        return (
            LookupTable(fact_keys.join(self.rows, "inner"), self._keys)
            if fact_keys._is_small
            else self
        )

    def join(
        self, facts: DataFrame, how: str = "left", stored: bool = False
    ) -> DataFrame:
        """Join `facts` to the lookup rows on the key columns; `how` is 'left' or 'inner'.

        Hot key detection needs an extra pass, so `facts` is materialized first. Set `stored` if it already is.
        """
        if self._is_small:
            return facts.join(broadcast(self.rows), self._keys, how)
        facts = facts if stored else materialize(facts)
        hot_keys = broadcast(self._hot_keys(facts))
        # Facts with a null key never match, so they can go to any partition.
        has_null_key = " OR ".join(f"{key} IS NULL" for key in self._keys)
        salt_expr = f"CASE WHEN {has_null_key} THEN _hash ELSE pmod(_hash, coalesce(_ways, 1)) END"
        # Hashing the partition id spreads exact duplicates. Unlike a random salt, it is stable across task retries.
        salted_facts = (
            facts.withColumn("_hash", xxhash64(spark_partition_id(), *facts.columns))
            .join(hot_keys, self._keys, "left")
            .withColumn("_salt", expr(salt_expr))
            .drop("_hash", "_ways")
        )
        salted_lookup = (
            self.rows.join(hot_keys, self._keys, "left")
            .withColumn("_salt", expr("explode(sequence(0L, coalesce(_ways, 1) - 1))"))
            .drop("_ways")
        )
        return salted_facts.join(salted_lookup, [*self._keys, "_salt"], how).drop(
            "_salt"
        )

    def _hot_keys(self, facts: DataFrame) -> DataFrame:
        """Return keys too large for one task and their salt bucket counts: at most one per `ROWS_PER_TASK` facts."""
        hot_counts = (
            facts.dropna(subset=self._keys)
            .groupBy(*self._keys)
            .count()
            .filter(f"count > {ROWS_PER_TASK}")
        )
        return materialize(
            hot_counts.selectExpr(
                *self._keys, f"ceil(count / {ROWS_PER_TASK}) AS _ways"
            )
        )
