"""Upsert rows into a partitioned table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from wardlake.operators.combine import union_by_name
from wardlake.operators.ranking import latest_per_key
from wardlake.sources.stored import StoredTable

REQUEST_BLOCK_EXPR = r"regexp_replace(request_id, '[0-9]{1,4}$', '')"
"""Request ids are sequential, so recent requests, which are updated most often, share an id prefix."""


class KeyedTable:
    """A stored table that keeps the latest row per key by `order`, breaking ties by the most recent merge.

    Rows are hash-partitioned into `partitions` directories on the SQL expression `block`, which must be derived
    from the key. The first merge fixes the partition count. Methods evaluate `rows` more than once, so cache it.
    """

    def __init__(
        self,
        table: StoredTable,
        partitions: int,
        keys: Sequence[str],
        order: Sequence[str] = (),
        block: str = REQUEST_BLOCK_EXPR,
    ):
        self.table = table
        self._partitions = table.head().notes.get("partitions", partitions)
        self._keys = list(keys)
        self._order = list(order)
        self._block = block

    def _part(self) -> Column:
        return pmod(xxhash64(expr(self._block)), lit(self._partitions))

    def _touched(self, rows: DataFrame) -> list[int]:
        """Return the ids of the partitions that the rows hash to."""
        return [
            partition_id
            for (partition_id,) in rows.select(self._part()).distinct().collect()
        ]

    def read(self) -> DataFrame:
        return self.table.read()

    def matching(self, rows: DataFrame, join_key: str) -> DataFrame:
        """Return the stored rows that match `rows` on `join_key`, the key column that determines the partition."""
        return self.table.read_partitions(self._touched(rows)).join(
            rows.select(join_key).distinct(), join_key
        )

    def merge(self, rows: DataFrame, keep: Column | str = "true", **notes: Any) -> None:
        """Upsert `rows` and delete keys whose latest row fails the `keep` predicate. The merge is idempotent.

        Existing rows are shuffled and sorted only once, because the task that deduplicates a key also writes it.
        """
        updates_df = latest_per_key(rows, self._keys, self._order or self._keys)
        if self.table.exists():
            partition_ids = self._touched(rows)
            merged_df = self._against_stored(updates_df, partition_ids)
        else:
            # Partition sizes are not known yet. Rebalance to write a few large files each and split skewed partitions.
            partition_ids = None
            merged_df = updates_df.withColumn("part", self._part()).hint(
                "rebalance", "part"
            )
        self.table.write_partitions(
            merged_df.filter(keep), partition_ids, **notes, partitions=self._partitions
        )

    def _against_stored(
        self, updates_df: DataFrame, partition_ids: list[int]
    ) -> DataFrame:
        """Return the latest row per key across the updates and the affected partitions, with a `part` column."""
        existing_df = self.table.read_partitions(partition_ids)
        combined_df = union_by_name(
            [
                updates_df.withColumn("_is_new", lit(True)),
                existing_df.withColumn("_is_new", lit(False)),
            ]
        )
        # Range partitioning colocates each partition's rows and splits large ones without a rebalance's extra shuffle.
        partitioned_df = combined_df.withColumn(
            "part", self._part()
        ).repartitionByRange("part", *self._keys)
        return latest_per_key(
            partitioned_df, ["part", *self._keys], [*self._order, "_is_new"]
        ).drop("_is_new")
