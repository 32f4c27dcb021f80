"""Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist, and an append cannot be committed
atomically with a saved cursor. Each write therefore goes to a new batch directory. A small numbered commit file,
written last, lists the table's batches and records the job's progress. A failure before the commit leaves the
table unchanged. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.sources.files import Folder, unique_name
from wardlake.sources.scratch import scratch_path, write_with_metrics

ROWS_PER_FILE = 1_000_000
"""Maximum rows per file, so a partition's file count gives an upper bound on its size."""


def _batch_name(number: int) -> str:
    return f"batch_{number:010d}"


@dataclass(frozen=True)
class Batches:
    """A table's batch directories. Appended batches are numbered and stored compactly as (first, last) ranges."""

    named: tuple[str, ...] = ()
    appended: tuple[tuple[int, int], ...] = ()

    def __iter__(self) -> Iterator[str]:
        yield from self.named
        for first, last in self.appended:
            yield from map(_batch_name, range(first, last + 1))

    def __len__(self) -> int:
        return len(self.named) + sum(last - first + 1 for first, last in self.appended)

    @property
    def last_number(self) -> int:
        return self.appended[-1][1] if self.appended else 0

    def with_name(self, name: str) -> Batches:
        return Batches((*self.named, name), self.appended)

    def with_number(self, number: int) -> Batches:
        if self.appended and number == self.last_number + 1:
            return Batches(
                self.named, (*self.appended[:-1], (self.appended[-1][0], number))
            )
        return Batches(self.named, (*self.appended, (number, number)))


@dataclass(frozen=True)
class Commit:
    """A table snapshot. Commit 0 is the state before the first write."""

    number: int = 0
    batches: Batches = Batches()
    schema: StructType = field(default_factory=StructType)
    notes: dict[str, Any] = field(default_factory=dict)


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas by column name, in order of first appearance. Raise `ValueError` on conflicting types."""
    merged: dict[str, Any] = {}
    for column in (column for schema in schemas for column in schema):
        existing = merged.setdefault(column.name.lower(), column)
        if existing.dataType.simpleString() != column.dataType.simpleString():
            raise ValueError(
                f"column {column.name} is both {existing.dataType} and {column.dataType}"
            )
    return StructType(list(merged.values())).toNullable()


def _commit_file(number: int) -> str:
    return f"_commits/{number:010d}.json"


class StoredTable:
    """A table of immutable Parquet batches under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._own_batches: set[str] = set()

    def head(self) -> Commit:
        """Return the latest commit. Commit numbers are contiguous, so no directory listing is needed."""

        def is_missing(number: int) -> bool:
            return not self.folder.exists(_commit_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if number == 0:
            return Commit()
        manifest = json.loads(self.folder.read_text(_commit_file(number)))
        batches = Batches(
            tuple(manifest["batches"]), tuple(map(tuple, manifest.get("appended", ())))
        )
        return Commit(
            number, batches, StructType.fromJson(manifest["schema"]), manifest["notes"]
        )

    def exists(self) -> bool:
        return self.folder.exists(_commit_file(1))

    def read(self) -> DataFrame:
        head = self.head()
        return self.read_batches(head.batches, head.schema)

    def read_batches(
        self, batches: Iterable[str], schema: StructType | str
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *map(self.folder.path_of, batches)
        )

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with `df`, which may be derived from this table, and return the stored rows.

        `notes` is saved as commit metadata; any aggregate columns in it are evaluated during the write.
        """
        head, batch = self.head(), unique_name("batch")
        if metrics := {
            name: value for name, value in notes.items() if isinstance(value, Column)
        }:
            notes |= write_with_metrics(df, self.folder.path_of(batch), **metrics)
        else:
            df.write.parquet(self.folder.path_of(batch))
        self._own_batches.add(batch)
        self.commit(head, Batches((batch,)), df.schema, notes)
        return self.read_batches([batch], df.schema)

    def append(self, df: DataFrame, **notes: Any) -> int:
        """Append rows without rewriting existing data and return their count. New columns are null in older rows."""
        head = self.head()
        schema = merge_schemas([head.schema, df.schema])
        # Skip batch numbers whose directories were left behind by interrupted or superseded appends.
        number = next(
            n
            for n in count(head.batches.last_number + 1)
            if not self.folder.exists(_batch_name(n))
        )
        row_count = write_with_metrics(df, self.folder.path_of(_batch_name(number)))[
            "rows"
        ]
        self.commit(head, head.batches.with_number(number), schema, notes)
        return row_count

    def read_partitions(self, partition_values: Iterable[int]) -> DataFrame:
        """Read the given partitions without listing or scanning any others."""
        head = self.head()
        partitions = {f"part={value}" for value in partition_values}
        return self.read_batches(
            [batch for batch in head.batches if batch.rpartition("/")[2] in partitions],
            head.schema,
        )

    def replace_partitions(
        self, df: DataFrame, column: str, partition_values: Iterable[int] | None = None
    ) -> DataFrame:
        """Call `write_partitions`, partitioning by the integer `column`, and return the updated table."""
        self.write_partitions(df.withColumn("part", df[column]), partition_values)
        return self.read()

    def write_partitions(
        self, df: DataFrame, partition_values: Iterable[int] | None = None, **notes: Any
    ) -> None:
        """Write `df` partitioned by the integer column `part`, which is dropped from the stored schema.

        With `partition_values`, overwrite only those partitions and any present in `df`. By default, overwrite all.
        """
        head = self.head()
        batch = unique_name("batch")
        df.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("part").parquet(
            self.folder.path_of(batch)
        )
        partitions = self.folder.subfolders(batch)
        retained = []
        if partition_values is not None:
            replaced = {*partitions, *(f"part={value}" for value in partition_values)}
            retained = [
                existing
                for existing in head.batches
                if existing.rpartition("/")[2] not in replaced
            ]
        written = [f"{batch}/{partition}" for partition in partitions]
        self._own_batches.update(written)
        self.commit(head, Batches((*retained, *written)), df.drop("part").schema, notes)
        if not written:
            self.folder.remove(batch)

    def commit(
        self,
        previous: Commit,
        batches: Batches,
        schema: StructType,
        notes: dict[str, Any],
    ) -> None:
        """Commit `batches` as the new snapshot. Fails if `previous` is no longer the latest commit.

        Batches written by this instance are deleted once two consecutive commits omit them. This stops
        long-running streams from accumulating stale data and gives active readers a one-commit grace period.
        """
        manifest = {
            "batches": batches.named,
            "appended": batches.appended,
            "schema": schema.jsonValue(),
            "notes": notes,
        }
        self.folder.publish_text(
            _commit_file(previous.number + 1), json.dumps(manifest)
        )
        superseded = self._own_batches - {*batches.named, *previous.batches.named}
        self._own_batches -= superseded
        active_dirs = {batch.partition("/")[0] for batch in self._own_batches}
        for batch in superseded:
            batch_dir = batch.partition("/")[0]
            self.folder.remove(batch if batch_dir in active_dirs else batch_dir)

    def unused_batches(self) -> list[str]:
        """Return the paths of superseded or orphaned batches and partitions, for a retention policy to expire."""
        used = set(self.head().batches)
        partly_used = {batch.partition("/")[0] for batch in used} - used
        batches = [
            name
            for name in self.folder.subfolders()
            if name.startswith("batch_") and name not in partly_used
        ]
        partitions = [
            f"{name}/{partition}"
            for name in sorted(partly_used)
            for partition in self.folder.subfolders(name)
        ]
        return [
            self.folder.path_of(name)
            for name in batches + partitions
            if name not in used
        ]


def output_table(spark: SparkSession, output_dir: str | None, name: str) -> StoredTable:
    """Return the table `name` under `output_dir`, or at a new scratch path if no directory is given."""
    return StoredTable(
        spark, f"{output_dir}/{name}" if output_dir else scratch_path(spark, name)
    )
