"""Shared streaming job infrastructure: file source, checkpointing and replay of stored rows."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, percentile_approx, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlake.session import cached, run_concurrently
from wardlake.sources.files import Folder, unique_name
from wardlake.sources.inputs import FEED_SCHEMA
from wardlake.sources.keyed import KeyedTable
from wardlake.sources.scratch import scratch_path
from wardlake.sources.stored import StoredTable

# State is unbounded without a watermark, so store it on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each query start clones the session; with isolation, every clone would recompile code and start new Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
}

CHECKPOINTS = "_checkpoints"

STATE_PARTITIONS = "spark.sql.shuffle.partitions"
INBOX_BYTES_PER_PARTITION = 128 * 1024 * 1024


def thin_copies(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, before the shuffle. Only the key columns are sent to Python.

    Spark's streaming deduplication shuffles every row, so a heavily duplicated key would otherwise cause skew.
    """

    def is_first_occurrence(batch: pa.Array) -> pa.Array:
        positions = np.arange(len(batch))
        table = pa.Table.from_struct_array(batch).append_column(
            "_position", [positions]
        )
        first_rows = table.group_by(list(keys), use_threads=False).aggregate(
            [("_position", "min")]
        )
        return pa.array(np.isin(positions, first_rows["_position_min"]))

    return stream.filter(
        arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(struct(*keys))
    )


def thin_versions(
    stream: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like `thin_copies`, but keep the latest row per key by `order`, with nulls ranked lowest."""

    def is_latest(batch: pa.Array) -> pa.Array:
        positions = np.arange(len(batch))
        table = pa.Table.from_struct_array(batch).append_column(
            "_position", [positions]
        )
        ranked = table.sort_by([(name, "descending") for name in order])
        latest_rows = ranked.group_by(list(keys), use_threads=False).aggregate(
            [("_position", "first")]
        )
        return pa.array(np.isin(positions, latest_rows["_position_first"]))

    return stream.filter(
        arrow_udf(is_latest, "boolean").asNondeterministic()(struct(*keys, *order))
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, regardless of how late the duplicates arrive."""
    return thin_copies(stream, keys).dropDuplicates(list(keys))


def foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame], None], mode: str = "append"
) -> DataStreamWriter:
    """Build a sink that caches each micro-batch and calls `handler`, which must be idempotent across restarts."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            handler(batch_df)

    return stream.writeStream.outputMode(mode).foreachBatch(process_batch)


def has_completed_batch(spark: SparkSession, root: str) -> bool:
    """Return whether every query of the job at `root` has committed a batch, meaning its result is available."""
    checkpoints = Folder(spark, f"{root}/{CHECKPOINTS}")
    committed = [
        checkpoints.has_data_files(f"{name}/commits")
        for name in checkpoints.subfolders()
    ]
    return bool(committed) and all(committed)


@contextmanager
def _stop_on_failure(queries: list[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Stop all queries on exit, so none keeps running after another has failed."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from `inbox` and store tables and checkpoints under `root`.

    A new instance with the same directories resumes from the existing checkpoints.
    """

    schema = FEED_SCHEMA
    arrival_order = "received_at"

    def __init__(
        self, spark: SparkSession, root: str | None = None, inbox: str | None = None
    ):
        self.spark = spark
        self.root = root or scratch_path(spark, "stream")
        self.inbox = inbox or f"{self.root}/inbox"

    @abstractmethod
    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}")

    def keyed_table(
        self, name: str, keys: Sequence[str], order: Sequence[str] = (), **layout: str
    ) -> KeyedTable:
        """Return a job table that supports upserts by key, with the same partition count as the state store."""
        return KeyedTable(self.table(name), self._partitions, keys, order, **layout)

    def file_sink(self, stream: DataFrame, name: str) -> DataStreamWriter:
        """Build an exactly-once Parquet sink under the job's root directory."""
        return stream.writeStream.format("parquet").option(
            "path", f"{self.root}/{name}"
        )

    def start(
        self, split_backlog: bool = True, **trigger: object
    ) -> list[StreamingQuery]:
        """Start all queries with the given `DataStreamWriter.trigger` arguments."""
        reader = self._stream_session.readStream.schema(self.schema)
        if split_backlog:
            reader.option(
                "maxBytesPerTrigger", self._partitions * INBOX_BYTES_PER_PARTITION
            )
        stream = reader.parquet(self.inbox, recursiveFileLookup=True)
        return [
            sink.option("checkpointLocation", f"{self.root}/{CHECKPOINTS}/{name}")
            .trigger(**trigger)
            .start()
            for name, sink in self.sinks(stream).items()
        ]

    def catch_up(self, split_backlog: bool = True) -> None:
        """Process all new input since the checkpoint, then stop. Micro-batches are size-limited by default."""
        with _stop_on_failure(self.start(split_backlog, availableNow=True)) as queries:
            for query in queries:
                query.awaitTermination()

    def follow(self, interval: str) -> None:
        """Run with a processing-time trigger such as '5 minutes' until a query fails or is stopped."""
        with _stop_on_failure(self.start(processingTime=interval)):
            self._stream_session.streams.awaitAnyTermination()

    def replay(
        self, df: DataFrame, *setup: Callable[[], None], deliveries: int = 3
    ) -> DataFrame:
        """Backfill from `df` by splitting it into up to `deliveries` batches and processing them in arrival order.

        The `setup` callbacks run while the batches are being staged and finish before the first is processed.
        """
        inbox = Folder(self.spark, self.inbox)
        temp_dir = unique_name("_replay")
        quantiles = [i / deliveries for i in range(1, deliveries + 1)]
        bounds = df.agg(percentile_approx(self.arrival_order, quantiles)).scalar()
        batch_index_sql = " + ".join(
            f"int({self.arrival_order} > _bounds[{i}])" for i in range(deliveries)
        )
        batched = (
            df.withColumn("_bounds", bounds)
            .withColumn("delivery", expr(batch_index_sql))
            .drop("_bounds")
        )
        run_concurrently(
            self.spark,
            *setup,
            lambda: batched.write.partitionBy("delivery").parquet(
                inbox.path_of(temp_dir)
            ),
        )

        partitions = sorted(
            inbox.subfolders(temp_dir),
            key=lambda partition: int(partition.removeprefix("delivery=")),
        )
        if not partitions:
            df.write.parquet(inbox.path_of(f"{temp_dir}/empty"))
        for partition in partitions or ["empty"]:
            inbox.move(
                f"{temp_dir}/{partition}", inbox.path_of(unique_name("delivery"))
            )
            # Files within a partition are unordered, so they must be processed in a single micro-batch.
            self.catch_up(split_backlog=False)
        inbox.remove(temp_dir)
        return self.result()

    @property
    def _partitions(self) -> int:
        return int(self._stream_session.conf.get(STATE_PARTITIONS))

    @cached_property
    def _stream_session(self) -> SparkSession:
        """A separate session with the caller's config overriding `STATE_SETTINGS`; the caller's session is unchanged.

        Every micro-batch commits every state partition, and the partition count is fixed on first start. Unless
        the caller sets it, it defaults to one per core, or more if the input backlog requires it.
        """
        inbox = Folder(self.spark, self.inbox)
        backlog_bytes = inbox.size() if inbox.exists() else 0
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            backlog_bytes // INBOX_BYTES_PER_PARTITION,
        )
        session = self.spark.newSession()
        for name, value in (
            STATE_SETTINGS | {STATE_PARTITIONS: num_partitions} | self.spark.conf.getAll
        ).items():
            if session.conf.isModifiable(name) or name.startswith(
                "spark.sql.streaming.stateStore."
            ):
                session.conf.set(name, value)
        return session
