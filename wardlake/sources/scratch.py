"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results are written there as tables, so they outlive any executor.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from wardlake.sources.files import Folder, unique_name

_RUN_FOLDER = unique_name("wardlake")
_TEMP_FOLDER: ContextVar[str] = ContextVar("passing_folder")


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions may leave it unset."""
    if checkpoint_dir := _get_checkpoint_dir(spark):
        return checkpoint_dir.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="wardlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current scratch directory."""
    return f"{get_shared_folder(spark)}/{_TEMP_FOLDER.get(_RUN_FOLDER)}/{unique_name(prefix)}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory. DataFrames backed by it can no longer be read."""
    if checkpoint_dir := _get_checkpoint_dir(spark):
        Folder(spark, checkpoint_dir).remove(_RUN_FOLDER)


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Give this thread a scratch directory that is deleted on exit, so long-running streams don't leak files."""
    name = unique_name("wardlake")
    token = _TEMP_FOLDER.set(name)
    try:
        yield
    finally:
        _TEMP_FOLDER.reset(token)
        Folder(spark, get_shared_folder(spark)).remove(name)


def write_with_metrics(
    frame: DataFrame, path: str, **measures: Column
) -> dict[str, Any]:
    """Write Parquet to a new path and return the `rows` count and the given metrics, observed in the same pass."""
    observation = Observation()
    aggregates = [
        column.alias(name) for name, column in {"rows": count("*"), **measures}.items()
    ]
    frame.observe(observation, *aggregates).write.parquet(path)
    return observation.get


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized intermediate result and the metrics collected while writing it."""

    frame: DataFrame
    path: str
    measures: dict[str, Any]

    @property
    def rows(self) -> int:
        return self.measures["rows"]


def materialize_measured(frame: DataFrame, **measures: Column) -> MaterializedResult:
    """Like `materialize`, but also collect the row count and the given metrics in the same pass."""
    spark = frame.sparkSession
    path = scratch_path(spark, "step")
    metrics = write_with_metrics(frame, path, **measures)
    return MaterializedResult(
        spark.read.schema(frame.schema).parquet(path), path, metrics
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame and read it back, truncating its lineage and giving the planner accurate size statistics."""
    spark = frame.sparkSession
    path = scratch_path(spark, "step")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
