"""Compact raw year partitions fragmented by resumed appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from wardlake.datasets import CURSOR_COL, YEAR_COL, Dataset
from wardlake.operators.combine import union_by_name
from wardlake.quality.landing import data_files
from wardlake.session import map_concurrently
from wardlake.sources.lake import LandedYear, RawLake


def compact_year(landed: LandedYear) -> None:
    """Rewrite a year partition without exact duplicates, keeping all distinct versions of each key.

    The deduplication shuffle also determines the output file sizes. The new files are committed atomically
    with the load checkpoint, so an interrupted rewrite has no effect. Partitions with no writes since the
    last compaction are skipped.
    """
    head = landed.head()
    is_compacted = len(head.batches) == 1 and head.notes.get("compacted")
    if head.batches and not is_compacted:
        landed.land(
            landed.read_batches(head.batches, head.schema).distinct(),
            **head.notes | {"compacted": True},
        )


def compact_dataset(lake: RawLake, dataset: Dataset) -> DataFrame:
    """Compact every year partition of a dataset and report its row, key and file counts and maximum cursor."""
    counts_before = (
        lake.read(dataset).groupBy(YEAR_COL).agg(count("*").alias("rows_before"))
    )
    years = lake.years(dataset)
    map_concurrently(lake.spark, compact_year, years)
    cursor = col(CURSOR_COL) if dataset.has_cursor else lit(None).cast("string")
    by_year = lake.read(dataset).groupBy(YEAR_COL)
    counts_after = by_year.agg(
        count("*").alias("rows_after"), count_distinct(dataset.key).alias("key_count")
    )
    # Aggregate separately: a string max alongside the distinct count would sort all keys instead of hash aggregating.
    max_cursors = by_year.agg(F.max(cursor).alias("last_cursor"))
    file_counts = (
        data_files(lake.spark, years)
        .groupBy(col("run_year").alias(YEAR_COL))
        .agg(count("*").alias("files_after"))
    )
    metrics = union_by_name([counts_before, counts_after, max_cursors, file_counts])
    return metrics.groupBy(YEAR_COL).agg(
        *(F.max(name).alias(name) for name in metrics.columns[1:])
    )
