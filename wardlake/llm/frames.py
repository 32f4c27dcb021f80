"""DataFrame helpers shared by the corpus operators. They use only Spark built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from wardlake.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches a word: a run of characters other than ASCII whitespace."""

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: Column | str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return coalesce(column, lit(""))


def to_utf8_bytes(column: Column | str) -> Column:
    """Convert text to UTF-8 bytes. Null returns an empty binary value."""
    return text_or_empty(column).cast("binary")


def split_words(column: Column | str) -> Column:
    """Split text into words, preserving order. Null returns an empty array."""
    return regexp_extract_all(text_or_empty(column), lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it inside a lambda."""
    return transform(array(value), func)[0]


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Generate temporary column names that do not collide with the columns of `df`."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in base_names):
        prefix += "_"
    return [prefix + name for name in base_names]


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row because downstream filters and projections cannot be pushed into a generator.
    """
    (struct_col,) = unique_column_names(df, "fields")
    struct_df = df.select("*", explode(array(fields)).alias(struct_col))
    field_names = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns(
        {name: col(struct_col)[name] for name in field_names}
    ).drop(struct_col)


def unpack_row(df: DataFrame, row_col: str, fields: Column) -> DataFrame:
    """Expand the struct `row_col` into top-level columns and add the fields of a second struct."""
    (temp_col,) = unique_column_names(df.select(f"{row_col}.*"), "results")
    return with_struct_fields(
        df.select(f"{row_col}.*", fields.alias(temp_col)), col(temp_col)
    ).drop(temp_col)


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared scratch storage and clean up its shuffle files to free disk space."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def add_group_row_numbers(
    df: DataFrame, group_col: str, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers per group, for a few groups of any size. Tie order is nondeterministic.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by their group's row count in
    earlier partitions. The source partition id salts the range key to limit skew from tied rows.
    The broadcast offset table has at most one row per partition plus one per group, regardless of input size.
    """
    salt, row_id, partition_id, join_key, offset = unique_column_names(
        df, "origin", "place", "part", "key", "shift"
    )
    sorted_df = settle(
        df.withColumn(salt, spark_partition_id())
        .repartitionByRange(group_col, *order, salt)
        .sortWithinPartitions(group_col, *order)
        .withColumns(
            {row_id: monotonically_increasing_id(), partition_id: spark_partition_id()}
        )
        .drop(salt)
    ).withColumn(
        join_key, struct(col(group_col).alias("group"), col(partition_id).alias("part"))
    )
    running_total = F.sum("size").over(
        Window.partitionBy(col(join_key)["group"]).orderBy(col(join_key)["part"])
    )
    offsets = (
        sorted_df.groupBy(join_key)
        .agg(count("*").alias("size"), F.min(row_id).alias("first"))
        .select(join_key, (running_total - col("size") - col("first")).alias(offset))
    )
    numbered_df = sorted_df.join(broadcast(offsets), join_key).withColumn(
        output_col, col(row_id) + col(offset)
    )
    return numbered_df.drop(row_id, partition_id, join_key, offset)


def count_by_class(labels: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the row counts for labels 0 and 1."""
    return tuple(
        labels.agg(
            *(count_if(col(label_col).cast("int") == label) for label in (0, 1))
        ).first()
    )


def bottom_k_per_class(examples: DataFrame, k: int) -> DataFrame:
    """Return the `k` rows with the lowest `draw` for each of labels 0 and 1. Each task emits at most `k` per label."""
    negatives, positives = (
        examples.filter(col("label") == label).orderBy("draw").limit(k)
        for label in (0, 1)
    )
    return negatives.union(positives)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_per_class: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to `max_per_class` documents for each of labels 0 and 1, returning `draw`, `label` and full `text`.

    `draw` is a hash of the id, and the lowest hashes are selected, so the sample does not depend on partitioning. Ids
    with null or conflicting labels are excluded. Only the sampled ids are broadcast; other texts are not shuffled.
    """
    labelled_ids = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter("label = other")
        .join(docs.select(col(id_col).alias("id")).distinct(), "id")
        .withColumn("draw", xxhash64("id"))
    )
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    sampled_ids = broadcast(bottom_k_per_class(labelled_ids, max_per_class))
    return (
        texts.join(sampled_ids, "id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
