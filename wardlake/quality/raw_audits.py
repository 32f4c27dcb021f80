"""Audits of the raw tables: duplicate keys, values lost in cleaning, invalid rows and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from wardlake.datasets import DATASETS, LOTS, REQUESTS, YEAR_COL
from wardlake.functions.casts import (
    with_pushdown_barrier,
    try_date,
    try_double,
    try_int,
    try_timestamp,
)
from wardlake.functions.measures import concat_matching_labels, most_frequent
from wardlake.functions.text import ZIP_LENGTH, extract_digits, normalize_zip
from wardlake.models.staging import STAGED_REQUESTS, STAGING_MODELS, StagingModel
from wardlake.operators.combine import union_by_name
from wardlake.session import run_concurrently
from wardlake.sources.catalog import identifier
from wardlake.sources.inputs import read_raw, read_raw_as_stored
from wardlake.sources.stored import output_table

CASTS = (try_int, try_double, try_date, try_timestamp)

PROFILE_SKETCH_BITS = 13
"""8,192 HyperLogLog registers per column give a standard error of about 1.2%."""


def find_duplicate_keys_per_extract(raw_df: DataFrame, key: str) -> DataFrame:
    """Return the keys duplicated within an extract, with their row counts and distinct version counts.

    Rows are compared by a 128-bit hash to avoid shuffling long strings.
    """
    # xxhash64 skips nulls, so each column is followed by a null flag to make null positions affect the hash.
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in map(identifier, raw_df.columns)
    )
    return (
        raw_df.dropna(subset=key)
        .selectExpr(
            YEAR_COL,
            f"{key} AS key_value",
            f"xxhash64(1, {hash_args}) AS high",
            f"xxhash64(2, {hash_args}) AS low",
        )
        .groupBy(YEAR_COL, "key_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("high", "low").alias("version_count"),
        )
        .filter("row_count > 1")
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys within each extract. One version means exact duplicates; more indicate a conflict.

    Returns one row per dataset, extract and duplicate key. Keys that only recur across years are not reported.
    """
    return union_by_name(
        find_duplicate_keys_per_extract(
            read_raw_as_stored(spark, data_dir, dataset), dataset.key
        ).selectExpr(f"'{dataset.name}' AS dataset", "*")
        for dataset in DATASETS
    )


def _cast_outcomes(raw_df: DataFrame, model: StagingModel) -> DataFrame:
    """Return one row per raw row and cast column, with a null flag and the raw value if the cast fails."""
    cast_fields = [
        field
        for field in model.fields.values()
        if field.clean in CASTS and field.source != YEAR_COL
    ]
    outcome_exprs = [
        f"named_struct('is_null', {source} IS NULL, 'lost', IF({cast_fn(source)} IS NULL, {source}, NULL)) AS {source}"
        for source, cast_fn in cast_fields
    ]
    return (
        raw_df.selectExpr(YEAR_COL, *outcome_exprs)
        .unpivot(YEAR_COL, None, "column_name", "outcome")
        .selectExpr(
            f"'{model.dataset.name}' AS dataset", YEAR_COL, "column_name", "outcome.*"
        )
    )


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that staging silently casts to null, per column and extract year.

    Each value counts as null, lost (cast failed) or read (cast succeeded). `top_lost_value` is the most frequent value
    that failed to cast, which usually reveals the unsupported format.
    """
    outcomes_df = union_by_name(
        _cast_outcomes(read_raw(spark, data_dir, model.dataset), model)
        for model in STAGING_MODELS
    )
    return (
        outcomes_df.groupBy(*outcomes_df.columns)
        .count()
        .groupBy("dataset", YEAR_COL, "column_name")
        .agg(
            expr("sum(IF(is_null, count, 0)) AS null_count"),
            expr("sum(IF(lost IS NULL, 0, count)) AS lost_count"),
            expr("sum(IF(is_null OR lost IS NOT NULL, 0, count)) AS read_count"),
            most_frequent("lost", "count").alias("top_lost_value"),
        )
    )


def zip_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ZIP normalization per dataset, and count the rows whose normalized ZIP matches no tax lot.

    Returns one row per dataset and raw ZIP format (`shape`): 'missing', 'no_digits', 'short', 'cut' (truncated to five
    digits), 'stripped' (non-digits removed) or 'clean'. Rows are aggregated by raw value first, so normalization runs
    once per distinct value rather than once per row.
    """
    raw_zips_df = union_by_name(
        read_raw(spark, data_dir, dataset).selectExpr(
            f"'{dataset.name}' AS dataset", f"{dataset.zip_column} AS raw"
        )
        for dataset in DATASETS
        if dataset.zip_column
    )
    zip_expr = f"{normalize_zip('raw')} AS zip_code"
    shape_expr = f"""CASE WHEN raw IS NULL THEN 'missing'
        WHEN digit_count = 0 THEN 'no_digits'
        WHEN digit_count < {ZIP_LENGTH} THEN 'short'
        WHEN digit_count > {ZIP_LENGTH} THEN 'cut'
        WHEN raw = zip_code THEN 'clean'
        ELSE 'stripped' END AS shape"""
    lot_zips_df = (
        raw_zips_df.filter(col("dataset") == LOTS.name)
        .distinct()
        .selectExpr(zip_expr, "true AS has_lot")
        .distinct()
    )
    return (
        raw_zips_df.groupBy("dataset", "raw")
        .count()
        .selectExpr("*", zip_expr, f"length({extract_digits('raw')}) AS digit_count")
        .join(lot_zips_df, "zip_code", "left")
        .groupBy("dataset", expr(shape_expr))
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("zip_code").alias("zip_count"),
            expr(
                "sum(IF(zip_code IS NOT NULL AND has_lot IS NULL, count, 0)) AS unmatched_rows"
            ),
        )
    )


def validate_requests(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw requests into valid rows in the staging schema and rejected raw rows with their `reasons`."""
    rejection_rules = {
        "no_key": expr("unique_key IS NULL"),
        "bad_created": expr("created_at IS NULL"),
        "bad_closed": expr("closed_date IS NOT NULL AND closed_at IS NULL"),
        "closed_before_created": expr("closed_at < created_at"),
        "no_zip": expr("zip_code IS NULL"),
    }
    parsed_cols = ("created_at", "closed_at", "zip_code")
    staging_exprs = dict(
        zip(STAGED_REQUESTS.fields, STAGED_REQUESTS.expressions(raw_df.columns))
    )
    parsed_df = raw_df.selectExpr(
        "*", with_pushdown_barrier(staging_exprs[name] for name in parsed_cols)
    )
    checked_df = parsed_df.withColumn(
        "reasons", concat_matching_labels(rejection_rules)
    )
    projection = [
        name if name in parsed_cols else expression
        for name, expression in staging_exprs.items()
    ]
    return checked_df.filter("reasons IS NULL").selectExpr(
        *projection
    ), checked_df.filter("reasons IS NOT NULL").drop(*parsed_cols)


def quarantine_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the accepted and quarantined request tables, and return the quarantined rows with their reasons.

    A row is quarantined if it lacks a key, a parseable creation time or a ZIP, or if its closing time is unparseable or
    earlier than its creation time. Every raw row is written to exactly one of the two tables.
    """
    accepted_df, rejected_df = validate_requests(read_raw(spark, data_dir, REQUESTS))
    _, quarantine_df = run_concurrently(
        spark,
        lambda: output_table(spark, output_dir, "accepted_requests").replace(
            accepted_df
        ),
        lambda: output_table(spark, output_dir, "quarantined_requests").replace(
            rejected_df
        ),
    )
    return quarantine_df.select(
        "unique_key",
        "created_date",
        "closed_date",
        "incident_zip",
        "updated_at",
        YEAR_COL,
        "reasons",
    )


def column_profile(raw_df: DataFrame) -> DataFrame:
    """Compute null, empty and approximate distinct counts and maximum length per extract and column, in one pass."""

    def build_stats_expr(column: str) -> str:
        # The HLL sketch ignores empty strings, so hash the values first.
        hash_expr = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return f"""named_struct(
            'null_count', count_if({column} IS NULL),
            'empty_count', count_if(string({column}) = ''),
            'max_length', max(length(string({column}))),
            'approx_distinct', hll_sketch_estimate(hll_sketch_agg({hash_expr}, {PROFILE_SKETCH_BITS}))) AS {column}"""

    agg_exprs = [
        expr(build_stats_expr(identifier(name)))
        for name in raw_df.columns
        if name != YEAR_COL
    ]
    return (
        raw_df.groupBy(YEAR_COL)
        .agg(count("*").alias("_rows"), *agg_exprs)
        .unpivot([YEAR_COL, "_rows"], None, "column_name", "figures")
        .selectExpr(YEAR_COL, "column_name", "_rows AS row_count", "figures.*")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column per extract year, to detect cardinality drops and missing or oversized values after a load.

    Row, null and empty counts and the maximum length are exact; the distinct count is approximate.
    """
    return union_by_name(
        column_profile(read_raw_as_stored(spark, data_dir, dataset)).selectExpr(
            f"'{dataset.name}' AS dataset", "*"
        )
        for dataset in DATASETS
    )
