"""Previews of each cleaning rule's output on the actual raw values, for reviewing a rule before changing it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlake.datasets import YEAR_COL
from wardlake.functions.casts import (
    as_text,
    try_date,
    try_double,
    try_int,
    try_timestamp,
)
from wardlake.functions.text import blank_to_null, decode_borough, normalize_zip
from wardlake.models.staging import STAGING_MODELS
from wardlake.operators.combine import union_by_name
from wardlake.sources.inputs import read_raw


def preview_rule(
    spark: SparkSession, data_dir: str, rule: Callable[[str], str]
) -> DataFrame:
    """Return each distinct raw value in the columns cleaned by `rule`, with its staged value and row count."""
    value_dfs = []
    for model in STAGING_MODELS:
        if columns := [
            source
            for source, clean_fn in model.fields.values()
            if clean_fn is rule and source != YEAR_COL
        ]:
            unpivoted_df = read_raw(spark, data_dir, model.dataset).unpivot(
                [], columns, "column_name", "raw_value"
            )
            value_dfs.append(
                unpivoted_df.selectExpr(f"'{model.dataset.name}' AS dataset", "*")
            )
    group_keys = ["dataset", "column_name", "raw_value"]
    value_counts_df = union_by_name(value_dfs).groupBy(*group_keys).count()
    return value_counts_df.selectExpr(
        *group_keys, f"{rule('raw_value')} AS staged_value", "count AS row_count"
    )


def preview_zip_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how raw ZIP codes are normalized."""
    return preview_rule(spark, data_dir, normalize_zip)


def preview_blank_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which trade names are kept and which are converted from blank to null."""
    return preview_rule(spark, data_dir, blank_to_null)


def preview_borough_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the lots' borough codes are mapped to borough names."""
    return preview_rule(spark, data_dir, decode_borough)


def preview_text_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the values of the columns that staging passes through as strings."""
    return preview_rule(spark, data_dir, as_text)


def preview_integer_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how raw year-built values and unit counts are parsed as integers."""
    return preview_rule(spark, data_dir, try_int)


def preview_number_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how raw coordinates, floor counts and assessments are parsed as doubles."""
    return preview_rule(spark, data_dir, try_double)


def preview_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how raw license dates are parsed."""
    return preview_rule(spark, data_dir, try_date)


def preview_timestamp_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how raw creation and closing times are parsed as timestamps without time zone."""
    return preview_rule(spark, data_dir, try_timestamp)
