"""Low-cost approximate aggregations using fixed-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from wardlake.datasets import REQUESTS
from wardlake.models.marts import AREA_KEYS, active_licenses
from wardlake.models.readers import current_lots, read_staged_licenses
from wardlake.models.staging import STAGED_REQUESTS
from wardlake.sources.inputs import read_raw
from wardlake.sources.stored import output_table

SKETCH_BITS = 14
"""A HyperLogLog sketch with 2**14 registers takes at most 16 KB and has a standard error of about 0.8%."""

PERCENTILES = (10, 50, 90, 99)
PERCENTILE_ACCURACY = 1_000
"""The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY."""


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into an HLL sketch. Values are hashed because the sketch ignores empty strings."""
    return hll_sketch_agg(
        expr(f"IF({column} IS NULL, NULL, xxhash64({column}))"), SKETCH_BITS
    )


def approx_business_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active businesses per ZIP and borough without shuffling business ids.

    Uses the same grouping keys as the business density mart. `license_rows` is exact.
    """
    return (
        active_licenses(read_staged_licenses(spark, data_dir))
        .groupBy(*AREA_KEYS)
        .agg(
            count("*").alias("license_rows"),
            hll_sketch_estimate(distinct_sketch("business_id")).alias(
                "approx_businesses"
            ),
        )
    )


def lot_sketches(raw_requests: DataFrame) -> DataFrame:
    """Build one HLL sketch of the lots with complaints per borough and extract."""
    return (
        STAGED_REQUESTS.stage(raw_requests, "borough", "extract_date", "bbl")
        .filter("bbl IS NOT NULL AND extract_date IS NOT NULL")
        .groupBy("borough", "extract_date")
        .agg(count("*").alias("row_count"), distinct_sketch("bbl").alias("sketch"))
    )


def cumulative_distinct_lots(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct lot counts using only the output of `lot_sketches`."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("borough").orderBy("extract_date")
    )
    return sketches.select(
        "borough",
        "extract_date",
        "row_count",
        hll_sketch_estimate("sketch").alias("approx_lots"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_lots_to_date"),
    )


def affected_lot_sketches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Write a sketch per borough and extract, and estimate cumulative distinct counts from the stored sketches.

    If `years` is given, only those extracts are read; sketches stored in `output_dir` are reused for the others.
    """
    sketches = lot_sketches(read_raw(spark, data_dir, REQUESTS))
    if years is not None:
        sketches = sketches.filter(col("extract_date").isin(list(years)))
    table = output_table(spark, output_dir, "affected_lot_sketches")
    return cumulative_distinct_lots(
        table.replace_partitions(sketches, "extract_date", years)
    )


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate assessed value percentiles per ZIP, since the long tail makes the mart's mean misleading.

    Returns one row per ZIP and percentile. Each value comes from a current lot in the ZIP, without interpolation.
    """
    percentile_values = percentile_approx(
        "assessed_total_value",
        [percentile / 100 for percentile in PERCENTILES],
        PERCENTILE_ACCURACY,
    )
    stack_args = ", ".join(
        f"{percentile}, values[{index}]" for index, percentile in enumerate(PERCENTILES)
    )
    return (
        current_lots(spark, data_dir, "zip_code", "assessed_total_value")
        .dropna()
        .groupBy("zip_code")
        .agg(count("*").alias("lot_count"), percentile_values.alias("values"))
        .selectExpr(
            "*",
            f"stack({len(PERCENTILES)}, {stack_args}) AS (percentile, approx_value)",
        )
        .select("zip_code", "percentile", "lot_count", "approx_value")
    )
