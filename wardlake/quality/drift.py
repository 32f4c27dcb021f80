"""Audits of data drift between consecutive extracts and of extract completeness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, year

from wardlake.datasets import LICENSES, LOTS, REQUESTS, Dataset
from wardlake.models.extracts import Extracts, extract_year
from wardlake.models.staging import STAGED_REQUESTS
from wardlake.operators.combine import union_by_name
from wardlake.operators.lookup import LookupTable
from wardlake.session import map_concurrently
from wardlake.sources.inputs import read_raw
from wardlake.sources.scratch import materialize

MONITORED_COLUMNS = {
    LICENSES: ("license_status", "business_category", "address_borough"),
    REQUESTS: ("agency", "complaint_type", "status", "borough"),
    LOTS: ("borough", "landuse", "zonedist1"),
}
"""Raw columns whose exact values the marts and reports filter or group on."""


def compare_value_counts(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column value per extract (`rows`) and in the previous one (`previous_rows`), skipping the first extract."""
    values_df = raw_df.select(extract_year().alias("extract_date"), *columns)
    unpivoted_df = values_df.unpivot("extract_date", None, "column_name", "value")
    return (
        Extracts(raw_df)
        .in_comparisons(unpivoted_df.groupBy(*unpivoted_df.columns).count())
        .groupBy(*unpivoted_df.columns)
        .agg(
            expr("sum(IF(is_later, count, 0)) AS rows"),
            expr("sum(IF(is_later, 0, count)) AS previous_rows"),
        )
    )


def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and value distributions of consecutive extracts to detect partial loads and recoded fields.

    Returns one row per dataset, monitored column and extract after the first. `shift` is the total variation distance
    between the two distributions: 0 if they are identical, 1 if they have no value in common. Null counts as
    a value. This catches changes that pass every not-null check, such as a source renaming 'Active'.
    """

    def count_values(dataset: Dataset) -> DataFrame:
        counts_df = compare_value_counts(
            read_raw(spark, data_dir, dataset), MONITORED_COLUMNS[dataset]
        )
        return counts_df.withColumn("dataset", lit(dataset.name))

    group_keys = ["dataset", "column_name", "extract_date"]
    value_counts_df = materialize(
        union_by_name(map_concurrently(spark, count_values, MONITORED_COLUMNS))
    )
    totals_df = value_counts_df.groupBy(*group_keys).agg(
        F.sum("rows").alias("row_count"),
        F.sum("previous_rows").alias("previous_row_count"),
    )
    return (
        LookupTable(totals_df, group_keys)
        .join(value_counts_df)
        .groupBy(*totals_df.columns)
        .agg(
            expr("count_if(previous_rows = 0) AS new_values"),
            expr("count_if(rows = 0) AS vanished_values"),
            expr(
                "sum(abs(rows / row_count - previous_rows / previous_row_count)) / 2 AS shift"
            ),
        )
    )


def request_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by the extract they first appeared in, to gauge how much late-arriving data to expect.

    Returns one row per creation year and extract that added request IDs for that year. `known_share` is the cumulative
    share of the year's currently known requests as of that extract. If versions of a request have different creation
    years, the earliest is used.
    """
    year_window = Window.partitionBy("created_year")
    request_sum = F.sum("new_requests")
    return (
        STAGED_REQUESTS.stage(read_raw(spark, data_dir, REQUESTS))
        .filter("request_id IS NOT NULL")
        .groupBy("request_id")
        .agg(
            F.min(year("created_at")).alias("created_year"),
            F.min("extract_date").alias("extract_date"),
        )
        .dropna()
        .groupBy("created_year", "extract_date")
        .agg(count("*").alias("new_requests"))
        .withColumn(
            "known_share",
            request_sum.over(year_window.orderBy("extract_date"))
            / request_sum.over(year_window),
        )
    )
