"""Time series reports on complaints and businesses.

Rows are aggregated by day, month or year before any window function runs, so window partition size is bounded by
the number of periods, regardless of the row count for a ZIP or agency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, year

from wardlake.functions.measures import (
    most_frequent,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
)
from wardlake.functions.periods import epoch_day, month_index, month_start
from wardlake.models.marts import active_licenses
from wardlake.models.readers import current_requests, read_staged_licenses
from wardlake.operators.combine import union_by_name

BASELINE_DAYS = 28
SPIKE_FACTOR = 4
MIN_SPIKE_COUNT = 5

LICENSE_TERM_COLUMNS = (
    "zip_code",
    "business_id",
    "license_created_date",
    "license_expiration_date",
)


def _monthly_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        current_requests(spark, data_dir, "zip_code", "created_at")
        .dropna()
        .groupBy("zip_code", month_index("created_at").alias("month"))
        .agg(count("*").alias("complaint_count"))
    )


def monthly_complaint_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly complaints per ZIP, with a year-over-year comparison and a trailing twelve-month total.

    Returns one row per ZIP and month with complaints; missing months are treated as 0.
    """
    month_window = Window.partitionBy("zip_code").orderBy("month")
    complaint_sum = F.sum("complaint_count")
    return (
        _monthly_complaints(spark, data_dir)
        .select(
            "zip_code",
            month_start("month").alias("month_start"),
            "complaint_count",
            coalesce_zero(
                complaint_sum.over(month_window.rangeBetween(-12, -12))
            ).alias("year_earlier_count"),
            complaint_sum.over(month_window.rangeBetween(-11, 0)).alias(
                "trailing_year_count"
            ),
        )
        .withColumn("year_ratio", safe_divide("complaint_count", "year_earlier_count"))
    )


def complaints_per_business_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute complaints per business by ZIP and calendar year, using the businesses active in that year's extract.

    Returns one row per ZIP and year with complaints or businesses. `prior_ratio` is the previous year's ratio, if any.
    """
    complaint_counts = (
        current_requests(spark, data_dir, "zip_code", "created_at")
        .dropna()
        .groupBy("zip_code", year("created_at").alias("report_year"))
        .agg(count("*").alias("complaint_count"))
    )
    business_counts = (
        active_licenses(read_staged_licenses(spark, data_dir))
        .dropna(subset=["business_id", "extract_date"])
        .groupBy("zip_code", col("extract_date").alias("report_year"))
        .agg(count_distinct("business_id").alias("business_count"))
    )
    prior_year_window = (
        Window.partitionBy("zip_code")
        .orderBy(col("report_year").cast("long"))
        .rangeBetween(-1, -1)
    )
    return (
        business_counts.join(complaint_counts, ["zip_code", "report_year"], "full")
        .fillna(0, ["business_count", "complaint_count"])
        .withColumn(
            "complaints_per_business", safe_divide("complaint_count", "business_count")
        )
        .withColumn(
            "prior_ratio", F.max("complaints_per_business").over(prior_year_window)
        )
    )


def licensed_business_changes(licenses: DataFrame) -> DataFrame:
    """Emit a `change` of 1 or -1 when a business becomes licensed or unlicensed in a ZIP, as of the start of `month`.

    Each license yields two events regardless of duration. A business's overlapping licenses merge into one interval.
    """
    starts_mid_month = expr("int(day(license_created_date) > 1)")
    license_terms = (
        licenses.dropna(subset=LICENSE_TERM_COLUMNS)
        .select(
            "zip_code",
            "business_id",
            (month_index("license_created_date") + starts_mid_month).alias(
                "first_month"
            ),
            month_index("license_expiration_date").alias("last_month"),
        )
        .filter("first_month <= last_month")
    )
    return (
        license_terms.selectExpr(
            "zip_code",
            "business_id",
            "stack(2, first_month, 1, last_month + 1, -1) AS (month, step)",
        )
        .groupBy("zip_code", "business_id", "month")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "held",
            F.sum("step").over(
                Window.partitionBy("zip_code", "business_id").orderBy("month")
            ),
        )
        .selectExpr(
            "zip_code", "month", "int(held > 0) - int(held - step > 0) AS change"
        )
        .filter("change <> 0")
    )


def complaints_per_business_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute complaints per business by ZIP and month, using the businesses licensed on the month's first day.

    Unlike the marts, this uses license dates rather than status, so it also covers months before the first
    extract. Returns one row per ZIP and month with complaints.
    """
    changes = licensed_business_changes(
        read_staged_licenses(spark, data_dir, *LICENSE_TERM_COLUMNS)
    )
    return (
        union_by_name([_monthly_complaints(spark, data_dir), changes])
        .groupBy("zip_code", "month")
        .agg(
            F.sum("complaint_count").alias("complaint_count"),
            sum_or_zero("change").alias("change"),
        )
        .withColumn(
            "business_count",
            F.sum("change").over(Window.partitionBy("zip_code").orderBy("month")),
        )
        .filter("complaint_count IS NOT NULL")
        .select(
            "zip_code",
            month_start("month").alias("month_start"),
            "complaint_count",
            "business_count",
        )
        .withColumn(
            "complaints_per_business", safe_divide("complaint_count", "business_count")
        )
    )


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each ZIP's daily complaint count relative to its mean over the previous four weeks.

    A spike has at least five complaints and at least four times the `baseline`, which treats missing days as 0.
    `leading_type` is the day's most frequent complaint type.
    """
    baseline_window = (
        Window.partitionBy("zip_code").orderBy("day").rangeBetween(-BASELINE_DAYS, -1)
    )
    return (
        current_requests(spark, data_dir, "zip_code", "created_at", "complaint_type")
        .dropna(subset=["zip_code", "created_at"])
        .groupBy("zip_code", epoch_day("created_at").alias("day"), "complaint_type")
        .count()
        .groupBy("zip_code", "day")
        .agg(
            F.sum("count").alias("complaint_count"),
            most_frequent("complaint_type", "count").alias("leading_type"),
        )
        .withColumn(
            "recent", coalesce_zero(F.sum("complaint_count").over(baseline_window))
        )
        .filter(
            f"complaint_count >= {MIN_SPIKE_COUNT} AND complaint_count * {BASELINE_DAYS} >= recent * {SPIKE_FACTOR}"
        )
        .selectExpr(
            "zip_code",
            "date_from_unix_date(day) AS spike_date",
            "complaint_count",
            f"recent / {BASELINE_DAYS} AS baseline",
            "leading_type",
        )
    )
