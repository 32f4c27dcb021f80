"""Agency performance reports: resolution times, backlog and closure curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    product,
    try_divide,
)

from wardlake.datasets import CURSOR_COL, REQUESTS
from wardlake.functions.casts import try_date
from wardlake.functions.measures import sum_or_zero
from wardlake.functions.periods import MICROS_PER_HOUR, micros_between
from wardlake.models.extracts import extract_year
from wardlake.models.readers import current_requests
from wardlake.operators.lookup import LookupTable
from wardlake.operators.ranking import cumulative_counts, exact_percentile
from wardlake.sources.inputs import read_raw

HAS_VALID_TIMESTAMPS = "created_at <= coalesce(closed_at, created_at)"
"""Predicate matching requests that have a creation time and were not closed before it."""

HORIZON_DAYS = (1, 7, 30, 90, 365)


def agency_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of request resolution times.

    Returns one row per agency and complaint type. Durations are in hours and cover resolved requests: those with both
    timestamps and a non-negative duration, regardless of status. Percentiles are observed values, not interpolated.
    """
    group_keys = ["agency", "complaint_type"]
    durations_df = (
        current_requests(spark, data_dir, *group_keys, "created_at", "closed_at")
        .withColumn(
            "elapsed", micros_between("created_at", "closed_at") / MICROS_PER_HOUR
        )
        .groupBy(*group_keys, expr("IF(elapsed >= 0, elapsed, NULL) AS hours"))
        .count()
        .withColumn("resolved", isnotnull("hours"))
    )
    resolved_count = sum_or_zero(expr("IF(resolved, count, 0)"))
    return (
        cumulative_counts(durations_df, [*group_keys, "resolved"], "hours", "count")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("request_count"),
            resolved_count.alias("resolved_count"),
            try_divide(expr("sum(hours * count)"), resolved_count).alias("mean_hours"),
            exact_percentile(50, "hours", "count").alias("median_hours"),
            exact_percentile(90, "hours", "count").alias("p90_hours"),
        )
    )


def open_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's daily opened and closed counts and its backlog of open requests.

    Returns one row per agency and day with activity. Requests without a closing time stay in the backlog, and those
    closed before they were created are excluded. The running sum is over daily aggregates, not individual requests.
    """
    events_expr = "stack(2, date(created_at), 1, 0, date(closed_at), 0, 1) AS (backlog_date, opened, closed)"
    backlog_window = Window.partitionBy("agency").orderBy("backlog_date")
    return (
        current_requests(spark, data_dir, "agency", "created_at", "closed_at")
        .filter(HAS_VALID_TIMESTAMPS)
        .selectExpr("agency", events_expr)
        .filter("backlog_date IS NOT NULL")
        .groupBy("agency", "backlog_date")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn("backlog", expr("sum(opened - closed)").over(backlog_window))
    )


def request_closure_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each agency's requests still open after a day, a week, a month, a quarter and a year.

    Resolution times exclude open requests, which biases them in favor of agencies that never close hard cases. This
    Kaplan-Meier estimate instead treats an open request as right-censored at the latest update date in its
    extract. Ages are in calendar days. Returns one row per agency and horizon.
    """
    by_extract = read_raw(spark, data_dir, REQUESTS).groupBy(
        extract_year().alias("extract_date")
    )
    censor_date_lookup = LookupTable(
        by_extract.agg(expr(f"max({try_date(CURSOR_COL)}) AS seen_until")),
        ["extract_date"],
    )
    end_date_expr = "coalesce(date(closed_at), greatest(seen_until, date(created_at)))"
    at_risk_window = Window.partitionBy("agency").orderBy(desc("age"))
    return (
        censor_date_lookup.join(
            current_requests(
                spark, data_dir, "agency", "created_at", "closed_at", "extract_date"
            )
        )
        .filter(HAS_VALID_TIMESTAMPS)
        .groupBy("agency", expr(f"datediff({end_date_expr}, date(created_at)) AS age"))
        .agg(count("*").alias("requests"), count("closed_at").alias("closed"))
        .withColumn("at_risk", F.sum("requests").over(at_risk_window))
        .withColumn("horizon_days", explode(lit(list(HORIZON_DAYS))))
        .groupBy("agency", "horizon_days")
        .agg(
            F.sum("requests").alias("request_count"),
            product(expr("IF(age <= horizon_days, 1 - closed / at_risk, 1)")).alias(
                "still_open_share"
            ),
        )
    )
