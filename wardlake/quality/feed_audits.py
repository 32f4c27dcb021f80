"""Audits of the request feed: updates that cursor-based incremental loads and yearly batch loads would miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from wardlake.datasets import CURSOR_COL
from wardlake.functions.measures import safe_divide
from wardlake.models.deliveries import stage_latest_deliveries
from wardlake.models.readers import read_keyed_requests
from wardlake.operators.lookup import LookupTable
from wardlake.sources.inputs import read_feed


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving deliveries that an incremental load resuming strictly after the cursor would miss.

    Returns one row per arrival date. `cursor_at_start` is the maximum cursor over all previous days, or null on
    the first day. `behind_count` counts the day's deliveries at or below it. The running maximum is computed over
    daily aggregates rather than individual deliveries.
    """
    deliveries_df = read_feed(spark, data_dir).selectExpr(
        "feed_id", CURSOR_COL, "date(received_at) AS arrival_date"
    )
    prior_days_window = Window.orderBy("arrival_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_cursors_df = (
        deliveries_df.groupBy("arrival_date")
        .agg(F.max(CURSOR_COL).alias("newest"))
        .select(
            "arrival_date",
            F.max("newest").over(prior_days_window).alias("cursor_at_start"),
        )
    )
    return (
        LookupTable(start_cursors_df, ["arrival_date"])
        .join(deliveries_df)
        .groupBy(*start_cursors_df.columns)
        .agg(
            count("*").alias("delivery_count"),
            expr(f"count_if({CURSOR_COL} <= cursor_at_start) AS behind_count"),
        )
        .withColumn("behind_share", safe_divide("behind_count", "delivery_count"))
    )


def staging_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how stale the yearly extracts are relative to the feed, to assess the benefit of streaming upserts.

    Each request in the feed is counted once, under the agency of its latest delivery. `standing` is 'missing' if no
    extract contains it; otherwise the landed version is 'outdated', 'current' or 'ahead' relative to the feed.
    `closed_since` counts outdated requests that are open in the landed data but closed in the feed.
    """
    latest_feed_df = stage_latest_deliveries(
        read_feed(spark, data_dir), "request_id", "agency", "closed_at", CURSOR_COL
    )
    landed_df = read_keyed_requests(
        spark, data_dir, "closed_at", CURSOR_COL
    ).selectExpr(
        "request_id",
        "closed_at IS NULL AS landed_open",
        f"{CURSOR_COL} AS landed_cursor",
    )
    freshness_expr = f"""CASE WHEN landed_cursor IS NULL THEN 'missing'
        WHEN landed_cursor < {CURSOR_COL} THEN 'outdated'
        WHEN landed_cursor = {CURSOR_COL} THEN 'current'
        ELSE 'ahead' END"""
    return (
        latest_feed_df.join(landed_df, "request_id", "left")
        .withColumn("standing", expr(freshness_expr))
        .groupBy("agency", "standing")
        .agg(
            count("*").alias("request_count"),
            expr(
                "count_if(standing = 'outdated' AND landed_open AND closed_at IS NOT NULL) AS closed_since"
            ),
        )
    )
