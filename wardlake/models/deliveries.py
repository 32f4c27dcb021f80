"""Staging for the request feed, in which each row is one delivery of one version of a request."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlake.datasets import CURSOR_COL, REQUESTS
from wardlake.models.staging import STAGED_REQUESTS
from wardlake.operators.ranking import latest_per_key

HAS_KEY = f"{REQUESTS.key} IS NOT NULL"

VERSION_ORDER = (CURSOR_COL, "feed_id")
"""Sort key for a request's versions: the cursor, regardless of arrival time, with delivery order as the tiebreaker."""


def stage_deliveries(feed: DataFrame, *columns: str) -> DataFrame:
    """Select `feed_id` and the given staged columns from the feed."""
    return feed.selectExpr(
        "feed_id", *STAGED_REQUESTS.expressions(feed.columns, columns)
    )


def stage_latest_deliveries(feed: DataFrame, *columns: str) -> DataFrame:
    """Apply `stage_deliveries` to the latest version of each request in `feed`, dropping rows with a null key."""
    return stage_deliveries(
        latest_per_key(feed.filter(HAS_KEY), [REQUESTS.key], VERSION_ORDER), *columns
    )
