"""Reports on recurring and co-occurring complaints at the same lot."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, lag, product

from wardlake.functions.periods import MICROS_PER_DAY, epoch_day, micros_between
from wardlake.models.readers import current_requests
from wardlake.operators.lookup import LookupTable
from wardlake.session import create_local_df
from wardlake.sources.scratch import materialize

EPISODE_GAP_DAYS = 7

MIN_SUPPORT = Fraction(2, 1000)
MIN_BASKETS = 5

ITEMSET_SCHEMA = (
    "itemset string, set_size int, basket_count bigint, support double, lift double"
)


def complaint_episodes(
    requests: DataFrame, gap_days: int = EPISODE_GAP_DAYS
) -> DataFrame:
    """Sessionize complaints by lot and type, starting a new episode after a gap of more than `gap_days`.

    Complaints in the same `gap_days`-wide time bucket always share an episode, so they are pre-aggregated. The
    window then processes one row per bucket, regardless of how many complaints a lot has.
    """
    group_keys = ["bbl", "complaint_type"]
    time_buckets = (
        requests.dropna(subset=[*group_keys, "created_at"])
        .groupBy(
            *group_keys, floor(epoch_day("created_at") / gap_days).alias("stretch")
        )
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            count("*").alias("complaints"),
            expr("count_if(closed_at IS NULL) AS still_open"),
        )
    )
    bucket_window = Window.partitionBy(*group_keys).orderBy("stretch")
    is_new_episode = (
        micros_between("previous_end", "started_at") > gap_days * MICROS_PER_DAY
    )
    return (
        time_buckets.withColumn("previous_end", lag("ended_at").over(bucket_window))
        .withColumn("episode", count_if(is_new_episode).over(bucket_window))
        .groupBy(*group_keys, "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("complaints").alias("complaint_count"),
            F.sum("still_open").alias("open_count"),
        )
        .drop("episode")
    )


def repeat_complaint_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes with two or more complaints of the same type at the same lot, to identify chronic problems.

    An episode continues while consecutive complaints are at most a week apart. `open_count` is the number of its
    complaints with a null `closed_at`.
    """
    requests = current_requests(
        spark, data_dir, "bbl", "complaint_type", "created_at", "closed_at"
    )
    return complaint_episodes(requests).filter("complaint_count >= 2")


def frequent_complaint_itemsets(requests: DataFrame) -> DataFrame:
    """Mine frequent itemsets of two or more complaint types with FP-growth, using one basket per lot and year.

    Infrequent types cannot appear in a frequent itemset, so they are pruned first, which bounds the basket size.
    """
    items = materialize(
        requests.selectExpr("bbl", "year(created_at) AS year", "complaint_type AS item")
        .distinct()
        .dropna()
    )
    total_baskets = items.select("bbl", "year").distinct().count()
    min_support_count = max(MIN_BASKETS, ceil(MIN_SUPPORT * total_baskets))
    if min_support_count > total_baskets:
        return create_local_df(requests.sparkSession, [], ITEMSET_SCHEMA)

    frequent_items = LookupTable(
        items.groupBy("item").count().filter(f"count >= {min_support_count}"), ["item"]
    )
    baskets = (
        frequent_items.join(items)
        .groupBy("bbl", "year")
        .agg(expr("collect_list(IF(count > 0, item, NULL)) AS items"))
    )
    # FPGrowth rounds minSupport * basket count up; subtract 0.5 so floating-point error cannot raise the threshold.
    itemsets = (
        FPGrowth(minSupport=(min_support_count - 0.5) / total_baskets)
        .fit(baskets)
        .freqItemsets
    )
    exploded_itemsets = itemsets.filter("size(items) > 1").selectExpr(
        "sort_array(items) AS items", "freq", "explode(items) AS item"
    )
    return (
        frequent_items.join(exploded_itemsets, "inner")
        .groupBy("items", "freq")
        .agg(product(col("count") / total_baskets).alias("chance"))
        .selectExpr(
            "array_join(items, '|') AS itemset",
            "size(items) AS set_size",
            "freq AS basket_count",
            f"freq / {total_baskets} AS support",
            f"freq / {total_baskets} / chance AS lift",
        )
    )


def complaint_type_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of complaint types that frequently co-occur at the same lot, for planning joint inspections.

    A basket holds the distinct types for one lot and year. An itemset must appear in at least 0.2% of baskets, and
    in at least five. `lift` is its observed support divided by the support expected if its types were independent.
    """
    return frequent_complaint_itemsets(
        current_requests(spark, data_dir, "bbl", "complaint_type", "created_at")
    )
