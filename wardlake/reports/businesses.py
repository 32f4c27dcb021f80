"""Business churn and entity resolution reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from wardlake.datasets import LICENSES
from wardlake.functions.measures import safe_divide
from wardlake.functions.text import fold, phone_number
from wardlake.models.extracts import Extracts
from wardlake.models.marts import active_licenses
from wardlake.models.readers import read_staged_licenses
from wardlake.operators.graph import connected_components
from wardlake.operators.lookup import LookupTable
from wardlake.operators.similarity import SHINGLE_LENGTH, find_similar_members
from wardlake.sources.inputs import read_raw
from wardlake.sources.scratch import materialize

NAME_SIMILARITY_THRESHOLD = 0.7


def business_churn_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses that enter, stay in and exit each ZIP between consecutive license extracts.

    A business belongs to a ZIP while it has an active license there, so a relocation counts as an exit and an entry.
    `exit_rate` is the fraction of the previous extract's businesses that exited.
    """
    active = active_licenses(read_staged_licenses(spark, data_dir)).filter(
        "business_id IS NOT NULL"
    )
    return (
        Extracts(read_raw(spark, data_dir, LICENSES))
        .in_comparisons(active.select("zip_code", "business_id", "extract_date"))
        .groupBy("zip_code", "extract_date", "business_id")
        .agg(expr("bool_or(is_later) AS now"), expr("bool_or(NOT is_later) AS before"))
        .groupBy("zip_code", "extract_date")
        .agg(
            expr("count_if(NOT before) AS entered"),
            expr("count_if(before AND now) AS stayed"),
            expr("count_if(NOT now) AS exited"),
        )
        .withColumn("exit_rate", safe_divide("exited", expr("stayed + exited")))
    )


def owner_groups(licenses: DataFrame) -> DataFrame:
    """Group businesses into connected components, matching on phone number or on name within a ZIP.

    Businesses that share a match key are linked to the one with the lowest id instead of pairwise, so the
    number of edges per key is linear rather than quadratic.
    """
    zip_name_key = f"concat(zip_code, ' ', {fold('business_name')})"
    match_keys = materialize(
        licenses.filter("business_id IS NOT NULL")
        .selectExpr(
            "business_id",
            f"stack(2, {phone_number('contact_phone')}, {zip_name_key}) AS clue",
        )
        .distinct()
    )
    hubs = (
        match_keys.dropna()
        .groupBy("clue")
        .agg(F.min("business_id").alias("hub"), count("*").alias("holders"))
    )
    edges = (
        LookupTable(hubs.filter("holders > 1"), ["clue"])
        .join(match_keys, "inner")
        .selectExpr("hub AS a", "business_id AS b")
    )

    members = connected_components(edges).withColumnRenamed("node", "business_id")
    groups = members.groupBy("component").agg(
        F.min("business_id").alias("least_id"), count("*").alias("size")
    )
    return (
        match_keys.select("business_id")
        .distinct()
        .join(LookupTable(groups, ["component"]).join(members), "business_id", "left")
        .selectExpr(
            "business_id",
            "coalesce(least_id, business_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )


def business_owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each business to an owner group so that refiled and related businesses can be deduplicated.

    Businesses match on a ten-digit phone number, or on name within a ZIP ignoring case and whitespace, across all
    years and license statuses. `group_id` is the lowest business id in the group.
    """
    return owner_groups(
        read_staged_licenses(
            spark, data_dir, "business_id", "business_name", "zip_code", "contact_phone"
        )
    )


def similar_business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match business names within each ZIP to find likely duplicates that inflate the business count.

    Each business is represented by its lexicographically first normalized name in the ZIP. A pair is returned with
    its exact similarity if the names share at least 70% of their three-character shingles.
    """
    names = (
        read_staged_licenses(spark, data_dir)
        .selectExpr(
            "zip_code AS scope",
            "business_id AS member",
            f"{fold('business_name')} AS name",
        )
        .groupBy("scope", "member")
        .agg(expr(f"min(name) FILTER (WHERE length(name) >= {SHINGLE_LENGTH}) AS text"))
        .dropna()
    )
    return find_similar_members(names, NAME_SIMILARITY_THRESHOLD).toDF(
        "zip_code", "business_a", "business_b", "similarity"
    )
