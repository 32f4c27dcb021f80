"""Complaint and assessed value reports at the tax lot level.

Requests are aggregated per lot before being joined to lots, so every join here is one-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, struct

from wardlake.datasets import LOTS
from wardlake.functions.measures import safe_divide, sum_or_zero
from wardlake.models.readers import current_requests, read_keyed_lots
from wardlake.models.staging import STAGED_LOTS
from wardlake.operators.graph import find_roots
from wardlake.operators.lookup import LookupTable
from wardlake.operators.ranking import cumulative_counts, exact_median
from wardlake.reports.zips import top_items_per_zip
from wardlake.sources.inputs import read_raw
from wardlake.sources.scratch import materialize


def lots_with_complaints(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return every current lot that has an id, with the given columns and its `complaint_count` (0 if none)."""
    complaint_counts = (
        current_requests(spark, data_dir, "bbl")
        .groupBy("bbl")
        .agg(count("*").alias("complaint_count"))
    )
    return (
        read_keyed_lots(spark, data_dir, *columns)
        .join(complaint_counts, "bbl", "left")
        .fillna(0, "complaint_count")
    )


def complaints_by_value_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute complaint rates by citywide assessed value decile. Tied values fall in the same decile.

    Only lots with an id and a positive value are included. Complaints are joined to lots on `bbl`.
    """
    totals_by_value = (
        lots_with_complaints(
            spark, data_dir, "assessed_total_value", "residential_units"
        )
        .filter("assessed_total_value > 0")
        .groupBy("assessed_total_value")
        .agg(
            count("*").alias("lots"),
            sum_or_zero("residential_units").alias("homes"),
            F.sum("complaint_count").alias("complaints"),
        )
    )
    return (
        cumulative_counts(totals_by_value, [], "assessed_total_value", "lots")
        .groupBy(expr("int(1 + 10 * below div group_total) AS decile"))
        .agg(
            F.sum("lots").alias("lot_count"),
            F.min("assessed_total_value").alias("min_value"),
            F.max("assessed_total_value").alias("max_value"),
            F.sum("homes").alias("homes"),
            F.sum("complaints").alias("complaint_count"),
        )
        .withColumn("complaints_per_lot", safe_divide("complaint_count", "lot_count"))
    )


def complaints_by_building_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute complaint rates by zoning district, land use and decade built.

    Complaints are joined to lots on `bbl`, and lots without complaints are included. Unknown attributes, such as a
    year built of 0, are grouped under null.
    """
    decade = expr(
        "IF(year_built > 0, year_built - year_built % 10, NULL) AS decade_built"
    )
    return (
        lots_with_complaints(
            spark,
            data_dir,
            "zonedist1",
            "land_use_code",
            "year_built",
            "residential_units",
        )
        .groupBy(col("zonedist1").alias("zoning"), "land_use_code", decade)
        .agg(
            count("*").alias("lot_count"),
            expr("count_if(complaint_count > 0) AS lots_with_complaints"),
            sum_or_zero("residential_units").alias("homes"),
            F.sum("complaint_count").alias("complaint_count"),
        )
        .withColumn("complaints_per_lot", safe_divide("complaint_count", "lot_count"))
    )


def worst_lots_by_zip(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return each ZIP's `top_n` lots by complaint count, with their attributes and share of the ZIP's complaints.

    Uses the lot's ZIP rather than the complaint's. Ties are broken by lowest lot id.
    """
    lots = lots_with_complaints(
        spark, data_dir, "zip_code", "year_built", "residential_units"
    )
    affected_lots = materialize(
        lots.filter("zip_code IS NOT NULL AND complaint_count > 0")
    )
    return top_items_per_zip(affected_lots, "bbl", top_n).select(
        "zip_code",
        "place",
        "bbl",
        "complaint_count",
        "year_built",
        "residential_units",
        safe_divide("complaint_count", "zip_total").alias("zip_share"),
    )


def lot_value_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in assessed value and residential units per ZIP, for lots valued in both years.

    `value_index` is the ratio of summed values, so high-value lots carry more weight; `median_ratio` is the exact
    median of per-lot growth. Each lot is assigned to its ZIP in the later year.
    """
    keyed_lots = read_raw(spark, data_dir, LOTS).filter("bbl IS NOT NULL")
    lots = STAGED_LOTS.yearly(
        keyed_lots,
        "bbl",
        "extract_date",
        "zip_code",
        "assessed_total_value",
        "residential_units",
    )
    lots = lots.withColumnsRenamed(
        {"assessed_total_value": "value", "residential_units": "homes"}
    )
    previous_record = lag(struct("extract_date", "value", "homes")).over(
        Window.partitionBy("bbl").orderBy("extract_date")
    )
    group_keys = ["zip_code", "extract_date"]
    totals_by_growth = (
        lots.withColumn("earlier", previous_record)
        .filter(
            "earlier.extract_date + 1 = extract_date AND earlier.value > 0 AND value > 0 AND zip_code IS NOT NULL"
        )
        .groupBy(*group_keys, expr("value / earlier.value AS growth"))
        .agg(
            count("*").alias("lots"),
            F.sum("value").alias("later_value"),
            F.sum("earlier.value").alias("earlier_value"),
            expr("sum(bigint(homes) - earlier.homes) AS homes_added"),
        )
    )
    return (
        cumulative_counts(totals_by_growth, group_keys, "growth", "lots")
        .groupBy(*group_keys)
        .agg(
            F.sum("lots").alias("matched_lots"),
            expr("sum(later_value) / sum(earlier_value) AS value_index"),
            exact_median("growth", "lots").alias("median_ratio"),
            sum_or_zero("homes_added").alias("homes_added"),
        )
    )


def lot_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each lot through its splits to its root lot, preserving history across renumbering.

    `lineage` is 'complete' if the root is a known lot, 'unknown_root' if not, and 'loop' if the path hits a cycle.
    """
    lot_lookup = LookupTable(
        read_keyed_lots(spark, data_dir, "appbbl").withColumn("is_lot", lit(True)),
        ["bbl"],
    )
    was_split = "coalesce(appbbl <> bbl, false)"
    roots = find_roots(
        lot_lookup.rows.filter(was_split).selectExpr("bbl AS node", "appbbl AS parent")
    )
    split_lineage = lot_lookup.join(roots.withColumnRenamed("root", "bbl")).selectExpr(
        "node AS bbl",
        "bbl AS root_bbl",
        "depth",
        "CASE WHEN depth IS NULL THEN 'loop' WHEN is_lot THEN 'complete' ELSE 'unknown_root' END AS lineage",
    )
    return split_lineage.union(
        lot_lookup.rows.filter(f"NOT {was_split}").selectExpr(
            "bbl", "bbl", "0", "'complete'"
        )
    )
