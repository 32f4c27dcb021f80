"""Reports on how much of each ZIP's complaint volume is explained by its building stock and zoning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, struct

from wardlake.functions.measures import safe_divide, sum_or_zero
from wardlake.functions.text import zoning_class
from wardlake.models.marts import with_known_zip
from wardlake.operators.lookup import LookupTable
from wardlake.reports.lots import lots_with_complaints
from wardlake.sources.scratch import materialize

# Inclusive lower bounds of the building size bands (unit count) and era bands (year built).
SIZE_BANDS = (0, 1, 3, 6, 20, 100)
ERA_BANDS = (1, 1920, 1945, 1975, 2000)


def _band_lower_bound(column: str, lower_bounds: Sequence[int]) -> Column:
    """Return the largest bound at or below the value, or null if the value is null or below every bound."""
    return greatest(
        *(expr(f"IF({column} >= {bound}, {bound}, NULL)") for bound in lower_bounds)
    ).alias(column)


def zoning_mix_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each ZIP's lots, residential units and complaints by zoning class, a dimension the marts omit.

    Returns one row per ZIP and class; lots without a district have a null class. Complaints are attributed to the lot
    they reference. If `complaint_share` exceeds `lot_share`, the class is overrepresented in the ZIP's complaints.
    """
    zip_window = Window.partitionBy("zip_code")
    return (
        with_known_zip(
            lots_with_complaints(
                spark, data_dir, "zip_code", "zonedist1", "residential_units"
            )
        )
        .groupBy("zip_code", expr(zoning_class("zonedist1")).alias("zoning_class"))
        .agg(
            count("*").alias("lot_count"),
            sum_or_zero("residential_units").alias("homes"),
            F.sum("complaint_count").alias("complaint_count"),
        )
        .withColumn(
            "lot_share", safe_divide("lot_count", F.sum("lot_count").over(zip_window))
        )
        .withColumn(
            "complaint_share",
            safe_divide("complaint_count", F.sum("complaint_count").over(zip_window)),
        )
    )


def standardized_complaint_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each ZIP's complaints per lot into building and local factors using indirect standardization.

    Lots are stratified by land use, size and era. `expected_complaints` applies each stratum's citywide rate to the
    ZIP's lots. The ZIP's rate equals the citywide rate times `building_factor` times `local_factor`. For example, a ZIP
    of old apartment blocks has a high `building_factor`, and also a high `local_factor` if it generates more complaints
    than similar blocks elsewhere.
    """
    lots_df = lots_with_complaints(
        spark, data_dir, "zip_code", "land_use_code", "total_units", "year_built"
    )
    stratum = struct(
        "land_use_code",
        _band_lower_bound("total_units", SIZE_BANDS),
        _band_lower_bound("year_built", ERA_BANDS),
    )
    zip_strata_df = materialize(
        with_known_zip(lots_df)
        .groupBy("zip_code", stratum.alias("kind"))
        .agg(count("*").alias("lots"), F.sum("complaint_count").alias("complaints"))
    )
    stratum_rates_df = zip_strata_df.groupBy("kind").agg(
        expr("sum(complaints) / sum(lots) AS rate")
    )
    city_rate = expr("sum(complaint_count) OVER () / sum(lot_count) OVER ()")
    return (
        LookupTable(stratum_rates_df, ["kind"])
        .join(zip_strata_df)
        .groupBy("zip_code")
        .agg(
            F.sum("lots").alias("lot_count"),
            F.sum("complaints").alias("complaint_count"),
            expr("sum(lots * rate) AS expected_complaints"),
        )
        .withColumn(
            "building_factor",
            safe_divide("expected_complaints", col("lot_count") * city_rate),
        )
        .withColumn(
            "local_factor", safe_divide("complaint_count", "expected_complaints")
        )
    )
