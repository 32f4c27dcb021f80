"""The five ZIP-level marts.

Three marts aggregate the staging models by ZIP and borough. The other two join those on ZIP alone, so a ZIP
with several boroughs or borough spellings fans out to multiple rows, and their columns must not be summed.
Use `wardlake.reports.zips.zip_scorecard` for one row per ZIP.

Ratios and the mean year built are integers, matching how SQL warehouses compute them from integer columns.
Pass `fractional=True` for exact values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, count_distinct, desc

from wardlake.functions.measures import safe_count_ratio, integer_mean
from wardlake.models.staging import IS_ACTIVE
from wardlake.operators.ranking import paginate

AREA_KEYS = ["zip_code", "borough"]

REQUEST_INPUT_COLUMNS = (*AREA_KEYS, "complaint_type")
LOT_INPUT_COLUMNS = (
    *AREA_KEYS,
    "year_built",
    "assessed_total_value",
    "residential_units",
)


def with_known_zip(staged: DataFrame) -> DataFrame:
    """Filter to rows with a non-null ZIP code."""
    return staged.filter("zip_code IS NOT NULL")


def active_licenses(licenses: DataFrame) -> DataFrame:
    """Filter to licenses that were active in any extract and have a non-null ZIP code."""
    return with_known_zip(licenses.filter(IS_ACTIVE))


def business_density(licenses: DataFrame) -> DataFrame:
    """Count distinct businesses (not licenses) with an active license per ZIP and borough."""
    return (
        active_licenses(licenses)
        .groupBy(*AREA_KEYS)
        .agg(count_distinct("business_id").alias("active_license_count"))
    )


def complaint_counts(requests: DataFrame) -> DataFrame:
    """Count requests and distinct complaint types per ZIP and borough, regardless of date or status."""
    return (
        with_known_zip(requests)
        .groupBy(*AREA_KEYS)
        .agg(
            count("*").alias("complaint_count"),
            count_distinct("complaint_type").alias("distinct_complaint_types"),
        )
    )


def lot_profile(lots: DataFrame, fractional: bool = False) -> DataFrame:
    """Aggregate tax lot metrics per ZIP and borough. A `year_built` of 0 is included in the average."""
    return (
        with_known_zip(lots)
        .groupBy(*AREA_KEYS)
        .agg(
            count("*").alias("tax_lot_count"),
            integer_mean("year_built", fractional).alias("avg_year_built"),
            avg("assessed_total_value").alias("avg_assessed_total_value"),
            F.sum("residential_units").alias("total_residential_units"),
        )
    )


def _outer_join_on_zip(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Full outer join two marts on ZIP code, preferring the left side's borough."""
    joined_df = left_df.join(
        right_df.withColumnRenamed("borough", "other_borough"), "zip_code", "full"
    )
    return joined_df.withColumn("borough", coalesce("borough", "other_borough")).drop(
        "other_borough"
    )


def complaint_ratio(
    density: DataFrame, complaints: DataFrame, fractional: bool = False
) -> DataFrame:
    """Compute complaints per active business for every ZIP in either input.

    The ratio is computed before null counts are filled with 0, so it is null, not 0, for a ZIP without complaints.
    """
    complaints_per_business = safe_count_ratio(
        "complaint_count", "active_license_count", fractional
    )
    return (
        _outer_join_on_zip(density, complaints.drop("distinct_complaint_types"))
        .withColumn("complaints_per_business", complaints_per_business)
        .fillna(0, ["active_license_count", "complaint_count"])
    )


def land_value_comparison(ratios: DataFrame, profile: DataFrame) -> DataFrame:
    """Build the main mart by joining complaint ratios to tax lot metrics. Columns from a missing side stay null."""
    return _outer_join_on_zip(ratios, profile)


def top_complaint_areas(complaints: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` rows of the complaint mart by complaint count, with their rank in `place`."""
    return paginate(complaints, [desc("complaint_count"), *AREA_KEYS], limit).select(
        "place", *complaints.columns
    )
