"""Build individual marts directly from a data directory's raw tables.

Builds read only the required columns and do not persist staging tables. Each overwrites its mart and any
upstream marts in `output_dir` and returns the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.models import marts
from wardlake.models.readers import current_lots, current_requests, read_staged_licenses
from wardlake.session import run_concurrently
from wardlake.sources.stored import output_table


def business_density_by_zip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count distinct businesses with an active license per ZIP and borough.

    A business is counted in every area where any extract lists it as exactly 'Active'. Each borough spelling,
    including null, forms a separate group.
    """
    mart_df = marts.business_density(read_staged_licenses(spark, data_dir))
    return output_table(spark, output_dir, "business_density_by_zip").replace(mart_df)


def complaints_by_zip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count complaints and distinct complaint types per ZIP and borough.

    Each request is counted once, using its latest version, and is excluded if that version has no ZIP.
    """
    mart_df = marts.complaint_counts(
        current_requests(spark, data_dir, *marts.REQUEST_INPUT_COLUMNS)
    )
    return output_table(spark, output_dir, "complaints_by_zip").replace(mart_df)


def lot_profile_by_zip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute lot count, mean year built, mean assessed value and residential units per ZIP and borough.

    Uses the latest version of each lot. The mean year includes zeros and is truncated; a measure with no
    parseable values is null.
    """
    mart_df = marts.lot_profile(current_lots(spark, data_dir, *marts.LOT_INPUT_COLUMNS))
    return output_table(spark, output_dir, "lot_profile_by_zip").replace(mart_df)


def complaints_per_business(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the ratio of complaints to active businesses for every ZIP that has either.

    The two upstream marts are joined on ZIP only, and missing counts default to 0. The ratio is truncated to an
    integer, and is null if there are no businesses or no matching complaint row.
    """
    density, complaints = run_concurrently(
        spark,
        lambda: business_density_by_zip(spark, data_dir, output_dir),
        lambda: complaints_by_zip(spark, data_dir, output_dir),
    )
    mart_df = marts.complaint_ratio(density, complaints)
    return output_table(spark, output_dir, "complaints_per_business").replace(mart_df)


def complaints_by_land_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the main mart: complaints per business with each ZIP's lots, building age, value and residential units.

    The ratio mart and the lot profile are joined on ZIP only, with nulls for the unmatched side. The join fans out
    for ZIPs with multiple boroughs, so sums over this mart overcount.
    """
    ratios, profile = run_concurrently(
        spark,
        lambda: complaints_per_business(spark, data_dir, output_dir),
        lambda: lot_profile_by_zip(spark, data_dir, output_dir),
    )
    mart_df = marts.land_value_comparison(ratios, profile)
    return output_table(spark, output_dir, "complaints_by_land_value").replace(mart_df)


def top_complaint_zips(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the ZIP and borough pairs with the most complaints.

    `place` holds the rank; ties are broken by ZIP and then borough, both ascending.
    """
    complaints = marts.complaint_counts(
        current_requests(spark, data_dir, *marts.REQUEST_INPUT_COLUMNS)
    )
    return marts.top_complaint_areas(complaints, count)
