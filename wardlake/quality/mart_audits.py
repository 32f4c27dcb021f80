"""Audits of the marts: row count reconciliation, and fan-out from using ZIP as the only join key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    upper,
    when,
)

from wardlake.datasets import LICENSES, LOTS, REQUESTS, Dataset
from wardlake.functions.measures import (
    safe_count_ratio,
    most_frequent,
    safe_divide,
    sum_or_zero,
)
from wardlake.functions.text import fold
from wardlake.models import marts
from wardlake.models.extracts import Extracts
from wardlake.models.readers import (
    current_lots,
    current_requests,
    read_keyed_lots,
    read_staged_licenses,
)
from wardlake.operators.combine import union_by_name
from wardlake.operators.lookup import LookupTable
from wardlake.session import map_concurrently
from wardlake.sources.inputs import read_raw
from wardlake.sources.scratch import materialize


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw request and lot row counts with the marts, and report the flagship mart's overcount.

    Returns one row per dataset. Each raw row is superseded by another version, dropped for a missing ZIP, or included
    in `mart_total`. Each metric is measured at its own stage, so the counts reconcile only if no stage loses rows.
    `flagship_total` is the same count summed over the flagship mart, where join fan-out duplicates a ZIP's rows.
    """
    density_df, requests_df, lots_df = map_concurrently(
        spark,
        materialize,
        [
            marts.business_density(read_staged_licenses(spark, data_dir)),
            current_requests(spark, data_dir, *marts.REQUEST_INPUT_COLUMNS),
            current_lots(spark, data_dir, *marts.LOT_INPUT_COLUMNS),
        ],
    )
    complaints_df = marts.complaint_counts(requests_df)
    profile_df = marts.lot_profile(lots_df)
    flagship_df = marts.land_value_comparison(
        marts.complaint_ratio(density_df, complaints_df), profile_df
    )

    def build_stage_metrics(
        dataset: Dataset, current_df: DataFrame, mart_df: DataFrame, count_col: str
    ) -> DataFrame:
        metric_dfs = [
            read_raw(spark, data_dir, dataset).selectExpr("1 AS raw_rows"),
            current_df.selectExpr(
                "1 AS kept_rows", "int(zip_code IS NULL) AS no_zip_rows"
            ),
            mart_df.selectExpr(f"{count_col} AS mart_total"),
        ]
        return union_by_name(metric_dfs).withColumn("dataset", lit(dataset.name))

    flagship_totals_df = flagship_df.agg(
        sum_or_zero("complaint_count").alias(REQUESTS.name),
        sum_or_zero("tax_lot_count").alias(LOTS.name),
    ).unpivot([], None, "dataset", "flagship_total")
    metric_dfs = [
        build_stage_metrics(REQUESTS, requests_df, complaints_df, "complaint_count"),
        build_stage_metrics(LOTS, lots_df, profile_df, "tax_lot_count"),
        flagship_totals_df,
    ]
    return (
        union_by_name(metric_dfs)
        .groupBy("dataset")
        .agg(
            sum_or_zero("raw_rows").alias("raw_rows"),
            (sum_or_zero("raw_rows") - sum_or_zero("kept_rows")).alias(
                "superseded_rows"
            ),
            *(
                sum_or_zero(name).alias(name)
                for name in ("no_zip_rows", "mart_total", "flagship_total")
            ),
        )
    )


def compute_join_fanout(
    density: DataFrame, complaints: DataFrame, profile: DataFrame
) -> DataFrame:
    """Return the ZIPs with multiple rows in any of the three marts, and the resulting fan-out in the flagship mart.

    The fan-out is computed from row counts, without running the join.
    """
    df = union_by_name(
        [
            density,
            complaints.drop("distinct_complaint_types"),
            profile.select(*marts.AREA_KEYS, "tax_lot_count"),
        ]
    )
    fanout_factor = "greatest(business_rows, 1) * greatest(lot_rows, 1)"
    return (
        df.groupBy("zip_code")
        .agg(
            count("active_license_count").alias("business_rows"),
            count("complaint_count").alias("complaint_rows"),
            count("tax_lot_count").alias("lot_rows"),
            count_distinct(upper("borough")).alias("borough_count"),
            sum_or_zero("complaint_count").alias("complaints"),
        )
        .filter("greatest(business_rows, complaint_rows, lot_rows) > 1")
        .selectExpr(
            "zip_code",
            "business_rows",
            "complaint_rows",
            "lot_rows",
            f"{fanout_factor} * greatest(complaint_rows, 1) AS flagship_rows",
            "borough_count",
            f"complaints * ({fanout_factor} - 1) AS excess_complaints",
        )
    )


def zip_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ZIPs where multiple boroughs or borough spellings cause join fan-out in the flagship mart.

    Each row gives the ZIP's row counts in the three aggregate marts, its resulting row count in the flagship mart,
    and the number of complaints by which a sum over that mart would overcount.
    """
    return compute_join_fanout(
        marts.business_density(read_staged_licenses(spark, data_dir)),
        marts.complaint_counts(
            current_requests(spark, data_dir, *marts.REQUEST_INPUT_COLUMNS)
        ),
        marts.lot_profile(current_lots(spark, data_dir, *marts.LOT_INPUT_COLUMNS)),
    )


def _complaint_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.complaint_ratio(
        marts.business_density(read_staged_licenses(spark, data_dir)),
        marts.complaint_counts(
            current_requests(spark, data_dir, *marts.REQUEST_INPUT_COLUMNS)
        ),
    )


def unmatched_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio mart rows whose ratio is null because a count was missing and filled with 0."""
    return (
        _complaint_ratio(spark, data_dir)
        .filter("complaints_per_business IS NULL")
        .drop("complaints_per_business")
    )


def ratio_truncation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published integer ratio with its two-decimal value, to show the precision lost to truncation."""
    decimal_ratio = safe_count_ratio(
        "complaint_count", "active_license_count", fractional=True
    )
    return _complaint_ratio(spark, data_dir).withColumn(
        "two_place_ratio", when(isnotnull("complaints_per_business"), decimal_ratio)
    )


def business_count_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many businesses counted in the marts are no longer active, which understates a ZIP's ratio.

    The marts count every business that was active in any extract. Per ZIP, `still_active` counts those active
    there in the latest extract, and `unexpired` counts the subset with an active license that had not expired
    by the start of that extract's year. A license with a null expiration date is treated as unexpired.
    """
    is_latest = col("extract_date").isin(
        Extracts(read_raw(spark, data_dir, LICENSES)).years[-1:]
    )
    is_unexpired = expr("coalesce(year(license_expiration_date) >= extract_date, true)")
    return (
        marts.active_licenses(read_staged_licenses(spark, data_dir))
        .filter("business_id IS NOT NULL")
        .groupBy("zip_code", "business_id")
        .agg(
            bool_or(is_latest).alias("is_active"),
            bool_or(is_latest & is_unexpired).alias("is_unexpired"),
        )
        .groupBy("zip_code")
        .agg(
            count("*").alias("business_count"),
            count_if("is_active").alias("still_active"),
            count_if("is_unexpired").alias("unexpired"),
        )
        .withColumn("gone_share", 1 - safe_divide("unexpired", "business_count"))
    )


def lot_count_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much retired lots inflate the marts' lot and residential unit counts, per ZIP.

    The staging merge never deletes, so a subdivided or consolidated lot remains alongside its successors. A lot is
    considered retired if its current row did not come from the latest extract.
    """
    latest_year = Extracts(read_raw(spark, data_dir, LOTS)).years[-1:]
    is_retired = ~coalesce(col("extract_date").isin(latest_year), lit(False))
    return (
        marts.with_known_zip(
            current_lots(
                spark, data_dir, "zip_code", "residential_units", "extract_date"
            )
        )
        .groupBy("zip_code")
        .agg(
            count("*").alias("lot_count"),
            count_if(is_retired).alias("retired_lots"),
            sum_or_zero("residential_units").alias("homes"),
            sum_or_zero(when(is_retired, col("residential_units"))).alias(
                "retired_homes"
            ),
        )
        .withColumn("retired_share", safe_divide("retired_lots", "lot_count"))
    )


def complaint_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List complaint types that differ only in case or whitespace and so inflate `distinct_complaint_types`.

    Returns one row per variant of each type with multiple spellings in the current requests. `usual_spelling` is the
    most frequent variant, with ties broken by the lowest value. The result can be joined as a correction lookup table.
    """
    spellings_df = materialize(
        current_requests(spark, data_dir, "complaint_type")
        .groupBy("complaint_type")
        .agg(count("*").alias("request_count"))
        .withColumn("folded", expr(fold("complaint_type")))
    )
    canonical_df = spellings_df.groupBy("folded").agg(
        most_frequent("complaint_type", "request_count").alias("usual_spelling"),
        count("*").alias("spelling_count"),
    )
    return (
        LookupTable(canonical_df.filter("spelling_count > 1"), ["folded"])
        .join(spellings_df, "inner")
        .drop("folded")
    )


def request_lot_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity from requests to tax lots, to show how many complaints the lot reports cover.

    Returns one row per ZIP in the current requests, including null. Each request counts as `no_lot`, `unknown_lot` or
    `linked` to a current lot. `zip_conflicts` counts linked requests whose lot is in a different ZIP.
    """
    request_counts_df = (
        current_requests(spark, data_dir, "zip_code", "bbl")
        .groupBy("zip_code", "bbl")
        .count()
    )
    lots_df = read_keyed_lots(spark, data_dir, "zip_code").selectExpr(
        "bbl", "zip_code AS lot_zip", "true AS is_lot"
    )
    metric_conditions = {
        "request_count": "true",
        "no_lot": "bbl IS NULL",
        "unknown_lot": "bbl IS NOT NULL AND is_lot IS NULL",
        "linked": "is_lot",
        "zip_conflicts": "zip_code <> lot_zip",
    }
    return (
        request_counts_df.join(lots_df, "bbl", "left")
        .groupBy("zip_code")
        .agg(
            *(
                expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
    )
