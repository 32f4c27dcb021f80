"""ZIP-level reports on complaints per business, without the marts' borough fan-out.

Facts are aggregated first. A table with one row per ZIP has at most 111,110 rows regardless of input size, so
ranking it needs only one small window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    rank,
)

from wardlake.functions.casts import with_pushdown_barrier
from wardlake.functions.measures import (
    Z_SCORE_95,
    most_frequent,
    safe_divide,
    sum_or_zero,
)
from wardlake.functions.text import fold
from wardlake.models.marts import active_licenses, with_known_zip
from wardlake.models.readers import current_lots, current_requests, read_staged_licenses
from wardlake.operators.combine import union_by_name
from wardlake.operators.ranking import top_per_group
from wardlake.sources.scratch import materialize

ADDRESS_COLUMNS = ("zip_code", "incident_address")

EXPLANATORY_COLUMNS = (
    "businesses_per_lot",
    "mean_year_built",
    "mean_assessed_value",
    "homes",
)
"""Scorecard columns used as explanatory variables for a ZIP's complaints per business."""


def businesses_per_zip(licenses: DataFrame) -> DataFrame:
    """Count the distinct businesses per ZIP that were active in any extract, across all boroughs."""
    return (
        active_licenses(licenses)
        .groupBy("zip_code")
        .agg(count_distinct("business_id").alias("business_count"))
    )


def scorecard(licenses: DataFrame, requests: DataFrame, lots: DataFrame) -> DataFrame:
    """Build a scorecard with one row per ZIP from staged licenses and current requests and lots."""
    complaint_counts = (
        with_known_zip(requests)
        .groupBy("zip_code")
        .agg(count("*").alias("complaint_count"))
    )
    lot_stats = (
        with_known_zip(lots)
        .groupBy("zip_code")
        .agg(
            count("*").alias("lot_count"),
            F.sum("residential_units").alias("homes"),
            expr("avg(year_built) FILTER (WHERE year_built > 0) AS mean_year_built"),
            avg("assessed_total_value").alias("mean_assessed_value"),
        )
    )
    count_columns = ["business_count", "complaint_count", "lot_count", "homes"]
    rank_sql = "rank() OVER (ORDER BY complaints_per_business DESC)"
    return (
        businesses_per_zip(licenses)
        .join(complaint_counts, "zip_code", "full")
        .join(lot_stats, "zip_code", "full")
        .fillna(0, count_columns)
        .select(
            "zip_code",
            *count_columns,
            safe_divide("complaint_count", "business_count").alias(
                "complaints_per_business"
            ),
            safe_divide("business_count", "lot_count").alias("businesses_per_lot"),
            "mean_year_built",
            "mean_assessed_value",
        )
        .withColumn(
            "ratio_rank",
            expr(f"bigint(IF(complaints_per_business IS NULL, NULL, {rank_sql}))"),
        )
    )


def zip_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ZIPs by exact complaints per business, alongside business density, building age and assessed value.

    Returns one row per ZIP, so counts can be summed without double counting. Ratios are not truncated,
    `mean_year_built` excludes zeros (unknown years), and tied ZIPs share a rank.
    """
    return scorecard(
        read_staged_licenses(spark, data_dir),
        current_requests(spark, data_dir, "zip_code"),
        current_lots(
            spark,
            data_dir,
            "zip_code",
            "year_built",
            "residential_units",
            "assessed_total_value",
        ),
    )


def zip_ratio_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each ZIP's complaints per business differ significantly from the citywide ratio.

    A ZIP with two businesses can top the ranking by chance. Each ZIP that has both complaints and businesses
    gets a 95% confidence interval that treats the two as Poisson counts. Its `verdict` is 'above' or 'below' if the
    whole interval lies on that side of the pooled ratio of those ZIPs, and 'unclear' otherwise.
    """
    error_factor_sql = (
        f"exp({Z_SCORE_95}D * sqrt(1 / complaint_count + 1 / business_count))"
    )
    verdict_sql = """CASE WHEN ratio_low > city_ratio THEN 'above'
        WHEN ratio_high < city_ratio THEN 'below'
        ELSE 'unclear' END"""
    return (
        zip_scorecard(spark, data_dir)
        .filter("business_count > 0 AND complaint_count > 0")
        .selectExpr(
            "zip_code",
            "business_count",
            "complaint_count",
            "complaints_per_business",
            f"complaints_per_business / {error_factor_sql} AS ratio_low",
            f"complaints_per_business * {error_factor_sql} AS ratio_high",
            "sum(complaint_count) OVER () / sum(business_count) OVER () AS city_ratio",
        )
        .withColumn("verdict", expr(verdict_sql))
    )


def zip_borough_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ZIP to a single borough so that ZIP-level tables can be rolled up without join fan-out.

    Picks the most frequent borough among the ZIP's current lots, breaking ties alphabetically. `lot_share` is that
    borough's share of the `lot_count` lots with a non-null borough; a low share indicates a lossy mapping.
    """
    return (
        current_lots(spark, data_dir, "zip_code", "borough")
        .groupBy("zip_code", "borough")
        .count()
        .dropna()
        .groupBy("zip_code")
        .agg(
            most_frequent("borough", "count").alias("borough"),
            F.sum("count").alias("lot_count"),
            safe_divide(F.max("count"), F.sum("count")).alias("lot_share"),
        )
    )


def _correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation, returning null instead of raising if either column is constant."""
    coefficient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return expr(
        f"IF(min({x}) < max({x}) AND min({y}) < max({y}), greatest(-1D, least(1D, {coefficient})), NULL)"
    )


def ratio_correlations(zip_metrics: DataFrame) -> DataFrame:
    """Correlate a scorecard's complaints per business with each explanatory variable (Pearson and Spearman)."""

    def mean_rank(column: str) -> Column:
        rank_window = Window.partitionBy("driver").orderBy(column)
        return (rank().over(rank_window) + count("*").over(rank_window)) / 2

    observations = (
        zip_metrics.selectExpr(
            "complaints_per_business AS y",
            *(f"double({name}) AS {name}" for name in EXPLANATORY_COLUMNS),
        )
        .unpivot("y", None, "driver", "x")
        .dropna()
        .withColumns({"x_rank": mean_rank("x"), "y_rank": mean_rank("y")})
    )
    variable_names = zip_metrics.sparkSession.range(1).select(
        explode(lit(list(EXPLANATORY_COLUMNS))).alias("driver")
    )
    return (
        union_by_name([observations, variable_names])
        .groupBy("driver")
        .agg(
            count("x").alias("zip_count"),
            _correlation("x", "y").alias("pearson"),
            _correlation("x_rank", "y_rank").alias("spearman"),
        )
    )


def complaint_driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate complaints per business with business density, building age, value and residential units across ZIPs.

    Returns one row per explanatory variable, using the ZIPs that have both values. Undefined coefficients are null.
    """
    return ratio_correlations(zip_scorecard(spark, data_dir))


def borough_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up business, complaint and lot counts by ZIP, borough and city, deduplicating businesses at each level.

    Boroughs are upper-cased to match across the three datasets, and nulls become 'UNKNOWN'. `area_level` identifies
    each row's aggregation level.
    """

    def count_by_area(df: DataFrame, count_column: str) -> DataFrame:
        return (
            with_known_zip(df)
            .groupBy("borough", "zip_code")
            .agg(count("*").alias(count_column))
        )

    facts = union_by_name(
        [
            active_licenses(read_staged_licenses(spark, data_dir)).select(
                "borough", "zip_code", "business_id"
            ),
            count_by_area(
                current_requests(spark, data_dir, "zip_code", "borough"), "complaints"
            ),
            count_by_area(current_lots(spark, data_dir, "zip_code", "borough"), "lots"),
        ]
    ).withColumn("borough", expr("coalesce(upper(borough), 'UNKNOWN')"))
    # A rollup of empty input has no grand total; this placeholder with null keys guarantees a city-level row.
    placeholder_row = spark.range(1).selectExpr("0L AS lots")
    return (
        union_by_name([facts, placeholder_row])
        .rollup("borough", "zip_code")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'zip' WHEN 1 THEN 'borough' ELSE 'city' END AS area_level"
            ),
            count_distinct("business_id").alias("business_count"),
            sum_or_zero("complaints").alias("complaint_count"),
            sum_or_zero("lots").alias("lot_count"),
        )
        .filter("borough IS NOT NULL OR area_level = 'city'")
        .select(
            "area_level",
            "borough",
            "zip_code",
            "business_count",
            "complaint_count",
            "lot_count",
        )
        .withColumn(
            "complaints_per_business", safe_divide("complaint_count", "business_count")
        )
    )


def top_items_per_zip(counts: DataFrame, item_column: str, top_n: int) -> DataFrame:
    """Return each ZIP's `top_n` items by `complaint_count`, with their rank (`place`) and the `zip_total`.

    `counts` is read twice, so it should be materialized or end in a shuffle.
    """
    zip_totals = counts.groupBy("zip_code").agg(
        F.sum("complaint_count").alias("zip_total")
    )
    return top_per_group(
        counts, ["zip_code"], [desc("complaint_count"), item_column], top_n
    ).join(zip_totals, "zip_code")


def top_complaint_types_by_zip(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return each ZIP's `top_n` complaint types, with their lift over the citywide share.

    `zip_share` is the type's share of the ZIP's complaints, and `city_lift` divides that by its share across all ZIPs.
    Ties are broken alphabetically.
    """
    requests = current_requests(spark, data_dir, "zip_code", "complaint_type").dropna()
    counts = requests.groupBy("zip_code", "complaint_type").agg(
        count("*").alias("complaint_count")
    )
    counts = materialize(counts)
    type_totals = counts.groupBy("complaint_type").agg(
        F.sum("complaint_count").alias("type_total")
    )
    zip_share = safe_divide("complaint_count", "zip_total")
    city_share = safe_divide(
        "type_total", counts.agg(F.sum("complaint_count")).scalar()
    )
    return (
        top_items_per_zip(counts, "complaint_type", top_n)
        .join(type_totals, "complaint_type")
        .select(
            "zip_code",
            "place",
            "complaint_type",
            "complaint_count",
            zip_share.alias("zip_share"),
            safe_divide(zip_share, city_share).alias("city_lift"),
        )
    )


def complaints_per_address(requests: DataFrame) -> DataFrame:
    """Count complaints per `zip_code` and normalized street `address`. `requests` must include `ADDRESS_COLUMNS`."""
    return (
        requests.selectExpr(
            "zip_code",
            with_pushdown_barrier([f"{fold('incident_address')} AS address"]),
        )
        .filter("zip_code IS NOT NULL AND address IS NOT NULL")
        .groupBy("zip_code", "address")
        .agg(count("*").alias("complaint_count"))
    )


def heavy_hitter_addresses(
    spark: SparkSession, data_dir: str, min_percent: int = 3
) -> DataFrame:
    """Find addresses that account for at least `min_percent` percent of their ZIP's complaints and so skew its ratio.

    At most `100 // min_percent` addresses per ZIP can qualify, so a top-N query finds them all. Counts are exact.
    """
    counts = complaints_per_address(current_requests(spark, data_dir, *ADDRESS_COLUMNS))
    return (
        top_items_per_zip(counts, "address", 100 // min_percent)
        .filter(f"complaint_count * 100 >= zip_total * {min_percent:d}")
        .selectExpr("zip_code", "address", "complaint_count AS approx_count")
    )
