"""Reports that link complaints, businesses and lots below the ZIP level, using spatial joins and address matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr, min_by

from wardlake.functions.geo import has_valid_coordinates
from wardlake.functions.measures import safe_divide, sum_or_zero
from wardlake.functions.text import ZIP_LENGTH, fold
from wardlake.models.readers import (
    current_requests,
    read_keyed_lots,
    read_keyed_requests,
    read_latest_active_licenses,
)
from wardlake.operators.combine import join_null_safe
from wardlake.operators.graph import connected_components
from wardlake.operators.lookup import LookupTable
from wardlake.operators.spatial import POINT_COLUMNS, count_within_radius, find_nearest
from wardlake.reports.zips import ADDRESS_COLUMNS, complaints_per_address
from wardlake.session import map_concurrently
from wardlake.sources.scratch import materialize, materialize_measured

NEARBY_RADIUS_METRES = 100
LOT_SEARCH_RADIUS_METRES = 250

CELLS_PER_DEGREE = 1_000
DENSE_CELL_FACTOR = 2

_ROW_STRIDE = 400 * CELLS_PER_DEGREE
"""A cell id is `row * stride + column`. The stride exceeds the grid width, so ids never wrap into the next row."""


def _read_business_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct valid coordinates of each business that is active in the latest extract."""
    licenses = read_latest_active_licenses(
        spark, data_dir, "business_id", *POINT_COLUMNS
    )
    return (
        licenses.filter("business_id IS NOT NULL")
        .filter(has_valid_coordinates())
        .distinct()
    )


def complaints_near_businesses(
    spark: SparkSession, data_dir: str, radius_metres: float = NEARBY_RADIUS_METRES
) -> DataFrame:
    """Count complaints and distinct complaint types within `radius_metres` of each active business site.

    A site is a distinct business location in the latest extract. Sites with no nearby complaints are included. A
    complaint is counted for every site within the radius, regardless of its ZIP or date.
    """
    requests = current_requests(
        spark, data_dir, *POINT_COLUMNS, "complaint_type"
    ).filter(has_valid_coordinates())
    sites = materialize(_read_business_sites(spark, data_dir))
    nearby_counts = (
        count_within_radius(sites, requests, radius_metres, by="complaint_type")
        .groupBy(*POINT_COLUMNS)
        .agg(
            F.sum("count").alias("complaint_count"),
            count("complaint_type").alias("distinct_complaint_types"),
        )
    )
    site_counts = (
        LookupTable(nearby_counts, POINT_COLUMNS)
        .join(sites, stored=True)
        .fillna(0, ["complaint_count", "distinct_complaint_types"])
    )
    return site_counts.select("business_id", *nearby_counts.columns)


def complaint_types_near_trades(
    spark: SparkSession, data_dir: str, radius_metres: float = NEARBY_RADIUS_METRES
) -> DataFrame:
    """Count nearby complaints by license category and complaint type, to help target inspections.

    Returns one row per co-occurring category and type. A complaint is counted once for each of the category's active
    license locations within `radius_metres`. `trade_share` is the type's share of the category's count, and
    `city_lift` is that share divided by the type's share of all complaints with valid coordinates.
    """
    requests = (
        current_requests(spark, data_dir, *POINT_COLUMNS, "complaint_type")
        .filter(has_valid_coordinates())
        .dropna()
    )
    sites = (
        read_latest_active_licenses(spark, data_dir, "license_category", *POINT_COLUMNS)
        .filter(has_valid_coordinates())
        .dropna()
        .distinct()
    )
    requests, sites = map_concurrently(spark, materialize, [requests, sites])
    pair_counts = materialize(
        sites.join(
            count_within_radius(sites, requests, radius_metres, by="complaint_type"),
            POINT_COLUMNS,
        )
        .groupBy("license_category", "complaint_type")
        .agg(F.sum("count").alias("complaint_count"))
    )
    category_totals = pair_counts.groupBy("license_category").agg(
        F.sum("complaint_count").alias("trade_total")
    )
    type_totals = requests.groupBy("complaint_type").agg(count("*").alias("type_total"))
    category_share = safe_divide("complaint_count", "trade_total")
    city_share = safe_divide("type_total", requests.agg(count("*")).scalar())
    return (
        pair_counts.join(category_totals, "license_category")
        .join(type_totals, "complaint_type")
        .select(
            *pair_counts.columns,
            category_share.alias("trade_share"),
            safe_divide(category_share, city_share).alias("city_lift"),
        )
    )


def complaints_at_business_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per license category by joining them to licensed premises on ZIP and street address.

    Returns one row per category active in the latest extract. Address matching ignores case and whitespace,
    and a complaint is counted once per category even if several of its licenses share the address.
    """
    join_keys = ["zip_code", "address"]
    street_address = (
        f"concat({fold('address_building')}, ' ', {fold('address_street')}) AS address"
    )
    premises = (
        read_latest_active_licenses(spark, data_dir)
        .selectExpr("license_category", "business_id", "zip_code", street_address)
        .dropna(subset=["business_id", *join_keys])
    )
    complaint_counts = complaints_per_address(
        current_requests(spark, data_dir, *ADDRESS_COLUMNS)
    )
    business_counts = premises.groupBy("license_category").agg(
        count_distinct("business_id").alias("business_count")
    )
    category_totals = (
        premises.select("license_category", *join_keys)
        .distinct()
        .join(complaint_counts, join_keys, "left")
        .groupBy("license_category")
        .agg(
            count("*").alias("address_count"),
            sum_or_zero("complaint_count").alias("complaint_count"),
        )
    )
    return join_null_safe(
        business_counts, category_totals, ["license_category"]
    ).withColumn(
        "complaints_per_business", safe_divide("complaint_count", "business_count")
    )


def nearest_lot_for_businesses(
    spark: SparkSession, data_dir: str, radius_metres: float = LOT_SEARCH_RADIUS_METRES
) -> DataFrame:
    """Enrich each active business site with the year built and land use of its nearest tax lot.

    Returns one row per site, with null lot columns if no lot is within `radius_metres`. Ties between lots at the
    same location are broken by lowest id.
    """
    sites = _read_business_sites(spark, data_dir)
    lots = read_keyed_lots(
        spark, data_dir, "year_built", "land_use_code", *POINT_COLUMNS
    ).filter(has_valid_coordinates())
    nearest_lots = LookupTable(
        find_nearest(sites, lots, radius_metres, tie_break="bbl"), POINT_COLUMNS
    )
    return nearest_lots.join(sites).select(
        "business_id",
        *POINT_COLUMNS,
        "bbl",
        "year_built",
        "land_use_code",
        "distance_m",
    )


def fill_missing_zip(
    spark: SparkSession, data_dir: str, radius_metres: float = LOT_SEARCH_RADIUS_METRES
) -> DataFrame:
    """Impute a ZIP for complaints that the marts would drop, using their own tax lot or the nearest one.

    Returns one row per current request with an id and no ZIP. `method` is 'lot', 'nearest' or 'none', and
    `donor_bbl` is the lot that supplied the ZIP. Only lots with a full-length, non-zero ZIP are eligible donors.
    """
    requests = read_keyed_requests(spark, data_dir, "zip_code", "bbl", *POINT_COLUMNS)
    lots = read_keyed_lots(spark, data_dir, "zip_code", *POINT_COLUMNS)
    requests_without_zip, donor_lots = map_concurrently(
        spark,
        materialize_measured,
        [
            requests.filter("zip_code IS NULL").drop("zip_code"),
            lots.filter(
                f"length(zip_code) = {ZIP_LENGTH} AND zip_code <> '00000'"
            ).selectExpr("bbl", "zip_code", "struct(latitude, longitude) AS position"),
        ],
    )
    joined = LookupTable(donor_lots, ["bbl"]).join(requests_without_zip.frame)
    imputed_by_lot = joined.filter("zip_code IS NOT NULL").selectExpr(
        "request_id", "'lot' AS method", "bbl", "zip_code"
    )

    unmatched = joined.filter("zip_code IS NULL").select("request_id", *POINT_COLUMNS)
    geocoded_donors = donor_lots.frame.select("bbl", "zip_code", "position.*").filter(
        has_valid_coordinates()
    )
    nearest_lots = LookupTable(
        find_nearest(
            unmatched.filter(has_valid_coordinates()),
            geocoded_donors,
            radius_metres,
            tie_break="bbl",
        ),
        POINT_COLUMNS,
    )
    imputed_by_distance = nearest_lots.join(unmatched).selectExpr(
        "request_id", "IF(bbl IS NULL, 'none', 'nearest')", "bbl", "zip_code"
    )
    return imputed_by_lot.union(imputed_by_distance).withColumnRenamed(
        "bbl", "donor_bbl"
    )


def hotspot_regions(requests: DataFrame) -> DataFrame:
    """Cluster adjacent grid cells that each have at least twice the mean request count of the non-empty cells."""

    def cell_index_sql(coordinate_column: str) -> str:
        return f"bigint(floor(CAST({coordinate_column} AS DECIMAL(9, 6)) * {CELLS_PER_DEGREE}))"

    cells = materialize_measured(
        requests.filter(has_valid_coordinates())
        .selectExpr(
            f"{cell_index_sql('latitude')} AS cell_row",
            f"{cell_index_sql('longitude')} AS cell_col",
        )
        .groupBy("cell_row", "cell_col")
        .count()
        .withColumn("node", expr(f"cell_row * {_ROW_STRIDE} + cell_col")),
        requests=sum_or_zero("count"),
    )
    density_threshold = -(
        -DENSE_CELL_FACTOR * cells.measures["requests"] // max(cells.rows, 1)
    )
    dense_cells = cells.frame.filter(f"count >= {density_threshold}")

    forward_neighbours = ", ".join(
        f"node + {offset}"
        for offset in (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)
    )
    edges = dense_cells.selectExpr(
        "node AS a", f"explode(array({forward_neighbours})) AS b"
    ).join(dense_cells.selectExpr("node AS b"), "b")
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("region"))
        .agg(
            F.min("cell_row").alias("anchor_row"),
            min_by("cell_col", "node").alias("anchor_col"),
            count("*").alias("cell_count"),
            F.sum("count").alias("complaint_count"),
            F.max("count").alias("peak_count"),
        )
        .drop("region")
    )


def complaint_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous complaint hotspots, regardless of ZIP boundaries.

    Coordinates are bucketed into 0.001-degree grid cells. Dense cells that share a side or corner form a region,
    which is identified by its first cell, ordered by row and then by column.
    """
    return hotspot_regions(current_requests(spark, data_dir, *POINT_COLUMNS))
