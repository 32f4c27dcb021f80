"""Estimate the effect of business openings on complaints using matched difference-in-differences.

An opening is a business's first license at a site and is assigned to the nearest lot. Complaints near that lot
in the year after the opening quarter are compared with the year before. The same change is measured at control
lots matched on land use and size. Controls have no nearby opening from the start of the complaint data to the
end of the post-period, so earlier openings do not contaminate the baseline trend.

Businesses tend to open in busier areas, so the comparison is proportional: the effect is the post-period count
minus the pre-period count scaled by the matched controls' growth. A causal interpretation assumes parallel
trends, which `pre_trend` checks by applying the same estimator to the two halves of the pre-period.
"""

from __future__ import annotations

from datetime import MAXYEAR

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, explode, expr, lit, struct

from wardlake.datasets import REQUESTS
from wardlake.functions.geo import has_valid_coordinates
from wardlake.functions.measures import Z_SCORE_95, safe_divide
from wardlake.models.extracts import Extracts
from wardlake.models.readers import (
    current_requests,
    read_keyed_lots,
    read_staged_licenses,
)
from wardlake.models.staging import STAGED_REQUESTS
from wardlake.operators.combine import union_by_name
from wardlake.operators.lookup import LookupTable
from wardlake.operators.ranking import top_per_group
from wardlake.operators.spatial import POINT_COLUMNS, count_within_radius, find_nearest
from wardlake.session import map_concurrently, run_concurrently
from wardlake.sources.inputs import read_calls, read_raw
from wardlake.sources.scratch import materialize

NEARBY_METRES = 50
EXCLUSION_METRES = 2 * NEARBY_METRES
"""Minimum distance between a control lot and any opening, to avoid spillover effects."""

WINDOW_QUARTERS = 4

STUDY_YEARS = 5

GROWTH_PRIOR = 100
"""Prior strength: the control complaint count at which a stratum's growth and the pooled growth have equal weight."""


def _quarter_index(timestamp_col: str) -> Column:
    return expr(f"year({timestamp_col}) * 4 + quarter({timestamp_col}) - 1").alias(
        "quarter"
    )


def get_study_quarters(years: range) -> list[int]:
    """Return the quarters whose pre-period and post-period both fall entirely within `years`."""
    return list(
        range(4 * years.start + WINDOW_QUARTERS, 4 * years.stop - WINDOW_QUARTERS)
    )


def _build_panel(
    locations: DataFrame,
    complaints: DataFrame,
    openings: DataFrame,
    quarters: list[int],
) -> DataFrame:
    """Build a location-quarter panel with pre- and post-period complaint counts and a flag for nearby openings."""
    observed_openings = openings.filter(
        col("quarter") >= min(quarters, default=0) - WINDOW_QUARTERS
    )
    complaint_counts, opening_counts = run_concurrently(
        locations.sparkSession,
        lambda: count_within_radius(locations, complaints, NEARBY_METRES, by="quarter"),
        lambda: count_within_radius(
            locations, observed_openings, EXCLUSION_METRES, by="quarter"
        ),
    )
    timelines = (
        union_by_name(
            [
                complaint_counts,
                opening_counts.selectExpr(
                    *POINT_COLUMNS, "quarter", "quarter AS opened"
                ),
            ]
        )
        .groupBy(*POINT_COLUMNS, "quarter")
        .agg(F.sum("count").alias("complaints"), F.min("opened").alias("opened"))
        .groupBy(*POINT_COLUMNS)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(quarter, complaints))) AS timeline"
            ),
            F.min("opened").alias("first_opening"),
        )
    )

    def sum_quarters(first: int, last: int) -> str:
        return " + ".join(
            f"coalesce(timeline[quarter + {offset}], 0)"
            for offset in range(first, last + 1)
        )

    window_size = WINDOW_QUARTERS
    half_window = WINDOW_QUARTERS // 2
    return (
        locations.join(timelines, POINT_COLUMNS, "left")
        .withColumn("quarter", explode(lit(quarters).cast("array<int>")))
        .selectExpr(
            "bbl",
            "kind",
            "quarter",
            f"{sum_quarters(-window_size, -1)} AS before",
            f"{sum_quarters(1, window_size)} AS after",
            f"{sum_quarters(-window_size, -half_window - 1)} AS early",
            f"{sum_quarters(-half_window, -1)} AS late",
            f"coalesce(first_opening <= quarter + {window_size}, false) AS disturbed",
        )
    )


def _compute_control_stats(panel: DataFrame) -> DataFrame:
    """Compute control lots' mean complaints, pre-to-post growth and pre-period growth by stratum and quarter."""
    quarter_window = Window.partitionBy("quarter")

    def estimate_growth(earlier_col: str, later_col: str) -> Column:
        pooled_growth = coalesce(
            safe_divide(
                F.sum(later_col).over(quarter_window),
                F.sum(earlier_col).over(quarter_window),
            ),
            lit(1.0),
        )
        return (col(later_col) + GROWTH_PRIOR * pooled_growth) / (
            col(earlier_col) + GROWTH_PRIOR
        )

    return (
        panel.filter("NOT disturbed")
        .groupBy("kind", "quarter")
        .agg(
            count("*").alias("lots"),
            *(F.sum(name).alias(name) for name in ("early", "late", "before", "after")),
        )
        .select(
            "kind",
            "quarter",
            safe_divide("before", "lots").alias("comparison_before"),
            safe_divide("after", "lots").alias("comparison_after"),
            estimate_growth("before", "after").alias("growth"),
            estimate_growth("early", "late").alias("pre_growth"),
        )
    )


def estimate_opening_effects(
    licenses: DataFrame, requests: DataFrame, lots: DataFrame, years: range
) -> DataFrame:
    """Estimate excess annual complaints per opening, with one overall row and one per license category.

    `years` are the calendar years that the requests cover. Complaints are split equally among openings in the same
    lot and quarter. Openings in the study quarters with no nearby lot or no control count as `unjudged_openings`.
    Clustered openings pick up spillover from each other, and their confidence interval is somewhat too narrow.
    """
    first_licenses = (
        licenses.filter("business_id IS NOT NULL AND license_created_date IS NOT NULL")
        .filter(has_valid_coordinates())
        .groupBy("business_id", *POINT_COLUMNS)
        .agg(F.min(struct("license_created_date", "license_category")).alias("first"))
        .select(
            *POINT_COLUMNS,
            "first.license_category",
            _quarter_index("first.license_created_date"),
        )
    )
    valid_requests = (
        requests.filter(has_valid_coordinates())
        .select(*POINT_COLUMNS, _quarter_index("created_at"))
        .dropna()
    )
    stratum_expr = "to_json(struct(land_use_code, floor(log(4, greatest(total_units, 1))) AS size)) AS kind"
    deduplicated_lots = top_per_group(
        lots.filter(has_valid_coordinates()), POINT_COLUMNS, ["bbl"], 1
    ).selectExpr("bbl", *POINT_COLUMNS, stratum_expr)
    openings, complaints, locations = map_concurrently(
        lots.sparkSession,
        materialize,
        [first_licenses, valid_requests, deduplicated_lots],
    )

    quarters = get_study_quarters(years)
    panel = materialize(_build_panel(locations, complaints, openings, quarters))
    study_openings = openings.filter(col("quarter").isin(quarters))
    nearest_lots = LookupTable(
        find_nearest(
            study_openings, locations.drop("kind"), NEARBY_METRES, tie_break="bbl"
        ),
        POINT_COLUMNS,
    )
    events = nearest_lots.join(study_openings, stored=True).select(
        "bbl", "quarter", "license_category"
    )
    treated_panel = (
        events.groupBy("bbl", "quarter")
        .agg(count("*").alias("sharing"))
        .join(panel, ["bbl", "quarter"])
    )
    outcomes = (
        LookupTable(_compute_control_stats(panel), ["kind", "quarter"])
        .join(treated_panel, "inner")
        .withColumns(
            {
                name: col(name) / col("sharing")
                for name in ("early", "late", "before", "after")
            }
        )
    )
    return (
        LookupTable(outcomes, ["bbl", "quarter"])
        .join(events)
        .withColumn("excess", expr("after - before * growth"))
        .rollup("license_category")
        .agg(
            expr("IF(grouping_id() = 0, 'category', 'all') AS scope"),
            count("excess").alias("openings"),
            expr("count_if(excess IS NULL) AS unjudged_openings"),
            avg("before").alias("complaints_before"),
            avg("after").alias("complaints_after"),
            avg("comparison_before").alias("comparison_before"),
            avg("comparison_after").alias("comparison_after"),
            expr("avg(late - early * pre_growth) AS pre_trend"),
            avg("excess").alias("effect"),
            expr("try_divide(stddev(excess), sqrt(count(excess))) AS standard_error"),
        )
        .selectExpr(
            "scope",
            "* EXCEPT (scope)",
            f"effect - {Z_SCORE_95}D * standard_error AS effect_low",
            f"effect + {Z_SCORE_95}D * standard_error AS effect_high",
        )
    )


def business_opening_effect(
    spark: SparkSession,
    data_dir: str,
    study_years: int = STUDY_YEARS,
    last_year: int | None = None,
    complaints: str = "requests",
) -> DataFrame:
    """Estimate whether new businesses cause complaints nearby, using similar lots with no opening as controls.

    Returns one row for all openings (`scope` 'all') and one per license category. Columns ending in `_before` and
    `_after` are mean annual complaints within 50 metres of the openings and of their control lots. `effect` is the
    excess annual complaints per opening, with a 95% confidence interval. It is reliable only if `pre_trend` is near 0.
    The study covers `study_years` calendar years through `last_year`, by default the year before the latest extract.
    `complaints` selects the source: service 'requests' or hotline 'calls'.
    """
    readers = {
        "requests": lambda: current_requests(
            spark, data_dir, "created_at", *POINT_COLUMNS
        ),
        "calls": lambda: STAGED_REQUESTS.stage(
            read_calls(spark, data_dir), "created_at", *POINT_COLUMNS
        ),
    }
    if complaints not in readers:
        raise ValueError(f"complaints must be {' or '.join(readers)}")
    if last_year is None:
        last_year = (
            max(Extracts(read_raw(spark, data_dir, REQUESTS)).years, default=0) - 1
        )
    return estimate_opening_effects(
        read_staged_licenses(
            spark,
            data_dir,
            "business_id",
            "license_category",
            "license_created_date",
            *POINT_COLUMNS,
        ),
        readers[complaints](),
        read_keyed_lots(
            spark, data_dir, "land_use_code", "total_units", *POINT_COLUMNS
        ),
        range(max(last_year - study_years, 0) + 1, min(last_year, MAXYEAR) + 1),
    )
