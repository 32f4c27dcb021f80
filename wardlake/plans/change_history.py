"""History tables derived from successive yearly extracts.

Each key is first deduplicated to one row per extract, so window partitions hold at most one row per year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lag, lead, row_number

from wardlake.datasets import LICENSES, LOTS, REQUESTS
from wardlake.functions.measures import concat_matching_labels
from wardlake.models.extracts import Extracts
from wardlake.models.staging import (
    STAGED_LICENSES,
    STAGED_LOTS,
    STAGED_REQUESTS,
    StagingModel,
)
from wardlake.operators.ranking import latest_per_key
from wardlake.sources.inputs import read_raw
from wardlake.sources.stored import output_table

TRACKED_REQUEST_COLUMNS = ("closed_at", "complaint_type", "request_status", "zip_code")
TRACKED_LOT_COLUMNS = (
    "building_class",
    "land_use_code",
    "residential_units",
    "year_built",
    "zip_code",
)
TRACKED_LICENSE_COLUMNS = ("business_id", "license_status", "zip_code")


def diff_extracts(
    model: StagingModel, raw_df: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return the keys added, dropped, or changed in `tracked_columns` between each extract and the previous one."""
    keyed_df = raw_df.filter(f"{model.dataset.key} IS NOT NULL")
    extracts = Extracts(keyed_df)
    key_window = Window.partitionBy(model.key).orderBy("extract_date")
    change_conditions = {
        name: ~equal_null(name, lag(name).over(key_window)) for name in tracked_columns
    }
    diff_df = (
        model.yearly(keyed_df, model.key, "extract_date", *tracked_columns)
        .withColumn("next_extract", extracts.next_year())
        .withColumns(
            {
                "is_first_extract": col("extract_date").isin(extracts.years[:1]),
                "was_there": equal_null(
                    lag("next_extract").over(key_window), "extract_date"
                ),
                "stays": equal_null(
                    lead("extract_date").over(key_window), "next_extract"
                ),
                "differences": concat_matching_labels(change_conditions),
            }
        )
    )
    change_type_expr = """CASE WHEN NOT was_there AND NOT is_first_extract THEN 'added'
        WHEN was_there AND differences IS NOT NULL THEN 'changed' END"""
    events_expr = f"""stack(2,
        extract_date, {change_type_expr}, IF(was_there, differences, NULL),
        next_extract, IF(stays, NULL, 'dropped'), NULL) AS (extract_date, change, changed_columns)"""
    return diff_df.selectExpr(model.key, events_expr).filter("change IS NOT NULL")


def request_snapshot_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the request change log, partitioned by extract year.

    One row per request and extract in which it was 'added', 'dropped' or 'changed' since the previous extract.
    Closing time, type, status and ZIP are tracked, and `changed_columns` lists those that changed.
    """
    changes = diff_extracts(
        STAGED_REQUESTS, read_raw(spark, data_dir, REQUESTS), TRACKED_REQUEST_COLUMNS
    )
    return output_table(spark, output_dir, "request_changes").replace_partitions(
        changes, "extract_date"
    )


def lot_snapshot_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the tax lot change log, which shows where lots are subdivided, retired and rebuilt.

    One row per lot and extract in which it was 'added', 'dropped' or 'changed' since the previous extract. Building
    class, land use, residential units, year built and ZIP are tracked; the yearly reassessment is ignored.
    """
    changes = diff_extracts(
        STAGED_LOTS, read_raw(spark, data_dir, LOTS), TRACKED_LOT_COLUMNS
    )
    return output_table(spark, output_dir, "lot_changes").replace_partitions(
        changes, "extract_date"
    )


def license_periods(raw_df: DataFrame) -> DataFrame:
    """Return one row per license and period of consecutive years with the same holder, status and ZIP."""
    keys = ["license_number", "extract_date"]
    yearly_df = latest_per_key(
        STAGED_LICENSES.stage(raw_df, *keys, *TRACKED_LICENSE_COLUMNS).dropna(
            subset=keys
        ),
        keys,
        TRACKED_LICENSE_COLUMNS,
    )
    # Gaps and islands: year minus row number is constant across consecutive years with the same state.
    state_window = Window.partitionBy(
        "license_number", *TRACKED_LICENSE_COLUMNS
    ).orderBy("extract_date")
    return (
        yearly_df.withColumn(
            "period", col("extract_date").cast("long") - row_number().over(state_window)
        )
        .groupBy("license_number", *TRACKED_LICENSE_COLUMNS, "period")
        .agg(
            F.min("extract_date").alias("first_year"),
            F.max("extract_date").alias("last_year"),
        )
        .select("license_number", "first_year", "last_year", *TRACKED_LICENSE_COLUMNS)
        .withColumn("is_current", col("last_year").isin(Extracts(raw_df).years[-1:]))
    )


def license_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the license history table (SCD Type 2).

    One row per license and period of unchanged holder, status and ZIP, from `first_year` to `last_year`. A missing
    year ends a period. `is_current` flags the periods that include the latest extract.
    """
    periods = license_periods(read_raw(spark, data_dir, LICENSES))
    return output_table(spark, output_dir, "license_history").replace(periods)
