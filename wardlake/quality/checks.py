"""Declarative not-null and uniqueness checks on the built models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull

from wardlake.operators.combine import union_by_name
from wardlake.session import create_local_df


class CheckFailed(RuntimeError):
    """Raised when a data quality check fails. The message lists every failure."""


def null_rows(frame: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return frame.filter(isnull(column))


def repeated_values(frame: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values in `column`, each with its `row_count`."""
    return (
        frame.dropna(subset=column)
        .groupBy(column)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


CHECK_FUNCTIONS = {"not_null": null_rows, "unique": repeated_values}


class Check(NamedTuple):
    """A check on one column of a model. `test` is a key of `CHECK_FUNCTIONS`."""

    model: str
    column_name: str
    test: str


MODEL_CHECKS = (
    Check("stage_licenses", "business_id", "not_null"),
    Check("stage_licenses", "license_number", "not_null"),
    Check("merge_requests", "request_id", "not_null"),
    Check("merge_requests", "request_id", "unique"),
    Check("merge_lots", "bbl", "not_null"),
    Check("business_density_by_zip", "zip_code", "not_null"),
    Check("complaints_by_zip", "zip_code", "not_null"),
    Check("lot_profile_by_zip", "zip_code", "not_null"),
    Check("complaints_per_business", "zip_code", "not_null"),
    Check("complaints_by_land_value", "zip_code", "not_null"),
)


def run_checks(
    read_model: Callable[[str], DataFrame], checks: Sequence[Check] = MODEL_CHECKS
) -> DataFrame:
    """Return one row per check with its `failures` count. All checks run in a single query, even if some fail."""
    failures_df = union_by_name(
        CHECK_FUNCTIONS[check.test](
            read_model(check.model), check.column_name
        ).selectExpr(f"{index} AS number")
        for index, check in enumerate(checks)
    )
    checks_df = create_local_df(
        failures_df.sparkSession,
        [(index, *check) for index, check in enumerate(checks)],
        "number int, model string, column_name string, test string",
    )
    return checks_df.join(
        failures_df.groupBy("number").count(), "number", "left"
    ).selectExpr(
        *Check._fields, "coalesce(count, 0) AS failures", "count IS NULL AS passed"
    )


def assert_checks_passed(report_df: DataFrame) -> None:
    """Raise `CheckFailed`, listing every failed check, if a `run_checks` report contains failures."""
    failed_checks = sorted(
        f"{row.test} on {row.model}.{row.column_name} ({row.failures})"
        for row in report_df.filter("NOT passed").collect()
    )
    if failed_checks:
        raise CheckFailed(f"failed checks: {', '.join(failed_checks)}")
