"""Audits of an API pull: page retries and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    contains,
    count,
    explode,
    expr,
    from_json,
    lit,
)

from wardlake.datasets import DATASETS, YEAR_COL, Dataset
from wardlake.functions.measures import concat_matching_labels, sum_or_zero
from wardlake.operators.combine import union_by_name
from wardlake.operators.lookup import LookupTable
from wardlake.session import create_local_df
from wardlake.sources.inputs import read_raw_as_stored, read_responses
from wardlake.sources.pages import (
    PAGE,
    RESPONSE,
    validate_responses,
    column_to_key,
    page_outcomes,
    select_page_responses,
)
from wardlake.sources.scratch import materialize

# Maps each JSON type to the characters that its serialized value can start with.
JSON_TYPE_START_CHARS = {
    "array": "[",
    "boolean": "tf",
    "number": "-0123456789",
    "object": "{",
    "string": '"',
}


def retry_report(responses_df: DataFrame) -> DataFrame:
    """Return one row per page with a failed response, with its retry count and whether it recovered within budget."""
    validated_df = materialize(
        validate_responses(responses_df).select(
            *PAGE, "response_id", "good", "record_count"
        )
    )
    page_stats_df = validated_df.groupBy(*PAGE).agg(
        expr("count_if(NOT good) AS failed_count"),
        expr("min(response_id) FILTER (WHERE good) AS first_good"),
        expr("min_by(record_count, response_id) FILTER (WHERE good) AS record_count"),
    )
    page_retries_df = (
        LookupTable(page_stats_df.filter("failed_count > 0"), PAGE)
        .join(validated_df.select(*PAGE, "response_id"), "inner")
        .groupBy(*page_stats_df.columns)
        .agg(
            count("*").alias("response_count"),
            expr("count_if(response_id < first_good) AS earlier"),
        )
        .withColumn(
            "retries", expr("IF(first_good IS NULL, response_count - 1, earlier)")
        )
    )
    retry_budget_cases = " ".join(
        f"WHEN '{dataset.name}' THEN {dataset.retries}" for dataset in DATASETS
    )
    outcome_expr = f"""CASE WHEN first_good IS NULL THEN 'lost'
        WHEN retries > CASE dataset {retry_budget_cases} ELSE {Dataset.retries} END THEN 'over_budget'
        ELSE 'recovered' END AS outcome"""
    return page_retries_df.selectExpr(
        *PAGE, "response_count", "failed_count", "retries", outcome_expr, "record_count"
    )


def fetch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-page retry counts, exceeded retry budgets and pages that must be refetched.

    Returns one row per page with a failed response. `outcome` is 'lost' if no response was valid, 'over_budget' if the
    first valid response took more retries than the dataset allows, and 'recovered' otherwise.
    """
    return retry_report(read_responses(spark, data_dir))


def key_drift(
    responses_df: DataFrame, expected_keys: dict[str, list[str]]
) -> DataFrame:
    """Compare the JSON keys of the API records with each dataset's `expected_keys`.

    Keys are counted per response before each page's response is selected, to avoid shuffling response bodies.
    """
    responses_df = responses_df.filter(col("dataset").isin(list(expected_keys)))
    pages_df = materialize(
        page_outcomes(validate_responses(responses_df)).select(*RESPONSE)
    )
    key_counts_df = (
        responses_df.filter("http_status = 200")
        .select(
            *RESPONSE,
            explode(from_json("body", "array<map<string, variant>>")).alias("record"),
        )
        .selectExpr(*RESPONSE, "explode(record) AS (field_name, value)")
        .groupBy(
            *RESPONSE,
            "field_name",
            expr("nullif(left(to_json(value), 1), 'n') AS first_character"),
        )
        .count()
    )
    expected_keys_df = create_local_df(
        responses_df.sparkSession,
        [
            (dataset, key, True)
            for dataset, keys in expected_keys.items()
            for key in keys
        ],
        "dataset string, field_name string, known boolean",
    )
    type_flags = {
        name: bool_or(contains(lit(chars), "first_character"))
        for name, chars in JSON_TYPE_START_CHARS.items()
    }
    change_expr = "CASE WHEN count(known) = 0 THEN 'added' WHEN count(count) = 0 THEN 'missing' ELSE 'kept' END AS change"
    return (
        union_by_name(
            [select_page_responses(key_counts_df, pages_df), expected_keys_df]
        )
        .groupBy("dataset", "field_name")
        .agg(
            expr(change_expr),
            sum_or_zero("count").alias("present_count"),
            sum_or_zero(expr("IF(first_character IS NULL, 0, count)")).alias(
                "filled_count"
            ),
            concat_matching_labels(type_flags).alias("value_kinds"),
        )
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields the API has added, kept or dropped relative to the raw table schemas.

    Returns one row per dataset and field, with the number of records containing the key, the non-null count and the
    JSON types observed. A dropped field would otherwise silently load as nulls.
    """
    expected_keys = {
        dataset.name: [
            column_to_key(name)
            for name in read_raw_as_stored(spark, data_dir, dataset)
            .drop(YEAR_COL)
            .columns
        ]
        for dataset in DATASETS
    }
    return key_drift(read_responses(spark, data_dir), expected_keys)
