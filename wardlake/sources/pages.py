"""Parse an API response log into records.

A response is valid if its status is 200 and its body is one complete JSON array of objects. Each page takes
its records from its first valid response and counts as failed if it has none. Attempts are compared using
lightweight metadata only, so a page with millions of responses never shuffles their bodies to a single task.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    concat,
    explode,
    expr,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from wardlake.datasets import API_CURSOR_COL, CURSOR_COL, YEAR_COL, build_string_schema
from wardlake.sources.catalog import BATCH
from wardlake.sources.scratch import materialize, scratch_path

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

PAGE = ["dataset", "page_id"]
RESPONSE = ["dataset", "response_id"]

_RESERVED_COLUMNS = {CURSOR_COL, YEAR_COL, BATCH, "page_id", "response_id"}
_END_OF_BODY = "end of body"

_BODY_SEPARATOR = "\x1e"
"""A control character that never appears unescaped in valid JSON."""


def validate_responses(
    responses: DataFrame, cursor_key: str = API_CURSOR_COL
) -> DataFrame:
    """Add the validity flag `good` and, for valid responses, `record_count`, `keys` and `last_cursor`."""
    # from_json stops after the first value and ignores trailing text. Wrap the body in an array with a
    # sentinel as the second element to verify that there is no trailing content.
    wrapped_body = expr(
        f"""CASE WHEN http_status = 200 THEN concat('[', body, ',[{{"{_END_OF_BODY}":""}}]]') END"""
    )
    records_sql = f"""CASE WHEN size(parsed) = 2 AND map_contains_key(get(get(parsed, 1), 0), '{_END_OF_BODY}')
        AND forall(parsed[0], record -> record IS NOT NULL) THEN parsed[0] END"""
    return (
        responses.withColumn(
            "parsed",
            from_json(wrapped_body, "array<array<map<string, string>>>", STRICT_JSON),
        )
        .withColumn("records", expr(records_sql))
        .withColumn("cursor_key", lit(cursor_key))
        .selectExpr(
            *responses.columns,
            "records IS NOT NULL AS good",
            "bigint(array_size(records)) AS record_count",
            "array_distinct(flatten(transform(records, record -> map_keys(record)))) AS keys",
            "array_max(transform(records, record -> record[cursor_key])) AS last_cursor",
        )
    )


@dataclass(frozen=True)
class Pull:
    """The responses from one API fetch. `stopped_at` is the cursor at which a row limit truncated the fetch."""

    responses: DataFrame
    stopped_at: str | None = None
    cursor_key: str = API_CURSOR_COL

    @cached_property
    def verdicts(self) -> DataFrame:
        return validate_responses(self.responses, self.cursor_key).drop("body")


def page_outcomes(validated_responses: DataFrame) -> DataFrame:
    """Return one row per page with its first valid response's metadata; `response_id` is null if there is none."""
    first_valid = expr(
        "min(struct(response_id, record_count, keys, last_cursor)) FILTER (WHERE good) AS served"
    )
    return validated_responses.groupBy(*PAGE).agg(first_valid).select(*PAGE, "served.*")


def select_page_responses(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the responses selected in `pages`. Materialize `pages` first so its size drives the join strategy."""
    return responses.join(pages.select(*RESPONSE), RESPONSE, "left_semi")


def collect_record_keys(pages: DataFrame) -> list[str]:
    """Return the sorted, distinct JSON keys across these pages, which determine the columns to ingest."""
    return sorted(key for (key,) in pages.select(explode("keys")).distinct().collect())


def key_to_column(key: str) -> str:
    """Map a JSON key to its raw column name.

    Unreserved lowercase identifiers are unchanged. Other keys are normalized and given a hash suffix, so keys
    that differ only in case or punctuation never collide, regardless of the year they first appear in.
    """
    if key == API_CURSOR_COL:
        return CURSOR_COL
    if re.fullmatch("[a-z][a-z0-9_]*", key) and key not in _RESERVED_COLUMNS:
        return key
    normalized = re.sub("[^a-z0-9]+", "_", key.lower()).strip("_") or "key"
    return f"{normalized}_{hashlib.sha256(key.encode()).hexdigest()[:8]}"


def column_to_key(column: str) -> str:
    """Map a declared raw column back to its JSON key."""
    return API_CURSOR_COL if column == CURSOR_COL else column


def _split_case_conflicts(keys: Sequence[str]) -> dict[str, list[str]]:
    """Split keys into the fewest named groups without case-insensitive duplicates, which file schemas reject."""
    key_groups = defaultdict(list)
    variant_counts = Counter()
    for key in keys:
        key_groups[f"layer{variant_counts[key.lower()]}"].append(key)
        variant_counts[key.lower()] += 1
    return key_groups


def records_to_table(
    responses: DataFrame, keys: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode valid responses into one row per record, with `keep_cols` followed by one string column per key.

    Missing keys and JSON nulls become null; numbers, booleans, arrays and objects keep their original JSON text.
    Spark preserves that text only when reading JSON from files, so the bodies are staged in scratch storage.
    """
    spark = responses.sparkSession
    key_groups = _split_case_conflicts(keys)
    path = scratch_path(spark, "bodies")
    bodies = [concat(lit(f',"{name}":'), "body") for name in key_groups]
    document = concat(lit('{"kept":'), to_json(struct(*keep_cols)), *bodies, lit("}"))
    responses.select(document).write.text(path, lineSep=_BODY_SEPARATOR)

    fields = [
        StructField(name, ArrayType(build_string_schema(*group)))
        for name, group in key_groups.items()
    ]
    schema = StructType(
        [StructField("kept", responses.select(*keep_cols).schema), *fields]
    )
    documents = spark.read.options(**STRICT_JSON).json(
        path, schema, lineSep=_BODY_SEPARATOR, mode="FAILFAST"
    )
    records = documents.select("kept", inline(arrays_zip(*key_groups))).select(
        *(f"{name}.*" for name in schema.names)
    )
    return records.toDF(
        *keep_cols,
        *(key_to_column(key) for group in key_groups.values() for key in group),
    )


def parse_response_records(
    responses: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Parse a response log into records with `dataset` and `keys` (default: all), without writing to the lake."""
    pages = materialize(page_outcomes(validate_responses(responses)))
    return records_to_table(
        select_page_responses(responses, pages),
        keys or collect_record_keys(pages),
        ["dataset"],
    )
