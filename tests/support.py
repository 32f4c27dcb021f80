"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from wardlake.datasets import CURSOR_COL, DATASETS, REQUESTS, YEAR_COL, Dataset
from wardlake.sources.stored import StoredTable


def _string_fields(*names: str) -> list[tuple]:
    return [(name, pa.string()) for name in names]


TABLE_SCHEMAS = {
    **{
        f"raw_{dataset.name}": _string_fields(*dataset.columns, YEAR_COL)
        for dataset in DATASETS
    },
    "api_pages": [
        ("response_id", pa.int64()),
        ("dataset", pa.string()),
        ("page_id", pa.int64()),
        ("attempt", pa.int32()),
        ("fetched_at", pa.timestamp("us")),
        ("http_status", pa.int32()),
        ("body", pa.string()),
    ],
    "api_queries": [
        ("page_id", pa.int64()),
        *_string_fields("dataset", "after_cursor", "through_cursor"),
        ("row_offset", pa.int64()),
    ],
    "request_feed": [
        ("feed_id", pa.int64()),
        ("received_at", pa.timestamp("us")),
        *_string_fields(*REQUESTS.columns),
    ],
    "resume_tokens": _string_fields("dataset", "run_year", "last_cursor"),
}


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with the named table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), pa.schema(TABLE_SCHEMAS[table_name]))


def write_data_dir(data_dir: Path, **rows: list[dict]) -> str:
    """Write the given rows to a data directory as Parquet. Unspecified tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, rows.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def create_raw_df(
    spark: SparkSession, dataset: Dataset, rows: Iterable[dict]
) -> DataFrame:
    """Create a raw DataFrame for a dataset. Rows default to extract year 2025 and a fixed cursor."""
    defaults = {YEAR_COL: "2025", CURSOR_COL: "2024-06-01T00:00:00.000"}
    return spark.createDataFrame(
        create_arrow_table(f"raw_{dataset.name}", (defaults | row for row in rows))
    )


def response(
    response_id: int,
    dataset: str,
    page_id: int,
    body: list | str | None,
    status: int | None = 200,
) -> dict:
    """Build a response log row, serializing the body to JSON if it is a list of records."""
    body_text = json.dumps(body) if isinstance(body, list) else body
    return {
        "response_id": response_id,
        "dataset": dataset,
        "page_id": page_id,
        "http_status": status,
        "body": body_text,
    }


def response_log(spark: SparkSession, *responses: dict) -> DataFrame:
    return spark.createDataFrame(create_arrow_table("api_pages", responses))


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_at_commit(folder_suffix: str) -> Iterator[None]:
    """Simulate a crash between the data write and the commit for a table whose path ends with `folder_suffix`."""
    original_commit = StoredTable.commit

    def crash_or_commit(table: StoredTable, *args) -> None:
        if table.folder.path.endswith(folder_suffix):
            raise SimulatedCrash(folder_suffix)
        original_commit(table, *args)

    with patch.object(StoredTable, "commit", crash_or_commit), pytest.raises(
        Exception, match=folder_suffix
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement against a data directory in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: Sequence) -> list:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return [non_float_reprs, [value for value in row if isinstance(value, float)]]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only the given columns."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b and type(a) is type(b)


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order and float rounding error."""
    actual, expected = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(tuple, rows), key=_sort_key)
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert df.columns == expected_columns
    assert_rows(df, expected_rows)
