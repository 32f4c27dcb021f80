"""Register existing files as tables and views in the session catalog.

All tables are external, so these operations never copy or delete data, and all of them are idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from wardlake.datasets import YEAR_COL, Dataset, build_string_schema
from wardlake.sources.lake import UNBATCHED_FILES, RawLake
from wardlake.sources.stored import merge_schemas

BATCH = "landed_batch"
"""Second partition column of a raw table, identifying the batch that wrote a row within its year."""

_UNBATCHED_LABEL = "loose"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns_ddl(columns: Iterable[StructField]) -> str:
    return StructType(list(columns)).toNullable().toDDL()


def ensure_schema(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_sql_literal(location)}")


def list_table_names(spark: SparkSession, schema: str) -> list[str]:
    """Return the sorted names of the tables and non-temporary views in a schema."""
    return sorted(
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {schema}").collect()
        if not row.isTemporary
    )


def publish_view(
    spark: SparkSession, view: str, table: str, expressions: Iterable[str]
) -> None:
    """Create or replace a view over a table. It is evaluated on every read, so it includes rows that land later."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(expressions)} FROM {table}"
    )


def _get_existing_schema(spark: SparkSession, table: str) -> StructType | None:
    """Return the table's schema, or None if it does not exist. Reject non-external tables to protect managed data."""
    if not spark.catalog.tableExists(table):
        return None
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} exists and is not an external table")
    return spark.table(table).schema


def _create_table(
    spark: SparkSession, table: str, schema: StructType, storage_clauses: str
) -> None:
    spark.sql(
        f"CREATE TABLE {table} ({_columns_ddl(schema)}) USING parquet {storage_clauses}"
    )


def register_files(
    spark: SparkSession, table: str, path: str, schema: StructType
) -> None:
    """Point a table at a Parquet file or directory. The switch is atomic for readers unless the schema changes."""
    location = f"LOCATION {_sql_literal(path)}"
    existing_schema = _get_existing_schema(spark, table)
    if (
        existing_schema is not None
        and existing_schema.simpleString() == schema.simpleString()
    ):
        spark.sql(f"ALTER TABLE {table} SET {location}")
        return
    if existing_schema is not None:
        spark.sql(f"DROP TABLE {table}")
    _create_table(spark, table, schema, location)


def _partition_spec(year: str, batch: str) -> str:
    label = _UNBATCHED_LABEL if batch == UNBATCHED_FILES else batch
    return f"PARTITION ({YEAR_COL} = {_sql_literal(year) if year else 'NULL'}, {BATCH} = {_sql_literal(label)})"


def get_registered_batches(spark: SparkSession, table: str) -> set[tuple[str, str]]:
    """Return a raw table's registered (year, batch) partitions, or an empty set if it is not backed by the lake."""
    if BATCH not in spark.table(table).columns:
        return set()
    partitions = set()
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        year, label = (
            unquote(part.partition("=")[2]) for part in row.partition.split("/")
        )
        partitions.add(
            (
                "" if year == _NULL_PARTITION else year,
                UNBATCHED_FILES if label == _UNBATCHED_LABEL else label,
            )
        )
    return partitions


def register_dataset(lake: RawLake, dataset: Dataset, table: str) -> None:
    """Register a dataset's year directories as one table, merging the declared columns with each year's schema.

    Call again after a load to add new years, batches and columns and to drop replaced batches. Columns are never
    dropped.
    """
    spark = lake.spark
    heads = [(landed, landed.head()) for landed in lake.years(dataset)]
    paths = {
        (landed.year, batch): landed.folder.path_of(batch)
        for landed, head in heads
        for batch in head.batches
    }
    landed_schemas = [head.schema for _, head in heads]
    schema = merge_schemas(
        [
            build_string_schema(*dataset.columns),
            *landed_schemas,
            build_string_schema(YEAR_COL, BATCH),
        ]
    )
    existing_schema = _get_existing_schema(spark, table)
    if existing_schema is None:
        location = _sql_literal(f"{lake.root}/{dataset.name}")
        _create_table(
            spark,
            table,
            schema,
            f"PARTITIONED BY ({YEAR_COL}, {BATCH}) LOCATION {location}",
        )
    elif new_columns := merge_schemas([existing_schema, schema]).fields[
        len(existing_schema) :
    ]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_columns_ddl(new_columns)})")

    registered = (
        set() if existing_schema is None else get_registered_batches(spark, table)
    )
    if stale_partitions := sorted(registered - paths.keys()):
        spark.sql(
            f"ALTER TABLE {table} DROP "
            + ", ".join(_partition_spec(*key) for key in stale_partitions)
        )
    if new_partitions := sorted(paths.keys() - registered):
        clauses = " ".join(
            f"{_partition_spec(*key)} LOCATION {_sql_literal(paths[key])}"
            for key in new_partitions
        )
        spark.sql(f"ALTER TABLE {table} ADD {clauses}")
    elif existing_schema is not None:
        spark.catalog.refreshTable(table)
