"""Test data and helpers for the corpus operators. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ka lo mi ren tu sa vek dor il na ösh qué".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "ÄÖ Σς İ x\x00y\x1c 😀",
    "a\x0bb\x0cc\rd e",
)

CONFLICTING_COLUMNS = (
    "id version row key place part shift origin fields results host tree label draw features size count spans"
    " _id _version _spans _key _place _part _piece _origin _shift _fields _results _host _tree _number _repeats"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words):
    """Generate random words of two to four syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def create_df(spark, rows, **column_types):
    """Create a multi-partition DataFrame from tuples and Arrow column types."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table).repartition(3)


def documents(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' temporary columns."""
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(df, *overwritten_cols):
    preserved_cols = [
        name for name in CONFLICTING_COLUMNS if name not in overwritten_cols
    ]
    assert len(set(df.columns)) == len(df.columns)
    assert {tuple(row) for row in df.select(*preserved_cols).collect()} == {
        ("mine",) * len(preserved_cols)
    }


def read_parquet_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(data_dir, table, sql):
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return connection.sql(sql).fetchall()
