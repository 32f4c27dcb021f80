"""Exact top-k search by inner product over a forest of M-trees.

Vectors are hash-partitioned by id into evenly sized, bounded trees regardless of their values, and the tree pages are
materialized as a table. Each (query block, tree) pair is searched in one task, which emits only the top `k` per query.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from wardlake.llm.mtree import LEAF_ENTRIES, Page, BestFirstSearch, build_pages
from wardlake.operators.ranking import latest_per_key, top_per_group
from wardlake.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_measured,
)

VECTORS_PER_TREE = 16_384
QUERIES_PER_BLOCK = 4096

COMPONENTS_PER_TASK = 1 << 22
"""Approximate limit on vector components per tree or query block, so higher dimensions mean fewer vectors in each."""


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str, number_type: str
) -> MaterializedResult:
    """Materialize one finite vector per id and record the maximum dimension as `width`."""
    typed_df = df.select(
        col(id_col).cast("bigint"), col(vector_col).cast(f"array<{number_type}>")
    )
    is_finite = forall(
        "vector", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    valid_df = typed_df.toDF("id", "vector").filter(col("id").isNotNull() & is_finite)
    return materialize_measured(
        latest_per_key(valid_df, ["id"], ["vector"]), width=F.max(size("vector"))
    )


def _is_integral(df: DataFrame, vector_col: str) -> bool:
    return isinstance(
        df.select(vector_col).schema[0].dataType.elementType, IntegralType
    )


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padded or truncated to `width`. Extra components would only multiply zeros."""
    vectors = table["vector"].combine_chunks()
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    has_value = np.arange(lengths.max(initial=width)) < lengths[:, None]
    matrix = np.zeros(has_value.shape, values.dtype)
    matrix[has_value] = values
    return matrix[:, :width]


def _num_splits(num_rows: int, width: int, max_rows: int) -> int:
    """Return the number of trees or query blocks to partition the vectors into."""
    return max(num_rows // max_rows, num_rows * width // COMPONENTS_PER_TASK) + 1


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))


@dataclass(frozen=True)
class VectorIndex:
    """An M-tree forest stored as one row per page: `tree`, `page` and one array per field of the page's entries."""

    pages: DataFrame
    trees: int
    width: int
    number_type: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        tree_vectors: int = VECTORS_PER_TREE,
        leaf_entries: int = LEAF_ENTRIES,
    ) -> VectorIndex:
        """Index every row that has an integer id and a vector without null or non-finite components.

        For duplicate ids, the greatest vector is kept. Shorter vectors, including empty ones, are zero-padded.
        Integer vectors give exact integer scores, as long as those fit in 64 bits.
        """
        number_type = "bigint" if _is_integral(vectors, vector_col) else "double"
        prepared = _prepare_vectors(vectors, id_col, vector_col, number_type)
        width = prepared.measures["width"] or 0
        num_trees = _num_splits(prepared.rows, width, tree_vectors)

        def build_tree(table: pa.Table) -> pa.Table:
            table = table.sort_by("id")
            pages = list(
                build_pages(
                    table["id"].to_numpy(), _to_matrix(table, width), leaf_entries
                )
            )
            entries = {
                name: [array.ravel() for array in values]
                for name, values in zip(Page._fields, zip(*pages))
            }
            return pa.table(
                {
                    "tree": pa.repeat(table["tree"][0], len(pages)),
                    "page": np.arange(len(pages)),
                    **entries,
                }
            )

        schema = (
            f"tree bigint, page bigint, ids array<bigint>, vectors array<{number_type}>, lifts array<double>,"
            " parent_distances array<double>, radii array<double>, children array<bigint>"
        )
        partitioned_df = prepared.frame.withColumn(
            "tree", pmod(xxhash64("id"), lit(num_trees))
        )
        return cls(
            materialize(
                partitioned_df.groupBy("tree").applyInArrow(build_tree, schema)
            ),
            num_trees,
            width,
            number_type,
        )

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        exclude_self: bool = True,
        block_queries: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return up to `k` best matches by inner product per query: `query_id`, 1-based `rank`, `vec_id`, `score`.

        Ties go to the smaller id. Queries are filtered, deduplicated and padded in the same way as the indexed rows.
        """
        if k < 1:
            raise ValueError("k must be 1 or more")
        if self.number_type == "bigint" and not _is_integral(queries, vector_col):
            raise ValueError("an index of integer vectors takes integer queries")
        prepared = _prepare_vectors(queries, id_col, vector_col, self.number_type)
        num_blocks = _num_splits(prepared.rows, self.width, block_queries)
        width = self.width
        score_type = pa.int64() if self.number_type == "bigint" else pa.float64()
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
        )

        def search_tree(page_table: pa.Table, query_table: pa.Table) -> pa.Table:
            if not len(page_table) or not len(query_table):
                return schema.empty_table()
            fields = page_table.sort_by("page").select(Page._fields).columns
            pages = [
                Page(*(cell.values.to_numpy() for cell in row)) for row in zip(*fields)
            ]
            pages = [
                page._replace(vectors=page.vectors.reshape(len(page.ids), width))
                for page in pages
            ]
            query_ids = query_table["id"].to_numpy()
            matches = BestFirstSearch(
                pages,
                _to_matrix(query_table, width),
                query_ids if exclude_self else None,
                k,
            )
            results = [
                np.repeat(query_ids, k),
                matches.ids.ravel(),
                matches.scores.ravel(),
            ]
            return pa.table(results, schema=schema).filter(matches.filled.ravel())

        grouped_pages = self.pages.withColumn(
            "block", _explode_range(num_blocks)
        ).groupBy("tree", "block")
        query_blocks_df = prepared.frame.withColumn(
            "block", pmod(xxhash64("id"), lit(num_blocks))
        )
        candidates_df = grouped_pages.cogroup(
            query_blocks_df.withColumn("tree", _explode_range(self.trees)).groupBy(
                "tree", "block"
            )
        ).applyInArrow(
            search_tree, f"query_id bigint, vec_id bigint, score {self.number_type}"
        )
        top_k_df = top_per_group(
            candidates_df, ["query_id"], [desc("score"), "vec_id"], k
        )
        return top_k_df.select(
            "query_id", col("place").alias("rank"), "vec_id", "score"
        )
