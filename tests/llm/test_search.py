"""Test M-tree search against brute force and check its pruning efficiency."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_df, run_sql, with_conflicting_columns
from tests.support import assert_rows
from wardlake.llm.mtree import BestFirstSearch, build_pages
from wardlake.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from wardlake.llm.search import VectorIndex


def brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


def create_vectors_df(spark, rows, element_type=pa.int64()):
    return create_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(element_type))


def generate_clustered_vectors(count, dim):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(40, dim))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(40, size=count)] + rng.normal(0, 10, (count, dim))
    ).astype(np.int64)


def test_pages_store_correct_parent_distances_and_covering_radii():
    vectors = generate_clustered_vectors(900, 5)
    pages = list(build_pages(np.arange(900), vectors, leaf_entries=8))

    def validate_and_collect_points(page_id, parent=None):
        page = pages[page_id]
        points = np.column_stack([page.vectors, page.lifts])
        if parent is not None:
            assert np.allclose(
                page.parent_distances, np.linalg.norm(points - parent, axis=1)
            )
        subtrees = [
            validate_and_collect_points(child, pivot)
            for child, pivot in zip(page.children, points)
        ]
        assert np.allclose(
            page.radii,
            [
                np.linalg.norm(subtree - pivot, axis=1).max()
                for subtree, pivot in zip(subtrees, points)
            ],
        )
        return np.concatenate(subtrees or [points])

    assert sorted(validate_and_collect_points(0)[:, :-1].tolist()) == sorted(
        vectors.tolist()
    )


def test_pruning_skips_most_dot_products_on_clustered_vectors():
    vectors = generate_clustered_vectors(8000, 16)
    search = BestFirstSearch(
        list(build_pages(np.arange(8000), vectors, leaf_entries=32)),
        vectors[:50],
        None,
        5,
    )
    assert (
        search.ids.tolist()
        == np.argsort(-vectors[:50] @ vectors.T, kind="stable")[:, :5].tolist()
    )
    assert search.computed < 0.2 * 50 * 8000


@pytest.mark.parametrize("scale", [1, 400_000_001])
def test_ties_and_duplicates_across_trees_match_brute_force(spark, scale):
    base_vectors = np.random.default_rng(1).integers(-2, 3, (400, 4))
    base_vectors[::3] = base_vectors[0]
    rows = list(enumerate((base_vectors * scale).tolist(), -7))
    index = VectorIndex.build(
        create_vectors_df(spark, rows + rows[:9]), tree_vectors=150, leaf_entries=6
    )
    assert_rows(
        index.top_k(create_vectors_df(spark, rows[::10]), 7, block_queries=15),
        brute_force_top_k(rows, rows[::10], 7),
    )


def test_invalid_rows_are_ignored_and_short_vectors_are_padded(spark):
    valid_rows = [
        (1, [1.5, 2.0]),
        (2, [-1.0]),
        (3, [0.0, 0.0]),
        (4, [2.0, 2.0, 9.0]),
        (5, []),
    ]
    invalid_rows = [
        (None, [1.0]),
        (6, None),
        (7, [1.0, None]),
        (8, [float("nan")]),
        (9, [float("-inf")]),
        (1, [1.0, 9.0]),
    ]
    df = with_conflicting_columns(
        create_vectors_df(spark, valid_rows + invalid_rows, pa.float32())
    )
    expected = [
        (*row[:3], float(row[3]))
        for row in brute_force_top_k(valid_rows, valid_rows, 20)
    ]
    assert_rows(VectorIndex.build(df).top_k(df, 20), expected)


def test_empty_index_returns_no_rows(spark):
    assert (
        VectorIndex.build(create_vectors_df(spark, []))
        .top_k(create_vectors_df(spark, [(1, [1])]), 3)
        .collect()
        == []
    )


def test_nearest_vectors_match_reference_sql(spark, tiny_dir):
    assert_rows(
        nearest_vectors(spark, tiny_dir),
        run_sql(tiny_dir, "embeddings", NEAREST_VECTORS_SQL),
    )
