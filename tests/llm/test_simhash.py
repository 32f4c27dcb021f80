"""Test SimHash fingerprints, pigeonring search and connected components against brute-force implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    create_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows
from wardlake.llm.pigeonring import Ring, find_close_pairs
from wardlake.llm.queries import simhash_components
from wardlake.llm.simhash import (
    partition_into_tiles,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
)


def reference_fingerprint(text):
    words = split_words(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def brute_force_edges(fingerprints, max_bits):
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_bits
    }


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def expected_components(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_connected_components(
        fingerprints, brute_force_edges(fingerprints, 4)
    )
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in components[fp] and other_id
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


def generate_clustered_fingerprints(count):
    """Generate fingerprints by flipping a few bits of earlier ones, producing long chains and near misses."""
    rng = random.Random(5)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    return set(fingerprints)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4, 9])
def test_pigeonring_search_over_all_start_segments_matches_brute_force(
    max_bits, monkeypatch
):
    monkeypatch.setattr("wardlake.llm.pigeonring.PAIRS_AT_ONCE", 50)
    fingerprints = generate_clustered_fingerprints(500)
    ring = Ring(max_bits)
    pairs = set()
    for start in range(ring.segments):
        shift = ring.edge(start)
        rotated, original = zip(
            *sorted(
                ((fp << shift | fp >> 64 - shift) % 2**64, fp) for fp in fingerprints
            )
        )
        for left_indices, right_indices in find_close_pairs(
            np.array(rotated, np.uint64), ring, start
        ):
            pairs |= {
                tuple(sorted((original[i], original[j])))
                for i, j in zip(left_indices, right_indices)
            }
    assert pairs == brute_force_edges(fingerprints, max_bits)


def assert_components_match_brute_force(
    spark, fingerprints, count, max_bits, cell_size
):
    signed_df = create_df(
        spark, [(fp - (fp >> 63 << 64),) for fp in fingerprints], fingerprint=pa.int64()
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in build_fingerprint_edges(
            signed_df, count, max_bits, cell_size
        ).collect()
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_edges(fingerprints, max_bits)
    )


def test_tiling_oversized_cells_preserves_components(spark):
    fingerprints = generate_clustered_fingerprints(300)
    assert_components_match_brute_force(
        spark, fingerprints, len(fingerprints), max_bits=4, cell_size=5
    )


def test_skewed_fingerprints_are_partitioned_into_small_tiles(spark, like_a_cluster):
    fingerprints = {0x0F0F * i % 2**24 for i in range(120)}
    skewed_df = create_df(spark, [(fp,) for fp in fingerprints], fingerprint=pa.int64())
    tile_sizes = (
        partition_into_tiles(skewed_df, len(fingerprints), Ring(4), cell_size=5)
        .groupBy("start", "cell", "tile")
        .count()
    )
    assert max(row["count"] for row in tile_sizes.collect()) < len(fingerprints) / 3
    assert_components_match_brute_force(
        spark, fingerprints, len(fingerprints), max_bits=4, cell_size=5
    )


@pytest.mark.parametrize(
    ("count", "max_bits"), [(10**9, 4), (10**13, 4), (10**9, 9), (10**16, 1)]
)
def test_large_corpus_partitioning_preserves_components(spark, count, max_bits):
    assert_components_match_brute_force(
        spark, generate_clustered_fingerprints(40), count, max_bits, cell_size=25_000
    )


def test_row_replication_is_bounded_when_cells_outnumber_segment_values(spark):
    uniform_df = spark.range(300_000).selectExpr("xxhash64(id) AS fingerprint")
    assert (
        partition_into_tiles(uniform_df, 300_000, Ring(4), cell_size=3).count()
        < 11 * 300_000
    )


def test_edge_case_rows_match_brute_force(spark):
    long_text = generate_text("long", 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "One",
        "ÄB",
        "äb",
        "a b c d",
        "a b c d e",
        long_text,
        f"{long_text} more",
        long_text.upper(),
        generate_text(1, 50),
    ]
    rows = [*enumerate(texts, 1), (3, texts[2]), (None, "one"), (None, "nameless")]
    actual = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_rows(
        [(doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual],
        expected_components(rows),
    )


def test_simhash_components_match_brute_force(spark, tiny_dir):
    rows = [
        (doc_id + 1, text)
        for doc_id, text in read_parquet_rows(tiny_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id - 1, f"{fp:016x}", component_id - 1)
        for doc_id, fp, component_id in expected_components(rows)
    ]
    assert_rows(simhash_components(spark, tiny_dir), expected)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 30)
    rows = [
        (None, text),
        (5, f"{text} more"),
        (6, text),
        (5, other_text),
        (5, other_text),
        (None, "x"),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(5, f"{text} more"), (5, other_text), (None, "x"), (8, None)],
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
