"""Near-duplicate document detection using SimHash fingerprints, pigeonring search and connected components.

The search shuffles only fingerprints. They are deduplicated first, and each task emits only a spanning forest of the
edges it finds, so the number of rows grows linearly with the size of a duplicate group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wardlake.llm.frames import to_utf8_bytes, unique_column_names
from wardlake.llm.pigeonring import FINGERPRINT_BITS, Ring, find_component_roots
from wardlake.operators.graph import connected_components
from wardlake.operators.lookup import LookupTable
from wardlake.sources.scratch import materialize, materialize_measured

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

FINGERPRINTS_PER_CELL = 25_000
"""Target number of fingerprints that a task searches at once. Cells several times larger are split into tiles."""

_MAX_SHINGLES_PER_CHUNK = 1 << 15


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _MAX_SHINGLES_PER_CHUNK), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: a bit is set if over half the XXH64 hashes of its word shingles have it set.

    ASCII letters are lowercased. A text with too few words is a single shingle; null text or text with no words gives 0.
    """

    @arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
                pa.int64(),
            )

    return simhash(to_utf8_bytes(text))


def _search_tile(tile: pa.Table, ring: Ring) -> pa.Table:
    start = tile["start"][0].as_py()
    fingerprints = tile["fingerprint"].to_numpy()
    rotated, indices = np.unique(
        ring.turn(fingerprints.view(np.uint64), start), return_index=True
    )
    fingerprints = fingerprints[indices]
    roots = fingerprints[find_component_roots(rotated, ring, start)]
    return pa.table({"a": fingerprints, "b": roots}).filter(fingerprints != roots)


def partition_into_tiles(
    fingerprints: DataFrame, num_fingerprints: int, ring: Ring, cell_size: int
) -> DataFrame:
    """Assign distinct fingerprints to tiles (`start`, `cell`, `tile`) so that every matching pair shares a tile.

    For each start segment, fingerprints are hash-partitioned into cells by their two-segment chain, once per wildcard
    mask. With default settings this produces 5 rows per fingerprint for up to 100 million fingerprints, and 15 at
    20 billion. A cell that is still oversized is split into parts, with one tile for each pair of parts.
    """
    num_cells = num_fingerprints // cell_size + 1

    def build_cell_keys(start: int) -> Iterator[Column]:
        shift = ring.edge(start)
        wildcards = ring.wildcards(start, num_cells)
        rotated = shiftleft("fingerprint", shift).bitwiseOR(
            shiftrightunsigned("fingerprint", -shift % FINGERPRINT_BITS)
        )
        chain = shiftrightunsigned(
            rotated, FINGERPRINT_BITS - ring.chain_bits(start, 2)
        )
        for wildcard in wildcards:
            cell = pmod(
                xxhash64(chain.bitwiseOR(wildcard)), lit(num_cells * len(wildcards))
            )
            yield struct(lit(start).alias("start"), cell.alias("cell"))

    cell_keys = array(
        *(key for start in range(ring.segments) for key in build_cell_keys(start))
    )
    partitioned_df = fingerprints.select("fingerprint", inline(cell_keys))
    part_counts_df = partitioned_df.groupBy("start", "cell").agg(
        ceil(count("*") / (2 * cell_size)).alias("parts")
    )
    return (
        LookupTable(part_counts_df.filter("parts > 2"), ["start", "cell"])
        .join(partitioned_df, stored=True)
        .fillna(1, ["parts"])
        .withColumn("part", pmod(xxhash64("fingerprint"), "parts"))
        .withColumn("other", expr("explode(sequence(0L, parts - 1))"))
        .filter("parts = 1 OR part <> other")
        .withColumn(
            "tile", least("part", "other") * col("parts") + greatest("part", "other")
        )
        .select("start", "cell", "tile", "fingerprint")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    max_bits: int = MAX_BITS,
    cell_size: int = FINGERPRINTS_PER_CELL,
) -> DataFrame:
    """Build edges (`a`, `b`) spanning the components formed by distinct fingerprints that match within `max_bits`."""
    if not 0 <= max_bits < FINGERPRINT_BITS:
        raise ValueError(f"max_bits must be from 0 to {FINGERPRINT_BITS - 1}")
    ring = Ring(max_bits)
    tiles = partition_into_tiles(
        fingerprints, num_fingerprints, ring, cell_size
    ).groupBy("start", "cell", "tile")
    return tiles.applyInArrow(lambda tile: _search_tile(tile, ring), "a long, b long")


def _find_components(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Return each distinct `fingerprint` with its row count (`rows`), minimum `id` and `component` label."""
    by_fingerprint = fingerprints.groupBy("fingerprint")
    distinct = materialize_measured(
        by_fingerprint.agg(F.min("id").alias("id"), count("*").alias("rows"))
    )
    edges_df = build_fingerprint_edges(distinct.frame, distinct.rows, max_bits)
    components_df = distinct.frame.join(
        connected_components(edges_df).toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    return materialize(
        components_df.withColumn("component", coalesce("component", "fingerprint"))
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints match within Hamming distance `max_bits`. Texts with no words match like any other. Duplicate rows are
    preserved. Rows with null ids are included, but `component_id` is null only if the component has no other id.
    """
    fingerprints_df = materialize(
        docs.select(id_col, fingerprint(text_col, shingle_words)).toDF(
            "id", "fingerprint"
        )
    )
    components_df = _find_components(fingerprints_df, max_bits)
    component_stats_df = components_df.groupBy("component").agg(
        F.min("id").alias("least"), F.sum("rows").alias("size")
    )
    # Most documents have no near duplicate and use their own id, so the lookup only covers multi-row components.
    duplicates_df = LookupTable(
        component_stats_df.filter("size > 1"), ["component"]
    ).join(components_df, "inner", stored=True)
    labelled_df = LookupTable(
        duplicates_df.select("fingerprint", "least"), ["fingerprint"]
    ).join(fingerprints_df, stored=True)
    return labelled_df.select(
        col("id").alias(id_col),
        "fingerprint",
        coalesce("least", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, with all its columns: the one with the smallest id.

    Null ids sort last, ties on id are broken by text hash, and exact duplicates are reduced to one row.
    """
    key_col, row_num_col = unique_column_names(docs, "key", "place")
    dedup_key = struct(
        col(id_col).isNull().alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("version"),
    )
    fingerprints_df = docs.select(dedup_key, fingerprint(text_col, shingle_words)).toDF(
        "id", "fingerprint"
    )
    canonical_keys_df = (
        _find_components(fingerprints_df, max_bits)
        .groupBy("component")
        .agg(F.min("id").alias(key_col))
    )
    # Spark prunes duplicate rows before the window's shuffle, and the join reuses that partitioning.
    row_num = row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    deduped_df = (
        docs.withColumn(key_col, dedup_key)
        .withColumn(row_num_col, row_num)
        .filter(col(row_num_col) == 1)
    )
    return deduped_df.join(canonical_keys_df.select(key_col), key_col).drop(
        key_col, row_num_col
    )
