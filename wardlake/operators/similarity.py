"""Near-duplicate text detection using the Jaccard similarity of three-character shingles.

Candidates come from MinHash LSH banding (Broder 1997; Indyk and Motwani 1998), which splits a large group into
many small buckets to avoid an all-pairs comparison. A bucket skewed by a common phrase is split
again by prefix filtering (Chaudhuri, Ganti and Kaushik 2006), which loses none of its true pairs. Every
candidate is then scored exactly, so there are no false positives. Recall is 0.996 at a similarity of 0.7
and practically 1 at 0.8.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    row_number,
)

from wardlake.operators.combine import union_by_name
from wardlake.operators.lookup import LookupTable
from wardlake.sources.scratch import materialize, materialize_measured

SHINGLE_LENGTH = 3
NUM_BANDS = 64
HASHES_PER_BAND = 7

CROWDED_BUCKET = 200
"""Buckets with more texts than this are split before candidate pairs are generated."""

MEMBERS_PER_BLOCK = 500
"""Approximate block size for pairing a large group, so that no single task generates all its pairs."""

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _shingle_hashes(scope_col: str, text_col: str) -> str:
    """Build SQL for the distinct 64-bit shingle hashes of a text, salted with its scope."""
    shingles = f"regexp_extract_all({text_col}, '(?s)(?=(.{{{SHINGLE_LENGTH}}})).', 1)"
    return (
        f"array_distinct(transform({shingles}, piece -> xxhash64({scope_col}, piece)))"
    )


def _compute_band_keys(piece_hashes: pa.Array) -> pa.Array:
    """Compute one key per LSH band for each non-empty list of 64-bit hashes. Similar lists tend to share a key."""
    hashes = piece_hashes.flatten().to_numpy().view(np.uint64)
    sizes = piece_hashes.value_lengths().to_numpy()
    offsets = np.cumsum(sizes) - sizes
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(NUM_BANDS, HASHES_PER_BAND), dtype=np.uint64
        )
        | 1
    )
    keys = np.zeros((NUM_BANDS, len(sizes)), dtype=np.uint64)
    for band, band_multipliers in zip(keys, multipliers):
        for multiplier in band_multipliers:
            band += np.minimum.reduceat(hashes * multiplier, offsets)
    return pa.ListArray.from_arrays(
        np.arange(len(sizes) + 1) * NUM_BANDS, keys.T.ravel().view(np.int64)
    )


def _split_by_rare_shingles(
    hot_buckets: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Split oversized buckets by prefix filtering, assigning a text to one sub-bucket for each of its rarest shingles.

    Any two texts that meet the threshold share at least one of these shingles.
    """
    shingles = hot_buckets.join(texts, "text_id").selectExpr(
        "bucket", "text_id", "size(pieces) AS size", "explode(pieces) AS piece"
    )
    frequency_window = Window.partitionBy("bucket", "text_id").orderBy("count", "piece")
    return (
        LookupTable(shingles.groupBy("bucket", "piece").count(), ["bucket", "piece"])
        .join(shingles, "inner")
        .withColumn("rarer", row_number().over(frequency_window) - 1)
        .filter(expr("(size - rarer) / size") >= threshold)
        .selectExpr("text_id", "xxhash64(bucket, piece) AS bucket")
    )


def _generate_bucket_pairs(buckets: DataFrame) -> DataFrame:
    """Self-join materialized buckets into pairs (`a`, `b`). Each pair of blocks has its own join key to avoid skew."""
    block_counts = buckets.groupBy("bucket").agg(
        ceil(count("*") / MEMBERS_PER_BLOCK).alias("blocks")
    )
    blocks = (
        LookupTable(block_counts, ["bucket"])
        .join(buckets, "inner", stored=True)
        .selectExpr(
            "text_id",
            "bucket",
            "pmod(xxhash64(text_id), blocks) AS own",
            "explode(sequence(0L, blocks - 1)) AS other",
        )
    )
    join_keys = ["bucket", "a_block", "b_block"]
    return blocks.toDF("a", *join_keys).join(
        blocks.toDF("b", "bucket", "b_block", "a_block").hint("merge"), join_keys
    )


def _find_candidate_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs of text ids `a` < `b` that share a bucket."""
    band_keys_udf = arrow_udf(_compute_band_keys, "array<bigint>")
    buckets = materialize(
        texts.select("text_id", explode_outer(band_keys_udf("pieces")).alias("bucket"))
    )
    hot_counts = materialize_measured(
        buckets.groupBy("bucket").count().filter(f"count > {CROWDED_BUCKET}")
    )
    pair_dfs = []
    if hot_counts.rows:
        flagged = LookupTable(hot_counts, ["bucket"]).join(buckets, stored=True)
        hot_buckets, buckets = (
            flagged.filter(f"count IS {state}").drop("count")
            for state in ("NOT NULL", "NULL")
        )
        pair_dfs.append(
            _generate_bucket_pairs(
                materialize(_split_by_rare_shingles(hot_buckets, texts, threshold))
            )
        )
    a, b = (buckets.withColumnRenamed("text_id", side) for side in "ab")
    return (
        union_by_name([a.join(b, "bucket"), *pair_dfs])
        .filter("a < b")
        .select("a", "b")
        .distinct()
    )


def find_similar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """Return (`a`, `b`, `similarity`) for pairs of text ids that meet `threshold`, which should be at least 0.7.

    `texts` must have a unique `text_id` and non-empty shingle hashes in `pieces`, and should be materialized.
    """
    pairs = _find_candidate_pairs(texts, threshold)
    for side in "ab":
        pairs = pairs.join(
            texts.selectExpr(f"text_id AS {side}", f"pieces AS {side}_pieces"), side
        )
    return (
        pairs.withColumn("shared", expr("size(array_intersect(a_pieces, b_pieces))"))
        .selectExpr(
            "a",
            "b",
            "shared / (size(a_pieces) + size(b_pieces) - shared) AS similarity",
        )
        .filter(col("similarity") >= threshold)
    )


def find_similar_members(members: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of members with identical or similar `text`, given one row per `scope` and `member`.

    Texts must have at least three characters. Returns `scope`, `member_a` < `member_b` and `similarity`.
    Texts are deduplicated before comparison, and members with identical texts are always paired.
    """
    members = materialize(members)
    distinct_texts = (
        members.groupBy("scope", "text")
        .count()
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS text_id",
            f"ceil(count / {MEMBERS_PER_BLOCK}) AS blocks",
            f"{_shingle_hashes('scope', 'text')} AS pieces",
        )
    )
    texts = LookupTable(distinct_texts, ["scope", "text"])
    member_blocks = (
        texts.join(members, "inner")
        .groupBy("text_id", "scope", expr("pmod(xxhash64(member), blocks) AS block"))
        .agg(collect_list("member").alias("members"))
    )
    exact_matches = texts.rows.filter("count > 1").selectExpr(
        "text_id AS a", "text_id AS b", "1D AS similarity"
    )
    pairs = find_similar_texts(texts.rows.select("text_id", "pieces"), threshold).union(
        exact_matches
    )
    for side in "ab":
        blocks = texts.rows.selectExpr(
            f"text_id AS {side}", f"explode(sequence(0L, blocks - 1)) AS {side}_block"
        )
        pairs = pairs.join(blocks, side)
    return (
        pairs.join(
            member_blocks.toDF("a", "scope", "a_block", "a_members"), ["a", "a_block"]
        )
        .join(
            member_blocks.drop("scope").toDF("b", "b_block", "b_members"),
            ["b", "b_block"],
        )
        .selectExpr(
            "scope",
            "similarity",
            "a = b AS same_text",
            "b_members",
            "explode(a_members) AS one",
        )
        .selectExpr(
            "scope", "similarity", "same_text", "one", "explode(b_members) AS other"
        )
        .filter("NOT same_text OR one < other")
        .selectExpr(
            "scope",
            "least(one, other) AS member_a",
            "greatest(one, other) AS member_b",
            "similarity",
        )
    )
