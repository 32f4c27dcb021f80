"""Batch sequences with minimal padding, using optimal length buckets and a token budget per batch."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from wardlake.llm.frames import (
    WORD_PATTERN,
    unique_column_names,
    add_group_row_numbers,
    settle,
)

MAX_LENGTH = 2048
NUM_BUCKETS = 16
BATCH_TOKENS = 32_768


def find_optimal_boundaries(
    histogram: Mapping[int, int], num_buckets: int
) -> list[int]:
    """Return the padded lengths of at most `num_buckets` buckets that minimize padding for a length histogram.

    Uses dynamic programming: `cost[k, end]` is the minimum padded size of the first `end` lengths in `k` buckets.
    The last bucket starts at an earlier length and pads its sequences to its longest. Ties go to the earlier start.
    """
    if num_buckets < 1:
        raise ValueError("there must be at least one bucket")
    lengths = sorted(histogram)
    num_buckets = min(num_buckets, len(lengths))
    cumulative_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.int64
    )
    cost = np.full((num_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    best_start = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        best_start[1:, end], cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)

    boundaries, end = [], len(lengths)
    for k in range(num_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = best_start[k, end]
    return boundaries[::-1]


def split_sequences(
    docs: DataFrame, max_length: int = MAX_LENGTH, content_col: str = "text"
) -> DataFrame:
    """Split the content into one row per sequence of at most `max_length` tokens, adding `piece` and `n_tokens`.

    The content is an array of token ids, or text tokenized into words. Pieces are numbered from 0 and concatenate
    back to the original content. Content that is null or has no tokens yields one piece with zero tokens.
    """
    content = col(content_col)
    piece_col, chunk_col = unique_column_names(docs, "piece", "part")
    if isinstance(docs.select(content).schema[0].dataType, ArrayType):
        starts = sequence(
            lit(1), greatest(array_size(content), lit(1)), lit(max_length)
        )
        chunks = transform(starts, lambda start: F.slice(content, start, max_length))
        length = array_size(chunk_col)
    else:
        sequence_pattern = rf"\s*+(?>\S++\s*+){{1,{max_length}}}+|\A\s*+\z"
        chunks = coalesce(
            regexp_extract_all(content, lit(sequence_pattern), 0), array(content)
        )
        length = regexp_count(chunk_col, lit(WORD_PATTERN))
    output_cols = {
        content_col: col(chunk_col),
        "piece": col(piece_col),
        "n_tokens": coalesce(length, lit(0)),
    }
    return (
        docs.select("*", posexplode(chunks).alias(piece_col, chunk_col))
        .withColumns(output_cols)
        .drop(piece_col, chunk_col)
    )


def plan_batches(
    sequences: DataFrame,
    num_buckets: int = NUM_BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add `bucket`, `padded_length`, `batch_id` and `batch_slot` to the output of `split_sequences`.

    Each batch holds as many padded sequences from one bucket as fit in `batch_tokens`; only a bucket's last batch
    may be partial. Batch ids are consecutive from 0. Sequences are ordered within their bucket by a hash of id and
    piece, and duplicate rows each get a slot. Sequences with no tokens are kept, with null in all four columns.
    Only the histogram is collected to the driver, and it has at most `batch_tokens` rows.
    """
    sequences = settle(sequences)
    length = col("n_tokens")
    length_counts = (
        sequences.filter(length > 0)
        .groupBy(least(length, lit(batch_tokens + 1)))
        .count()
    )
    histogram = dict(map(tuple, length_counts.collect()))
    if batch_tokens + 1 in histogram:
        raise ValueError(
            f"{histogram[batch_tokens + 1]} sequences are longer than a batch of {batch_tokens} tokens"
        )
    boundaries = np.array(find_optimal_boundaries(histogram, num_buckets), np.int64)
    bucket_sizes = np.zeros_like(boundaries)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        np.fromiter(histogram.values(), np.int64),
    )
    batch_counts = -(-bucket_sizes // (batch_tokens // boundaries))
    padded_lengths = lit(boundaries.tolist()).cast("array<int>")
    batch_offsets = lit((np.cumsum(batch_counts) - batch_counts).tolist()).cast(
        "array<bigint>"
    )

    (row_number_col,) = unique_column_names(sequences, "number")
    bucket = when(
        length > 0, size(F.filter(padded_lengths, lambda boundary: boundary < length))
    )
    sort_keys = [xxhash64(id_col, "piece"), id_col, "piece"]
    numbered = add_group_row_numbers(
        sequences.withColumn("bucket", bucket), "bucket", sort_keys, row_number_col
    )
    padded_length = get(padded_lengths, "bucket")
    batch_size = call_function("div", lit(batch_tokens), padded_length)
    return numbered.withColumns(
        {
            "padded_length": padded_length,
            "batch_id": get(batch_offsets, "bucket")
            + call_function("div", col(row_number_col), batch_size),
            "batch_slot": (col(row_number_col) % batch_size).cast("int"),
        }
    ).drop(row_number_col)
