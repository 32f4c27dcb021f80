"""Test length buckets against exhaustive search and check that batches fit the token budget."""

from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from wardlake.llm.packing import (
    BATCH_TOKENS,
    NUM_BUCKETS,
    find_optimal_boundaries,
    plan_batches,
    split_sequences,
)
from wardlake.llm.queries import batch_plan


def padded_size(histogram, boundaries):
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


def assert_valid_batches(rows, num_buckets, token_budget):
    boundaries = find_optimal_boundaries(
        Counter(row.n_tokens for row in rows if row.n_tokens), num_buckets
    )
    batches = defaultdict(list)
    for row in rows:
        if row.n_tokens:
            assert (
                row.padded_length
                == boundaries[row.bucket]
                == padded_size({row.n_tokens: 1}, boundaries)
            )
            batches[row.batch_id].append(row)
        else:
            assert (row.bucket, row.padded_length, row.batch_id, row.batch_slot) == (
                None,
            ) * 4
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for batch in batches.values():
        (length,) = {row.padded_length for row in batch}
        assert len(batch) * length <= token_budget and sorted(
            row.batch_slot for row in batch
        ) == list(range(len(batch)))
        partial_batch_counts[length] += (len(batch) + 1) * length <= token_budget
    assert max(partial_batch_counts.values()) <= 1


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 11),
)
def test_bucket_boundaries_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    boundaries = find_optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*candidate, max_length]) for candidate in candidates
    )


def test_edge_case_texts_are_split_and_packed_losslessly(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f" \n{generate_text(0, 20_000)}\n",
        *(generate_text(i, i * 7) for i in range(60)),
        generate_text(1, 100),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(-1, "again and again")] * 30]
    packed_df = plan_batches(
        split_sequences(with_conflicting_columns(documents(spark, rows)), 100), 4, 250
    )
    sequences = sorted(packed_df.collect(), key=lambda row: row.piece)
    assert_valid_batches(sequences, 4, 250)
    assert all(row.n_tokens == len(split_words(row.text)) <= 100 for row in sequences)
    assert sum(row.n_tokens for row in sequences) == sum(
        len(split_words(text)) for _, text in rows
    )
    for doc_id, text in enumerate(texts):
        doc_chunks = [row.text for row in sequences if row.doc_id == doc_id]
        assert "".join(doc_chunks) == text if text else doc_chunks == [text]
    assert_conflicting_columns_preserved(packed_df)


def test_splits_token_id_arrays(spark):
    rows = [(1, [1, 2, 3, 4, 5]), (2, []), (3, None), (4, [7, None])]
    sequences = split_sequences(
        create_df(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int32())), 2, "ids"
    )
    unsplit_rows = [(2, [], 0, 0), (3, None, 0, 0), (4, [7, None], 0, 2)]
    assert_rows(
        sequences, [(1, [1, 2], 0, 2), (1, [3, 4], 1, 2), (1, [5], 2, 1), *unsplit_rows]
    )


def test_batch_plan_preserves_total_word_count(spark, tiny_dir):
    rows = batch_plan(spark, tiny_dir).collect()
    assert_valid_batches(rows, NUM_BUCKETS, BATCH_TOKENS)
    texts = read_parquet_rows(tiny_dir, "documents", "text")
    assert sum(row.n_tokens for row in rows) == sum(
        len(split_words(text)) for (text,) in texts
    )


def test_handles_empty_input_and_rejects_oversized_sequences(spark):
    assert plan_batches(split_sequences(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="longer than a batch"):
        plan_batches(split_sequences(documents(spark, [(1, "a b c")])), batch_tokens=2)
