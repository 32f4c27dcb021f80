"""Test suffix sorting and passage deduplication against brute-force implementations."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows
from wardlake.llm import passages
from wardlake.llm.passages import find_repeats, remove_repeats
from wardlake.llm.queries import repeated_passages
from wardlake.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter


def reference_repeat_masks(rows, width):
    """Return a mask per document that flags each byte covered by a previously seen `width`-byte window."""
    seen, masks = set(), {}
    for doc_id, text in sorted(set(rows)):
        data = (text or "").encode()
        masks[doc_id] = mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
    return masks


def mask_to_spans(mask):
    runs = [
        list(offsets)
        for flag, offsets in groupby(range(len(mask)), mask.__getitem__)
        if flag
    ]
    return [(offsets[0], offsets[-1] + 1) for offsets in runs]


def assert_spans(repeats_df, rows, width):
    masks = reference_repeat_masks(rows, width)
    actual = [(row.doc_id, list(map(tuple, row.spans))) for row in repeats_df.collect()]
    assert sorted(actual) == sorted(
        (doc_id, mask_to_spans(masks[doc_id])) for doc_id, _ in rows
    )


def make_edge_case_corpus():
    passage = generate_text("passage", 60)
    phrase = generate_text("phrase", 6)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 20)} {passage} {generate_text(-seed, 5)}"
            for seed in range(1, 12)
        ),
        *(
            f"{generate_text(seed, 9)} {phrase} {generate_text(seed % 7, 9)}"
            for seed in range(20, 90)
        ),
        *[generate_text("copy", 80)] * 40,
        *("a" * length for length in (99, 100, 101, 5000)),
        "xy" * 52,
        "\x00" * 300,
        passage[:70],
        passage[70:140],
        f"{generate_text('long', 25_000)} {passage}",
        generate_text("long", 12_000),
    ]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts, -5))


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 45, b"\0" * 70]),
        min_size=1,
        max_size=25,
    )
)
def test_concatenated_buckets_equal_suffix_array(fragments):
    text = b"".join(fragments)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), size=16
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize(("width", "crowded"), [(100, 4096), (100, 3), (9, 20)])
def test_spans_match_brute_force(spark, monkeypatch, width, crowded):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 30_000)
    rows = make_edge_case_corpus()
    rows += rows[::4]
    assert_spans(
        find_repeats(documents(spark, rows), width, crowded=crowded), rows, width
    )


def test_repeated_passages_match_brute_force(spark, tiny_dir):
    rows = read_parquet_rows(tiny_dir, "documents", "doc_id", "text")
    masks = reference_repeat_masks(rows, 100)
    expected = []
    for doc_id, text in rows:
        mask = masks[doc_id]
        deduped_bytes = bytes(
            byte for byte, flag in zip(text.encode(), mask) if not flag
        )
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                len(mask_to_spans(mask)),
                hashlib.sha256(deduped_bytes).hexdigest(),
            )
        )
    assert_rows(repeated_passages(spark, tiny_dir), expected)


def test_remove_repeats_preserves_utf8_boundaries_and_columns(spark):
    passage = generate_text(1, 30)
    # The two texts share the last byte of the character before the passage and three bytes of the one after it.
    rows = [
        (None, f"é{passage}😀"),
        (1, f"<ũ{passage}😁>"),
        (2, passage),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = remove_repeats(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [rows[0], (1, "<>"), (2, ""), (3, None), (4, "")],
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_shared_passage_is_kept_once_for_duplicate_doc_ids(spark):
    passage = generate_text(1, 30)
    deduped_df = remove_repeats(
        documents(spark, [(7, f"{passage}!"), (7, f"{passage}?")])
    )
    assert sorted(len(row.text) for row in deduped_df.collect()) == [
        1,
        len(passage) + 1,
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
