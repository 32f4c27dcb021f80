"""Test the backtracking BPE encoder and the decoder against sequential merging and the `tokenizers` library."""

import hashlib
import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_rows
from wardlake.llm.bpe import Bpe, WordEncoder
from wardlake.llm.queries import TOKENIZER_FILE, token_digests


def path_of(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def apply_merges_sequentially(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index([*pair]), i)
        for i, pair in enumerate(pairwise(tokens))
        if [*pair] in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = ["".join(tokens[i : i + 2])]
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_encoder_matches_sequential_merging_on_random_merge_tables(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 25:
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in tokens and len(left + right) <= 5:
            merges.append([left, right])
            tokens.append(left + right)
    encoder = WordEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, ""
    )
    words = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(100)]
    for word, ids in zip(
        words, encoder.encode(pa.array(words)).to_pylist(), strict=True
    ):
        assert [tokens[token_id] for token_id in ids] == apply_merges_sequentially(
            word, merges
        )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_texts_match_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr("wardlake.llm.bpe.PAIR_SLOTS", 1009)
    monkeypatch.setattr("wardlake.llm.bpe._TEXT_BYTES_AT_ONCE", 5000)
    rng = random.Random(2)
    characters = [chr(code) for code in (*range(0x3100), *range(0x1F300, 0x1F700))] + [
        " ",
        "e",
        "'",
    ] * 1500
    texts = [
        *EDGE_CASE_TEXTS,
        "It's<|endoftext|>they'LL <|ENDOFTEXT|> <|startoftext|><|endoftext|> !'s 1234 é ́a ΟΔΟΣ \x85x",
        "a" * 30_001,
        "-=" * 5000,
        "</w> w</w>",
        generate_text(1, 20_000),
        *("".join(rng.choices(characters, k=300)) for _ in range(60)),
        *(f"a{chr(code)}b {chr(code) * 2}'S 1{chr(code)}!" for code in range(0x260)),
    ] * 2
    bpe = Bpe(spark, path_of(name))
    reference = Tokenizer.from_file(path_of(name))
    encoded_df = documents(spark, enumerate(texts)).select(
        "doc_id", bpe.encode("text").alias("ids")
    )
    encodings = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected = [
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(encodings)
    ]
    assert_rows(encoded_df.withColumn("decoded", bpe.decode("ids")), expected)
    if name != TOKENIZER_FILE:
        assert [decoded for *_, decoded in expected] == [text or "" for text in texts]


def test_decode_skips_unknown_ids_and_handles_empty_input(spark):
    bpe = Bpe(spark, path_of(TOKENIZER_FILE))
    sequences = create_df(
        spark, [(None,), ([],), ([None, 0, -4, 10**6, 1],)], ids=pa.list_(pa.int32())
    )
    assert_rows(sequences.select(bpe.decode("ids")), [("",), ("",), ('! "',)])
    assert documents(spark, []).select(bpe.decode(bpe.encode("text"))).collect() == []


def test_token_digests_match_reference_tokenizer(spark, tiny_dir):
    reference = Tokenizer.from_file(path_of(TOKENIZER_FILE))
    expected = []
    for doc_id, text in read_parquet_rows(tiny_dir, "documents", "doc_id", "text"):
        ids = reference.encode(text, add_special_tokens=False).ids
        digest_inputs = (
            " ".join(map(str, ids)),
            reference.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(value.encode()).hexdigest()
                    for value in digest_inputs
                ),
            )
        )
    assert_rows(token_digests(spark, tiny_dir), expected)
