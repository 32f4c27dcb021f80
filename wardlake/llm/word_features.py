"""Feature extraction for the toxicity model: tokenization and hashed word and character n-gram features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wardlake.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)

CHAR_NGRAM_SIZES = (4, 5)
"""Byte lengths of the character n-grams extracted at every position of a word padded with a space on each side."""

MAX_STEM_LENGTH = 14
"""Longer n-grams, up to this length, are extracted only as word prefixes."""

MIN_EVIDENCE = 8
"""Minimum log-likelihood ratio for associating a feature with label 1. About one in 10,000 reaches it by chance."""


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: `tokens` indexes the distinct words in `spellings`; `offsets` marks text boundaries."""

    tokens: np.ndarray
    offsets: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on whitespace. Words are lowercased and space-padded, with punctuation replaced by spaces."""
        word_lists = pc.ascii_split_whitespace(texts)
        raw_words = word_lists.flatten().dictionary_encode()
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(raw_words.dictionary), r"[\pP\pZ[:punct:]]+", " "
        )
        normalized = pc.binary_join_element_wise(
            " ", pc.ascii_trim(cleaned, " "), " ", ""
        ).dictionary_encode()
        tokens = normalized.indices.to_numpy()[raw_words.indices.to_numpy()]
        blank_idx = np.flatnonzero(
            tokens == pc.index(normalized.dictionary, "  ").as_py()
        )
        offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
        return cls(
            np.delete(tokens, blank_idx),
            offsets - np.searchsorted(blank_idx, offsets),
            normalized.dictionary,
        )

    def hashes(self) -> np.ndarray:
        """Return one hash per distinct word."""
        word_bytes = self.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word ids, feature hashes), first for whole words and then for each n-gram length."""
        yield np.arange(len(self.spellings)), self.hashes()
        data, offsets = flatten_bytes(self.spellings)
        word_ids = np.repeat(
            np.arange(len(self.spellings), dtype=np.int32), np.diff(offsets)
        )
        hashes = np.ones(len(data) + 1, np.uint64)
        for length in range(1, MAX_STEM_LENGTH + 1):
            hashes = hashes[:-1]
            hashes *= GOLDEN_RATIO_64
            hashes += data[length - 1 :]
            if length in CHAR_NGRAM_SIZES:
                within_word = word_ids[: len(hashes)] == word_ids[length - 1 :]
                yield word_ids[: len(hashes)][within_word], hashes[within_word]
            elif length > max(CHAR_NGRAM_SIZES):
                long_word_ids = np.flatnonzero(np.diff(offsets) >= length)
                yield long_word_ids, hashes[offsets[long_word_ids]]

    def text_counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each word's document frequency among the texts selected by `text_mask`."""
        counts = np.zeros(len(self.spellings))
        for text_id in np.flatnonzero(text_mask):
            # Fancy-indexed += increments a repeated index only once, so each word counts once per text.
            counts[self.tokens[self.offsets[text_id] : self.offsets[text_id + 1]]] += 1
        return counts


class FeatureIndex:
    """Maps each distinct word to the vocabulary features it contains."""

    def __init__(self, tokenized: TokenizedTexts, vocabulary: np.ndarray):
        matched_word_ids, feature_ids = [], []
        for word_ids, hashes in tokenized.features():
            vocab_idx = (
                pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
            )
            matched_word_ids.append(word_ids[vocab_idx >= 0])
            feature_ids.append(vocab_idx[vocab_idx >= 0])
        matched_word_ids = np.concatenate(matched_word_ids)
        self._features = np.concatenate(feature_ids)[
            np.argsort(matched_word_ids, kind="stable")
        ]
        self._counts = np.bincount(matched_word_ids, minlength=len(tokenized.spellings))
        self._starts = sizes_to_offsets(self._counts)

    def of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' features as parallel arrays of (index into `word_ids`, feature id), ordered by index."""
        counts = self._counts[word_ids]
        return (
            np.repeat(np.arange(len(word_ids)), counts),
            self._features[concat_ranges(self._starts[word_ids], counts)],
        )


def select_vocabulary(
    tokenized: TokenizedTexts, labels: np.ndarray, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features to embed, returning their hashes and the strength of their association with label 1.

    Selects the `top_k` strongest features significantly associated with label 1, plus the `top_k // 8` most frequent
    words for context. Embedding the remaining rare features would only cause overfitting. Strength is the log ratio
    of a feature's smoothed rates under the two labels.
    """
    doc_freqs = np.stack([tokenized.text_counts(labels == label) for label in (0, 1)])
    class_shares = doc_freqs.sum(axis=1, keepdims=True) / doc_freqs.sum()
    candidates, log_ratios = [], []
    for word_ids, hashes in tokenized.features():
        encoded = pa.array(hashes).dictionary_encode()
        counts = np.stack(
            [
                np.bincount(encoded.indices.to_numpy(), freqs[word_ids])
                for freqs in doc_freqs
            ]
        )
        log_lift = np.log(
            np.maximum(counts, 1e-9)
            / (class_shares * np.maximum(counts.sum(axis=0), 1))
        )
        is_significant = (log_lift[1] > 0) & (
            (counts * log_lift).sum(axis=0) >= MIN_EVIDENCE
        )
        negative_rates, positive_rates = counts[:, is_significant] / class_shares + 1
        candidates.append(encoded.dictionary.to_numpy()[is_significant])
        log_ratios.append(np.log(positive_rates / negative_rates))
    candidates = np.concatenate(candidates)
    log_ratios = np.concatenate(log_ratios)
    top_idx = np.argsort(-log_ratios, kind="stable")[:top_k]
    common_words = np.setdiff1d(
        tokenized.hashes()[np.argsort(-sum(doc_freqs), kind="stable")[: top_k // 8]],
        candidates[top_idx],
    )
    return np.concatenate([candidates[top_idx], common_words]), np.concatenate(
        [log_ratios[top_idx], np.zeros(len(common_words))]
    )
