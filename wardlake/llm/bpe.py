"""Column functions for byte-pair encoding (by backtracking) and decoding (by offset table lookup).

A token sequence is the encoding of its text if and only if every adjacent pair re-encodes to the same two tokens
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The encoder therefore never replays merges.
It picks the longest token compatible with the previous one and backtracks at dead ends.
Words are deduplicated within each batch, and every encoding step is vectorized across the distinct words.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain, count
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, make_valid_utf8
from tokenizers import Tokenizer

from wardlake.llm.arrays import (
    bounded_slices,
    byte_slices,
    flatten_bytes,
    sizes_to_offsets,
)
from wardlake.llm.frames import text_or_empty

PAIR_SLOTS = 1_048_573
"""Number of slots (a prime) in the pair-compatibility cache, which is populated lazily."""

_TEXT_BYTES_AT_ONCE = 8 << 20
_MAX_IDS_PER_CHUNK = 1 << 17

_LATIN_PATTERN = re.compile(r"[!-~\xa1-\u024f]+")

_INNER, _FINAL, _GAP = 0x100, 0x200, 0x300
"""Automaton input symbols: a word-internal byte, a word-final byte (if it merges differently), and a separator."""

_NONE, _DEAD_END = -1, -2

_ADDED_TOKEN_MARKER = b"\xff"
"""Prefix that distinguishes added tokens from words. This byte never occurs in valid UTF-8."""


def _build_symbol_to_byte_map() -> dict[str, int]:
    """Map byte-level symbols to bytes. Printable bytes represent themselves; the rest are numbered from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


class WordEncoder:
    """BPE encoder for individual words. Tokens are indexed by rank: single bytes first, then merges in order."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]], suffix: str):
        symbol_to_byte = _build_symbol_to_byte_map()
        base_tokens = [token for token in vocab if len(token.removesuffix(suffix)) == 1]
        patterns = [
            chr(symbol_to_byte[token[0]] + (_INNER if len(token) == 1 else _FINAL))
            for token in base_tokens
        ]
        ranks = dict(zip(base_tokens, count()))
        merge_parts = [(0, 0)] * len(base_tokens)
        for left, right in merges:
            if left + right in ranks or left not in ranks or right not in ranks:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} does not make a new token of earlier ones"
                )
            ranks[left + right] = len(patterns)
            merge_parts.append((ranks[left], ranks[right]))
            patterns.append(patterns[ranks[left]] + patterns[ranks[right]])

        self._singles = len(base_tokens)
        self._size = len(patterns)
        self._marks_ends = bool(suffix)
        self._left_part, self._right_part = np.array(merge_parts).T
        pair_keys = self._pair(self._left_part, self._right_part)[self._singles :]
        self._merge_pairs, self._merge_ranks = (
            np.sort(pair_keys),
            np.argsort(pair_keys) + self._singles,
        )
        self._ids = np.array([vocab[token] for token in ranks], np.int32)
        self._lengths = np.array([*map(len, patterns), 0])
        self._verdicts = np.full(PAIR_SLOTS, _NONE)
        self._index(patterns, merge_parts)

    def _index(self, patterns: list[str], merge_parts: list[tuple[int, int]]) -> None:
        """Build the Aho-Corasick automaton of reachable merged tokens and record each one's longest proper prefix."""
        is_valid_merge = self._stay_apart(
            self._left_part, self._right_part, np.arange(self._size)
        )
        reachable = dict(zip(patterns, range(self._singles)))
        for rank in range(self._singles, self._size):
            if is_valid_merge[rank] and all(
                patterns[part] in reachable for part in merge_parts[rank]
            ):
                reachable[patterns[rank]] = rank
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._single_of, self._shorter = np.full(_GAP + 1, _NONE, np.int32), np.full(
            self._size + 1, _NONE
        )
        for pattern, rank in reachable.items():
            if len(pattern) == 1:
                self._single_of[ord(pattern)] = rank
            else:
                self._automaton.add_word(pattern, rank)
                prefixes = (pattern[:end] for end in range(len(pattern) - 1, 0, -1))
                self._shorter[rank] = next(
                    reachable[prefix] for prefix in prefixes if prefix in reachable
                )
        self._automaton.make_automaton()

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._size + right

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | int
    ) -> np.ndarray:
        """Check that no merge ranked below `rank_limit` crosses the boundary between two tokens as they are built.

        Each step undoes the most recent merge. The two pieces at the boundary must not merge before the piece
        that was just split would have formed. Ties in rank go to the leftmost merge.
        """
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            pair_keys = self._pair(left, right)
            merge_index = np.searchsorted(self._merge_pairs[:-1], pair_keys)
            would_merge = (self._merge_pairs[merge_index] == pair_keys) & (
                self._merge_ranks[merge_index] < rank_limit
            )
            is_separate[pending[would_merge]] = False
            is_active = ~would_merge & (np.maximum(left, right) >= self._singles)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
            split_left = left > right
            rank_limit = np.maximum(left, right + 1)
            left = np.where(split_left, self._right_part[left], left)
            right = np.where(split_left, right, self._left_part[right])
        return is_separate

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Memoize `_stay_apart` with no rank limit. Each cache entry holds a pair key and the result in its low bit."""
        pair_keys = self._pair(left, right)
        entries = self._verdicts[pair_keys % PAIR_SLOTS]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = pair_keys[misses] << 1 | self._stay_apart(
                left[misses], right[misses], self._size
            )
            self._verdicts[pair_keys[misses] % PAIR_SLOTS] = entries[misses]
        return entries & 1

    def _longest_matches(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each position. Relies on matches being ordered by end position."""
        matches = self._automaton.iter(symbols.tobytes().decode("utf-16-le"))
        match_ends, tokens = (
            np.fromiter(chain.from_iterable(matches), np.int32).reshape(-1, 2).T
        )
        last_match = np.full(len(symbols), _NONE, np.int32)
        np.maximum.at(
            last_match,
            match_ends + 1 - self._lengths[tokens],
            np.arange(len(tokens), dtype=np.int32),
        )
        longest = self._single_of[symbols]
        longest[last_match != _NONE] = tokens[last_match[last_match != _NONE]]
        return longest

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty words as token ids. Runs in linear time because dead ends are never revisited."""
        data, offsets = flatten_bytes(words)
        symbols = np.insert(data.astype("<u2") + _INNER, offsets[1:], _GAP)
        starts = offsets + np.arange(len(offsets))
        if self._marks_ends:
            symbols[starts[1:] - 2] += _FINAL - _INNER
        longest = self._longest_matches(symbols)

        reached_by = np.full(len(symbols), _NONE, np.int32)
        pos, token = starts[:-1], longest[starts[:-1]]
        while len(pos):
            prev_token = reached_by[pos]
            next_pos = pos + self._lengths[token]
            is_dead_end = token == _NONE
            can_advance = ~is_dead_end & (reached_by[next_pos] != _DEAD_END)
            needs_check = can_advance & (prev_token != _NONE)
            can_advance[needs_check] = self._compatible(
                prev_token[needs_check], token[needs_check]
            )
            reached_by[next_pos[can_advance]], reached_by[pos[is_dead_end]] = (
                token[can_advance],
                _DEAD_END,
            )
            token = np.where(
                can_advance,
                longest[next_pos],
                self._shorter[np.where(is_dead_end, prev_token, token)],
            )
            pos = np.where(
                can_advance, next_pos, pos - self._lengths[prev_token] * is_dead_end
            )
            is_active = symbols[pos] != _GAP
            pos, token = pos[is_active], token[is_active]

        ends = np.flatnonzero(reached_by >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, starts).astype(np.int32), self._ids[reached_by[ends]]
        )


def _lower_case_word_pattern(config: dict) -> regex.Pattern | None:
    """Return the word regex if the tokenizer only applies NFC, collapses whitespace and lowercases before matching."""
    match config["normalizer"], config["pre_tokenizer"]:
        case (
            {
                "normalizers": [
                    {"type": "NFC"},
                    {"pattern": {"Regex": r"\s+"}, "content": " "},
                    {"type": "Lowercase"},
                ]
            },
            {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
        ):
            return regex.compile(pattern)
    return None


def _concat_ids_by_group(groups: pa.ListArray, ids: pa.ListArray) -> pa.ListArray:
    """Concatenate the token ids of each group's members into one list per group."""
    return pa.ListArray.from_arrays(ids.offsets.take(groups.offsets), ids.values)


class TextEncoder:
    """Splits texts into words with the configured normalizer and pre-tokenizer, then encodes them with `WordEncoder`.

    Latin letters are already NFC-normalized and stable across Unicode versions, so Latin-only spans are split
    directly with the tokenizer's regex, which is several times faster.
    """

    def __init__(self, config: dict):
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._words = WordEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        preprocessor = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._pattern = _lower_case_word_pattern(config)
        self._byte_of = _build_symbol_to_byte_map()

        added = {token["content"]: [token["id"]] for token in config["added_tokens"]}
        self._added_words = pa.array(
            [_ADDED_TOKEN_MARKER + content.encode() for content in added], pa.binary()
        )
        self._added_ids = pa.array(added.values(), pa.list_(pa.int32()))
        added_pattern = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
        self._around_added = re.compile(f"({added_pattern or '(?!)'})")
        whitespace = " \t\n\v\f\r"
        self._drops_space = not self._split(self._normalize(whitespace)) and set(
            whitespace
        ).isdisjoint("".join(added))

    def _words_of(self, text: str) -> list[str] | list[bytes]:
        parts = self._around_added.split(text)
        if len(parts) == 1 and self._pattern and _LATIN_PATTERN.fullmatch(text):
            return self._pattern.findall(text.lower())
        words = []
        for index, part in enumerate(parts):
            if index % 2:
                words.append(_ADDED_TOKEN_MARKER + part.encode())
            else:
                words += [
                    bytes(map(self._byte_of.get, word))
                    for word, _ in self._split(self._normalize(part))
                ]
        return words

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        words = pa.array(
            map(self._words_of, texts.to_numpy(zero_copy_only=False)),
            pa.list_(pa.binary()),
        )
        distinct = pa.concat_arrays(
            [self._added_words, words.values]
        ).dictionary_encode()
        num_added = len(self._added_words)
        ids = pa.concat_arrays(
            [self._added_ids, self._words.encode(distinct.dictionary[num_added:])]
        )
        return _concat_ids_by_group(words, ids.take(distinct.indices[num_added:]))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Added tokens found in the text map directly to their ids."""
        if not self._drops_space:
            return self._encode_each(texts)
        spans = pc.ascii_split_whitespace(texts)
        distinct = spans.values.dictionary_encode()
        return _concat_ids_by_group(
            spans, self._encode_each(distinct.dictionary).take(distinct.indices)
        )


class TextDecoder:
    """Decodes token ids using a single buffer of token bytes and an offset table."""

    def __init__(self, config: dict):
        self._restores_bytes = config["decoder"] is not None
        symbol_to_byte = _build_symbol_to_byte_map()
        id_to_bytes = {
            token_id: (
                bytes(map(symbol_to_byte.get, token))
                if self._restores_bytes
                else token.encode()
            )
            for token, token_id in config["model"]["vocab"].items()
        } | {token["id"]: token["content"].encode() for token in config["added_tokens"]}
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        offsets = sizes_to_offsets(list(map(len, tokens)))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(tokens))]
        self._table = pa.Array.from_buffers(pa.large_binary(), len(tokens), buffers)
        self._is_known = np.diff(offsets) > 0

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode token id sequences to text, skipping null and unknown ids."""
        ids = (
            sequences.flatten().fill_null(-1).to_numpy().clip(-1, len(self._table) - 1)
        )
        offsets = sizes_to_offsets(sequences.value_lengths().to_numpy())
        unknown = np.flatnonzero(~self._is_known[ids])
        tokens = self._table.take(np.delete(ids, unknown))
        grouped = pa.LargeListArray.from_arrays(
            offsets - np.searchsorted(unknown, offsets), tokens
        )
        joined = pc.binary_join(
            grouped, pa.scalar(b"" if self._restores_bytes else b" ", pa.large_binary())
        )
        if self._restores_bytes:
            return pa.array(
                [raw.decode(errors="replace") for raw in joined.to_pylist()],
                pa.string(),
            )
        return joined.cast(pa.string())


class Bpe:
    """Applies a byte-level BPE file from the `tokenizers` library to columns, with or without an end-of-word suffix.

    Output matches that library with special token insertion, truncation and padding disabled. The file is broadcast,
    so executors need no local copy, and its size does not depend on the data.
    """

    def __init__(self, spark: SparkSession, path: str):
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        model = config["model"]
        decoder = config["decoder"] or {"type": "ByteLevel"}
        is_byte_level = (
            '"ByteLevel"' in json.dumps(config["pre_tokenizer"])
            and decoder["type"] == "ByteLevel"
        )
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or not is_byte_level
            or any(map(model.get, unsupported_options))
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._file = spark.sparkContext.broadcast(content)

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as token ids. Null or empty text returns an empty array."""
        config_broadcast = self._file

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = TextEncoder(json.loads(config_broadcast.value))
            for texts in batches:
                for chunk in byte_slices(texts, _TEXT_BYTES_AT_ONCE):
                    yield encoder.encode(texts[chunk])

        return bpe_encode(make_valid_utf8(text_or_empty(text)))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. A null or empty array returns an empty string.

        If the tokenizer file has no decoder, the raw vocabulary tokens are joined with spaces.
        """
        config_broadcast = self._file

        @arrow_udf("string")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = TextDecoder(json.loads(config_broadcast.value))
            for sequences in batches:
                for chunk in bounded_slices(
                    sequences.value_lengths().to_numpy(), _MAX_IDS_PER_CHUNK
                ):
                    yield decoder.decode(sequences[chunk])

        return bpe_decode(coalesce(ids, array()).cast("array<int>"))
