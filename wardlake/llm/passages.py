"""Exact substring deduplication across a corpus, using blockwise suffix arrays.

A *window* is a substring of `min_bytes` bytes. Its *anchor* (minimizer) is the minimum hash of its byte n-grams, so
equal windows have equal anchors. A *chunk* is a contiguous range of one document whose windows share an anchor.

1. Count the anchors. A chunk whose anchor is unique cannot match anything and is filtered out.
2. Shuffle the remaining chunks by anchor and suffix-sort them one block at a time in each task. Adjacent suffixes
   that match on a full window are occurrences of the same string; all but the earliest are duplicates.
3. Deduplicate hot anchors, which are too frequent for one block, on the map side. Only the first local occurrence
   of each window is shuffled, keyed by its own hash, so neither many copies nor a common phrase can overload a task.

Hashes are only used for partitioning. Every match is verified on the bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    length,
    lit,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardlake.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_slices,
    byte_slices,
    run_start_mask,
    read_uint64_windows,
    flatten_bytes,
    concat_ranges,
    find_runs,
)
from wardlake.llm.frames import bind_once, to_utf8_bytes, unique_column_names, settle
from wardlake.llm.suffix_array import has_earlier_occurrence

MIN_BYTES = 100

HOT_ANCHOR_THRESHOLD = 4096
"""Maximum number of chunks with the same anchor to send to a single task."""

BLOCK_BYTES = 2 << 20
"""Target bytes of text per suffix array. A block may exceed this to include the rest of its last anchor's chunks."""

_SCAN_BYTES = 1 << 16

_CHUNK_SCHEMA = pa.schema(
    dict.fromkeys(("route", "id", "version", "start", "length"), pa.int64())
    | {"text": pa.binary()}
)


def _sliding_reduce(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from `width` to `target_width` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _split_into_chunks(
    data: np.ndarray, boundaries: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Split bytes at anchor changes and `boundaries`, returning each chunk's start, window count, anchor and weight.

    The weight is 2 if the anchor recurs within the chunk, since the chunk may then contain its own duplicates.
    """
    anchor_bytes = max(8, min_bytes // 24 * 8)
    hashes = (
        _sliding_reduce(
            read_uint64_windows(data)[:-7].astype(np.uint64),
            8,
            anchor_bytes,
            _combine_hashes,
        )
        * GOLDEN_RATIO_64
    )
    anchors = _sliding_reduce(hashes, 1, min_bytes - anchor_bytes + 1, np.minimum)
    is_chunk_start = run_start_mask(anchors)
    is_chunk_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
    starts, window_counts = find_runs(is_chunk_start)
    repeat_positions = np.flatnonzero(
        (hashes[: len(anchors) - 1] == anchors[1:]) & ~is_chunk_start[1:]
    )
    weights = np.ones(len(starts), np.int32)
    weights[np.searchsorted(starts, repeat_positions, "right") - 1] = 2
    return starts, window_counts, anchors[starts].view(np.int64), weights


def _list_chunks(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunk metadata for every document, without the text. `place` packs the start offset and window count."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        boundaries = np.concatenate([offsets, offsets - min_bytes + 1])
        for base in range(0, len(data) - min_bytes + 1, _SCAN_BYTES):
            segment = data[base : base + _SCAN_BYTES + min_bytes - 1]
            starts, window_counts, anchors, weights = _split_into_chunks(
                segment, boundaries - base, min_bytes
            )
            rows = np.searchsorted(offsets, starts + base, "right") - 1
            locations = (starts + base - offsets[rows]) << 32 | window_counts
            chunks = {
                "anchor": anchors,
                "weight": weights,
                "version": batch["version"].take(rows),
                "place": locations,
            }
            yield pa.record_batch(chunks).filter(
                starts + base + min_bytes <= offsets[rows + 1]
            )


def _deduplicate_windows(chunks: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Trim sorted chunks so that each window of a document appears once, even if the document has duplicate rows."""
    ids, versions, starts, lengths = (
        chunks[name].to_numpy() for name in ("id", "version", "start", "length")
    )
    global_starts = (
        np.cumsum(run_start_mask(ids) | run_start_mask(versions)) << 32 | starts
    )
    max_ends = np.maximum.accumulate(global_starts + lengths - min_bytes + 1)
    overlaps = np.maximum(np.concatenate([[0], max_ends[:-1]]) - global_starts, 0)
    if not overlaps.any():
        return chunks
    data, offsets = flatten_bytes(chunks["text"])
    texts = binary_slices(
        data, offsets[:-1] + overlaps, np.maximum(lengths - overlaps, 0)
    )
    trimmed = pa.record_batch(
        [*chunks.columns[:3], starts + overlaps, lengths - overlaps, texts],
        schema=_CHUNK_SCHEMA,
    )
    return trimmed.filter(lengths - overlaps >= min_bytes)


@dataclass(frozen=True)
class _ChunkBlock:
    """A block of chunks, with each window's chunk index, offset within that chunk and duplicate flag."""

    pieces: pa.RecordBatch
    min_bytes: int
    owner: np.ndarray
    offset: np.ndarray
    repeats: np.ndarray

    @classmethod
    def judge(cls, batches: list[pa.RecordBatch], min_bytes: int) -> _ChunkBlock:
        """Flag duplicate windows by suffix-sorting the distinct chunks, concatenated in order of first occurrence."""
        sorted_chunks = pa.concat_batches(batches).sort_by(
            [(name, "ascending") for name in ("id", "version", "start")]
        )
        chunks = _deduplicate_windows(sorted_chunks, min_bytes)
        encoded = chunks["text"].dictionary_encode()
        text, offsets = flatten_bytes(encoded.dictionary)
        is_repeat = has_earlier_occurrence(
            text,
            concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1),
            min_bytes,
        )

        codes = encoded.indices.to_numpy()
        is_duplicate_chunk = ~run_start_mask(np.maximum.accumulate(codes))
        window_counts = chunks["length"].to_numpy() - min_bytes + 1
        chunk_idx = np.repeat(np.arange(len(chunks)), window_counts)
        offset = concat_ranges(np.zeros_like(window_counts), window_counts)
        return cls(
            chunks,
            min_bytes,
            chunk_idx,
            offset,
            is_duplicate_chunk[chunk_idx]
            | is_repeat[offsets[codes][chunk_idx] + offset],
        )

    def _rows(
        self, window_indices: np.ndarray, lengths: np.ndarray, texts: pa.Array
    ) -> pa.RecordBatch:
        chunks = self.pieces.drop_columns("text").take(self.owner[window_indices])
        starts = chunks["start"].to_numpy() + self.offset[window_indices]
        columns = [
            pa.nulls(len(window_indices), pa.int64()),
            chunks["id"],
            chunks["version"],
            starts,
            lengths,
            texts,
        ]
        return pa.record_batch(columns, schema=_CHUNK_SCHEMA)

    def repeated_stretches(self) -> pa.RecordBatch:
        """Return the byte spans covered by duplicate windows, as chunks with null text."""
        starts, run_lengths = find_runs(
            run_start_mask(self.repeats) | run_start_mask(self.owner)
        )
        starts, run_lengths = (
            starts[self.repeats[starts]],
            run_lengths[self.repeats[starts]],
        )
        return self._rows(
            starts, run_lengths + self.min_bytes - 1, pa.nulls(len(starts), pa.binary())
        )

    def first_windows(self) -> Iterator[pa.RecordBatch]:
        """Yield the first occurrence of each window in this block, as a chunk with a null `route` (partition key)."""
        data, offsets = flatten_bytes(self.pieces["text"])
        first_occurrences = np.flatnonzero(~self.repeats)
        for indices in np.array_split(
            first_occurrences,
            len(first_occurrences) * self.min_bytes // BLOCK_BYTES + 1,
        ):
            lengths = np.full(len(indices), self.min_bytes)
            yield self._rows(
                indices,
                lengths,
                binary_slices(
                    data, offsets[self.owner[indices]] + self.offset[indices], lengths
                ),
            )


def _read_chunks(docs: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Extract the candidate chunks listed in each document's `wanted` column, including their text."""
    data, offsets = flatten_bytes(docs["text"])
    rows = np.repeat(np.arange(len(docs)), docs["wanted"].value_lengths().to_numpy())
    locations, routes = docs["wanted"].flatten().flatten()
    starts = locations.to_numpy() >> 32
    lengths = (locations.to_numpy() & 0xFFFFFFFF) + min_bytes - 1
    chunks = {
        "route": routes,
        "id": docs["id"].take(rows),
        "version": docs["version"].take(rows),
        "start": starts,
        "length": lengths,
        "text": binary_slices(data, offsets[rows] + starts, lengths),
    }
    # Documents whose version hashes collide also receive each other's chunk locations, so drop any out of bounds.
    return pa.record_batch(chunks, schema=_CHUNK_SCHEMA).filter(
        starts + lengths <= np.diff(offsets)[rows]
    )


def _route_chunks(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pass through chunks that have a `route`, and locally deduplicate hot-anchor chunks, whose `route` is null."""

    def deduplicate_locally(crowded: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _ChunkBlock.judge(crowded, min_bytes)
        yield block.repeated_stretches()
        yield from block.first_windows()

    buffer, buffer_bytes = [], 0
    for batch in batches:
        for doc_slice in byte_slices(batch["text"], BLOCK_BYTES // 4):
            chunks = _read_chunks(batch[doc_slice], min_bytes)
            yield chunks.filter(chunks["route"].is_valid())
            hot_chunks = chunks.filter(chunks["route"].is_null())
            for chunk_slice in byte_slices(hot_chunks["text"], BLOCK_BYTES):
                buffer.append(hot_chunks[chunk_slice])
                buffer_bytes += buffer[-1].nbytes
                if buffer_bytes >= BLOCK_BYTES:
                    yield from deduplicate_locally(buffer)
                    buffer, buffer_bytes = [], 0
    if buffer:
        yield from deduplicate_locally(buffer)


def _rebatch_by_route(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Group chunks that are already sorted by `route` into blocks, never splitting a route across blocks."""
    buffer, buffer_bytes, last_route = [], 0, None
    for batch in batches:
        for chunk_slice in byte_slices(batch["text"], BLOCK_BYTES // 8):
            chunks = batch[chunk_slice]
            routes = chunks["route"].to_numpy()
            if buffer_bytes >= BLOCK_BYTES and routes[-1] != last_route:
                split_idx = np.searchsorted(routes, last_route, "right")
                yield [*buffer, chunks[:split_idx]]
                buffer = []
                buffer_bytes = 0
                chunks = chunks[split_idx:]
            buffer.append(chunks)
            buffer_bytes = buffer_bytes + chunks["text"].nbytes
            last_route = routes[-1]
    if buffer:
        yield buffer


def _find_repeated_spans(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's duplicate spans. Spans already found (null text) must precede the unchecked chunks."""
    batches = iter(batches)
    for batch in batches:
        num_known_spans = batch["text"].null_count
        yield batch[:num_known_spans].cast(_CHUNK_SCHEMA)
        if num_known_spans < len(batch):
            for block in _rebatch_by_route(chain([batch[num_known_spans:]], batches)):
                yield _ChunkBlock.judge(block, min_bytes).repeated_stretches()


def _select_candidate_chunks(
    texts: DataFrame, min_bytes: int, crowded: int
) -> DataFrame:
    """Return each document's chunks that have a non-unique anchor. `route` is the anchor, or null for hot anchors."""
    chunks = texts.select("version", "text").mapInArrow(
        partial(_list_chunks, min_bytes=min_bytes),
        "anchor bigint, weight int, version bigint, place bigint",
    )
    repeated_anchors = (
        chunks.groupBy("anchor").agg(F.sum("weight").alias("uses")).where("uses > 1")
    )
    route = when(col("uses") <= crowded, col("anchor")).alias("route")
    # Materialize the counts first so that Spark can split the join partitions skewed by hot anchors.
    candidates = chunks.drop("weight").join(settle(repeated_anchors), "anchor")
    return settle(
        candidates.groupBy("version").agg(
            collect_set(struct("place", route)).alias("wanted")
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent byte spans into a sorted array."""
    doc_window = Window.partitionBy("id", "version").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(
            "id", "version", "start", (col("start") + col("length")).alias("end")
        )
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("id", "version", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("id", "version")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    spans_col: str = "spans",
    crowded: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Add `spans_col`: the maximal byte ranges covered by substrings of `min_bytes` bytes that also occur earlier.

    Earlier means in a document with a smaller integer id, or at a smaller offset in the same document. Matches may
    overlap but never cross documents. Each span is a half-open range of UTF-8 byte offsets from `start` to `end`.
    Null, empty and short texts have no spans. Null ids sort first. Rows with the same id and text are treated as
    one document and get the same spans; different texts with the same id are ordered by hash.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more")
    doc_id = coalesce(col(id_col).cast("bigint"), lit(-(2**63)))
    version = xxhash64(doc_id, to_utf8_bytes(text_col))
    texts = docs.select(
        doc_id.alias("id"),
        version.alias("version"),
        to_utf8_bytes(text_col).alias("text"),
    )

    fallback_route = when(col("text").isNull(), xxhash64("version", "start")).otherwise(
        xxhash64("text")
    )
    duplicate_spans = (
        texts.join(_select_candidate_chunks(texts, min_bytes, crowded), "version")
        .mapInArrow(
            partial(_route_chunks, min_bytes=min_bytes),
            from_arrow_schema(_CHUNK_SCHEMA),
        )
        .withColumn("route", coalesce("route", fallback_route))
        .repartition("route")
        .sortWithinPartitions(when(col("text").isNotNull(), col("route")))
        .mapInArrow(
            partial(_find_repeated_spans, min_bytes=min_bytes),
            from_arrow_schema(_CHUNK_SCHEMA),
        )
    )
    *join_keys, temp_spans_col = temp_cols = unique_column_names(
        docs, "id", "version", "spans"
    )
    merged_spans = settle(_merge_spans(duplicate_spans)).toDF(*temp_cols)
    docs_with_spans = docs.withColumns(dict(zip(join_keys, (doc_id, version)))).join(
        merged_spans, join_keys, "left"
    )
    return docs_with_spans.withColumn(
        spans_col, coalesce(temp_spans_col, array())
    ).drop(*temp_cols)


def bytes_outside_spans(
    text: Column | str, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes of `text` outside all spans. With `whole_characters`, also drop partly covered characters."""
    starts = concat(array(lit(0)), spans["end"])

    def remove_spans(data: Column) -> Column:
        def align_to_character(offset: Column, step: int) -> Column:
            def is_continuation(distance: int) -> Column:
                return substring(
                    data, (offset + step * distance + 1).cast("int"), 1
                ).between(b"\x80", b"\xbf")

            shift = (
                when(~is_continuation(0), 0)
                .when(~is_continuation(1), 1)
                .when(~is_continuation(2), 2)
                .otherwise(3)
            )
            return offset + step * shift if whole_characters else offset

        def extract_gap(start: Column, end: Column) -> Column:
            start = align_to_character(start, 1)
            end = align_to_character(end, -1)
            return substring(
                data, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        ends = concat(spans["start"], array(length(data)))
        return array_join(zip_with(starts, ends, extract_gap), "").cast("binary")

    return bind_once(to_utf8_bytes(text), remove_spans)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans found by `find_repeats` from each document's text, leaving other columns unchanged.

    Text remains valid UTF-8. All rows are kept, even if their text becomes empty, and null text stays null.
    """
    (spans_col,) = unique_column_names(docs, "repeats")
    deduplicated_text = bytes_outside_spans(
        text_col, col(spans_col), whole_characters=True
    ).cast("string")
    docs_with_spans = find_repeats(
        docs, min_bytes, id_col, text_col, spans_col=spans_col
    )
    return docs_with_spans.withColumn(
        text_col, when(col(text_col).isNotNull(), deduplicated_text)
    ).drop(spans_col)
