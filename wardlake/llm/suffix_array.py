"""Blockwise suffix sorting with a difference cover, for a single task's block of text.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only suffixes that start in the
difference cover are ranked up front. For any two positions, a common shift of less than one period moves both into
the cover, so suffixes that share a full-period prefix can be compared by two precomputed ranks, regardless of match
length. The suffix array can therefore be built one bucket at a time and is never fully materialized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wardlake.llm.arrays import run_start_mask, read_uint64_windows, find_runs

PERIOD = 64

DIFFERENCE_COVER = (1, 2, 3, 6, 15, 17, 35, 43, 60)
"""A minimum-size set of residues whose pairwise differences cover every residue modulo the period."""

SUFFIXES_PER_BUCKET = 1 << 16

_ON_COVER = np.isin(
    (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_SHIFT = (_ON_COVER[:, None, :] & _ON_COVER[None, :, :]).argmax(axis=2).astype(np.uint8)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class _PartialOrder:
    """Partially sorted suffixes. `rank` maps each slot to the start of its tie group; `tied` lists unresolved slots."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.copy()
        self.rank = np.zeros(len(positions), np.int64)
        self.tied = np.arange(len(positions) if len(positions) > 1 else 0)

    def open_positions(self) -> np.ndarray:
        return self.positions[self.tied]

    def refine(self, keys: np.ndarray) -> None:
        """Break ties using one additional sort key per unresolved slot. Groups whose keys are all equal are skipped."""
        groups = self.rank[self.tied]
        needs_sort = np.zeros(len(self.rank), bool)
        needs_sort[groups[run_start_mask(keys) & ~run_start_mask(groups)]] = True
        selected = np.flatnonzero(needs_sort[groups])
        slots = self.tied[selected]
        keys = keys[selected]
        groups = groups[selected]

        order = np.argsort(keys)
        order = order[np.sort(groups[order] << 32 | np.arange(len(order))) & 0xFFFFFFFF]
        self.positions[slots] = self.positions[slots[order]]
        starts, sizes = find_runs(run_start_mask(keys[order]) | run_start_mask(groups))
        self.rank[slots] = np.repeat(slots[starts], sizes)
        self.tied = np.delete(self.tied, selected[starts[sizes == 1]])


class SuffixSorter:
    """Sorts any subset of a text's suffixes. Stores the text plus nine ranks per 64 bytes."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        self._words = read_uint64_windows(text, padding=PERIOD)
        period_starts = np.arange(self._size // PERIOD + 1) * PERIOD
        sample = (period_starts[:, None] + DIFFERENCE_COVER).ravel()
        self._sample_rank = np.zeros(len(sample), np.int32)
        self._rank_sample(sample[sample < self._size])

    def _word(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].astype(np.uint64)

    @staticmethod
    def _sample_index(positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % PERIOD]
        )

    def _by_first_period(self, positions: np.ndarray) -> _PartialOrder:
        order = _PartialOrder(positions)
        for offset in range(0, PERIOD, 8):
            order.refine(self._word(order.open_positions() + offset))
        # The text is zero-padded, so break ties near its end by putting the shorter suffix first.
        order.refine(np.minimum(self._size - order.open_positions(), PERIOD))
        return order

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank the sampled suffixes by prefix doubling. Steps are multiples of the period, so they stay in the cover."""
        order = self._by_first_period(sample)
        step = PERIOD
        self._sample_rank[self._sample_index(order.positions)] = order.rank
        while len(slots := order.tied):
            next_positions = order.open_positions() + step
            ranks = self._sample_rank.take(
                self._sample_index(next_positions), mode="clip"
            )
            order.refine(np.where(next_positions < self._size, ranks, -1))
            self._sample_rank[self._sample_index(order.positions[slots])] = order.rank[
                slots
            ]
            step *= 2

    def sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort distinct positions by suffix. Groups still tied after one period are quicksorted together."""
        order = self._by_first_period(positions)
        rng = np.random.default_rng(0)
        while len(order.tied):
            tied = order.open_positions()
            starts, sizes = find_runs(run_start_mask(order.rank[order.tied]))
            pivots = np.repeat(tied[starts + rng.integers(sizes)], sizes)
            shift = _SHIFT[tied % PERIOD, pivots % PERIOD]
            ranks, pivot_ranks = (
                self._sample_rank[self._sample_index(pos + shift)]
                for pos in (tied, pivots)
            )
            order.refine(np.sign(ranks - pivot_ranks))
        return order.positions

    def buckets(
        self, positions: np.ndarray, size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `positions` in consecutive buckets of about `size` suffixes.

        Suffixes with the same first eight bytes share a bucket, so matches of eight or more bytes never span buckets.
        """
        stride = max(size // 64, 1)
        splitters = np.sort(self._word(positions[::stride]))[
            size // stride :: size // stride
        ]
        bucket_ids = np.searchsorted(splitters, self._word(positions)).astype(np.int32)
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            yield self.sort(positions[bucket_ids == bucket_id])

    def matches_previous(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of suffixes whose first `length` bytes (at least eight) match those of the previous suffix."""
        candidates = np.arange(1, len(suffixes))
        for offset in (length - 8, *range(0, length - 8, 8)):
            candidates = candidates[
                self._word(suffixes[candidates] + offset)
                == self._word(suffixes[candidates - 1] + offset)
            ]
        matches = np.zeros(len(suffixes), bool)
        matches[candidates] = True
        return matches


def has_earlier_occurrence(
    text: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return a per-byte mask of the `positions` whose `length`-byte substring also starts at a lower one of them."""
    sorter = SuffixSorter(text)
    is_duplicate = np.zeros(len(text), bool)
    for suffixes in sorter.buckets(positions):
        is_duplicate[suffixes] = True
        is_duplicate[
            np.minimum.reduceat(
                suffixes, np.flatnonzero(~sorter.matches_previous(suffixes, length))
            )
        ] = False
    return is_duplicate
