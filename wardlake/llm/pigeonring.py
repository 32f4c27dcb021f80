"""Pigeonring search for 64-bit fingerprints within a small Hamming distance, run locally within one task.

Based on Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search" (2018). The segments of a
fingerprint form a ring. If two fingerprints differ in at most `max_bits` bits, there is a start segment from which
every chain of consecutive segments differs in no more than its proportional share of `max_bits`. With
`max_bits + 1` segments, the first segment of that chain matches exactly and the first two differ in at most one bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from wardlake.llm.arrays import bounded_slices, run_start_mask, concat_ranges, find_runs

FINGERPRINT_BITS = 64

PAIRS_AT_ONCE = 1 << 17


@dataclass(frozen=True)
class Ring:
    """Segment layout of a fingerprint, most significant bit first, for a search within Hamming distance `max_bits`."""

    max_bits: int

    @property
    def segments(self) -> int:
        return max(self.max_bits + 1, 2)

    def edge(self, segment: int) -> int:
        """Return the bit offset of a segment. Indices past the last segment continue around the ring."""
        return segment * FINGERPRINT_BITS // self.segments

    def chain_bits(self, start: int, length: int) -> int:
        return self.edge(start + length) - self.edge(start)

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of `length` segments."""
        return length * self.max_bits // self.segments

    def turn(self, fingerprints: np.ndarray, start: int) -> np.ndarray:
        """Rotate unsigned fingerprints left so that segment `start` comes first."""
        shift = self.edge(start)
        return fingerprints << np.uint64(shift) | fingerprints >> np.uint64(
            -shift % FINGERPRINT_BITS
        )

    def wildcards(self, start: int, num_cells: int) -> list[int]:
        """Return bit masks that slice a chain's second segment. Two viable chains match outside one of the masks.

        Uses the fewest slices that leave enough unmasked bits to distinguish `num_cells` cells, up to one per bit.
        """
        segment_bits = self.chain_bits(start + 1, 1)
        max_slice_bits = max(
            self.chain_bits(start, 2) - (num_cells - 1).bit_length(), 1
        )
        num_slices = -(-segment_bits // max_slice_bits)
        boundaries = (segment_bits * i // num_slices for i in range(num_slices + 1))
        return [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]


def _extend_chains(
    offsets: np.ndarray, counts: np.ndarray, a: np.ndarray, b: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Expand each chain pair into one pair per extension of its first chain, yielding batches of bounded size."""
    for batch in bounded_slices(counts[a], PAIRS_AT_ONCE):
        yield concat_ranges(offsets[a[batch]], counts[a[batch]]), np.repeat(
            b[batch], counts[a[batch]]
        )


def find_close_pairs(
    rotated: np.ndarray, ring: Ring, start: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of fingerprints whose chains from segment `start` are all within their distance thresholds.

    The fingerprints must be distinct, sorted and rotated so that this segment comes first. Equal chains are then
    adjacent and are tested once for all fingerprints that share them. Only pairs that pass are extended by the
    next segment, and the chain of all segments is the full Hamming distance check.
    """
    chains = {}
    for length in range(2, ring.segments + 1):
        prefixes = rotated >> np.uint64(
            FINGERPRINT_BITS - ring.chain_bits(start, length)
        )
        chains[length] = prefixes[run_start_mask(prefixes)]
    extensions = {
        length: find_runs(
            run_start_mask(
                chains[length + 1] >> np.uint64(ring.chain_bits(start + length, 1))
            )
        )
        for length in range(2, ring.segments)
    }

    def filter_and_extend(
        length: int, a: np.ndarray, b: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        viable = (a <= b) & (
            np.bitwise_count(chains[length][a] ^ chains[length][b])
            <= ring.budget(length)
        )
        if length == ring.segments:
            yield a[viable & (a < b)], b[viable & (a < b)]
            return
        for extended_a, repeated_b in _extend_chains(
            *extensions[length], a[viable], b[viable]
        ):
            for extended_b, repeated_a in _extend_chains(
                *extensions[length], repeated_b, extended_a
            ):
                yield from filter_and_extend(length + 1, repeated_a, extended_b)

    # Avoid comparing all pairs: look up each two-segment chain as is, and with one bit of its second segment flipped.
    seeds = chains[2]
    for flip_mask in (0, *(1 << bit for bit in range(ring.chain_bits(start + 1, 1)))):
        probes = seeds ^ np.uint64(flip_mask)
        positions = np.searchsorted(seeds, probes)
        matched = np.flatnonzero(seeds.take(positions, mode="clip") == probes)
        yield from filter_and_extend(2, matched, positions[matched])


def find_component_roots(rotated: np.ndarray, ring: Ring, start: int) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component, with edges from `find_close_pairs`."""
    roots = np.arange(len(rotated))
    for a, b in find_close_pairs(rotated, ring, start):
        while (unmerged := roots[a] != roots[b]).any():
            a, b = roots[a[unmerged]], roots[b[unmerged]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return roots
