"""Internal pattern matching: find the next occurrence of a block within the same sequence.

A block's occurrences form a contiguous range of the suffix array. A wavelet tree over that array finds the
first occurrence at or after a given position (Navarro, "Wavelet Trees for All", 2014).
"""

from typing import NamedTuple

import numpy as np

from sessionrank.llm.texts import lengths_to_offsets

NOT_FOUND = np.iinfo(np.int32).max

_LOW_BITS = ((1 << np.arange(32)) - 1).astype(np.uint32)
_QUERY_BATCH_SIZE = 2**14


class RepeatedBlocks(NamedTuple):
    """Repeated blocks of a given ``length``, aligned to multiples of that length, with their suffix array ranges."""

    length: int
    starts: np.ndarray
    ranges: np.ndarray


def _find_tie_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of each group of equal keys in a sorted array."""
    bounds = np.flatnonzero(
        np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    ).astype(np.int32)
    return bounds[:-1], np.diff(bounds)


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[RepeatedBlocks]]:
    """Return the suffix array and repeated blocks of lengths 1, 2, 4, etc. The last symbol must be unique.

    Uses prefix doubling (Larsson and Sadakane, 2007); each pass sorts only the suffixes that are still tied.
    """
    suffixes, tied = (np.arange(len(symbols), dtype=np.int32) for _ in range(2))
    ranks, counts = np.zeros((2, len(symbols)), np.int32)
    keys, length, levels = symbols.copy(), 1, []
    while True:
        suffixes[tied] = positions = suffixes[tied[np.argsort(keys)]]
        # Sort in place and free arrays early to reduce peak memory on long texts.
        keys.sort()
        group_starts, sizes = _find_tie_groups(keys)
        del keys
        ranks[positions], counts[positions] = np.repeat(
            tied[group_starts], sizes
        ), np.repeat(sizes, sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        del positions, group_starts, sizes
        if not len(tied):
            return suffixes, levels
        starts = (np.flatnonzero(counts[::length] > 1) * length).astype(np.int32)
        levels.append(
            RepeatedBlocks(
                length,
                starts,
                np.stack([ranks[starts], ranks[starts] + counts[starts]]),
            )
        )
        keys = (
            ranks[suffixes[tied]].astype(np.int64) << 32
            | ranks[suffixes[tied] + length]
        )
        length *= 2


class _Level:
    """Packed bit vector for one wavelet tree level, with the cumulative popcount before each 32-bit word."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 32 + 1, "<u4")
        self._words.view(np.uint8)[: -(-len(bits) // 8)] = np.packbits(
            bits, bitorder="little"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self._zeros = len(bits) - self._before[-1]

    def children(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map ranges to their 0-bit and 1-bit child ranges on the next level."""
        word_idx = ranges >> 5
        ones_before = self._before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & _LOW_BITS.take(ranges & 31)
        )
        return ranges - ones_before, self._zeros + ones_before


class WaveletTree:
    """Wavelet tree of non-negative integers, partitioned by one bit per level. Each level's nodes are contiguous."""

    def __init__(self, values: np.ndarray):
        self._levels = {}
        self._limit = int(values.max(initial=0)) + 1
        for bit in reversed(range(self._limit.bit_length())):
            is_set = (values & 1 << bit) != 0
            self._levels[bit] = _Level(is_set)
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def successors(self, ranges: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
        """For each column of ``ranges``, return the smallest value at or above its lower bound, or ``NOT_FOUND``."""
        result = np.full(len(lower_bounds), NOT_FOUND, np.int64)
        for start in range(0, len(lower_bounds), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            num_below = self._count_below(
                ranges[:, batch], np.minimum(lower_bounds[batch], self._limit)
            )
            has_successor = num_below < ranges[1, batch] - ranges[0, batch]
            result[batch][has_successor] = self._kth_smallest(
                ranges[:, batch][:, has_successor], num_below[has_successor]
            )
        return result

    def _count_below(self, ranges: np.ndarray, limits: np.ndarray) -> np.ndarray:
        count = np.zeros(len(limits), np.int64)
        for bit, level in self._levels.items():
            left, right = level.children(ranges)
            go_right = limits >> bit & 1
            count += go_right * (left[1] - left[0])
            ranges = left + go_right * (right - left)
        return count

    def _kth_smallest(self, ranges: np.ndarray, k: np.ndarray) -> np.ndarray:
        values = np.zeros(len(k), np.int64)
        for bit, level in self._levels.items():
            left, right = level.children(ranges)
            go_right = (k >= left[1] - left[0]).astype(np.int64)
            values |= go_right << bit
            k = k - go_right * (left[1] - left[0])
            ranges = left + go_right * (right - left)
        return values
