"""Vantage-point trees for Hamming-distance search over 64-bit fingerprints.

Every node has a vantage point and one child for each Hamming distance from it. Measured on all 64
bits, nearly all fingerprints lie 32 +/- 4 bits from any point, so the triangle inequality prunes almost
nothing. Each level therefore measures distance on its own 4-bit block. A query at distance ``q`` differs
from every point in child ``c`` in at least ``|q - c|`` of those bits, and since the blocks are disjoint,
these lower bounds add up along a path. A branch is pruned once their sum exceeds its level's limit.

With the full radius as the limit, a query would traverse nearly every branch near the root, and so nearly
every shard. A ``Forest`` has several trees that start at different bit offsets, each with much lower limits.

A node's vantage point is a hash of its path, so trees built in different tasks are parts of one global tree.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from sessionrank.llm.texts import lengths_to_offsets, concat_ranges, slices

_LEVEL_BITS = 4
_DEPTH = 64 // _LEVEL_BITS
_FANOUT = _LEVEL_BITS + 1
# Maximum number of branches or comparisons processed in one batch, to bound memory use.
_STEP_SIZE = 2**16

_POPCOUNT_TABLE = np.array(
    [bin(block).count("1") for block in range(2**_LEVEL_BITS)], np.int8
)

Pairs = tuple[np.ndarray, np.ndarray]


def _extract_bit_blocks(points: np.ndarray) -> np.ndarray:
    """Split each point into one bit block per level, returning a (levels, points) matrix."""
    shifts = range(0, 64, _LEVEL_BITS)
    return np.stack(
        [
            (points >> np.uint64(shift)).astype(np.uint8) % 2**_LEVEL_BITS
            for shift in shifts
        ]
    )


def _child_paths(paths: np.ndarray) -> np.ndarray:
    """Return the path hash of each child of each node."""
    hashes = (
        paths[:, None] + np.arange(1, _FANOUT + 1, dtype=np.uint64)
    ).ravel() * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


def _rotate_right(points: np.ndarray, bits: int) -> np.ndarray:
    return (points >> np.uint64(bits % 64)) | (points << np.uint64(-bits % 64))


class Forest:
    """A set of trees that together find every pair within Hamming distance ``radius``.

    The levels form a ring of ``size`` segments, and each tree starts at a different one. For any pair within
    the radius, there is a starting segment from which the cumulative distance never exceeds a proportional share
    of the radius (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018). With a
    radius of 4, a tree thus allows no differing bits in its first segment, one in its first two, and so on.

    Attributes:
        limits: Maximum cumulative Hamming distance for each tree and depth.
    """

    def __init__(self, radius: int):
        self.size = min(radius + 1, _DEPTH)
        segments = np.arange(_DEPTH) * self.size // _DEPTH
        self._first_levels = np.searchsorted(segments, range(self.size)).tolist()
        segment_counts = [
            (np.roll(segments, -first) - tree) % self.size + 1
            for tree, first in enumerate(self._first_levels)
        ]
        self.limits = [
            (count * radius // self.size).tolist() for count in segment_counts
        ]

    def turn(self, points: np.ndarray, tree: int) -> np.ndarray:
        """Rotate points so that the given tree's first segment occupies the lowest bits."""
        return _rotate_right(points, _LEVEL_BITS * self._first_levels[tree])

    def turn_back(self, points: np.ndarray, tree: int) -> np.ndarray:
        return _rotate_right(points, -_LEVEL_BITS * self._first_levels[tree])

    def first_to_find(self, diff_bits: np.ndarray) -> np.ndarray:
        """Return the first tree guaranteed to find each pair within the radius, given the pair's XOR."""
        distances = (
            _POPCOUNT_TABLE[_extract_bit_blocks(self.turn(diff_bits, tree))]
            .cumsum(axis=0)
            .T
            for tree in range(self.size)
        )
        return np.argmax(
            [
                (distance <= limits).all(axis=1)
                for distance, limits in zip(distances, self.limits)
            ],
            axis=0,
        )


class _Level(NamedTuple):
    """The inner nodes at one depth. Child ``c`` of node ``n`` is entry ``n * _FANOUT + c`` of the per-child arrays."""

    vantage: np.ndarray
    start: np.ndarray
    size: np.ndarray
    inner_node: np.ndarray


class VantageTree:
    """A vantage-point tree over unsigned 64-bit ``points``, stored in depth-first order."""

    def __init__(self, points: np.ndarray, leaf_size: int = 24):
        self.points = points.copy()
        self._levels: list[_Level] = []
        paths = np.zeros(1, np.uint64)
        start = np.zeros(1, np.int64)
        size = np.array([len(points)])
        while len(paths):
            depth = len(self._levels)
            vantage = (paths >> np.uint64(64 - _LEVEL_BITS)).astype(np.uint8)
            indices = concat_ranges(start, size)
            nodes = np.repeat(np.arange(len(paths)), size)
            node_points = self.points[indices]
            block = (node_points >> np.uint64(depth * _LEVEL_BITS)).astype(
                np.uint8
            ) % 2**_LEVEL_BITS
            children = nodes * _FANOUT + _POPCOUNT_TABLE[block ^ vantage[nodes]]
            self.points[indices] = node_points[np.argsort(children, kind="stable")]
            sizes = np.bincount(children, minlength=len(paths) * _FANOUT).reshape(
                -1, _FANOUT
            )
            start = (start[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
            size = sizes.ravel()
            is_inner = (size > leaf_size) & (depth + 1 < _DEPTH)
            self._levels.append(
                _Level(
                    vantage, start, size, np.where(is_inner, is_inner.cumsum() - 1, -1)
                )
            )
            paths = _child_paths(paths)[is_inner]
            start = start[is_inner]
            size = size[is_inner]

    def leaves_within(
        self, queries: np.ndarray, limits: Sequence[int]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (query index, leaf start, leaf size) for all unpruned leaves, including empty ones."""
        blocks = _extract_bit_blocks(queries)
        count = len(queries)
        stack = [
            (0, np.arange(count), np.zeros(count, np.int64), np.zeros(count, np.int8))
        ]
        while stack:
            depth, query, node, path_bound = stack.pop()
            if len(query) > _STEP_SIZE:
                stack += [
                    (depth, *half)
                    for half in zip(
                        *(np.array_split(arr, 2) for arr in (query, node, path_bound))
                    )
                ]
                continue
            level = self._levels[depth]
            slack = limits[depth] - path_bound
            distance = _POPCOUNT_TABLE.take(blocks[depth][query] ^ level.vantage[node])
            first_child = np.maximum(distance - slack, 0)
            child_counts = (
                np.minimum(distance + slack, _LEVEL_BITS) - first_child + 1
            ).astype(np.int64)
            parent = np.repeat(np.arange(len(query)), child_counts)
            child = concat_ranges(node * _FANOUT + first_child, child_counts)
            next_node = level.inner_node[child]
            leaf = np.flatnonzero(next_node < 0)
            inner = np.flatnonzero(next_node >= 0)
            if len(leaf):
                yield query[parent[leaf]], level.start[child[leaf]], level.size[
                    child[leaf]
                ]
            if len(inner):
                parent = parent[inner]
                level_bound = np.abs(
                    (child[inner] - node[parent] * _FANOUT).astype(np.int8)
                    - distance[parent]
                )
                stack.append(
                    (
                        depth + 1,
                        query[parent],
                        next_node[inner],
                        path_bound[parent] + level_bound,
                    )
                )

    def search(self, queries: np.ndarray, limits: Sequence[int]) -> Iterator[Pairs]:
        """Yield batches of (query index, point index) pairs within Hamming distance ``limits[-1]``.

        The results include every pair that satisfies the limit at each depth.
        """
        for query, start, size in self.leaves_within(queries, limits):
            offsets = lengths_to_offsets(size)
            for chunk in slices(offsets, _STEP_SIZE):
                point = concat_ranges(start[chunk], size[chunk])
                diff_bits = (
                    np.repeat(queries[query[chunk]], size[chunk]) ^ self.points[point]
                )
                matches = np.flatnonzero(np.bitwise_count(diff_bits) <= limits[-1])
                if len(matches):
                    yield query[
                        np.searchsorted(
                            offsets, offsets[chunk.start] + matches, "right"
                        )
                        - 1
                    ], point[matches]


class ShardMap:
    """A partitioner that builds the top of a tree from a sample and splits its leaves into ``shards`` balanced ranges.

    The sample only affects load balancing: every fingerprint maps to exactly one shard.
    """

    def __init__(self, sample: np.ndarray, shards: int):
        self._shards = shards
        self._tree = VantageTree(sample, leaf_size=len(sample) // (2 * shards))

    def reach(self, points: np.ndarray, limits: Sequence[int]) -> Pairs:
        """Return (point index, shard) pairs for all shards that may hold a match within the limits, sorted by point."""
        encoded_pairs = [
            np.unique(
                point * self._shards
                + start * self._shards // (len(self._tree.points) + 1)
            )
            for point, start, _ in self._tree.leaves_within(points, limits)
        ]
        return np.divmod(np.unique(np.concatenate(encoded_pairs)), self._shards)

    def route(
        self, points: np.ndarray, limits: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Route points to shards, returning point indices, target shards and query-only flags.

        A cross-shard match can be found from either side, so only one shard in each pair sends queries
        to the other. The direction alternates to balance the load.
        """
        point, shard = self.reach(points, limits)
        home_shard = self.reach(points, [0] * _DEPTH)[1][point]
        should_send = (shard == home_shard) | (
            (shard > home_shard) == ((shard + home_shard) % 2 == 0)
        )
        return (
            point[should_send],
            shard[should_send],
            (shard != home_shard)[should_send],
        )
