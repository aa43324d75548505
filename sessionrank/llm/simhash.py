"""Near-duplicate detection using SimHash, with sharded vantage-point trees for exact neighbor search.

Fingerprints are deduplicated first. Each distinct fingerprint is indexed in one shard per tree and is
also sent as a query to the shards whose boundary lies within its search radius. Shards emit only enough
edges to keep their components connected, so a large cluster of near-duplicates never expands into all pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, lpad, struct

from sessionrank.llm.components import DisjointSets, connected_components
from sessionrank.llm.groups import (
    bounded_sample,
    salted_lookup,
    get_shuffle_partitions,
    with_group_aggregates,
)
from sessionrank.llm.locators import (
    LOCATOR,
    ensure_parquet_scan,
    drop_rows,
    select_with_locators,
)
from sessionrank.llm.texts import (
    Words,
    binary_array,
    map_texts,
    iter_segments,
    concat_ranges,
    raw_bytes,
)
from sessionrank.llm.vantage_tree import Forest, Pairs, ShardMap, VantageTree
from sessionrank.operators.skew import repartition_if_small
from sessionrank.sources.scratch import materialize

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_TEXTS_COUNTED_AT_ONCE = 2048
_PIECE_BYTES = 2**20
_MIN_SHARD_SIZE = 1024


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity and sharding settings. The two sharding settings never affect the result.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        max_distance: Maximum Hamming distance at which two fingerprints match.
        seed: XXH64 seed used to hash shingles.
        shard_size: Approximate maximum number of fingerprints indexed by one task.
        sample_per_shard: Number of fingerprints sampled per shard to balance the shards.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    shard_size: int = 2_000_000
    sample_per_shard: int = 64

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.shard_size, self.sample_per_shard) < 1
            or not 0 <= self.max_distance <= 64
        ):
            raise ValueError(
                "sizes must be positive, and max_distance must lie between 0 and 64"
            )


def _sum_bit_votes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the per-bit votes (+1 if set, -1 if unset) over consecutive groups of ``counts`` hashes."""
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    set_bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(set_bit_counts) - counts[:, None]


def _text_bit_votes(words: Words, config: SimHashConfig) -> np.ndarray:
    width = np.minimum(words.counts, config.shingle_words)
    shingle_counts = np.where(width > 0, words.counts - width + 1, 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    return _sum_bit_votes(
        words.hash_runs(starts, starts + np.repeat(width, shingle_counts), config.seed),
        shingle_counts,
    )


def _long_text_bit_votes(text: pa.Array, config: SimHashConfig) -> np.ndarray:
    """Sum bit votes segment by segment, prefixing each segment with the last words of the previous one."""
    votes, overlap = [], b""
    for segment in iter_segments(memoryview(raw_bytes(text)[0]), _PIECE_BYTES):
        words = Words(pa.array([overlap + segment.lower()]))
        if len(words) >= config.shingle_words:
            votes.append(_text_bit_votes(words, config))
        data, offsets = words.spaced
        overlap = data[
            offsets[max(len(words) - config.shingle_words + 1, 0)] :
        ].tobytes()
    return sum(votes) if votes else _text_bit_votes(Words(pa.array([overlap])), config)


def _compute_fingerprints(texts: pa.Array, config: SimHashConfig) -> np.ndarray:
    is_long = len(texts) == 1 and texts.nbytes > _PIECE_BYTES
    votes = (
        _long_text_bit_votes(texts, config)
        if is_long
        else _text_bit_votes(Words(pc.ascii_lower(texts)), config)
    )
    return np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()


def with_fingerprints(
    df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Replace a non-null ``text`` column with its 64-bit ``fingerprint``, which is 0 for texts with no words."""

    def kernel(texts: pa.Array) -> list[np.ndarray]:
        starts = range(0, len(texts), _TEXTS_COUNTED_AT_ONCE)
        return [
            np.concatenate(
                [
                    _compute_fingerprints(
                        texts.slice(start, _TEXTS_COUNTED_AT_ONCE), config
                    )
                    for start in starts
                ]
            )
        ]

    return map_texts(df, "text", kernel, "fingerprint long")


class _Shard:
    """Search index over the fingerprints assigned to one shard of one tree in the forest."""

    def __init__(self, forest: Forest, tree: int, fingerprints: np.ndarray):
        self._forest, self._tree = forest, tree
        # Use Spark's signed order so all trees link a cluster to the same member, which is often its final root.
        sorted_fingerprints = np.sort(fingerprints.view(np.int64))
        self._residents = sorted_fingerprints.view(np.uint64)
        self._index = VantageTree(forest.turn(self._residents, tree))
        self._numbers = np.searchsorted(
            sorted_fingerprints,
            forest.turn_back(self._index.points, tree).view(np.int64),
        )

    def _search(self, queries: np.ndarray) -> Iterator[Pairs]:
        for query_idx, point_idx in self._index.search(
            self._forest.turn(queries, self._tree), self._forest.limits[self._tree]
        ):
            yield query_idx, self._numbers[point_idx]

    def all_links(self, query_batches: Iterator[np.ndarray]) -> Iterator[Pairs]:
        """Yield edges within the shard and from cross-shard queries, excluding those reported by another tree."""
        for queries in chain([self._residents], query_batches):
            for query_idx, point_idx in self._search(queries):
                left = queries[query_idx]
                right = self._residents[point_idx]
                emit_mask = self._forest.first_to_find(left ^ right) == self._tree
                if queries is self._residents:
                    emit_mask &= query_idx < point_idx
                yield left[emit_mask], right[emit_mask]

    def spanning_links(self, query_batches: Iterator[np.ndarray]) -> Iterator[Pairs]:
        """Yield at most one edge per indexed fingerprint and per query, preserving the connectivity of ``all_links``."""
        components = DisjointSets(len(self._residents))
        for query_idx, point_idx in self._search(self._residents):
            components.join(query_idx, point_idx)
        for queries in query_batches:
            match_idx = np.full(len(queries), -1)
            for query_idx, point_idx in self._search(queries):
                match_idx[query_idx] = np.where(
                    match_idx[query_idx] < 0, point_idx, match_idx[query_idx]
                )
                components.join(match_idx[query_idx], point_idx)
            yield queries[match_idx >= 0], self._residents[
                components.roots(match_idx[match_idx >= 0])
            ]
        roots = self._residents[components.roots(np.arange(len(self._residents)))]
        yield self._residents[roots != self._residents], roots[roots != self._residents]


_ShardSearch = Callable[[_Shard, Iterator[np.ndarray]], Iterator[Pairs]]


def _build_shard_maps(
    distinct_df: DataFrame, forest: Forest, config: SimHashConfig
) -> list[ShardMap]:
    total = distinct_df.count()
    shards_for_parallelism = min(
        get_shuffle_partitions(distinct_df.sparkSession) // forest.size,
        total // _MIN_SHARD_SIZE,
    )
    num_shards = max(1, shards_for_parallelism, -(-total // config.shard_size))
    sample = bounded_sample(
        distinct_df, "fingerprint", config.sample_per_shard * (num_shards - 1), total
    ).toArrow()
    points = sample["fingerprint"].to_numpy().view(np.uint64)
    return [
        ShardMap(forest.turn(points, tree), num_shards) for tree in range(forest.size)
    ]


def _rebatch(arrays: Iterator[np.ndarray], size: int = 2**16) -> Iterator[np.ndarray]:
    buffer, num_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        num_buffered += len(array)
        if num_buffered >= size:
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _search_shards(
    fingerprints: DataFrame, config: SimHashConfig, search: _ShardSearch
) -> DataFrame:
    """Shuffle distinct fingerprints in packed batches. Each task indexes one shard at a time and streams its queries."""
    distinct_df = materialize(fingerprints.select("fingerprint").distinct())
    forest = Forest(config.max_distance)
    shard_maps = _build_shard_maps(distinct_df, forest, config)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in _rebatch(
            batch["fingerprint"].to_numpy().view(np.uint64)
            for batch in filter(len, batches)
        ):
            for tree, shard_map in enumerate(shard_maps):
                point_idx, shard_ids, is_query = shard_map.route(
                    forest.turn(points, tree), forest.limits[tree]
                )
                routing_keys = 2 * (shard_ids * forest.size + tree) + is_query
                order = np.argsort(routing_keys, kind="stable")
                unique_keys, starts = np.unique(routing_keys[order], return_index=True)
                payloads = binary_array(
                    points[point_idx[order]].view(np.uint8),
                    8 * np.append(starts, len(order)),
                )
                columns = [
                    unique_keys // 2,
                    unique_keys % 2 == 1,
                    payloads.cast(pa.binary()),
                ]
                yield pa.record_batch(columns, ["shard", "visiting", "parcel"])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for shard_id, shard_rows in groupby(rows, lambda row: row[0]):
            rows_by_role = groupby(shard_rows, lambda row: row[1])
            is_query, index_rows = next(rows_by_role)
            if is_query:
                continue
            shard = _Shard(
                forest,
                shard_id % forest.size,
                np.frombuffer(b"".join(row[2] for row in index_rows), "u8"),
            )
            query_batches = (
                np.frombuffer(row[2], "u8")
                for _, query_rows in rows_by_role
                for row in query_rows
            )
            for left, right in search(shard, _rebatch(query_batches)):
                yield pa.record_batch(
                    [left.view(np.int64), right.view(np.int64)], ["left", "right"]
                )

    routed_df = repartition_if_small(distinct_df).mapInArrow(
        route_to_shards, "shard long, visiting boolean, parcel binary"
    )
    sharded_df = routed_df.repartitionById(
        get_shuffle_partitions(distinct_df.sparkSession), col("shard").cast("int")
    )
    return sharded_df.sortWithinPartitions("shard", "visiting").mapInArrow(
        search_partition, "left long, right long"
    )


def find_fingerprint_pairs(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``max_distance`` once, as ``left`` and ``right``."""
    return _search_shards(fingerprints, config, _Shard.all_links)


def cluster_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add a ``root`` column with the smallest ``fingerprint`` in each row's connected component."""
    # The spanning edges depend on input order, so materialize them before the next shuffle.
    edges_df = materialize(_search_shards(fingerprints, config, _Shard.spanning_links))
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    joined_df = salted_lookup(
        fingerprints, roots_df, "fingerprint", fingerprints.columns
    )
    return joined_df.withColumn("root", coalesce("root", "fingerprint"))


def _compute_dedup_decisions(scan: DataFrame, config: SimHashConfig) -> DataFrame:
    clustered_df = materialize(
        cluster_fingerprints(
            materialize(
                with_fingerprints(
                    repartition_if_small(select_with_locators(scan)), config
                )
            ),
            config,
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", *LOCATOR)
    return with_group_aggregates(
        clustered_df,
        ["root"],
        LOCATOR,
        first=F.min(sort_key),
        component_size=count("*"),
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        "component_size",
        sort_key.eqNullSafe(col("first")).alias("kept"),
        *LOCATOR,
    )


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Group documents into connected components of matching fingerprints.

    Texts are lowercased (ASCII only), and shingles are weighted by frequency. A tied bit vote resolves
    to 0. Null texts and texts with no words get fingerprint 0, which is matched like any other. Very long
    texts are processed one megabyte at a time. Only the ``doc_id`` and ``text`` columns are read.

    Returns:
        One row per input row (none for an empty table): ``doc_id``, ``fingerprint`` as 16 hex digits,
        ``component_id`` (the component's smallest id; null only if all ids are null), ``component_size``
        and ``kept``, which is true for exactly one row with that id.
    """
    return _compute_dedup_decisions(ensure_parquet_scan(docs), config).drop(*LOCATOR)


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all columns unchanged."""
    scan = ensure_parquet_scan(docs)
    return drop_rows(scan, _compute_dedup_decisions(scan, config).where("NOT kept"))
