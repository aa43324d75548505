"""Tests that SimHash fingerprints, pairs and connected components match brute-force results."""

from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from sessionrank.llm import queries, simhash
from sessionrank.llm.components import connected_components
from sessionrank.llm.simhash import (
    SimHashConfig,
    cluster_fingerprints,
    find_fingerprint_pairs,
)
from sessionrank.llm.vantage_tree import Forest, ShardMap, VantageTree
from tests.llm import corpus


def fingerprint(text: str | None) -> int:
    words = corpus.split_words(corpus.lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def near(points: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count(points[:, None] ^ points) <= radius


def min_component_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = next_labels
    return labels


def clustered_points(count: int) -> np.ndarray:
    """Generate random walks that flip up to six bits per step, with a third of the points in one dense cluster."""
    rng = np.random.default_rng(count)
    points = [0, 2**64 - 1]
    for n in range(count):
        origin, bit_width = (
            (points[5], 14) if n % 3 == 0 and n > 9 else (points[-2], 64)
        )
        flip_mask = sum(
            1 << int(bit)
            for bit in rng.choice(bit_width, rng.integers(1, 7), replace=False)
        )
        points.append(
            int(rng.integers(2**64, dtype=np.uint64))
            if n % 7 == 1
            else origin ^ flip_mask
        )
    return np.unique(np.array(points, np.uint64))


@pytest.mark.parametrize(("radius", "leaf_size"), [(0, 1), (4, 1), (4, 24), (9, 5)])
def test_tree_search_finds_every_pair_once(radius, leaf_size):
    tree = VantageTree(clustered_points(1500), leaf_size)
    batches = tree.search(tree.points, [radius] * 16)
    pairs = [
        pair for query, point in batches for pair in zip(query.tolist(), point.tolist())
    ]
    assert sorted(pairs) == [
        tuple(pair) for pair in np.argwhere(near(tree.points, radius)).tolist()
    ]


def test_pruning_improves_with_tree_size_and_shards_are_balanced():
    points = np.random.default_rng(0).integers(2**64, size=400_000, dtype=np.uint64)

    def get_mean_comparisons(count: int) -> float:
        leaves = VantageTree(points[:count]).leaves_within(points[:200], [4] * 16)
        return sum(size.sum() for _, _, size in leaves) / 200

    assert get_mean_comparisons(400_000) < min(
        0.05 * 400_000, 4 * get_mean_comparisons(40_000)
    )
    _, shard, is_probe = ShardMap(points[: 64 * 200], 200).route(
        points[-10_000:], [4] * 16
    )
    assert (~is_probe).sum() == 10_000 and np.bincount(
        shard[~is_probe]
    ).max() < 3 * 10_000 / 200


@pytest.mark.parametrize("radius", range(6))
def test_forest_covers_every_distribution_of_differing_bits(radius):
    block_assignments = np.array(
        list(combinations_with_replacement(range(16), radius)), int
    )
    bit_counts = (block_assignments[:, :, None] == np.arange(16)).sum(axis=1)
    bit_counts = bit_counts[bit_counts.max(axis=1) <= 4]
    xor_masks = (
        (2**bit_counts - 1).astype(np.uint64) << np.arange(0, 64, 4, dtype=np.uint64)
    ).sum(axis=1)
    forest = Forest(radius)
    for tree, limits in enumerate(forest.limits):
        permuted = forest.turn(xor_masks[forest.first_to_find(xor_masks) == tree], tree)
        for depth, limit in enumerate(limits):
            assert np.all(
                np.bitwise_count(permuted << np.uint64(60 - 4 * depth)) <= limit
            )


def test_routing_fan_out_stays_low_with_thousands_of_shards():
    points = np.random.default_rng(0).integers(2**64, size=64 * 4096, dtype=np.uint64)
    forest = Forest(4)
    shard_map = ShardMap(points[500:], 4096)
    assert (
        sum(len(shard_map.route(points[:500], limits)[0]) for limits in forest.limits)
        < 30 * 500
    )


@pytest.mark.parametrize("radius", [0, 4, 17])
def test_sharded_pairs_and_clusters_match_brute_force(spark, radius):
    points = clustered_points(1500 if radius == 4 else 200)
    signed = points.view(np.int64)
    adjacency = near(points, radius)
    df = spark.createDataFrame(pa.table({"fingerprint": np.tile(signed, 2)}))
    config = SimHashConfig(max_distance=radius, shard_size=40)
    pairs = sorted(
        tuple(sorted(pair)) for pair in find_fingerprint_pairs(df, config).collect()
    )
    assert pairs == sorted(
        tuple(sorted(pair))
        for pair in signed[np.argwhere(np.triu(adjacency, 1))].tolist()
    )
    expected = list(
        zip(signed.tolist(), min_component_labels(adjacency, signed).tolist())
    )
    assert Counter(map(tuple, cluster_fingerprints(df, config).collect())) == Counter(
        expected * 2
    )


def test_connected_components_handles_chains_hubs_self_loops_and_duplicate_edges(spark):
    chain = np.random.default_rng(1).permutation(40).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((150, n) for n in range(100, 200)),
        (7, 7),
        (300, 301),
        (301, 300),
        (400, None),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        range(101, 200), 100
    ) | {301: 300}


def test_query_matches_brute_force_on_every_row(spark, corpus_dir, corpus_rows):
    fingerprints = np.array([fingerprint(row[1]) for row in corpus_rows], np.uint64)
    null_sentinel = 2**63 - 1
    ids = np.array([null_sentinel if row[0] is None else row[0] for row in corpus_rows])
    component_ids = min_component_labels(near(fingerprints, 4), ids)
    expected = [
        (row[0], f"{value:016x}", None if component == null_sentinel else component)
        for row, value, component in zip(
            corpus_rows, fingerprints.tolist(), component_ids.tolist()
        )
    ]
    rows = queries.near_duplicate_groups(spark, corpus_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert sum(
        row.component_size
        for row in rows
        if row.kept and row.doc_id == row.component_id
    ) == len(rows)


def test_empty_table_returns_no_rows(spark, empty_corpus_dir):
    assert queries.near_duplicate_groups(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize("piece_bytes", [1, 9, 500])
def test_fingerprint_is_independent_of_chunk_size(monkeypatch, piece_bytes):
    monkeypatch.setattr(simhash, "_PIECE_BYTES", piece_bytes)
    for text in [
        "",
        " " * 600,
        "ONE  two\n three" + " " * 600,
        "a b c d",
        "x" * 900,
        corpus.prose(1, 700).upper(),
    ]:
        (actual,) = simhash._compute_fingerprints(
            pa.array([text]), SimHashConfig()
        ).view("u8")
        assert actual == fingerprint(text)
