"""Tests for similarity search against a brute-force all-pairs baseline."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sessionrank.config import BandingConfig
from sessionrank.operators import blocks, neighbour_graph, set_join
from sessionrank.operators.catalogue import Catalogue
from tests.comparison import collect_sorted_rows
from tests.sample_data import as_frame, items


@pytest.fixture(scope="module")
def sets():
    """Map items to sets with near-duplicate clusters, a set shared by a third of items, and pairs at cosine 0.9."""
    rng = random.Random(6)
    property_sets = list(
        map(frozenset, [range(10), range(1, 11), range(81), range(100), [500]])
    )
    for _ in range(40):
        base = frozenset(rng.sample(range(130), rng.choice([2, 5, 12, 20, 45])))
        property_sets += [
            base ^ frozenset(rng.sample(range(130), rng.randrange(6))) for _ in range(5)
        ]
    property_sets += [property_sets[20]] * 100
    return dict(zip(rng.sample(range(10**12), len(property_sets)), property_sets))


@pytest.fixture(scope="module")
def catalogue(spark, sets):
    property_strings = {
        item: "|".join(map(str, properties)) for item, properties in sets.items()
    }
    return Catalogue.encode(
        as_frame(spark, "item_metadata", items({**property_strings, 1: None}))
    )


def squared_cosine(left, right):
    return Fraction(len(left & right) ** 2, len(left) * len(right))


def exact_neighbours(sets, item):
    similarities = {
        other: squared_cosine(sets[item], properties)
        for other, properties in sets.items()
        if other != item
    }
    return sorted(
        ((other, score) for other, score in similarities.items() if score),
        key=lambda pair: (-pair[1], pair[0]),
    )


@pytest.mark.parametrize("threshold", ["0.9", "0.6"])
def test_similar_sets_finds_all_pairs_in_oversized_buckets(
    catalogue, sets, monkeypatch, threshold
):
    monkeypatch.setattr(set_join, "_BUCKET_ROWS", 3)
    canonical_ids = sorted(
        {
            min(item for item in sets if sets[item] == properties)
            for properties in sets.values()
        }
    )
    squared_threshold = Fraction(threshold) ** 2
    expected = [
        (a, b)
        for a, b in combinations(canonical_ids, 2)
        if squared_cosine(sets[a], sets[b]) >= squared_threshold
    ]
    assert (
        collect_sorted_rows(
            set_join.similar_sets(catalogue, float(threshold)), "item_a", "item_b"
        )
        == expected
    )


def neighbour_recall(sets, rows):
    """Assert that there are no false positives and return recall against the exact top 10 neighbours."""
    squared_threshold = Fraction("0.8") ** 2
    true_neighbours = {
        item: {
            other: score
            for other, score in exact_neighbours(sets, item)
            if score >= squared_threshold
        }
        for item in sets
    }
    top_scores = {
        item: list(neighbours.values())[:10]
        for item, neighbours in true_neighbours.items()
    }
    assert len({(row.item_id, row.neighbour_id) for row in rows}) == len(rows)
    assert max(row.rank for row in rows) == 10
    assert all(
        row.cosine**2
        == pytest.approx(float(true_neighbours[row.item_id][row.neighbour_id]))
        for row in rows
    )
    hits = sum(
        true_neighbours[row.item_id][row.neighbour_id] >= top_scores[row.item_id][-1]
        for row in rows
    )
    return hits / sum(map(len, top_scores.values()))


def test_approximate_neighbours_have_high_recall_and_no_false_positives(
    catalogue, sets
):
    assert (
        neighbour_recall(
            sets, neighbour_graph.approximate_neighbours(catalogue).collect()
        )
        >= 0.98
    )


def test_refinement_restores_recall_for_large_cluster_with_split_buckets(
    spark, strained_spark
):
    rng = random.Random(3)
    cluster = {
        item: frozenset(range(30)) ^ frozenset(rng.sample(range(60), rng.randint(1, 3)))
        for item in range(400)
    }
    property_strings = {
        item: "|".join(map(str, properties)) for item, properties in cluster.items()
    }

    def compute_recall(session, banding):
        catalogue = Catalogue.encode(
            as_frame(session, "item_metadata", items(property_strings))
        )
        return neighbour_recall(
            cluster,
            neighbour_graph.approximate_neighbours(
                catalogue, banding=banding
            ).collect(),
        )

    assert (
        compute_recall(spark, BandingConfig(refinements=0))
        < 0.98
        <= compute_recall(strained_spark, BandingConfig())
    )
