"""Tests that samples follow their exact distributions and that shuffling preserves every row and fills every slot."""

import math
import re
import zlib
from collections import Counter
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from sessionrank.llm import queries
from sessionrank.llm.communication_matrix import (
    sample_communication_matrix,
    sample_hypergeometric,
)
from sessionrank.llm.sharding import (
    ShardingConfig,
    shard_sizes,
    shuffle_into_shards,
    write_shards,
)
from tests.comparison import physical_plan, collect_sorted_rows
from tests.llm import corpus


def passes_chi_square_test(
    observed: np.ndarray, expected: np.ndarray, dof: int
) -> bool:
    """Return whether Pearson's chi-square statistic is within four standard deviations of its mean."""
    return abs(((observed - expected) ** 2 / expected).sum() - dof) < 4 * math.sqrt(
        2 * dof
    )


def draws_of(spark, count: int, *params: int) -> np.ndarray:
    return (
        spark.range(count)
        .select(sample_hypergeometric(*map(lit, params), col("id")))
        .toArrow()[0]
        .to_numpy()
    )


def all_shard_slots(num_rows: int, num_shards: int) -> list[tuple]:
    return [
        (shard, slot)
        for shard, size in enumerate(shard_sizes(num_rows, num_shards))
        for slot in range(size)
    ]


@pytest.mark.parametrize(
    ("marked", "others", "draws"),
    [(1, 1, 1), (7, 5, 9), (3, 1000, 400), (4000, 9000, 2500)],
)
def test_samples_follow_hypergeometric_distribution(spark, marked, others, draws):
    counts = np.bincount(
        draws_of(spark, 20_000, marked, others, draws), minlength=draws + 1
    )
    weights = [
        math.comb(marked, outcome) * math.comb(others, draws - outcome)
        for outcome in range(draws + 1)
    ]
    total = sum(weights)
    expected = np.array([20_000 * weight / total for weight in weights])
    valid_bins = expected > 5
    assert passes_chi_square_test(
        counts[valid_bins], expected[valid_bins], valid_bins.sum() - 1
    )
    assert not counts[expected < 1e-6].any()


def test_hypergeometric_handles_degenerate_cases_and_large_populations(spark):
    cases = {
        (0, 0, 0): 0,
        (1, 0, 1): 1,
        (0, 1, 1): 0,
        (500, 700, 1200): 500,
        (500, 700, 0): 0,
    }
    assert {args: set(draws_of(spark, 5, *args)) for args in cases} == {
        args: {n} for args, n in cases.items()
    }
    samples = draws_of(spark, 1000, 10**10, 3 * 10**10, 100_000)
    expected_std = math.sqrt(100_000 * 3 / 16)
    assert samples.mean() == pytest.approx(
        25_000, abs=4 * expected_std / math.sqrt(1000)
    )
    assert samples.std() == pytest.approx(expected_std, rel=0.1)


def test_communication_matrix_has_exact_marginals_and_uniform_shuffle_variance(spark):
    sent = [0, 20_000, 1, *range(100, 400)]
    received = shard_sizes(sum(sent), 11)
    matrix = np.diff(
        [
            offsets
            for _, offsets in collect_sorted_rows(
                sample_communication_matrix(spark, sent, received, 7)
            )
        ]
    )
    assert matrix.min() >= 0
    assert matrix.sum(axis=1).tolist() == sent
    assert matrix.sum(axis=0).tolist() == received + [0] * 5
    assert passes_chi_square_test(
        matrix[3:, :11], np.outer(sent[3:], received) / sum(sent), 300 * 10
    )


def test_shuffle_is_uniform_and_deterministic_per_seed(spark):
    def get_shuffled_ids(config: ShardingConfig) -> np.ndarray:
        rows = np.array(
            collect_sorted_rows(
                shuffle_into_shards(spark.range(0, 30_000, 1, 6), config),
                "shard",
                "slot",
                "id",
            )
        )
        assert list(map(tuple, rows[:, :2])) == all_shard_slots(30_000, 5)
        return rows[:, 2]

    ids = get_shuffled_ids(ShardingConfig(shards=5))
    assert sorted(ids) == list(range(30_000))
    assert passes_chi_square_test(
        np.histogram2d(ids, np.arange(30_000), 30)[0], np.array(30_000 / 900), 29 * 29
    )
    assert (np.diff(ids) > 0).sum() == pytest.approx(
        15_000, abs=4 * math.sqrt(30_000 / 12)
    )
    assert np.array_equal(
        ids, get_shuffled_ids(ShardingConfig(shards=5, part_rows=100))
    )
    assert np.mean(ids == get_shuffled_ids(ShardingConfig(shards=5, seed=2))) < 0.001


@pytest.mark.parametrize("shards", [1, 3, 100])
def test_shuffle_preserves_edge_case_and_skewed_rows_without_broadcasts(
    strained_spark, shards
):
    docs = corpus.frame(
        strained_spark, corpus.edge_case_rows() + [(0, "same")] * 40, clashing=True
    )
    conflicting_df = docs.withColumns(
        {name: lit(name) for name in ("sender", "turn", "part", "lot", "cuts", "_0")}
    )
    sharded_df = shuffle_into_shards(
        conflicting_df.withColumn("Shard", lit("old")), ShardingConfig(shards)
    )
    rows = sharded_df.collect()
    assert sharded_df.columns == [*conflicting_df.columns, "shard", "slot"]
    assert Counter(row[:-2] for row in rows) == Counter(
        map(tuple, conflicting_df.collect())
    )
    assert sorted(row[-2:] for row in rows) == all_shard_slots(54, shards)


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    config = ShardingConfig(shards=3, part_rows=10)
    docs = spark.range(0, 500, 1, 4)
    written_rows = []
    for shard, first_slot, row_count, file in collect_sorted_rows(
        write_shards(docs, str(tmp_path / "shards [1]"), config)
    ):
        part = pq.ParquetFile(unquote(urlparse(file).path)).read().to_pydict()
        assert part["slot"] == list(range(first_slot, first_slot + row_count))
        written_rows += [(shard, *row) for row in zip(part["slot"], part["id"])]
    assert written_rows == collect_sorted_rows(
        shuffle_into_shards(docs, config), "shard", "slot", "id"
    )


def test_query_assigns_every_document_with_one_shuffle_and_no_python_operators(
    spark, corpus_dir, corpus_rows
):
    assignments_df = queries.shard_assignments(spark, corpus_dir)
    assert physical_plan(assignments_df).count("Exchange hashpartitioning") == 1
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", physical_plan(assignments_df)
    )
    rows = assignments_df.collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in corpus_rows]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    )
    assert Counter((*row[:4], row.grown_shard) for row in rows) == expected
    assert sorted((row.shard, row.slot) for row in rows) == all_shard_slots(
        len(texts), 16
    )


def test_empty_table_returns_no_rows(spark, empty_corpus_dir):
    assert queries.shard_assignments(spark, empty_corpus_dir).collect() == []
