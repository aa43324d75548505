"""Tests for sums over all classes: tile partitioning and comparison with the reference formula."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from sessionrank.functions import arrow
from sessionrank.operators import blocks


@pytest.mark.parametrize("visited_blocks", [1, 3])
def test_requested_tiles_are_partitioned_one_per_core(spark, visited_blocks):
    def describe_tile(left, right):
        return pa.table(
            {
                "task": [TaskContext.get().partitionId()],
                "left": [len(left)],
                "right": [len(right)],
            }
        )

    requests = spark.range(6000).selectExpr("id", f"id % {visited_blocks} AS block")
    classes = spark.range(50).selectExpr("id % 5 AS block")
    tiles = blocks.reduce_requested_tiles(
        requests, "id", classes, 160, describe_tile, "task int, left int, right int"
    ).collect()
    assert sorted(tile.task for tile in tiles) == list(
        range(spark.sparkContext.defaultParallelism)
    )
    assert sum(tile.left for tile in tiles) == 6000
    assert {tile.right for tile in tiles} == {10}


def make_tile(features, counts, sizes, smoothing):
    """Return a tile's cases, its classes (some with duplicates) and the reference log-sum-exp for each case."""
    log_present = np.log(counts + smoothing)
    log_absent = np.log(sizes[:, None] + smoothing - counts)
    biases = np.log(sizes) + (log_absent - np.log(sizes[:, None] + 2 * smoothing)).sum(
        axis=1
    )
    weights = log_present - log_absent
    unseen = np.log(smoothing) - np.log(sizes + smoothing)
    seen, gains = arrow.to_sparse(np.where(counts > 0, weights - unseen[:, None], 0))
    class_ids = np.arange(len(sizes))
    copies = 1 + (class_ids % 7 == 0)
    upper_bounds = biases + np.maximum(weights, 0).sum(axis=1)
    class_params = {"bias": biases, "unseen": unseen, "seen": seen, "gains": gains}
    classes = pa.table(
        {
            "item_id": class_ids,
            "copies": copies,
            "ceiling": upper_bounds,
            **class_params,
        }
    )
    log_tolerances = np.full(len(features), -np.inf)
    cases = pa.table(
        {
            "case_id": range(len(features)),
            "features": arrow.to_sparse(features)[0],
            "log_allowance": log_tolerances,
        }
    )
    return (
        cases,
        classes,
        np.logaddexp.reduce(features @ weights.T + biases + np.log(copies), axis=1),
    )


def test_taller_tiles_reduce_block_replication(spark, monkeypatch):
    def describe_tile(left, right):
        return pa.table({"left": [len(left)], "right": [len(right)]})

    monkeypatch.setattr(blocks, "_MAX_BLOCK_ROWS", 25)
    requests = spark.range(400).selectExpr("id", "0L AS block")
    classes = spark.range(25).selectExpr("0L AS block")
    tiles = blocks.reduce_requested_tiles(
        requests, "id", classes, 160, describe_tile, "left int, right int", 4
    ).collect()
    assert [tile.right for tile in tiles] == [25] * 4
    assert sum(tile.left for tile in tiles) == 400
