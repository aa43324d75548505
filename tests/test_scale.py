"""Tests for operators that distribute hot keys and global sorts across tasks."""

import random
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from sessionrank.functions.frames import collect_at_most, create_local_dataframe
from sessionrank.models.baselines import position_prior
from sessionrank.operators import blocks, history, ordering, skew, windows
from sessionrank.operators.blending import ensemble_sum
from sessionrank.operators.candidates import pack_predictions
from sessionrank.operators.predictions import filter_well_formed
from sessionrank.plans.job import job
from sessionrank.sources.scratch import materialize
from sessionrank.sources.tables import OUTPUTS, TRAIN, Tables
from tests.comparison import physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def uneven_rows():
    """Return skewed rows of (key, position, mostly null value), with one hot key holding most rows."""
    rng = random.Random(1)
    sizes = {"hot": 400, "warm": 26, "edge": 25, "one": 1}
    positions = [
        (key, position) for key, size in sizes.items() for position in range(size)
    ]
    rows = [
        (key, position, f"v{position}" if rng.random() < 0.03 else None)
        for key, position in positions
    ]
    return sorted(rows)


@pytest.fixture(scope="module")
def uneven(strained_spark, uneven_rows):
    shuffled = random.Random(2).sample(uneven_rows, len(uneven_rows))
    return create_local_dataframe(
        strained_spark, shuffled, "key string, place int, value string"
    )


def test_group_rank_continues_across_chunks(uneven, uneven_rows):
    ranked_df = windows.group_rank(uneven, ["key"], [desc("place")])
    groups = [list(group) for _, group in groupby(uneven_rows, lambda row: row[0])]
    assert collect_sorted_rows(ranked_df) == [
        (*row, len(group) - row[1]) for group in groups for row in group
    ]


@pytest.mark.parametrize("length", [2, 60])
def test_with_lagged_values_crosses_chunk_boundaries(uneven, uneven_rows, length):
    duplicated_df = uneven.unionByName(uneven)
    lagged_df = windows.with_lagged_values(
        duplicated_df,
        ["key"],
        ["place"],
        col("place"),
        length,
        prepare=skew.drop_copies,
    )
    assert collect_sorted_rows(lagged_df) == [
        (*row, list(range(row[1]))[::-1][:length]) for row in uneven_rows
    ]


def test_with_last_non_null_skips_all_null_chunks(uneven, uneven_rows):
    def last_non_null(key, position):
        return next(
            (
                row[2]
                for row in reversed(uneven_rows)
                if row[0] == key and row[1] < position and row[2]
            ),
            None,
        )

    filled_df = windows.with_last_non_null(
        uneven, ["key"], ["place"], "value", "latest"
    )
    assert collect_sorted_rows(filled_df) == [
        (*row, last_non_null(*row[:2])) for row in uneven_rows
    ]


def test_splits_hot_key_with_identical_rows(strained_spark):
    duplicates_df = create_local_dataframe(
        strained_spark, [("hot", 1)] * 500 + [("cold", 1)], "key string, place int"
    )
    cold_df, hot_df = skew.split_groups(
        duplicates_df, ["key"], ["place"], skew.find_hot_keys(duplicates_df, ["key"])
    )
    chunk_sizes = [count for _, count in hot_df.groupBy(skew.CHUNK).count().collect()]
    assert cold_df.count() == 1
    assert sum(chunk_sizes) == 500
    assert max(chunk_sizes) <= 50


def test_splits_hot_key_in_small_file(spark):
    df = materialize(
        spark.range(450_000).selectExpr(
            "if(id < 9, 'cold', 'hot') AS key", "id AS place"
        )
    )
    assert skew.is_small(df)
    cold_df, hot_df = skew.split_groups(
        df, ["key"], ["place"], skew.find_hot_keys(df, ["key"])
    )
    assert (cold_df.count(), hot_df.select(skew.CHUNK).distinct().count()) == (9, 3)


def test_position_prior_avoids_shuffle(spark, tiny_dir):
    assert "Exchange" not in physical_plan(
        position_prior(Tables(spark, tiny_dir)[TRAIN])
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(uneven):
    plan = physical_plan(windows.top_n_per_group(uneven, ["key"], ["place"], 3))
    assert "3, Partial" in plan.partition("Exchange")[2]


def test_clicks_with_history_prunes_columns_and_shuffles_once(spark, tiny_dir):
    plan = physical_plan(history.clicks_with_history(Tables(spark, tiny_dir)[TRAIN], 3))
    assert plan.count("Exchange") == 1
    assert "impressions" not in plan


def test_blend_is_summed_ranked_and_packed_in_one_shuffle(spark, tiny_dir):
    blend_df = pack_predictions(
        ensemble_sum(filter_well_formed(Tables(spark, tiny_dir)[OUTPUTS]))
    )
    assert physical_plan(blend_df).count("Exchange") == 1


def test_lookup_broadcasts_only_within_the_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 100_000)

    def get_join_plan(num_rows):
        lookup_df = (
            session.range(num_rows)
            .groupBy("id")
            .agg(F.max(xxhash64("id")).alias("value"))
        )
        return physical_plan(skew.lookup(session.range(10**6), lookup_df, "id"))

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(50_000)


def test_job_forces_skew_join_even_if_partitioning_is_reusable_downstream(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", 32)
    skewed_df = session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id)"
    )
    lookup_df = session.range(1000).groupBy(col("id").alias("key")).count()
    total_df = job(
        lambda *_: skew.lookup(skewed_df, lookup_df, "key", "inner")
        .distinct()
        .agg(F.sum("count"))
    )(session, "")
    assert total_df.collect()[0][0] == 90_000
    assert "skew=true" in physical_plan(total_df)


def test_number_rows_spans_partitions(uneven, uneven_rows):
    numbered_df, total = ordering.number_rows(uneven, ["key", "place"], "number")
    assert total == len(uneven_rows)
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(uneven_rows, 1)
    ]


@pytest.mark.parametrize("count", [1, 2, 997])
def test_exact_quantiles_match_numpy(strained_spark, count):
    rng = random.Random(count)
    values = [rng.choice([50, rng.randrange(1000)]) for _ in range(count)]
    histogram_df = (
        create_local_dataframe(
            strained_spark, [(value,) for value in values], "value int"
        )
        .groupBy("value")
        .count()
    )
    fractions = [Fraction(step, 18) for step in range(19)]
    assert ordering.exact_quantiles(histogram_df, fractions) == pytest.approx(
        np.quantile(values, np.arange(19) / 18)
    )


def test_reduce_tiles_covers_each_row_pair_once_with_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_MAX_BLOCK_ROWS", 20)

    def summarize_tile(left, right):
        right_id_sums = [sum(right["id"].to_pylist())] * left.num_rows
        tile_sizes = [left.num_rows * right.num_rows] * left.num_rows
        return pa.table(
            {"id": left["id"], "partners": right_id_sums, "tile": tile_sizes}
        )

    left = blocks.Matrix.of(spark.range(70), "id")
    right = blocks.Matrix.of(spark.range(90), "id")
    tiles_df = blocks.reduce_tiles(
        left, right, 1, summarize_tile, "id bigint, partners bigint, tile bigint"
    )
    results = tiles_df.groupBy("id").agg(F.sum("partners"), F.max("tile")).collect()
    assert sorted(row[:2] for row in results) == [
        (row_id, sum(range(90))) for row_id in range(70)
    ]
    assert max(row[2] for row in results) < 35 * 35


def test_long_vectors_are_summed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_SUM_FAN_IN", 2)

    def compute_partial_sums(batches):
        for batch in batches:
            yield blocks.to_slice_batch(np.arange(100_000) * batch.num_rows)

    partial_sums_df = spark.range(10, numPartitions=3).mapInArrow(
        compute_partial_sums, blocks.SLICES_SCHEMA
    )
    for num_tasks in (None, 3):
        assert np.array_equal(
            blocks.sum_slices(partial_sums_df, 100_000, num_tasks),
            np.arange(100_000) * 10,
        )


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")
