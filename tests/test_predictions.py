"""Tests for parsing, blending, merging and evaluating prediction files."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from sessionrank.config import BlendConfig
from sessionrank.functions.frames import create_local_dataframe
from sessionrank.functions.numbers import stable_sum
from sessionrank.models.baselines import position_prior
from sessionrank.operators import blending, evaluation, predictions
from sessionrank.operators.blend_search import WEIGHT_CHOICES, BlendTrials, BlendMetrics
from sessionrank.operators.candidates import pack_predictions
from sessionrank.operators.sessions import open_queries
from sessionrank.plans.blending import tune_blend_weights
from sessionrank.plans.shared_sql import KEY, PREDICTIONS, SPLIT
from sessionrank.schemas import EVENT_KEY
from tests.comparison import collect_sorted_rows, run_sql
from tests.sample_data import as_frame, event, prediction


def parse_prediction_rows(spark, *rows):
    return predictions.filter_well_formed(
        as_frame(spark, "model_outputs", [prediction(*row) for row in rows])
    )


def get_session_ranking(ranked_df, session_id="s"):
    rows = collect_sorted_rows(
        ranked_df.where(col("session_id") == session_id), "rank", "item_id", "score"
    )
    return [(item_id, round(score, 9)) for _, item_id, score in rows]


def test_ensemble_sum_normalises_each_row_before_summing(spark):
    rows = [
        ("m", "s", "a b c", "1 3 6"),
        ("m", "s", "c a b", "0 0.5 0"),
        ("m", "t", "a b", "0.2 0.6"),
    ]
    blended_df = blending.ensemble_sum(parse_prediction_rows(spark, *rows))
    assert get_session_ranking(blended_df) == [("a", 1.1), ("c", 0.6), ("b", 0.3)]
    assert get_session_ranking(blended_df, "t") == [("b", 0.75), ("a", 0.25)]


def test_ensemble_sum_keeps_items_dropped_by_ensemble_join(spark):
    predictions_df = parse_prediction_rows(
        spark, ("m1", "s", "a b c", "0.5 0.3 0.2"), ("m2", "s", "b d", "0.6 0.4")
    )
    pooled_df = blending.with_pool_stats(predictions_df)
    assert get_session_ranking(blending.ensemble_sum(predictions_df)) == [
        ("b", 0.9),
        ("a", 0.5),
        ("d", 0.4),
        ("c", 0.2),
    ]
    merged_df = blending.ensemble_join(pooled_df, blending.plan_merge_stages(pooled_df))
    assert get_session_ranking(merged_df) == [("b", 0.9), ("a", 0.5), ("c", 0.2)]
    weighted_df = blending.ensemble_sum(predictions_df, BlendConfig({"m2": 2}))
    assert get_session_ranking(weighted_df) == [
        ("b", 1.5),
        ("d", 0.8),
        ("a", 0.5),
        ("c", 0.2),
    ]


def test_ensemble_join_does_not_restore_scores_dropped_in_earlier_stage(spark):
    rows = [("m1", "s", "a", "1"), ("m2", "s", "b c", "1 1"), ("m3", "s", "a b", "1 1")]
    pooled_df = blending.with_pool_stats(parse_prediction_rows(spark, *rows))
    assert get_session_ranking(
        blending.ensemble_join(pooled_df, blending.plan_merge_stages(pooled_df))
    ) == [("b", 1.0), ("a", 0.5)]


def test_ensemble_sum_handles_zero_and_negative_totals(spark):
    predictions_df = parse_prediction_rows(
        spark, ("m", "zero", "a b ", "0 0 "), ("m", "s", "a b", "1 -3")
    )
    assert get_session_ranking(blending.ensemble_sum(predictions_df), "zero") == []
    assert get_session_ranking(
        blending.ensemble_sum(predictions_df, BlendConfig(keep_empty=True)), "zero"
    ) == [("b", 0), ("a", 0)]
    assert get_session_ranking(blending.ensemble_sum(predictions_df)) == [
        ("b", 1.5),
        ("a", -0.5),
    ]
    assert get_session_ranking(
        blending.ensemble_sum(predictions_df, BlendConfig(clip_negative=True))
    ) == [("a", 1), ("b", 0)]


def test_unequal_length_lists_are_rejected_unless_truncated(spark):
    predictions_df = as_frame(
        spark, "model_outputs", [prediction("m", "s", "a b c", "0.1 0.7")]
    )
    assert collect_sorted_rows(
        predictions.filter_rejected(predictions_df), "item_probs", "fault"
    ) == [("0.1 0.7", "unequal_lists")]
    assert get_session_ranking(
        predictions.rank_entries(
            predictions.filter_well_formed(
                predictions.truncate_to_equal_length(predictions_df)
            )
        )
    ) == [
        ("b", 0.7),
        ("a", 0.1),
    ]


NUMBERS = st.builds(
    "{}.{}e{}".format,
    st.integers(0, 10**6),
    st.integers(0, 10**16),
    st.integers(-90, 90),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(NUMBERS, min_size=1, max_size=4), st.lists(NUMBERS, max_size=2)
        ),
        min_size=25,
    )
)
def test_row_totals_avoid_catastrophic_cancellation(spark, cases):
    score_lists = [
        [*cancelling, *rest, *[f"-{score}" for score in cancelling]]
        for cancelling, rest in cases
    ]
    rows = [
        ("m", f"{index:04d}", "a " * len(scores), " ".join(scores))
        for index, scores in enumerate(score_lists)
    ]
    totals_df = predictions.with_row_total(parse_prediction_rows(spark, *rows))
    totals = [
        total for _, total in collect_sorted_rows(totals_df, "session_id", "row_total")
    ]
    assert totals == pytest.approx(
        [float(sum(map(Fraction, scores))) for scores in score_lists], rel=1e-11, abs=0
    )


def test_stable_sum_is_order_independent_and_avoids_catastrophic_cancellation(spark):
    rng = random.Random(3)
    values = [rng.uniform(-9, 9) for _ in range(500)] + [2e28, -2e28]
    rows = [
        (trial, value)
        for trial in range(20)
        for value in rng.sample(values, len(values))
    ]
    sums_df = (
        create_local_dataframe(spark, rows, "trial int, value double")
        .groupBy("trial")
        .agg(stable_sum(col("value")))
    )
    (total,) = {row[1] for row in sums_df.collect()}
    assert total == pytest.approx(float(sum(map(Fraction, values))), rel=1e-15)


def test_pack_unpack_round_trip(spark):
    scores = [1e21, 10.0, 1 / 3, 0.05, 4.9e-30, 0.0, -2.0]
    rows = [
        ("u", "s", 1, 1, rank, f"i{rank}", score)
        for rank, score in enumerate(scores, 1)
    ]
    schema = "user_id string, session_id string, timestamp bigint, step int, rank int, item_id string, score double"
    packed_df = pack_predictions(create_local_dataframe(spark, rows[::-1], schema))
    assert (
        collect_sorted_rows(
            predictions.unpack_predictions(predictions.filter_well_formed(packed_df))
        )
        == rows
    )


@pytest.mark.parametrize(
    ("positions", "scores"), [(4, "0.25 0.25 0.25 0.25 0"), (1, "1 0 0 0 0")]
)
def test_position_prior_is_uniform_over_top_impressions(spark, positions, scores):
    queries_df = open_queries(
        as_frame(spark, "test_log", [event("s", 1, impressions="5||4|3|2|1")])
    )
    packed_df = pack_predictions(position_prior(queries_df, positions))
    assert collect_sorted_rows(packed_df, "item_recommendations", "item_probs") == [
        ("5 4 3 2 1", scores)
    ]


def test_mrr_averages_over_hits_and_mrr_all_over_labelled_queries(spark):
    targets = {"first": "1", "fourth": "4", "not_shown": "9", "unknown": None}
    rows = [
        event(session_id, 1, reference=target, impressions="1|2|3|4")
        for session_id, target in targets.items()
    ]
    ranked_df = position_prior(
        as_frame(spark, "train_log", rows).withColumnRenamed("reference", "target")
    )
    assert tuple(evaluation.mrr(ranked_df, labelled=3).first()) == (
        0.625,
        2,
        4,
        pytest.approx(1.25 / 3),
    )


def test_blend_excludes_items_from_zero_weight_files(spark):
    predictions_df = as_frame(
        spark,
        "model_outputs",
        [prediction("m1", "s", "a b", "1 0"), prediction("m2", "s", "z", "1")],
    )
    targets = evaluation.Targets.of(
        predictions_df.select(*EVENT_KEY, lit("b").alias("target")).distinct()
    )
    metrics = BlendTrials.of(predictions_df, ["m1", "m2"], targets).measure(
        [(1, 1), (1, 0), (0, 1)]
    )
    assert metrics == [
        BlendMetrics(1, 1 / 3),
        BlendMetrics(1, 1 / 2),
        BlendMetrics(0, 0),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tuned_weights_are_coordinate_wise_optimal(spark, request, folder):
    folder = request.getfixturevalue(folder)
    ctes = f"WITH {PREDICTIONS}, {SPLIT}"
    shares_sql = f"""
        SELECT ({KEY})::VARCHAR, target, file_name, item_id, share
        FROM row_shares JOIN validation_queries USING ({KEY})"""
    entries = [
        tuple(row.values())
        for row in run_sql(f"{ctes} {shares_sql}", folder).to_pylist()
    ]
    labelled_count = run_sql(
        f"{ctes} SELECT count(target) FROM validation_queries", folder
    )[0][0].as_py()

    def compute_mrr(weights):
        terms_by_query = defaultdict(lambda: defaultdict(list))
        for key, target, file_name, item_id, share in entries:
            terms_by_query[key, target][item_id].append(weights[file_name] * share)
        reciprocal_rank_sum = 0
        for (_, target), scores in terms_by_query.items():
            ranking = sorted(
                scores,
                key=lambda item_id: (round(math.fsum(scores[item_id]), 9), item_id),
                reverse=True,
            )
            reciprocal_rank_sum += (
                1 / (ranking.index(target) + 1) if target in ranking else 0
            )
        return reciprocal_rank_sum / labelled_count

    rows = tune_blend_weights(spark, folder).collect()
    tuned_weights = {row.file_name: row.weight for row in rows}
    ((start_mrr, tuned_mrr),) = {(row.start_mrr, row.tuned_mrr) for row in rows}
    assert "ensemble.csv" not in tuned_weights
    assert start_mrr == pytest.approx(compute_mrr(dict.fromkeys(tuned_weights, 1)))
    assert tuned_mrr == pytest.approx(compute_mrr(tuned_weights))
    assert tuned_mrr > start_mrr
    assert (
        max(
            compute_mrr(tuned_weights | {name: weight})
            for name in tuned_weights
            for weight in WEIGHT_CHOICES
        )
        <= tuned_mrr + 1e-9
    )
