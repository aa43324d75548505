"""Tests for session subsets, temporal splits and click masking."""

import pytest

from sessionrank.config import SplitConfig
from sessionrank.operators import sessions
from sessionrank.plans import preparation
from sessionrank.plans.shared_sql import CLICKOUT, KEY, SPLIT
from sessionrank.schemas import SchemaError
from tests.comparison import collect_sorted_rows, run_sql
from tests.sample_data import IMAGE, START_TIMESTAMP, as_frame, event


def one_click_sessions(count):
    return [
        event(f"s{i:03d}", 1, reference="7", timestamp=START_TIMESTAMP + i)
        for i in range(count)
    ]


@pytest.mark.parametrize(("count", "training"), [(6, 4), (2, 2), (10, 8)])
def test_temporal_split_rounds_half_to_even(spark, count, training):
    split_df = sessions.temporal_split(
        as_frame(spark, "train_log", one_click_sessions(count))
    )
    flags = [
        flag for _, flag in collect_sorted_rows(split_df, "session_id", "is_validation")
    ]
    assert flags == [False] * training + [True] * (count - training)


def test_subset_fraction_uses_exact_decimal_value(spark):
    # In floating point 0.07 * 150 lies just above 10.5 and would round up.
    assert (
        sessions.earliest_sessions(
            as_frame(spark, "train_log", one_click_sessions(150)), 0.07
        ).total
        == 10
    )


def test_session_starts_requires_clickout_and_first_step_and_breaks_ties_by_id(spark):
    rows = [
        event("b", 1),
        event("a", 1),
        event("late_start", 2),
        event("browsing", 1, IMAGE, "7"),
    ]
    starts_df = sessions.session_starts(as_frame(spark, "train_log", rows)).rows
    assert collect_sorted_rows(starts_df, "session_id", "start_rank") == [
        ("a", 1),
        ("b", 2),
    ]


def test_masks_only_clickouts_at_last_clickout_step(spark):
    rows = [
        event("s", 1, IMAGE, "1"),
        event("s", 2, reference="2"),
        event("s", 5, reference="5"),
        event("s", 5, IMAGE, "4", user_id="v"),
        event("s", 6, IMAGE, "6"),
    ]
    log_df = sessions.split_training_log(
        as_frame(spark, "train_log", rows), SplitConfig(validation_frac=1)
    )
    expected = [
        (1, "1", None),
        (2, "2", None),
        (5, None, "5"),
        (5, "4", None),
        (6, "6", None),
    ]
    assert collect_sorted_rows(log_df, "step", "reference", "target") == expected


def test_subset_without_validation_is_not_masked(spark):
    log_df = as_frame(spark, "train_log", one_click_sessions(4))
    prepared_df = sessions.prepare_sessions(
        log_df, log_df, SplitConfig(subset_frac=0.5, validation_frac=None)
    )
    assert collect_sorted_rows(
        prepared_df, "is_train", "session_id", "is_validation", "reference"
    ) == [
        (is_train, session_id, False, "7")
        for is_train in (False, True)
        for session_id in ("s000", "s001")
    ]


def test_masked_sample_is_deterministic_per_seed(spark):
    def get_masked_sessions(rows, seed):
        split_df = sessions.temporal_split(
            as_frame(spark, "train_log", rows), SplitConfig(mask_frac=0.5, seed=seed)
        )
        return collect_sorted_rows(
            split_df.where("masked"), "session_id", "is_validation"
        )

    rows = one_click_sessions(100)
    sample = get_masked_sessions(rows, 1234)
    assert len(sample) == 12
    assert all(is_validation for _, is_validation in sample)
    assert get_masked_sessions(rows[::-1] + rows[:80], 1234) == sample
    assert get_masked_sessions(rows, 1) != sample


def test_sampled_masking_returns_all_last_clicks_and_masks_half_of_sessions(
    spark, odd_dir
):
    last_clicks_sql = f"""
        WITH {SPLIT} SELECT DISTINCT {KEY}, reference FROM train_log JOIN split_sessions USING (session_id)
        WHERE is_validation AND {CLICKOUT} AND step = last_step"""
    clicked_items = {
        tuple(row.values())[:4]: row["reference"]
        for row in run_sql(last_clicks_sql, odd_dir).to_pylist()
    }
    rows = preparation.mask_sampled_clickouts(spark, odd_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(clicked_items)
    for row in rows:
        assert (row.reference, row.target) == (
            (None, clicked_items[row[:4]])
            if row.masked
            else (clicked_items[row[:4]], None)
        )
    session_flags = {(row.session_id, row.masked) for row in rows}
    assert len(session_flags) == len({key[1] for key in clicked_items})
    assert sum(is_masked for _, is_masked in session_flags) == round(
        len(session_flags) / 2
    )


def test_select_split_reads_only_matching_partition(spark, tiny_dir, work_dir):
    validation_df = sessions.select_split(
        preparation.prepare_full_log(spark, tiny_dir, work_dir=work_dir), "validation"
    )
    files = [
        row[0]
        for row in validation_df.selectExpr("input_file_name()").distinct().collect()
    ]
    assert files
    assert all("/is_train=true/is_validation=true/" in name for name in files)


def test_prepare_sessions_validates_log_schema(spark):
    log_df = as_frame(spark, "train_log", one_click_sessions(1))
    with pytest.raises(
        SchemaError, match="test log: step is string, not int; city is missing"
    ):
        sessions.prepare_sessions(
            log_df, log_df.drop("city").withColumn("step", log_df.step.cast("string"))
        )


def test_split_config_rejects_out_of_range_fraction():
    with pytest.raises(ValueError, match="validation_frac"):
        SplitConfig(validation_frac=25)
