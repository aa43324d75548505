"""Tests for scorer comparison and threshold tuning against hand-computed results."""

import pytest

from sessionrank.config import ConfidenceConfig, SplitConfig
from sessionrank.plans.evaluation import (
    compare_scorer_pairs,
    tune_confidence_thresholds,
)
from tests.comparison import read_csv_rows, job_folder, collect_sorted_rows
from tests.sample_data import event, prediction, write_folder

VALIDATION_ONLY_SPLIT = SplitConfig(validation_frac=1.0)

# In each of four sessions, the second of two items is clicked.
LOG = [event(session_id, 1, reference="2", impressions="1|2") for session_id in "abcd"]


def test_reports_better_scorer_only_for_significant_difference(spark, tmp_path):
    scores_by_file = {
        "good": ["0 1"] * 4,
        "mixed": ["0 1", "0 1", "0 1", "1 0"],
        "one": ["1 0"],
        "poor": ["1 0"] * 4,
    }
    rows = [
        prediction(name, "abcd"[i], "1 2", scores)
        for name, file_scores in scores_by_file.items()
        for i, scores in enumerate(file_scores)
    ]
    tables = {
        "train_log": LOG,
        "model_outputs": [*rows, prediction("Unscored", "a", "1 2", None)],
    }
    comparison_df = compare_scorer_pairs(
        spark, write_folder(tmp_path / "data", tables), split=VALIDATION_ONLY_SPLIT
    )
    pairs = {row[:2]: row[2:] for row in collect_sorted_rows(comparison_df)}
    assert len(pairs) == 10
    assert pairs["good", "mixed"] == pytest.approx((4, 1.0, 0.875, 1, 0, 0.125, None))
    assert pairs["mixed", "poor"] == pytest.approx(
        (4, 0.875, 0.5, 3, 0, 0.125, "mixed")
    )
    assert pairs["good", "poor"] == (4, 1.0, 0.5, 4, 0, 0.0, "good")
    assert pairs["good", "one"] == (1, 1.0, 0.5, 1, 0, None, None)
    assert pairs["Unscored", "good"] == (0, None, None, 0, 0, None, None)


def test_selects_lowest_optimal_threshold_and_filters_predictions(
    spark, tmp_path, work_dir
):
    rows = [
        prediction("small.csv", "a", "1 2", "0.1 0.9"),
        prediction("small.csv", "a", "1 2", "nan 1"),
        prediction("small.csv", "b", "1 3", "0.2 0.1"),
        prediction("small.csv", "c", "1 2", "0.05 0.2005"),
        prediction("small.csv", "bold", "1 2", "0.5 0.5"),
        prediction("small.csv", "timid", "1 2", "0.2 0"),
        prediction("large.csv", "a", "1 3", "1234.5671 1"),
        prediction("huge.csv", "a", "1", "1e300"),
        prediction("unscored.csv", "a", "1 2", None),
    ]
    folder = write_folder(tmp_path / "data", {"train_log": LOG, "model_outputs": rows})
    initial_config = ConfidenceConfig(best_score_threshold=0.9)
    thresholds_df = tune_confidence_thresholds(
        spark,
        folder,
        start=initial_config,
        split=VALIDATION_ONLY_SPLIT,
        work_dir=work_dir,
    )
    assert collect_sorted_rows(thresholds_df) == [
        ("huge.csv", "by_mass", 1e300, 0, 0.375, 0.5),
        ("huge.csv", "by_max", 1e300, 0, 0.375, 0.5),
        ("large.csv", "by_mass", 1235.568, 0, 0.375, 0.5),
        ("large.csv", "by_max", 1234.568, 0, 0.375, 0.5),
        ("small.csv", "by_mass", 0.0, 3, 0.625, 0.625),
        ("small.csv", "by_max", 0.2, 2, 0.5, 0.75),
        ("unscored.csv", "by_mass", 0.0, 0, 0.5, 0.5),
        ("unscored.csv", "by_max", 0.0, 0, 0.5, 0.5),
    ]

    def read_session_ids(file_name):
        output_rows = read_csv_rows(
            job_folder(work_dir, "tune_confidence_thresholds") / file_name
        )
        return sorted(row["session_id"] for row in output_rows)

    assert read_session_ids("by_max/small.csv") == ["a", "bold", "c"]
    assert read_session_ids("by_mass/small.csv") == ["a", "b", "bold", "c", "timid"]
    assert read_session_ids("by_max/large.csv") == []
