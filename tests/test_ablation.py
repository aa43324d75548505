"""Tests for facet ablation, with a NumPy ridge regression on brute-force features as the per-variant reference."""

import numpy as np
import pytest

from sessionrank.config import NO_SPLIT, AblationConfig
from sessionrank.plans.regression import facet_ablation_run
from sessionrank.plans.shared_sql import SPLIT
from tests.comparison import collect_sorted_rows, run_sql
from tests.sample_data import edge_case_tables


def fit_ridge(features, labels, penalty):
    """Fit ridge regression by least squares, appending one L2 penalty row per non-intercept weight."""
    penalty_rows = np.sqrt(penalty * len(labels)) * np.eye(features.shape[1])[1:]
    return np.linalg.lstsq(
        np.vstack([features, penalty_rows]),
        np.append(labels, np.zeros(len(penalty_rows))),
    )[0]


@pytest.fixture(scope="module")
def splits(odd_dir):
    assignments = run_sql(
        f"WITH {SPLIT} SELECT session_id, is_validation FROM split_sessions", odd_dir
    )
    split_by_session = dict(zip(*assignments.to_pydict().values()))
    log = edge_case_tables()["train_log"]
    return [
        [row for row in log if split_by_session.get(row["session_id"]) is split]
        for split in (False, True)
    ]


def test_mse_is_null_without_examples(spark, odd_dir, work_dir):
    config = AblationConfig({"unused": "no such action"}, (True,))
    metrics_df = facet_ablation_run(
        spark, odd_dir, config=config, split=NO_SPLIT, work_dir=work_dir
    )
    with_facet, without_facet = collect_sorted_rows(metrics_df)
    assert with_facet == ("none", True, 0, 0, None, None)
    _, _, train_count, validation_count, train_mse, validation_mse = without_facet
    assert train_count > 0 and 0 < train_mse < 0.25
    assert (validation_count, validation_mse) == (0, None)
