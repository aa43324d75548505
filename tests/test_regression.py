"""Compare facet regression with a NumPy least-squares fit on brute-force reference features."""

from collections import defaultdict

import numpy as np
import pytest

from sessionrank.config import RegressionConfig
from sessionrank.plans import baselines_sql, bayes_sql, preparation_sql, regression
from sessionrank.plans.submission import scorer_leaderboard, three_scorer_submission
from sessionrank.schemas import CLICKOUT, EVENT_KEY, SESSION_ORDER
from tests.comparison import (
    read_csv_rows,
    list_file_mtimes,
    job_folder,
    collect_sorted_rows,
    run_sql,
)
from tests.sample_data import IMAGE, edge_case_tables

PROPERTIES_BY_ITEM = {
    str(row["item_id"]): set((row["properties"] or "").split("|")) - {""}
    for row in edge_case_tables()["item_metadata"]
}
PROPERTY_NAMES = sorted(set().union(*PROPERTIES_BY_ITEM.values()))


def flags(item_id):
    return np.array(
        [name in PROPERTIES_BY_ITEM.get(item_id, ()) for name in PROPERTY_NAMES], float
    )


def candidates(event_log, config=RegressionConfig()):
    """Yield (key, features, label or None) per impression. The first feature is a constant 1 for the intercept."""
    sessions = defaultdict(dict)
    for row in event_log:
        sessions[row.get("is_train"), row["session_id"]][
            tuple(row[name] for name in SESSION_ORDER)
        ] = row
    for (is_train, _), events in sessions.items():
        history = defaultdict(list)
        for _, row in sorted(events.items()):
            facet_profiles = [
                np.mean(history[action] or [flags(None)], axis=0)
                for action in config.facets.values()
            ]
            is_eligible = not config.complete_only or all(
                history[action] for action in config.facets.values()
            )
            for position, item_id in enumerate((row["impressions"] or "").split("|")):
                if item_id and is_eligible and row["action_type"] == CLICKOUT:
                    key = (
                        is_train,
                        *(row[name] for name in EVENT_KEY),
                        position,
                        item_id,
                    )
                    label = (
                        None
                        if row["reference"] is None
                        else float(item_id == row["reference"])
                    )
                    yield key, np.concatenate(
                        [[1], *facet_profiles, flags(item_id)]
                    ), label
            if row["reference"] in PROPERTIES_BY_ITEM:
                history[row["action_type"]].append(flags(row["reference"]))


def build_design_matrix(event_log, config=RegressionConfig()):
    labelled_examples = [
        (features, label)
        for _, features, label in candidates(event_log, config)
        if label is not None
    ]
    return map(np.array, zip(*labelled_examples))


@pytest.fixture(scope="module")
def least_squares_scores(odd_dir):
    """Return the least-squares score for each unlabelled impression in the full prepared log."""
    epoch_log_sql = f"SELECT * REPLACE (epoch(timestamp)::BIGINT AS timestamp) FROM ({preparation_sql.PREPARE_FULL_LOG})"
    event_log = run_sql(epoch_log_sql, odd_dir).to_pylist()
    weights = np.linalg.lstsq(*build_design_matrix(event_log))[0]
    return {
        key: features @ weights
        for key, features, label in candidates(event_log)
        if label is None
    }


@pytest.mark.parametrize(
    ("session", "config", "reach"),
    [
        ("strained_spark", RegressionConfig(), 0.9999),
        (
            "spark",
            RegressionConfig(
                {"img": IMAGE, "search": "search for item"}, complete_only=True
            ),
            0.9999,
        ),
        ("spark", RegressionConfig(solver="l-bfgs"), 0.9),
    ],
)
def test_solvers_reach_near_optimal_r_squared(
    request, odd_dir, work_dir, session, config, reach
):
    spark = request.getfixturevalue(session)
    blocks = [*config.facets, "item"]
    rows = regression.facet_regression_fit(
        spark, odd_dir, config=config, work_dir=work_dir
    ).collect()
    weights_by_feature = {(row.block, row.property): row.coefficient for row in rows}
    weights = [
        weights_by_feature.pop(name)
        for name in [
            ("intercept", ""),
            *((block, name) for block in blocks for name in PROPERTY_NAMES),
        ]
    ]
    features, labels = build_design_matrix(edge_case_tables()["train_log"], config)

    def r_squared(coefficients):
        return 1 - np.mean((features @ coefficients - labels) ** 2) / labels.var()

    assert not weights_by_feature
    assert {row.example_count for row in rows} == {len(labels)}
    assert r_squared(weights) >= reach * r_squared(np.linalg.lstsq(features, labels)[0])


def test_unlabelled_query_scores_match_least_squares(
    spark, odd_dir, work_dir, least_squares_scores
):
    rows = regression.facet_regression_run(spark, odd_dir, work_dir=work_dir).collect()
    assert len(rows) == len(least_squares_scores)
    assert {row[:7]: row.score for row in rows} == pytest.approx(
        least_squares_scores, abs=1e-7
    )
    items_by_query = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row.score, row.position)):
        items_by_query[row[:5]].append(row.item_id)
        assert row.rank == len(items_by_query[row[:5]])
    written_rows = read_csv_rows(
        job_folder(work_dir, "facet_regression_run") / "predictions.csv"
    )
    assert sorted(
        row["item_recommendations"].split() for row in written_rows
    ) == sorted(items_by_query.values())


def normalize_scores(scores):
    """Sum scores per item and divide by the query total. Input keys are (*event key, position, item ID)."""
    item_scores = defaultdict(float)
    query_totals = defaultdict(float)
    for (*key, _, item_id), score in scores.items():
        item_scores[(*key, item_id)] += score
        query_totals[tuple(key)] += score
    return {
        key: score / query_totals[key[:4]] if query_totals[key[:4]] else 0
        for key, score in item_scores.items()
    }


def test_submission_blends_three_scorers_and_reuses_outputs_on_rerun(
    spark, odd_dir, work_dir, least_squares_scores
):
    blended_df = three_scorer_submission(spark, odd_dir, work_dir=work_dir)
    rows = blended_df.collect()
    bayes_rows = run_sql(bayes_sql.BAYES_SUBMISSION_RUN, odd_dir).to_pylist()
    posteriors = {tuple(row.values())[:6]: row["score"] for row in bayes_rows}
    prior = {
        key: sum(other[:4] == key[:4] and other < key for other in posteriors) < 4
        for key in posteriors
    }
    regression_scores = {
        key[1:]: score for key, score in least_squares_scores.items() if not key[0]
    }
    assert {row[:5]: row.position_share for row in rows} == pytest.approx(
        normalize_scores(prior)
    )
    assert {row[:5]: row.bayes_share for row in rows} == pytest.approx(
        normalize_scores(posteriors)
    )
    assert {row[:5]: row.regression_share for row in rows} == pytest.approx(
        normalize_scores(regression_scores), abs=1e-6
    )
    rank_by_query = defaultdict(int)
    for row in sorted(
        rows, key=lambda row: (round(row.score, 9), row.item_id), reverse=True
    ):
        rank_by_query[row[:4]] += 1
        assert row.score == pytest.approx(
            row.position_share + row.bayes_share + row.regression_share
        )
        assert row.rank == rank_by_query[row[:4]]

    job_dir = job_folder(work_dir, "three_scorer_submission")
    scorers = ("position", "bayes", "regression")
    mtimes_by_scorer = {
        name: list_file_mtimes(job_dir / "outputs" / f"{name}.csv") for name in scorers
    }
    assert collect_sorted_rows(
        three_scorer_submission(spark, odd_dir, work_dir=work_dir)
    ) == collect_sorted_rows(blended_df)
    assert all(
        list_file_mtimes(job_dir / "outputs" / f"{name}.csv") == mtimes
        for name, mtimes in mtimes_by_scorer.items()
    )
    assert (
        len(read_csv_rows(job_dir / "submission.csv"))
        == len(read_csv_rows(job_dir / "outputs" / "ensemble.csv"))
        == len(rank_by_query)
    )


def test_leaderboard_evaluates_each_scorer_on_held_out_clicks(spark, odd_dir, work_dir):
    leaderboard = {
        row.file_name: row
        for row in scorer_leaderboard(spark, odd_dir, work_dir=work_dir).collect()
    }
    scorers = [
        "bayes",
        "ensemble",
        "popularity",
        "position",
        "regression",
        "similarity",
    ]
    assert sorted(leaderboard) == [f"{name}.csv" for name in scorers]
    (baseline_metrics,) = (
        run_sql(baselines_sql.DISPLAYED_ORDER_MRR, odd_dir)
        .drop_columns("query_count")
        .to_pylist()
    )
    assert leaderboard["position.csv"][1:] == pytest.approx(
        tuple(baseline_metrics.values())
    )
    bayes_mrr_sql = f"SELECT avg(reciprocal_rank) FROM ({bayes_sql.BAYES_VALIDATION_RUN}) WHERE item_id = target"
    assert leaderboard["bayes.csv"].mrr == pytest.approx(
        run_sql(bayes_mrr_sql, odd_dir)[0][0].as_py()
    )

    def get_event_key(row):
        return tuple(str(row[name]) for name in EVENT_KEY)

    targets = {
        get_event_key(row): row["target"]
        for row in run_sql(preparation_sql.VALIDATION_TARGETS, odd_dir).to_pylist()
    }
    for file_name, metrics in leaderboard.items():
        written_rows = read_csv_rows(
            job_folder(work_dir, "scorer_leaderboard") / "outputs" / file_name
        )
        rankings = [
            (row["item_recommendations"].split(), targets[get_event_key(row)])
            for row in written_rows
        ]
        reciprocal_ranks = [
            1 / rank
            for item_ids, target in rankings
            for rank, item_id in enumerate(item_ids, 1)
            if item_id == target
        ]
        assert metrics.mrr == pytest.approx(np.mean(reciprocal_ranks))
