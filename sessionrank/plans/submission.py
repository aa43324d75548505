"""End-to-end pipelines that turn raw logs into a submission or a scorer leaderboard."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sessionrank.config import FULL_SPLIT, BayesConfig, SplitConfig
from sessionrank.functions.events import is_query
from sessionrank.models.baselines import (
    popularity_scores,
    position_prior,
    similarity_scores,
)
from sessionrank.models.regression import linear_fit, linear_score
from sessionrank.operators.blending import ensemble_sum
from sessionrank.operators.candidates import pack_predictions, rank_candidates
from sessionrank.operators.catalogue import Catalogue
from sessionrank.operators.evaluation import Targets
from sessionrank.operators.predictions import filter_well_formed
from sessionrank.operators.sessions import open_queries, prepare_sessions, select_split
from sessionrank.plans.bayes import rank_test_queries
from sessionrank.plans.evaluation import leaderboard
from sessionrank.plans.job import job
from sessionrank.plans.outputs import RANKED_TABLE, submit
from sessionrank.plans.preparation import staged_split_log
from sessionrank.schemas import ENSEMBLE_FILE, EVENT_KEY, PREPARED_SESSION_KEY
from sessionrank.session import run_concurrently
from sessionrank.sources.csv_files import is_complete
from sessionrank.sources.prediction_files import (
    read_prediction_folder,
    write_predictions,
)
from sessionrank.sources.tables import ITEMS, TEST, TRAIN, Tables
from sessionrank.sources.workspace import Workspace

# Blending normalises each query's scores by their sum, so computing posteriors over all classes is unnecessary.
_BAYES_FOR_BLENDING = BayesConfig(normalise="shown")


def _run_scorers(
    workspace: Workspace, scorers: Mapping[str, Callable[[], DataFrame]]
) -> str:
    """Write each scorer's ranking to a shared directory, skipping scorers whose output is already complete."""
    output_dir = workspace.path("outputs")

    def run_scorer(name: str) -> None:
        path = f"{output_dir}/{name}.csv"
        if not is_complete(workspace.spark, path):
            write_predictions(pack_predictions(scorers[name]()), path)

    run_concurrently(workspace.spark, *[partial(run_scorer, name) for name in scorers])
    return output_dir


def _regression_ranking(
    modelling_log: DataFrame, scoring_log: DataFrame, catalogue: Catalogue
) -> DataFrame:
    model = linear_fit(modelling_log, catalogue, PREPARED_SESSION_KEY)
    return rank_candidates(linear_score(model, scoring_log, catalogue))


@job
def three_scorer_submission(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Score the test queries by position, naive Bayes and regression, blend the scores and write the submission.

    Each scorer writes its file to a shared directory. On restart, scorers with complete output are skipped.
    """
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.workspace("three_scorer_submission", [TRAIN, TEST, ITEMS])
    train = tables[TRAIN]
    test = tables[TEST]
    items = tables[ITEMS]
    catalogue = Catalogue.staged(workspace, items)
    scorers = {
        "position": lambda: position_prior(open_queries(test)),
        "bayes": lambda: rank_test_queries(
            workspace, _BAYES_FOR_BLENDING, train, test, items
        ),
        "regression": lambda: _regression_ranking(
            prepare_sessions(train, test), test, catalogue
        ),
    }
    output_dir = _run_scorers(workspace, scorers)
    predictions = filter_well_formed(
        read_prediction_folder(spark, output_dir, exclude=[ENSEMBLE_FILE])
    )
    share_columns = {f"{name}.csv": f"{name}_share" for name in scorers}
    blended_df = workspace.save(
        RANKED_TABLE, ensemble_sum(predictions, share_columns=share_columns)
    )
    submit(
        workspace, pack_predictions(blended_df), test, f"{output_dir}/{ENSEMBLE_FILE}"
    )
    return blended_df


@job
def scorer_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitConfig = FULL_SPLIT,
    work_dir: str | None = None,
) -> DataFrame:
    """Run all five built-in scorers on the validation split, and evaluate each of them and their blend.

    Use the results to decide which scorers to include in a submission.
    """
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.workspace("scorer_leaderboard", [TRAIN, ITEMS], split)
    items = tables[ITEMS]
    log, catalogue = run_concurrently(
        spark,
        lambda: staged_split_log(workspace, tables, split),
        lambda: Catalogue.staged(workspace, items),
    )
    train = select_split(log, "train")
    validation = select_split(log, "validation")
    scorers = {
        "position": lambda: position_prior(open_queries(validation)),
        "popularity": lambda: rank_candidates(
            popularity_scores(open_queries(validation), train)
        ),
        "similarity": lambda: rank_candidates(similarity_scores(validation, catalogue)),
        "bayes": lambda: rank_test_queries(
            workspace, _BAYES_FOR_BLENDING, train, validation, items
        ),
        "regression": lambda: _regression_ranking(log, validation, catalogue),
    }
    queries = validation.where(is_query()).select(*EVENT_KEY, "target").distinct()
    output_dir, targets = run_concurrently(
        spark, lambda: _run_scorers(workspace, scorers), lambda: Targets.of(queries)
    )
    return leaderboard(workspace, output_dir, targets)
