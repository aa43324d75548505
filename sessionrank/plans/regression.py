"""Jobs for the linear click model on session facets."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from sessionrank.config import (
    EXACT_REGRESSION,
    FULL_SPLIT,
    DEFAULT_ABLATION,
    AblationConfig,
    RegressionConfig,
    SplitConfig,
)
from sessionrank.functions.frames import create_local_dataframe
from sessionrank.models.ablation import fit_ablation_variants, evaluate_variants
from sessionrank.models.regression import LinearModel, linear_fit, linear_score
from sessionrank.operators.candidates import RANKED_COLUMNS, rank_candidates
from sessionrank.operators.catalogue import Catalogue
from sessionrank.operators.facets import prepared_facet_names
from sessionrank.operators.sessions import (
    filter_by_sessions,
    temporal_split,
    to_epoch_seconds,
)
from sessionrank.plans.job import job
from sessionrank.plans.outputs import save_ranking
from sessionrank.plans.preparation import FULL_LOG_DATASET, CommonDatasets
from sessionrank.schemas import EVENT_KEY, EVENTS, PREPARED_SESSION_KEY
from sessionrank.session import run_concurrently
from sessionrank.sources.scratch import materialize
from sessionrank.sources.tables import ITEMS, TEST, TRAIN, Tables


@job
def facet_regression_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    config: RegressionConfig = EXACT_REGRESSION,
    work_dir: str | None = None,
) -> DataFrame:
    """Fit the linear model on the training log, save it, and return coefficients by feature block and property."""
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.workspace("facet_regression_fit", [TRAIN, ITEMS], config)
    catalogue = Catalogue.encode(tables[ITEMS])
    model = linear_fit(tables[TRAIN], catalogue, config=config)
    model.save(workspace, catalogue.vocabulary)
    return workspace.save("coefficients", model.coefficients(catalogue.vocabulary))


@job
def facet_regression_run(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitConfig = FULL_SPLIT,
    config: RegressionConfig = EXACT_REGRESSION,
    work_dir: str | None = None,
) -> DataFrame:
    """Fit the linear model on the exported datasets, score every unlabelled query, and write the prediction file."""
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.workspace(
        "facet_regression_run", [TRAIN, TEST, ITEMS], (split, config)
    )
    datasets = CommonDatasets(tables)
    # Facet preprocessing may read any event column, but must never see the masked target.
    input_columns = (
        EVENTS.names
        if prepared_facet_names(config.facets)
        else [*EVENT_KEY, "action_type", "reference", "impressions"]
    )
    log, catalogue = run_concurrently(
        spark,
        lambda: materialize(
            to_epoch_seconds(datasets.log(FULL_LOG_DATASET, split)).select(
                "is_train", *input_columns
            )
        ),
        lambda: Catalogue.from_wide(datasets.catalogue()),
    )
    linear_fit(log, catalogue, PREPARED_SESSION_KEY, config).save(
        workspace, catalogue.vocabulary
    )
    model = LinearModel.load(workspace, config.facets)
    keys = ["is_train", *EVENT_KEY]
    ranked_df = rank_candidates(
        linear_score(model, log, catalogue, PREPARED_SESSION_KEY), keys
    )
    ranked_df = save_ranking(
        workspace, ranked_df.select("is_train", *RANKED_COLUMNS), keys
    )
    sizes = {
        "fitted_candidates": model.example_count,
        "scored_candidates": ranked_df.count(),
        "features": len(model.weights),
    }
    workspace.report("sizes", sizes)
    return ranked_df


@job
def facet_ablation_run(
    spark: SparkSession,
    data_dir: str,
    *,
    config: AblationConfig = DEFAULT_ABLATION,
    split: SplitConfig = FULL_SPLIT,
    work_dir: str | None = None,
) -> DataFrame:
    """Run a leave-one-out ablation of the regression's facets and report validation error for feature selection.

    No clicks are masked. Each model is saved with its facets and vocabulary under
    ``models/without_<facet>/<all or complete>``. A variant without training examples has no model or error metrics.
    """
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.workspace("facet_ablation_run", [TRAIN, ITEMS], (config, split))
    sessions, catalogue = run_concurrently(
        spark,
        lambda: temporal_split(tables[TRAIN], split),
        lambda: Catalogue.encode(tables[ITEMS]),
    )
    train, validation = (
        filter_by_sessions(tables[TRAIN], sessions.where(predicate))
        for predicate in ("NOT is_validation", "is_validation")
    )
    fits = fit_ablation_variants(train, catalogue, config)
    rows = []
    for (variant, model, train_error), validation_error in zip(
        fits, evaluate_variants(fits, validation, catalogue, config)
    ):
        rows.append(
            (
                *variant,
                train_error.count,
                validation_error.count,
                train_error.mean_squared,
                validation_error.mean_squared,
            )
        )
        if model is not None:
            facet_workspace = workspace.child(
                f"models/without_{quote(variant.left_out, safe='')}"
            )
            model.save(
                facet_workspace.child("complete" if variant.complete_only else "all"),
                catalogue.vocabulary,
            )
    metrics_schema = "train_count bigint, validation_count bigint, train_mse double, validation_mse double"
    return workspace.save(
        "errors",
        create_local_dataframe(
            spark, rows, f"left_out string, complete_only boolean, {metrics_schema}"
        ),
    )
