"""Jobs that blend scorers' predictions and measure each scorer's contribution."""

from pyspark.sql import DataFrame, SparkSession

from sessionrank.config import FULL_SPLIT, DEFAULT_BLEND, BlendConfig, SplitConfig
from sessionrank.functions.frames import create_local_dataframe
from sessionrank.operators import blending
from sessionrank.operators.blend_search import BlendTrials
from sessionrank.operators.candidates import pack_predictions
from sessionrank.operators.evaluation import Targets
from sessionrank.operators.predictions import (
    truncate_to_equal_length,
    file_names,
    parse_predictions,
    filter_rejected,
    filter_well_formed,
    drop_unused_text,
)
from sessionrank.operators.sessions import validation_queries
from sessionrank.plans.job import job
from sessionrank.schemas import ENSEMBLE_FILE, EVENT_KEY
from sessionrank.session import run_concurrently
from sessionrank.sources.prediction_files import (
    read_prediction_folder,
    write_predictions,
)
from sessionrank.sources.scratch import materialize
from sessionrank.sources.tables import OUTPUTS, TRAIN, Tables
from sessionrank.sources.workspace import Workspace


def parse_scorers(spark: SparkSession, folder: str, config: BlendConfig) -> DataFrame:
    """Parse and materialize all prediction files in ``folder``, excluding the ensemble file."""
    rows = read_prediction_folder(
        spark, folder, exclude=[ENSEMBLE_FILE], keep_unreadable=True
    )
    return materialize(
        drop_unused_text(
            parse_predictions(
                truncate_to_equal_length(rows) if config.cut_lists else rows
            )
        )
    )


def refresh_ensemble(
    workspace: Workspace, folder: str, predictions: DataFrame, config: BlendConfig
) -> DataFrame:
    """Blend the scorers' ``predictions``, overwrite the ensemble file in ``folder``, and return the ranked blend."""
    blend, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.save(
            "blend", blending.ensemble_sum(filter_well_formed(predictions), config)
        ),
        lambda: workspace.save("quarantine", filter_rejected(predictions)),
    )
    write_predictions(
        pack_predictions(blend).sortWithinPartitions(*EVENT_KEY),
        f"{folder}/{ENSEMBLE_FILE}",
    )
    return blend


@job
def blend_prediction_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    config: BlendConfig = DEFAULT_BLEND,
    work_dir: str | None = None,
) -> DataFrame:
    """Blend all scorers' files by summing their normalised scores, and write the ensemble file.

    ``config.weights`` sets a weight per file name, such as those returned by ``tune_blend_weights``.
    """
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.workspace("blend_prediction_folder", settings=config)
    folder = tables.prediction_folder(workspace)
    return refresh_ensemble(
        workspace, folder, parse_scorers(spark, folder, config), config
    )


@job
def merge_prediction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum normalised scores across files, keeping the candidates from the larger side of each join, and rank them."""
    pooled = blending.with_pool_stats(
        filter_well_formed(Tables(spark, data_dir)[OUTPUTS])
    )
    return blending.ensemble_join(pooled, blending.plan_merge_stages(pooled))


def _build_blend_trials(tables: Tables, split: SplitConfig) -> BlendTrials:
    files, targets = run_concurrently(
        tables.spark,
        lambda: file_names(tables[OUTPUTS]),
        lambda: Targets.of(validation_queries(tables[TRAIN], split)),
    )
    return BlendTrials.of(
        tables[OUTPUTS], [name for name in files if name != ENSEMBLE_FILE], targets
    )


@job
def blend_ablation(
    spark: SparkSession, data_dir: str, *, split: SplitConfig = FULL_SPLIT
) -> DataFrame:
    """Measure each scorer's contribution by leave-one-out ablation; the ``none`` row is the full blend."""
    trials = _build_blend_trials(Tables(spark, data_dir), split)
    ablations = [None, *trials.files]
    results = trials.measure(
        [
            tuple(float(name != omitted) for name in trials.files)
            for omitted in ablations
        ]
    )
    rows = [
        (omitted or "none", metrics.hit_count, metrics.mrr_all)
        for omitted, metrics in zip(ablations, results)
    ]
    if not trials.labelled:
        rows = [(left_out, hit_count, None) for left_out, hit_count, _ in rows]
    return create_local_dataframe(
        spark, rows, "left_out string, hit_count bigint, mrr_all double"
    )


@job
def tune_blend_weights(
    spark: SparkSession, data_dir: str, *, split: SplitConfig = FULL_SPLIT
) -> DataFrame:
    """Tune the scorers' weights until no single change improves the validation mean reciprocal rank."""
    trials = _build_blend_trials(Tables(spark, data_dir), split)
    weights, initial, tuned = trials.tune()
    rows = [
        (name, weight, initial.mrr_all, tuned.mrr_all)
        for name, weight in zip(trials.files, weights)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "file_name string, weight double, start_mrr double, tuned_mrr double",
    )
