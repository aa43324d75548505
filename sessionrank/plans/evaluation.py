"""Jobs that evaluate prediction files against held-out validation clicks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from sessionrank.config import (
    FULL_SPLIT,
    DEFAULT_BLEND,
    DEFAULT_CONFIDENCE,
    BlendConfig,
    ConfidenceConfig,
    SplitConfig,
)
from sessionrank.operators import blending, evaluation, thresholds
from sessionrank.operators.comparison import DEFAULT_Z_SCORE, compare_files
from sessionrank.operators.evaluation import Targets, join_targets
from sessionrank.operators.predictions import (
    file_names,
    rank_entries,
    filter_by_pools,
    summarise_pools,
    filter_well_formed,
    with_pool_columns,
)
from sessionrank.operators.sessions import validation_queries
from sessionrank.plans.blending import parse_scorers, refresh_ensemble
from sessionrank.plans.job import job
from sessionrank.schemas import CONTEXT_COLUMNS, ENSEMBLE_FILE, EVENT_KEY
from sessionrank.session import run_concurrently
from sessionrank.sources.prediction_files import (
    list_prediction_files,
    read_prediction_folder,
    write_prediction_folder,
)
from sessionrank.sources.scratch import materialize
from sessionrank.sources.tables import OUTPUTS, TRAIN, Tables
from sessionrank.sources.workspace import Workspace

MERGED = "merged"


def _reported_targets(
    tables: Tables, workspace: Workspace, split: SplitConfig
) -> Targets:
    targets = Targets.of(validation_queries(tables[TRAIN], split))
    workspace.report(
        "validation", {"queries": targets.count, "with_target": targets.labelled}
    )
    return targets


def _validation_rows(
    tables: Tables, split: SplitConfig, keep: Sequence[str] = ()
) -> DataFrame:
    return filter_well_formed(
        join_targets(tables[OUTPUTS], validation_queries(tables[TRAIN], split, keep))
    )


def _labelled_queries(
    tables: Tables, split: SplitConfig, keep: Sequence[str] = ()
) -> DataFrame:
    return materialize(
        validation_queries(tables[TRAIN], split, keep).where(isnotnull("target"))
    )


def _query_values(predictions: DataFrame, queries: DataFrame) -> DataFrame:
    return evaluation.query_values(
        rank_entries(
            filter_well_formed(
                join_targets(predictions, queries.select(*EVENT_KEY, "target"))
            )
        )
    )


def leaderboard(
    workspace: Workspace,
    folder: str,
    targets: Targets,
    config: BlendConfig = DEFAULT_BLEND,
) -> DataFrame:
    """Refresh the ensemble in ``folder``, then save and return the metrics for each prediction file."""
    spark = workspace.spark
    predictions = parse_scorers(spark, folder, config)
    blend, scorer_rankings = run_concurrently(
        spark,
        lambda: refresh_ensemble(workspace, folder, predictions, config),
        lambda: rank_entries(
            join_targets(filter_well_formed(predictions), targets.queries)
        ),
    )
    ensemble = join_targets(blend, targets.queries).withColumn(
        "file_name", lit(ENSEMBLE_FILE)
    )
    ranked = scorer_rankings.drop("position").unionByName(ensemble)
    files = list(list_prediction_files(spark, folder))
    return workspace.save(
        "leaderboard", evaluation.mrr(ranked, targets.labelled, files)
    )


@job
def evaluate_prediction_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    config: BlendConfig = DEFAULT_BLEND,
    split: SplitConfig = FULL_SPLIT,
    work_dir: str | None = None,
) -> DataFrame:
    """Refresh the ensemble file, then build the leaderboard of all files by mean reciprocal rank."""
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.workspace("evaluate_prediction_folder", [TRAIN], (config, split))
    targets, folder = run_concurrently(
        spark,
        lambda: _reported_targets(tables, workspace, split),
        lambda: tables.prediction_folder(workspace),
    )
    return leaderboard(workspace, folder, targets, config)


@job
def merge_and_evaluate_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitConfig = FULL_SPLIT,
    work_dir: str | None = None,
) -> DataFrame:
    """Merge the files, keeping the larger join side's candidates, and compare the merged ranking with each file."""
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.workspace("merge_and_evaluate_folder", [TRAIN], split)

    def read_and_plan() -> tuple[DataFrame, list[list[str]]]:
        pooled = blending.with_pool_stats(
            filter_well_formed(
                read_prediction_folder(spark, tables.prediction_folder(workspace))
            )
        )
        return pooled, blending.plan_merge_stages(pooled)

    targets, (pooled, stages) = run_concurrently(
        spark, lambda: _reported_targets(tables, workspace, split), read_and_plan
    )
    # The larger join side is determined from the full files, but only validation queries need to be merged.
    pooled = join_targets(pooled, targets.queries.select(*EVENT_KEY))
    merged = blending.ensemble_join(pooled, stages).withColumn("file_name", lit(MERGED))
    ranked = join_targets(
        blending.rank_file_shares(pooled).unionByName(merged), targets.queries
    )
    files = [*(name for stage in stages for name in stage), MERGED]
    return workspace.save(
        "leaderboard", evaluation.mrr(ranked, targets.labelled, files).drop("mrr_all")
    )


@job
def mrr_by_confidence(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitConfig = FULL_SPLIT,
    confidence: ConfidenceConfig = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Compute each scorer's MRR by confidence slice to show whether high-confidence predictions perform better."""
    tables = Tables(spark, data_dir)
    files, predictions = run_concurrently(
        spark,
        lambda: file_names(tables[OUTPUTS]),
        lambda: with_pool_columns(
            _validation_rows(tables, split), "by_max", "by_mass", confidence=confidence
        ),
    )
    return evaluation.mrr_slices(rank_entries(predictions), files)


@job
def mrr_by_segment(
    spark: SparkSession, data_dir: str, *, split: SplitConfig = FULL_SPLIT
) -> DataFrame:
    """Compute each scorer's mean reciprocal rank by platform, city and device."""
    return evaluation.mrr_segments(
        rank_entries(_validation_rows(Tables(spark, data_dir), split, CONTEXT_COLUMNS)),
        CONTEXT_COLUMNS,
    )


@job
def compare_scorer_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitConfig = FULL_SPLIT,
    margin: float = DEFAULT_Z_SCORE,
) -> DataFrame:
    """Test each pair of scorers for a significant difference on the validation queries that both cover.

    A file is reported as better only if its mean reciprocal rank is higher by more than ``margin`` standard errors.
    """
    tables = Tables(spark, data_dir)
    files, query_metrics = run_concurrently(
        spark,
        lambda: file_names(tables[OUTPUTS]),
        lambda: _query_values(tables[OUTPUTS], _labelled_queries(tables, split)),
    )
    return compare_files(query_metrics, files, margin)


@job
def tune_confidence_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    start: ConfidenceConfig = DEFAULT_CONFIDENCE,
    split: SplitConfig = FULL_SPLIT,
    work_dir: str | None = None,
) -> DataFrame:
    """Tune each scorer's confidence threshold for overriding the displayed order, and filter its predictions by it.

    Every multiple of 0.001 is evaluated on the validation queries, and the best is reported against the ``start``
    thresholds. Well-formed rows from all pools above the best threshold are written to ``<rule>/<file name>``.
    """
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.workspace(
        "tune_confidence_thresholds", [TRAIN, OUTPUTS], (start, split)
    )
    predictions = tables[OUTPUTS]
    files, queries, pools = run_concurrently(
        spark,
        lambda: file_names(predictions),
        lambda: _labelled_queries(tables, split, ["impressions"]),
        lambda: summarise_pools(filter_well_formed(predictions), start),
    )
    best_thresholds = thresholds.find_best_thresholds(
        pools, _query_values(predictions, queries), queries, files
    )
    best_thresholds = workspace.save("thresholds", best_thresholds)
    passing = materialize(thresholds.passing_pools(pools, best_thresholds))

    def write_filtered_files(rule: str) -> None:
        write_prediction_folder(
            filter_by_pools(predictions, passing.where(col("rule") == rule)),
            workspace.path(rule),
            files,
        )

    run_concurrently(
        spark, *[partial(write_filtered_files, rule) for rule in thresholds.RULES]
    )
    return best_thresholds
