"""Jobs for the baseline scorers that models are benchmarked against."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sessionrank.config import FULL_SPLIT, SCORED_POSITIONS, SplitConfig
from sessionrank.models.baselines import (
    popularity_scores,
    position_prior,
    similarity_scores,
)
from sessionrank.operators import sessions
from sessionrank.operators.candidates import (
    RANKED_COLUMNS,
    pack_predictions,
    rank_candidates,
)
from sessionrank.operators.catalogue import Catalogue
from sessionrank.operators.evaluation import Targets, mrr
from sessionrank.operators.quality import audit_splits
from sessionrank.plans.job import job
from sessionrank.plans.outputs import PREDICTIONS_FILE, save_ranking
from sessionrank.session import run_concurrently
from sessionrank.sources.prediction_files import write_predictions
from sessionrank.sources.scratch import materialize
from sessionrank.sources.tables import ITEMS, TEST, TRAIN, Tables


@job
def displayed_order_mrr(
    spark: SparkSession, data_dir: str, *, validation_frac: float = 0.25
) -> DataFrame:
    """Compute the mean reciprocal rank obtained by ranking items in their displayed order."""
    split = SplitConfig(validation_frac=validation_frac)
    targets = Targets.of(
        sessions.validation_queries(
            Tables(spark, data_dir)[TRAIN], split, ["impressions"]
        )
    )
    metrics = mrr(position_prior(targets.queries), targets.labelled)
    return metrics.select(lit(targets.count).cast("bigint").alias("query_count"), "*")


@job
def position_baseline_run(
    spark: SparkSession,
    data_dir: str,
    *,
    positions: int = SCORED_POSITIONS,
    split: SplitConfig = FULL_SPLIT,
    work_dir: str | None = None,
) -> DataFrame:
    """Write baseline validation predictions in displayed order, splitting the score across the top positions."""
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.workspace("position_baseline_run", [TRAIN], (positions, split))
    split_log = sessions.split_training_log(tables[TRAIN], split)
    queries = sessions.open_queries(sessions.select_split(split_log, "validation"))
    predictions, audit_rows = run_concurrently(
        spark,
        lambda: materialize(pack_predictions(position_prior(queries, positions))),
        lambda: audit_splits(split_log).where("split != 'test'").collect(),
    )
    workspace.report("splits", [row.asDict() for row in sorted(audit_rows)])
    write_predictions(predictions, workspace.path(PREDICTIONS_FILE))
    return predictions


@job
def popularity_ranking(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Rank each test query's items by training click count, and write a prediction file for blending."""
    tables = Tables(spark, data_dir, work_dir)
    ranked = rank_candidates(
        popularity_scores(sessions.open_queries(tables[TEST]), tables[TRAIN])
    )
    return save_ranking(
        tables.workspace("popularity_ranking", [TRAIN, TEST]),
        ranked.select(*RANKED_COLUMNS),
    )


@job
def similarity_ranking(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Rank each test query's items by similarity to the last item interacted with in the session."""
    tables = Tables(spark, data_dir, work_dir)
    ranked = rank_candidates(
        similarity_scores(tables[TEST], Catalogue.encode(tables[ITEMS]))
    )
    return save_ranking(tables.workspace("similarity_ranking", [TEST, ITEMS]), ranked)
