"""Streaming Naive Bayes: incremental training and query scoring.

A late event can change which event precedes a click or a query. Both jobs therefore compute their rows
for the affected session segments before and after adding the new events, and apply only the delta.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sessionrank.config import DEFAULT_STREAM, BayesConfig, StreamConfig
from sessionrank.functions.events import is_query
from sessionrank.functions.frames import union_non_null
from sessionrank.functions.lists import array_or_empty, join_with_spaces
from sessionrank.models.bayes.features import FeatureSpace
from sessionrank.models.bayes.model import count_features, decode_features
from sessionrank.models.bayes.scoring import rank_queries
from sessionrank.operators.catalogue import Catalogue, attach_item_features
from sessionrank.operators.history import clicks_with_history, queries_with_history
from sessionrank.operators.sessions import item_events
from sessionrank.operators.windows import collect_ordered_list
from sessionrank.plans.bayes import saved_model
from sessionrank.plans.job import job
from sessionrank.schemas import EVENT_KEY
from sessionrank.sources.incremental import KeyedTable, AggregateTable
from sessionrank.sources.scratch import materialize
from sessionrank.sources.tables import ITEMS, TEST, TRAIN, Tables
from sessionrank.streaming.history import SessionHistory
from sessionrank.streaming.runner import read_snapshot, run_stream


def _extract_transitions(events: DataFrame | None, sign: int) -> DataFrame | None:
    if events is None:
        return None
    return (
        clicks_with_history(events, 1)
        .where("NOT cold_start")
        .select("reference_1", "y", lit(sign).alias("sign"))
    )


@job
def stream_bayes_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StreamConfig = DEFAULT_STREAM,
    work_dir: str | None = None,
) -> DataFrame:
    """Update the model's feature counts incrementally, correcting examples affected by late events."""
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.running_workspace("stream_bayes_counts", [TRAIN], [ITEMS])
    catalogue = Catalogue.staged(workspace, tables[ITEMS])
    history = SessionHistory(workspace)
    counts = AggregateTable(workspace, "counts", ["item_id", "feature"])

    def compute_count_deltas(before: DataFrame | None, after: DataFrame) -> DataFrame:
        transitions = union_non_null(
            _extract_transitions(after, 1), _extract_transitions(before, -1)
        )
        deltas = (
            transitions.groupBy("reference_1", "y")
            .agg(F.sum("sign").alias("change"))
            .where("change != 0")
        )
        examples = attach_item_features(deltas, catalogue.items, "reference_1")
        return count_features(
            examples.withColumn("features", array_or_empty("property_indices")),
            weight="change",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        before, after = history.extend(batch_df, batch_id)
        counts.commit(batch_id, lambda: compute_count_deltas(before, after))

    events = item_events(tables.stream(TRAIN, config.files_per_batch)).select(
        *EVENT_KEY, "action_type", "reference"
    )
    run_stream(history.with_tails(events), workspace, process_batch, config)
    decoded_counts = decode_features(
        read_snapshot(counts).where("example_count > 0"), catalogue.vocabulary
    )
    return decoded_counts.select("item_id", "property", "example_count")


@job
def stream_query_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StreamConfig = DEFAULT_STREAM,
    model_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Rank items for incoming test queries, rescoring any query affected by late events.

    The stream snapshots the model on its first run, so refitting the model does not change its predictions.
    """
    tables = Tables(spark, data_dir, work_dir)
    fitted_model = saved_model(tables, model_dir=model_dir)
    model_key = model_dir if work_dir else fitted_model.folder
    workspace = tables.running_workspace(
        "stream_query_scoring", [TEST], [ITEMS], model_key
    )
    if not workspace.has("class_profiles"):
        fitted_model.space.catalogue.vocabulary.save(workspace)
    profiles = workspace.stage("class_profiles", fitted_model.model.profiles)
    feature_space = FeatureSpace.staged(workspace, BayesConfig(), tables[ITEMS])
    history = SessionHistory(workspace)
    predictions = KeyedTable(workspace, "answers", EVENT_KEY)

    def score_changed_queries(before: DataFrame | None, after: DataFrame) -> DataFrame:
        queries = queries_with_history(after, 1)
        if before is not None:
            queries = materialize(queries.subtract(queries_with_history(before, 1)))
        ranked = rank_queries(feature_space.encode_queries(queries), profiles).groupBy(
            *EVENT_KEY, "cold_start"
        )
        recommendations = ranked.agg(
            join_with_spaces(collect_ordered_list(col("item_id"), "rank")).alias(
                "item_recommendations"
            )
        )
        return recommendations.select(*EVENT_KEY, "item_recommendations", "cold_start")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        before, after = history.extend(batch_df, batch_id)
        predictions.commit(batch_id, lambda: score_changed_queries(before, after))

    query_impressions = when(is_query(), col("impressions")).alias("impressions")
    events = item_events(tables.stream(TEST, config.files_per_batch), keep_null=True)
    events = events.select(*EVENT_KEY, "action_type", "reference", query_impressions)
    run_stream(history.with_tails(events), workspace, process_batch, config)
    return read_snapshot(predictions)
