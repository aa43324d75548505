"""Streaming jobs for incremental prediction blending and hourly model quality monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnotnull, isnull

from sessionrank.config import DEFAULT_STREAM, StreamConfig
from sessionrank.functions.events import hour_start, is_clickout
from sessionrank.functions.frames import union_non_null
from sessionrank.operators.blending import filter_blendable_rows, sum_shares
from sessionrank.operators.candidates import pack_predictions
from sessionrank.operators.evaluation import hits_per_query, join_targets
from sessionrank.operators.predictions import (
    rank_entries,
    filter_rejected,
    filter_well_formed,
)
from sessionrank.plans.job import job
from sessionrank.schemas import ENSEMBLE_FILE, EVENT_KEY
from sessionrank.sources.incremental import AppendTable, KeyedTable
from sessionrank.sources.tables import OUTPUTS, TRAIN, Tables
from sessionrank.streaming.history import QueryHistory
from sessionrank.streaming.runner import read_snapshot, run_stream


def _build_rankings(predictions: DataFrame) -> DataFrame:
    support_counts = predictions.groupBy(*EVENT_KEY).agg(
        count("*").alias("row_count"), count_distinct("file_name").alias("file_count")
    )
    return support_counts.join(
        pack_predictions(sum_shares(predictions)).drop("item_probs"), EVENT_KEY
    )


@job
def stream_prediction_blend(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StreamConfig = DEFAULT_STREAM,
    work_dir: str | None = None
) -> DataFrame:
    """Update each query's blended ranking as predictions arrive independently from each model."""
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.running_workspace("stream_prediction_blend", [OUTPUTS])
    history = QueryHistory(workspace)
    quarantine = AppendTable(workspace, "quarantine")
    rankings = KeyedTable(workspace, "rankings", EVENT_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.commit(batch_id, lambda: filter_rejected(batch_df))
        predictions = filter_blendable_rows(
            filter_well_formed(batch_df.where(col("file_name") != ENSEMBLE_FILE))
        )
        _, affected_predictions = history.extend(predictions, batch_id)
        rankings.commit(batch_id, lambda: _build_rankings(affected_predictions))

    run_stream(
        tables.stream(OUTPUTS, config.files_per_batch), workspace, process_batch, config
    )
    return read_snapshot(rankings)


def _hourly_hits(records: DataFrame | None, sign: int) -> DataFrame | None:
    """Join clicks to predictions and aggregate hits by file and hour. Decimal sums keep retractions exact."""
    if records is None:
        return None
    clicks = records.where(isnotnull("target")).select(*EVENT_KEY, "target").distinct()
    predictions = records.where(isnull("target")).drop("target", "event_day")
    query_hits = hits_per_query(
        rank_entries(join_targets(predictions, clicks)), ["file_name"]
    )
    return query_hits.groupBy("file_name", hour_start().alias("hour_start")).agg(
        (sign * count("*")).alias("matched_count"),
        (sign * F.sum("hit_count")).alias("hit_count"),
        F.sum((sign * col("hit_total")).cast("decimal(38,18)")).alias("hit_total"),
    )


@job
def stream_hourly_mrr(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StreamConfig = DEFAULT_STREAM,
    work_dir: str | None = None
) -> DataFrame:
    """Monitor each model's mean reciprocal rank by hour, whether predictions or clicks arrive first."""
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.running_workspace("stream_hourly_mrr", [TRAIN, OUTPUTS])
    history = QueryHistory(workspace)
    hourly_metrics = KeyedTable(workspace, "hours", ["file_name", "hour_start"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        before, after = history.extend(batch_df, batch_id)
        hourly_metrics.add(
            batch_id,
            lambda: union_non_null(_hourly_hits(after, 1), _hourly_hits(before, -1)),
        )

    clicks = tables.stream(TRAIN, config.files_per_batch).where(
        is_clickout() & isnotnull("reference")
    )
    predictions = filter_well_formed(
        tables.stream(OUTPUTS, config.files_per_batch)
    ).drop("numbers")
    records = predictions.unionByName(
        clicks.selectExpr(*EVENT_KEY, "reference AS target"), allowMissingColumns=True
    )
    run_stream(records, workspace, process_batch, config)
    return (
        read_snapshot(hourly_metrics)
        .withColumn("mrr", expr("try_divide(double(hit_total), hit_count)"))
        .drop("hit_total")
    )
