"""Streaming jobs for event ingestion, session state and mean item prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, count_if, isnotnull, struct, when
from pyspark.sql.internal import InternalFunction

from sessionrank.config import DEFAULT_STREAM, StreamConfig
from sessionrank.functions.events import (
    hour_start,
    is_clickout,
    is_item_event,
    is_query,
    utc_day,
)
from sessionrank.functions.frames import union_non_null
from sessionrank.operators.prices import mean_item_price, priced_impressions
from sessionrank.operators.skew import repartition_if_small
from sessionrank.plans.job import job
from sessionrank.schemas import EVENT_KEY, SESSION_KEY, SESSION_ORDER
from sessionrank.sources.deliveries import (
    accepted_lines,
    deduplicate_lines,
    parse_event_lines,
    rejected_lines,
)
from sessionrank.sources.incremental import AppendTable, KeyedTable
from sessionrank.sources.scratch import materialize
from sessionrank.sources.tables import EVENT_LINES, TRAIN, Tables
from sessionrank.sources.workspace import Workspace
from sessionrank.streaming.runner import read_snapshot, run_stream

RECENT_ITEMS = 3


def _hourly_counts(events: DataFrame, sign: int) -> DataFrame:
    counts = {
        "event_count": F.count("*"),
        "clickout_count": count_if(is_clickout()),
        "query_count": count_if(is_query()),
    }
    events_by_hour = events.groupBy(hour_start().alias("hour_start"))
    return events_by_hour.agg(
        *[(sign * count).alias(name) for name, count in counts.items()]
    )


@job
def stream_event_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StreamConfig = DEFAULT_STREAM,
    work_dir: str | None = None
) -> DataFrame:
    """Ingest raw event lines, deduplicate them by event key and maintain hourly counts.

    A later delivery of an event replaces the stored record, whose counts are retracted.
    """
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.running_workspace("stream_event_intake", [EVENT_LINES])
    keys = ["event_day", *EVENT_KEY]
    events = KeyedTable(workspace, "events", keys, "event_day", "timestamp")
    hourly_counts = KeyedTable(workspace, "hours", ["hour_start"])
    quarantine = AppendTable(workspace, "quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = materialize(parse_event_lines(repartition_if_small(batch_df)))
        quarantine.commit(batch_id, lambda: rejected_lines(parsed))
        incoming = accepted_lines(parsed).withColumn("event_day", utc_day())
        existing = events.matching(incoming, keys, batch_id)
        upserted = events.commit(
            batch_id,
            lambda: deduplicate_lines(union_non_null(incoming, existing), keys),
        )
        retractions = None if existing is None else _hourly_counts(existing, -1)
        hourly_counts.add(
            batch_id, lambda: union_non_null(_hourly_counts(upserted, 1), retractions)
        )

    run_stream(
        tables.stream(EVENT_LINES, config.files_per_batch),
        workspace,
        process_batch,
        config,
    )
    return read_snapshot(hourly_counts)


def _aggregate_session_states(events: DataFrame) -> DataFrame:
    """Aggregate events into one fixed-size row per session. All aggregates use map-side partial aggregation."""
    item_event = when(isnotnull("item_id"), struct(*SESSION_ORDER, "item_id"))
    recent_events = InternalFunction.collect_top_k(
        struct(item_event.alias("event")), RECENT_ITEMS, False
    )
    return events.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("event_count"),
        count_if(is_clickout()).alias("clickout_count"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.max(when(is_clickout(), col("step"))).alias("last_clickout_step"),
        array_compact(recent_events["event"]["item_id"]).alias("recent_items"),
    )


def _upsert_changes(
    updates: DataFrame, workspace: Workspace, table: KeyedTable, config: StreamConfig
) -> DataFrame:
    """Run a stateful streaming aggregation and upsert the rows updated by each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_number():
            # Spark only commits its state once a batch is consumed, so replayed batches must also be read in full.
            batch_df.write.format("noop").mode("append").save()
        table.commit(batch_id, lambda: batch_df)

    run_stream(updates, workspace, upsert_batch, config, "update")
    return read_snapshot(table)


@job
def stream_session_state(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StreamConfig = DEFAULT_STREAM,
    work_dir: str | None = None
) -> DataFrame:
    """Maintain per-session counts and most recent items for scoring.

    Each session's aggregate state has a fixed size. To deduplicate arbitrarily late events, the state store also
    retains every event key on disk indefinitely.
    """
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.running_workspace("stream_session_state", [TRAIN])
    item_id = when(is_item_event(), col("reference")).alias("item_id")
    events = tables.stream(TRAIN, config.files_per_batch).select(
        *EVENT_KEY, "action_type", item_id
    )
    updates = _aggregate_session_states(events.dropDuplicates(EVENT_KEY))
    return _upsert_changes(
        updates, workspace, KeyedTable(workspace, "sessions", SESSION_KEY), config
    )


@job
def stream_item_mean_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StreamConfig = DEFAULT_STREAM,
    work_dir: str | None = None
) -> DataFrame:
    """Update each item's impression count and mean, minimum and maximum displayed price as clickouts arrive."""
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.running_workspace("stream_item_mean_prices", [TRAIN])
    updates = mean_item_price(
        priced_impressions(tables.stream(TRAIN, config.files_per_batch))
    )
    return _upsert_changes(
        updates, workspace, KeyedTable(workspace, "item_prices", ["item_id"]), config
    )
