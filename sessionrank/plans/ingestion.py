"""Idempotent ingestion jobs for incoming CSV files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, timestamp_seconds, when

from sessionrank import schemas
from sessionrank.functions.events import utc_day
from sessionrank.functions.lists import split_pipe_distinct
from sessionrank.operators.catalogue import Vocabulary, multi_hot
from sessionrank.operators.skew import repartition_if_small
from sessionrank.plans.job import job
from sessionrank.schemas import EVENT_KEY, LINE_KEY
from sessionrank.session import run_concurrently
from sessionrank.sources.deliveries import (
    OK,
    accepted_lines,
    deduplicate_lines,
    parse_event_lines,
    parse_item_lines,
    rejected_lines,
)
from sessionrank.sources.incremental import AppendTable, KeyedTable
from sessionrank.sources.scratch import materialize
from sessionrank.sources.tables import EVENT_LINES, ITEM_LINES, ITEMS, TEST, Tables


def _append_new_lines(table: AppendTable, lines: DataFrame) -> DataFrame:
    """Append the lines not already in the table and return the full table."""
    existing = table.read()
    if existing is not None:
        lines = lines.join(existing, LINE_KEY, "left_anti")
        if lines.isEmpty():
            return existing
    table.commit(table.next_number(), lambda: lines)
    return table.read()


def _upsert(
    table: KeyedTable,
    load_base: Callable[[], DataFrame],
    parsed: DataFrame,
    content: Column,
) -> DataFrame:
    """Write the base snapshot once, upsert the latest incoming record per key, and return the full table.

    Each row's ``outcome`` is derived by comparing its ``content`` with the base snapshot. Only rows that differ
    from the current table are written. Stored rows track their source file and line number, so a late-arriving
    older record does not overwrite a newer one, even if the newer file has since been deleted.
    """
    default_metadata = [
        "'unchanged' AS outcome",
        "string(NULL) AS file_name",
        "bigint(NULL) AS line_no",
    ]
    base = table.commit(0, lambda: load_base().selectExpr("*", *default_metadata))
    incoming = materialize(deduplicate_lines(accepted_lines(parsed), table.keys))

    def filter_to_incoming_keys(df: DataFrame) -> DataFrame:
        return df.join(incoming.select(*table.keys), table.keys, "left_semi").select(
            *base.columns
        )

    joined = incoming.join(
        filter_to_incoming_keys(base).select(*table.keys, content.alias("_original")),
        table.keys,
        "left",
    )
    outcome = when(isnull("_original"), "inserted").when(
        col("_original") == content, "unchanged"
    )
    upserts = joined.withColumn("outcome", outcome.otherwise("updated")).select(
        *base.columns
    )
    row_struct = struct(*base.columns)
    line_key = struct(*LINE_KEY)
    current = filter_to_incoming_keys(table.read()).select(
        *table.keys, row_struct.alias("_row"), line_key.alias("_line")
    )
    is_change = isnull("_row") | (row_struct != col("_row")) & (
        line_key >= col("_line")
    )
    changes = materialize(
        upserts.join(current, table.keys, "left").where(is_change).select(*base.columns)
    )
    if not changes.isEmpty():
        table.commit(table.next_number(), lambda: changes)
    return table.read().drop(*LINE_KEY)


@job
def ingest_event_files(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Load incoming event lines into a typed table partitioned by UTC day, and quarantine invalid lines.

    Returns every line with its status, plus the parsed fields for valid lines.
    """
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.running_workspace("ingest_event_files", [EVENT_LINES])
    parsed = parse_event_lines(repartition_if_small(tables[EVENT_LINES]))
    events_by_day = (
        accepted_lines(parsed)
        .withColumn("event_day", utc_day())
        .hint("rebalance", "event_day")
    )
    events, quarantined = run_concurrently(
        spark,
        lambda: _append_new_lines(
            AppendTable(workspace, "events", "event_day"), events_by_day
        ),
        lambda: _append_new_lines(
            AppendTable(workspace, "quarantine"), rejected_lines(parsed)
        ),
    )
    event_time = timestamp_seconds("timestamp").alias("event_time")
    events = events.select(
        *LINE_KEY, lit(OK).alias("status"), *schemas.EVENTS.names, event_time
    )
    return events.unionByName(quarantined.drop("raw_line"), allowMissingColumns=True)


@job
def merge_delivered_events(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected events into the stored test log, keeping the latest version of each event."""
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.running_workspace(
        "merge_delivered_events", [EVENT_LINES], [TEST]
    )
    parsed = parse_event_lines(repartition_if_small(tables[EVENT_LINES]))
    events_table = KeyedTable(workspace, "events", EVENT_KEY)
    merged, _ = run_concurrently(
        spark,
        lambda: _upsert(
            events_table,
            lambda: tables[TEST].distinct(),
            parsed,
            struct(*schemas.EVENTS.names),
        ),
        lambda: _append_new_lines(
            AppendTable(workspace, "quarantine"), rejected_lines(parsed)
        ),
    )
    return merged


@job
def refresh_item_catalogue(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert incoming catalogue records and encode the result with the original catalogue's vocabulary.

    The vocabulary is frozen so that saved models stay valid. ``unseen_count`` is the number of
    out-of-vocabulary properties per item, which indicates when a refit is needed.
    """
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.running_workspace(
        "refresh_item_catalogue", [ITEM_LINES], [ITEMS]
    )
    parsed = parse_item_lines(repartition_if_small(tables[ITEM_LINES]))
    base_items = tables[ITEMS]
    items, vocabulary, _ = run_concurrently(
        spark,
        lambda: _upsert(
            KeyedTable(workspace, "items", ["item_id"]),
            lambda: base_items,
            parsed,
            split_pipe_distinct("properties"),
        ),
        lambda: Vocabulary.staged(workspace, base_items),
        lambda: _append_new_lines(
            AppendTable(workspace, "quarantine"), rejected_lines(parsed)
        ),
    )
    return multi_hot(items, vocabulary)
