"""Helpers for running streaming queries that write to incremental tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from sessionrank.config import StreamConfig
from sessionrank.sources.incremental import AppendTable
from sessionrank.sources.scratch import short_lived_scratch
from sessionrank.sources.workspace import Workspace


def run_stream(
    stream_df: DataFrame,
    workspace: Workspace,
    process_batch: Callable[[DataFrame, int], None],
    config: StreamConfig,
    output_mode: str = "append",
) -> None:
    """Resume from the checkpoint and pass each micro-batch and its ID to ``process_batch`` until the query stops."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    if config.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{config.interval_seconds} seconds")
    query = writer.option("checkpointLocation", workspace.path("checkpoint")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_snapshot(table: AppendTable) -> DataFrame:
    """Read the table as of the last committed micro-batch."""
    df = table.read()
    if df is None:
        raise FileNotFoundError("no input file has arrived yet")
    return df
