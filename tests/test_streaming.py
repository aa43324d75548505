"""Tests that streaming results match batch results regardless of input batching, ordering and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sessionrank.config import StreamConfig
from sessionrank.jobs import discover_jobs
from sessionrank.plans.ingestion_sql import INGEST_EVENT_FILES
from sessionrank.sources.filesystem import Location
from sessionrank.sources.incremental import AppendTable
from sessionrank.sources.tables import EVENT_LINES, OUTPUTS, TEST, TRAIN, Tables
from sessionrank.sources.workspace import Workspace
from sessionrank.streaming import results_sql
from sessionrank.streaming.events import stream_item_mean_prices
from sessionrank.streaming.history import SessionHistory
from sessionrank.streaming.runner import run_stream
from tests.comparison import assert_same_rows, job_folder, collect_sorted_rows, run_sql
from tests.sample_data import as_table, write_ordered_files, event, edge_case_tables

# Maps each job to its streaming source tables and the last table it writes in a micro-batch.
STREAMS = {
    "stream_event_intake": ([EVENT_LINES], "hours"),
    "stream_session_state": ([TRAIN], "sessions"),
    "stream_item_mean_prices": ([TRAIN], "item_prices"),
    "stream_bayes_counts": ([TRAIN], "counts"),
    "stream_query_scoring": ([TEST], "answers"),
    "stream_prediction_blend": ([OUTPUTS], "rankings"),
    "stream_hourly_mrr": ([TRAIN, OUTPUTS], "hours"),
}
NUM_FILES = 4


def inject_stream_failures(patch):
    """Fail each stream just before the last table commit of micro-batch 1 and just after that of micro-batch 2."""
    original_write_line = Location.write_line
    failed_batches = set()

    def write_line_or_fail(location, line):
        job = next(name for name in STREAMS if f"/{name}" in location.path)
        for batch_id in (1, 2):
            if (
                f"/{STREAMS[job][1]}/commits/{batch_id:08d}" in location.path
                and (job, batch_id) not in failed_batches
            ):
                failed_batches.add((job, batch_id))
                if batch_id == 2:
                    original_write_line(location, line)
                raise RuntimeError("stopped on purpose")
        original_write_line(location, line)

    patch.setattr(Location, "write_line", write_line_or_fail)


def run_in_pieces(spark, job: str, folder: Path):
    """Run a stream on one file of out-of-order rows, then add the rest and restart after each injected failure."""
    tables = edge_case_tables()
    streaming_sources = STREAMS[job][0]

    def write_input_files(file_indices):
        for name in streaming_sources:
            (folder / f"{name}.parquet").mkdir(exist_ok=True)
            for index in file_indices:
                pq.write_table(
                    as_table(name, tables[name][index::NUM_FILES]),
                    folder / f"{name}.parquet/{index}.parquet",
                )

    def run_job():
        config = StreamConfig(files_per_batch=1)
        return discover_jobs()[job](
            spark, str(folder), config=config, work_dir=str(folder / "work")
        )

    for name in tables.keys() - streaming_sources:
        pq.write_table(as_table(name, tables[name]), folder / f"{name}.parquet")
    write_input_files([0])
    run_job()
    write_input_files(range(1, NUM_FILES))
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            run_job()
    return run_job().toArrow(), job_folder(str(folder / "work"), job)


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run the streams concurrently and return a future of (final rows, workspace path) for each job."""
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        inject_stream_failures(patch)
        return {
            job: pool.submit(run_in_pieces, spark, job, tmp_path_factory.mktemp(job))
            for job in STREAMS
        }


@pytest.mark.parametrize("job", STREAMS)
def test_exactly_once_results_with_restarts_and_late_data(outcomes, odd_dir, job):
    assert_same_rows(
        outcomes[job].result()[0], run_sql(getattr(results_sql, job.upper()), odd_dir)
    )


def test_each_invalid_line_is_quarantined_once(spark, outcomes, odd_dir):
    quarantine_df = AppendTable(
        Workspace(spark, outcomes["stream_event_intake"].result()[1]), "quarantine"
    ).read()
    expected = run_sql(
        f"SELECT file_name, line_no, status FROM ({INGEST_EVENT_FILES}) WHERE status <> 'ok'",
        odd_dir,
    )
    assert_same_rows(quarantine_df.drop("raw_line").toArrow(), expected)


def test_in_order_events_reprocess_only_last_session_event(spark, tmp_path, work_dir):
    workspace = Workspace(spark, work_dir)
    reprocessed_steps = []
    history = SessionHistory(workspace)
    write_ordered_files(
        tmp_path,
        TRAIN,
        [[event("s", step) for step in steps] for steps in ([1, 2, 4, 5], [6, 7], [3])],
    )

    def process_batch(batch_df, batch_id):
        previous_df, _ = history.extend(batch_df, batch_id)
        reprocessed_steps.append(
            previous_df and sorted({row.step for row in previous_df.collect()})
        )

    run_stream(
        history.with_tails(Tables(spark, str(tmp_path)).stream(TRAIN, 1)),
        workspace,
        process_batch,
        StreamConfig(),
    )
    assert reprocessed_steps == [None, [5], [2, 4, 5, 6, 7]]


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, work_dir):
    (tmp_path / f"{TRAIN}.parquet").mkdir()
    config = StreamConfig(interval_seconds=0.2)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_item_mean_prices,
            spark,
            str(tmp_path),
            config=config,
            work_dir=work_dir,
        )
        for file_number, price in enumerate(["10", "30"], 1):
            pq.write_table(
                as_table(TRAIN, [event("s", 1, impressions="7", prices=price)]),
                tmp_path / "draft",
            )
            (tmp_path / "draft").rename(
                tmp_path / f"{TRAIN}.parquet" / f"{file_number}.parquet"
            )
            deadline = time.monotonic() + 120
            while (
                len(list(Path(work_dir).glob("*/*/item_prices/commits/*/_table.json")))
                < file_number
            ):
                if future.done() or time.monotonic() > deadline:
                    break
                time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert collect_sorted_rows(future.result()) == [("7", 2, 20.0, 10, 30)]
