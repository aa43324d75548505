"""Tests that the number of rows scanned per micro-batch stays roughly constant throughout a day."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from sessionrank.config import StreamConfig
from sessionrank.jobs import discover_jobs
from sessionrank.operators.skew import lookup
from sessionrank.sources import incremental
from sessionrank.sources.tables import EVENT_LINES, ITEMS, OUTPUTS, TEST, TRAIN
from sessionrank.streaming import bayes, events, predictions, runner
from tests.sample_data import (
    IMAGE,
    START_TIMESTAMP,
    csv_line,
    write_ordered_files,
    event,
    items,
    lines,
    prediction,
)

BATCHES, SESSIONS = 16, 30
STREAMS = [
    "stream_event_intake",
    "stream_session_state",
    "stream_bayes_counts",
    "stream_query_scoring",
    "stream_prediction_blend",
    "stream_hourly_mrr",
]


def make_batch(batch_id: int) -> dict[str, list[dict]]:
    """Build a ten-minute batch with item views from new sessions and clicks from the previous batch's sessions."""
    start_ts = START_TIMESTAMP + 600 * batch_id
    views = [
        event(f"{batch_id}-{n}", 1, IMAGE, "1", timestamp=start_ts + n)
        for n in range(SESSIONS)
    ]
    keys = [
        (f"{batch_id - 1}-{n}", start_ts + n, str(100 * batch_id + n))
        for n in range(SESSIONS)
    ]
    clicks = [
        event(session_id, 2, reference=item, impressions=f"1|{item}", timestamp=ts)
        for session_id, ts, item in keys
    ]
    return {
        TRAIN: views + clicks,
        TEST: views + [click | {"reference": None} for click in clicks],
        EVENT_LINES: lines(
            f"{batch_id:02d}.csv", [csv_line(row.values()) for row in views + clicks]
        ),
        OUTPUTS: [
            prediction("m.csv", session_id, f"1 {item}", "1 2", timestamp=ts, step=2)
            for session_id, ts, item in keys
        ],
    }


def count_scanned_rows(df) -> int:
    """Execute the DataFrame and return its Parquet scan's output row count after data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def costs(spark, tmp_path_factory):
    """Return the number of stored rows each stream scans in an early and a late micro-batch."""
    folder = tmp_path_factory.mktemp("one_day")
    scan_counts = {name: [] for name in STREAMS}
    batches = [make_batch(batch_id) for batch_id in range(BATCHES)]
    for name in batches[0]:
        write_ordered_files(folder, name, [tables[name] for tables in batches])
    write_ordered_files(folder, ITEMS, [items({1: "pool|spa"})])

    thread_state = threading.local()
    original_read = incremental.AppendTable.read

    def record_scan(df):
        if df is not None and getattr(thread_state, "totals", None):
            thread_state.totals[-1] += count_scanned_rows(df)
        return df

    def run_instrumented_stream(stream, workspace, process_batch, *args):
        def measure_batch(batch_df, batch_id):
            if batch_id in (2, BATCHES - 2):
                thread_state.totals = scan_counts[workspace.root.parent.name]
                thread_state.totals.append(0)
            process_batch(batch_df, batch_id)
            thread_state.totals = None

        runner.run_stream(stream, workspace, measure_batch, *args)

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    options = {
        "config": StreamConfig(files_per_batch=1),
        "work_dir": str(folder / "work"),
    }
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMS)
    ) as pool:
        patch.setattr(
            incremental, "lookup", lambda df, *args: lookup(record_scan(df), *args)
        )
        patch.setattr(
            incremental.AppendTable,
            "read",
            lambda *args: record_scan(original_read(*args)),
        )
        for module in (bayes, events, predictions):
            patch.setattr(module, "run_stream", run_instrumented_stream)
        assert all(
            pool.map(
                lambda name: discover_jobs()[name](
                    session, str(folder), **options
                ).count(),
                STREAMS,
            )
        )
    return scan_counts


@pytest.mark.parametrize("stream", STREAMS)
def test_rows_scanned_per_batch_stay_bounded(costs, stream):
    """Allow growth only for the hourly totals table, at one row per batch."""
    early_count, late_count = costs[stream]
    assert late_count <= early_count + BATCHES
