"""Tests for reuse of persisted results, idempotent reruns and crash recovery."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from sessionrank.config import SplitConfig
from sessionrank.functions.frames import create_local_dataframe
from sessionrank.plans import features, ingestion, ingestion_sql, preparation
from sessionrank.sources.filesystem import Location
from sessionrank.sources.incremental import KeyedTable
from sessionrank.sources.scratch import (
    materialize,
    get_checkpoint_root,
    short_lived_scratch,
)
from sessionrank.sources.workspace import Workspace
from tests.comparison import (
    assert_same_rows,
    list_file_mtimes,
    job_folder,
    collect_sorted_rows,
    run_sql,
)
from tests.sample_data import as_table, items, edge_case_tables, write_folder


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_commit(monkeypatch, path_substring):
    """Make the job crash after writing a table's data but before writing its commit marker."""
    original_write_line = Location.write_line

    def failing_write_line(location, line):
        if path_substring in location.path:
            raise SimulatedCrash
        original_write_line(location, line)

    monkeypatch.setattr(Location, "write_line", failing_write_line)


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_event_files,
        ingestion.merge_delivered_events,
        ingestion.refresh_item_catalogue,
        preparation.prepare_full_log,
        preparation.export_common_datasets,
        features.encode_item_catalogue,
    ],
)
def test_rerun_returns_same_result_without_writing(spark, odd_dir, work_dir, job):
    first_result = job(spark, odd_dir, work_dir=work_dir).toArrow()
    mtimes = list_file_mtimes(work_dir)
    assert_same_rows(job(spark, odd_dir, work_dir=work_dir).toArrow(), first_result)
    assert list_file_mtimes(work_dir) == mtimes


def test_results_are_recomputed_when_parameters_or_inputs_change(
    spark, odd_dir, tmp_path, work_dir
):
    row_counts = [
        preparation.prepare_full_log(
            spark, odd_dir, split=SplitConfig(subset_frac=fraction), work_dir=work_dir
        ).count()
        for fraction in (0.2, 0.6)
    ]
    assert row_counts[0] < row_counts[1]
    for properties, flags in [("a", "1"), ("a|b", "11")]:
        data_dir = write_folder(
            tmp_path / "data", {"item_metadata": items({1: properties})}
        )
        assert (
            features.encode_item_catalogue(spark, data_dir, work_dir=work_dir)
            .first()
            .flags
            == flags
        )


def test_rerun_rewrites_only_incomplete_exports(spark, odd_dir, work_dir):
    first_result = collect_sorted_rows(
        preparation.export_common_datasets(spark, odd_dir, work_dir=work_dir)
    )
    (small_export,), (full_export,) = (
        list(Path(work_dir).rglob(f"df_sessions_{name}.csv"))
        for name in ("small", "full")
    )
    mtimes = list_file_mtimes(full_export)
    (small_export / "_SUCCESS").unlink()
    next(small_export.glob("part-*")).unlink()
    assert (
        collect_sorted_rows(
            preparation.export_common_datasets(spark, odd_dir, work_dir=work_dir)
        )
        == first_result
    )
    assert list_file_mtimes(full_export) == mtimes


@pytest.mark.parametrize("job", ["ingest_event_files", "merge_delivered_events"])
def test_incremental_ingestion_resumes_after_crash(
    spark, tmp_path, work_dir, monkeypatch, job
):
    tables = edge_case_tables()
    run_job = getattr(ingestion, job)
    first_batch = [
        row for row in tables["event_csv_lines"] if row["file_name"] == "a.csv"
    ]
    data_dir = write_folder(
        tmp_path / "data", {**tables, "event_csv_lines": first_batch}
    )
    run_job(spark, data_dir, work_dir=work_dir)
    workspace = Workspace(spark, job_folder(work_dir, job) / "events")
    committed_versions = [version.number for version in workspace.versions("commits")]

    pq.write_table(
        as_table("event_csv_lines", tables["event_csv_lines"]),
        f"{data_dir}/event_csv_lines.parquet",
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, "/events/")
        run_job(spark, data_dir, work_dir=work_dir)
    assert [
        version.number for version in workspace.versions("commits")
    ] == committed_versions
    expected = run_sql(getattr(ingestion_sql, job.upper()), data_dir)
    assert_same_rows(run_job(spark, data_dir, work_dir=work_dir).toArrow(), expected)


def test_failed_write_preserves_previous_version(spark, work_dir):
    workspace = Workspace(spark, work_dir)
    workspace.save("numbers", spark.range(2))
    with pytest.raises(Exception, match="lost"):
        workspace.save(
            "numbers", spark.range(9).where(assert_true(col("id") < 8, "lost").isNull())
        )
    assert collect_sorted_rows(workspace.load("numbers")) == [(0,), (1,)]


def test_upserts_remain_correct_across_compactions(spark, work_dir, monkeypatch):
    monkeypatch.setattr("sessionrank.sources.incremental._MERGE_FANOUT", 2)
    table = KeyedTable(Workspace(spark, work_dir), "table", ["key"])
    snapshots = [{}]
    for commit_id in range(7):
        rows = [(key, commit_id) for key in (commit_id % 3, 10 + commit_id)]
        table.commit(
            commit_id,
            lambda rows=rows: create_local_dataframe(spark, rows, "key int, value int"),
        )
        table.commit(commit_id, lambda: pytest.fail("a commit happens once"))
        assert commit_id != 3 or collect_sorted_rows(table.read(3)) == sorted(
            snapshots[3].items()
        )
        snapshots.append(snapshots[-1] | dict(rows))
    for before_commit in (4, 5, 7):
        assert collect_sorted_rows(table.read(before_commit)) == sorted(
            snapshots[before_commit].items()
        )
    assert len({Path(uri).parent for uri in table.read().inputFiles()}) == 3


def test_compaction_deletes_only_inputs_written_by_current_run(
    spark, work_dir, monkeypatch
):
    monkeypatch.setattr("sessionrank.sources.incremental._MERGE_FANOUT", 2)
    previous_run_table, table = (
        KeyedTable(Workspace(spark, work_dir), "table", ["id"]) for _ in range(2)
    )
    for commit_id in range(6):
        (table if commit_id else previous_run_table).commit(
            commit_id,
            lambda commit_id=commit_id: spark.range(commit_id, commit_id + 1, 1, 1),
        )

    def list_versions(subfolder):
        return sorted(
            int(folder.name[:8])
            for folder in Path(work_dir, "table", subfolder).iterdir()
        )

    assert (list_versions("commits"), list_versions("merged")) == ([0, 4, 5], [3, 5])
    assert [Path(path).name[:8] for path in table.superseded()] == ["00000000"]
    assert collect_sorted_rows(table.read()) == [(commit_id,) for commit_id in range(6)]
    with pytest.raises(LookupError, match="merged"):
        table.read(3)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in uri
        for uri in materialize(spark.range(3)).inputFiles()
    )


def test_short_lived_scratch_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch():
        scratch_files = [
            Path(urlparse(uri).path) for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert all(path.exists() for path in scratch_files)
    assert not any(path.exists() for path in scratch_files)
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
