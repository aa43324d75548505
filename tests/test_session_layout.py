"""Tests that logs bucketed by session give the same results without recounting sessions or shuffling."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from sessionrank.config import SplitConfig
from sessionrank.operators.candidates import known_clicks
from sessionrank.operators.catalogue import Catalogue
from sessionrank.operators.facets import session_facets
from sessionrank.operators.history import clicks_with_history
from sessionrank.operators.sessions import select_split, split_training_log
from sessionrank.plans import features, features_sql, preparation, preparation_sql
from sessionrank.schemas import SESSION_KEY
from sessionrank.session import MAX_GROUP_ROWS, run_concurrently, clone_session
from sessionrank.sources.session_layout import SessionLayout, get_layout_or_log
from sessionrank.sources.tables import ITEMS, TEST, TRAIN, Tables
from sessionrank.sources.workspace import Workspace
from tests.comparison import (
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.sample_data import edge_case_tables, write_folder


@pytest.fixture(scope="module")
def laid_out(spark, tmp_path_factory):
    """Return a SparkSession that treats some edge-case sessions as long, the data folder and its layout summary."""
    session = spark.newSession()
    folder = write_folder(tmp_path_factory.mktemp("laid_out"), edge_case_tables())
    session.conf.set(MAX_GROUP_ROWS, 25)
    return (
        session,
        folder,
        preparation.lay_out_session_logs(session, folder, buckets=3).toArrow(),
    )


def test_layout_preserves_rows_and_isolates_long_sessions(laid_out):
    session, folder, summary = laid_out
    expected_sql = """
        SELECT source, n > 25 AS is_long, count(*) session_count, sum(n)::BIGINT row_count, max(n) longest_session
        FROM (SELECT 'train' AS source, count(*) AS n FROM train_log GROUP BY session_id
              UNION ALL SELECT 'test', count(*) FROM test_log GROUP BY session_id) GROUP BY ALL"""
    assert_same_rows(summary, run_sql(expected_sql, folder))
    tables = Tables(session, folder)
    assert get_layout_or_log(tables[TRAIN]).long is not None
    assert collect_sorted_rows(tables[TRAIN]) == collect_sorted_rows(
        tables.as_delivered(TRAIN)
    )


def test_jobs_match_reference_sql_on_bucketed_logs(laid_out):
    session, folder, _ = laid_out
    sql_by_job = {
        features.training_examples: features_sql.TRAINING_EXAMPLES,
        features.scoring_examples: features_sql.SCORING_EXAMPLES,
        features.clickout_event_history: features_sql.CLICKOUT_EVENT_HISTORY,
        features.clickout_facet_profiles: features_sql.CLICKOUT_FACET_PROFILES,
        features.candidate_feature_vectors: features_sql.CANDIDATE_FEATURE_VECTORS,
        features.padded_sequence_tensors: features_sql.PADDED_SEQUENCE_TENSORS,
        features.export_session_sequences: features_sql.EXPORT_SESSION_SEQUENCES,
        preparation.prepare_full_log: preparation_sql.PREPARE_FULL_LOG,
        preparation.prepare_small_log: preparation_sql.PREPARE_SMALL_LOG,
    }
    results = run_concurrently(
        session, *[lambda job=job: job(session, folder).toArrow() for job in sql_by_job]
    )
    for result, sql in zip(results, sql_by_job.values()):
        assert_same_rows(result, run_sql(sql, folder))


def test_staged_split_isolates_long_sessions(laid_out, work_dir):
    session, folder, _ = laid_out
    tables = Tables(session, folder)
    staged_df = preparation.staged_split_log(
        Workspace(session, work_dir), tables, SplitConfig()
    )
    assert collect_sorted_rows(staged_df) == collect_sorted_rows(
        split_training_log(tables.as_delivered(TRAIN)).select(*staged_df.columns)
    )
    assert (
        max(
            row["count"]
            for row in get_layout_or_log(staged_df)
            .short.groupBy("session_id")
            .count()
            .collect()
        )
        <= 25
    )
    assert (
        collect_sorted_rows(get_layout_or_log(staged_df).long_ids)
        == collect_sorted_rows(get_layout_or_log(tables[TRAIN]).long_ids)
        != []
    )


def test_layout_avoids_window_shuffle_until_source_log_changes(
    spark, tmp_path, monkeypatch
):
    folder = write_folder(tmp_path / "data", edge_case_tables())
    work_dir = str(tmp_path / "it's work [1]")
    preparation.lay_out_session_logs(spark, folder, buckets=5, work_dir=work_dir)
    assert spark.catalog.listTables() == []
    with monkeypatch.context() as patch:
        for cls, method_name in [
            (type(spark.range(0)), "collect"),
            (DataFrameWriter, "parquet"),
        ]:
            patch.setattr(
                cls,
                method_name,
                lambda *_, **__: pytest.fail("sessions are counted again"),
            )
        clicks_df = clicks_with_history(Tables(spark, folder, work_dir)[TRAIN], 2)
    assert "Window" in physical_plan(clicks_df) and "Exchange" not in physical_plan(
        clicks_df
    )
    assert collect_sorted_rows(clicks_df) == collect_sorted_rows(
        clicks_with_history(Tables(spark, folder)[TRAIN], 2)
    )

    os.utime(Path(folder, "train_log.parquet"), (1, 1))
    reloaded_tables = Tables(spark, folder, work_dir)
    assert [
        isinstance(get_layout_or_log(reloaded_tables[name]), SessionLayout)
        for name in (TRAIN, TEST)
    ] == [False, True]


@pytest.fixture(scope="module")
def bucketed_dir(spark, tmp_path_factory):
    """Return a data folder with bucketed logs and no long sessions."""
    folder = write_folder(tmp_path_factory.mktemp("bucketed"), edge_case_tables())
    preparation.lay_out_session_logs(spark, folder, buckets=5)
    return folder


def count_shuffles(df) -> int:
    plan = physical_plan(df)
    return plan.count("Exchange") - plan.count("BroadcastExchange")


def test_histories_and_facets_of_split_subset_avoid_shuffle(spark, bucketed_dir):
    tables = Tables(spark, bucketed_dir)
    split_config = SplitConfig(subset_frac=0.8)
    catalogue = Catalogue.encode(tables[ITEMS])

    def build_model_inputs(log_df):
        train_df = select_split(split_training_log(log_df, split_config), "train")
        return clicks_with_history(train_df, 2), session_facets(
            train_df, known_clicks(train_df, SESSION_KEY), catalogue
        )

    for bucketed_df, unbucketed_df in zip(
        build_model_inputs(tables[TRAIN]),
        build_model_inputs(tables.as_delivered(TRAIN)),
    ):
        assert count_shuffles(bucketed_df) == 0 < count_shuffles(unbucketed_df)
        assert (
            collect_sorted_rows(bucketed_df) == collect_sorted_rows(unbucketed_df) != []
        )


def test_staged_split_is_reused_and_avoids_shuffle(
    spark, bucketed_dir, work_dir, monkeypatch
):
    def load_staged_clicks():
        log_df = preparation.staged_split_log(
            Workspace(spark, work_dir), Tables(spark, bucketed_dir), SplitConfig()
        )
        return clicks_with_history(select_split(log_df, "train"), 2)

    initial_df = load_staged_clicks()
    monkeypatch.setattr(
        preparation.sessions,
        "split_training_log",
        lambda *_: pytest.fail("the log is split again"),
    )
    resumed_df = load_staged_clicks()
    assert count_shuffles(initial_df) == count_shuffles(resumed_df) == 0
    assert collect_sorted_rows(initial_df) == collect_sorted_rows(resumed_df) != []


@pytest.mark.parametrize(
    "settings",
    [
        {"spark.sql.files.maxPartitionBytes": 1000},
        {"spark.sql.autoBroadcastJoinThreshold": -1},
        {"spark.sql.sources.bucketing.enabled": "false"},
    ],
)
def test_facets_use_complete_sessions_regardless_of_read_settings(
    spark, bucketed_dir, settings
):
    profiles_df = features.clickout_facet_profiles(
        clone_session(spark, settings), bucketed_dir
    )
    assert_same_rows(
        profiles_df.toArrow(),
        run_sql(features_sql.CLICKOUT_FACET_PROFILES, bucketed_dir),
    )
