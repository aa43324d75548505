"""Tests for reading and writing CSV files."""

import gzip
from pathlib import Path
from urllib.parse import unquote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionrank import schemas
from sessionrank.operators import sessions
from sessionrank.operators.catalogue import Catalogue, Vocabulary, multi_hot, to_wide
from sessionrank.plans import (
    blending,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    predictions,
)
from sessionrank.sources import csv_files, prediction_files
from sessionrank.sources.deliveries import parse_event_lines
from sessionrank.sources.tables import ITEM_LINES, ITEMS, OUTPUTS, TEST, TRAIN, Tables
from sessionrank.sources.workspace import Workspace
from tests.comparison import (
    assert_same_rows,
    read_csv_rows,
    job_folder,
    physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.sample_data import (
    QUOTING_STYLES,
    START_TIMESTAMP,
    as_frame,
    as_table,
    csv_line,
    event,
    lines,
)

EVENT_HEADER = ",".join(schemas.EVENTS.names)


def write_plain_csv(path: Path, table) -> None:
    rows = [table.column_names, *[row.values() for row in table.to_pylist()]]
    path.write_text("".join(f"{csv_line(list(row))}\n" for row in rows))


def test_read_sessions_preserves_values(spark, tmp_path):
    line = f'app_u,s,{START_TIMESTAMP + 1},1,clickout item,,NA,"Graz, Austria ",mobile,"a ""b"" \\",1|2,3|4'
    text = f"﻿{EVENT_HEADER}\n{line}\n"
    (tmp_path / "train.csv.gz").write_bytes(gzip.compress(text.encode()))
    overrides = {
        "user_id": "app_u",
        "platform": "NA",
        "city": "Graz, Austria ",
        "current_filters": 'a "b" \\',
    }
    (row,) = csv_files.read_sessions(spark, str(tmp_path / "train.csv.gz")).collect()
    assert row.asDict() == event("s", 1, impressions="1|2", prices="3|4", **overrides)


def test_read_items_rejects_missing_columns(spark, tmp_path):
    (tmp_path / "items.csv").write_text("item_id,amenities\n1,a\n")
    with pytest.raises(schemas.SchemaError, match="lacks properties"):
        csv_files.read_items(spark, str(tmp_path / "items.csv"))


def test_read_items_with_nrows_returns_lowest_ids(spark, tmp_path):
    (tmp_path / "items.csv").write_text("item_id,properties\n3,c\n1,a\n2,\n")
    assert collect_sorted_rows(
        csv_files.read_items(spark, str(tmp_path / "items.csv"), nrows=2)
    ) == [(1, "a"), (2, None)]


def test_prepared_sessions_round_trip(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    path = tmp_path / "log.csv"
    sessions_df = sessions.timestamps_from_epoch(
        sessions.prepare_sessions(tables[TRAIN], tables[TEST])
    )
    csv_files.write_csv(sessions_df, str(path))
    assert_same_rows(
        csv_files.read_prepared_sessions(spark, str(path)).toArrow(),
        sessions_df.toArrow(),
    )
    assert any(
        ",2024-03-05 00:15:00+00:00," in part.read_text()
        for part in path.glob("part-*")
    )


def test_wide_catalogue_round_trip(spark, odd_dir, tmp_path):
    items_df = Tables(spark, odd_dir)[ITEMS]
    path = str(tmp_path / "wide.csv")
    vocabulary = Vocabulary.fit(items_df)
    csv_files.write_wide_items(
        to_wide(multi_hot(items_df, vocabulary), vocabulary), path
    )
    reloaded = Catalogue.from_wide(csv_files.read_wide_items(spark, path))
    assert reloaded.vocabulary.names == vocabulary.names
    assert collect_sorted_rows(reloaded.items) == collect_sorted_rows(
        Catalogue.encode(items_df).items
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_readers_accept_index_column(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(",item_id,Bar,bar\n0,5,1,0\n")
    line = "0,u,s,2024-03-05 00:00:00,1,a,,AT,Graz,mobile,,,,True"
    (tmp_path / "log.csv").write_text(f",{EVENT_HEADER},is_train\n{line}\n")
    wide_df = csv_files.read_wide_items(spark, str(tmp_path / "wide.csv"))
    assert (wide_df.columns, tuple(wide_df.first())) == (
        ["item_id", "Bar", "bar"],
        (5, 1, 0),
    )
    sessions_df = sessions.to_epoch_seconds(
        csv_files.read_prepared_sessions(spark, str(tmp_path / "log.csv"))
    )
    actual = collect_sorted_rows(
        sessions_df, "timestamp", "reference", "is_train", "is_validation", "target"
    )
    assert actual == [(START_TIMESTAMP, None, True, False, None)]


def test_prediction_folder_round_trip(spark, odd_dir, tmp_path):
    predictions_df = Tables(spark, odd_dir)[OUTPUTS]
    prediction_files.write_prediction_folder(predictions_df, str(tmp_path))
    assert_same_rows(
        prediction_files.read_prediction_folder(spark, str(tmp_path)).toArrow(),
        predictions_df.toArrow(),
    )


@pytest.mark.parametrize(
    ("job", "subfolder", "kept"),
    [
        (predictions.extract_subset_predictions, "subset", "true"),
        (predictions.confident_queries, "confident", "by_max"),
        (predictions.complete_submissions, "submissions", "true"),
    ],
)
def test_writes_one_file_per_scorer_with_only_selected_queries(
    spark, odd_dir, work_dir, job, subfolder, kept
):
    result_df = job(spark, odd_dir, work_dir=work_dir).where(kept)
    output_dir = str(job_folder(work_dir, job.__name__) / subfolder)
    file_names = run_sql("SELECT DISTINCT file_name FROM model_outputs", odd_dir)[
        0
    ].to_pylist()
    assert sorted(prediction_files.list_prediction_files(spark, output_dir)) == sorted(
        file_names
    )
    written_df = prediction_files.read_prediction_folder(spark, output_dir)
    assert set(collect_sorted_rows(written_df, *schemas.POOL_KEY)) == set(
        collect_sorted_rows(result_df, *schemas.POOL_KEY)
    )


def test_check_prediction_files_handles_mixed_schemas(spark, tmp_path, work_dir):
    folder = tmp_path / "outputs"
    folder.mkdir()
    (folder / "indexed.csv").write_text(
        f",{','.join(schemas.PREDICTIONS.names)}\n0,u,s,1,1,a,1\n"
    )
    (folder / "unscored.csv").write_text(
        "user_id,session_id,timestamp,step,item_recommendations\nu,s,1,1,a\n"
    )
    (folder / "notes.txt").write_text("not a prediction file")
    report_df = predictions.check_prediction_files(
        spark, str(tmp_path), work_dir=work_dir
    )
    assert collect_sorted_rows(report_df, "file_name", "missing_list", "good") == [
        ("indexed.csv", 0, 1),
        ("unscored.csv", 1, 0),
    ]
    quarantine_df = Workspace(
        spark, job_folder(work_dir, "check_prediction_files")
    ).load("quarantine")
    assert collect_sorted_rows(quarantine_df, "file_name", "fault") == [
        ("unscored.csv", "missing_list")
    ]


def test_jobs_run_on_plain_csv_input(spark, tiny_dir, tmp_path, work_dir):
    data_dir = tmp_path / "data"
    (data_dir / "outputs").mkdir(parents=True)
    for table, name in {
        TRAIN: "train.csv",
        TEST: "test.csv",
        ITEMS: "item_metadata.csv",
    }.items():
        write_plain_csv(data_dir / name, run_sql(f"FROM {table}", tiny_dir))
    for name in run_sql("SELECT DISTINCT file_name FROM model_outputs", tiny_dir)[
        0
    ].to_pylist():
        scorer_sql = f"SELECT * EXCLUDE (file_name) FROM model_outputs WHERE file_name = '{name}'"
        write_plain_csv(data_dir / "outputs" / name, run_sql(scorer_sql, tiny_dir))
    stale_csv = (data_dir / "outputs" / "ensemble.csv").read_text()

    candidates_df = features.labelled_candidates(spark, str(data_dir))
    assert_same_rows(
        candidates_df.toArrow(), run_sql(features_sql.LABELLED_CANDIDATES, tiny_dir)
    )
    leaderboard_df = evaluation.evaluate_prediction_folder(
        spark, str(data_dir), work_dir=work_dir
    )
    assert_same_rows(
        leaderboard_df.toArrow(),
        run_sql(evaluation_sql.EVALUATE_PREDICTION_FOLDER, tiny_dir),
    )
    assert [
        path.read_text()
        for path in (data_dir / "outputs" / "_replaced").glob("ensemble.csv-*")
    ] == [stale_csv]

    refreshed_rows = read_csv_rows(data_dir / "outputs" / "ensemble.csv")
    blending.blend_prediction_folder(spark, str(data_dir), work_dir=work_dir)
    assert read_csv_rows(data_dir / "outputs" / "ensemble.csv") == refreshed_rows


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    (tmp_path / "item_deliveries").mkdir()
    files = {
        "a +1%.csv": [f"{item_id},Pool" for item_id in range(300)],
        "b.csv": ["item_id,properties", "", '1,"open'],
    }
    for name, raw_lines in files.items():
        (tmp_path / "item_deliveries" / name).write_text("\n".join(raw_lines))
    expected = as_table(
        ITEM_LINES,
        [row for name, raw_lines in files.items() for row in lines(name, raw_lines)],
    )
    assert_same_rows(Tables(session, str(tmp_path))[ITEM_LINES].toArrow(), expected)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('",\\ #a\t\n\r😀', max_size=5), min_size=3, max_size=3),
        min_size=150,
    )
)
def test_parse_event_lines_matches_standard_csv(spark, field_values):
    events = [
        event("s", 1, user_id=f"{a}u", reference=b or None, prices=c or None)
        for a, b, c in field_values
    ]
    raw_lines = [
        csv_line(list(row.values()), quoting)
        for quoting in QUOTING_STYLES
        for row in events
    ]
    parsed_df = parse_event_lines(
        as_frame(spark, "event_csv_lines", lines("a.csv", raw_lines))
    ).orderBy("line_no")
    assert [
        row.asDict() for row in parsed_df.select(*schemas.EVENTS.names).collect()
    ] == events * 2


def test_read_prediction_folder_uses_one_scan_per_schema(spark, tmp_path):
    file_names = [
        *(f"model {i}.csv" for i in range(997)),
        "100% a+b.csv",
        "é [1].csv",
        "%2Edot.csv",
    ]
    csv_templates = [
        "\ufeffuser_id,session_id,timestamp,step,item_recommendations,item_probs\r\nu,s,1,{},7 8,1 2\r\n",
        ",step,user_id,session_id,timestamp,item_recommendations\n0,{},u,s,1,7 8\n",
    ]
    for step, name in enumerate(file_names):
        (tmp_path / name).write_text(csv_templates[step % 2].format(step))
    predictions_df = prediction_files.read_prediction_folder(spark, str(tmp_path))
    assert physical_plan(predictions_df).count("FileScan") == 2
    expected = [
        (step, unquote(name), None if step % 2 else "1 2")
        for step, name in enumerate(file_names)
    ]
    assert (
        collect_sorted_rows(predictions_df, "step", "file_name", "item_probs")
        == expected
    )
