"""Check that saved models are self-contained and that jobs clean up scratch data and preserve the Spark config."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sessionrank.config import TrainingConfig
from sessionrank.operators import skew
from sessionrank.plans import blending
from sessionrank.session import JOB_DEFAULTS
from sessionrank.sources.csv_files import read_header, write_wide_items
from sessionrank.sources.filesystem import Location
from sessionrank.sources.tables import ITEMS, TEST
from sessionrank.streaming.bayes import stream_query_scoring
from tests.comparison import assert_same_rows
from tests.sample_data import edge_case_tables, write_folder

SINGLE_EPOCH_OPTIONS = {"config": TrainingConfig(epochs=1)}


@pytest.fixture(scope="module")
def serving_dir(tmp_path_factory, odd_dir):
    """Return a data directory without a training log."""
    data_dir = tmp_path_factory.mktemp("serving")
    for name in (TEST, ITEMS):
        shutil.copy(f"{odd_dir}/{name}.parquet", data_dir)
    return str(data_dir)


@pytest.fixture(scope="module")
def models(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (stream_query_scoring, {}),
    ],
)
def test_copied_model_scores_without_training_log(
    spark, odd_dir, serving_dir, models, tmp_path, job, options
):
    model_dir = models / ("network" if options else "bayes")
    expected = job(spark, odd_dir, model_dir=str(model_dir), **options).toArrow()
    copied_model_dir = str(shutil.copytree(model_dir, tmp_path / "model"))
    assert_same_rows(
        job(spark, serving_dir, model_dir=copied_model_dir, **options).toArrow(),
        expected,
    )


def test_fingerprint_detects_same_size_rewrite_in_partition(spark, tmp_path):
    (part_file := tmp_path / "day=1; a" / "part-0").parent.mkdir()
    part_file.write_text("old")
    original_fingerprint = Location(spark, tmp_path).fingerprint()
    (tmp_path / "_SUCCESS").touch()
    assert Location(spark, tmp_path).fingerprint() == original_fingerprint
    part_file.write_text("new")
    os.utime(part_file, (0, part_file.stat().st_mtime + 1))
    assert Location(spark, tmp_path).fingerprint() != original_fingerprint


@pytest.mark.parametrize("job", [blending.blend_prediction_folder])
def test_reruns_clean_up_scratch_and_export_input_once(spark, odd_dir, work_dir, job):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_paths = set(checkpoint_dir.glob("scratch-*/*"))
    assert (
        job(spark, odd_dir, work_dir=work_dir).count()
        == job(spark, odd_dir, work_dir=work_dir).count()
    )
    assert set(checkpoint_dir.glob("scratch-*/*")) == original_paths
    assert len(list(Path(work_dir).glob("*/*/outputs/*"))) <= 1


def test_operators_preserve_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for key in JOB_DEFAULTS:
        session.conf.unset(key)
    original_conf = session.conf.getAll
    skew.lookup(session.range(9), session.range(5), "id").collect()
    write_wide_items(
        session.sql("SELECT 1 AS item_id, 0 AS Pool, 1 AS pool"), str(tmp_path / "wide")
    )
    assert read_header(session, str(tmp_path / "wide")) == ["item_id", "Pool", "pool"]
    assert session.conf.getAll == original_conf
