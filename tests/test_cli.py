"""Tests for the command-line interface."""

import pyarrow.parquet as pq

from sessionrank import cli
from sessionrank.jobs import discover_jobs, get_job_defaults


def test_every_job_is_listed_and_keeps_its_defaults():
    parser = cli.build_parser()
    for name, job in discover_jobs().items():
        assert name in parser.format_help()
        assert cli.parse_job_options(
            job, parser.parse_args([name, "data"])
        ) == get_job_defaults(job)


def test_result_is_written_to_output_path(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "displayed_order_mrr",
            tiny_dir,
            "--validation-frac",
            "0",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert pq.read_table(tmp_path / "result")["query_count"].to_pylist() == [0]
