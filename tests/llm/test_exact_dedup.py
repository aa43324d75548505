"""Tests that exact deduplication matches SQL grouping across micro-batches, restarts and digest collisions."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds

from sessionrank.llm import exact_dedup, queries
from sessionrank.llm.exact_dedup import DedupStream, drop_exact_duplicates
from sessionrank.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm import corpus


@pytest.mark.parametrize("folder", ["corpus_dir", "empty_corpus_dir"])
def test_exact_duplicate_groups_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = queries.exact_duplicate_groups(spark, data_dir)
    assert_same_rows(groups.toArrow(), run_sql(EXACT_DUPLICATE_GROUPS, data_dir))


def test_keeps_one_unmodified_row_per_text_without_broadcasts_or_named_files(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_MAX_NAMED_FILES", 0)
    rows = [
        (1, "Ab"),
        (3, "aB"),
        (3, "aB"),
        (None, "AB"),
        (4, "É"),
        (5, "é"),
        (6, "ab "),
        (7, None),
        (2, ""),
    ]
    docs = corpus.frame(strained_spark, rows, clashing=True)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [(3, "aB"), (4, "É"), (5, "é"), (6, "ab "), (7, None)]
    )


def test_stream_recovers_state_after_failure_and_handles_digest_collisions(
    spark, tmp_path, monkeypatch
):
    spark, provider_key = (
        spark.newSession(),
        "spark.sql.streaming.stateStore.providerClass",
    )
    spark.conf.unset(provider_key)
    source_dir = tmp_path / "documents.parquet"
    source_dir.mkdir()

    def write_part_file(part: int) -> None:
        rows = [
            (
                1000 * (2 - part) + n,
                f"{'TEXT' if n % 2 else 'text'} {(n + 150 * part) % 500}",
            )
            for n in range(400)
        ]
        pq.write_table(corpus.table(rows), source_dir / f"part {part}.parquet")

    def create_stream() -> DedupStream:
        schema = corpus.frame(spark, []).schema
        return DedupStream(
            spark,
            str(source_dir),
            schema,
            str(tmp_path / "state"),
            batch_bytes=1,
            digest_bytes=1,
        )

    write_part_file(0)
    create_stream().catch_up()
    write_part_file(1)
    original_record = DedupStream._record
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            DedupStream, "_record", lambda *args: original_record(*args) or 1 / 0
        )
        create_stream().catch_up()
    create_stream().catch_up()
    assert_same_rows(
        create_stream().decisions().drop("file", "row").toArrow(),
        run_sql(EXACT_DUPLICATE_GROUPS, tmp_path),
    )
    assert list((tmp_path / "state/checkpoint/state").rglob("2.changelog"))
    assert "RocksDB" not in spark.conf.get(provider_key)


def test_clock_rollback_after_restart_keeps_first_seen_document(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "documents.parquet"
    source_dir.mkdir()
    for doc_id, seconds in [(2, 2000), (1, 1000)]:
        pq.write_table(
            corpus.table([(doc_id, "same")]), source_dir / f"{doc_id}.parquet"
        )
        monkeypatch.setattr(
            F,
            "current_timestamp",
            lambda seconds=seconds: timestamp_seconds(lit(seconds)),
        )
        stream = DedupStream(
            spark,
            str(source_dir),
            corpus.frame(spark, []).schema,
            str(tmp_path / "state"),
        )
        stream.catch_up()
    assert collect_sorted_rows(stream.decisions(), "doc_id", "keep_id", "kept") == [
        (1, 2, False),
        (2, 2, True),
    ]


def test_unloads_all_state_stores_with_over_200_partitions(spark, tmp_path):
    data_dir = corpus.write_folder(
        tmp_path, documents=corpus.table([(n, f"text {n % 700}") for n in range(1000)])
    )
    state_dir = tmp_path / "many_stores"
    schema = corpus.frame(spark, []).schema
    stream = DedupStream(
        spark,
        f"{data_dir}/documents.parquet",
        schema,
        str(state_dir),
        state_partitions=201,
    )
    stream.catch_up()
    state_store_class = getattr(
        spark._jvm, "org.apache.spark.sql.execution.streaming.state.StateStore$"
    )
    registry = getattr(state_store_class, "MODULE$")
    (providers_field,) = [
        field
        for field in registry.getClass().getDeclaredFields()
        if field.getName().endswith("loadedProviders")
    ]
    providers_field.setAccessible(True)
    assert len(list(state_dir.glob("checkpoint/state/0/[0-9]*"))) == 201
    assert "many_stores" not in providers_field.get(registry).keySet().mkString()
    assert stream.decisions().where("kept").count() == 700
