"""Tests that dropping rows by locator does not shuffle the source data, regardless of how many are dropped."""

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from sessionrank.llm import locators
from sessionrank.operators.skew import estimate_input_bytes
from tests.comparison import physical_plan, collect_sorted_rows
from tests.llm import corpus


def test_text_is_not_shuffled_when_bitmasks_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    plans = []
    original_init = DataFrameWriter.__init__
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for part in range(24):
        rows = [(doc_id, "words") for doc_id in range(4000 * part, 4000 * (part + 1))]
        pq.write_table(corpus.table(rows), tmp_path / f"{part}.parquet")
    docs = session.read.parquet(str(tmp_path))
    drop_condition = "hash(doc_id) % 2 = 0 AND doc_id >= 4000"
    rows_to_drop = locators.select_with_locators(docs).where(drop_condition)

    def spy_writer_init(writer, df) -> None:
        plans.extend([physical_plan(df)] if "text" in df.columns else [])
        original_init(writer, df)

    monkeypatch.setattr(
        locators,
        "_ALWAYS_BROADCAST_BYTES",
        int(0.9 * estimate_input_bytes(locators.build_row_bitmasks(rows_to_drop))),
    )
    monkeypatch.setattr(DataFrameWriter, "__init__", spy_writer_init)
    assert collect_sorted_rows(
        locators.drop_rows(docs, rows_to_drop)
    ) == collect_sorted_rows(docs.where(f"NOT ({drop_condition})"))
    assert len(plans) > 2
    assert not any("Exchange hashpartitioning" in plan for plan in plans)
