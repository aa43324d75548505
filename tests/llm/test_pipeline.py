"""Tests that each pipeline stage consumes the previous stage's output and handles edge-case rows and empty tables."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from sessionrank.session import run_concurrently
from sessionrank.sources.scratch import materialize
from tests.llm import corpus
from tests.llm.test_simhash import fingerprint


@pytest.fixture(scope="module")
def run(spark, corpus_dir):
    """Run the pipeline once; return each stage's input rows plus the final output, and the remaining scratch tables."""
    stage_inputs = []
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def spy_on_stage(stage):
        return lambda session, docs, data_dir: stage_inputs.append(
            docs.collect()
        ) or stage(session, docs, data_dir)

    existing_scratch_tables = set(checkpoint_dir.glob("scratch-*/*"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        result = corpus_pipeline.run(spark, corpus_dir).collect()
    return [*stage_inputs, result], set(
        checkpoint_dir.glob("scratch-*/*")
    ) - existing_scratch_tables


def test_stages_do_not_modify_rows_and_intermediate_tables_are_removed(run):
    tables, remaining_scratch_tables = run
    assert all(
        set(output_rows) < set(input_rows)
        for input_rows, output_rows in zip(tables[:4], tables[1:5])
    )
    assert len(remaining_scratch_tables) == 1


def test_each_stage_applies_its_transformation(run, small_dir):
    _, quality_filtered, exact_deduped, near_deduped, mixed, encoded = run[0]
    labels = dict(corpus.read_rows(small_dir, "labels", "doc_id", "quality"))
    retained_ids = {row.doc_id for row in quality_filtered}
    assert sum(
        (doc_id in retained_ids) != quality for doc_id, quality in labels.items()
    ) <= 0.01 * len(labels)
    distinct_texts = {corpus.lower_ascii(row.text) for row in quality_filtered}
    assert sorted(corpus.lower_ascii(row.text) for row in exact_deduped) == sorted(
        distinct_texts
    )
    fingerprints = [fingerprint(row.text) for row in near_deduped]
    assert all(
        (left ^ right).bit_count() > 4
        for i, left in enumerate(fingerprints)
        for right in fingerprints[:i]
    )
    assert max(Counter(mixed).values()) == 2
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(len(row.token_ids) == 4 * row.n_tokens for row in encoded)


@pytest.mark.parametrize(
    ("rows", "counts"),
    [(corpus.edge_case_rows(), {1: 10, 2: 9, 4: 14}), ([], dict.fromkeys(range(5), 0))],
)
def test_each_stage_handles_edge_case_rows_and_empty_table(
    spark, corpus_dir, rows, counts
):
    docs = materialize(corpus.frame(spark, rows, clashing=True))
    actions = [
        lambda stage=stage: stage(spark, docs, corpus_dir).toArrow()
        for _, stage in corpus_pipeline.STAGES
    ]
    results = run_concurrently(spark, *actions)
    assert all(result.column_names == docs.columns for result in results[:4])
    assert {stage_index: len(results[stage_index]) for stage_index in counts} == counts
