"""Tests for shuffle volume and partition skew when item tables are too large to broadcast. All data is synthetic."""

import random
from types import SimpleNamespace

import pandas as pd
import pytest
from sessionrank.functions.frames import create_local_dataframe
from sessionrank.models import baselines
from sessionrank.operators import blending, history, point_in_time, skew
from sessionrank.operators.catalogue import Catalogue
from sessionrank.plans.features import labelled_candidates
from sessionrank.schemas import EVENT_KEY
from sessionrank.session import MAX_GROUP_ROWS, SMALL_INPUT_BYTES
from sessionrank.sources.scratch import materialize
from sessionrank.sources.tables import ITEMS, TEST, TRAIN, Tables
from sessionrank.streaming import history as stream_history
from tests.comparison import collect_sorted_rows
from tests.sample_data import event, items, write_folder

SCREENS, SHOWN = 100, 20
CANDIDATES = SCREENS * SHOWN


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write clickouts with impressions sampled from 30 items, one of which is missing from the catalogue."""
    rng = random.Random(3)
    impressions = [
        [str(item) for item in rng.sample(range(30), SHOWN)] for _ in range(SCREENS)
    ]
    clicks = [
        event(f"s{n}", n, reference=item_ids[0], impressions="|".join(item_ids))
        for n, item_ids in enumerate(impressions)
    ]
    queries = [click | {"reference": None} for click in clicks]
    catalogue = items({item: "Pool|Bar" if item % 3 else "Bar" for item in range(29)})
    return write_folder(
        tmp_path_factory.mktemp("screens"),
        {TRAIN: clicks, TEST: queries, ITEMS: catalogue},
    )


@pytest.fixture
def tables(spark, folder):
    """Return a Tables with small-input optimizations, automatic broadcast joins and AQE disabled."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES, -1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return Tables(session, folder)


def count_shuffled_rows(df) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def max_partition_rows(df) -> int:
    return max(df.rdd.glom().map(len).collect())


def test_baseline_scores_do_not_shuffle_candidates(tables):
    assert (
        count_shuffled_rows(baselines.popularity_scores(tables[TEST], tables[TRAIN]))
        < CANDIDATES / 4
    )
    assert (
        count_shuffled_rows(
            baselines.similarity_scores(tables[TEST], Catalogue.encode(tables[ITEMS]))
        )
        < CANDIDATES / 4
    )


def test_user_history_shuffles_only_unexploded_events(tables):
    history_df = point_in_time.with_user_history(tables[TRAIN])
    assert count_shuffled_rows(history_df) == SCREENS
    assert history_df.where("click IS NULL").count() == CANDIDATES


def test_labelled_candidates_are_exploded_after_last_shuffle(spark, tables, folder):
    labelled_df = labelled_candidates(tables.spark, folder)
    assert count_shuffled_rows(labelled_df) < CANDIDATES / 2
    assert collect_sorted_rows(labelled_df) == collect_sorted_rows(
        labelled_candidates(spark, folder)
    )


def test_prediction_partitions_are_sized_by_exploded_row_count(tables, monkeypatch):
    monkeypatch.setattr(skew, "_UNPACKED_ROWS_PER_TASK", 100)
    prediction_exprs = [
        "split(impressions, '[|]') AS items",
        f"array_repeat(1D, {SHOWN}) AS scores",
        f"{SHOWN}D AS total_score",
    ]
    predictions_df = materialize(
        tables[TEST].selectExpr("'a.csv' AS file_name", *EVENT_KEY, *prediction_exprs)
    )
    ranked_df = blending.rank_file_shares(predictions_df)
    assert ranked_df.rdd.getNumPartitions() == CANDIDATES / 100
    assert max_partition_rows(ranked_df) <= 300


def test_session_tail_is_passed_to_state_update_in_one_column():
    rows = [("s", 2, 2**60 + 1, "u", "last"), ("s", 1, 5, "u", "first")]
    events_pdf = pd.DataFrame(
        rows, columns=["session_id", "step", "timestamp", "user_id", "event"]
    )
    (tails_pdf,), state_updates = (
        stream_history._extract_session_tails(iter([events_pdf])),
        [],
    )
    assert tails_pdf.shape == (1, 2)
    state = SimpleNamespace(
        exists=True, get=(1, 3, "u", "earlier", 3, 3), update=state_updates.append
    )
    (previous_state_pdf,) = stream_history._update_tail_state(
        ("s",), iter([tails_pdf]), state
    )
    assert state_updates == [(2, 2**60 + 1, "u", "last", 3, 2**60 + 1)]
    assert previous_state_pdf.to_numpy().tolist() == [list(state.get)]


@pytest.mark.parametrize(
    ("reference", "properties"), [(None, []), ("1", ["Bar", "Pool"])]
)
def test_null_and_hot_join_keys_are_spread_across_partitions(
    tables, reference, properties
):
    tables.spark.conf.set(MAX_GROUP_ROWS, 25)
    rows = [(step, reference) for step in range(200)] + [(200, "3")]
    examples_df = create_local_dataframe(
        tables.spark, rows, "step int, reference_1 string"
    )
    joined_df = history.with_lag_properties(examples_df, tables[ITEMS], 1)
    assert collect_sorted_rows(joined_df, "step", "properties_1") == [
        (step, properties) for step in range(200)
    ] + [(200, ["Bar"])]
    assert max_partition_rows(joined_df) < 100
