"""Tests for encodings, prices, histories, facets and sequences against hand-computed results."""

import math

import pytest

from sessionrank.functions.events import composite_key, split_composite_key
from sessionrank.operators import encoding, facets, history, prices
from sessionrank.operators.catalogue import (
    Catalogue,
    Vocabulary,
    attach_item_features,
    property_bitstring,
    multi_hot,
    to_wide,
)
from sessionrank.operators.sessions import open_queries
from sessionrank.schemas import CLICKOUT
from sessionrank.sources.workspace import Workspace
from tests.comparison import collect_sorted_rows
from tests.sample_data import IMAGE, as_frame, event, items, edge_case_tables


def make_catalogue(spark, properties):
    return Catalogue.encode(as_frame(spark, "item_metadata", items(properties)))


def test_items_get_one_flag_per_property_in_sorted_order(spark):
    catalogue = make_catalogue(spark, {1: "Wifi|Pool|Wifi", 2: "Bar", 3: None})
    wide_df = to_wide(catalogue.items, catalogue.vocabulary)
    assert wide_df.columns == ["item_id", "Bar", "Pool", "Wifi"]
    assert collect_sorted_rows(wide_df) == [
        ("1", 0, 1, 1),
        ("2", 1, 0, 0),
        ("3", 0, 0, 0),
    ]
    assert collect_sorted_rows(Catalogue.from_wide(wide_df).items) == [
        ("1", [1, 2]),
        ("2", [0]),
        ("3", []),
    ]


def test_property_bitstring_spans_64_bit_word_boundaries(spark):
    set_bits = {0, 63, 64, 127, 129}
    names = [f"{code:03d}" for code in range(130)]
    catalogue = make_catalogue(
        spark, {1: "|".join(names[code] for code in set_bits), 2: "|".join(names)}
    )
    flags = dict(
        collect_sorted_rows(catalogue.items.select("item_id", property_bitstring(130)))
    )
    assert flags == {
        "1": "".join(str(int(code in set_bits)) for code in range(130)),
        "2": "1" * 130,
    }


def test_encoding_is_unchanged_when_vocabulary_exceeds_max_listed(spark, work_dir):
    catalogue = as_frame(spark, "item_metadata", edge_case_tables()["item_metadata"])
    updated_df = catalogue.unionByName(
        as_frame(spark, "item_metadata", items({1: "Pool|New|Newer"}))
    )
    Vocabulary.fit(catalogue, max_listed=3).save(Workspace(spark, work_dir))
    large_vocab = Vocabulary.load(Workspace(spark, work_dir))
    assert large_vocab.names is None
    assert collect_sorted_rows(
        multi_hot(updated_df, large_vocab)
    ) == collect_sorted_rows(multi_hot(updated_df, Vocabulary.fit(catalogue)))


def test_lagged_item_flags_expand_into_prefixed_columns(spark):
    catalogue = make_catalogue(spark, {1: "a", 2: "b"})
    log = as_frame(
        spark, "train_log", [event("s", 1, reference="2"), event("s", 2, reference="1")]
    )
    examples = attach_item_features(
        history.clicks_with_history(log, 1), catalogue.items, "reference_1"
    )
    wide_df = to_wide(examples, catalogue.vocabulary, ["y"], "previous ")
    assert (wide_df.columns, collect_sorted_rows(wide_df)) == (
        ["y", "previous a", "previous b"],
        [("1", 0, 1), ("2", 0, 0)],
    )


def test_composite_key_round_trips(spark):
    keys = as_frame(spark, "train_log", [event("s", 12, user_id="app_u")]).select(
        composite_key().alias("key")
    )
    assert tuple(keys.select("key", *split_composite_key("key")).first()) == (
        "app_u_s_12",
        "app_u",
        "s",
        12,
    )


def test_unseen_category_is_encoded_as_null(spark):
    log = as_frame(
        spark,
        "train_log",
        [event("s", step, device=name) for step, name in enumerate(["b", "B", "new"])],
    )
    labels = encoding.fit_label_encoding(log.where("device != 'new'"))
    assert collect_sorted_rows(
        encoding.label_encode(log, labels, {"device": "code"}), "device", "code"
    ) == [
        ("B", 0),
        ("b", 1),
        ("new", None),
    ]


@pytest.mark.parametrize(
    ("n_splits", "bins"),
    [
        (10, [0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 6, 7, 7, 8, 8, 9, 9, 10, 10, 10]),
        (3, [0] + [1] * 9 + [2] * 10),
    ],
)
def test_price_bins_are_right_closed_and_split_at_median(spark, n_splits, bins):
    values = "|".join(map(str, range(1, 21)))
    log = as_frame(
        spark, "train_log", [event("s", 1, impressions=values, prices=values)]
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            prices.bin_item_prices(log, n_splits), "mean_price", "price_bin"
        )
    ] == bins


def test_lags_use_item_events_and_include_null_references_only_for_queries(spark):
    steps = [(IMAGE, "101"), ("filter selection", "Pool"), (CLICKOUT, "102")]
    steps += [(IMAGE, None), (CLICKOUT, "103"), (CLICKOUT, None)]
    log = as_frame(
        spark,
        "train_log",
        [
            event("s", step, *args, impressions="7")
            for step, args in enumerate(steps, 1)
        ],
    )
    clicks = history.clicks_with_history(log, 2)
    assert collect_sorted_rows(clicks, "y", "reference_1", "reference_2") == [
        ("102", "101", None),
        ("103", "102", "101"),
    ]
    assert collect_sorted_rows(
        history.queries_with_history(log, 2), "reference_1", "reference_2"
    ) == [("103", None)]


def test_bounded_history_join_matches_lag_features(spark):
    rows = [
        event("s", step, IMAGE if step % 3 else CLICKOUT, str(step))
        for step in range(1, 200)
    ]
    log = as_frame(spark, "train_log", rows)
    lags = collect_sorted_rows(
        history.clicks_with_history(log, 2), "step", "y", "reference_1", "reference_2"
    )
    expected = [
        (step, distance, item, 3)
        for step, *references in lags
        for distance, item in enumerate(references)
    ]
    assert (
        collect_sorted_rows(
            history.event_history(log, 2),
            "step",
            "distance",
            "reference",
            "history_size",
        )
        == expected
    )


def test_facets_average_flags_of_preceding_known_items(spark):
    catalogue = make_catalogue(spark, {1: "a", 2: "a|b"})
    interactions = [
        event("s", step, IMAGE, item)
        for step, item in [(1, "1"), (2, "2"), (3, "99"), (5, "2")]
    ]
    log = as_frame(
        spark, "train_log", [*interactions, event("s", 4, impressions="1|99")]
    )
    facets_df = facets.session_facets(log, open_queries(log), catalogue)
    decoded_df = facets.decode_facets(facets_df, catalogue)
    assert collect_sorted_rows(
        decoded_df, "facet", "property", "event_count", "share"
    ) == [("img", "a", 2, 1.0), ("img", "b", 2, 0.5)]
    assert collect_sorted_rows(
        facets.assemble_features(facets_df, catalogue),
        "item_id",
        "feature_indices",
        "feature_values",
    ) == [
        ("1", [0, 1, 10], [1.0, 0.5, 1.0]),
        ("99", [0, 1], [1.0, 0.5]),
    ]
