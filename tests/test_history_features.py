"""Tests for facets with custom preprocessing and point-in-time features."""

import pytest
from pyspark.sql.functions import expr, lit
from sessionrank.operators import earlier
from sessionrank.operators.custom_facets import SEARCH_FACETS
from sessionrank.operators.facets import Facet
from sessionrank.plans import features, features_sql
from sessionrank.schemas import EVENT_KEY, FACET_ACTIONS, PREDICTIONS
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.sample_data import IMAGE, event, items, write_folder


def test_facet_profiles_apply_custom_preprocessing(spark, tmp_path):
    image_events = [
        event("s", 1, IMAGE, "1", device="tablet"),
        event("s", 2, IMAGE, "2", device="desktop"),
    ]
    tables = {
        "train_log": [*image_events, *image_events, event("s", 3, reference="1")],
        "item_metadata": items({1: "a|b", 2: "b"}),
    }
    facets = {
        "all": IMAGE,
        "on_desktop": Facet(IMAGE, lambda df: df.where("device = 'desktop'")),
        "redirected": Facet(IMAGE, lambda df: df.withColumn("reference", lit("1"))),
    }
    data_dir = write_folder(tmp_path, tables)
    profiles_df = features.clickout_facet_profiles(spark, data_dir, facets=facets)
    assert collect_sorted_rows(
        profiles_df, "facet", "property", "event_count", "share"
    ) == [
        ("all", "a", 2, 0.5),
        ("all", "b", 2, 1),
        ("on_desktop", "b", 1, 1),
        ("redirected", "a", 2, 1),
        ("redirected", "b", 2, 1),
    ]
    with pytest.raises(ValueError, match="its own features"):
        features.clickout_facet_profiles(spark, data_dir, facets=SEARCH_FACETS)


def test_custom_facet_features_match_hand_computed_values(spark, tmp_path, work_dir):
    events = [
        event("s", 1, "filter selection", "x", current_filters="Spa||Pool|Spa"),
        event("s", 2, "filter selection", "x", current_filters="|"),
        event("s", 3, reference="7", impressions="5||7|7", prices="1|2|30|4"),
        event("s", 4, "filter selection", "x", current_filters="Spa"),
        event("s", 5, "change of sort order", None),
        event("s", 6, "change of sort order", "price"),
        event("s", 7, reference="7", impressions="7|7", prices="free|4"),
        event("s", 8),
    ]
    step_facet = Facet(
        "filter selection",
        lambda df: df.withColumn("features", expr("map('step', step)")),
    )
    data_dir = write_folder(tmp_path / "data", {"test_log": events + events})
    result_df = features.export_custom_facets(
        spark, data_dir, facets=SEARCH_FACETS | {"own": step_facet}, work_dir=work_dir
    )
    later_clickout_rows = [
        ("choice", "position", 1, 2),
        ("choice", "price", 1, 30),
        ("filter", "Pool", 2, 0.5),
    ]
    later_clickout_rows += [
        ("filter", "Spa", 2, 1),
        ("own", "step", 3, 7 / 3),
        ("sort", "price", 1, 1),
    ]
    first_clickout_rows = [
        (3, "filter", "Pool", 1, 1),
        (3, "filter", "Spa", 1, 1),
        (3, "own", "step", 2, 1.5),
    ]
    expected = first_clickout_rows + [
        (step, *row) for step in (7, 8) for row in later_clickout_rows
    ]
    assert (
        collect_sorted_rows(
            result_df, "step", "facet", "feature", "event_count", "value"
        )
        == expected
    )


def test_facets_without_preprocessing_default_to_catalogue_flags(
    spark, odd_dir, work_dir, monkeypatch
):
    monkeypatch.setattr(earlier, "_TILE_ROWS", 3)
    result_df = features.export_custom_facets(
        spark, odd_dir, facets=FACET_ACTIONS, work_dir=work_dir
    )
    profiles_df = result_df.where("source = 'train'").selectExpr(
        *EVENT_KEY, "facet", "feature AS property", "event_count", "value AS share"
    )
    assert_same_rows(
        profiles_df.toArrow(), run_sql(features_sql.CLICKOUT_FACET_PROFILES, odd_dir)
    )
