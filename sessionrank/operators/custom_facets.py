"""Facets that define their own features, such as a session's active filters.

These features have no vocabulary to index them, so they are stored in long format. Each clickout gets one row
per feature seen earlier in its session, with values computed from running totals over the events.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    col,
    create_map,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    map_entries,
    map_from_arrays,
    size,
)

from sessionrank.functions.frames import union_non_null
from sessionrank.functions.lists import split_pipe, split_pipe_distinct
from sessionrank.operators.candidates import is_valid_price
from sessionrank.operators.catalogue import attach_item_features, item_properties
from sessionrank.operators.earlier import with_earlier_values
from sessionrank.operators.facets import FEATURES, Facet
from sessionrank.operators.windows import with_prior_totals
from sessionrank.schemas import CLICKOUT, SESSION_KEY, SESSION_ORDER
from sessionrank.sources.scratch import materialize


def with_flags(events: DataFrame, column: str) -> DataFrame:
    """Add a feature with value 1 for each string in the array ``column``. The strings must be distinct."""
    return events.withColumn(
        FEATURES, map_from_arrays(column, array_repeat(lit(1.0), size(column)))
    )


def active_filters(events: DataFrame) -> DataFrame:
    """Add a flag for each active filter, dropping events that have none."""
    return with_flags(
        events.withColumn("names", split_pipe_distinct("current_filters")).where(
            "size(names) > 0"
        ),
        "names",
    )


def chosen_reference(events: DataFrame) -> DataFrame:
    """Add a flag for the event's reference, such as a sort order, dropping events where it is null."""
    return with_flags(
        events.where(isnotnull("reference")).withColumn("names", array("reference")),
        "names",
    )


def clicked_offer(events: DataFrame) -> DataFrame:
    """Add the clicked item's first ``position`` and its ``price`` as features; drop events without a valid price."""
    position = array_position(split_pipe("impressions"), col("reference")) - 1
    price = get(split_pipe("prices"), position.cast("int"))
    offer = create_map(
        lit("position"), position.cast("double"), lit("price"), price.try_cast("double")
    )
    return events.where((col("reference") != "") & is_valid_price(price)).withColumn(
        FEATURES, offer
    )


SEARCH_FACETS = {
    "filter": Facet("filter selection", active_filters),
    "sort": Facet("change of sort order", chosen_reference),
    "choice": Facet(CLICKOUT, clicked_offer),
}


def _facet_events(
    log: DataFrame, facet: Facet, items: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    events = facet.events(log, keys)
    if FEATURES not in events.columns:
        if items is None:
            raise ValueError(
                f"a facet of {facet.action} names no features of its own, so it needs the catalogue"
            )
        events = with_flags(
            attach_item_features(events, item_properties(items), "reference", "inner"),
            "properties",
        )
    features = map_entries(col(FEATURES).cast("map<string, double>")).alias(FEATURES)
    return (
        events.select(*keys, *SESSION_ORDER, features)
        .dropna(subset=FEATURES)
        .distinct()
    )


def _with_prior_totals(
    anchors: DataFrame, amounts: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Add ``output_column`` to each anchor: the sum of ``amount`` over the earlier events in its group."""
    combined = anchors.withColumn("is_event", lit(False)).unionByName(
        amounts.withColumn("is_event", lit(True)), True
    )
    totals = with_prior_totals(
        materialize(combined),
        keys,
        [*SESSION_ORDER, "is_event"],
        **{output_column: "amount"},
    )
    return totals.where("NOT is_event").select(*anchors.columns, output_column)


def facet_features(
    log: DataFrame,
    anchors: DataFrame,
    facets: Mapping[str, Facet | str],
    items: DataFrame | None = None,
    keys: Sequence[str] = SESSION_KEY,
) -> DataFrame:
    """Compute the mean ``value`` of each ``feature`` seen in earlier events, per distinct anchor and ``facet``.

    The mean is over the facet's ``event_count`` earlier events, treating missing features as 0. The anchor
    itself is excluded. ``items`` is the catalogue, required for facets that do not define their own features.
    """
    facet_dfs = [
        _facet_events(log, Facet.of(facet), items, keys).withColumn("facet", lit(name))
        for name, facet in facets.items()
    ]
    events = materialize(union_non_null(*facet_dfs))
    event_key = [*keys, *SESSION_ORDER]
    anchor_facets = (
        anchors.select(*event_key)
        .distinct()
        .withColumn("facet", explode(lit(list(facets))))
    )
    increments = events.select(*event_key, "facet", lit(1).alias("amount"))
    counts = _with_prior_totals(
        anchor_facets, increments, [*keys, "facet"], "event_count"
    ).where("event_count > 0")
    amounts = events.select(
        *event_key, "facet", inline(FEATURES).alias("feature", "amount")
    )
    anchor_features = with_earlier_values(
        counts, amounts, [*keys, "facet"], ["feature"]
    )
    totals = _with_prior_totals(
        anchor_features, amounts, [*keys, "facet", "feature"], "total"
    )
    return totals.selectExpr(
        *event_key, "facet", "feature", "event_count", "total / event_count AS value"
    )
