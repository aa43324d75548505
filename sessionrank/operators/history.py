"""Session history features, computed from the events preceding each clickout."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from sessionrank.functions.events import is_clickout, is_query
from sessionrank.functions.lists import array_or_empty
from sessionrank.operators.candidates import (
    explode_with_interactions,
    max_exploded_rows,
    has_impressions,
)
from sessionrank.operators.catalogue import attach_item_features, item_properties
from sessionrank.operators.screens import BUCKET, screen_bucket
from sessionrank.operators.sessions import item_events
from sessionrank.operators.skew import (
    Rows,
    drop_copies,
    fits_broadcast,
    find_hot_keys,
    lookup,
    materialize_if_large,
    salted_lookup,
    ensure_materialized,
)
from sessionrank.operators.windows import (
    group_rank,
    with_last_non_null,
    with_lagged_values,
)
from sessionrank.schemas import EVENT_KEY, SESSION_KEY, SESSION_ORDER
from sessionrank.sources.scratch import materialize
from sessionrank.sources.session_layout import get_layout_or_log

_RUN_EVENTS = 64


def lag_features(
    events: Rows, is_anchor: Column, num_lags: int, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated anchor rows of ``events``, each with its previous ``num_lags`` events.

    Adds ``action_type_k`` and ``reference_k`` for the event at lag k, and a ``cold_start`` flag for anchors
    with no history. Values of ``extra_cols`` are shuffled only for anchor rows.
    """
    payload = [when(is_anchor, col(name)).alias(name) for name in extra_cols]
    projected = events.transform(
        lambda df: df.select(*EVENT_KEY, "action_type", "reference", *payload)
    )
    event = struct("action_type", "reference")
    lagged = with_lagged_values(
        projected, SESSION_KEY, SESSION_ORDER, event, num_lags, prepare=drop_copies
    )
    lag_exprs = [
        f"get(history, {lag - 1}).{field} AS {field}_{lag}"
        for lag in range(1, num_lags + 1)
        for field in ("action_type", "reference")
    ]
    return lagged.where(is_anchor).selectExpr(
        *EVENT_KEY,
        "reference",
        *extra_cols,
        *lag_exprs,
        "size(history) = 0 AS cold_start",
    )


def clicks_with_history(
    log: DataFrame, num_lags: int, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each clickout on a known item, with that item as label ``y`` and the preceding item events."""
    clicks = lag_features(
        get_layout_or_log(log).transform(item_events),
        is_clickout(),
        num_lags,
        extra_cols,
    )
    return clicks.withColumnRenamed("reference", "y")


def queries_with_history(
    log: DataFrame, num_lags: int, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return queries that have impressions, with their preceding events. Masked (null) items also occupy a lag."""
    events = get_layout_or_log(log).transform(
        lambda df: item_events(df, keep_null=True)
    )
    queries = lag_features(events, is_query(), num_lags, ["impressions", *extra_cols])
    return queries.where(has_impressions()).drop("reference")


def attach_lag_features(
    examples: DataFrame, features: DataFrame, columns: Sequence[str], num_lags: int
) -> DataFrame:
    """Join the given item feature ``columns`` as ``column_k`` for the item at each lag k.

    The join keys are skewed by nulls (no event at that lag) and popular items, so those rows are spread across all tasks.
    """
    features = ensure_materialized(features)
    reference_cols = [f"reference_{lag}" for lag in range(1, num_lags + 1)]
    join_func = lookup
    if not fits_broadcast(features):
        examples = materialize_if_large(examples)
        referenced_items = examples.select(
            explode(array(*reference_cols)).alias("item_id")
        ).dropna()
        join_func = partial(
            salted_lookup,
            hot=find_hot_keys(referenced_items, ["item_id"]),
            spread_by=examples.columns,
        )
    for lag, reference_col in enumerate(reference_cols, 1):
        renamed_features = features.select(
            "item_id", *[col(column).alias(f"{column}_{lag}") for column in columns]
        )
        examples = attach_item_features(
            examples, renamed_features, reference_col, join=join_func
        )
    return examples


def with_lag_properties(
    examples: DataFrame, items: DataFrame, num_lags: int
) -> DataFrame:
    """Add ``properties_k``: the property names of the item at lag k, or an empty array if there are none."""
    joined = attach_lag_features(
        examples, item_properties(items), ["properties"], num_lags
    )
    return joined.withColumns(
        {
            f"properties_{lag}": array_or_empty(f"properties_{lag}")
            for lag in range(1, num_lags + 1)
        }
    )


def lag_columns(num_lags: int) -> list[str]:
    """Return the history column names in ``with_lag_properties`` output, ordered by lag."""
    return [
        f"{field}_{lag}"
        for lag in range(1, num_lags + 1)
        for field in ("action_type", "reference", "properties")
    ]


def _candidates_and_interactions(events: DataFrame) -> DataFrame:
    exploded = explode_with_interactions(events.withColumn(BUCKET, screen_bucket()))
    return exploded.withColumn(
        "touch", when(col("is_touch"), struct("item_id", "place"))
    )


def candidates_with_recency(
    log: DataFrame,
    is_anchor: Column,
    keys: Sequence[str] = SESSION_KEY,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the candidate items of each deduplicated anchor, with their ``price`` and ``touched_ago``.

    ``touched_ago`` is the number of session events since the previous interaction with the item, or null if
    there was none. Candidates and events are sorted together by item rather than joined, so repeated
    interactions with one item cause no join fan-out. ``keys`` identify a session. Each candidate also
    includes its clickout's ``screen_bucket``.
    """
    event_key = [*keys, *SESSION_ORDER]
    payload = [
        when(is_anchor, col(name)).alias(name)
        for name in ("impressions", "prices", *extra_cols)
    ]
    projected = log.select(*event_key, "reference", *payload)
    events = materialize(
        group_rank(projected, keys, SESSION_ORDER, "place", prepare=drop_copies)
    )
    # Sort a clickout's candidates before its own click to prevent label leakage.
    order_by = ["item_id", "place", "is_touch"]
    explode_func = _candidates_and_interactions
    filled = with_last_non_null(
        events,
        keys,
        order_by,
        "touch",
        "latest",
        prepare=explode_func,
        weight=max_exploded_rows(),
    )
    recency = when(
        col("latest.item_id") == col("item_id"), col("place") - col("latest.place")
    )
    columns = [
        *event_key,
        "reference",
        *extra_cols,
        "position",
        "item_id",
        "price",
        BUCKET,
    ]
    return filled.where("NOT is_touch").select(*columns, recency.alias("touched_ago"))


def event_history(log: DataFrame, max_lookback: int | None = None) -> DataFrame:
    """Join each clickout on a known item to itself and its preceding item events, up to ``max_lookback`` if set.

    Full histories grow quadratically with session length. The range join is therefore keyed on small bins of
    consecutive events, which spreads a long session across many tasks and limits unnecessary comparisons.
    """
    events = get_layout_or_log(log).transform(
        lambda df: item_events(df).select(*EVENT_KEY, "action_type", "reference")
    )
    events = materialize(
        group_rank(events, SESSION_KEY, SESSION_ORDER, "place", prepare=drop_copies)
    )
    anchors = events.where(is_clickout())
    clickout_counts = anchors.groupBy(*SESSION_KEY).agg(
        count("*").cast("int").alias("session_clickouts")
    )

    def get_bin(event_rank: Column) -> Column:
        return floor(event_rank / _RUN_EVENTS)

    event_rank = col("place")
    start_rank = (
        lit(1) if max_lookback is None else greatest(event_rank - max_lookback, lit(1))
    )
    anchors = lookup(anchors, clickout_counts, SESSION_KEY).select(
        *EVENT_KEY,
        "session_clickouts",
        event_rank.alias("anchor_place"),
        (event_rank - start_rank + 1).alias("history_size"),
        explode(sequence(get_bin(start_rank), get_bin(event_rank))).alias("run"),
    )
    binned_events = events.select(
        *SESSION_KEY,
        get_bin(event_rank).alias("run"),
        "place",
        col("step").alias("event_step"),
        "action_type",
        "reference",
    )
    # An explicit partition count stops AQE from coalescing small input partitions that produce a large output.
    num_partitions = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchors = anchors.repartition(
        num_partitions, *SESSION_KEY, "run", get_bin(col("anchor_place"))
    )
    return (
        lookup(anchors, binned_events, [*SESSION_KEY, "run"], "inner")
        .withColumn("distance", col("anchor_place") - event_rank)
        .where("distance >= 0 AND distance < history_size")
        .select(
            *EVENT_KEY,
            "distance",
            "history_size",
            "event_step",
            "action_type",
            "reference",
            "session_clickouts",
        )
    )
