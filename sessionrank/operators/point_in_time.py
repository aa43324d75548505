"""Point-in-time features for each impression, for training without look-ahead bias.

Candidates and historical events are sorted together by time rather than joined, so the cost is linear in the
log size regardless of item or user skew. Events are shuffled by user before their arrays are exploded, so
candidates are shuffled only once, by item.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sessionrank.functions.events import is_clickout
from sessionrank.operators.candidates import (
    explode_with_interactions,
    label_candidates,
    max_exploded_rows,
)
from sessionrank.operators.windows import with_prior_aggregates
from sessionrank.schemas import EVENT_KEY
from sessionrank.sources.scratch import materialize


def _candidates_and_interactions(events: DataFrame) -> DataFrame:
    """Explode deduplicated events into labelled candidates and item interactions. ``click`` flags clickout interactions."""
    exploded = label_candidates(explode_with_interactions(events.distinct()))
    return exploded.withColumn("click", when(col("is_touch") & is_clickout(), 1)).drop(
        "action_type", "reference"
    )


def with_user_history(events: DataFrame) -> DataFrame:
    """Return candidate and click rows with ``user_touches`` and ``seconds_since_touch``.

    Both are computed from the user's interactions with the item before the row's timestamp.
    """
    aggregates = {
        "touches": (F.sum, F.expr("int(is_touch)")),
        "latest": (F.max, F.expr("if(is_touch, timestamp, NULL)")),
    }
    explode_kwargs = {
        "prepare": _candidates_and_interactions,
        "weight": max_exploded_rows(),
        "sized_by": events,
    }
    enriched = with_prior_aggregates(
        events, ["user_id", "item_id"], "timestamp", **explode_kwargs, **aggregates
    )
    feature_exprs = [
        "coalesce(touches, 0) AS user_touches",
        "timestamp - latest AS seconds_since_touch",
    ]
    return (
        enriched.where("NOT is_touch OR click = 1")
        .selectExpr("*", *feature_exprs)
        .drop("is_touch", *aggregates)
    )


def with_item_history(candidates_and_clicks: DataFrame) -> DataFrame:
    """Return the candidate rows from ``with_user_history``, with item aggregates prior to each row's timestamp.

    Adds ``past_impressions``, ``past_mean_price`` and ``past_clicks``.
    """
    sum_exprs = {
        "past_impressions": "int(click IS NULL)",
        "past_clicks": "click",
        "priced": "int(price IS NOT NULL)",
    }
    aggregates = {
        name: (F.sum, F.expr(expr))
        for name, expr in (sum_exprs | {"price_total": "double(price)"}).items()
    }
    enriched = with_prior_aggregates(
        materialize(candidates_and_clicks), ["item_id"], "timestamp", **aggregates
    ).where("click IS NULL")
    return enriched.selectExpr(
        *candidates_and_clicks.drop("click").columns,
        "coalesce(past_impressions, 0) AS past_impressions",
        "try_divide(price_total, priced) AS past_mean_price",
        "coalesce(past_clicks, 0) AS past_clicks",
    )


def point_in_time_features(logs: DataFrame) -> DataFrame:
    """Return each impression with its price, label and history across all logs. ``source`` identifies each log."""
    event_key = ["source", *EVENT_KEY]
    array_cols = [
        when(is_clickout(), col(name)).alias(name) for name in ("impressions", "prices")
    ]
    features = with_item_history(
        with_user_history(
            logs.select(*event_key, "action_type", "reference", *array_cols)
        )
    )
    history_cols = [
        "past_impressions",
        "past_mean_price",
        "past_clicks",
        "user_touches",
        "seconds_since_touch",
    ]
    return features.select(
        *event_key, "position", "item_id", "price", "label", *history_cols
    )
