"""Co-visitation scoring: how often a candidate shares sessions with the items the user has interacted with.

Only the item pairs needed by a query are counted. Short sessions enumerate their pairs directly. Long sessions
would produce too many, so each requested pair is instead joined to them on its less frequent item.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
)

from sessionrank.functions.events import is_query
from sessionrank.functions.numbers import stable_sum
from sessionrank.operators.candidates import explode_impressions
from sessionrank.operators.earlier import with_earlier_values
from sessionrank.operators.sessions import item_events
from sessionrank.operators.skew import lookup
from sessionrank.schemas import SESSION_KEY, SESSION_ORDER
from sessionrank.sources.scratch import materialize

_PAIR_KEY = ["item_a", "item_b"]
# Maximum distinct items in a short session. Bounds the pairs generated per row without affecting results.
_MAX_SHORT_SESSION_ITEMS = 32


def _short_session_pairs(visits: DataFrame) -> DataFrame:
    """Return each item pair once per session that contains both items, including self-pairs."""
    session_items = visits.groupBy(*SESSION_KEY).agg(
        sort_array(collect_list("item_id")).alias("items")
    )
    exploded = session_items.select(
        "items", posexplode("items").alias("place", "item_a")
    )
    return exploded.selectExpr(
        "item_a", "explode(slice(items, place + 1, size(items))) AS item_b"
    )


def _long_session_pairs(visits: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each of the given ``pairs`` once per session that contains both items."""
    session_counts = materialize(visits.groupBy("item_id").count())
    for side in "ab":
        pairs = lookup(
            pairs,
            session_counts.toDF(f"item_{side}", f"reach_{side}"),
            f"item_{side}",
            "inner",
        )
    key_exprs = (
        "if(reach_a <= reach_b, item_a, item_b) AS item_id",
        "if(reach_a <= reach_b, item_b, item_a) AS commoner",
    )
    rarer_item_matches = lookup(
        pairs.selectExpr(*_PAIR_KEY, *key_exprs), visits, "item_id", "inner"
    )
    other_item_visits = visits.withColumnRenamed("item_id", "commoner")
    return lookup(
        rarer_item_matches, other_item_visits, [*SESSION_KEY, "commoner"], "left_semi"
    ).select(*_PAIR_KEY)


def compute_affinities(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute each pair's ``affinity``, the cosine similarity of its items' session sets.

    ``pairs`` must be distinct, with ``item_a <= item_b``. Pairs with zero affinity are omitted.
    """
    pairs = materialize(pairs)
    visits = materialize(
        item_events(log).selectExpr(*SESSION_KEY, "reference AS item_id").distinct()
    )
    long_sessions = materialize(
        visits.groupBy(*SESSION_KEY)
        .count()
        .where(col("count") > _MAX_SHORT_SESSION_ITEMS)
    )
    short_pairs = _short_session_pairs(
        lookup(visits, long_sessions, SESSION_KEY, "left_anti")
    )
    long_pairs = _long_session_pairs(
        materialize(lookup(visits, long_sessions, SESSION_KEY, "left_semi")), pairs
    )
    pair_counts = lookup(
        short_pairs.unionByName(long_pairs).groupBy(*_PAIR_KEY).count(),
        pairs,
        _PAIR_KEY,
        "left_semi",
    )
    session_counts = materialize(visits.groupBy("item_id").count())
    for side in "ab":
        pair_counts = lookup(
            pair_counts,
            session_counts.toDF(f"item_{side}", f"reach_{side}"),
            f"item_{side}",
        )
    return pair_counts.selectExpr(
        *_PAIR_KEY, "count / sqrt(double(reach_a) * reach_b) AS affinity"
    )


def covisit_scores(
    train_log: DataFrame,
    log: DataFrame,
    keys: Sequence[str] = SESSION_KEY,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Score each query impression in ``log`` by its affinities to the distinct items in the session's prior events.

    ``score`` sums the affinities and ``link_count`` counts the positive ones. Affinities come from ``train_log`` only.
    """
    columns = [*keys, *SESSION_ORDER, *extra_columns]
    queries = materialize(
        log.where(is_query()).select(*columns, "impressions").distinct()
    )
    interactions = item_events(log).withColumnRenamed("reference", "touched")
    pairs = explode_impressions(
        materialize(with_earlier_values(queries, interactions, keys, ["touched"]))
    )
    pairs = pairs.withColumns(
        {
            "item_a": least("item_id", "touched"),
            "item_b": greatest("item_id", "touched"),
        }
    )
    pairs = lookup(
        pairs,
        compute_affinities(train_log, pairs.select(*_PAIR_KEY).distinct()),
        _PAIR_KEY,
        "inner",
    )
    candidates = explode_impressions(queries).unionByName(
        pairs, allowMissingColumns=True
    )
    score = coalesce(stable_sum(col("affinity")), lit(0.0)).alias("score")
    return candidates.groupBy(*columns, "position", "item_id").agg(
        count("affinity").alias("link_count"), score
    )
