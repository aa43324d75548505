"""Baseline scorers that need no training: display position, popularity and similarity to the last item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    posexplode,
    struct,
    transform,
    when,
)

from sessionrank.config import SCORED_POSITIONS
from sessionrank.functions.events import is_clickout, is_query
from sessionrank.functions.lists import split_pipe
from sessionrank.operators.catalogue import Catalogue, attach_item_features, item_sets
from sessionrank.operators.screens import BLOCK, shown_with_features
from sessionrank.operators.sessions import item_events
from sessionrank.operators.similarity import cosine, shared_count
from sessionrank.operators.skew import drop_copies, ensure_materialized
from sessionrank.operators.windows import with_last_non_null
from sessionrank.schemas import EVENT_KEY, SESSION_KEY, SESSION_ORDER


def position_prior(queries: DataFrame, top_k: int = SCORED_POSITIONS) -> DataFrame:
    """Rank impressions in display order, scoring the first ``top_k`` as ``1 / top_k`` and the rest as 0."""
    if top_k < 1:
        raise ValueError("at least one position must be scored")
    item_ids = split_pipe("impressions")
    entries = transform(
        item_ids,
        lambda item, index: struct(index.alias("position"), item.alias("item_id")),
    )
    impressions = queries.select(
        "*", posexplode(F.filter(entries, lambda entry: entry["item_id"] != ""))
    )
    ranked = impressions.selectExpr("*", "col.*", "pos + 1 AS rank").drop(
        "impressions", "col", "pos"
    )
    return ranked.withColumn(
        "score", when(col("rank") <= top_k, 1 / top_k).otherwise(0.0)
    )


def popularity_scores(queries: DataFrame, log: DataFrame) -> DataFrame:
    """Score each impression by the item's number of distinct clicks in ``log``."""
    clicks = (
        log.where(is_clickout() & isnotnull("reference"))
        .select(*EVENT_KEY, "reference")
        .distinct()
    )
    counts = clicks.groupBy(col("reference").alias("item_id")).agg(
        count("*").alias("score")
    )
    return shown_with_features(queries, counts).drop(BLOCK).fillna({"score": 0})


def similarity_scores(log: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Score impressions by cosine similarity to ``last_item``, the last catalogue item the user interacted with."""
    item_features = ensure_materialized(
        item_sets(catalogue).select("item_id", "bits", "size")
    )
    known_items = item_features.selectExpr("item_id", "item_id AS known")
    events = attach_item_features(
        item_events(log, keep_null=True), known_items, "reference"
    )
    events = events.select(
        *EVENT_KEY, "known", when(is_query(), col("impressions")).alias("impressions")
    )
    events = events.where("known IS NOT NULL OR impressions IS NOT NULL")
    queries = with_last_non_null(
        events,
        SESSION_KEY,
        SESSION_ORDER,
        "known",
        "last_item",
        prepare=drop_copies,
        sized_by=log,
    )
    queries = queries.where(isnotnull("impressions")).drop("known")
    queries = attach_item_features(
        queries, item_features.toDF("item_id", "last_bits", "last_size"), "last_item"
    )
    candidates = shown_with_features(queries, item_features)
    score = cosine(
        shared_count("bits", "last_bits", catalogue.vocabulary.size),
        col("size"),
        col("last_size"),
    )
    return candidates.select(
        *EVENT_KEY, "position", "item_id", "last_item", score.alias("score")
    ).fillna({"score": 0})
