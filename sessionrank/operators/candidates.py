"""Candidates: one row per clickout and impression, the output format of every scorer.

All of a query's candidates come from one log row, so per-query windows and arrays are small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from sessionrank.config import DEFAULT_CONFIDENCE, ConfidenceConfig
from sessionrank.functions.events import is_digit_string, is_clickout
from sessionrank.functions.lists import (
    split_pipe_non_empty,
    split_pipe,
    join_with_spaces,
)
from sessionrank.functions.numbers import nine_decimals
from sessionrank.schemas import EVENT_KEY, SESSION_ORDER
from sessionrank.sources.session_layout import keeps_layout

RANKED_COLUMNS = [*EVENT_KEY, "position", "item_id", "score", "rank"]


def has_impressions() -> Column:
    """Check whether a clickout has at least one impression."""
    return col("impressions").rlike("[^|]")


def known_click_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same clickouts as ``known_clicks``, without deduplication."""
    clicks = log.where(is_clickout() & isnotnull("reference") & has_impressions())
    return clicks.select(*keys, *SESSION_ORDER, "reference", "impressions")


@keeps_layout
def known_clicks(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return deduplicated clickouts with impressions and a known clicked item. ``keys`` identify a session."""
    return known_click_rows(log, keys).dropDuplicates([*keys, *SESSION_ORDER])


def is_valid_price(raw_price: Column) -> Column:
    """Check whether a price string consists of one to nine digits."""
    return coalesce(is_digit_string(raw_price, 9), lit(False))


def all_prices_valid() -> Column:
    """Check whether all ``prices`` satisfy ``is_valid_price``. Nearly always true, and cheaper than checking each."""
    return col("prices").rlike(r"\A[0-9]{1,9}(?:\|[0-9]{1,9})*+\z")


def explode_impressions(clickouts: DataFrame) -> DataFrame:
    """Explode ``impressions`` into one row per ``item_id``, with its zero-based ``position``."""
    exploded = clickouts.select(
        "*", posexplode(split_pipe("impressions")).alias("position", "item_id")
    )
    return exploded.where(col("item_id") != "").drop("impressions")


def explode_prices(clickouts: DataFrame) -> DataFrame:
    """Like ``explode_impressions``, but also add each impression's ``price``, or null if it is invalid."""
    parsed = clickouts.withColumns(
        {"readable": all_prices_valid(), "prices": split_pipe("prices")}
    )
    raw_price = get("prices", "position")
    price = when(col("readable") | is_valid_price(raw_price), raw_price.try_cast("int"))
    return (
        explode_impressions(parsed)
        .withColumn("price", price)
        .drop("prices", "readable")
    )


def explode_with_interactions(events: DataFrame) -> DataFrame:
    """Like ``explode_prices``, plus an interaction row (``is_touch``) per event whose ``reference`` may be an item ID.

    Both row types are produced in a single pass over the events, which preserves partitioning.
    """
    tagged = events.withColumn("is_touch", expr("explode(array(false, true))"))
    tagged = tagged.where("NOT (is_touch AND contains(reference, '|'))")
    impressions_df = tagged.withColumn(
        "impressions", expr("if(is_touch, reference, impressions)")
    )
    return explode_prices(
        impressions_df.withColumn("prices", expr("if(is_touch, NULL, prices)"))
    )


def max_exploded_rows() -> Column:
    """Return an upper bound on the number of rows ``explode_with_interactions`` produces per event."""
    return size(split_pipe_non_empty("impressions")) + 1


def label_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``label``: 1 for the clicked item, 0 for the others, null if the click is hidden."""
    return candidates.withColumn(
        "label", (col("item_id") == col("reference")).cast("double")
    )


def rank_candidates(
    candidates: DataFrame, keys: Sequence[str] = EVENT_KEY, score_column: str = "score"
) -> DataFrame:
    """Add a one-based ``rank`` by descending score, breaking ties by display position."""
    window = Window.partitionBy(*keys).orderBy(desc(score_column), "position")
    return candidates.withColumn("rank", row_number().over(window))


def confidence_flags(
    best_score: Column, total_score: Column, config: ConfidenceConfig
) -> dict[str, Column]:
    """Return ``by_max`` and ``by_mass``: whether a query's best and total scores exceed their thresholds."""
    return {
        "by_max": nine_decimals(best_score)
        > nine_decimals(lit(config.best_score_threshold)),
        "by_mass": nine_decimals(total_score)
        > nine_decimals(lit(config.total_score_threshold)),
    }


def with_confidence(
    candidates: DataFrame, config: ConfidenceConfig = DEFAULT_CONFIDENCE
) -> DataFrame:
    """Add query-level ``confidence_flags`` to each candidate, so filters keep or drop entire queries."""
    window = Window.partitionBy(*EVENT_KEY)
    return candidates.withColumns(
        confidence_flags(
            F.max("score").over(window), F.sum("score").over(window), config
        )
    )


def pack_predictions(ranked: DataFrame, keys: Sequence[str] = EVENT_KEY) -> DataFrame:
    """Aggregate to one row per query, with items and scores as space-delimited strings in rank order.

    Scores keep enough precision to round-trip as doubles; whole numbers drop the trailing ``.0``.
    """
    entry = struct("rank", "item_id", "score")
    packed = ranked.groupBy(*keys).agg(sort_array(collect_list(entry)).alias("entries"))
    return packed.select(
        *keys,
        join_with_spaces(col("entries.item_id")).alias("item_recommendations"),
        regexp_replace(join_with_spaces(col("entries.score")), r"\.0(?= |$)", "").alias(
            "item_probs"
        ),
    )
