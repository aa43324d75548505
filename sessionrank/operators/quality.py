"""Data quality checks for event logs: split sizes, faults that would distort results, and distinct counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    posexplode_outer,
    size,
    when,
    xxhash64,
)

from sessionrank.functions.events import is_clickout, is_query, utc_day
from sessionrank.functions.frames import evaluate_once, create_local_dataframe
from sessionrank.functions.lists import array_or_empty, split_pipe_non_empty, split_pipe
from sessionrank.operators.candidates import all_prices_valid, is_valid_price
from sessionrank.operators.catalogue import attach_item_features
from sessionrank.operators.evaluation import total
from sessionrank.operators.sessions import SPLITS, split_name
from sessionrank.schemas import EVENT_KEY

# A HyperLogLog sketch with 2 ** 14 registers estimates distinct counts with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def audit_splits(log: DataFrame) -> DataFrame:
    """Count the rows, events, sessions, clickouts, masked clicks and targets in each split of a modelling log."""
    counts = {
        "row_count": count("*"),
        "clickout_count": count_if(is_clickout()),
        "hidden_count": count_if(is_query()),
        "target_count": count("target"),
    }
    sums = [total(name).alias(name) for name in counts]
    events = log.groupBy(split_name().alias("split"), *EVENT_KEY).agg(
        *[c.alias(name) for name, c in counts.items()]
    )
    sessions = events.groupBy("split", "session_id").agg(
        count("*").alias("event_count"), *sums
    )
    splits = create_local_dataframe(
        log.sparkSession, [(name,) for name in SPLITS], "split string"
    )
    return (
        sessions.unionByName(splits, allowMissingColumns=True)
        .groupBy("split")
        .agg(
            total("event_count").alias("event_count"),
            count("session_id").alias("session_count"),
            *sums
        )
        .select(
            "split",
            "row_count",
            "event_count",
            "session_count",
            "clickout_count",
            "hidden_count",
            "target_count",
        )
    )


def _session_faults(log: DataFrame) -> DataFrame:
    flags = [is_clickout().alias("clickout"), isnull("reference").alias("blank")]
    events = log.groupBy(*EVENT_KEY, *flags).count()
    steps = events.groupBy("session_id", "step").agg(
        expr("sum(count - 1) AS repeats"),
        expr("count(*) > 1 AS shared"),
        expr("bool_or(clickout) AS clickout"),
        expr("count_if(blank AND NOT clickout) AS blanks"),
    )
    sessions = steps.groupBy("session_id").agg(
        expr("sum(repeats) AS repeated_row"),
        expr("count_if(shared) AS repeated_step"),
        expr("NOT bool_or(step = 1) AS no_first_step"),
        expr("NOT bool_or(clickout) AS no_clickout"),
        expr("sum(blanks) AS null_reference_action"),
    )
    return sessions.drop("session_id")


def _clickout_faults(log: DataFrame, items: DataFrame) -> DataFrame:
    clickouts = (
        log.where(is_clickout())
        .select(*EVENT_KEY, "reference", "impressions", "prices")
        .distinct()
    )
    known_items = items.selectExpr("cast(item_id AS STRING)", "true AS known")
    clickouts = evaluate_once(
        attach_item_features(clickouts, known_items, "reference"),
        slots=array_or_empty(split_pipe("impressions")),
        amounts=array_or_empty(split_pipe("prices")),
    ).withColumn("shown", array_remove("slots", ""))
    all_priced = all_prices_valid() & (size("amounts") >= size("slots"))
    unpriced_items = F.filter(
        "slots",
        lambda item, position: (item != "") & ~is_valid_price(get("amounts", position)),
    )
    has_unpriced_item = when(all_priced, False).otherwise(size(unpriced_items) > 0)
    return clickouts.withColumn("unpriced_item", has_unpriced_item).selectExpr(
        "size(shown) = 0 AS nothing_shown",
        "size(array_distinct(shown)) < size(shown) AS item_shown_twice",
        "unpriced_item",
        "NOT array_contains(shown, reference) AS click_not_shown",
        "reference IS NOT NULL AND known IS NULL AS unknown_item",
    )


def count_faults(log: DataFrame, items: DataFrame) -> DataFrame:
    """Run the data quality checks on a log and return the ``fault_count`` for each ``check_name``."""

    def sum_by_check(faults: DataFrame) -> DataFrame:
        totals = faults.agg(
            *[total(col(name).cast("bigint")).alias(name) for name in faults.columns]
        )
        return totals.unpivot([], faults.columns, "check_name", "fault_count")

    return sum_by_check(_session_faults(log)).unionByName(
        sum_by_check(_clickout_faults(log, items))
    )


def estimate_cardinalities(log: DataFrame) -> DataFrame:
    """Count rows and approximate distinct users, sessions and items per ``source``, by day and overall.

    HyperLogLog sketches are built once per day, then merged for the ``all`` period.
    """
    shown_items = when(is_clickout(), split_pipe_non_empty("impressions"))
    exploded = log.select(
        "*",
        utc_day().alias("day"),
        posexplode_outer(shown_items).alias("position", "item_id"),
    )
    is_first_position = coalesce("position", lit(0)) == 0
    values = {
        "user_count": when(is_first_position, col("user_id")),
        "session_count": when(is_first_position, col("session_id")),
        "clicked_item_count": when(is_first_position & is_clickout(), col("reference")),
        "shown_item_count": col("item_id"),
    }
    # Hash the values first because the sketch ignores empty strings.
    sketches = [
        hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), _SKETCH_PRECISION
        ).alias(name)
        for name, value in values.items()
    ]
    daily_sketches = exploded.groupBy("source", "day").agg(
        count_if(is_first_position).alias("row_count"), *sketches
    )
    periods = daily_sketches.withColumn(
        "period", explode(array(col("day").cast("string"), lit("all")))
    )
    default_periods = create_local_dataframe(
        log.sparkSession,
        [("train", "all"), ("test", "all")],
        "source string, period string",
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name, True)).alias(name) for name in values
    ]
    periods = periods.unionByName(default_periods, allowMissingColumns=True).groupBy(
        "source", "period"
    )
    return periods.agg(total("row_count").alias("row_count"), *estimates)
