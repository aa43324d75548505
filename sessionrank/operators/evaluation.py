"""Mean reciprocal rank (MRR) and other evaluation metrics.

A *hit* is a ranked item equal to its query's ``target``. ``mrr`` averages over hits only, so a
target missing from the ranking is not penalized; ``mrr_all`` counts it as 0.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from sessionrank.functions.frames import create_local_dataframe
from sessionrank.operators.skew import lookup
from sessionrank.schemas import EVENT_KEY, POOL_KEY
from sessionrank.sources.scratch import materialize


class Targets(NamedTuple):
    """Validation queries with their total count and the count that have a non-null target."""

    queries: DataFrame
    count: int
    labelled: int

    @classmethod
    def of(cls, queries: DataFrame) -> "Targets":
        queries = materialize(queries)
        return cls(queries, *queries.agg(F.count("*"), F.count("target")).first())


def join_targets(predictions: DataFrame, queries: DataFrame) -> DataFrame:
    """Inner join predictions to validation queries on the event key. Prefer calling this before exploding."""
    return lookup(predictions, queries, EVENT_KEY, "inner")


def hit_reciprocal_rank() -> Column:
    """Return ``1 / rank`` for a hit and null otherwise."""
    return when(col("item_id") == col("target"), 1 / col("rank"))


def hits_per_query(ranked: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate each query's hit count, sum and max of reciprocal ranks, and count of rows with a null target."""
    reciprocal_rank = hit_reciprocal_rank()
    return ranked.groupBy(*group_cols, *EVENT_KEY).agg(
        F.count(reciprocal_rank).alias("hit_count"),
        coalesce(F.sum(reciprocal_rank), lit(0.0)).alias("hit_total"),
        F.max(reciprocal_rank).alias("best_hit"),
        count_if(isnull("target")).alias("unlabelled"),
    )


def query_values(ranked: DataFrame) -> DataFrame:
    """Compute ``value`` per file and predicted query: the target's best reciprocal rank, or 0 if unranked."""
    return ranked.groupBy(*POOL_KEY).agg(
        coalesce(F.max(hit_reciprocal_rank()), lit(0.0)).alias("value")
    )


def mean_hit_reciprocal_rank() -> Column:
    """Aggregate ``hits_per_query`` output into the mean reciprocal rank of hits, or null if there are none."""
    return try_divide(F.sum("hit_total"), F.sum("hit_count"))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def pad_with_file_rows(df: DataFrame, file_names: Sequence[str] | None) -> DataFrame:
    """Append a row of nulls per file so that files with no rows still appear in aggregations."""
    if file_names is None:
        return df
    padding_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in file_names], "file_name string"
    )
    return df.unionByName(padding_df, allowMissingColumns=True)


def mrr(
    ranked: DataFrame, labelled: int, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Compute MRR for rankings with a ``target`` column, as one overall row or one row per file in ``file_names``.

    ``num_sessions`` counts hits and ``num_null_target`` counts ranked rows whose query has no target.
    ``labelled`` is the number of queries with a target, used as the denominator of ``mrr_all``.
    """
    group_cols = [] if file_names is None else ["file_name"]
    return (
        pad_with_file_rows(hits_per_query(ranked, group_cols), file_names)
        .groupBy(*group_cols)
        .agg(
            mean_hit_reciprocal_rank().alias("mrr"),
            total("hit_count").alias("num_sessions"),
            total("unlabelled").alias("num_null_target"),
            try_divide(total("best_hit"), lit(labelled)).alias("mrr_all"),
        )
    )


def mrr_slices(ranked: DataFrame, file_names: Sequence[str] | None = None) -> DataFrame:
    """Compute MRR and hit count for all hits, hits with a non-zero score, and hits in high-confidence queries."""
    group_cols = [] if file_names is None else ["file_name"]
    slices = {
        "all": "true",
        "nonzero": "score != 0",
        "by_max": "by_max",
        "by_mass": "by_mass",
    }
    hits = ranked.select(
        *group_cols, "score", "by_max", "by_mass", hit_reciprocal_rank().alias("hit")
    ).dropna(subset=["hit"])
    metrics = []
    for name, condition in slices.items():
        hit = when(expr(condition), col("hit"))
        metrics.append(
            struct(
                lit(name).alias("slice"),
                avg(hit).alias("mrr"),
                F.count(hit).alias("hit_count"),
            )
        )
    aggregated = (
        pad_with_file_rows(hits, file_names)
        .groupBy(*group_cols)
        .agg(array(*metrics).alias("slices"))
    )
    return aggregated.select(*group_cols, inline("slices"))


def mrr_segments(ranked: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute MRR per file, broken down by the values of each query column in ``dimensions``."""
    query_hits = hits_per_query(ranked, ["file_name", *dimensions])
    segments = query_hits.unpivot(
        ["file_name", "hit_count", "hit_total"],
        list(dimensions),
        "dimension",
        "segment",
    )
    return segments.groupBy("file_name", "dimension", "segment").agg(
        F.count("*").alias("query_count"),
        F.sum("hit_count").alias("hit_count"),
        mean_hit_reciprocal_rank().alias("mrr"),
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of rows where ``prediction`` equals ``label``, or ``None`` for empty input."""
    return predictions.agg(
        avg((col("label") == col("prediction")).cast("double"))
    ).first()[0]
