"""Ensemble scorers by summing their normalized scores (shares) or by left-joining onto the largest file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    try_element_at,
    when,
)

from sessionrank.config import DEFAULT_BLEND, BlendConfig
from sessionrank.functions.frames import collect_at_most, literal
from sessionrank.functions.numbers import nine_decimals, stable_sum
from sessionrank.operators.predictions import (
    MAX_FILES,
    normalize_scores,
    rescale_pools,
    rescale_rows,
    unpack_predictions,
    with_pool_columns,
    with_row_total,
)
from sessionrank.operators.skew import materialize_if_large
from sessionrank.operators.windows import group_rank
from sessionrank.schemas import EVENT_KEY, POOL_KEY


def filter_blendable_rows(predictions: DataFrame) -> DataFrame:
    """Filter well-formed prediction rows to those with a non-zero score total."""
    return (
        with_row_total(rescale_rows(predictions))
        .where("row_total != 0")
        .drop("numbers")
    )


def row_shares(blendable_df: DataFrame) -> DataFrame:
    """Explode the output of ``filter_blendable_rows``, adding each entry's ``share`` of its row total."""
    return normalize_scores(unpack_predictions(blendable_df), "row_total")


def sum_shares(
    df: DataFrame,
    weights: Mapping[str, float] | None = None,
    share_columns: Mapping[str, str] | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Sum ``row_shares`` by query and item, and rank the sums. Requires a ``row_total`` column."""
    share = col("share")
    if weights:
        share *= coalesce(
            try_element_at(literal(weights, "map<string,double>"), "file_name"),
            lit(1.0),
        )
    file_shares = [
        F.sum(when(col("file_name") == file_name, share).otherwise(0.0)).alias(column)
        for file_name, column in (share_columns or {}).items()
    ]

    def aggregate_shares(packed: DataFrame) -> DataFrame:
        return (
            row_shares(packed)
            .groupBy(*EVENT_KEY, "item_id")
            .agg(*file_shares, stable_sum(share).alias("score"))
        )

    order_by = [nine_decimals(col("score")).desc(), desc("item_id")]
    return group_rank(
        df,
        EVENT_KEY,
        order_by,
        prepare=aggregate_shares,
        weight=F.size("items"),
        sized_by=sized_by,
    )


def ensemble_sum(
    predictions: DataFrame,
    config: BlendConfig = DEFAULT_BLEND,
    share_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Normalize each well-formed row's scores by its total, sum them by query and item, and rank the sums.

    ``share_columns`` maps a file name to the output column that holds that file's contribution to the sum.
    """
    input_df = materialize_if_large(predictions)
    predictions = rescale_rows(input_df)
    if config.clip_negative:
        predictions = predictions.withColumn(
            "scores", expr("transform(scores, score -> greatest(score, 0))")
        )
    df = with_row_total(predictions).drop("numbers")
    return sum_shares(
        df if config.keep_empty else df.where("row_total != 0"),
        config.weights,
        share_columns,
        input_df,
    )


def with_pool_stats(predictions: DataFrame) -> DataFrame:
    """Add the per-pool ``total_score`` and ``row_count`` needed to merge well-formed rows."""
    return with_pool_columns(
        rescale_pools(predictions), "total_score", "row_count"
    ).drop("numbers", "given_scores")


def _rank_pool_shares(
    pooled_df: DataFrame, keys: Sequence[str], position: Column, score: Column
) -> DataFrame:
    """Aggregate pool-normalized scores by item, and rank by score, list position and item ID."""

    def aggregate_by_item(packed: DataFrame) -> DataFrame:
        grouped = normalize_scores(unpack_predictions(packed), "total_score").groupBy(
            *keys, "item_id"
        )
        return grouped.agg(position.alias("position"), score.alias("score")).dropna(
            subset=["position"]
        )

    order_by = [nine_decimals(col("score")).desc(), "position", "item_id"]
    return group_rank(
        pooled_df, keys, order_by, prepare=aggregate_by_item, weight=F.size("items")
    )


def rank_file_shares(pooled_df: DataFrame) -> DataFrame:
    """Rank each file's items separately, using the merge criteria: summed share, then earliest position."""
    return _rank_pool_shares(
        pooled_df, POOL_KEY, F.min("position"), stable_sum(col("share"))
    )


def plan_merge_stages(pooled_df: DataFrame) -> list[list[str]]:
    """Group sorted file names into stages. A file that meets or exceeds the max query-item pair count starts one."""
    single_row = pooled_df.where("row_count = 1").select(
        "file_name", F.size(array_distinct("items")).alias("pairs")
    )
    multi_row = (
        pooled_df.where("row_count > 1").select(*POOL_KEY, explode("items")).distinct()
    )
    sizes = (
        single_row.unionByName(multi_row.select("file_name", lit(1).alias("pairs")))
        .groupBy("file_name")
        .sum("pairs")
    )
    stages: list[list[str]] = []
    max_size = 0
    for file_name, size in sorted(
        collect_at_most(sizes, MAX_FILES, "prediction files")
    ):
        if size >= max_size:
            stages.append([])
            max_size = size
        stages[-1].append(file_name)
    return stages


def ensemble_join(pooled_df: DataFrame, stages: Sequence[Sequence[str]]) -> DataFrame:
    """Merge files in name order, keeping the larger side's query-item pairs at each step, and rank the result.

    Chained left joins would cost one shuffle per file. The intermediate result always has the same
    pairs as the first file of its stage, so a single aggregation is equivalent: a share is retained if
    its pair appears in the first file of its own stage and of every later stage.
    """
    total = lit(0.0)
    position = F.min(lit(None).cast("int"))
    for files in stages:
        position = F.min(when(col("file_name") == files[0], col("position")))
        stage_total = stable_sum(when(col("file_name").isin(*files), col("share")))
        total = when(position.isNotNull(), total + stage_total).otherwise(0.0)
    return _rank_pool_shares(pooled_df, EVENT_KEY, position, total)
