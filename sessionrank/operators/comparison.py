"""Paired comparison of scorers on the queries they have in common."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from sessionrank.functions.frames import create_local_dataframe
from sessionrank.functions.numbers import nine_decimals
from sessionrank.schemas import EVENT_KEY

# Critical value for a two-sided test at the 5% significance level.
DEFAULT_Z_SCORE = 1.96


def compare_files(
    values_df: DataFrame, files: Sequence[str], z_score: float = DEFAULT_Z_SCORE
) -> DataFrame:
    """Compare each pair of ``files`` on their shared ``query_values``, reporting means, wins and the better file.

    ``standard_error`` is that of the mean difference, and is null for fewer than two queries. ``better_file`` is
    null unless the means differ by more than ``z_score`` standard errors. A query has at most one value per
    file, and its file pairs are aggregated map-side, so the exploded pairs are never shuffled.
    """
    file_values = sort_array(collect_list(struct("file_name", "value")))
    # A placeholder query with null values ensures that every file pair appears in the output.
    placeholder = [([{"file_name": name, "value": None} for name in sorted(files)],)]
    placeholder = create_local_dataframe(
        values_df.sparkSession,
        placeholder,
        "answers array<struct<file_name:string,value:double>>",
    )
    pairs = (
        values_df.groupBy(*EVENT_KEY)
        .agg(file_values.alias("answers"))
        .select("answers")
        .unionByName(placeholder)
        .selectExpr("answers", "posexplode(answers) AS (place, a)")
        .selectExpr("a", "explode(slice(answers, place + 2, size(answers))) AS b")
    )
    difference = col("a.value") - col("b.value")
    pair_stats = pairs.groupBy(
        col("a.file_name").alias("file_a"), col("b.file_name").alias("file_b")
    ).agg(
        count(difference).alias("query_count"),
        avg("a.value").alias("mrr_a"),
        avg("b.value").alias("mrr_b"),
        count_if(difference > 0).alias("wins_a"),
        count_if(difference < 0).alias("wins_b"),
        try_divide(stddev_samp(difference), sqrt(count(difference))).alias(
            "standard_error"
        ),
    )
    mrr_diff = nine_decimals(col("mrr_a") - col("mrr_b"))
    threshold = nine_decimals(z_score * col("standard_error"))
    better_file = when(mrr_diff > threshold, col("file_a")).when(
        -mrr_diff > threshold, col("file_b")
    )
    return pair_stats.withColumn("better_file", better_file)
