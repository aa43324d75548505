"""Label encoding for the log's categorical columns, and the vocabulary of click classes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from sessionrank.functions.events import city_hour, is_clickout
from sessionrank.operators.skew import lookup
from sessionrank.operators.windows import group_rank
from sessionrank.schemas import CONTEXT_COLUMNS, EVENT_KEY

CATEGORIES = ["action_type", *CONTEXT_COLUMNS]
CATEGORIES_WITH_HOUR = [*CATEGORIES, "city_hour"]


def fit_label_encoding(
    log: DataFrame, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Assign zero-based codes to each column's distinct values in code point order, in a single pass.

    Returns ``column_name``, ``value``, ``code`` and ``row_count``.
    """
    entries = array(
        *[
            struct(lit(name).alias("column_name"), col(name).alias("value"))
            for name in columns
        ]
    )
    unpivoted = log.withColumn("city_hour", city_hour()).select(inline(entries))
    counts = unpivoted.groupBy("column_name", "value").agg(
        count("*").alias("row_count")
    )
    ranked = group_rank(counts, ["column_name"], ["value"])
    return ranked.select(
        "column_name", "value", (col("rank") - 1).alias("code"), "row_count"
    )


def attach_code(
    df: DataFrame, labels: DataFrame, category: str, on: str, output_column: str
) -> DataFrame:
    """Encode column ``on`` into ``output_column`` using the codes for ``category``. Unseen values map to null."""
    codes = labels.where(col("column_name") == category)
    return lookup(
        df, codes.select(col("value").alias(on), col("code").alias(output_column)), on
    )


def label_encode(
    log: DataFrame, labels: DataFrame, output_columns: Mapping[str, str]
) -> DataFrame:
    """Label-encode the log. ``output_columns`` maps each categorical column to the name of its encoded column."""
    log = log.withColumn("city_hour", city_hour())
    for category, output_column in output_columns.items():
        log = attach_code(log, labels, category, category, output_column)
    return log.drop("city_hour")


def class_vocabulary(log: DataFrame) -> DataFrame:
    """Return the items clicked after a session's first step, with distinct click counts per ``source``."""
    clicks = log.where(is_clickout() & (col("step") > 1) & isnotnull("reference"))
    clicks = clicks.select("source", *EVENT_KEY, "reference").distinct()
    return clicks.groupBy(col("reference").alias("item_id")).agg(
        *[
            count_if(col("source") == source).alias(f"{source}_clicks")
            for source in ("train", "test")
        ]
    )
