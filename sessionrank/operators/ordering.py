"""Exact global ranks and quantiles without a single-partition sort.

Rows are range-partitioned and materialized. Per-partition totals then give each partition's starting offset.
"""

import bisect
import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from sessionrank.functions.frames import literal
from sessionrank.operators.skew import Order
from sessionrank.session import MAX_GROUP_ROWS, get_limit_setting
from sessionrank.sources.scratch import materialize, short_lived_scratch

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with global row numbers, and its row count."""

    rows: DataFrame
    total: int


def _range_partition_with_offsets(
    df: DataFrame, order_by: Order, weight: Column
) -> tuple[DataFrame, list[int]]:
    """Return rows with a partition ID (``_range``) and index (``_row``), plus weighted offsets ending in the total."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_cols = {
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id() % 2**_ROW_BITS,
    }
    indexed = materialize(partitioned.withColumns(index_cols))
    partition_weights = dict(indexed.groupBy("_range").agg(F.sum(weight)).collect())
    ordered_weights = [
        partition_weights.get(index, 0)
        for index in range(max(partition_weights, default=0) + 1)
    ]
    return indexed, list(accumulate(ordered_weights, initial=0))


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> NumberedRows:
    """Assign consecutive global row numbers starting at 1. ``order_by`` must have no ties."""
    indexed, offsets = _range_partition_with_offsets(df, order_by, lit(1))
    row_number = literal(offsets, "array<bigint>")[col("_range")] + col("_row") + 1
    return NumberedRows(
        indexed.withColumn(output_col, row_number).drop("_range", "_row"), offsets[-1]
    )


def key_at(
    df: DataFrame, order_by: Sequence[str], index: int, row_count: int
) -> Row | None:
    """Return the sort key at zero-based ``index`` among ``row_count`` rows, reading only the ``order_by`` columns."""
    keys = df.select(*order_by)
    if row_count <= get_limit_setting(df.sparkSession, MAX_GROUP_ROWS):
        # If the plan ended with the limit, Spark would collect all preceding keys and apply the offset on the driver.
        return keys.orderBy(*order_by).offset(index).limit(1).coalesce(1).first()
    with short_lived_scratch():
        return (
            number_rows(keys, order_by, "_place")
            .rows.where(col("_place") == index + 1)
            .select(*order_by)
            .first()
        )


def exact_quantiles(
    histogram: DataFrame, probabilities: Sequence[Fraction]
) -> list[float]:
    """Return linearly interpolated quantiles of a ``value``/``count`` histogram, or ``[]`` if it is empty."""
    indexed, offsets = _range_partition_with_offsets(
        histogram.select("value", "count"), ["value"], col("count")
    )
    if not offsets[-1]:
        return []
    positions = [probability * (offsets[-1] - 1) for probability in probabilities]
    target_indices = sorted(
        {
            round_func(position)
            for position in positions
            for round_func in (math.floor, math.ceil)
        }
    )
    partition_ids = [
        bisect.bisect_right(offsets, index) - 1 for index in target_indices
    ]
    running_count = F.sum("count").over(Window.partitionBy("_range").orderBy("_row"))
    value_by_index = dict(
        indexed.where(col("_range").isin(partition_ids))
        .withColumn(
            "end", literal(offsets, "array<bigint>")[col("_range")] + running_count
        )
        .withColumn("index", explode(literal(target_indices, "array<bigint>")))
        .where("index >= end - count AND index < end")
        .select("index", "value")
        .collect()
    )
    quantiles = []
    for position in positions:
        low = Fraction(value_by_index[math.floor(position)])
        high = Fraction(value_by_index[math.ceil(position)])
        quantiles.append(float(low + (high - low) * (position % 1)))
    return quantiles
