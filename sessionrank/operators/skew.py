"""Skew-tolerant joins and aggregations for data dominated by a single item, session or key."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from sessionrank.functions.frames import union_non_null
from sessionrank.session import MAX_GROUP_ROWS, SMALL_INPUT_BYTES, get_limit_setting
from sessionrank.sources.scratch import materialize
from sessionrank.sources.session_layout import SessionLayout

CHUNK = "_chunk"

Order = Sequence[Column | str]
Step = Callable[[DataFrame], DataFrame]
# Input to a grouped operation. A SessionLayout is only valid when grouping by its sessions.
Rows = DataFrame | SessionLayout

_KEY_BUCKETS = 64
_SALTS_PER_TASK = 8
_BYTES_WORTH_A_TASK = 2**17
_UNPACKED_ROWS_PER_TASK = 2**18


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total bytes of a DataFrame's sources. A source of unknown size is treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Check whether a DataFrame's input is small enough to be scanned by one or two tasks."""
    return estimate_input_bytes(df) <= get_limit_setting(
        df.sparkSession, SMALL_INPUT_BYTES
    )


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame unless its plan only projects or filters stored data."""
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        node = node.child()
    return df if node.children().isEmpty() else materialize(df)


def materialize_if_large(rows: Rows) -> Rows:
    """Materialize the input so it is cheap to read twice, unless it is small or already stored."""
    return (
        rows
        if isinstance(rows, SessionLayout) or is_small(rows)
        else ensure_materialized(rows)
    )


def repartition_if_small(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Repartition a small input across the available cores, as it would otherwise run in one or two tasks.

    Pass the ``keys`` of a downstream aggregation so it can reuse the shuffle. Large inputs are returned unchanged.
    """
    if df.isStreaming or not is_small(df):
        return df
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_input_bytes(df) // _BYTES_WORTH_A_TASK,
    )
    return df.repartition(n_partitions, *keys) if n_partitions > 1 else df


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a materialized table's size is within the ``broadcast_limit``."""
    return estimate_input_bytes(table) <= broadcast_limit(table.sparkSession)


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with potentially skewed join keys to a lookup table with few rows per key.

    The table is broadcast only if its stored size is within ``spark.sql.autoBroadcastJoinThreshold``.
    A derived table is materialized first, so its size is measured rather than estimated. A larger table
    is shuffled, and adaptive query execution (AQE) splits skewed partitions across several tasks.
    """
    table = ensure_materialized(table)
    if fits_broadcast(table):
        table = broadcast(table)
    return rows.join(table, on if isinstance(on, str) else list(on), how)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    how: str = "left",
    *,
    hot: DataFrame | None,
    spread_by: Sequence[str],
) -> DataFrame:
    """Sort-merge join to a lookup table, salting null and ``hot`` keys with a hash of the ``spread_by`` columns.

    Lookup table rows for hot keys are replicated once per salt value.
    """
    n_salts = _SALTS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def flag_hot_keys(df: DataFrame) -> DataFrame:
        if hot is None:
            return df.withColumn("_hot", lit(False))
        return lookup(df, hot.toDF(on).withColumn("_hot", lit(True)), on)

    salt = when(
        isnull(on) | col("_hot"), pmod(xxhash64(*spread_by), lit(n_salts))
    ).otherwise(0)
    replicated = flag_hot_keys(table).withColumn(
        "_salt", expr(f"explode(sequence(0L, if(_hot, {n_salts - 1}, 0)))")
    )
    salted = flag_hot_keys(rows).withColumn("_salt", salt)
    return (
        salted.drop("_hot")
        .join(replicated.drop("_hot").hint("merge"), [on, "_salt"], how)
        .drop("_salt")
    )


class SkewSplit(NamedTuple):
    """Rows split by group size.

    Attributes:
        light: Groups that fit in a single task, already partitioned by key.
        heavy: Oversized groups, if any, with a ``CHUNK`` column that splits each into contiguous ranges.
    """

    light: DataFrame
    heavy: DataFrame | None


def find_hot_keys(
    rows: Rows, keys: Sequence[str], weight: Column | None = None
) -> DataFrame | None:
    """Return the keys whose row count or total ``weight`` exceeds the per-task limit, or ``None`` if there are none."""
    if isinstance(rows, SessionLayout):
        return rows.long_ids
    size_agg = F.sum(lit(1) if weight is None else weight).alias("_size")
    max_group_rows = get_limit_setting(rows.sparkSession, MAX_GROUP_ROWS)
    # An input that is small in bytes can still have hot keys. Check hash bucket totals first, as a cheap upper bound.
    if is_small(rows):
        bucket_totals = (
            rows.groupBy(pmod(xxhash64(*keys), lit(_KEY_BUCKETS)))
            .agg(size_agg)
            .collect()
        )
        if all((total or 0) <= max_group_rows for _, total in bucket_totals):
            return None
    group_sizes = rows.groupBy(*keys).agg(size_agg)
    hot_keys = materialize(
        group_sizes.where(col("_size") > max_group_rows).select(*keys)
    )
    return None if hot_keys.isEmpty() else hot_keys


def drop_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows. This is the usual ``prepare`` step for logs, where identical rows are the same event."""
    return rows.distinct()


def estimate_explode_partitions(rows: DataFrame, weight: Column | None) -> int | None:
    """Estimate the partition count when each row explodes into ``weight`` rows after a shuffle; ``None`` defers to Spark.

    AQE sizes partitions by shuffle bytes, which are a poor predictor of memory use after the explode.
    """
    if weight is None or is_small(rows):
        return None
    n_partitions = math.ceil(
        (rows.agg(F.sum(weight)).first()[0] or 0) / _UNPACKED_ROWS_PER_TASK
    )
    return (
        max(n_partitions, rows.sparkSession.sparkContext.defaultParallelism)
        if n_partitions > 1
        else None
    )


def repartition_packed_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition packed rows by key, allowing AQE to coalesce partitions only for small inputs."""
    if is_small(rows):
        return rows.repartition(*keys)
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def split_by_hot_keys(
    rows: Rows,
    keys: Sequence[str],
    hot: DataFrame | None,
    n_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into non-skewed groups, partitioned by key, and ``hot`` groups, which are not repartitioned."""
    if isinstance(rows, SessionLayout):
        # Spark eliminates this exchange unless a join has changed the bucketed partitioning.
        return rows.short.repartition(rows.buckets, *keys), rows.long
    partitioning = [n_partitions, *keys] if n_partitions else keys
    if hot is None:
        return rows.repartition(*partitioning), None
    return lookup(rows, hot, keys, "left_anti").repartition(*partitioning), lookup(
        rows, hot, keys, "left_semi"
    )


def apply_per_group(
    rows: DataFrame, keys: Sequence[str], hot: DataFrame | None, step: Step
) -> DataFrame:
    """Apply a transformation that runs one or more aggregations within each group.

    Non-skewed groups are shuffled once up front, so ``step`` needs no further shuffle. The ``hot``
    groups are not repartitioned, so each aggregation can reduce them with map-side partial aggregation.
    """
    return union_non_null(
        *[step(df) for df in split_by_hot_keys(rows, keys, hot) if df is not None]
    )


def assign_chunks(heavy: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Split groups into roughly task-sized ranges, adding a ``CHUNK`` ID that increases with ``order`` in each group."""
    # The row ID is a tiebreaker that lets identical rows fall into different chunks. Materialize it
    # before the shuffle so that a retried task cannot assign different IDs.
    numbered = materialize(heavy.withColumn("_serial", monotonically_increasing_id()))
    n_chunks = math.ceil(
        numbered.count() / get_limit_setting(heavy.sparkSession, MAX_GROUP_ROWS)
    )
    range_partitioned = numbered.repartitionByRange(
        max(n_chunks, 1), *keys, *order, "_serial"
    )
    return materialize(
        range_partitioned.drop("_serial").withColumn(CHUNK, spark_partition_id())
    )


def split_groups(
    rows: Rows,
    keys: Sequence[str],
    order: Order,
    hot: DataFrame | None,
    prepare: Step | None = None,
    n_partitions: int | None = None,
) -> SkewSplit:
    """Partition rows for ordered processing within groups, range-partitioning the ``hot`` groups by ``order``.

    ``prepare`` must operate on each group independently, e.g. deduplicating rows or exploding arrays.
    It is applied as in ``apply_per_group``, before any group is split into chunks.
    """
    prepare = prepare or (lambda df: df)
    light, heavy = split_by_hot_keys(rows, keys, hot, n_partitions)
    return SkewSplit(
        prepare(light),
        None if heavy is None else assign_chunks(prepare(heavy), keys, order),
    )
