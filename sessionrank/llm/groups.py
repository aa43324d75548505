"""Grouping and sampling helpers that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    explode,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from sessionrank.operators.skew import fits_broadcast, ensure_materialized

SALT = "_salt"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def add_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add a ``SALT`` column that distributes each group's rows across all shuffle partitions."""
    return df.withColumn(
        SALT,
        pmod(xxhash64(*spread_by), lit(4 * get_shuffle_partitions(df.sparkSession))),
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task.

    The aggregates are combined map-side. Each group's result is then replicated once per distinct salt
    in that group, so a small group costs one copy and a large one is joined across many tasks.
    ``keys`` must not be null, and ``spread_by`` should vary within a group.
    """
    df = add_salt(df, spread_by)
    agg_df = df.groupBy(*keys).agg(
        collect_set(SALT).alias(SALT), *[agg.alias(name) for name, agg in aggs.items()]
    )
    return df.join(agg_df.withColumn(SALT, explode(SALT)), [*keys, SALT]).drop(SALT)


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left join a lookup table that is unique on ``join_key``, without shuffling a hot key to one task.

    The table is broadcast if its measured size is small enough. Otherwise each of its rows is replicated once
    per distinct salt of the matching rows in ``df``. ``spread_by`` should vary among rows with the same key.
    """
    lookup_df = ensure_materialized(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_key, "left")
    df = add_salt(df, spread_by)
    salts_df = df.groupBy(join_key).agg(collect_set(SALT).alias(SALT))
    replicated_df = lookup_df.join(salts_df, join_key).withColumn(SALT, explode(SALT))
    return df.join(replicated_df, [join_key, SALT], "left").drop(SALT)


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key``, so the result is independent of partitioning.

    A pre-filter reduces the ``row_count`` input rows to about twice ``max_rows`` to keep the sort small.
    """
    row_count = df.count() if row_count is None else row_count
    hash_fraction = shiftrightunsigned(xxhash64(key, lit("sample")), 11) / 2.0**53
    return (
        df.where(hash_fraction * row_count < 2 * max_rows + 64)
        .orderBy(hash_fraction, *df.columns)
        .limit(max_rows)
    )
