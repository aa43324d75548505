"""Uniformly shuffle a corpus into shards of equal row counts using only built-in SQL functions.

Rows are permuted within each input partition, and a hypergeometric matrix determines how many go to each shard.
After a single exchange, rows are permuted again within each shard, making every global ordering equally
likely. Assignment does not depend on ids or text, so there are no hot keys to cause skew.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
)

from sessionrank.llm.communication_matrix import (
    sample_communication_matrix,
    bisection_strides,
    uniform,
)
from sessionrank.llm.groups import get_shuffle_partitions
from sessionrank.operators.skew import lookup
from sessionrank.sources.filesystem import Location
from sessionrank.sources.scratch import materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33
_ASSIGNMENT_COLUMNS = ("shard", "slot")


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for shuffling rows into shards.

    Attributes:
        shards: Number of shards. If the rows do not divide evenly, the first shards get one extra row each.
        seed: Random seed. Determines the row order together with the input partitioning.
        part_rows: Approximate maximum rows per part when permuting and writing a shard. Does not affect assignments.
    """

    shards: int = 16
    seed: int = 1234
    part_rows: int = 50_000

    def __post_init__(self) -> None:
        if min(self.shards, self.part_rows) < 1:
            raise ValueError("shards and part_rows must be positive")


def shard_sizes(num_rows: int, num_shards: int) -> list[int]:
    """Return the number of rows in each shard."""
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _permute_locally(df: DataFrame, seed: int) -> DataFrame:
    """Permute rows within each partition, adding the partition id as ``sender`` and the row index as ``turn``.

    The result is materialized so that a retried task sends exactly the rows that the matrix was sampled for.
    """
    permuted = df.sortWithinPartitions(
        xxhash64(lit(seed), monotonically_increasing_id())
    )
    position_cols = {
        "sender": spark_partition_id(),
        "turn": monotonically_increasing_id() % 2**_ROW_BITS,
    }
    return materialize(permuted.withColumns(position_cols))


def _assign_shards(df: DataFrame, matrix: DataFrame, num_shards: int) -> DataFrame:
    """Assign each row a ``shard`` by binary search for its ``turn`` in the source partition's shard boundaries."""
    df = lookup(df, matrix, "sender", "inner").withColumn("shard", lit(0))
    shard = col("shard")
    for stride in bisection_strides(num_shards):
        df = df.withColumn(
            "shard",
            shard + (col("cuts")[shard + stride] <= col("turn")).cast("int") * stride,
        )
    return df.drop("cuts")


def _exchange_and_permute(df: DataFrame, num_parts: int, seed: int) -> DataFrame:
    """Order each shard by a new random sort key. Each ``part`` is a key range processed by a single task."""
    df = df.withColumn("lot", uniform(lit(seed), lit("arrival"), "sender", "turn"))
    df = df.withColumn("part", floor(col("lot") * num_parts))
    first_slot = expr(
        "sum(count) OVER (PARTITION BY shard ORDER BY part) - count AS first_slot"
    )
    offsets = df.groupBy("shard", "part").count().select("shard", "part", first_slot)
    part_row_number = row_number().over(
        Window.partitionBy("shard", "part").orderBy("lot", "sender", "turn")
    )
    return lookup(df, offsets, ["shard", "part"]).withColumn(
        "slot", col("first_slot") + part_row_number - 1
    )


def _shuffle_rows(
    docs: DataFrame, config: ShardingConfig, *added_cols: str
) -> DataFrame:
    """Shuffle rows into shards and append ``added_cols``, dropping input columns with conflicting names."""
    spark = docs.sparkSession
    names_by_alias = {f"_{index}": name for index, name in enumerate(docs.columns)}
    passthrough_cols = {
        alias: name
        for alias, name in names_by_alias.items()
        if name.lower() not in added_cols
    }
    permuted = _permute_locally(
        docs.toDF(*names_by_alias).select(*passthrough_cols), config.seed
    )
    counts = dict(permuted.groupBy("sender").count().collect())
    source_sizes = [
        counts.get(partition_id, 0)
        for partition_id in range(max(counts, default=0) + 1)
    ]
    target_sizes = shard_sizes(sum(source_sizes), config.shards)
    assigned = _assign_shards(
        permuted,
        sample_communication_matrix(spark, source_sizes, target_sizes, config.seed),
        config.shards,
    )
    # Use several parts per task to reduce skew from hash partitioning.
    num_parts = max(
        math.ceil(target_sizes[0] / config.part_rows),
        math.ceil(8 * get_shuffle_partitions(spark) / config.shards),
    )
    sharded = _exchange_and_permute(assigned, num_parts, config.seed)
    return sharded.select(*passthrough_cols, *added_cols).toDF(
        *passthrough_cols.values(), *added_cols
    )


def shuffle_into_shards(
    docs: DataFrame, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return every row once, with all its columns, a ``shard`` and a contiguous, zero-based ``slot`` in that shard.

    Assignment ignores column values: nulls, empty and very long texts need no special handling, and duplicate rows
    get separate slots. Existing ``shard`` and ``slot`` columns are replaced. With fewer rows than shards, the last
    shards are empty, and empty input returns no rows. Rows are written once to shared storage and shuffled once.
    """
    return _shuffle_rows(docs, config, *_ASSIGNMENT_COLUMNS)


def write_shards(
    docs: DataFrame, path: str, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Write ``shuffle_into_shards`` output to a new Parquet directory, one file per ``shard=<s>/first_slot=<n>/``.

    Returns:
        A manifest with each part's ``shard``, ``first_slot``, ``row_count`` and ``file``. Reading a shard's files by
        ascending ``first_slot`` yields its rows in slot order. An existing ``first_slot`` column is also replaced.
    """
    sharded = _shuffle_rows(docs, config, *_ASSIGNMENT_COLUMNS, "first_slot")
    sharded.sortWithinPartitions("shard", "first_slot", "slot").write.parquet(
        path, partitionBy=["shard", "first_slot"]
    )
    written = docs.sparkSession.read.schema(sharded.schema).parquet(
        Location(docs.sparkSession, path).literal
    )
    parts = written.groupBy(
        "shard",
        "first_slot",
        written.metadataColumn("_metadata")["file_path"].alias("file"),
    )
    return parts.agg(count("*").alias("row_count")).select(
        "shard", "first_slot", "row_count", "file"
    )
