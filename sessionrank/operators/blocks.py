"""Distributed dense linear algebra on Spark: tiled matrix multiplication and sums of large vectors."""

import math
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sessionrank.functions.frames import create_local_dataframe
from sessionrank.operators.skew import lookup, ensure_materialized

SLICES_SCHEMA = "slice int, cells binary"

Kernel = Callable[[pa.Table, pa.Table], pa.Table]

_MAX_BLOCK_ROWS = 32_768
_MAX_BLOCK_CELLS = 2**24
_STRIP_CELLS = 2**21
_PRODUCTS_WORTH_A_TASK = 2**21
_MAX_TASKS = 100_000
_SLICE_CELLS = 2**15
_MAX_FETCHED_CELLS = 2**21
_SUM_FAN_IN = 32


class Matrix(NamedTuple):
    """A DataFrame-backed matrix, with its unique key column and row count."""

    rows: DataFrame
    key: str
    count: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Matrix":
        df = ensure_materialized(df)
        return cls(df, key, df.count())


def block_rows(width: int) -> int:
    """Return the number of rows per block for a matrix with ``width`` columns."""
    return max(1, min(_MAX_BLOCK_ROWS, _MAX_BLOCK_CELLS // max(width, 1)))


def _choose_parallelism(df: DataFrame, num_products: int) -> int:
    return max(
        1,
        min(
            df.sparkSession.sparkContext.defaultParallelism,
            num_products // _PRODUCTS_WORTH_A_TASK,
        ),
    )


def apply_tile_kernel(
    left: GroupedData,
    right: GroupedData,
    kernel: Kernel,
    schema: str,
    keep_left: bool = False,
) -> DataFrame:
    """Apply ``kernel`` to each cogroup with rows on both sides, and to left-only groups if ``keep_left`` is set."""
    output_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_tile(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        if not left_block.num_rows or not (right_block.num_rows or keep_left):
            return output_schema.empty_table()
        return kernel(left_block, right_block).cast(output_schema)

    return left.cogroup(right).applyInArrow(process_tile, schema)


def reduce_tiles(
    left: Matrix,
    right: Matrix,
    width: int,
    kernel: Kernel,
    schema: str,
    scales: tuple[int, int] = (1, 1),
) -> DataFrame:
    """Multiply two tall matrices of ``width`` columns tile by tile.

    Both are hash-partitioned into blocks of bounded size, and ``kernel`` runs on every pair of left and
    right blocks. It must reduce its tile to a few values per left row, so the full product is never stored
    or shuffled. Neither side is broadcast, and tiles are evenly sized regardless of data skew. A kernel
    that keeps its rows packed can use ``scales`` to multiply the left and right block heights.
    """
    parallelism = _choose_parallelism(left.rows, left.count * right.count)
    heights = [scale * block_rows(width) for scale in scales]
    num_left, num_right = (
        max(1, math.ceil(matrix.count / height))
        for matrix, height in zip((left, right), heights)
    )
    # Use more, smaller left blocks so the last wave of tasks is about as full as the others.
    num_left = math.ceil(num_left * num_right / parallelism) * parallelism // num_right
    num_tasks = min(num_left * num_right, _MAX_TASKS)

    def group_by_tile(
        matrix: Matrix, num_blocks: int, stride: int, replicas: int, replica_stride: int
    ) -> GroupedData:
        first_tile = pmod(xxhash64(matrix.key), lit(num_blocks)).cast("int") * stride
        tile_ids = sequence(
            first_tile,
            first_tile + (replicas - 1) * replica_stride,
            lit(replica_stride),
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        replicated = matrix.rows.toDF(*matrix.rows.columns).withColumn(
            "_tile", explode(tile_ids)
        )
        return replicated.repartitionById(num_tasks, "_tile").groupBy("_tile")

    return apply_tile_kernel(
        group_by_tile(left, num_left, num_right, num_right, 1),
        group_by_tile(right, num_right, 1, num_left, num_right),
        kernel,
        schema,
    )


def reduce_requested_tiles(
    requests: DataFrame,
    key: str,
    right: DataFrame,
    width: int,
    kernel: Kernel,
    schema: str,
    scale: int = 1,
) -> DataFrame:
    """Like ``reduce_tiles``, but each left row in ``requests`` specifies the single right ``block`` it needs.

    A right block is replicated once per left block of requests, or more if cores would otherwise be idle.
    Unrequested blocks are not shuffled. ``scale`` multiplies the left block height. One request count per
    block is collected to the driver.
    """
    spark = requests.sparkSession
    request_counts = dict(sorted(requests.groupBy("block").count().collect()))
    replicas = {
        block: math.ceil(count / (scale * block_rows(width)))
        for block, count in request_counts.items()
    }
    # Split the largest left blocks further until the last wave of tasks is as full as the others.
    for _ in range(
        -sum(replicas.values())
        % _choose_parallelism(
            requests, sum(request_counts.values()) * block_rows(width)
        )
    ):
        replicas[
            max(replicas, key=lambda block: request_counts[block] / replicas[block])
        ] += 1
    tile_ranges = zip(
        replicas, replicas.values(), accumulate(replicas.values(), initial=0)
    )
    tile_plan = create_local_dataframe(
        spark, tile_ranges, "block long, _copies int, _first int"
    )
    left_tile_id = col("_first") + pmod(xxhash64(key), "_copies").cast("int")
    right_tile_ids = expr("explode(sequence(_first, _first + _copies - 1))")
    left = lookup(requests, tile_plan, "block", "inner").withColumn(
        "_tile", left_tile_id
    )
    right = lookup(right, tile_plan, "block", "inner").withColumn(
        "_tile", right_tile_ids
    )
    # Tiles are small but compute-heavy. Hash partitioning or AQE would assign several to one task and none to others.
    num_tasks = min(sum(replicas.values()) or 1, _MAX_TASKS)
    sides = [
        side.toDF(*side.columns).repartitionById(num_tasks, "_tile")
        for side in (left, right)
    ]
    return apply_tile_kernel(*[side.groupBy("_tile") for side in sides], kernel, schema)


def iter_row_slices(num_left_rows: int, num_right_rows: int) -> Iterator[slice]:
    """Yield slices of left rows whose products with a right block fit in the CPU cache."""
    height = max(32, _STRIP_CELLS // num_right_rows)
    return (slice(start, start + height) for start in range(0, num_left_rows, height))


def to_slice_batch(vector: np.ndarray) -> pa.RecordBatch:
    """Serialize a task's partial result into slices for ``sum_slices``, omitting all-zero slices."""
    values = np.ascontiguousarray(vector, np.float64).ravel()
    slices = np.split(values, range(_SLICE_CELLS, len(values), _SLICE_CELLS))
    serialized = {
        slice_id: chunk.tobytes()
        for slice_id, chunk in enumerate(slices)
        if chunk.any()
    }
    slice_ids = pa.array(list(serialized), pa.int32())
    return pa.record_batch(
        {"slice": slice_ids, "cells": pa.array(list(serialized.values()), pa.binary())}
    )


def sum_slices(
    partials: DataFrame, size: int, num_tasks: int | None = None
) -> np.ndarray:
    """Sum per-task vectors by slice using tree aggregation, and collect only the total to the driver.

    Tree aggregation is skipped if ``num_tasks`` is known and the combined size of the vectors is small.
    """

    def sum_batches(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(cells.as_buffer())
            for batch in batches
            for cells in batch["cells"]
        )
        slice_id = pa.array([key[0].as_py()], pa.int32())
        yield pa.record_batch({"slice": slice_id, "cells": [total.tobytes()]})

    if num_tasks is None or num_tasks * size > _MAX_FETCHED_CELLS:
        num_branches = max(
            2,
            num_tasks
            or int(partials.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        while num_branches > 1:
            num_branches = math.ceil(num_branches / _SUM_FAN_IN)
            branched = partials.withColumn(
                "branch", spark_partition_id() % num_branches
            )
            partials = branched.groupBy("slice", "branch").applyInArrow(
                sum_batches, SLICES_SCHEMA
            )
    total = np.zeros(size)
    collected = partials.toArrow()
    for slice_id, cells in zip(collected["slice"].to_pylist(), collected["cells"]):
        total[slice_id * _SLICE_CELLS : (slice_id + 1) * _SLICE_CELLS] += np.frombuffer(
            cells.as_buffer()
        )
    return total
