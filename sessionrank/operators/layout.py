"""Write an event log in the bucketed layout read by ``sources.session_layout``."""

import math

from pyspark.sql import DataFrame

from sessionrank.operators.skew import find_hot_keys, lookup, estimate_input_bytes
from sessionrank.schemas import SESSION_KEY, SESSION_ORDER
from sessionrank.sources.session_layout import SessionLayout, save_layout
from sessionrank.sources.workspace import Workspace

_TARGET_BUCKET_BYTES = 2**28


def default_bucket_count(log: DataFrame) -> int:
    """Return a bucket count that targets 256 MB per bucket, with at least one per core, capped at Spark's limit."""
    spark = log.sparkSession
    target_buckets = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(estimate_input_bytes(log) / _TARGET_BUCKET_BYTES),
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def write_bucketed_log(
    log: DataFrame, workspace: Workspace, num_buckets: int
) -> DataFrame:
    """Write the full log in the session layout and read it back. The layout is valid only once all buckets are written."""
    hot_keys = find_hot_keys(log, SESSION_KEY)
    if hot_keys is None:
        return save_layout(SessionLayout(log, num_buckets), workspace)
    regular_df, hot_df = (
        lookup(log, hot_keys, SESSION_KEY, how).select(*log.columns)
        for how in ("left_anti", "left_semi")
    )
    order_by = [*SESSION_KEY, *SESSION_ORDER]
    range_partitioned = hot_df.repartitionByRange(*order_by).sortWithinPartitions(
        *order_by
    )
    return save_layout(
        SessionLayout(regular_df, num_buckets, range_partitioned, hot_keys), workspace
    )
