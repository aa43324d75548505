"""SparkSession configuration, the library's two tuning settings, and concurrent action execution."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Sessions or prediction pools above this row count are split into chunks that are processed in parallel.
MAX_GROUP_ROWS = "spark.sessionrank.maxGroupRows"
# Plans that scan at most this many bytes are repartitioned across cores and recomputed instead of materialized.
SMALL_INPUT_BYTES = "spark.sessionrank.smallInputBytes"

_STATE_STORE = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_STORE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
}
# Defaults applied at job startup unless already set on the SparkSession. Without forceOptimizeSkewedJoin,
# Spark skips skew join optimization when a downstream operator can reuse the join's partitioning.
JOB_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **ROCKSDB_STATE_STORE_SETTINGS,
}

_DEFAULT_LIMITS = {MAX_GROUP_ROWS: 200_000, SMALL_INPUT_BYTES: 16 * 2**20}
_MAX_CONCURRENT_ACTIONS = 6
_LOCAL_JVM_OPTIONS = (
    "-Xms2g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m "
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages -XX:+DisplayVMOutputToStderr"
)

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **JOB_DEFAULTS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. These settings do not affect results."""
    builder = SparkSession.builder.appName("sessionrank")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def create_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Create a local-mode SparkSession tuned for data that fits on one machine."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.codegen.cache.maxEntries": 2000,
    }
    return build_session(f"local[{cores}]", {**local_settings, **(settings or {})})


def clone_session(spark: SparkSession, settings: Mapping[str, Any]) -> SparkSession:
    """Clone a SparkSession and apply config overrides without modifying the original."""
    cloned_spark = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        cloned_spark.conf.set(key, value)
    return cloned_spark


def get_limit_setting(spark: SparkSession, key: str) -> int:
    """Return the configured or default value of ``MAX_GROUP_ROWS`` or ``SMALL_INPUT_BYTES``."""
    return int(spark.conf.get(key, str(_DEFAULT_LIMITS[key])))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
