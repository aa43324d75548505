"""Decorator providing the setup and cleanup shared by all jobs."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from sessionrank.session import JOB_DEFAULTS
from sessionrank.sources.scratch import short_lived_scratch

Job = Callable[..., DataFrame]


def job(run: Job) -> Job:
    """Wrap a function that takes ``(spark, data_dir)`` as a job.

    On entry, applies any ``JOB_DEFAULTS`` not already set on the Spark session. On exit, deletes
    the scratch tables that the returned DataFrame does not depend on.
    """

    @wraps(run)
    def wrapper(spark: SparkSession, data_dir: str, **options: object) -> DataFrame:
        for key, value in JOB_DEFAULTS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        with short_lived_scratch() as retain_dependencies:
            return retain_dependencies(run(spark, data_dir, **options))

    return wrapper
