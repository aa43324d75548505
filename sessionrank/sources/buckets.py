"""Bucketed Parquet datasets that avoid a shuffle when grouping by the bucket key.

Spark stores bucketing metadata only in its catalog. Each dataset is registered as an external table just long
enough to write it or plan its scan, so no persistent metastore is required.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sessionrank.sources.filesystem import Location

# Spark uses the same table path for reads and writes, so disable globbing instead of escaping glob characters.
_GLOB_PATHS_OPTION = "__globPaths__"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its data files intact."""
    table_name = f"sessionrank_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketSpec(NamedTuple):
    """Bucketing spec: rows are hashed by ``keys`` into ``count`` files, each sorted by ``keys``, then ``order``."""

    count: int
    keys: Sequence[str]
    order: Sequence[str] = ()

    def write(self, df: DataFrame, folder: Location) -> None:
        writer = df.repartition(self.count, *self.keys).write
        writer = writer.bucketBy(self.count, *self.keys).sortBy(*self.keys, *self.order)
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                path=folder.qualified(),
                **{_GLOB_PATHS_OPTION: "false"},
            )

    def read(self, folder: Location, schema: StructType) -> DataFrame:
        bucket_cols = ", ".join(self.keys)
        sort_cols = ", ".join([*self.keys, *self.order])
        source_ddl = f"({schema.toNullable().toDDL()}) USING parquet OPTIONS ({_GLOB_PATHS_OPTION} false)"
        bucket_ddl = f"CLUSTERED BY ({bucket_cols}) SORTED BY ({sort_cols}) INTO {self.count} BUCKETS"
        with _temporary_table_name(folder.spark) as table_name:
            folder.spark.sql(
                f"CREATE TABLE {table_name} {source_ddl} {bucket_ddl} LOCATION {{path}}",
                path=folder.qualified(),
            )
            return folder.spark.table(table_name)
