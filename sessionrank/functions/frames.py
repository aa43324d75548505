"""Helpers for building DataFrames and moving bounded amounts of data between the driver and query plans."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal(value: object, data_type: str) -> Column:
    """Build a single constant of the given SQL type from a list, which may contain lists or dicts."""
    return from_json(lit(json.dumps(value)), data_type)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no Python worker to read."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a DataFrame expected to be small, raising an error instead of truncating if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def evaluate_once(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Catalyst inlines a projected column's expression into every filter that references it, but
    does not inline the output of a generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return input_df.select("*", inline(array(struct(*fields))))


def union_non_null(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, skipping any that are ``None``."""
    return reduce(
        lambda left, right: left.unionByName(right),
        [df for df in dfs if df is not None],
    )


def union_with_source(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test logs with a leading ``source`` column. An id in both refers to two distinct sessions."""
    return train_df.selectExpr("'train' AS source", "*").unionByName(
        test_df.selectExpr("'test' AS source", "*")
    )
