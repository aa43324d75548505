"""Tests that a hot key with a third of all rows is spread across tasks, even without adaptive query execution."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, spark_partition_id

from sessionrank.llm.groups import salted_lookup, with_group_aggregates
from sessionrank.session import clone_session

ROWS, TASKS = 30_000, 24


@pytest.fixture(scope="module")
def rows(strained_spark):
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": TASKS,
    }
    return (
        clone_session(strained_spark, settings)
        .range(ROWS)
        .selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    )


def collect_distributed_values(df: DataFrame) -> list:
    table = (
        df.select("id", "value", spark_partition_id().alias("task"))
        .toArrow()
        .sort_by("id")
    )
    assert table["task"].to_pandas().value_counts().max() < 2 * ROWS / TASKS
    return table["value"].to_pylist()


def test_salted_lookup_preserves_rows_and_distributes_hot_key(rows):
    lookup_df = rows.sparkSession.range(0, ROWS, 2).selectExpr(
        "id AS key", "id + 7 AS value"
    )
    expected = [7 if n % 3 == 0 else None if n % 2 else n + 7 for n in range(ROWS)]
    assert (
        collect_distributed_values(salted_lookup(rows, lookup_df, "key", ["id"]))
        == expected
    )


def test_group_aggregates_distribute_hot_key(rows):
    expected = [1 if n % 3 else ROWS // 3 for n in range(ROWS)]
    assert (
        collect_distributed_values(
            with_group_aggregates(rows, ["key"], ["id"], value=count("*"))
        )
        == expected
    )
