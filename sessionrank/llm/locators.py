"""Identify stored rows by file path and row index.

A locator distinguishes rows that are identical in every column. It also lets a job filter on a few bytes per
document and then re-read only the texts it needs.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
)

from sessionrank.functions.frames import create_local_dataframe
from sessionrank.llm.texts import text_or_empty, make_temp_column_names
from sessionrank.operators.skew import (
    Step,
    broadcast_limit,
    lookup,
    ensure_materialized,
    estimate_input_bytes,
)
from sessionrank.session import run_concurrently
from sessionrank.sources.filesystem import Location
from sessionrank.sources.scratch import materialize, create_scratch_folder

LOCATOR = ["file", "row"]

# Broadcast tables up to this size to avoid shuffling texts, even if the session's broadcast threshold is lower.
_ALWAYS_BROADCAST_BYTES = 2**20
_GROUP = "file_group"


def parquet_location(df: DataFrame) -> Location | None:
    """Return the source file or directory if ``df`` is a plain Parquet scan, otherwise ``None``."""
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    relation = plan.relation()
    root_paths = relation.location().rootPaths()
    is_plain_scan = (
        root_paths.size() == 1
        and relation.options().size() <= 1
        and relation.partitionSchema().isEmpty()
    )
    return (
        Location(df.sparkSession, root_paths.head().toString())
        if is_plain_scan
        else None
    )


def ensure_parquet_scan(docs: DataFrame) -> DataFrame:
    """Return ``docs`` if it is a plain Parquet scan, otherwise a materialized copy, so that its rows have locators."""
    return docs if parquet_location(docs) else materialize(docs)


def _locator(scan: DataFrame) -> tuple[Column, Column]:
    metadata = scan.metadataColumn("_metadata")
    return metadata["file_path"], metadata["row_index"]


def select_with_locators(scan: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text``, ``file`` and ``row`` from a batch or streaming Parquet scan."""
    file_path, row_index = _locator(scan)
    return scan.select(
        "doc_id", text_or_empty(), file_path.alias("file"), row_index.alias("row")
    )


def _group_files(table: DataFrame, file_column: str, share: float) -> list[tuple]:
    """Return sorted ``(file, group)`` pairs. Each group holds at most ``share`` of the rows, or a single file.

    Collects one count per file, which is smaller than the file listing the driver already holds for the scan.
    """
    counts = sorted(table.groupBy(file_column).count().collect())
    max_group_size = share * sum(count for _, count in counts)
    file_groups = []
    group = 0
    group_size = 0
    for file, count in counts:
        if group_size and group_size + count > max_group_size:
            group, group_size = group + 1, 0
        group_size += count
        file_groups.append((file, group))
    return file_groups


def join_without_shuffle(
    df: DataFrame, table: DataFrame, on: Sequence[str], post_join: Step
) -> DataFrame:
    """Left join a scan to ``table`` and apply ``post_join``, avoiding a shuffle of the scan.

    The first join key in ``on`` must be derived from the row's file. If ``table`` is too large to broadcast, it
    is partitioned by file group. Each group is then scanned separately, joined to its partition and written to
    shared scratch storage. A group is shuffled only if its partition is still too large to broadcast.
    """
    spark, table = df.sparkSession, ensure_materialized(table)
    limit = max(broadcast_limit(spark), _ALWAYS_BROADCAST_BYTES)

    def join_part(left: DataFrame, part: DataFrame) -> DataFrame:
        return post_join(
            left.join(
                broadcast(part) if estimate_input_bytes(part) <= limit else part,
                list(on),
                "left",
            )
        )

    if estimate_input_bytes(table) <= limit:
        return join_part(df, table)
    file_groups = _group_files(table, on[0], limit / 2 / estimate_input_bytes(table))
    if not file_groups:
        return post_join(df.join(broadcast(table), list(on), "left"))
    file_groups_df = create_local_dataframe(
        spark, file_groups, table.select(on[0], lit(0).alias(_GROUP)).schema
    )
    parts_dir = create_scratch_folder(spark)
    out_dir = create_scratch_folder(spark)
    lookup(table, file_groups_df, on[0]).repartitionByRange(*on).write.parquet(
        parts_dir.path, "append", _GROUP
    )
    min_keys = {group: file for file, group in reversed(file_groups)}
    bounds = [
        lit(True),
        *[col(on[0]) >= min_keys[group] for group in range(1, len(min_keys))],
        lit(False),
    ]

    def write_group(group: int) -> str:
        part = spark.read.schema(table.schema).parquet(
            (parts_dir / f"{_GROUP}={group}").literal
        )
        join_part(df.where(bounds[group] & ~bounds[group + 1]), part).write.parquet(
            (out_dir / str(group)).path
        )
        return (out_dir / str(group)).literal

    out_paths = run_concurrently(
        spark, *[partial(write_group, group) for group in sorted(min_keys)]
    )
    parts_dir.discard()
    return spark.read.schema(join_part(df, table).schema).parquet(*out_paths)


def build_row_bitmasks(locators: DataFrame) -> DataFrame:
    """Pack locators into 64-bit masks, using one bit per row."""
    bit = expr("shiftleft(1L, int(row % 64))")
    blocks = locators.groupBy("file", shiftright("row", 6).alias("block"))
    return materialize(blocks.agg(bit_or(bit).alias("mask")))


def select_rows(
    df: DataFrame,
    masks: DataFrame,
    include: bool,
    locator: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Keep the rows whose locator is in ``masks``, or all other rows if ``include`` is false. Columns are unchanged.

    ``locator`` defaults to the columns added by ``select_with_locators``.
    """
    file_path, row_index = locator or map(col, LOCATOR)
    file, block, mask, bit = temp_cols = make_temp_column_names(
        df, "file", "block", "mask", "bit"
    )
    keyed = df.withColumns(
        {
            file: file_path,
            block: shiftright(row_index, 6),
            bit: (row_index % 64).cast("int"),
        }
    )

    def filter_by_mask(joined: DataFrame) -> DataFrame:
        return joined.where(
            bit_get(coalesce(mask, lit(0)), col(bit)) == int(include)
        ).drop(*temp_cols)

    return join_without_shuffle(
        keyed, masks.toDF(file, block, mask), [file, block], filter_by_mask
    )


def drop_rows(scan: DataFrame, locators: DataFrame) -> DataFrame:
    """Drop the rows at the given locators from a DataFrame returned by ``ensure_parquet_scan``."""
    return select_rows(scan, build_row_bitmasks(locators), False, _locator(scan))
