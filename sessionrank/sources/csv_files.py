"""CSV readers and writers for event logs and item catalogues, always using an explicit schema."""

import csv
import uuid
from collections.abc import Collection, Sequence
from contextlib import closing
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split_part,
    try_url_decode,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from sessionrank import schemas
from sessionrank.session import run_concurrently, clone_session
from sessionrank.sources.filesystem import DirectoryEntry, Location
from sessionrank.sources.scratch import materialize
from sessionrank.sources.workspace import unique_name

# Standard CSV: quotes are escaped by doubling, backslashes are literal, and whitespace is not trimmed.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[xxx]",
}

# Preserve embedded newlines and distinguish quoted empty strings from nulls. This makes files
# non-splittable (one task each), which works well for folders of part files.
LOSSLESS_OPTIONS = {"multiLine": "true", "nullValue": "\0"}

_SMALL_FILE_BYTES = 2**20
_DISTRIBUTED_READ_THRESHOLD = 32


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or folder of part files, or an empty list if it has no content."""
    source = Location(spark, path)
    for file in (
        [source / name for name in source.names()] if source.is_folder() else [source]
    ):
        with closing(file.lines()) as lines:
            if header := next(csv.reader(lines), None):
                return header
    return []


def read_headers(
    folder: Location, entries: Sequence[DirectoryEntry]
) -> list[list[str]]:
    """Return the CSV header of each of the given entries in ``folder``.

    If there are many small files, they are read in a single Spark job. The remaining headers are
    fetched concurrently with ``read_header``, which reads only the first line.
    """
    spark, headers = folder.spark, {}
    small_paths = [
        (folder / entry.name).literal
        for entry in entries
        if not entry.is_folder and entry.length <= _SMALL_FILE_BYTES
    ]
    if len(small_paths) > _DISTRIBUTED_READ_THRESHOLD:
        first_line = regexp_extract("value", r"\A\ufeff?([^\r\n]*)", 1)
        header_rows = (
            spark.read.text(small_paths, wholetext=True)
            .select(input_path_segment(1), first_line)
            .collect()
        )
        headers = {name: next(csv.reader([line]), []) for name, line in header_rows}
    remaining_names = [entry.name for entry in entries if entry.name not in headers]
    remaining_headers = run_concurrently(
        spark,
        *[
            partial(read_header, spark, (folder / name).path)
            for name in remaining_names
        ],
    )
    headers |= zip(remaining_names, remaining_headers)
    return [headers[entry.name] for entry in entries]


def percent_decode(column: Column) -> Column:
    """Decode a percent-encoded column, preserving plus signs and percent signs that are not valid escapes."""
    escaped = replace(
        regexp_replace(column, "%(?![0-9A-Fa-f]{2})", "%25"), lit("+"), lit("%2B")
    )
    return coalesce(when(column.contains("%"), try_url_decode(escaped)), column)


def input_path_segment(index_from_end: int) -> Column:
    """Return a segment of the row's input file path: 1 for the file name, 2 for its parent folder."""
    return percent_decode(
        split_part("_metadata.file_path", lit("/"), lit(-index_from_end))
    )


def _scan(
    spark: SparkSession,
    paths: Sequence[str],
    fields: Sequence[StructField],
    **options: str,
) -> DataFrame:
    reader = (
        spark.read.schema(StructType(list(fields)))
        .options(**DIALECT, mode="FAILFAST")
        .options(**options)
    )
    return reader.csv([Location(spark, path).literal for path in paths], header=True)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional_cols: Collection[str] = (),
    **options: str,
) -> DataFrame:
    """Read one CSV file or folder with ``read_csv_files``, detecting its header automatically."""
    return read_csv_files(
        spark, [path], read_header(spark, path), schema, optional_cols, **options
    )


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    header: Sequence[str],
    schema: StructType,
    optional_cols: Collection[str] = (),
    corrupt_record_col: str | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files that share a ``header`` in a single scan, matching schema columns by name.

    Extra columns, such as a leading unnamed index, are ignored. Missing ``optional_cols`` are filled with nulls.
    Malformed rows raise an error unless ``corrupt_record_col`` names a column to add for their raw text.
    """
    header = list(header) or schema.names
    missing_cols = [
        name
        for name in schema.names
        if name not in header and name not in optional_cols
    ]
    if missing_cols:
        raise schemas.SchemaError(f"{paths[0]} lacks {', '.join(missing_cols)}")
    fields = [
        (
            schema[name]
            if name in schema.names
            else StructField(f"_c{index}", StringType())
        )
        for index, name in enumerate(header)
    ]
    output_cols = schema.names
    if corrupt_record_col:
        output_cols = [*output_cols, corrupt_record_col]
        fields = [*fields, StructField(corrupt_record_col, StringType())]
        options |= {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": corrupt_record_col,
            "columnPruning": "false",
        }
    df = _scan(spark, paths, fields, **options)
    if header == schema.names:
        return df
    null_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in header
    }
    return df.withColumns(null_cols).select(*output_cols)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read an event log with timestamps in epoch seconds."""
    return read_csv(spark, path, schemas.EVENTS)


def read_items(spark: SparkSession, path: str, nrows: int | None = None) -> DataFrame:
    """Read the item catalogue, optionally limited to the ``nrows`` smallest item IDs for a preview."""
    items_df = read_csv(spark, path, schemas.ITEMS)
    return items_df if nrows is None else items_df.orderBy("item_id").limit(nrows)


def read_prepared_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read a prepared event log. Exports without a validation split may omit ``is_validation`` and ``target``."""
    events_df = read_csv(
        spark,
        path,
        schemas.PREPARED_LOG,
        ("is_validation", "target"),
        **LOSSLESS_OPTIONS,
    )
    return events_df.fillna({"is_validation": False})


def read_wide_items(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide-format catalogue: ``item_id`` and one integer flag column per property in the header."""
    header = read_header(spark, path)
    id_index = header.index("item_id")
    data_types = (
        [StringType()] * id_index
        + [LongType()]
        + [IntegerType()] * (len(header) - id_index - 1)
    )
    fields = [
        StructField(f"_c{index}", data_type)
        for index, data_type in enumerate(data_types)
    ]
    df = _scan(spark, [path], fields, **LOSSLESS_OPTIONS).drop(
        *[field.name for field in fields[:id_index]]
    )
    return df.toDF(*header[id_index:])


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw lines with their file name and line number, so invalid records can be quarantined and traced."""
    lines_df = spark.read.text(Location(spark, folder).literal).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        "value AS raw_line",
    )
    lines_df = materialize(lines_df)
    block_stats_df = lines_df.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    offset_expr = (
        "sum(lines) OVER (PARTITION BY file_name ORDER BY block) - last AS offset"
    )
    with_offsets_df = lines_df.join(
        block_stats_df.selectExpr("file_name", "block", offset_expr),
        ["file_name", "block"],
    )
    return with_offsets_df.selectExpr(
        "file_name", "serial + offset AS line_no", "raw_line"
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a completed write."""
    return (Location(spark, path) / "_SUCCESS").exists()


def publish_output(staging: Location, target: Location) -> None:
    """Move completed output from ``staging`` to ``target``, archiving any existing output under ``_replaced``."""
    if target.exists():
        target.move_to(target.parent / "_replaced" / f"{target.name}-{unique_name()}")
    staging.move_to(target)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files with headers. Existing output is replaced only after the new write completes."""
    target = Location(df.sparkSession, path)
    writer = df.write.options(header=True, **DIALECT)
    if target.exists():
        staging = target.parent / "_drafts" / unique_name()
        writer.csv(staging.path)
        publish_output(staging, target)
    else:
        writer.csv(target.path)


def write_wide_items(wide_df: DataFrame, path: str) -> None:
    """Write a wide-format catalogue from a case-sensitive SparkSession, as column names may differ only in case."""
    view_name = f"wide_{uuid.uuid4().hex}"
    wide_df.toDF(
        *[f"_c{index}" for index in range(len(wide_df.columns))]
    ).createTempView(view_name)
    case_sensitive_df = clone_session(
        wide_df.sparkSession, {"spark.sql.caseSensitive": "true"}
    ).table(view_name)
    wide_df.sparkSession.catalog.dropTempView(view_name)
    write_csv(case_sensitive_df.toDF(*wide_df.columns), path)
