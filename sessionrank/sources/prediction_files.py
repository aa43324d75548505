"""Readers and writers for prediction and submission CSVs, including shared folders with one file per scorer."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, when

from sessionrank import schemas
from sessionrank.functions.frames import create_local_dataframe, union_non_null
from sessionrank.sources.csv_files import (
    DIALECT,
    LOSSLESS_OPTIONS,
    input_path_segment,
    publish_output,
    read_csv_files,
    read_header,
    read_headers,
    percent_decode,
    write_csv,
)
from sessionrank.sources.filesystem import DirectoryEntry, Location
from sessionrank.sources.workspace import unique_name


def write_predictions(predictions_df: DataFrame, path: str) -> None:
    """Write the six-column prediction CSV used for blending and evaluation."""
    write_csv(predictions_df.select(*schemas.PREDICTIONS.names), path)


def write_submission(predictions_df: DataFrame, path: str) -> None:
    """Write the five-column submission CSV, which contains ranked items without scores."""
    write_csv(predictions_df.select(*schemas.SUBMISSION.names), path)


def _read_with_shared_header(
    spark: SparkSession,
    paths: Sequence[str],
    header: Sequence[str],
    are_folders: bool,
    keep_unreadable: bool,
) -> DataFrame:
    options = LOSSLESS_OPTIONS if are_folders else {}
    df = read_csv_files(
        spark,
        paths,
        header,
        schemas.PREDICTIONS,
        ["item_probs"],
        schemas.UNREADABLE_ROW,
        **options,
    )
    is_well_formed = isnull(schemas.UNREADABLE_ROW)
    df = df.withColumns(
        {
            name: when(is_well_formed, col(name))
            for name in ("item_recommendations", "item_probs")
        }
    )
    return df if keep_unreadable else df.drop(schemas.UNREADABLE_ROW)


def read_predictions(
    spark: SparkSession, path: str, *, keep_unreadable: bool = False
) -> DataFrame:
    """Read one scorer's predictions. Submission files have no scores, so their ``item_probs`` is null.

    Malformed rows (wrong field count or an invalid numeric key) get null ``item_recommendations`` and
    ``item_probs``. Set ``keep_unreadable`` to include their raw text in a corrupt record column.
    """
    return _read_with_shared_header(
        spark,
        [path],
        read_header(spark, path),
        Location(spark, path).is_folder(),
        keep_unreadable,
    )


def _escape_file_name(file_name: str) -> str:
    """Percent-encode a scorer's file name to prevent hidden files and path traversal."""
    if not file_name:
        raise ValueError("a prediction file needs a name")
    escaped = quote(file_name, safe=" ()")
    return (
        f"%{ord(escaped[0]):02X}{escaped[1:]}"
        if escaped.startswith(("_", "."))
        else escaped
    )


def _list_scorer_entries(root: Location) -> list[DirectoryEntry]:
    entries = root.entries() if root.exists() else []
    return [
        entry for entry in entries if entry.is_folder or entry.name.endswith(".csv")
    ]


def list_prediction_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each scorer's file name to its path, which is either a ``.csv`` file or a folder of part files."""
    root = Location(spark, folder)
    return {
        unquote(entry.name): (root / entry.name).path
        for entry in _list_scorer_entries(root)
    }


def read_prediction_folder(
    spark: SparkSession,
    folder: str,
    exclude: Collection[str] = (),
    *,
    keep_unreadable: bool = False,
) -> DataFrame:
    """Read all scorers' predictions with a ``file_name`` column.

    Headers may differ between files. Files with the same header are read in a single scan.
    """
    root = Location(spark, folder)
    paths_by_format = defaultdict(list)
    entries = [
        entry
        for entry in _list_scorer_entries(root)
        if unquote(entry.name) not in exclude
    ]
    for entry, header in zip(entries, read_headers(root, entries)):
        paths_by_format[tuple(header), entry.is_folder].append((root / entry.name).path)
    dfs = []
    for (header, are_folders), paths in paths_by_format.items():
        file_name_col = percent_decode(
            input_path_segment(2 if are_folders else 1)
        ).alias("file_name")
        dfs.append(
            _read_with_shared_header(
                spark, paths, header, are_folders, keep_unreadable
            ).select(file_name_col, "*")
        )
    return (
        union_non_null(*dfs)
        if dfs
        else create_local_dataframe(spark, [], schemas.MODEL_OUTPUTS)
    )


def write_prediction_folder(
    df: DataFrame, folder: str, files: Collection[str] = ()
) -> None:
    """Write one CSV per ``file_name`` in a single pass. Names in ``files`` with no rows get a header-only CSV."""
    root = Location(df.sparkSession, folder)
    staging = root / "_drafts" / unique_name()
    # Hex-encode file names so that any character round-trips through partition folder names.
    encoded_df = df.withColumn("file_name", concat(lit("x"), F.hex("file_name")))
    encoded_df.write.options(header=True, **DIALECT).partitionBy("file_name").csv(
        staging.path
    )
    partition_by_file = {
        bytes.fromhex(partition.removeprefix("file_name=x")).decode(): partition
        for partition in staging.names()
    }
    for file_name, partition in partition_by_file.items():
        publish_output(staging / partition, root / _escape_file_name(file_name))
    for file_name in set(files) - set(partition_by_file):
        write_csv(
            df.drop("file_name").limit(0), (root / _escape_file_name(file_name)).path
        )
