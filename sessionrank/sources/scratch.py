"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sessionrank.sources.filesystem import Location, OwnFolder


class _ScratchRegistry:
    """Registry of scratch folders created by this process. Pickles as empty when captured in a task closure."""

    def __init__(self) -> None:
        self.local_root_by_application: dict[str, str] = {}
        self.scratch_by_application: dict[str, str] = {}
        self.folder_by_table: WeakKeyDictionary[DataFrame, OwnFolder] = (
            WeakKeyDictionary()
        )
        self.in_block: ContextVar[list[OwnFolder]] = ContextVar("in_block")

    def __reduce__(self) -> tuple:
        return _ScratchRegistry, ()


_scratch_registry = _ScratchRegistry()


def get_checkpoint_root(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local master may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if sc.applicationId not in _scratch_registry.local_root_by_application:
        _scratch_registry.local_root_by_application.setdefault(
            sc.applicationId, tempfile.mkdtemp(prefix="sessionrank-")
        )
    return Location(
        spark, _scratch_registry.local_root_by_application[sc.applicationId]
    )


def create_scratch_folder(spark: SparkSession) -> OwnFolder:
    """Create an empty shared folder, deleted when the enclosing ``short_lived_scratch`` or the application exits."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_registry.scratch_by_application:
        _scratch_registry.scratch_by_application.setdefault(
            app_id, get_checkpoint_root(spark).new_temporary_folder().path
        )
    folder = Location(
        spark, _scratch_registry.scratch_by_application[app_id]
    ).new_temporary_folder()
    _scratch_registry.in_block.get([]).append(folder)
    return folder


def _get_input_folder_names(df: DataFrame) -> set[str]:
    """Return every path segment of the root paths that a DataFrame scans."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    relations = [
        node.relation() for node in nodes if node.nodeName() == "LogicalRelation"
    ]
    file_relations = [
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    ]
    return {
        name
        for relation in file_relations
        for name in relation.location().rootPaths().mkString("/").split("/")
    }


@contextmanager
def short_lived_scratch() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete scratch folders created within this context on exit.

    Yields a function that retains a DataFrame's scratch inputs by moving them to the enclosing scope,
    and returns the DataFrame unchanged.
    """
    outer_folders = _scratch_registry.in_block.get([])
    scoped_folders = []

    def retain_inputs(df: DataFrame) -> DataFrame:
        input_names = _get_input_folder_names(df) if scoped_folders else ()
        outer_folders.extend(
            folder for folder in scoped_folders if folder.name in input_names
        )
        scoped_folders[:] = [
            folder for folder in scoped_folders if folder.name not in input_names
        ]
        return df

    token = _scratch_registry.in_block.set(scoped_folders)
    try:
        yield retain_inputs
    finally:
        _scratch_registry.in_block.reset(token)
        for folder in scoped_folders:
            folder.discard()


def materialize(
    df: DataFrame,
    read_schema: StructType | None = None,
    session: SparkSession | None = None,
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, by default with the same schema and SparkSession.

    Besides truncating lineage, the Parquet copy enables downstream column pruning and gives the optimizer
    accurate size statistics.
    """
    spark = session or df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.parquet(folder.path, mode="append")
    materialized_df = spark.read.schema(read_schema or df.schema).parquet(
        folder.literal
    )
    _scratch_registry.folder_by_table[materialized_df] = folder
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by ``materialize``. It must not be read afterwards."""
    _scratch_registry.folder_by_table.pop(materialized_df).discard()
