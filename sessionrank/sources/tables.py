"""Read event logs, item metadata, model predictions and raw CSV lines from a data directory."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sessionrank import __version__, schemas
from sessionrank.functions.frames import union_with_source
from sessionrank.sources.csv_files import read_items, read_lines, read_sessions
from sessionrank.sources.filesystem import Location
from sessionrank.sources.prediction_files import (
    read_prediction_folder,
    write_prediction_folder,
)
from sessionrank.sources.scratch import get_checkpoint_root
from sessionrank.sources.session_layout import LAYOUTS, read_layout
from sessionrank.sources.workspace import Workspace, unique_name

logger = logging.getLogger("sessionrank")

TRAIN = "train_log"
TEST = "test_log"
ITEMS = "item_metadata"
OUTPUTS = "model_outputs"
EVENT_LINES = "event_csv_lines"
ITEM_LINES = "item_csv_lines"

_SCHEMAS = {
    TRAIN: schemas.EVENTS,
    TEST: schemas.EVENTS,
    ITEMS: schemas.ITEMS,
    OUTPUTS: schemas.MODEL_OUTPUTS,
    EVENT_LINES: schemas.DELIVERED_LINES,
    ITEM_LINES: schemas.DELIVERED_LINES,
}

# Fallback CSV sources, used when the data directory has no ``<table>.parquet``.
_CSV_SOURCES = {
    TRAIN: ("train.csv", read_sessions),
    TEST: ("test.csv", read_sessions),
    ITEMS: ("item_metadata.csv", read_items),
    OUTPUTS: ("outputs", read_prediction_folder),
    EVENT_LINES: ("event_deliveries", read_lines),
    ITEM_LINES: ("item_deliveries", read_lines),
}

_TRAINING_TABLES = (TRAIN, ITEMS)
_CURRENT_FIT = "current_fit"


def _short_hash(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]


class Tables:
    """Reads tables from a data directory and resolves workspaces for the jobs that use them."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.folder = Location(spark, data_dir)
        self.work_dir = work_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return a schema-validated table. Event logs are read from their session layout if it is up to date."""
        if name not in self._frames:
            has_layouts = (
                name in (TRAIN, TEST) and (self._work_root() / LAYOUTS).exists()
            )
            layout_df = read_layout(self.layout_folder(name)) if has_layouts else None
            self._frames[name] = (
                self.as_delivered(name) if layout_df is None else layout_df
            )
        return self._frames[name]

    def __contains__(self, name: str) -> bool:
        return any(
            (self.folder / file).exists()
            for file in (f"{name}.parquet", _CSV_SOURCES[name][0])
        )

    def as_delivered(self, name: str) -> DataFrame:
        """Read a table directly from its source files and enforce its schema."""
        source = self._source(name)
        if source.name.endswith(".parquet"):
            df = self.spark.read.parquet(source.literal)
        else:
            df = _CSV_SOURCES[name][1](self.spark, source.path)
        return schemas.enforce_schema(df, _SCHEMAS[name], name)

    def layout_folder(self, name: str) -> Workspace:
        """Return the session layout workspace for the current version of an event log."""
        return self.workspace(LAYOUTS, [name])

    def both_logs(self) -> DataFrame:
        """Union the training and test logs, adding a ``source`` column to distinguish them."""
        return union_with_source(self[TRAIN], self[TEST])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table as a stream of its existing and newly added files."""
        source = self.folder / f"{name}.parquet"
        if not source.exists():
            raise FileNotFoundError(source.path)
        reader = self.spark.readStream.schema(_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(source.stream_pattern())

    def prediction_folder(self, workspace: Workspace) -> str:
        """Return the prediction CSV directory. Parquet input is exported to CSV once per source fingerprint."""
        source = self._source(OUTPUTS)
        if not source.name.endswith(".parquet"):
            return source.path
        export_key = f"exports/{_short_hash(source.fingerprint())}"
        if (folder := workspace.load_document(export_key)) is None:
            folder = f"outputs/{unique_name()}"
            write_prediction_folder(self[OUTPUTS], workspace.path(folder))
            workspace.save_document(export_key, folder)
        return workspace.path(folder)

    def workspace(
        self, job: str, inputs: Sequence[str] = (), settings: object = None
    ) -> Workspace:
        """Return a job's workspace under ``work_dir``, falling back to the shared checkpoint directory.

        The path includes a hash of the settings and the fingerprints of ``inputs``, so a saved stage is
        only reused for the same parameters and the same data.
        """
        folder = self._work_root() / job / self._identity(inputs, settings)
        logger.info("%s works in %s", job, folder)
        return Workspace(self.spark, folder)

    def running_workspace(
        self,
        job: str,
        incremental_inputs: Sequence[str],
        static_inputs: Sequence[str] = (),
        settings: object = None,
    ) -> Workspace:
        """Return the workspace for a job that processes new data as it is added to ``incremental_inputs``.

        With a ``work_dir``, each run resumes from the previous one. Without it there is no stable
        location to resume from, so each version of the input is processed independently.
        """
        return self.workspace(
            job,
            static_inputs if self.work_dir else [*incremental_inputs, *static_inputs],
            settings,
        )

    def fitted(
        self,
        model: str,
        settings: object,
        fit: Callable[[Workspace], object],
        model_dir: str | None,
        refit: bool,
    ) -> Workspace:
        """Return the current model's workspace. Training tables are only needed for the first fit or to ``refit``.

        Model versions are stored in ``model_dir``, falling back to ``work_dir``, and only become current once
        fitting completes. If neither is set, each version of the training tables gets its own model.
        """
        if not (model_dir or self.work_dir):
            store = self.workspace(model, _TRAINING_TABLES, settings)
        else:
            store = Workspace(
                self.spark,
                model_dir or f"{self.work_dir}/{model}/{_short_hash(settings)}",
            )
        current_id = store.load_document(_CURRENT_FIT)
        if (current_id is None or refit) and current_id != (
            target_id := self._identity(_TRAINING_TABLES, settings)
        ):
            fit(store.child(target_id))
            store.save_document(_CURRENT_FIT, current_id := target_id)
        logger.info("%s is saved in %s", model, store.root)
        return store.child(current_id)

    def _work_root(self) -> Location:
        return (
            Location(self.spark, self.work_dir)
            if self.work_dir
            else get_checkpoint_root(self.spark) / "sessionrank"
        )

    def _identity(self, inputs: Sequence[str], settings: object) -> str:
        fingerprints = [(name, self._source(name).fingerprint()) for name in inputs]
        return _short_hash((__version__, self.folder.path, fingerprints, settings))

    def _source(self, name: str) -> Location:
        parquet_path = self.folder / f"{name}.parquet"
        if parquet_path.exists():
            return parquet_path
        if (
            name in _CSV_SOURCES
            and (csv_path := self.folder / _CSV_SOURCES[name][0]).exists()
        ):
            return csv_path
        raise FileNotFoundError(f"{self.folder} has no table {name}")
