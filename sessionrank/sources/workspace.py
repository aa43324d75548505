"""Versioned storage for a job's tables, models and reports.

Nothing is overwritten. Each write goes to a new version directory and is only committed once its
marker file exists, so an interrupted job leaves the previous version readable.
"""

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sessionrank.sources.buckets import BucketSpec
from sessionrank.sources.filesystem import Location, OwnFolder

logger = logging.getLogger("sessionrank")

_MARKER = "_table.json"


@dataclass(frozen=True)
class Version:
    """A committed table version and its metadata."""

    number: int
    location: Location
    schema: StructType
    notes: Mapping[str, Any]
    buckets: BucketSpec | None = None

    def read(self) -> DataFrame:
        if self.buckets:
            return self.buckets.read(self.location, self.schema)
        df = self.location.spark.read.schema(self.schema).parquet(self.location.literal)
        return df if df.columns == self.schema.names else df.select(*self.schema.names)


def unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


class Workspace:
    """A directory of named Parquet tables and JSON documents."""

    def __init__(self, spark: SparkSession, root: object):
        self.spark = spark
        self.root = Location(spark, root)
        self._saved: list[tuple[str, int, OwnFolder]] = []

    def child(self, name: str) -> "Workspace":
        return Workspace(self.spark, self.root / name)

    def path(self, name: str) -> str:
        """Return a path inside the workspace for non-table files."""
        return (self.root / name).path

    def versions(
        self, name: str, predicate: Callable[[int], bool] = lambda number: True
    ) -> Iterator[Version]:
        """Yield committed table versions, newest first, opening only those whose number matches ``predicate``."""
        for number, folder in reversed(self._attempts(name)):
            if predicate(number) and (folder / _MARKER).exists():
                marker = json.loads((folder / _MARKER).first_line())
                buckets = marker.get("buckets") and BucketSpec(*marker["buckets"])
                yield Version(
                    number,
                    folder,
                    StructType.fromJson(marker["schema"]),
                    marker["notes"],
                    buckets,
                )

    def has(self, name: str) -> bool:
        return any(self.versions(name))

    def latest(self, name: str) -> Version:
        for version in self.versions(name):
            return version
        raise FileNotFoundError(f"no complete table at {self.root / name}")

    def load(self, name: str) -> DataFrame:
        return self.latest(name).read()

    def save(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        notes: Mapping[str, Any] | None = None,
        number: int | None = None,
    ) -> DataFrame:
        """Write a new table version, optionally partitioned or bucketed, and read it back."""
        if partition_by and buckets:
            raise ValueError("a table is divided either by columns or into buckets")
        if number is None:
            number = (
                max(
                    (existing_number for existing_number, _ in self._attempts(name)),
                    default=0,
                )
                + 1
            )
        folder = (self.root / name).new_folder(f"{number:08d}-{uuid.uuid4().hex[:8]}")
        self._saved.append((name, number, folder))
        version = Version(number, folder, df.schema, notes or {}, buckets)
        if buckets:
            buckets.write(df, folder)
        else:
            df.write.parquet(folder.path, "append", list(partition_by) or None)
        marker = {
            "schema": version.schema.jsonValue(),
            "notes": version.notes,
            "buckets": buckets,
        }
        (folder / _MARKER).write_line(json.dumps(marker))
        return version.read()

    def release(self, name: str, version_numbers: range) -> None:
        """Delete the given versions of a table, but only those written by this instance."""
        for entry in [
            entry
            for entry in self._saved
            if entry[0] == name and entry[1] in version_numbers
        ]:
            self._saved.remove(entry)
            entry[2].discard(_MARKER)

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        *,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Load a table if it has a committed version; otherwise build and save it."""
        for version in self.versions(name):
            logger.info("reusing %s", version.location)
            return version.read()
        return self.save(name, build(), partition_by=partition_by)

    def save_document(self, name: str, content: Any) -> None:
        """Write a new version of a small JSON document, such as a network's weights."""
        folder = self.root / name
        (
            folder / f"{len(folder.names()) + 1:08d}-{uuid.uuid4().hex[:8]}.json"
        ).write_line(json.dumps(content))

    def load_document(self, name: str) -> Any:
        """Return the latest version of a document, or ``None`` if it does not exist."""
        versions = self._attempts(name)
        return json.loads(versions[-1][1].first_line()) if versions else None

    def report(self, name: str, metrics: Any) -> None:
        """Log metrics and save them as the document ``reports/<name>``."""
        logger.info("%s: %s", name, metrics)
        self.save_document(f"reports/{name}", metrics)

    def _attempts(self, name: str) -> list[tuple[int, Location]]:
        table_dir = self.root / name
        return [
            (int(attempt.partition("-")[0]), table_dir / attempt)
            for attempt in table_dir.names()
        ]
