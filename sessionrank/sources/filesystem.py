"""Storage-agnostic file and metadata operations using Hadoop's ``FileSystem`` API."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession

# Extracts the name, directory flag, length and modification time from Hadoop's ``FileStatus.toString()``.
_FILE_STATUS_PATTERN = re.compile(
    r"/([^/]*); isDirectory=(true|false)(?:; length=(\d+))?.*?; modification_time=(\d+)",
    re.DOTALL,
)


class DirectoryEntry(NamedTuple):
    """Metadata for one file or folder in a directory listing."""

    name: str
    is_folder: bool
    length: int
    modified: int


class Location:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark, self.path.rpartition("/")[0] if "/" in self.path else "."
        )

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, so Spark readers treat it literally."""
        return "".join(
            f"\\{char}" if char in "\\*?[]{}" else char for char in self.path
        )

    def stream_pattern(self) -> str:
        """Return a path for the streaming file source: the escaped folder path, or a glob matching a single file."""
        return (
            self.literal
            if self.is_folder()
            else f"{self.parent.literal}/{{{self.literal.rpartition('/')[2]}}}"
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding hidden entries as Spark does."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        # Fetch the listing as a single string to avoid a Py4J round trip per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        names = [child.rpartition("/")[2] for child in listing.split("\0") if child]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def entries(self) -> list[DirectoryEntry]:
        """Return non-hidden entries sorted by name, using one listing call. For a file, return its own entry."""
        fs, path = self._resolve()
        listing = (
            self._java("scala.Predef")
            .genericWrapArray(fs.listStatus(path))
            .mkString("\0")
        )
        statuses = [
            _FILE_STATUS_PATTERN.search(status).groups()
            for status in listing.split("\0")
            if status
        ]
        entries = [
            DirectoryEntry(name, is_dir == "true", int(length or 0), int(mtime))
            for name, is_dir, length, mtime in statuses
        ]
        return sorted(
            entry for entry in entries if not entry.name.startswith(("_", "."))
        )

    def fingerprint(self) -> str:
        """Recursively hash the name, length and modification time of every non-hidden file at this path."""
        entry_signatures = [
            (name, (self / name).fingerprint() if is_folder else f"{length} {modified}")
            for name, is_folder, length, modified in self.entries()
        ]
        return hashlib.sha256(repr(entry_signatures).encode()).hexdigest()

    def lines(self) -> Iterator[str]:
        """Yield the lines of a UTF-8 file, decompressing based on its extension. Use only for headers and markers."""
        fs, path = self._resolve()
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(fs.getConf()).getCodec(path)
        stream = fs.open(path)
        try:
            decompressed_stream = (
                stream if codec is None else codec.createInputStream(stream)
            )
            stream_reader = self._java("java.io.InputStreamReader")(
                decompressed_stream, "UTF-8"
            )
            reader = self._java("java.io.BufferedReader")(stream_reader)
            while (line := reader.readLine()) is not None:
                yield line.removeprefix("\ufeff") + "\n"
        finally:
            stream.close()

    def first_line(self) -> str:
        with closing(self.lines()) as lines:
            return next(lines)

    def write_line(self, line: str) -> None:
        """Atomically create a single-line file by writing a temporary file and renaming it."""
        temp_file = self.parent / f".{self.name}.draft"
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        fs, path = self._resolve()
        destination = target._resolve()[1]
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(path, destination):
            raise OSError(f"could not move {self} to {target}")

    def new_folder(self, name: str) -> "OwnFolder":
        """Create a subfolder, raising ``OSError`` if it already exists."""
        folder = OwnFolder(self.spark, self / name)
        fs, path = folder._resolve()
        if fs.exists(path) or not fs.mkdirs(path):
            raise OSError(f"could not create {folder}")
        return folder

    def new_temporary_folder(self) -> "OwnFolder":
        """Create a uniquely named subfolder and register it for deletion on application exit."""
        folder = self.new_folder(f"scratch-{uuid.uuid4().hex}")
        fs, path = folder._resolve()
        fs.deleteOnExit(path)
        return folder

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnFolder(Location):
    """A folder created by the current run via ``new_folder``. The library never deletes any other path."""

    def discard(self, marker: str | None = None) -> None:
        """Recursively delete the folder, removing its completion ``marker`` file first if one is given."""
        fs, path = self._resolve()
        if marker:
            fs.delete((self / marker)._resolve()[1], False)
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)
