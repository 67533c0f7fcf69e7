"""File and folder operations on shared cluster storage, using the Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from os import PathLike

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from rowferry.errors import OutputExists


class HadoopPath:
    """A file or folder at any location that Spark can read, such as ``hdfs://`` or ``file:``."""

    def __init__(self, spark: SparkSession, file_system: JavaObject, path: JavaObject):
        self.spark = spark
        self._fs = file_system
        self._path = path

    @classmethod
    def at(cls, spark: SparkSession, location: Location) -> HadoopPath:
        """Resolve a location against the session's default file system."""
        if isinstance(location, HadoopPath):
            return location
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(spark, file_system, file_system.makeQualified(path))

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return self._beside(self._path.suffix(f"/{name}"))

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers treat it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(self))

    @property
    def uri(self) -> str:
        """The location with spaces and other special characters percent-encoded."""
        return self._path.toUri().toASCIIString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> HadoopPath:
        return self._beside(self._path.getParent())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        if not self.exists():
            self._fs.mkdirs(self._path)

    def listing(self) -> dict[str, int]:
        """Return each entry's size by name, or an empty dict if this folder does not exist."""
        if not self.exists():
            return {}
        entries = self._fs.listStatus(self._path)
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def read_text(self) -> str:
        """Read the contents of a small metadata file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small metadata file."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, destination: HadoopPath) -> None:
        """Rename this file or folder, failing if the destination already exists."""
        if destination.exists():
            raise FileExistsError(str(destination))
        destination.parent.make_folder()
        if not self._fs.rename(self._path, destination._path):
            raise OSError(f"Could not move {self} to {destination}")

    @contextmanager
    def temporary_child(self, prefix: str = "_staging") -> Iterator[HadoopPath]:
        """Yield a uniquely named subfolder that is deleted on exit unless it has been moved.

        With the default prefix, Spark skips the folder when it reads the parent.
        """
        temp_folder = TempFolder(self, prefix)
        try:
            yield temp_folder
        finally:
            temp_folder.remove()

    def _beside(self, path: JavaObject) -> HadoopPath:
        return HadoopPath(self.spark, self._fs, path)


class TempFolder(HadoopPath):
    """A temporary folder with a generated name. This is the only path type that can be deleted."""

    def __init__(self, parent: HadoopPath, prefix: str):
        path = parent._path.suffix(f"/{prefix}-{uuid.uuid4().hex}")
        super().__init__(parent.spark, parent._fs, path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)


Location = str | PathLike | HadoopPath


def create_output_folder(spark: SparkSession, location: Location) -> HadoopPath:
    """Create a job's output folder, failing if it exists to avoid mixing with earlier output."""
    folder = HadoopPath.at(spark, location)
    if folder.exists():
        raise OutputExists(f"{folder} already exists")
    folder.make_folder()
    return folder


def is_hidden(name: str) -> bool:
    """Return whether a name denotes a hidden (metadata) file by Spark's convention."""
    return name.startswith(("_", "."))
