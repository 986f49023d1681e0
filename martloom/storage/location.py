"""Path utilities for any file system that Spark can write to."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a `Location.uri`. Unlike `Location`, this works on executors."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, with the scheme and host that Spark would use."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def modification_time(self) -> int:
        """Return when this file, or this directory's list of entries, was last modified."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def names(self) -> list[str]:
        """List entry names, excluding those Spark treats as hidden. Return [] if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read a small text file, returning '' if it does not exist."""
        if not self.exists():
            return ""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _new_subfolder(self, prefix: str) -> Location:
        subdir = self / f"{prefix}-{uuid.uuid4().hex}"
        subdir._file_system.mkdirs(subdir._hadoop_path)
        return subdir

    def subfolder_until_exit(self, prefix: str) -> Location:
        """Create a unique temporary subdirectory that is deleted when the application exits."""
        temp_dir = self._new_subfolder(prefix)
        temp_dir._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    @contextmanager
    def subfolder_until_done(
        self, prefix: str, unless: Callable[[Location], bool] | None = None
    ) -> Iterator[Location]:
        """Yield a unique temporary subdirectory and delete it on context exit, except when `unless` returns True."""
        temp_dir = self._new_subfolder(prefix)
        try:
            yield temp_dir
        finally:
            if not (unless and unless(temp_dir)):
                temp_dir._file_system.delete(temp_dir._hadoop_path, True)
