"""Path utilities for any Hadoop-compatible file system configured in Spark."""

import uuid
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple
from urllib.parse import quote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def escape_path_segment(key: str | int) -> str:
    """Percent-encode a data or command-line key as a single path segment, including slashes, colons and dots."""
    return quote(str(key), safe="").replace(".", "%2E")


class FileInfo(NamedTuple):
    """File metadata. `uri` matches the format of Spark's `_metadata.file_path`."""

    path: str
    uri: str
    modified_ms: int
    n_bytes: int


class Location:
    """A path to a file or directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files(self) -> list[FileInfo]:
        """List the non-hidden files matching this path or glob, expanding directories non-recursively."""
        file_infos = []
        for match in self._file_system.globStatus(self._hadoop_path) or ():
            for status in (
                self._file_system.listStatus(match.getPath())
                if match.isDirectory()
                else [match]
            ):
                path = status.getPath().toString()
                if not path.rpartition("/")[2].startswith(("_", ".")):
                    uri = Location(self.spark, path)._hadoop_path.toUri().toString()
                    file_infos.append(
                        FileInfo(
                            path, uri, status.getModificationTime(), status.getLen()
                        )
                    )
        return sorted(file_infos)

    def first_line(self) -> str | None:
        """Read the first line of a text file, decompressing based on its extension. Return None if it is empty."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._file_system.getConf())
        codec = codec_factory.getCodec(self._hadoop_path)
        stream = self._file_system.open(self._hadoop_path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            return self._java("java.io.BufferedReader")(reader).readLine()
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        self.publish(lambda staging: staging._write_bytes(text.encode()))

    def publish(self, write_fn: Callable[["Location"], None]) -> None:
        """Call `write_fn` on a hidden sibling staging path, then rename it to this location, which must not exist.

        Readers never see partial output, and the staging path is deleted on failure.
        """
        staging = (
            Location(self.spark, self._hadoop_path.getParent().toString())
            / f"_staging-{uuid.uuid4().hex}"
        )
        try:
            write_fn(staging)
            staging.move_to(self)
        except BaseException:
            self._file_system.delete(staging._hadoop_path, True)
            raise

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
