"""Crash-safe outputs: snapshot tables, append-only logs and JSON documents.

All outputs are plain Parquet or text files. Existing output is never overwritten or deleted. Each output assumes a
single writer at a time.
"""

import json
from collections.abc import Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from staycast.functions.sql import quote
from staycast.runtime import create_local_df
from staycast.sources.locations import Location, escape_path_segment

_COMMIT_MARKER = "_schema.json"


class SnapshotTable:
    """A table that is atomically replaced with a full snapshot on each write.

    Each write goes to a new version directory and finishes by adding its schema as a commit marker. Readers use the
    latest committed version, so they see either the old snapshot or the new one, never a mix.
    """

    def __init__(self, location: Location) -> None:
        self.location = location

    def exists(self) -> bool:
        return self._newest() is not None

    def current(self) -> Location:
        """Return the directory of the latest committed version."""
        version = self._newest()
        if version is None:
            raise FileNotFoundError(f"{self.location.path} has not been written yet")
        return version

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        version = self.location / f"{_next_version_name(self.location)}.{file_format}"
        df.write.save(version.path, file_format, partitionBy=list(partition_by) or None)
        (version / _COMMIT_MARKER).write_text(df.schema.json())

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot. Pass `columns` to exclude names that collide in a case-insensitive session."""
        version = self.current()
        schema = StructType.fromJson(json.loads((version / _COMMIT_MARKER).read_text()))
        if columns is not None:
            schema = StructType([schema[name] for name in columns])
        file_format = version.path.rpartition(".")[2]
        return self.location.spark.read.load(
            version.path, file_format, schema
        ).selectExpr(*map(quote, schema.names))

    def _newest(self) -> Location | None:
        versions = (self.location / name for name in reversed(self.location.names()))
        return next(
            (version for version in versions if (version / _COMMIT_MARKER).exists()),
            None,
        )


class LogTable:
    """An append-only table with one partition per entry key.

    Appends are atomic and idempotent: appending under an existing key is a no-op, so a retried job or a replayed
    micro-batch does not create duplicate rows.
    """

    def __init__(self, location: Location, key_name: str = "entry") -> None:
        self.location = location
        self.key_name = key_name

    def keys(self) -> list[str]:
        return [
            unquote(name.removeprefix(f"{self.key_name}="))
            for name in self.location.names()
        ]

    def entry(self, key: str | int) -> Location:
        return self.location / f"{self.key_name}={escape_path_segment(key)}"

    def append(self, key: str | int, df: DataFrame) -> None:
        partition = self.entry(key)
        if not partition.exists():
            partition.publish(lambda staging: df.write.parquet(staging.path))

    def read(
        self, key: str | int | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read all partitions, or only the one for `key`. Pass `schema` to allow reading an empty log."""
        spark = self.location.spark
        if schema and not self.location.exists():
            return create_local_df(spark, [], schema)
        source = self.location if key is None else self.entry(key)
        return spark.read.load(source.path, "parquet", schema, recursiveFileLookup=True)


class JsonDocument:
    """A JSON object updated by multiple jobs, with each version stored as a numbered file.

    Members that grow with the data are referenced by name only. Spark writes their content as JSON `parts` alongside
    the version files.
    """

    def __init__(self, location: Location) -> None:
        self.location = location

    def read(self) -> dict[str, Any]:
        """Return the latest version, or an empty dict if nothing has been written yet."""
        versions = _list_version_names(self.location)
        return (
            json.loads((self.location / versions[-1]).read_text()) if versions else {}
        )

    def merge(self, members: Mapping[str, Any]) -> None:
        """Upsert the given top-level members, leaving the others unchanged."""
        text = json.dumps({**self.read(), **members}, indent=2, ensure_ascii=False)
        (self.location / f"{_next_version_name(self.location)}.json").write_text(text)

    def parts(self, member_name: str) -> SnapshotTable:
        return SnapshotTable(self.location / "parts" / escape_path_segment(member_name))


def _next_version_name(directory: Location) -> str:
    """Return the next version number in `directory`, zero-padded so it sorts after existing versions."""
    version_numbers = (
        int(name.partition(".")[0]) for name in _list_version_names(directory)
    )
    return f"{max(version_numbers, default=0) + 1:08d}"


def _list_version_names(directory: Location) -> list[str]:
    return [name for name in directory.names() if name.partition(".")[0].isdigit()]
