"""Hadoop FileSystem path wrapper for the small sidecar files stored alongside tables."""

from __future__ import annotations

import json
from contextlib import closing
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    spark: SparkSession = field(repr=False)
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """List the names of this directory's immediate children."""
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def stamp(self) -> tuple[str, int, int]:
        """Return the fully qualified path, size and modification time."""
        status = self._files.getFileStatus(self._path)
        return (
            status.getPath().toString(),
            status.getLen(),
            status.getModificationTime(),
        )

    def read_bytes(self, limit: int | None = None) -> bytes:
        """Read the whole file, or at most its first ``limit`` bytes."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )

    def write_bytes(self, content: bytes) -> None:
        """Write a new file, creating parent directories. Fails if the file already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(content)

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_json(self, document: Any) -> None:
        """Write a new file as strict UTF-8 JSON, rejecting NaN and infinite values."""
        self.write_bytes(
            json.dumps(document, ensure_ascii=False, allow_nan=False).encode()
        )

    def read_table(self) -> pa.Table:
        return pq.read_table(pa.BufferReader(self.read_bytes()))

    def write_table(self, table: pa.Table) -> None:
        """Write ``table`` to a new Parquet file."""
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer)
        self.write_bytes(buffer.getvalue().to_pybytes())

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def copy_to(self, target: Location) -> None:
        """Copy the file or directory to ``target``, which must not exist."""
        copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        delete_source = overwrite = False
        path_args = self._files, self._path, target._files, target._path
        copy(*path_args, delete_source, overwrite, self._files.getConf())

    def move_to(self, target: Location) -> bool:
        """Rename to ``target`` unless it already exists. Return whether the move succeeded."""
        return not target.exists() and self._files.rename(self._path, target._path)

    def remove(self) -> None:
        """Delete recursively. Use only on directories that the caller named and created."""
        self._files.delete(self._path, True)
