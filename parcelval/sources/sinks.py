"""Parquet tables with atomic commits, so an interrupted job never exposes a partial write."""

import math
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from parcelval.errors import NoPublishedVersionError
from parcelval.operators.joins import fetch_by_keys
from parcelval.operators.partitions import estimate_size_bytes
from parcelval.sources.location import Location
from parcelval.sources.publication import VersionedOutput, Version
from parcelval.sources.tables import create_local_dataframe
from parcelval.sources.workspace import new_scratch_dir, short_lived_scratch, write_rows

# Seconds that a running writer retains superseded files so that active readers can finish.
RETENTION_SETTING = "spark.parcelval.retentionSeconds"
_DEFAULT_RETENTION = "21600"
# Number of similarly sized parts that triggers compaction.
_PARTS_PER_MERGE = 8
# In a keyed table, the version number that wrote each row.
_PART_VERSION_COLUMN = "_written_in"


class VersionedTable:
    """A table in which each version is a list of Parquet directories (parts), oldest first.

    Small parts are compacted on write, so the part count grows logarithmically with the number of
    commits. Parts are sorted by the ``sorted_by`` columns, which enables Parquet data skipping for
    filters on those columns.
    """

    # Parts of at least this size are excluded from compaction.
    _FINAL_BYTES: float = 2**30

    def __init__(self, root: Location, sorted_by: Sequence[str] = ()):
        self.root = root
        self._sorted_by = sorted_by
        self._versions = VersionedOutput(root)
        self._last_listed: dict[str, float] = {}

    def version(self) -> int:
        """Return the number of commits, or 0 if the table does not exist yet."""
        return self._versions.latest().number

    def read(self) -> DataFrame:
        """Return a snapshot of the latest version.

        Later commits are not visible in the snapshot. It stays readable for at least
        ``spark.parcelval.retentionSeconds``, after which a running writer may delete its files.
        """
        metadata = self._versions.latest().note
        if "parts" not in metadata:
            raise NoPublishedVersionError("table", self.root.path)
        return _drop_superseded_rows(
            self._read(metadata, metadata["parts"]), metadata
        ).drop(_PART_VERSION_COLUMN)

    def _read(self, metadata: dict, parts: Sequence[dict]) -> DataFrame:
        paths = [(self.root / part["folder"]).path for part in parts]
        if not paths:
            return create_local_dataframe(self.root.spark, [], metadata["columns"])
        return self.root.spark.read.schema(metadata["columns"]).parquet(*paths)

    def _write(self, rows: DataFrame) -> dict:
        folder = self._versions.draft()
        sorted_df = (
            rows.sortWithinPartitions(*self._sorted_by) if self._sorted_by else rows
        )
        sorted_df.write.parquet(folder.path)
        return self._own_part(folder, rows.schema.toDDL())

    def _own_part(self, folder: Location, columns: str) -> dict:
        self._last_listed[folder.name] = time.monotonic()
        part = {"folder": folder.name}
        return part | {
            "bytes": estimate_size_bytes(self._read({"columns": columns}, [part]))
        }

    def _compacted(self, metadata: dict, parts: list[dict]) -> list[dict]:
        """Compact trailing parts, from the oldest one no larger than its successors combined."""
        for start in range(len(parts) - _PARTS_PER_MERGE + 1):
            oldest_size, *newer_sizes = (part["bytes"] for part in parts[start:])
            if (
                oldest_size <= sum(newer_sizes)
                and max(oldest_size, *newer_sizes) < self._FINAL_BYTES
            ):
                rows = _drop_superseded_rows(
                    self._read(metadata, parts[start:]), metadata
                )
                if self._sorted_by:
                    return [
                        *parts[:start],
                        self._write(rows.repartitionByRange(*self._sorted_by)),
                    ]
                return [*parts[:start], self._write(rows.hint("rebalance"))]
        return parts

    def _expire(self, previous: Version, metadata: dict) -> None:
        """Delete parts written by this instance once unreferenced beyond the retention period.

        This keeps a stream from filling the disk. Parts from earlier runs are never deleted.
        """
        retention = float(
            self.root.spark.conf.get(RETENTION_SETTING, _DEFAULT_RETENTION)
        )
        referenced = {
            part["folder"]
            for part in [*previous.note.get("parts", []), *metadata["parts"]]
        }
        now = time.monotonic()
        for folder, last_referenced in list(self._last_listed.items()):
            if folder in referenced:
                self._last_listed[folder] = now
            elif now - last_referenced > retention:
                (self.root / folder).remove()
                del self._last_listed[folder]


class Table(VersionedTable):
    """A table that supports full overwrites and batch appends."""

    def replace(self, rows: DataFrame, **facts) -> DataFrame:
        """Overwrite the table with ``rows``, store ``facts`` as metadata, and read it back."""
        metadata = {
            "columns": rows.schema.toDDL(),
            "parts": [self._write(rows)],
            "facts": facts,
        }
        previous = self._versions.latest()
        self._versions.commit(metadata)
        self._expire(previous, metadata)
        return self._read(metadata, metadata["parts"])

    def facts(self) -> dict:
        """Return the custom metadata stored with the latest version."""
        return self._versions.latest().note.get("facts", {})

    def append(self, rows: DataFrame, batch: int) -> DataFrame:
        """Append a batch and read it back. Reusing the last batch ID overwrites that batch."""
        return self._add(self._write(rows), rows.schema.toDDL(), batch)

    def append_written(self, folder: Location, columns: str, batch: int) -> DataFrame:
        """Like ``append``, but move Parquet files the caller has just written into the table."""
        target = self._versions.draft()
        self.root.make_folder()
        folder.make_folder()
        if not folder.move_to(target):
            raise OSError(f"Cannot move {folder.path} to {target.path}")
        return self._add(self._own_part(target, columns), columns, batch)

    def _add(self, part: dict, columns: str, batch: int) -> DataFrame:
        previous = self._versions.latest()
        retained_parts = [
            p for p in previous.note.get("parts", []) if p.get("batch") != batch
        ]
        parts = [
            *self._compacted(previous.note, retained_parts),
            part | {"batch": batch},
        ]
        metadata = {"columns": columns, "parts": parts}
        self._versions.commit(metadata, after=previous)
        self._expire(previous, metadata)
        return self._read(metadata, [part])


class KeyedTable(VersionedTable):
    """A merge-on-read table in which the few rows sharing a ``key`` are replaced together.

    Each commit writes only the affected keys as a new part, and readers resolve each key from the
    latest part that contains it. ``merge`` also reads the ranges containing those keys.
    """

    _FINAL_BYTES = math.inf

    def __init__(self, root: Location, key: str):
        super().__init__(root, sorted_by=[key])
        self._key = key

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` if it does not exist."""
        previous = self._versions.latest()
        if not previous.number:
            self._put(rows, previous)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``rows``, replacing any existing rows that match on ``keys``."""
        if list(keys) == [self._key]:
            self._put(rows, self._versions.latest())
        else:
            self.merge(
                rows,
                lambda old, new: old.join(new, list(keys), "anti").unionByName(new),
            )

    def merge(
        self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Replace the existing rows for the keys in ``rows`` with ``combine(existing, rows)``.

        ``rows`` must match the table's schema. If the table is new, they are written unchanged.
        """
        previous = self._versions.latest()
        if not previous.number:
            self._put(rows, previous)
            return
        with short_lived_scratch():
            # Write instead of caching: a stateful micro-batch must be computed only once.
            rows = write_rows(rows, new_scratch_dir(self.root.spark))
            table_df = self._read(previous.note, previous.note["parts"])
            matched_df = fetch_by_keys(table_df, rows.select(self._key), self._key)
            existing_df = _drop_superseded_rows(matched_df, previous.note).select(
                *rows.columns
            )
            self._put(combine(existing_df, rows).select(*rows.columns), previous)

    def _put(self, rows: DataFrame, previous: Version) -> None:
        versioned_df = rows.withColumn(
            _PART_VERSION_COLUMN, lit(previous.number + 1).cast("long")
        )
        parts = [
            *self._compacted(previous.note, previous.note.get("parts", [])),
            self._write(versioned_df),
        ]
        metadata = {
            "columns": versioned_df.schema.toDDL(),
            "key": self._key,
            "parts": parts,
        }
        self._versions.commit(metadata, after=previous)
        self._expire(previous, metadata)


def _drop_superseded_rows(rows: DataFrame, metadata: dict) -> DataFrame:
    """For a keyed table, keep only the rows from the latest version of each key."""
    if "key" not in metadata or len(metadata["parts"]) < 2:
        return rows
    is_latest = col(_PART_VERSION_COLUMN) == F.max(_PART_VERSION_COLUMN).over(
        Window.partitionBy(metadata["key"])
    )
    return rows.withColumn("_is_last", is_latest).where("_is_last").drop("_is_last")
