"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

All numbers are little-endian. A ``.records`` file is a sequence of frames::

    uint64 length | uint32 masked CRC-32 of length | payload | uint32 masked CRC-32 of payload
    payload: int64 doc_id | uint8 1 if doc_id is not null | uint8 bytes per token id | token ids

The matching ``.index`` file has two uint64 values per frame: offset and size. A Parquet manifest
lists the shards in order. Each task attempt writes to unique file names, and only attempts that
Spark accepts reach the manifest, so readers never see partial output from a lost executor.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from parcelval.llm.arrays import to_binary_array, lengths_to_offsets, slice_by_budget
from parcelval.llm.frames import stored, with_prefix_sum
from parcelval.llm.tokens import Vocabulary
from parcelval.operators.partitions import get_shuffle_partition_count
from parcelval.sources.location import Location
from parcelval.sources.publication import VersionedOutput

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER_BYTES = _LENGTH_BYTES + _CHECKSUM_BYTES
_DOCUMENT_HEADER_FORMAT = "<q?B"
# Standard CRC masking constant, as used by TFRecord and LevelDB.
_MASK_DELTA = 0xA282EAD8
_READ_BYTES = 4 * 2**20
_RECORD_DDL = "doc_id long, n_tokens long, ids binary"


class CorruptRecordError(ValueError):
    """Raised when a frame fails checksum validation or an index does not match its shard."""


def masked_checksum(data: bytes) -> bytes:
    """Return a CRC-32, rotated and offset to stay reliable on data with embedded checksums."""
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def encode_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one document as a binary record."""
    payload = (
        struct.pack(
            _DOCUMENT_HEADER_FORMAT, doc_id or 0, doc_id is not None, ids.itemsize
        )
        + ids.tobytes()
    )
    length = struct.pack("<Q", len(payload))
    return length + masked_checksum(length) + payload + masked_checksum(payload)


def decode_record(record: bytes, origin: str) -> tuple[int | None, np.ndarray]:
    """Validate a record's length and both checksums, and return its document id and token ids."""
    payload = record[_HEADER_BYTES:-_CHECKSUM_BYTES]
    length = struct.pack("<Q", len(payload))
    if record[:_HEADER_BYTES] != length + masked_checksum(length):
        raise CorruptRecordError(f"Wrong length in {origin}")
    if record[-_CHECKSUM_BYTES:] != masked_checksum(payload):
        raise CorruptRecordError(f"Wrong checksum in {origin}")
    doc_id, has_id, width = struct.unpack_from(_DOCUMENT_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_DOCUMENT_HEADER_FORMAT)
    )
    return doc_id if has_id else None, ids


class TokenRecords:
    """A published version of a tokenized corpus. Tasks access its files through PyArrow."""

    def __init__(self, folder: Location):
        self.folder = folder

    @classmethod
    def current(cls, spark: SparkSession, out: str) -> "TokenRecords":
        """Return the latest version published to ``out``."""
        return cls(VersionedOutput(Location(spark, out)).current())

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        vocabulary: Vocabulary,
        out: str,
        shard_bytes: int = 2**28,
    ) -> "TokenRecords":
        """Atomically publish one record per row, in ascending ``doc_id`` order.

        A record holds the token ids of the full text plus the end token; null text is treated as
        empty. A shard is closed after the record that brings it to ``shard_bytes`` or more. Null
        ids sort first. Rows with duplicate ids are all kept, ordered by a hash of their text. Other
        columns are ignored, and empty input produces a manifest with no shards.
        """
        keyed = documents.select(
            col("doc_id").cast("long"),
            xxhash64("text").alias("content"),
            # Salt the range key so identical rows can span partitions. Their order is irrelevant.
            spark_partition_id().alias("origin"),
            "text",
        )
        ordered = keyed.repartitionByRange("doc_id", "content", "origin")
        ordered = ordered.sortWithinPartitions("doc_id", "content").select(
            "doc_id", "text"
        )

        def write_version(folder: Location) -> None:
            folder.make_folder()
            uri = _folder_uri(folder)
            shards = ordered.mapInArrow(
                lambda batches: _write_shards(batches, vocabulary, uri, shard_bytes),
                "name string, n_records long, n_tokens long",
            )
            manifest = with_prefix_sum(stored(shards), "n_tokens", ["name"])
            manifest.withColumnRenamed("before", "start").write.parquet(
                (folder / "manifest").path
            )

        return cls(
            VersionedOutput(Location(documents.sparkSession, out)).publish(
                write_version
            )
        )

    def manifest(self) -> DataFrame:
        """Read each shard's ``name`` (the sort key), ``n_records``, ``n_tokens`` and ``start``."""
        return self.folder.spark.read.parquet((self.folder / "manifest").path)

    def read(self) -> DataFrame:
        """Read all records: ``doc_id``, ``n_tokens``, ``ids`` and ``start`` (global token offset).

        ``ids`` are little-endian uint32. A corrupt file fails the job with an error that names it.
        """
        uri = _folder_uri(self.folder)
        return self._shards().mapInArrow(
            lambda batches: _scan_shards(batches, uri), f"{_RECORD_DDL}, start long"
        )

    def read_shuffled(self, seed: int) -> DataFrame:
        """Read all records in ascending order of ``draw``, a pseudorandom key based on ``seed``.

        Only index entries are shuffled; each record is then fetched by offset.
        """
        uri = _folder_uri(self.folder)
        entries = self._shards().mapInArrow(
            lambda batches: _list_index_entries(batches, uri),
            "name string, offset long, size long, start long",
        )
        keyed = entries.withColumn("draw", xxhash64(lit(seed), "start", "offset"))
        ordered = keyed.repartitionByRange(
            get_shuffle_partition_count(self.folder.spark), "draw"
        )
        return ordered.sortWithinPartitions("draw").mapInArrow(
            lambda batches: _fetch_records(batches, uri), f"{_RECORD_DDL}, draw long"
        )

    def _shards(self) -> DataFrame:
        return self.manifest().repartition(
            get_shuffle_partition_count(self.folder.spark)
        )


def _folder_uri(folder: Location) -> str:
    return quote(folder.stamp()[0], safe=":/@")


def _write_shards(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    uri: str,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    documents = chain.from_iterable(
        zip(batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))
        for batch, ids, offsets in vocabulary.encode(batches)
    )
    for shard_idx, first_doc in enumerate(documents):
        name = f"{TaskContext.get().partitionId():08d}-{shard_idx:06d}-{uuid4().hex}"
        sizes, bytes_written, n_tokens = [], 0, 0
        with fs.open_output_stream(
            f"{folder}/{name}.records", buffer_size=2**20
        ) as stream:
            for doc_id, ids in chain([first_doc], documents):
                sizes.append(stream.write(encode_record(doc_id, ids)))
                bytes_written, n_tokens = bytes_written + sizes[-1], n_tokens + len(ids)
                if bytes_written >= shard_bytes:
                    break
        with fs.open_output_stream(f"{folder}/{name}.index") as stream:
            stream.write(
                np.column_stack([lengths_to_offsets(sizes)[:-1], sizes])
                .astype("<u8")
                .tobytes()
            )
        yield pa.record_batch(
            {"name": [name], "n_records": [len(sizes)], "n_tokens": [n_tokens]}
        )


def _read_shard_indexes(
    manifest: Iterable[pa.RecordBatch], uri: str
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each shard in the manifest with the offsets and sizes of its records."""
    fs, folder = FileSystem.from_uri(uri)
    for shard in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with fs.open_input_file(f"{folder}/{shard['name']}.index") as stream:
            index = stream.read()
        if len(index) != 2 * _LENGTH_BYTES * shard["n_records"]:
            raise CorruptRecordError(
                f"Wrong number of entries in {shard['name']}.index"
            )
        yield shard, *np.frombuffer(index, "<u8").astype(np.int64).reshape(-1, 2).T


def _decode_batch(records: Iterable[tuple[bytes, str]]) -> pa.RecordBatch:
    doc_ids, ids = zip(
        *(decode_record(record, f"{name}.records") for record, name in records)
    )
    lengths = np.array([len(token_ids) for token_ids in ids])
    ids_uint32 = to_binary_array(
        np.concatenate(ids, dtype="<u4"), lengths_to_offsets(lengths)
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "n_tokens": lengths,
            "ids": ids_uint32,
        }
    )


def _scan_shards(
    manifest: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for shard, _, sizes in _read_shard_indexes(manifest, uri):
        name, start = shard["name"], shard["start"]
        with fs.open_input_stream(
            f"{folder}/{name}.records", buffer_size=2**20
        ) as stream:
            for span in slice_by_budget(sizes, _READ_BYTES):
                batch = _decode_batch((stream.read(size), name) for size in sizes[span])
                starts = start + lengths_to_offsets(batch["n_tokens"].to_numpy())
                start = starts[-1]
                yield batch.append_column("start", pa.array(starts[:-1]))


def _list_index_entries(
    manifest: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for shard, offsets, sizes in _read_shard_indexes(manifest, uri):
        name, start = (
            pa.repeat(shard[column], len(sizes)) for column in ("name", "start")
        )
        yield pa.record_batch(
            {"name": name, "offset": offsets, "size": sizes, "start": start}
        )


def _fetch_records(
    entries: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)

    @lru_cache(maxsize=64)
    def open_shard(name: str):
        return fs.open_input_file(f"{folder}/{name}.records")

    for batch in entries:
        for span in slice_by_budget(batch["size"].to_numpy(), _READ_BYTES):
            records = (
                (
                    open_shard(entry["name"]).read_at(entry["size"], entry["offset"]),
                    entry["name"],
                )
                for entry in batch[span].to_pylist()
            )
            yield _decode_batch(records).append_column("draw", batch["draw"][span])
