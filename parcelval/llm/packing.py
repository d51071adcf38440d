"""Pack documents into training sequences using best-fit vector bin packing."""

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from parcelval.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
)
from parcelval.llm.frames import stored
from parcelval.llm.tokens import Vocabulary
from parcelval.operators.partitions import repartition_small_table

_PIECE_DDL = "doc_id long, piece int, start long, length long"


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the weights used to score unused capacity in each dimension.

    Attention does not cross piece boundaries, so a piece costs the square of its length.
    ``attention`` caps the total cost, as a fraction of the cost of one full-length piece.
    """

    tokens: int = 1024
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self):
        if self.tokens < 1 or self.documents < 1 or not self.attention > 0:
            raise ValueError("Every capacity must be positive")


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: SequenceCapacity = SequenceCapacity(),
    group_documents: int = 16_384,
) -> DataFrame:
    """Tokenize documents and pack all tokens into sequences using best-fit decreasing.

    Only documents longer than a sequence are split; every piece but the first is full length.
    Pieces are hash-partitioned into groups of about ``group_documents`` documents, which are packed
    independently. In descending length order, each piece goes to the sequence that satisfies all
    limits and minimizes the weighted norm of the remaining capacity. A piece that exceeds the
    attention limit gets its own sequence. Tokenization dominates the cost, so its output is
    materialized to storage that survives executor loss.

    Returns one row per piece with ``doc_id``, ``piece`` (its index), ``start`` (its position in the
    document), ``length``, ``sequence_id``, ``offset`` (its position in the sequence), and ``ids``
    as little-endian uint32. Sequence ids are unique but not consecutive.

    Rows with null or duplicate ids are packed too, since a mix intentionally repeats documents.
    Null or empty text yields only the end token. Ties go to the earliest opened sequence. Other
    columns are ignored, and empty input returns an empty result.
    """
    num_groups = max(1, math.ceil(documents.count() / group_documents))
    texts = repartition_small_table(documents).select(
        col("doc_id").cast("long"), "text"
    )
    pieces = texts.mapInArrow(
        lambda batches: _split_documents(batches, vocabulary, capacity.tokens),
        f"{_PIECE_DDL}, ids binary, variant long",
    )
    # Keep the vocabulary out of the packing closure so workers can free their word caches.
    partition_key = xxhash64("doc_id", "variant", "piece")
    dtype = vocabulary.dtype
    return (
        stored(pieces)
        .repartition(num_groups, partition_key)
        .sortWithinPartitions(desc("length"), partition_key, "ids")
        .mapInArrow(
            lambda batches: _pack_group(batches, dtype, capacity),
            f"{_PIECE_DDL}, sequence_id long, offset long, ids binary",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into ``ids``, ``doc_ids`` and ``lengths`` by sequence."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _split_documents(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, max_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize rows and split them into pieces. ``variant`` salts duplicate ids to avoid skew."""
    occurrences: Counter = Counter()
    for batch, ids, offsets in vocabulary.encode(batches):
        variants = []
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
        ):
            checksum = zlib.crc32(token_ids)
            occurrences[doc_id, checksum] += 1
            variants.append(occurrences[doc_id, checksum] << 32 | checksum)

        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // max_tokens)
        row_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
        end = (
            doc_lengths[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * max_tokens
        )
        length = np.minimum(end, max_tokens)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": to_binary_array(ids, lengths_to_offsets(length)),
                "variant": np.array(variants)[row_idx],
            }
        )


def _pack_group(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype, capacity: SequenceCapacity
) -> Iterator[pa.RecordBatch]:
    """Pack one partition in a streaming pass, retaining only each sequence's remaining capacity."""
    sequences = OpenSequences(capacity, first_id=TaskContext.get().partitionId() << 32)
    for batch in batches:
        assignments = [sequences.add(length) for length in batch["length"].to_pylist()]
        sequence_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
        data, byte_offsets = flatten_bytes(batch["ids"])
        ids = to_binary_array(
            data.view(dtype).astype("<u4"), byte_offsets // dtype.itemsize
        )
        columns = {name: batch[name] for name in ("doc_id", "piece", "start", "length")}
        columns |= {"sequence_id": sequence_ids, "offset": offsets, "ids": ids}
        yield pa.record_batch(columns)


class OpenSequences:
    """Tracks the remaining token, document and attention capacity of each open sequence."""

    def __init__(self, capacity: SequenceCapacity, first_id: int = 0):
        attention_budget = capacity.attention * capacity.tokens**2
        self.empty = np.array(
            [capacity.tokens, capacity.documents, attention_budget], float
        )
        self.weights = np.array(capacity.weights) / self.empty**2
        self.room = np.zeros((3, 64))
        self.ids: list[int] = []
        self.next_id = first_id

    def add(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence and return ``(sequence_id, offset)``."""
        if length == self.empty[0]:
            return self._new_id(), 0
        demand = np.array([length, 1, length**2], float)
        candidates = np.flatnonzero(self.room[0, : len(self.ids)] >= length)
        remaining = self.room[:, candidates] - demand[:, None]
        norms = np.where(
            (remaining >= 0).all(axis=0), self.weights @ remaining**2, np.inf
        )
        best_slot = (
            candidates[norms.argmin()] if np.isfinite(norms).any() else self._open()
        )
        offset = int(self.empty[0] - self.room[0, best_slot])
        self.room[:, best_slot] -= demand
        return self.ids[best_slot], offset

    def _new_id(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def _open(self) -> int:
        slot = len(self.ids)
        if slot == self.room.shape[1]:
            self.room = np.hstack([self.room, np.zeros_like(self.room)])
        self.room[:, slot] = self.empty
        self.ids.append(self._new_id())
        return slot
