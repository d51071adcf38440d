"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

_BATCH_BYTES = 4 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into slices that exceed ``budget`` by less than the cost of their last item."""
    _, starts = np.unique(lengths_to_offsets(costs)[:-1] // budget, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(costs)])
    )


def slice_by_text_size(
    texts: pa.Array, target_bytes: int = _BATCH_BYTES
) -> Iterator[slice]:
    """Return slices of whole texts, small enough to allocate per-word or per-byte arrays."""
    return slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches based on the byte size of their ``text`` column."""
    return (
        batch[span]
        for batch in batches
        for span in slice_by_text_size(batch["text"], target_bytes)
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array with one element per segment of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_messages(addresses: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Group ``records`` by ``address`` and serialize each group into one row."""
    sort_indices = addresses.argsort()
    starts = np.flatnonzero(np.diff(addresses[sort_indices], prepend=-1))
    data = records.view(f"V{records.itemsize}")[sort_indices]
    payloads = to_binary_array(data, np.r_[starts, len(sort_indices)])
    return pa.record_batch(
        {"address": addresses[sort_indices[starts]], "records": payloads}
    )


def decode_messages(
    messages: Iterable[pa.RecordBatch], record_dtype: np.dtype
) -> np.ndarray:
    """Deserialize all records from batches produced by ``encode_messages``."""
    data = bytearray()
    for batch in messages:
        data += flatten_bytes(batch["records"])[0].data
    return np.frombuffer(data, record_dtype)


def compress_integers(values: np.ndarray) -> bytes:
    """Compress 64-bit integers by byte plane, so leading zeros take almost no space."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def decompress_integers(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Decompress each value produced by ``compress_integers`` into an integer array."""
    decompress = zstandard.ZstdDecompressor().decompress
    buffers = (
        np.frombuffer(decompress(compressed), np.uint8)
        for compressed in column.to_pylist()
    )
    return [
        np.ascontiguousarray(buffer.reshape(8, -1).T).view("<i8").ravel()
        for buffer in buffers
    ]


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length lists as the rows of a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each ``(a, b)`` in place. ``roots`` maps items to their set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
