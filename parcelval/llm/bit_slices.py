"""Bit-sliced Hamming distance search, comparing one fingerprint with 64 others per machine word."""

from collections.abc import Iterator

import numpy as np

from parcelval.llm.arrays import ranges, slice_by_budget

_ONE = np.uint64(1)
_ALL = ~np.uint64(0)
_COMPARISONS_PER_BATCH = 2**14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose blocks of 64: lane i of ``planes[b, k]`` is bit b of fingerprint 64 * k + i."""
    padded = np.pad(fingerprints.astype("<u8"), (0, -len(fingerprints) % 64))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_near_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs i < j < ``ends[i]`` within Hamming distance ``radius``."""
    planes = to_bit_planes(fingerprints)
    rows = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    first_block = (rows + 1) // 64
    block_counts = (ends[rows] - 1) // 64 - first_block + 1
    for span in slice_by_budget(block_counts, _COMPARISONS_PER_BATCH):
        row = np.repeat(rows[span], block_counts[span])
        block = ranges(first_block[span], block_counts[span])
        skipped_low = np.maximum(row + 1 - 64 * block, 0).astype(np.uint64)
        skipped_high = np.maximum(64 * (block + 1) - ends[row], 0).astype(np.uint64)
        lane_masks = (_ALL << skipped_low) & (_ALL >> skipped_high)
        indices, lane_masks = _filter_within_radius(
            planes, fingerprints[row], block, lane_masks, radius
        )
        hit, lane = np.nonzero(
            np.unpackbits(
                lane_masks.astype("<u8").view(np.uint8), bitorder="little"
            ).reshape(-1, 64)
        )
        yield row[indices[hit]], 64 * block[indices[hit]] + lane


def _filter_within_radius(
    planes: np.ndarray,
    query: np.ndarray,
    block: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of query-block comparisons with a match within ``radius``.

    ``counters[d]`` holds bit d of 64 distance counters. They are biased to overflow when the
    distance exceeds the radius, which clears the lane. Blocks with no active lanes are pruned.
    """
    counter_bits = max(1, radius.bit_length())
    bias = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(query)), np.uint64)
    counters[[digit for digit in range(counter_bits) if bias >> digit & 1]] = _ALL
    indices = np.arange(len(query))
    for bit in range(0, 64, 2):
        x, y = (
            planes[b, block] ^ (query >> np.uint64(b) & _ONE) * _ALL
            for b in (bit, bit + 1)
        )
        # Accumulate two difference bit planes at a time with a carry-save adder.
        partial_sum = x ^ y
        carry = (x & y) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if bit % 8 == 6:
            active = np.flatnonzero(lane_masks)
            indices, query, block, lane_masks = (
                indices[active],
                query[active],
                block[active],
                lane_masks[active],
            )
            counters = counters[:, active]
    return indices, lane_masks
