"""Count pairs of frequency ranks using square tiles of the co-occurrence matrix.

Frequent items have the lowest ranks, so most occurrences fall into a few tiles near the origin.
These dense tiles are counted by direct addressing. Sparse tiles are counted by sorting a coordinate
list. Ranks may have up to 40 bits.
"""

import numpy as np
import pandas as pd

_SIDE_BITS = 8
_CELL_BITS = 2 * _SIDE_BITS
_SIDE, _CELLS = 2**_SIDE_BITS, 2**_CELL_BITS
# Minimum number of entries in a tile to justify allocating a counter for every cell.
DENSE_ENTRIES = _CELLS // 4


def pair_dtype(max_value: int) -> np.dtype:
    """Return a dtype with ``left``, ``right`` and ``value`` fields that can hold ``max_value``."""
    field_type = "<u4" if max_value < 2**32 else "<i8"
    return np.dtype(
        [("left", field_type), ("right", field_type), ("value", field_type)]
    )


def count_pairs(pairs: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Sum the values for each distinct pair."""
    addresses, tiles = _compute_addresses(pairs)
    is_dense = np.bincount(addresses >> _CELL_BITS) >= DENSE_ENTRIES
    dense_mask = is_dense[addresses >> _CELL_BITS]
    values = pairs["value"].astype(np.int64)
    dense = _count_dense(addresses[dense_mask], values[dense_mask], is_dense)
    sparse = _count_sparse(addresses[~dense_mask], values[~dense_mask])
    addresses, totals = map(np.concatenate, zip(dense, sparse, strict=True))

    result = np.zeros(len(totals), dtype)
    tile = tiles[addresses >> _CELL_BITS]
    result["left"] = (tile >> 32) % 2**32 * _SIDE + (addresses >> _SIDE_BITS) % _SIDE
    result["right"] = tile % 2**32 * _SIDE + addresses % _SIDE
    result["value"] = totals
    return result


def lookup_pair_values(pairs: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Look up each pair's value in a ``table`` of distinct pairs, defaulting to 0."""
    addresses, _ = _compute_addresses(np.concatenate([table, pairs]))
    indices = pd.Index(addresses[: len(table)]).get_indexer(addresses[len(table) :])
    return np.append(table["value"], 0)[indices]


def _compute_addresses(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's address (tile index, then cell offset) and the keys of non-empty tiles."""
    left = pairs["left"].astype(np.int64)
    right = pairs["right"].astype(np.int64)
    tile_idx, tiles = pd.factorize(left >> _SIDE_BITS << 32 | right >> _SIDE_BITS)
    return (
        tile_idx << _CELL_BITS | (left & _SIDE - 1) << _SIDE_BITS | right & _SIDE - 1,
        tiles,
    )


def _count_dense(
    addresses: np.ndarray, values: np.ndarray, is_dense: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    slots = (is_dense.cumsum() - 1)[addresses >> _CELL_BITS]
    totals = np.bincount(slots << _CELL_BITS | addresses & _CELLS - 1, values)
    nonzero = np.flatnonzero(totals)
    tile_idx = np.flatnonzero(is_dense)[nonzero >> _CELL_BITS]
    return tile_idx << _CELL_BITS | nonzero & _CELLS - 1, totals[nonzero].astype(
        np.int64
    )


def _count_sparse(
    addresses: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = addresses.argsort()
    starts = np.flatnonzero(np.diff(addresses[order], prepend=-1))
    return addresses[order[starts]], np.add.reduceat(values[order], starts)
