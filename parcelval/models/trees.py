"""Vectorized training and prediction for batches of regression trees over binned features.

A feature's bin is the number of its thresholds that the value exceeds. A *cell* is one combination
of bins, and ``bins`` arrays have one row per feature and one column per cell.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

LEAF = -1
# Gains below this fraction of a node's sum of squares are treated as floating-point noise.
_NOISE_TOLERANCE = 1e-20


@dataclass(frozen=True)
class Trees:
    """A batch of trees stored as arrays with one row per tree and one column per node.

    Node 1 is the root, and node k has children 2k and 2k + 1. Bins of ``feature`` up to and
    including ``cut`` go to the left child. A node with ``count`` 0 does not exist.
    """

    feature: np.ndarray
    cut: np.ndarray
    count: np.ndarray
    mean: np.ndarray

    @classmethod
    def blank(cls, num_trees: int, max_depth: int) -> Trees:
        shape = (num_trees, 2 ** (max_depth + 1))
        cut = np.zeros(shape, int)
        count = np.zeros(shape, int)
        return cls(
            feature=np.full(shape, LEAF), cut=cut, count=count, mean=np.zeros(shape)
        )

    def pruned(self, max_depth: int) -> Trees:
        """Prune to ``max_depth``. Equivalent to retraining, as no split depends on deeper ones."""
        trees = Trees(
            *(
                values[:, : 2 ** (max_depth + 1)].copy()
                for values in vars(self).values()
            )
        )
        trees.feature[:, 2**max_depth :] = LEAF
        return trees

    def cut_values(self, thresholds: Sequence[np.ndarray]) -> np.ndarray:
        """Return the threshold of each split node, and 0 for all other nodes."""
        values = np.zeros(self.cut.shape)
        for feature, bin_edges in enumerate(thresholds):
            values[self.feature == feature] = bin_edges[
                self.cut[self.feature == feature]
            ]
        return values

    def credited_to(self, feature: int) -> Trees:
        """Return trees whose node means are the cumulative path contributions of ``feature``."""
        contribution = np.zeros_like(self.mean)
        for level in range(1, self.mean.shape[1].bit_length() - 1):
            nodes = np.arange(2**level, 2 ** (level + 1))
            delta = self.mean[:, nodes] - self.mean[:, nodes // 2]
            splits_on_feature = self.feature[:, nodes // 2] == feature
            contribution[:, nodes] = (
                contribution[:, nodes // 2] + delta * splits_on_feature
            )
        return replace(self, mean=contribution)

    def leaf_means(self, bins: np.ndarray) -> np.ndarray:
        """Return each tree's prediction for each of the given cells."""
        tree, cell = np.indices((len(self.feature), bins.shape[1]))
        node = np.ones_like(tree)
        while ((feature := self.feature[tree, node]) != LEAF).any():
            child = 2 * node + (bins[feature, cell] > self.cut[tree, node])
            node = np.where(feature == LEAF, node, child)
        return self.mean[tree, node]

    def grid(self, shape: Sequence[int]) -> np.ndarray:
        """Return the mean prediction across trees for every cell; ``shape`` is bins per feature.

        Each leaf adds its value to a box of cells. Writing only the box corners to a difference
        array and taking prefix sums along every axis fills all boxes at once.
        """
        start = np.zeros((*self.feature.shape, len(shape)), np.int16)
        stop = start + np.int16(shape)
        for node in range(1, self.feature.shape[1] // 2):
            is_split_axis = self.feature[:, node, None] == np.arange(len(shape))
            boundary = self.cut[:, node, None] + 1
            start[:, 2 * node], stop[:, 2 * node + 1] = start[:, node], stop[:, node]
            stop[:, 2 * node] = np.where(is_split_axis, boundary, stop[:, node])
            start[:, 2 * node + 1] = np.where(is_split_axis, boundary, start[:, node])
        is_leaf = (self.count > 0) & (self.feature == LEAF)
        start = start[is_leaf]
        stop = stop[is_leaf]
        values = self.mean[is_leaf]
        sums = np.zeros([num_bins + 1 for num_bins in shape])
        for corner in product((False, True), repeat=len(shape)):
            np.add.at(
                sums,
                tuple(np.where(corner, stop, start).T),
                (-1) ** sum(corner) * values,
            )
        for axis in range(len(shape)):
            sums = sums.cumsum(axis)
        means = sums[tuple(map(slice, shape))] / self.count[:, 1].astype(bool).sum()
        return means.clip(values.min(), values.max())


def grow(
    bins: np.ndarray,
    counts: np.ndarray,
    sums: np.ndarray,
    max_depth: int,
    min_leaf_rows: int,
) -> Trees:
    """Grow trees level by level from the per-cell counts and label sums of their sampled rows."""
    trees = Trees.blank(len(counts), max_depth)
    trees.count[:, 1] = counts.sum(axis=1)
    trees.mean[:, 1] = sums.sum(axis=1) / np.maximum(trees.count[:, 1], 1)
    num_bins = int(bins.max()) + 1
    # Track the nodes that can still split, and each sampled cell's index into those nodes.
    tree, node = np.arange(len(counts)), np.ones(len(counts), int)
    node_idx, cell = np.nonzero(counts)
    counts, sums = counts[node_idx, cell].astype(float), sums[node_idx, cell]
    for _ in range(max_depth):
        flat_indices = [
            node_idx * num_bins + feature_bins[cell] for feature_bins in bins
        ]
        cum_counts, cum_sums = (
            _cumulative_bin_totals(flat_indices, x, len(node), num_bins)
            for x in (counts, sums)
        )
        feature, cut = _find_best_splits(cum_counts, cum_sums, min_leaf_rows)
        trees.feature[tree, node], trees.cut[tree, node] = feature, cut

        child_counts, child_sums = (
            _child_totals(x, feature, cut) for x in (cum_counts, cum_sums)
        )
        tree, node = tree.repeat(2), (2 * node[:, None] + (0, 1)).ravel()
        trees.count[tree, node] = child_counts
        trees.mean[tree, node] = child_sums / np.maximum(child_counts, 1)

        can_split = child_counts >= 2 * min_leaf_rows
        if not can_split.any():
            break
        child = 2 * node_idx + (bins[feature[node_idx], cell] > cut[node_idx])
        active = np.flatnonzero(can_split[child])
        node_idx = (can_split.cumsum() - 1)[child[active]]
        cell, counts, sums = cell[active], counts[active], sums[active]
        tree, node = tree[can_split], node[can_split]
    return trees


def _cumulative_bin_totals(
    flat_indices: list[np.ndarray], values: np.ndarray, num_nodes: int, num_bins: int
) -> np.ndarray:
    """Return inclusive prefix sums of ``values`` over bins, indexed by node, feature and bin."""
    totals = [
        np.bincount(idx, values, num_nodes * num_bins).reshape(num_nodes, num_bins)
        for idx in flat_indices
    ]
    return np.stack(totals, axis=1).cumsum(axis=2)


def _find_best_splits(
    cum_counts: np.ndarray, cum_sums: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's feature and cut that most reduce squared error; ``LEAF`` if none does."""
    total_counts = cum_counts[:, :1, -1:]
    total_sums = cum_sums[:, :1, -1:]
    mean = total_sums / np.maximum(total_counts, 1)
    right_counts = total_counts - cum_counts
    # Gain is the reduction in the node's mean squared error.
    gain = (cum_sums - cum_counts * mean) ** 2 / np.maximum(
        cum_counts * right_counts, 1
    )
    gain *= (cum_counts >= min_leaf_rows) & (right_counts >= min_leaf_rows)
    node = np.arange(len(gain))
    feature, cut = np.divmod(gain.reshape(len(gain), -1).argmax(axis=1), gain.shape[2])
    has_gain = gain[node, feature, cut] > _NOISE_TOLERANCE * mean.ravel() ** 2
    # Divide the empty bins at the cut evenly between the children; a middle bin goes left.
    tied_cuts = (cum_counts[node, feature] == cum_counts[node, feature, cut, None]).sum(
        axis=1
    )
    return np.where(has_gain, feature, LEAF), cut + tied_cuts // 2


def _child_totals(
    cum_totals: np.ndarray, feature: np.ndarray, cut: np.ndarray
) -> np.ndarray:
    """Return each node's left and right child totals, interleaved; both are zero for a leaf."""
    node = np.arange(len(cum_totals))
    left = cum_totals[node, feature, cut]
    total = cum_totals[node, feature, -1]
    return (np.column_stack([left, total - left]) * (feature != LEAF)[:, None]).ravel()
