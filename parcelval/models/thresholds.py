"""Select a forest's candidate split thresholds based on split gain.

A few pilot trees run an exact split search on a sample to find the thresholds needed for accuracy:
one at every price step (discontinuity), and finer bins for features with a higher signal-to-noise
ratio. These always take priority. The other pilot splits fill any remaining cell budget.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np

from parcelval.settings import Settings

PILOT_TREES = 12
# The occupied cells of one tree must fit in a single task's memory.
MAX_OCCUPIED_CELLS = 2**23

# Fixed, so that forests of different depths have the same thresholds.
_PILOT_DEPTH = 9
_COARSEST_BINS, _FINEST_BINS = 4, 4096
# Maximum squared error that binning one feature may add, as a fraction of the noise variance.
_BINNING_LOSS = 0.0025
# In multiples of the noise variance: the gain above which a split is significant, and the squared
# price jumps above which it counts as a step and as a cliff (a very large step).
_REAL_GAIN, _STEEP, _CLIFF = 50, 4, 100
# Number of pilot rows on each side of a step used to measure its height and refine its location.
_NEIGHBORHOOD_ROWS = 16
# A bootstrap sample rarely omits more than this many rows adjacent to a cliff.
_EDGE_ROWS = 4
# Enough for every split of two pilot trees. The other trees find the same steps again.
_MAX_STEPS = 2 * 2**_PILOT_DEPTH

Threshold = tuple[int, float]
Gap = tuple[float, float]


@dataclass(frozen=True)
class PilotSplit:
    """A pilot tree split, with its reduction in squared error and the price ``jump`` across it.

    Its neighborhood is the node's plots that lie within ``(low, high]`` in every feature.
    """

    feature: int
    value: float
    gain: float
    jump: float
    low: np.ndarray
    high: np.ndarray


@dataclass(frozen=True)
class PilotForest:
    """The pilot trees' splits, total bootstrap row count (``drawn``) and residual variance."""

    features: np.ndarray
    cuts: list[PilotSplit]
    drawn: int
    noise: float

    @classmethod
    def grow(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        bootstrap_counts: np.ndarray,
        min_leaf_rows: int,
    ) -> PilotForest:
        """Train the trees. ``features`` has one row per feature, ``bootstrap_counts`` per tree."""
        splits, total_sse, num_sampled = [], 0.0, max(1, int(bootstrap_counts.sum()))
        for counts in filter(np.any, bootstrap_counts):
            sampled_labels = labels.repeat(counts)
            total_sse += sampled_labels.var() * len(sampled_labels)
            splits += _find_exact_splits(
                features.repeat(counts, axis=1), sampled_labels, min_leaf_rows
            )
        residual_sse = max(
            total_sse - sum(split.gain for split in splits), total_sse * 1e-12
        )
        return cls(features, splits, num_sampled, residual_sse / num_sampled)

    def _real_cuts(self) -> list[PilotSplit]:
        return [split for split in self.cuts if split.gain > _REAL_GAIN * self.noise]

    def _is_cliff(self, split: PilotSplit) -> bool:
        return split.jump**2 > _CLIFF * self.noise

    def steps(self) -> list[PilotSplit]:
        """Return splits whose price jump is so large that a few misbinned rows hurt accuracy."""
        steep_splits = [
            split for split in self._real_cuts() if split.jump**2 > _STEEP * self.noise
        ]
        return sorted(steep_splits[:_MAX_STEPS], key=lambda split: -split.gain)

    def thresholds(
        self, gaps: dict[int, Gap], row_count: int, settings: Settings
    ) -> list[np.ndarray]:
        """Select each feature's thresholds. ``gaps`` maps ``steps`` indices to refined bounds."""
        value_counts = [
            np.unique(values, return_counts=True) for values in self.features
        ]
        selected: list[set[float]] = [set() for _ in value_counts]

        def iter_quantiles(bins: np.ndarray | int) -> Iterator[Threshold]:
            for feature, num_bins in enumerate(
                np.broadcast_to(bins, len(value_counts))
            ):
                yield from (
                    (feature, x)
                    for x in weighted_quantile_thresholds(
                        *value_counts[feature], num_bins
                    )
                )

        bins, (step_midpoints, edge_thresholds) = (
            self._needed_bins(),
            self._around_steps(gaps),
        )
        trend_thresholds = (
            iter_quantiles(bins >> n)
            for n in reversed(range(int(bins.max()).bit_length()))
        )
        max_cells = MAX_OCCUPIED_CELLS if row_count > MAX_OCCUPIED_CELLS else math.inf
        _add_thresholds_within_limit(
            selected,
            chain(
                iter_quantiles(_COARSEST_BINS),
                step_midpoints,
                *trend_thresholds,
                edge_thresholds,
            ),
            max_cells,
        )
        finer_thresholds = (
            iter_quantiles(_COARSEST_BINS * factor) for factor in (2, 4, 8, 16)
        )
        _add_thresholds_within_limit(
            selected, chain(self._by_promise(), *finer_thresholds), settings.max_cells
        )
        return [np.array(sorted(values)) for values in selected]

    def _around_steps(
        self, gaps: dict[int, Gap]
    ) -> tuple[list[Threshold], list[Threshold]]:
        """Return step midpoints, and thresholds for resamples that omit a cliff's adjacent rows."""
        midpoints = []
        edge_thresholds = []
        steps = self.steps()
        step_features = np.array([step.feature for step in steps])
        bounds = np.array(
            [gaps.get(i, (step.value, step.value)) for i, step in enumerate(steps)]
        )
        for step, (lower, upper) in zip(steps, bounds, strict=True):
            nested_bounds = bounds[
                (step_features == step.feature)
                & (bounds[:, 0] >= lower)
                & (bounds[:, 1] <= upper)
            ]
            # Skip this step if a node with more rows located it more precisely.
            if np.ptp(nested_bounds, axis=1).min() < upper - lower:
                continue
            midpoint = (lower + upper) / 2
            midpoints.append((step.feature, midpoint if midpoint < upper else lower))
            if self._is_cliff(step):
                offsets = (upper - lower) / 2 * np.arange(_EDGE_ROWS)
                edge_thresholds += [
                    (step.feature, x)
                    for x in np.r_[lower - offsets, upper + offsets].round(9)
                ]
        return midpoints, edge_thresholds

    def _needed_bins(self) -> np.ndarray:
        """Return the number of bins each feature needs, as a power of two so that bins nest.

        Using b equal bins loses 1 / b**2 of a linear trend's variance.
        """
        signal_to_noise = np.zeros(len(self.features))
        for split in self._real_cuts():
            if not self._is_cliff(split):
                signal_to_noise[split.feature] += split.gain / self.drawn / self.noise
        bins = np.sqrt(signal_to_noise / _BINNING_LOSS).clip(1, _FINEST_BINS)
        return 2 ** np.ceil(np.log2(bins)).astype(int)

    def _by_promise(self) -> Iterator[Threshold]:
        """Yield the pilot thresholds greedily, by estimated gain relative to the cells they add.

        The trees' top splits nearly coincide, so gain is weighted by the distance in rows to the
        nearest threshold already yielded. Thresholds cost less on features that have more bins.
        """
        gains: Counter[Threshold] = Counter()
        for split in self.cuts:
            gains[split.feature, split.value] += split.gain
        candidates = list(gains)
        sorted_values = np.sort(self.features)
        gain = np.array([*gains.values()])
        split_features = np.array([feature for feature, _ in candidates])
        rank = np.array(
            [
                sorted_values[feature].searchsorted(value)
                for feature, value in candidates
            ]
        )
        scores = gain * sorted_values.shape[1]
        bins = np.full(len(sorted_values), _COARSEST_BINS)
        for _ in candidates:
            best = (scores * bins[split_features]).argmax()
            yield candidates[best]
            distance = abs(rank - rank[best]) + 1
            np.minimum(
                scores,
                gain * distance,
                out=scores,
                where=split_features == split_features[best],
            )
            scores[best] = -1
            bins[split_features[best]] += 1


def weighted_quantile_thresholds(
    values: np.ndarray, counts: np.ndarray, bins: int
) -> np.ndarray:
    """Return up to ``bins - 1`` thresholds at midpoints of the sorted, distinct ``values``.

    Values are weighted by the square root of their row count, so that a few very frequent values
    neither use up the bins nor leave the sparse tails without any.
    """
    split_indices = np.arange(len(counts) - 1)
    if len(counts) > bins:
        cumulative_weights = np.sqrt(counts).cumsum()
        quantiles = (cumulative_weights - np.sqrt(counts) / 2) / cumulative_weights[-1]
        split_indices = np.flatnonzero(np.diff(np.floor(quantiles * bins)))
    return between(values[split_indices], values[split_indices + 1])


def between(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return a threshold separating each pair of values, using the midpoint where possible."""
    # Round so that equal midpoints from different pairs deduplicate to a single threshold.
    midpoint = ((lower + upper) / 2).round(9)
    return np.where((lower <= midpoint) & (midpoint < upper), midpoint, lower)


def _add_thresholds_within_limit(
    selected: list[set[float]], candidates: Iterable[Threshold], max_cells: float
) -> None:
    """Add candidates in order, keeping the product of all bin counts within ``max_cells``."""
    capped_features = set()
    for feature, value in candidates:
        if feature not in capped_features and value not in selected[feature]:
            selected[feature].add(value)
            if math.prod(len(values) + 1 for values in selected) > max_cells:
                selected[feature].remove(value)
                capped_features.add(feature)
        if len(capped_features) == len(selected):
            return


def _find_exact_splits(
    features: np.ndarray, labels: np.ndarray, min_leaf_rows: int
) -> Iterator[PilotSplit]:
    """Yield the splits of one tree in breadth-first order, evaluating every possible threshold."""
    unbounded = np.full(len(features), np.inf)
    feature_indices = np.arange(len(features))
    queue = [
        (
            np.argsort(features, axis=1, kind="stable"),
            -unbounded,
            unbounded,
            _PILOT_DEPTH,
        )
    ]
    for order, low, high, remaining_depth in queue:
        row_count = order.shape[1]
        node_labels = labels[order]
        if row_count < max(2, 2 * min_leaf_rows) or not np.ptp(node_labels[0]):
            continue
        values = features[feature_indices[:, None], order]
        left_counts = np.arange(1, row_count)
        gain = (node_labels - node_labels[0].mean()).cumsum(axis=1)[:, :-1] ** 2 * (
            row_count / (left_counts * left_counts[::-1])
        )
        gain *= (values[:, 1:] > values[:, :-1]) & (
            np.minimum(left_counts, left_counts[::-1]) >= min_leaf_rows
        )
        feature, split_index = divmod(int(gain.argmax()), row_count - 1)
        if gain[feature, split_index] <= 0:
            continue
        feature_mask = feature_indices == feature
        values = values[feature]
        node_labels = node_labels[feature]
        threshold = float(between(*values[split_index : split_index + 2]))
        left_window = slice(
            max(0, split_index + 1 - _NEIGHBORHOOD_ROWS), split_index + 1
        )
        right_window = slice(split_index + 1, split_index + 1 + _NEIGHBORHOOD_ROWS)
        neighborhood_low = np.where(
            feature_mask, np.nextafter(values[left_window][0], -np.inf), low
        )
        neighborhood_high = np.where(feature_mask, values[right_window][-1], high)
        jump = node_labels[right_window].mean() - node_labels[left_window].mean()
        yield PilotSplit(
            feature,
            threshold,
            gain[feature, split_index],
            jump,
            neighborhood_low,
            neighborhood_high,
        )
        if remaining_depth > 1:
            is_left = features[feature, order] <= threshold
            children = (
                order[mask].reshape(len(feature_indices), -1)
                for mask in (is_left, ~is_left)
            )
            queue.append(
                (
                    next(children),
                    low,
                    np.where(feature_mask, threshold, high),
                    remaining_depth - 1,
                )
            )
            queue.append(
                (
                    next(children),
                    np.where(feature_mask, threshold, low),
                    high,
                    remaining_depth - 1,
                )
            )
