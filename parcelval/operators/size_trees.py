"""Halving the space of plot sizes: into boxes that fit a task, and within one to find neighbours.

Arrays of sizes have one row per size and one column per plot. ``scales`` is one such column, with
the deviations in which distance is measured.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

_DECIMALS = 6
_LEAF_SIZE = 8
_PAIR_BATCH_SIZE = 2**16
_PLOTS_AT_ONCE = 2**11
# In diagonals of a usual leaf.
_SEARCH_RADII = (0.5, 1, 2, 4, 8, 16, 64)


@dataclass(frozen=True)
class Region:
    """Numbered ``boxes``. If several, those up to ``edge`` along ``axis`` are the first side."""

    boxes: range = range(1)
    axis: int = 0
    edge: float = 0.0
    sides: tuple[Region, ...] = ()

    @classmethod
    def of(
        cls, sample: np.ndarray, scales: np.ndarray, most: int, first: int = 0
    ) -> Region:
        """Cut near the median of the widest axis, until a box has ``most`` sampled plots."""
        if sample.shape[1] <= most or not np.ptp(sample, axis=1).any():
            return cls(range(first, first + 1))
        least, low, high, greatest = np.quantile(sample, [0, 0.25, 0.75, 1], axis=1)
        axis = np.lexsort(np.array([greatest - least, high - low]) / scales.T)[-1]
        values = np.sort(sample[axis])
        steps = np.flatnonzero(np.diff(values))
        edge = values[steps[abs(steps + 1 - len(values) / 2).argmin()]]
        lower = cls.of(sample[:, sample[axis] <= edge], scales, most, first)
        upper = cls.of(sample[:, sample[axis] > edge], scales, most, lower.boxes.stop)
        return cls(range(first, upper.boxes.stop), axis, edge, (lower, upper))

    def homes(self, sizes: np.ndarray) -> np.ndarray:
        """The box in which each plot lies."""
        boxes = np.full(sizes.shape[1], self.boxes.start, np.int32)
        for is_upper, side in enumerate(self.sides):
            if (own := (sizes[self.axis] > self.edge) == is_upper).any():
                boxes[own] = side.homes(sizes[:, own])
        return boxes

    def reached(
        self, sizes: np.ndarray, scales: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Two rows: plots, and each box that comes within their radius."""
        found = [np.zeros((2, 0), np.int64)]
        steps = [(self, np.arange(len(radii)), np.zeros_like(sizes))]
        while steps:
            region, plots, gaps = steps.pop()
            if not region.sides:
                found.append([plots, np.full(len(plots), region.boxes.start)])
            beyond = (sizes[region.axis, plots] - region.edge) / scales[region.axis]
            for side, gap in zip(region.sides, (beyond, -beyond)):
                own = gaps.copy()
                own[region.axis] = np.fmax(own[region.axis], gap)
                if (
                    near := _is_within_radius(_euclidean_norm(own), radii[plots])
                ).any():
                    steps.append((side, plots[near], own[:, near]))
        return np.hstack(found)


def find_nearest_neighbors(
    plots: np.ndarray,
    listings: np.ndarray,
    scales: np.ndarray,
    radii: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Plot, listing and rounded distance of the ``count`` nearest listings within each radius.

    They are ordered by plot and distance, and among equal distances the earlier listing is first.
    """
    order, starts, levels = _build_kd_tree(listings, scales, max(count, _LEAF_SIZE))

    def distances(plot: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        sizes = plots.take(plot, 1)
        return _euclidean_norm(np.fmax(np.fmax(low - sizes, sizes - high), 0) / scales)

    def to_nodes(plot: np.ndarray, node: np.ndarray, depth: int) -> np.ndarray:
        return distances(plot, *(ends.take(node, 1) for ends in levels[depth]))

    def in_leaves(plot: np.ndarray, leaf: np.ndarray) -> tuple[np.ndarray, ...]:
        places = starts[leaf, None] + np.arange(np.diff(starts).max())
        pair, column = np.nonzero(places < starts[leaf + 1, None])
        plot = plot[pair]
        listing = order[places[pair, column]]
        distance = _round_distances(distances(plot, *[listings.take(listing, 1)] * 2))
        near = distance <= radii[plot]
        return firsts(plot[near], listing[near], distance[near])

    def firsts(plot: np.ndarray, listing: np.ndarray, distance: np.ndarray) -> tuple:
        ranked = np.lexsort((listing, distance, plot))
        rank = np.arange(len(plot)) - plot[ranked].searchsorted(plot[ranked])
        kept = ranked[rank < count]
        last = ranked[rank == count - 1]
        radii[plot[last]] = distance[last]
        return plot[kept], listing[kept], distance[kept]

    def below(plot: np.ndarray, node: np.ndarray, depth: int) -> Iterator[tuple]:
        near = _is_within_radius(to_nodes(plot, node, depth), radii[plot])
        if depth == len(levels) - 1:
            yield in_leaves(plot[near], node[near])
            return
        plot = plot[near].repeat(2)
        node = (2 * node[near, None] + (0, 1)).ravel()
        for at in range(0, len(plot), _PAIR_BATCH_SIZE):
            some = slice(at, at + _PAIR_BATCH_SIZE)
            yield from below(plot[some], node[some], depth + 1)

    def widening(plot: np.ndarray) -> Iterator[tuple]:
        """Try short radii first, since a single path can end far from the nearest listings."""
        low, high = levels[-1]
        usual = np.median(_euclidean_norm((high - low) / scales))
        for trial in (*(usual * factor for factor in _SEARCH_RADII), np.inf):
            known = radii[plot]
            radii[plot] = np.minimum(known, trial)
            met = merged(below(plot, np.zeros_like(plot), 0))
            too_few = (np.bincount(met[0], minlength=len(radii))[plot] < count) & (
                known > trial
            )
            plot = plot[too_few]
            radii[plot] = known[too_few]
            is_final = ~np.isin(met[0], plot)
            yield tuple(column[is_final] for column in met)
            if not len(plot):
                break

    def merged(parts: Iterable[tuple]) -> tuple:
        nothing = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        return firsts(*map(np.concatenate, zip(nothing, *parts)))

    radii, found = radii.copy(), []
    for first in range(0, len(radii), _PLOTS_AT_ONCE):
        plot = np.arange(first, min(first + _PLOTS_AT_ONCE, len(radii)))
        # The leaf at the end of a single path gives a first radius.
        node = np.zeros_like(plot)
        for depth in range(1, len(levels)):
            lower, upper = (to_nodes(plot, 2 * node + side, depth) for side in (0, 1))
            node = 2 * node + (upper < lower)
        in_leaves(plot, node)
        found += widening(plot)
    return merged(found)


def _build_kd_tree(sizes: np.ndarray, scales: np.ndarray, least: int) -> tuple:
    """A balanced k-d tree: the plots' order, where its leaves start, and each level's corners."""
    total, levels = sizes.shape[1], []
    order = np.arange(total)
    while True:
        nodes = 2 ** len(levels)
        starts, ordered = np.arange(nodes + 1) * total // nodes, sizes.take(order, 1)
        low, high = (
            end.reduceat(ordered, starts[:-1], 1) for end in (np.minimum, np.maximum)
        )
        levels.append((low, high))
        if total < 2 * nodes * least:
            return order, starts, levels
        node = np.repeat(np.arange(nodes), np.diff(starts))
        means = np.add.reduceat(ordered, starts[:-1], 1) / np.diff(starts)
        spread = (
            np.add.reduceat(abs(ordered - means.take(node, 1)), starts[:-1], 1) / scales
        )
        # Plots that tie on the widest axis are parted along the next, or the halves would overlap.
        axes = spread.argsort(axis=0)[-2:].take(node, 1)
        order = order[np.lexsort((*np.take_along_axis(ordered, axes, 0), node))]


def _euclidean_norm(gaps: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.sqrt(sum(gaps * gaps))


def _is_within_radius(distances: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Listings a little beyond the radius may still tie once distances are rounded."""
    return distances <= radii + 2 / 10**_DECIMALS


def _round_distances(distances: np.ndarray) -> np.ndarray:
    """Like Python's ``round``, which settles the few values that scaling leaves in doubt."""
    scaled = np.minimum(distances, 2.0**52) * 10**_DECIMALS
    whole = np.rint(scaled)
    in_doubt = (abs(scaled - whole) == 0.5) | (scaled >= 2**52)
    rounded = whole / 10**_DECIMALS
    rounded[in_doubt] = [
        round(value, _DECIMALS) for value in distances[in_doubt].tolist()
    ]
    return rounded
