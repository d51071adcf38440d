"""Compute exact quantiles at scale without a global sort.

Spark's ``percentile`` collects all distinct values in one task. This module instead uses a
histogram to locate the range containing each target rank, then refines it down to a single value.
Each pass is one partially aggregated ``groupBy`` with a bounded result, regardless of skew or
duplicates. Two passes are enough for millions of rows, and three for billions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    floor,
    get,
    inline,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    signum,
    struct,
    when,
)

# First pass: buckets per unit of log(1 + |x|). All finite doubles fit into 364,000 buckets.
_LOG_RESOLUTION = 256
# Later passes: maximum number of buckets per range.
_FAN_OUT = 20_000
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class ValueRange:
    """A range of ``count`` rows with values from ``low`` to ``high``; ``below`` rows precede it."""

    low: float
    high: float
    below: int
    count: int


_RangesByRank = dict[tuple[str, int], ValueRange]


@dataclass(frozen=True)
class Histogram:
    """Minimum, maximum and row count of each non-empty bucket, in ascending order."""

    low: np.ndarray
    high: np.ndarray
    count: np.ndarray

    @property
    def total(self) -> int:
        return int(self.count.sum())

    def span_at(self, rank: int, skipped: int = 0) -> ValueRange:
        """Return the bucket at zero-based ``rank``; ``skipped`` rows precede the first bucket."""
        ends = skipped + self.count.cumsum()
        idx = np.searchsorted(ends, rank, side="right")
        count = int(self.count[idx])
        return ValueRange(
            float(self.low[idx]), float(self.high[idx]), int(ends[idx]) - count, count
        )


@dataclass(frozen=True)
class Quantile:
    """A quantile of ``total`` rows, with the row counts strictly below and above it."""

    value: float | None
    total: int
    below: int
    above: int


def log_bucket(value: Column, resolution: int = _LOG_RESOLUTION) -> Column:
    """Return a value's bucket index, with ``resolution`` buckets per unit of log(1 + |x|)."""
    return signum(value) * ceil(log1p(F.abs(value)) * resolution)


def histograms(rows: DataFrame, columns: Sequence[str]) -> list[Histogram]:
    """Compute a log-scale histogram of each column in a single pass."""
    values = [col(name) for name in columns]
    return _count_buckets(rows, values, [log_bucket(value) for value in values])


def exact_quantiles(
    rows: DataFrame,
    probabilities: Mapping[str, Sequence[float]],
    coarse_histograms: Mapping[str, Histogram] | None = None,
) -> dict[str, list[Quantile]]:
    """Compute exact quantiles at the given probabilities for each named column of finite doubles.

    Probability p maps to the zero-based position p * (n - 1) of the n sorted non-null values, with
    linear interpolation; the value is None if n is 0. ``rows`` is scanned several times. Passing
    precomputed ``coarse_histograms`` skips the only unfiltered pass.
    """
    coarse_histograms = coarse_histograms or dict(
        zip(probabilities, histograms(rows, list(probabilities)), strict=True)
    )
    positions = {
        name: [
            Fraction(str(p)) * (coarse_histograms[name].total - 1)
            for p in column_probabilities
        ]
        for name, column_probabilities in probabilities.items()
    }
    buckets = {
        (name, rank): coarse_histograms[name].span_at(rank)
        for name in probabilities
        if coarse_histograms[name].total
        for position in positions[name]
        for rank in (math.floor(position), math.ceil(position))
    }
    ranges = _resolve_exact_values(rows, buckets)

    def compute_quantile(name: str, position: Fraction) -> Quantile:
        total = coarse_histograms[name].total
        if not total:
            return Quantile(None, 0, 0, 0)
        lower = ranges[name, math.floor(position)]
        upper = ranges[name, math.ceil(position)]
        return _interpolate(lower, upper, position % 1, total)

    return {
        name: [compute_quantile(name, position) for position in positions[name]]
        for name in probabilities
    }


def value_at_rank(rows: DataFrame, column: str, rank: int) -> ValueRange:
    """Return the single-value range at the zero-based ``rank`` of a column, including ties."""
    (histogram,) = histograms(rows, [column])
    return _resolve_exact_values(rows, {(column, rank): histogram.span_at(rank)})[
        column, rank
    ]


def estimated_percentiles(
    rows: DataFrame, column: str, percents: Sequence[int], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the exact ``row_count`` and a single-pass ``estimate`` per group and ``percent``."""
    sketch = percentile_approx(
        column, [percent / 100 for percent in percents], SKETCH_ACCURACY
    )
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("row_count"), sketch.alias("estimates"))
        .select("*", posexplode(lit(list(percents))).alias("index", "percent"))
        .select(
            *keys, "percent", "row_count", get("estimates", "index").alias("estimate")
        )
    )


def _interpolate(
    lower: ValueRange, upper: ValueRange, weight: Fraction, total: int
) -> Quantile:
    value = float(Fraction(lower.low) * (1 - weight) + Fraction(upper.low) * weight)
    below = lower.below + (lower.count if lower.low < value else 0)
    at_or_below = upper.below + (upper.count if upper.low <= value else 0)
    return Quantile(value, total, below, total - at_or_below)


def _resolve_exact_values(rows: DataFrame, ranges: _RangesByRank) -> _RangesByRank:
    while unresolved := {
        key: span for key, span in ranges.items() if span.low < span.high
    }:
        ranges = ranges | _narrow_ranges(rows, unresolved)
    return ranges


def _narrow_ranges(rows: DataFrame, ranges: _RangesByRank) -> _RangesByRank:
    """Narrow the value range for each column and rank in a single pass."""
    intervals = list(dict.fromkeys((name, span) for (name, _), span in ranges.items()))
    values = [col(name) for name, _ in intervals]
    buckets, in_any_range = [], lit(False)
    for value, (_, span) in zip(values, intervals, strict=True):
        in_range = value.between(span.low, span.high)
        bucket_index = floor((value - span.low) / (span.high - span.low) * _FAN_OUT)
        buckets.append(
            when(in_range, value if span.count <= _FAN_OUT else bucket_index)
        )
        in_any_range |= in_range
    refined_histograms = _count_buckets(rows.where(in_any_range), values, buckets)
    histogram_by_interval = dict(zip(intervals, refined_histograms, strict=True))
    return {
        (name, rank): histogram_by_interval[name, span].span_at(
            rank, skipped=span.below
        )
        for (name, rank), span in ranges.items()
    }


def _count_buckets(
    rows: DataFrame, values: Sequence[Column], buckets: Sequence[Column]
) -> list[Histogram]:
    """Build one histogram per value column, skipping rows with a null bucket.

    Each bucket expression must be monotonically non-decreasing in its value.
    """
    entries = [
        struct(
            lit(i).alias("series"), bucket.cast("double").alias("bucket"), x.alias("x")
        )
        for i, (x, bucket) in enumerate(zip(values, buckets, strict=True))
    ]
    table = (
        rows.select(inline(array(*entries)))
        .where("bucket IS NOT NULL")
        .groupBy("series", "bucket")
        .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("n"))
        .toArrow()
        .sort_by("low")
    )
    series, low, high, count = (
        table[name].to_numpy() for name in ("series", "low", "high", "n")
    )
    masks = [series == i for i in range(len(entries))]
    return [Histogram(low[mask], high[mask], count[mask]) for mask in masks]
