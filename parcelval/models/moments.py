"""Sufficient statistics for linear regression: counts, means and covariances."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from parcelval.functions import aggregates


def aggregate_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute one row of moments per group in a single pass with map-side partial aggregation."""
    return df.groupBy(*keys).agg(*aggregates.moments(columns))


def merge_moments(
    partials: DataFrame, keys: Sequence[str], num_columns: int
) -> DataFrame:
    """Merge each group's few partial ``aggregate_moments`` rows over ``num_columns`` columns."""
    indices = range(num_columns)
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    means = [
        f"sum(count * mean[{i}]) {window} / sum(count) {window} AS mean_{i}"
        for i in indices
    ]
    covariance_terms = [
        f"covariance[{i * num_columns + j}] + (mean[{i}] - mean_{i}) * (mean[{j}] - mean_{j})"
        for i in indices
        for j in indices
    ]
    arrays = {
        "mean": [f"first(mean_{i})" for i in indices],
        "covariance": [
            f"sum(count * ({term})) / sum(count)" for term in covariance_terms
        ],
        "low": [f"min(low[{i}])" for i in indices],
        "high": [f"max(high[{i}])" for i in indices],
    }
    pooled = [
        expr(f"array({', '.join(terms)})").alias(name) for name, terms in arrays.items()
    ]
    return (
        partials.selectExpr("*", *means)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *pooled)
    )


def outer_products(vectors: np.ndarray) -> np.ndarray:
    """Return the outer product of each vector with itself."""
    return vectors[..., :, None] * vectors[..., None, :]


@dataclass(frozen=True)
class Moments:
    """The moments of one group of rows, or of many groups along a leading axis."""

    count: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table | pa.RecordBatch, num_columns: int) -> Moments:
        """Build moments from the output of ``aggregate_moments`` over ``num_columns`` columns."""

        def read_column(name: str, *shape: int) -> np.ndarray:
            return np.asarray(pc.list_flatten(table[name])).reshape(-1, *shape)

        return cls._without_noise(
            np.asarray(table["count"]),
            read_column("mean", num_columns),
            read_column("covariance", num_columns, num_columns),
            read_column("low", num_columns),
            read_column("high", num_columns),
        )

    @classmethod
    def _without_noise(cls, count, mean, covariance, low, high) -> Moments:
        """Remove rounding error from constant columns: use the exact mean and zero covariance."""
        varies = low < high
        return cls(
            count,
            np.where(varies, mean, low),
            covariance * outer_products(varies),
            low,
            high,
        )

    def __getitem__(self, index) -> Moments:
        return Moments(**{name: values[index] for name, values in vars(self).items()})

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations; 1 for a constant column, so it standardizes to zero."""
        stddev = np.sqrt(np.diagonal(self.covariance, axis1=-2, axis2=-1))
        return np.where(stddev > 0, stddev, 1.0)

    def pooled(self) -> Moments:
        """Return the moments of all groups combined."""
        weights = self.count / self.count.sum()
        mean = weights @ self.mean
        covariance = np.tensordot(
            weights, self.covariance + outer_products(self.mean - mean), axes=1
        )
        low = self.low.min(axis=0)
        high = self.high.max(axis=0)
        return self._without_noise(self.count.sum(), mean, covariance, low, high)
