"""The primary model: linear regression of unit price on the features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelval.models.descent import SquaredLoss, unstandardize_weights
from parcelval.models.moments import Moments, aggregate_moments
from parcelval.schema import FEATURES, UNIT_PRICE
from parcelval.settings import DEFAULTS, Settings
from parcelval.sources.location import Location
from parcelval.sources.tables import create_local_dataframe

# Suffix for each measure in column names such as ``z_area``, ``w_area`` and ``coef_area``.
SHORT_NAMES = {
    "area_m2": "area",
    "frontage_m": "frontage",
    "road_width_m": "road",
    "district_code": "district",
    UNIT_PRICE: "label",
}
WEIGHT_COLUMNS = ("w_intercept", *(f"w_{SHORT_NAMES[name]}" for name in FEATURES))


@dataclass(frozen=True)
class LinearModel:
    """A fitted model: standardized weights (intercept first) and scaling stats (label last)."""

    features: list[str]
    weights: list[float]
    means: list[float]
    deviations: list[float]
    train_count: int

    @property
    def coefficients(self) -> list[float]:
        """The intercept and each feature's slope in original units."""
        return unstandardize_weights(
            *map(np.array, (self.weights, self.means, self.deviations))
        ).tolist()

    def prediction(self) -> Column:
        """Return an expression predicting unit price from the features. It may be negative."""
        intercept, *slopes = self.coefficients
        terms = (
            col(name) * slope for name, slope in zip(self.features, slopes, strict=True)
        )
        return sum(terms, lit(intercept))

    def transform(self, plots: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add the predicted unit price as ``output_col``."""
        return plots.withColumn(output_col, self.prediction())

    def explain(self, plots: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add the baseline (mean price), then each feature's contribution, as ``output_cols``."""
        terms = zip(self.features, self.coefficients[1:], self.means[:-1], strict=True)
        contributions = [
            lit(self.means[-1]),
            *(slope * (col(x) - mean) for x, slope, mean in terms),
        ]
        return plots.withColumns(dict(zip(output_cols, contributions, strict=True)))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with its standardized ``weight`` and its ``coefficient``."""
        rows = zip(
            ["intercept", *self.features], self.weights, self.coefficients, strict=True
        )
        return create_local_dataframe(
            spark, rows, "term string, weight double, coefficient double"
        )

    def save(self, folder: Location) -> None:
        (folder / "linear.json").write_json(asdict(self))

    @classmethod
    def load(cls, folder: Location) -> LinearModel:
        return cls(**(folder / "linear.json").read_json())


@dataclass(frozen=True)
class SplitMoments:
    """Training and test moments: sufficient statistics for gradient descent and its losses."""

    features: tuple[str, ...]
    train: Moments
    test: Moments

    @classmethod
    def of(cls, plots: DataFrame, features: Sequence[str] = FEATURES) -> SplitMoments:
        """Compute training and test moments in a single pass, grouping by ``is_test``."""
        columns = [*features, UNIT_PRICE]
        split_stats = (
            aggregate_moments(plots, ["is_test"], columns).toArrow().sort_by("is_test")
        )
        if split_stats["is_test"].to_pylist() != [False, True]:
            raise ValueError("A fit needs both training and test rows")
        moments = Moments.from_arrow(split_stats, len(columns))
        return cls(tuple(features), moments[0], moments[1])

    @property
    def train_loss(self) -> SquaredLoss:
        return SquaredLoss.of(self.train, scaled_by=self.train)

    @property
    def test_loss(self) -> SquaredLoss:
        """The test loss, standardized with training statistics to avoid data leakage."""
        return SquaredLoss.of(self.test, scaled_by=self.train)

    def standardized(self) -> dict[str, Column]:
        """Return z-score expressions for the features and label, using training statistics."""
        names = [*self.features, UNIT_PRICE]
        scaling = zip(
            names, self.train.mean.tolist(), self.train.deviation.tolist(), strict=True
        )
        return {name: (col(name) - mean) / stddev for name, mean, stddev in scaling}

    def fit(self, settings: Settings = DEFAULTS) -> LinearModel:
        """Fit by gradient descent from zero weights, without regularization or early stopping."""
        weights = self.train_loss.descend(settings.learning_rate, settings.epochs)
        return LinearModel(
            features=list(self.features),
            weights=weights.tolist(),
            means=self.train.mean.tolist(),
            deviations=self.train.deviation.tolist(),
            train_count=int(self.train.count),
        )

    def loss_history(
        self, spark: SparkSession, settings: Settings = DEFAULTS
    ) -> DataFrame:
        """Return training and test loss per epoch of ``fit``; epoch 0 follows the first update."""
        epochs = np.arange(settings.epochs)
        weights = self.train_loss.descend(settings.learning_rate, epochs + 1)
        columns = (epochs, self.train_loss.at(weights), self.test_loss.at(weights))
        rows = zip(*(column.tolist() for column in columns), strict=True)
        return create_local_dataframe(
            spark, rows, "epoch int, train_loss double, test_loss double"
        )
