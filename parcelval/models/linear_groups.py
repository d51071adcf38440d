"""Fit many linear models at once, storing each as a row of coefficients.

Regardless of the number of models, the data is scanned once for moments and once for error metrics.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from parcelval.models.descent import SquaredLoss, unstandardize_weights
from parcelval.models.linear import SHORT_NAMES
from parcelval.models.moments import Moments, aggregate_moments
from parcelval.operators.evaluation import total_price_metrics
from parcelval.operators.joins import lookup_join
from parcelval.schema import FEATURES, MEASURES, UNIT_PRICE
from parcelval.settings import DEFAULTS, Settings
from parcelval.sources.tables import create_local_dataframe


def coefficient_columns(features: Sequence[str] = FEATURES) -> list[str]:
    """Return the names of the model table columns that hold coefficients in original units."""
    return ["intercept", *(f"coef_{SHORT_NAMES[name]}" for name in features)]


def prediction_from_coefficients(features: Sequence[str] = FEATURES) -> Column:
    """Return the predicted unit price expression for plots joined to their model's coefficients."""
    terms = zip(coefficient_columns(features), ("1", *features), strict=True)
    return expr(" + ".join(f"{coefficient} * {value}" for coefficient, value in terms))


def fit_per_group(
    train: DataFrame,
    key: str,
    features: Sequence[str] = FEATURES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit one model per ``key``, standardizing each group with its own moments.

    Only one row of moments per group is sent to Python, where gradient descent is vectorized.
    """
    output_cols = [key, "train_count", *coefficient_columns(features)]

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coefficients = _fit_coefficients(
                Moments.from_arrow(batch, len(features) + 1), settings
            )
            yield pa.record_batch(
                [batch[key], batch["count"], *coefficients.T], names=output_cols
            )

    moments = aggregate_moments(train, [key], [*features, UNIT_PRICE])
    return moments.mapInArrow(fit_batches, _model_ddl(train, key, features))


def fit_out_of_fold(
    plots: DataFrame,
    key: str,
    trains: Callable[[np.ndarray, object], np.ndarray],
    min_rows: int = 1,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit an out-of-fold model for each of a small number of groups, such as folds or months.

    ``trains(all_keys, holdout_key)`` returns a mask of the groups to train on. Their moments are
    pooled, so overlapping training sets need no extra scan. Groups whose training set has fewer
    than ``min_rows`` rows are skipped.
    """
    group_stats = aggregate_moments(plots, [key], MEASURES).toArrow().sort_by(key)
    keys = np.array(group_stats[key].to_pylist())
    moments = Moments.from_arrow(group_stats, len(MEASURES))
    models = []
    for holdout_key in keys.tolist():
        train = moments[trains(keys, holdout_key)]
        if (count := int(train.count.sum())) >= min_rows:
            models.append(
                (
                    holdout_key,
                    count,
                    *_fit_coefficients(train.pooled(), settings).tolist(),
                )
            )
    return create_local_dataframe(
        plots.sparkSession, models, _model_ddl(plots, key, FEATURES)
    )


def with_test_metrics(
    models: DataFrame, test: DataFrame, key: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``test_count`` and total-price error metrics to the materialized ``models`` table.

    Each model is evaluated on the ``test`` rows with its key; metrics are null if there are none.
    """
    metrics = (
        lookup_join(test.select(key, *features, UNIT_PRICE), models, key, "inner")
        .withColumn("predicted", prediction_from_coefficients(features))
        .groupBy(key)
        .agg(F.count("*").alias("test_count"), *total_price_metrics("predicted"))
    )
    return models.join(metrics, key, "left").fillna(0, ["test_count"])


def _fit_coefficients(train: Moments, settings: Settings) -> np.ndarray:
    loss = SquaredLoss.of(train, scaled_by=train)
    weights = loss.descend(settings.learning_rate, settings.epochs)
    return unstandardize_weights(weights, train.mean, train.deviation)


def _model_ddl(plots: DataFrame, key: str, features: Sequence[str]) -> str:
    coefficients = ", ".join(f"{name} double" for name in coefficient_columns(features))
    return f"{key} {dict(plots.dtypes)[key]}, train_count bigint, {coefficients}"
