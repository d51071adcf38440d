"""Evaluate models on held-out listings.

Models predict a unit price but are evaluated on total price: unit price times area, for both actual
and predicted values. The listed total is not used and, unlike quotes, predictions are not floored.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from parcelval.functions.aggregates import error_metrics
from parcelval.functions.prices import MILLIONS_PER_BILLION, model_display_name
from parcelval.functions.rounding import round_exact
from parcelval.operators.pricing import PriceModel, score
from parcelval.operators.sampling import take_ordered
from parcelval.schema import FOREST, LINEAR, MEASURES, MODEL_NAMES, UNIT_PRICE

METRICS = ("mae", "mse", "rmse", "r2")
PARITY_POINTS = 250
COMPARISON_POINTS = 60
LOSS_POINTS = 120


def total_price_metrics(prediction_col: str, prefix: str = "") -> list[Column]:
    """Build total-price error aggregates from the unit prices in ``prediction_col``."""
    return error_metrics(
        f"{UNIT_PRICE} * area_m2", f"{prediction_col} * area_m2", prefix
    )


def _compute_wide_metrics(
    test_df: DataFrame, models: Mapping[str, PriceModel]
) -> DataFrame:
    """Return one row per model with its metrics, plus all models' metrics in prefixed columns."""
    metrics = [
        metric for key in models for metric in total_price_metrics(key, f"{key}_")
    ]
    model_structs = [
        struct(lit(key).alias("model"), *[expr(f"{key}_{x} AS {x}") for x in METRICS])
        for key in models
    ]
    aggregated = score(test_df, models).agg(count("*").alias("test_count"), *metrics)
    return aggregated.select("*", inline(array(*model_structs)))


def holdout_errors(test_df: DataFrame, models: Mapping[str, PriceModel]) -> DataFrame:
    """Compute total-price errors on ``test_df`` in a single pass, one row per ``model`` key."""
    return _compute_wide_metrics(test_df, models).select(
        "model", "test_count", *METRICS
    )


def with_totals(predictions: DataFrame) -> DataFrame:
    """Add ``actual``, ``actual_total`` and ``predicted_total``. Requires a ``predicted`` column."""
    return predictions.selectExpr(
        "*",
        f"{UNIT_PRICE} AS actual",
        f"{UNIT_PRICE} * area_m2 AS actual_total",
        "predicted * area_m2 AS predicted_total",
    )


def with_billions(metrics: DataFrame) -> DataFrame:
    """Add MAE and RMSE in billions, and MSE in billions squared."""
    return metrics.withColumns(
        {
            "mae_billion": col("mae") / MILLIONS_PER_BILLION,
            "mse_billion2": col("mse") / MILLIONS_PER_BILLION**2,
            "rmse_billion": col("rmse") / MILLIONS_PER_BILLION,
        }
    )


def best_model(linear_r2: str, forest_r2: str) -> Column:
    """Return the key of the model with the higher R-squared. Ties go to the linear model."""
    return when(col(forest_r2) > col(linear_r2), FOREST).otherwise(LINEAR)


def compare_models(
    test_df: DataFrame, models: Mapping[str, PriceModel], train_count: int
) -> DataFrame:
    """Return the linear and forest models' holdout errors, with ``is_best`` and ``verdict``.

    The linear model is always ``primary``. The forest is a ``benchmark``, or a
    ``better_benchmark`` when it outperforms the linear model.
    """
    model = col("model")
    is_best = model == best_model(f"{LINEAR}_r2", f"{FOREST}_r2")
    verdict = when(model == LINEAR, "primary").when(is_best, "better_benchmark")
    return _compute_wide_metrics(test_df, models).select(
        model,
        model_display_name(model).alias("name"),
        lit(train_count).cast("long").alias("train_count"),
        "test_count",
        *METRICS,
        is_best.alias("is_best"),
        verdict.otherwise("benchmark").alias("verdict"),
    )


def metric_chart(comparison: DataFrame) -> DataFrame:
    """Convert ``compare_models`` output to rounded billions; the primary model has position 1."""
    return with_billions(comparison).select(
        when(col("model") == LINEAR, 1).otherwise(2).alias("position"),
        "name",
        *[
            round_exact(name, 2)
            for name in ("mae_billion", "rmse_billion", "mse_billion2")
        ],
        round_exact("r2", 3),
    )


def prediction_chart(
    test_df: DataFrame, models: Mapping[str, PriceModel], num_points: int
) -> DataFrame:
    """Return actual and predicted unit prices, to 2 decimals, for the first rows in split order."""
    order_by = ["split_key", "listing_id"]
    sample = score(
        take_ordered(test_df.select(*order_by, *MEASURES), order_by, num_points), models
    )
    return sample.withColumnRenamed(UNIT_PRICE, "actual").select(
        "position",
        col("position").cast("string").alias("label"),
        "listing_id",
        *[round_exact(name, 2) for name in ("actual", *models)],
    )


def parity_points(chart: DataFrame) -> DataFrame:
    """Unpivot ``prediction_chart`` output to one row per listing and model."""
    id_columns = ["position", "listing_id", "actual"]
    points = chart.unpivot(id_columns, list(MODEL_NAMES), "model", "predicted")
    return points.select("model", *id_columns, "predicted")


def parity_extents(chart: DataFrame) -> DataFrame:
    """Return each model's parity line limit: the largest actual or predicted value, at least 1."""

    def build_extent_expr(model: str) -> Column:
        return greatest(lit(1.0), F.max("actual"), F.max(model))

    return chart.agg(
        count("*").cast("int").alias("point_count"),
        build_extent_expr(LINEAR).alias("linear_extent"),
        build_extent_expr(FOREST).alias("forest_extent"),
    )


def loss_chart(history: DataFrame, epochs: int) -> DataFrame:
    """Downsample a loss history of ``epochs`` steps evenly from epoch 0, rounded to 6 decimals."""
    points = history.where(col("epoch") % max(epochs // LOSS_POINTS, 1) == 0)
    return points.select(
        "epoch", round_exact("train_loss", 6), round_exact("test_loss", 6)
    )
