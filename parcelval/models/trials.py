"""Evaluate a table of weights and gradient descent hyperparameters against the same listings.

Only the listings' moments are needed, which avoids a cross join between trials and listings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from parcelval.models.descent import SquaredLoss
from parcelval.models.linear import WEIGHT_COLUMNS, SplitMoments

# Weights below this magnitude are treated as numerical noise and reported as zero.
NEGLIGIBLE_WEIGHT = 1e-6

_WEIGHTS_AND_LABEL = (*WEIGHT_COLUMNS, "-1")


def compute_losses(trials: DataFrame, moments: SplitMoments) -> DataFrame:
    """Compute ``train_loss`` and ``test_loss`` for each trial's weights."""

    def build_loss_expr(loss: SquaredLoss) -> Column:
        pairs = zip(_WEIGHTS_AND_LABEL, _residual_products(loss), strict=True)
        return expr(
            f"greatest({' + '.join(f'{w} * {product}' for w, product in pairs)}, 0D)"
        )

    return trials.select(
        "trial_id",
        build_loss_expr(moments.train_loss).alias("train_loss"),
        build_loss_expr(moments.test_loss).alias("test_loss"),
    )


def apply_gradient_step(trials: DataFrame, moments: SplitMoments) -> DataFrame:
    """Return each trial's weights after one full-batch gradient step at its ``learning_rate``."""
    pairs = zip(
        WEIGHT_COLUMNS, _residual_products(moments.train_loss)[:-1], strict=True
    )
    update_exprs = [
        f"{w} - learning_rate * 2 * {product} AS {w}" for w, product in pairs
    ]
    return _zero_negligible(trials.selectExpr("trial_id", *update_exprs))


def run_sweep(trials: DataFrame, moments: SplitMoments) -> DataFrame:
    """Train each trial for its number of ``epochs`` and return the final weights and losses."""
    train_loss = moments.train_loss
    test_loss = moments.test_loss
    result_columns = (*WEIGHT_COLUMNS, "train_loss", "test_loss")

    def train_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            initial_weights = np.column_stack([batch[name] for name in WEIGHT_COLUMNS])
            weights = train_loss.descend(
                batch["learning_rate"], np.asarray(batch["epochs"]), initial_weights
            )
            columns = [
                batch["trial_id"],
                *weights.T,
                train_loss.at(weights),
                test_loss.at(weights),
            ]
            yield pa.record_batch(columns, names=["trial_id", *result_columns])

    ddl = ", ".join(["trial_id bigint", *(f"{name} double" for name in result_columns)])
    return _zero_negligible(trials.mapInArrow(train_batches, ddl))


def _residual_products(loss: SquaredLoss) -> list[str]:
    """Build SQL for the mean product of the residual with the bias, each feature and the label."""
    return [
        f"({' + '.join(f'{w} * {p!r}D' for w, p in zip(_WEIGHTS_AND_LABEL, row, strict=True))})"
        for row in loss.products.tolist()
    ]


def _zero_negligible(trials: DataFrame) -> DataFrame:
    return trials.withColumns(
        {
            w: expr(f"IF(abs({w}) < {NEGLIGIBLE_WEIGHT}D, 0D, {w})")
            for w in WEIGHT_COLUMNS
        }
    )
