"""Model tuning and evaluation experiments. None of these jobs modifies a saved model."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, conv, substring

from parcelval.functions.periods import month_start
from parcelval.models import trials
from parcelval.models.bagging import fit_forest
from parcelval.models.linear import WEIGHT_COLUMNS, SplitMoments
from parcelval.models.linear_groups import (
    coefficient_columns,
    fit_per_group,
    fit_out_of_fold,
    with_test_metrics,
)
from parcelval.operators.evaluation import holdout_errors
from parcelval.operators.joins import filter_known_districts
from parcelval.operators.sampling import take_ordered
from parcelval.plans.market import Market
from parcelval.schema import FEATURES, SIZES
from parcelval.sources.tables import read_districts, read_table, create_local_dataframe
from parcelval.sources.workspace import materialize, new_scratch_dir

FOLDS = 5
FOREST_DEPTHS = (3, 6, 9)

_COUNT_COLUMNS = ("train_count", "test_count")
_METRIC_COLUMNS = ("mae", "rmse", "r2")
_SLOPE_DDL = ", ".join(f"{name} double" for name in WEIGHT_COLUMNS[1:])


def mse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE of each trial's weights on the standardized training and test sets."""
    moments = Market.open(spark, data_dir).moments
    return trials.compute_losses(read_table(spark, data_dir, "descent_trials"), moments)


def gradient_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's weights after one full-batch gradient step at its learning rate."""
    moments = Market.open(spark, data_dir).moments
    return trials.apply_gradient_step(
        read_table(spark, data_dir, "descent_trials"), moments
    )


def descent_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final weights and losses for each trial's initialization, learning rate and epochs."""
    moments = Market.open(spark, data_dir).moments
    return trials.run_sweep(read_table(spark, data_dir, "descent_trials"), moments)


def least_squares_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weights and losses from gradient ``descent`` with the least-squares ``optimum``."""
    moments = Market.open(spark, data_dir).moments
    train_loss = moments.train_loss
    test_loss = moments.test_loss
    solutions = {
        "descent": moments.fit().weights,
        "optimum": train_loss.optimum().tolist(),
    }
    rows = [
        (
            solver,
            *weights[1:],
            float(train_loss.at(weights)),
            float(test_loss.at(weights)),
        )
        for solver, weights in solutions.items()
    ]
    ddl = f"solver string, {_SLOPE_DDL}, train_loss double, test_loss double"
    return create_local_dataframe(spark, rows, ddl)


def interaction_feature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear models with and without an area * frontage interaction term.

    Adding the term may flip the sign of the frontage coefficient.
    """
    market = Market.open(spark, data_dir)
    split = market.split.withColumn("product", col("area_m2") * col("frontage_m"))
    base = market.linear
    extended = SplitMoments.of(split, [*FEATURES, "product"]).fit()
    weights = create_local_dataframe(
        spark,
        [("base", *base.weights[1:], None), ("with_product", *extended.weights[1:])],
        f"variant string, {_SLOPE_DDL}, w_product double",
    )
    metrics = holdout_errors(
        split.where("is_test"), {"base": base, "with_product": extended}
    )
    return weights.join(metrics.selectExpr("model AS variant", "rmse", "r2"), "variant")


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5-fold cross-validation of the linear model and return the metrics for each fold."""
    market = Market.open(spark, data_dir)
    key_prefix = conv(substring("split_key", 1, 8), 16, 10).cast("long")
    plots = market.split.withColumn("fold", (key_prefix % FOLDS).cast("int"))
    models = fit_out_of_fold(plots, "fold", trains=np.not_equal)
    return with_test_metrics(models, plots, "fold").select(
        "fold", *_COUNT_COLUMNS, *_METRIC_COLUMNS
    )


def monthly_refit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model on each month's new listings, training on all earlier months."""
    market = Market.open(spark, data_dir)
    dated_listings = market.clean.where("posted_at IS NOT NULL")
    plots = dated_listings.withColumn("month_start", month_start("posted_at"))
    models = fit_out_of_fold(plots, "month_start", np.less, market.settings.min_rows)
    return with_test_metrics(models, plots, "month_start").select(
        "month_start", *_COUNT_COLUMNS, *_METRIC_COLUMNS
    )


def district_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model per district with enough training rows, omitting the district code."""
    market = Market.open(spark, data_dir)
    plots = filter_known_districts(market.split, read_districts(spark, data_dir))
    models = fit_per_group(plots.where("NOT is_test"), "district", SIZES)
    models = materialize(models.where(col("train_count") >= market.settings.min_rows))
    results = with_test_metrics(models, plots.where("is_test"), "district", SIZES)
    return results.select(
        "district", *_COUNT_COLUMNS, *coefficient_columns(SIZES), *_METRIC_COLUMNS
    )


def forest_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout metrics for each of ``FOREST_DEPTHS`` and flag the best ``r2`` as ``chosen``.

    Only the deepest forest is trained. The others are derived by pruning it.
    """
    market = Market.open(spark, data_dir)
    deepest = fit_forest(
        market.train, replace(market.settings, max_depth=max(FOREST_DEPTHS))
    )
    models, stats = {}, []
    for depth in FOREST_DEPTHS:
        model_name = f"depth_{depth}"
        forest = deepest.pruned(depth)
        models[model_name] = forest.save(new_scratch_dir(spark))
        stats.append((model_name, depth, market.train_count, forest.leaf_count))
    ddl = "model string, max_depth int, train_count bigint, leaf_count bigint"
    results = holdout_errors(market.test, models).join(
        create_local_dataframe(spark, stats, ddl), "model"
    )
    ranked = take_ordered(
        results.withColumn("negated_r2", -col("r2")),
        ["negated_r2", "max_depth"],
        len(stats),
    )
    is_best = (col("position") == 1).alias("chosen")
    return ranked.select(
        "max_depth", *_COUNT_COLUMNS, "leaf_count", *_METRIC_COLUMNS, is_best
    )
