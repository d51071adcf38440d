"""Jobs that split the clean listings, fit the two models and evaluate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from parcelval.models.linear import SHORT_NAMES
from parcelval.operators import evaluation
from parcelval.operators.pricing import PriceModel, score
from parcelval.operators.sampling import is_stable_test
from parcelval.plans.market import Market
from parcelval.plans.release import Release, write_models
from parcelval.schema import FOREST, LINEAR, MEASURES, MODEL_NAMES
from parcelval.sources.publication import VersionedOutput
from parcelval.sources.tables import read_districts, create_local_dataframe
from parcelval.sources.workspace import resolve_output_dir


def train_and_compare_models(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the full training pipeline: clean, split, fit both models and identify the better one.

    Both models, their holdout metrics and the loss history are published atomically, so a failed
    run leaves the previous release intact. Returns the metrics, one row per model.
    """
    market = Market.open(spark, data_dir)
    market.fit_linear()
    market.fit_forest()
    releases = VersionedOutput(resolve_output_dir(spark, out))
    return Release(
        releases.publish(lambda staging_dir: write_models(market, staging_dir))
    ).metrics()


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean features and labels, with exactly 20% of rows (rounded down) as ``is_test``."""
    split = Market.open(spark, data_dir).split
    return split.select("listing_id", "split_key", "is_test", *MEASURES)


def stable_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of the listings, keeping split assignments stable as the dataset grows."""
    clean = Market.open(spark, data_dir).clean
    return clean.select("listing_id", "district", is_stable_test().alias("is_test"))


def train_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training-set mean and population standard deviation used to scale each measure."""
    moments = Market.open(spark, data_dir).moments.train
    column_stats = zip(
        MEASURES, moments.mean.tolist(), moments.deviation.tolist(), strict=True
    )
    rows = [
        (name, int(moments.count), mean, stddev) for name, mean, stddev in column_stats
    ]
    ddl = "column_name string, row_count bigint, mean double, deviation double"
    return create_local_dataframe(spark, rows, ddl)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the training and test rows for gradient descent and add a bias term of 1."""
    market = Market.open(spark, data_dir)
    z_scores = [
        z.alias(f"z_{SHORT_NAMES[c]}") for c, z in market.moments.standardized().items()
    ]
    return market.split.select(
        "listing_id", "is_test", lit(1.0).alias("bias"), *z_scores
    )


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the linear model, and return its weights and coefficients."""
    return Market.open(spark, data_dir).fit_linear().terms(spark)


def loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and test loss, in standardized units, after each gradient descent step."""
    return Market.open(spark, data_dir).moments.loss_history(spark)


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the benchmark forest, and return all its tree nodes."""
    return Market.open(spark, data_dir).fit_forest().nodes()


def _scores(market: Market, model: PriceModel) -> DataFrame:
    return evaluation.with_totals(model.transform(market.split)).select(
        "listing_id",
        "is_test",
        "actual",
        "predicted",
        "actual_total",
        "predicted_total",
    )


def linear_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean listing's actual unit and total price with the linear predictions."""
    market = Market.open(spark, data_dir)
    return _scores(market, market.linear)


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean listing's actual unit and total price with the forest predictions."""
    market = Market.open(spark, data_dir)
    return _scores(market, market.forest)


def linear_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's holdout metrics on total price, in millions and in billions."""
    market = Market.open(spark, data_dir)
    metrics = market.linear.transform(market.test).agg(
        lit(MODEL_NAMES[LINEAR]).alias("name"),
        count("*").alias("test_count"),
        *evaluation.total_price_metrics("predicted"),
    )
    return evaluation.with_billions(metrics)


def holdout_errors_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' total price metrics per known district; null if it has no test rows."""
    market = Market.open(spark, data_dir)
    metrics = (
        score(market.test, market.models)
        .groupBy("district")
        .agg(
            count("*").alias("test_count"),
            *evaluation.total_price_metrics(LINEAR, "linear_"),
            *evaluation.total_price_metrics(FOREST, "forest_"),
        )
        .drop("linear_mse", "forest_mse")
    )
    districts = read_districts(spark, data_dir).select("district")
    return districts.join(metrics, "district", "left").fillna(0, ["test_count"])


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's feature importances alongside the linear model's weights."""
    market = Market.open(spark, data_dir)
    weights = market.linear.terms(spark).selectExpr(
        "term AS feature", "weight AS linear_weight"
    )
    features = weights.where("feature != 'intercept'")
    return features.join(market.forest.importances(), "feature", "left").fillna(0)
