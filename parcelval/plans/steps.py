"""Intermediate results of the larger jobs, exposed as individual steps.

Use these to trace where a listing was filtered out or how a request was priced.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from parcelval.functions.aggregates import error_metrics
from parcelval.functions.prices import quote_prices
from parcelval.functions.rounding import round_exact, round_mean
from parcelval.operators import cleaning, evaluation, statistics
from parcelval.plans.inputs import validated_requests
from parcelval.plans.market import CLEAN_COLUMNS, Market
from parcelval.schema import (
    FORM_FIELDS,
    MEASURES,
    NUMBERS,
    QUOTE_PRICES,
    REQUIRED_COLUMNS,
    SIZES,
    UNIT_PRICE,
    require_columns,
)
from parcelval.sources.tables import read_listings


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw columns required for cleaning, or raise an error listing all missing ones."""
    raw = read_listings(spark, data_dir)
    require_columns(raw.columns)
    return raw.select("listing_id", *REQUIRED_COLUMNS)


def land_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required raw columns for land listings only."""
    raw = read_listings(spark, data_dir)
    return raw.where(cleaning.is_land(raw)).select("listing_id", *REQUIRED_COLUMNS)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse land listings into typed columns; missing or unparseable values become null."""
    return cleaning.parse(land_only(spark, data_dir)).select(
        "listing_id", "district", *NUMBERS
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop parsed land listings that are missing a required value."""
    return coerce_numeric(spark, data_dir).where(cleaning.is_complete())


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep complete land listings whose sizes, district code and total price are in range."""
    return drop_incomplete(spark, data_dir).where(cleaning.is_in_range())


def quantile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim unit price outliers from in-range listings without enforcing the minimum row count."""
    market = Market.open(spark, data_dir)
    return market.in_range.where(market.trim.keeps()).select(*CLEAN_COLUMNS)


def min_rows_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean row count and the minimum required for training; fail if it is not met."""
    market = Market.open(spark, data_dir)
    min_rows = lit(market.settings.min_rows)
    return market.clean.agg(count("*").alias("row_count"), min_rows.alias("min_rows"))


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four model features, in order, and the unit price of each clean listing."""
    return Market.open(spark, data_dir).clean.select("listing_id", *MEASURES)


def _select_district_stat(spark: SparkSession, data_dir: str, figure: str) -> DataFrame:
    stats = statistics.compute_district_stats(Market.open(spark, data_dir).clean)
    return stats.select("district", figure)


def district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean listings by district name."""
    return _select_district_stat(spark, data_dir, "listing_count")


def district_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted mean unit price by district name, rounded to 2 decimals."""
    return _select_district_stat(spark, data_dir, "avg_price")


def district_avg_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean area by district name, rounded to 2 decimals."""
    return _select_district_stat(spark, data_dir, "avg_area")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's train and test error metrics on its target, the unit price."""
    market = Market.open(spark, data_dir)
    by_split = market.linear.transform(market.split).groupBy("is_test")
    return by_split.agg(
        count("*").alias("row_count"), *error_metrics(UNIT_PRICE, "predicted")
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's total price error metrics on the holdout set."""
    market = Market.open(spark, data_dir)
    return evaluation.holdout_errors(market.test, market.models)


def metric_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's holdout metrics in millions and, unrounded, in billions."""
    return evaluation.with_billions(holdout_evaluation(spark, data_dir))


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the saved model with the higher holdout R-squared and return each one's ``verdict``."""
    comparison = Market.open(spark, data_dir).comparison()
    return comparison.select("model", "name", "r2", "is_best", "verdict")


def request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated requests with defaults for omitted fields and parsed sizes."""
    return validated_requests(spark, data_dir).select(
        "request_id", *FORM_FIELDS, "model"
    )


def district_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each request's district name to its code, or to null if the name is unknown."""
    return validated_requests(spark, data_dir).select(
        "request_id", "district", "district_code"
    )


def district_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each request's district to its display label, falling back to the name if unknown."""
    return validated_requests(spark, data_dir).select(
        "request_id", "district", "district_label"
    )


def total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear prediction and derived quote prices for each clean listing."""
    market = Market.open(spark, data_dir)
    prices = quote_prices(col("predicted"), col("area_m2"))
    quotes = market.linear.transform(market.clean).withColumns(prices)
    return quotes.select("listing_id", "predicted", *QUOTE_PRICES)


def report_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply report rounding to each clean listing's sizes and unit price.

    ``price_as_mean`` is the unit price rounded with the separate rule used for district means.
    """
    return Market.open(spark, data_dir).clean.select(
        "listing_id",
        *[round_exact(size, 1) for size in SIZES],
        round_exact(UNIT_PRICE, 2),
        round_mean(col(UNIT_PRICE), 2).alias("price_as_mean"),
    )
