"""Jobs that score listings with the primary model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, lit, row_number, try_divide

from parcelval.functions.prices import floor_at_zero
from parcelval.operators import cleaning
from parcelval.operators.evaluation import with_totals
from parcelval.operators.joins import filter_known_districts
from parcelval.operators.pricing import with_quote_prices
from parcelval.operators.requests import filter_accepted, validate_forms
from parcelval.plans.market import Market
from parcelval.schema import FORM_FIELDS, LINEAR, QUOTE_PRICES, TOTAL_PRICE, UNIT_PRICE
from parcelval.sources.tables import read_districts

BARGAINS_PER_DISTRICT = 20


def value_unpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quote for each unpriced land listing that passes quote request validation.

    As with any quote, the district code is looked up by name. Missing sizes are not defaulted.
    """
    market = Market.open(spark, data_dir)
    unpriced = cleaning.parse(market.raw).where(
        cleaning.is_land(market.raw) & isnull(TOTAL_PRICE) & isnull(UNIT_PRICE)
    )
    forms = unpriced.select("listing_id", *FORM_FIELDS, lit(LINEAR).alias("model"))
    plots = filter_accepted(validate_forms(forms, read_districts(spark, data_dir)))
    return with_quote_prices(plots, {LINEAR: market.linear}).select(
        "listing_id", "district", *QUOTE_PRICES
    )


def underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 plots per district by discount to the primary model's predicted price.

    Each task applies the per-district limit locally, so no task receives an entire district.
    """
    market = Market.open(spark, data_dir)
    plots = filter_known_districts(market.clean, read_districts(spark, data_dir))
    discount_window = Window.partitionBy("district").orderBy(
        desc("discount"), "listing_id"
    )
    return (
        with_totals(market.linear.transform(plots))
        .where("predicted > greatest(actual, 0)")
        .withColumn("discount", 1 - col("actual") / col("predicted"))
        .withColumn("position", row_number().over(discount_window))
        .where(col("position") <= BARGAINS_PER_DISTRICT)
        .select("district", "position", "listing_id", "actual", "predicted", "discount")
    )


def seller_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total asking price with the primary model's value for each seller's clean plots."""
    market = Market.open(spark, data_dir)
    return (
        with_totals(
            market.linear.transform(market.clean.where("seller_id IS NOT NULL"))
        )
        .groupBy("seller_id")
        .agg(
            count("*").alias("listing_count"),
            F.sum("area_m2").alias("total_area"),
            F.sum("actual_total").alias("asked_million"),
            F.sum(floor_at_zero(col("predicted_total"))).alias("value_million"),
        )
        .withColumn("ask_to_value", try_divide("asked_million", "value_million"))
    )
