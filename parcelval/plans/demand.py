"""Jobs that analyze visitors' quote requests."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    try_divide,
    when,
)

from parcelval.functions.prices import floor_at_zero
from parcelval.models.linear import SHORT_NAMES
from parcelval.operators.pricing import score
from parcelval.operators.requests import filter_accepted
from parcelval.plans.inputs import validated_requests
from parcelval.plans.market import Market
from parcelval.schema import FOREST, LINEAR, MEASURES, SIZES
from parcelval.sources.tables import read_districts

# HyperLogLog sketches with 2 ** 14 registers estimate distinct counts with a 0.8% standard error.
_SESSION_SKETCH_BITS = 14


def district_demand_and_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand (accepted requests and their sessions) with supply (listings) per district."""
    listings = Market.open(spark, data_dir).clean.groupBy("district")
    supply = listings.agg(
        count("*").alias("listing_count"), avg("area_m2").alias("avg_listed_area")
    )
    requests = filter_accepted(validated_requests(spark, data_dir)).groupBy("district")
    demand = requests.agg(
        count("*").alias("request_count"),
        count_distinct("session_id").alias("session_count"),
        avg("area_m2").alias("avg_requested_area"),
    )
    return (
        read_districts(spark, data_dir)
        .select("district")
        .join(supply, "district", "left")
        .join(demand, "district", "left")
        .fillna(0, ["listing_count", "request_count", "session_count"])
        .withColumn(
            "requests_per_listing", try_divide("request_count", "listing_count")
        )
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two models' predicted unit prices on accepted requests, per district."""
    requests = filter_accepted(validated_requests(spark, data_dir))
    linear_price = floor_at_zero(col(LINEAR))
    forest_price = floor_at_zero(col(FOREST))
    abs_diff = F.abs(linear_price - forest_price)
    return (
        score(requests, Market.open(spark, data_dir).models)
        .groupBy("district")
        .agg(
            count("*").alias("request_count"),
            avg(linear_price).alias("linear_mean"),
            avg(forest_price).alias("forest_mean"),
            avg(abs_diff).alias("mean_gap"),
            F.max(abs_diff).alias("max_gap"),
        )
    )


def quote_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests with sizes outside the training range, and linear quotes floored at zero."""
    market = Market.open(spark, data_dir)
    train = market.moments.train
    out_of_range = {
        f"{SHORT_NAMES[name]}_outside": ~col(name).between(low, high)
        for name, low, high in zip(
            MEASURES, train.low.tolist(), train.high.tolist(), strict=True
        )
        if name in SIZES
    }
    out_of_range["any_outside"] = reduce(or_, out_of_range.values())
    floored_count = when(
        col("model") == LINEAR, count_if(market.linear.prediction() < 0)
    )
    return (
        filter_accepted(validated_requests(spark, data_dir))
        .groupBy("district", "model")
        .agg(
            count("*").alias("request_count"),
            *[
                count_if(condition).alias(name)
                for name, condition in out_of_range.items()
            ],
            floored_count.alias("floored"),
        )
    )


def approx_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative sessions quoted by each model, to size the session store.

    The running total uses a window over one sketch per day rather than over individual sessions.
    """
    cumulative = hll_union_agg("sessions").over(
        Window.partitionBy("model").orderBy("quote_date")
    )
    return (
        filter_accepted(validated_requests(spark, data_dir))
        .groupBy(col("ts").cast("date").alias("quote_date"), "model")
        .agg(
            count("*").alias("quote_count"),
            hll_sketch_agg("session_id", _SESSION_SKETCH_BITS).alias("sessions"),
        )
        .withColumn("day_sessions", hll_sketch_estimate("sessions"))
        .withColumn("total_sessions", hll_sketch_estimate(cumulative))
        .drop("sessions")
    )
