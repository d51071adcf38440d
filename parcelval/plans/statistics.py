"""Jobs that compute descriptive statistics for the clean listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from parcelval.operators import statistics
from parcelval.operators.joins import lookup_join
from parcelval.operators.requests import encode_district
from parcelval.plans.market import Market
from parcelval.schema import FEATURES, LINEAR, MODEL_NAMES, TOTAL_PRICE, UNIT_PRICE
from parcelval.sources.sinks import Table
from parcelval.sources.tables import read_districts
from parcelval.sources.workspace import resolve_output_dir

# Relative tolerance when comparing a listed total with unit price times area.
TOTAL_TOLERANCE = 0.01


def district_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the listing count, mean unit price and mean area for each district.

    Listings are matched on exact district name; their own district code is ignored.
    """
    stats = statistics.compute_district_stats(Market.open(spark, data_dir).clean)
    report = statistics.district_report(stats, read_districts(spark, data_dir))
    return Table(resolve_output_dir(spark, out)).replace(report)


def district_name_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report statistics for every district name in the data, whether ``known`` or not."""
    stats = statistics.compute_district_stats(Market.open(spark, data_dir).clean)
    return encode_district(stats, read_districts(spark, data_dir)).selectExpr(
        "district",
        "district_code IS NOT NULL AS known",
        "district_label AS label",
        *statistics.DISTRICT_STAT_COLUMNS,
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training data: row count, split sizes and features."""
    return Market.open(spark, data_dir).split.agg(
        count("*").alias("row_count"),
        count_if(~col("is_test")).alias("train_count"),
        count_if("is_test").alias("test_count"),
        lit(len(FEATURES)).alias("feature_count"),
        lit(list(FEATURES)).alias("feature_names"),
        lit(MODEL_NAMES[LINEAR]).alias("primary_algorithm"),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the features and unit price as 25 heatmap cells."""
    correlations = statistics.correlations(Market.open(spark, data_dir).clean)
    return correlations.select("position", "x", "y", "v")


def correlation_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the features and unit price as a square matrix."""
    return statistics.correlation_table(
        statistics.correlations(Market.open(spark, data_dir).clean)
    )


def district_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each size feature with unit price per district, to control for location."""
    clean = Market.open(spark, data_dir).clean
    return statistics.district_correlations(clean, read_districts(spark, data_dir))


def upper_tail_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the top 2% of clean listings by area and by unit price, which would dominate a trend."""
    trimmed = statistics.trim_upper_tails(Market.open(spark, data_dir).clean)
    return trimmed.select("listing_id", "area_m2", UNIT_PRICE)


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 350 listings deterministically to chart unit price ``y`` against area ``x``."""
    return statistics.round_chart_points(
        statistics.scatter_sample(upper_tail_filter(spark, data_dir))
    )


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``start`` and ``end`` points of the least-squares line fitted to the sample."""
    sample = statistics.scatter_sample(upper_tail_filter(spark, data_dir))
    return statistics.round_chart_points(statistics.trend_endpoints(sample))


def district_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress unit price on area, per district and overall, excluding only the upper tails."""
    trimmed = statistics.trim_upper_tails(Market.open(spark, data_dir).clean)
    return statistics.district_trends(trimmed, read_districts(spark, data_dir))


def district_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by district name and code, and check each pair against the lookup table.

    Models train on a listing's own code, but quotes derive the code from the name.
    """
    pair_counts = (
        Market.open(spark, data_dir).clean.groupBy("district", "district_code").count()
    )
    expected = read_districts(spark, data_dir).withColumnRenamed(
        "district_code", "expected_code"
    )
    status = (
        when(isnull("expected_code"), "unknown_name")
        .when(col("expected_code") == col("district_code"), "match")
        .otherwise("mismatch")
    )
    return lookup_join(pair_counts, expected, "district").select(
        "district",
        "district_code",
        "expected_code",
        status.alias("status"),
        col("count").alias("listing_count"),
    )


def listed_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile listed totals with unit price times area (used in evaluation) by district name."""
    listed = col(TOTAL_PRICE)
    implied = col(UNIT_PRICE) * col("area_m2")
    by_district = Market.open(spark, data_dir).clean.groupBy("district")
    return by_district.agg(
        count("*").alias("listing_count"),
        F.sum(listed).alias("listed_total"),
        F.sum(implied).alias("implied_total"),
        count_if(F.abs(implied - listed) > TOTAL_TOLERANCE * implied).alias(
            "off_count"
        ),
    )
