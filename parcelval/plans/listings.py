"""Jobs that parse, validate and clean the listings."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from parcelval.operators import cleaning
from parcelval.operators.joins import filter_known_districts
from parcelval.operators.quantiles import estimated_percentiles
from parcelval.plans.market import CLEAN_COLUMNS, Market
from parcelval.schema import NUMBERS, UNIT_PRICE
from parcelval.settings import DEFAULTS
from parcelval.sources.csv_export import read_listing_export
from parcelval.sources.location import Location
from parcelval.sources.sinks import Table
from parcelval.sources.tables import read_districts, read_listings
from parcelval.sources.workspace import materialize, resolve_output_dir, new_scratch_dir

SPREAD_PERCENTS = (5, 25, 50, 75, 95)


def parse_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric listing columns; invalid numbers and missing-value markers become null."""
    parsed = cleaning.parse(read_listings(spark, data_dir))
    if "property_type" not in parsed.columns:
        parsed = parsed.withColumn("property_type", lit(None).cast("string"))
    return parsed.select("listing_id", "property_type", "district", *NUMBERS)


def clean_listings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the output table with the land listings that pass all cleaning rules.

    Fails without publishing if required columns are missing or too few listings remain.
    """
    clean = Market.open(spark, data_dir).clean
    return Table(resolve_output_dir(spark, out)).replace(clean.select(*CLEAN_COLUMNS))


def clean_export(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Like ``clean_listings``, for a CSV file or a directory of plain and compressed CSV files.

    Records without a numeric ID get a content-derived one. Duplicate records are preserved.
    """
    market = Market(
        lambda: read_listing_export(Location(spark, source)), new_scratch_dir(spark)
    )
    return Table(resolve_output_dir(spark, out)).replace(
        market.clean.select(*CLEAN_COLUMNS)
    )


def listing_rejects(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine each rejected listing with its first failing rule and column.

    The published table also includes the raw values so that they can be corrected.
    """
    market = Market.open(spark, data_dir)
    rejects = cleaning.flag_rejects(market.raw, market.trim).where("reason IS NOT NULL")
    reject_columns = ["listing_id", "reason", "column_name"]
    quarantine = Table(resolve_output_dir(spark, out))
    return quarantine.replace(rejects.select(*reject_columns, "raw.*")).select(
        *reject_columns
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings kept and dropped by each cleaning rule, and report whether enough remain."""
    market = Market.open(spark, data_dir)
    return cleaning.compute_funnel(cleaning.flag_rejects(market.raw, market.trim))


def trim_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact unit price trim bounds and the number of listings outside each."""
    market = Market.open(spark, data_dir)
    low, high = (
        lit(bound).cast("double") for bound in (market.trim.low, market.trim.high)
    )
    return market.in_range.agg(
        count("*").alias("row_count"),
        low.alias("p05"),
        high.alias("p95"),
        count_if(col(UNIT_PRICE) < low).alias("below"),
        count_if(col(UNIT_PRICE) > high).alias("above"),
    )


def approx_trim_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower and upper trim bounds in a single pass over the raw listings."""
    in_range = cleaning.in_range_listings(read_listings(spark, data_dir))
    percentiles = [round(quantile * 100) for quantile in DEFAULTS.trim_quantiles]
    estimates = estimated_percentiles(in_range, UNIT_PRICE, percentiles)
    return estimates.withColumnRenamed("estimate", "bound")


def approx_clean_listings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish clean listings trimmed at approximate bounds, storing the bounds as metadata.

    Returns every in-range listing with a ``kept`` flag.
    """
    in_range = cleaning.in_range_listings(read_listings(spark, data_dir))
    in_range = materialize(in_range.select(*CLEAN_COLUMNS))
    bounds = cleaning.estimate_trim_bounds(in_range)
    cleaning.require_min_rows(bounds.kept)
    Table(resolve_output_dir(spark, out)).replace(
        in_range.where(bounds.keeps()), trim=asdict(bounds)
    )
    return in_range.select("listing_id", UNIT_PRICE, bounds.keeps().alias("kept"))


def approx_district_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate untrimmed unit price percentiles per district, to show what trimming removes."""
    in_range = cleaning.in_range_listings(read_listings(spark, data_dir))
    matched = filter_known_districts(in_range, read_districts(spark, data_dir))
    estimates = estimated_percentiles(
        matched, UNIT_PRICE, SPREAD_PERCENTS, keys=["district"]
    )
    return estimates.withColumnRenamed("estimate", "unit_price")
