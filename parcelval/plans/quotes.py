"""Jobs that validate and price requests from the request log and the raw page log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    lit,
    size,
    try_divide,
)

from parcelval.models.linear import SHORT_NAMES
from parcelval.operators import pages
from parcelval.operators.comparables import with_comparables
from parcelval.operators.pricing import (
    PriceModel,
    with_quote_prices,
    quotes_and_rejections,
)
from parcelval.operators.requests import filter_accepted
from parcelval.plans.inputs import validated_requests
from parcelval.plans.market import Market
from parcelval.schema import (
    FEATURES,
    FOREST,
    FORM_FIELDS,
    LINEAR,
    QUOTE_PRICES,
    UNIT_PRICE,
)
from parcelval.sources.sinks import Table
from parcelval.sources.tables import read_districts, read_table
from parcelval.sources.workspace import resolve_output_dir


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated requests with defaults, encoded district and first validation error."""
    return validated_requests(spark, data_dir).select(
        "request_id", *FORM_FIELDS, "district_code", "district_label", "model", "error"
    )


def price_quotes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish a quote from the requested model, or a rejection reason, for each request.

    Reuses the models saved for these listings, fitting them only if missing. The table is fully
    overwritten, so reruns do not create duplicates.
    """
    models = Market.open(spark, data_dir).models
    responses = quotes_and_rejections(validated_requests(spark, data_dir), models)
    return Table(resolve_output_dir(spark, out)).replace(responses)


def linear_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price all accepted requests for the linear model, without loading or fitting the forest."""
    requests = filter_accepted(validated_requests(spark, data_dir), LINEAR)
    quotes = with_quote_prices(requests, {LINEAR: Market.open(spark, data_dir).linear})
    return quotes.select("request_id", "session_id", "ts", *QUOTE_PRICES)


def explain_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute area, frontage, road and district contributions to each quote under both models.

    A model's base value and four feature contributions sum to its unit price before clipping at
    zero.
    """
    market = Market.open(spark, data_dir)
    requests = filter_accepted(validated_requests(spark, data_dir))
    explained = requests.select("request_id", "model", *FEATURES)
    terms = ("base", *(SHORT_NAMES[name] for name in FEATURES))
    for prefix, model in (("linear", market.linear), ("forest", market.forest)):
        explained = model.explain(explained, [f"{prefix}_{term}" for term in terms])
    return explained.drop(*FEATURES)


def comparable_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each requested plot from the five clean listings in its district nearest in size."""
    market = Market.open(spark, data_dir)
    stddevs = dict(zip(FEATURES, market.linear.deviations[:-1], strict=True))
    requests = filter_accepted(validated_requests(spark, data_dir)).select(
        "request_id", *FORM_FIELDS
    )
    prices = col("comparables")[UNIT_PRICE]
    total = aggregate(prices, lit(0.0), lambda acc, price: acc + price)
    mean = try_divide(total, size(prices))
    return with_comparables(requests, market.clean, stddevs).select(
        "request_id",
        col("comparables.listing_id").alias("listing_ids"),
        array_max("comparables.distance").alias("max_distance"),
        array_min(prices).alias("low_unit_price"),
        mean.alias("mean_unit_price"),
        array_max(prices).alias("high_unit_price"),
        (mean * col("area_m2")).alias("price_million_vnd"),
    )


def page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and validate the price requests in the raw page log."""
    hits = read_table(spark, data_dir, "page_hits")
    districts = read_districts(spark, data_dir)
    requests = pages.page_requests(hits, districts)
    return requests.select("hit_id", "session_id", "ts", "model", *FORM_FIELDS, "error")


def linear_page_quotes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish a quote, or an error, for every price request to the linear page."""
    responses = _page_quotes(
        spark, data_dir, LINEAR, Market.open(spark, data_dir).linear
    )
    return Table(resolve_output_dir(spark, out)).replace(responses)


def forest_page_quotes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish a forest quote, or an error, for every price request to the analytics page."""
    responses = _page_quotes(
        spark, data_dir, FOREST, Market.open(spark, data_dir).forest
    )
    return Table(resolve_output_dir(spark, out)).replace(responses)


def _page_quotes(
    spark: SparkSession, data_dir: str, key: str, model: PriceModel
) -> DataFrame:
    hits = read_table(spark, data_dir, "page_hits")
    districts = read_districts(spark, data_dir)
    quotes = with_quote_prices(pages.page_requests(hits, districts, key), {key: model})
    return quotes.select(
        "hit_id", "session_id", "district_label", "error", *QUOTE_PRICES
    )
