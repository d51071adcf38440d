"""Maintain session state: the recent linear quote history and the last quote from each model.

Entries are ordered by ``ts``, then ``request_id``, regardless of arrival order. Both are null for
entries imported from a saved session, so those sort as older than any request.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    asc,
    col,
    desc,
    lead,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from parcelval.functions.rounding import round_exact
from parcelval.operators.pricing import PriceModel, with_quote_prices
from parcelval.operators.requests import filter_accepted
from parcelval.schema import FOREST, FORM_FIELDS, LINEAR, QUOTE_PRICES, SIZES

HISTORY_LENGTH = 8
HISTORY_FIELDS = (*FORM_FIELDS, "algorithm", "price_billion_vnd")
LAST_QUOTE_KEY = ("session_id", "model")

_NULL_REQUEST_EXPRS = (
    "CAST(NULL AS bigint) AS request_id",
    "CAST(NULL AS timestamp_ntz) AS ts",
)


def _keep_latest_entries(entries: DataFrame, *tiebreakers: Column) -> DataFrame:
    """Keep each session's latest ``HISTORY_LENGTH`` entries, ranked newest first as ``position``.

    Spark also applies the limit in each task before the shuffle, so even a skewed session
    shuffles at most eight rows per task.
    """
    recency_window = Window.partitionBy("session_id").orderBy(
        desc("ts"), desc("request_id"), *tiebreakers
    )
    ranked = entries.withColumn("position", row_number().over(recency_window))
    return ranked.where(col("position") <= HISTORY_LENGTH)


def history_entries(
    requests: DataFrame, linear_model: PriceModel, *extra_columns: str
) -> DataFrame:
    """Convert accepted linear requests into priced, rounded and labelled history entries."""
    return with_quote_prices(requests, {LINEAR: linear_model}).select(
        "session_id",
        *extra_columns,
        "request_id",
        "ts",
        *[round_exact(size, 1) for size in SIZES],
        col("district_label").alias("district"),
        "algorithm",
        round_exact("price_billion_vnd", 2),
    )


def recent_history(validated: DataFrame, linear_model: PriceModel) -> DataFrame:
    """Return entries for each session's latest accepted linear requests, with ``position``."""
    return history_entries(
        _keep_latest_entries(filter_accepted(validated, LINEAR)),
        linear_model,
        "position",
    )


def saved_history(saved_sessions: DataFrame) -> DataFrame:
    """Explode saved histories into the ``recent_history`` schema, skipping null entries."""
    entries = F.slice(array_compact("recent"), 1, HISTORY_LENGTH)
    exploded = saved_sessions.select(
        "session_id", posexplode(entries).alias("index", "entry")
    )
    fields = [f"entry.{name}" for name in HISTORY_FIELDS]
    return exploded.selectExpr(
        "session_id", "index + 1 AS position", *_NULL_REQUEST_EXPRS, *fields
    )


def merge_history(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two histories, deduplicating by request and preferring the stored entry."""
    dedup_window = Window.partitionBy("session_id", "request_id").orderBy("is_new")
    merged = (
        stored.withColumn("is_new", lit(False))
        .unionByName(new.withColumn("is_new", lit(True)))
        # A session has at most eight entries per input, and both windows can reuse this shuffle.
        .repartition("session_id")
        .withColumn("copy", row_number().over(dedup_window))
        .where("request_id IS NULL OR copy = 1")
    )
    return _keep_latest_entries(merged, asc("position")).select(*stored.columns)


def _latest_per_session_and_model(df: DataFrame) -> DataFrame:
    """Return the latest row per session and model, using map-side partial aggregation."""
    value_columns = [
        name for name in df.columns if name not in (*LAST_QUOTE_KEY, "ts", "request_id")
    ]
    latest = F.max(struct("ts", "request_id", *value_columns)).alias("newest")
    return df.groupBy(*LAST_QUOTE_KEY).agg(latest).select(*LAST_QUOTE_KEY, "newest.*")


def last_quotes(validated: DataFrame, models: Mapping[str, PriceModel]) -> DataFrame:
    """Price the latest accepted request per session and model. Duplicate rows have no effect."""
    request_columns = (*LAST_QUOTE_KEY, "request_id", "ts", *FORM_FIELDS)
    latest = _latest_per_session_and_model(
        filter_accepted(validated).select(*request_columns, "district_code", "error")
    )
    return with_quote_prices(latest, models).select(
        *request_columns, "algorithm", *QUOTE_PRICES
    )


def saved_last_quotes(saved_sessions: DataFrame) -> DataFrame:
    """Unpivot saved sessions into one row per session and model with a non-null last quote."""
    return (
        saved_sessions.withColumnsRenamed(
            {"last_linear": LINEAR, "last_forest": FOREST}
        )
        .unpivot("session_id", [LINEAR, FOREST], "model", "quote")
        .where("quote IS NOT NULL")
        .selectExpr(*LAST_QUOTE_KEY, *_NULL_REQUEST_EXPRS, "quote.*")
    )


def merge_last_quotes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` into ``stored``, keeping the latest quote per session and model.

    Both inputs have an ``outcome``, which is set to ``updated`` when a new quote replaces a stored
    one. Requests that are already stored are ignored, so replaying a batch is idempotent.
    """
    recency_window = Window.partitionBy(*LAST_QUOTE_KEY).orderBy(
        desc("ts"), desc("request_id"), "is_new"
    )
    is_update = col("is_new") & lead("is_new").over(recency_window).isNotNull()
    outcome = when(is_update, "updated").otherwise(col("outcome"))
    return (
        stored.withColumn("is_new", lit(False))
        .unionByName(new.withColumn("is_new", lit(True)))
        .withColumns({"outcome": outcome, "age": row_number().over(recency_window)})
        .where("age = 1")
        .select(*stored.columns)
    )
