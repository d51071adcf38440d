"""Streaming jobs that process price requests. Models are fixed when the job starts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    current_timestamp,
    inline,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from parcelval.functions.periods import hour_start
from parcelval.operators import sessions
from parcelval.operators.pricing import (
    PriceModel,
    with_quote_prices,
    quotes_and_rejections,
)
from parcelval.operators.requests import filter_accepted, validate
from parcelval.schema import FORM_FIELDS, LINEAR, QUOTE_PRICES
from parcelval.sources.location import Location
from parcelval.sources.sinks import KeyedTable, Table
from parcelval.streaming.batches import for_each_batch, upsert_aggregates
from parcelval.streaming.histories import stream_history_updates


def answer_requests(
    requests: DataFrame,
    districts: DataFrame,
    models: Mapping[str, PriceModel],
    out: Location,
) -> DataStreamWriter:
    """Append a quote or a rejection for each request to the table in ``out``.

    The state store holds only request IDs and never evicts them, so duplicates are detected
    however late they arrive.
    """
    responses = quotes_and_rejections(validate(requests, districts), models)
    return for_each_batch(responses, out, Table(out).append)


def keep_histories(
    requests: DataFrame, districts: DataFrame, linear: PriceModel, out: Location
) -> DataStreamWriter:
    """Maintain the eight latest linear model quotes per session in the table in ``out``.

    The state store holds only those quotes. An updated history replaces the session's rows
    without reading the table.
    """
    accepted = filter_accepted(validate(requests, districts, once=False), LINEAR)
    updates = stream_history_updates(sessions.history_entries(accepted, linear))
    return upsert_aggregates(updates, KeyedTable(out, "session_id"), ["session_id"])


def keep_last_quotes(
    requests: DataFrame,
    districts: DataFrame,
    models: Mapping[str, PriceModel],
    out: Location,
) -> DataStreamWriter:
    """Maintain the latest quote by event time per session and model in the table in ``out``.

    Session state is one maximum per model, which allows partial aggregation before the shuffle. For
    duplicate requests the first quote is kept, even if the job's models have since changed.
    """
    quotes = with_quote_prices(
        filter_accepted(validate(requests, districts, once=False)), models
    )
    quotes = quotes.withColumn("earliness", -unix_micros(current_timestamp()))
    quote_columns = (*FORM_FIELDS, "algorithm", *QUOTE_PRICES)
    entry = struct("ts", "request_id", "earliness", "model", *quote_columns)
    latest_per_model = [
        F.max(when(col("model") == key, entry)) for key in sorted(models)
    ]
    updates = (
        quotes.groupBy("session_id")
        .agg(array_compact(array(*latest_per_model)).alias("newest"))
        .select("session_id", inline("newest"))
        .select(*sessions.LAST_QUOTE_KEY, "request_id", "ts", *quote_columns)
    )
    return upsert_aggregates(updates, KeyedTable(out, "session_id"), ["session_id"])


def count_outcomes(
    requests: DataFrame, districts: DataFrame, out: Location
) -> DataStreamWriter:
    """Maintain request counts in ``out`` by hour and ``outcome`` (the error, or else the model)."""
    keys = {"hour_start": hour_start("ts"), "outcome": coalesce("error", "model")}
    grouped = validate(requests, districts).withColumns(keys).groupBy(*keys)
    counts = grouped.agg(count("*").alias("request_count"))
    return upsert_aggregates(counts, KeyedTable(out, "hour_start"), list(keys))
