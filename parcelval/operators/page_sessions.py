"""Build per-session state for the web pages and resolve the prices shown in each page view."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from parcelval.functions.rounding import round_exact
from parcelval.operators import pages, sessions
from parcelval.operators.joins import lookup_join
from parcelval.operators.pricing import PriceModel, with_quote_prices
from parcelval.operators.requests import filter_accepted
from parcelval.operators.sessions import HISTORY_FIELDS, HISTORY_LENGTH
from parcelval.operators.timeline import Timeline
from parcelval.schema import FOREST, FORM_FIELDS, LINEAR, TOTAL_PRICE, UNIT_PRICE
from parcelval.sources.workspace import materialize

# Maps each model key to the session column (slot) that stores its last quote.
SLOT_BY_MODEL = {LINEAR: "linear", FOREST: "forest"}


def _quote_sort_key(ts: Column, hit_id: Column) -> Column:
    """Build a chronological sort key. Saved quotes have null fields, so they sort as oldest."""
    fields = ts.cast("timestamp_ntz").alias("ts"), hit_id.cast("long").alias("hit_id")
    return struct(*fields).alias("asked")


def _last_quote_struct(sort_key: Column, quote: Column) -> Column:
    inputs = struct(*[quote[name].alias(name) for name in FORM_FIELDS]).alias("inputs")
    prices = quote[UNIT_PRICE].alias("unit_price"), quote[TOTAL_PRICE].alias(
        "total_price"
    )
    return struct(sort_key, inputs, *prices)


def build_saved_documents(saved_sessions: DataFrame) -> DataFrame:
    """Return one row per saved session with its ``recent`` entries and each model's last quote."""
    null_sort_key = _quote_sort_key(lit(None), lit(None))
    entries = F.slice(coalesce(array_compact("recent"), array()), 1, HISTORY_LENGTH)
    quotes = {slot: col(f"last_{slot}") for slot in SLOT_BY_MODEL.values()}
    return saved_sessions.select(
        "session_id",
        transform(entries, lambda x: struct(null_sort_key, x.alias("entry"))).alias(
            "recent"
        ),
        *[
            when(x.isNotNull(), _last_quote_struct(null_sort_key, x)).alias(slot)
            for slot, x in quotes.items()
        ],
    )


def build_documents_from_hits(
    hits: DataFrame, districts: DataFrame, models: Mapping[str, PriceModel]
) -> DataFrame:
    """Build a document from ``hits`` alone for each session with an accepted request.

    The schema matches ``build_saved_documents``. Each task prunes a session to the rows it can
    retain before the shuffle by session.
    """
    requests = filter_accepted(
        pages.page_requests(hits.where("session_id IS NOT NULL"), districts)
    )
    requests = materialize(requests.withColumnRenamed("hit_id", "request_id"))
    sort_key = _quote_sort_key(col("ts"), col("request_id"))

    entry = struct(sort_key, struct(*HISTORY_FIELDS).alias("entry"))
    histories = (
        sessions.recent_history(requests, models[LINEAR])
        .groupBy("session_id")
        .agg(sort_array(collect_list(entry), asc=False).alias("recent"))
    )
    quote = _last_quote_struct(sort_key, struct(*FORM_FIELDS, UNIT_PRICE, TOTAL_PRICE))
    slots = [
        F.max(when(col("model") == key, quote)).alias(x)
        for key, x in SLOT_BY_MODEL.items()
    ]
    return (
        sessions.last_quotes(requests, models)
        .groupBy("session_id")
        .agg(*slots)
        .join(histories, "session_id", "left")
        .select(
            "session_id",
            coalesce("recent", array()).alias("recent"),
            *SLOT_BY_MODEL.values(),
        )
    )


def merge_documents(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge each session in ``new`` with its stored state. Replaying a hit is a no-op."""
    joined = new.join(
        stored.select("session_id", struct("*").alias("old")), "session_id", "left"
    )
    old_entries = coalesce("old.recent", array())
    new_entries = F.filter(
        "recent", lambda x: ~array_contains(old_entries["asked"], x["asked"])
    )
    hit_entries = F.filter(
        concat(old_entries, new_entries), lambda x: x["asked"]["hit_id"].isNotNull()
    )
    saved_entries = F.filter(old_entries, lambda x: x["asked"]["hit_id"].isNull())
    recent = F.slice(
        concat(sort_array(hit_entries, asc=False), saved_entries), 1, HISTORY_LENGTH
    )

    def get_latest_quote(slot: str) -> Column:
        incoming = col(slot)
        existing = col("old")[slot]
        return when(incoming["asked"] > existing["asked"], incoming).otherwise(
            coalesce(existing, incoming)
        )

    latest_quotes = [
        get_latest_quote(slot).alias(slot) for slot in SLOT_BY_MODEL.values()
    ]
    return joined.select("session_id", recent.alias("recent"), *latest_quotes)


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Strip sort keys from the history and flatten each last quote into four columns."""
    fields = ("asked.hit_id", "inputs", "unit_price", "total_price")
    quote_columns = [
        col(f"{slot}.{field}").alias(f"{slot}_{field.removeprefix('asked.')}")
        for slot in SLOT_BY_MODEL.values()
        for field in fields
    ]
    return documents.select(
        "session_id", col("recent.entry").alias("recent"), *quote_columns
    )


def resolve_view_prices(
    hits: DataFrame,
    saved_sessions: DataFrame,
    districts: DataFrame,
    models: Mapping[str, PriceModel],
) -> DataFrame:
    """Return the displayed quote, its ``origin`` and the price history for each model page view.

    A request shows its own quote (``new``) or none (``rejected``). A view without parameters
    restores the session's last quote from that page (``hit``), falling back to its saved quote
    (``saved``), then to none (``default``). Other views only populate the form (``form``). A hit
    without a session id is treated as its own session.
    """
    views = _views_with_quotes(hits, districts, models)
    timeline = Timeline.of(views, ["session_id", "alone", "model"], ["ts", "hit_id"])
    saved_state = saved_sessions.select(
        "session_id",
        array_compact("recent")["price_billion_vnd"].alias("saved_prices"),
        *[f"last_{slot}" for slot in SLOT_BY_MODEL.values()],
    )
    joined = lookup_join(
        timeline.with_previous("earlier", col("own")).rows, saved_state, "session_id"
    )

    is_linear = col("model") == LINEAR
    is_plain = col("is_plain")
    saved_quote = when(is_linear, col("last_linear")).otherwise(col("last_forest"))
    origin = (
        when(isnotnull("own"), "new")
        .when(isnotnull("error"), "rejected")
        .when(~is_plain, "form")
        .when(isnotnull("earlier"), "hit")
        .when(saved_quote.isNotNull(), "saved")
        .otherwise("default")
    )
    hit_quote = coalesce("own", when(is_plain, col("earlier")))

    def resolve_price(name: str) -> Column:
        return when(col("origin") == "saved", saved_quote[name]).otherwise(
            hit_quote[name]
        )

    hit_prices = coalesce("own.history", "earlier.history", array())
    history = F.slice(
        concat(hit_prices, coalesce("saved_prices", array())), 1, HISTORY_LENGTH
    )
    return joined.withColumn("origin", origin).select(
        "hit_id",
        "model",
        "origin",
        hit_quote["hit_id"].alias("quote_hit_id"),
        *[
            when(col("model") == key, resolve_price(name)).alias(f"{slot}_{kind}_price")
            for key, slot in SLOT_BY_MODEL.items()
            for kind, name in (("unit", UNIT_PRICE), ("total", TOTAL_PRICE))
        ],
        when(is_linear, history).alias("recent_prices"),
    )


def _views_with_quotes(
    hits: DataFrame, districts: DataFrame, models: Mapping[str, PriceModel]
) -> DataFrame:
    """Return every page view with its request's ``error`` or quote (``own``), if any."""
    responses = with_quote_prices(pages.page_requests(hits, districts), models).select(
        "hit_id", "error", UNIT_PRICE, TOTAL_PRICE, round_exact("price_billion_vnd", 2)
    )
    fallback_key = when(isnull("session_id"), col("hit_id"))
    views = (
        pages.page_views(hits)
        .withColumn("alone", fallback_key)
        .join(responses, "hit_id", "left")
    )
    views = materialize(views)
    is_quote = isnotnull(UNIT_PRICE)
    histories = _build_price_histories(views.where(is_quote & (col("model") == LINEAR)))
    quote = when(is_quote, struct("hit_id", UNIT_PRICE, TOTAL_PRICE, "history")).alias(
        "own"
    )
    output_columns = (
        "hit_id",
        "session_id",
        "alone",
        "ts",
        "model",
        "is_plain",
        "error",
        quote,
    )
    return materialize(views.join(histories, "hit_id", "left").select(*output_columns))


def _build_price_histories(quotes: DataFrame) -> DataFrame:
    """Collect the session's most recent prices as of each linear quote, including its own.

    Each price is exploded to the few ranks whose history includes it, so no task has to hold an
    entire session.
    """
    ranked = (
        Timeline.of(quotes, ["session_id", "alone"], ["ts", "hit_id"])
        .with_rank("rank")
        .rows
    )
    prices = sort_array(collect_list(struct("age", "price_billion_vnd")))
    return (
        ranked.withColumn("age", explode(lit(list(range(HISTORY_LENGTH)))))
        .groupBy("session_id", "alone", col("rank") + col("age"))
        .agg(
            F.max(when(col("age") == 0, col("hit_id"))).alias("hit_id"),
            prices["price_billion_vnd"].alias("history"),
        )
        .where("hit_id IS NOT NULL")
        .select("hit_id", "history")
    )
