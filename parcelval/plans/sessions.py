"""Jobs that maintain visitor session state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelval.operators import lifetimes, page_sessions, pages, sessions
from parcelval.plans.inputs import validated_requests
from parcelval.plans.market import Market
from parcelval.schema import FORM_FIELDS, TOTAL_PRICE, UNIT_PRICE
from parcelval.sources.sinks import KeyedTable, Table
from parcelval.sources.tables import read_districts, read_table
from parcelval.sources.workspace import materialize, resolve_output_dir


def _build_request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    linear_model = Market.open(spark, data_dir).linear
    return sessions.recent_history(validated_requests(spark, data_dir), linear_model)


def recent_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's eight latest linear quotes, rounded and labelled for display."""
    return _build_request_history(spark, data_dir).drop("ts")


def latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs and quote of the latest accepted request per session and model."""
    models = Market.open(spark, data_dir).models
    return sessions.last_quotes(validated_requests(spark, data_dir, once=False), models)


def merge_recent_quotes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the requests' linear quotes into the history store and return the full table.

    A new store is seeded from the saved sessions, whose entries keep their original prices and
    sort after any new quote. The merge is idempotent.
    """
    store = KeyedTable(resolve_output_dir(spark, out), "session_id")
    store.start_from(
        sessions.saved_history(read_table(spark, data_dir, "saved_sessions"))
    )
    store.merge(_build_request_history(spark, data_dir), sessions.merge_history)
    return store.read().drop("ts")


def upsert_latest_quotes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the latest quote per session and model into the store and return the full table.

    A new store is seeded from the saved sessions. ``outcome`` records whether a row was ``kept``
    from a saved session, ``inserted`` or ``updated``. The upsert is idempotent.
    """
    store = KeyedTable(resolve_output_dir(spark, out), "session_id")
    saved_quotes = sessions.saved_last_quotes(
        read_table(spark, data_dir, "saved_sessions")
    )
    store.start_from(_to_store_rows(saved_quotes, "kept"))
    store.merge(
        _to_store_rows(latest_quote(spark, data_dir), "inserted"),
        sessions.merge_last_quotes,
    )
    return store.read().drop("ts")


def _to_store_rows(quotes: DataFrame, outcome: str) -> DataFrame:
    value_columns = ["request_id", "ts", *FORM_FIELDS, UNIT_PRICE, TOTAL_PRICE]
    return quotes.select(
        *sessions.LAST_QUOTE_KEY, lit(outcome).alias("outcome"), *value_columns
    )


def restored_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the form inputs restored from session state for each plain page view."""
    hits, saved_sessions = (
        read_table(spark, data_dir, name) for name in ("page_hits", "saved_sessions")
    )
    return pages.restore_forms(hits, saved_sessions, read_districts(spark, data_dir))


def page_session_store(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the page log into the session store and return its histories and latest quotes.

    A new store is seeded from the saved sessions. Each session is stored as one row, so its
    history and latest quotes update atomically. The merge is idempotent.
    """
    hits, saved_sessions = (
        read_table(spark, data_dir, name) for name in ("page_hits", "saved_sessions")
    )
    static_inputs = read_districts(spark, data_dir), Market.open(spark, data_dir).models
    store = KeyedTable(resolve_output_dir(spark, out), "session_id")
    store.start_from(page_sessions.build_saved_documents(saved_sessions))
    store.merge(
        page_sessions.build_documents_from_hits(hits, *static_inputs),
        page_sessions.merge_documents,
    )
    return page_sessions.flatten_documents(store.read())


def page_view_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote (new, restored or none) and price history shown on each page view."""
    hits, saved_sessions = (
        read_table(spark, data_dir, name) for name in ("page_hits", "saved_sessions")
    )
    models = Market.open(spark, data_dir).models
    return page_sessions.resolve_view_prices(
        hits, saved_sessions, read_districts(spark, data_dir), models
    )


def expire_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Purge expired sessions from the store and return all lifetimes of each session.

    A session expires two weeks after its last update. The table in ``out`` is overwritten with the
    sessions still active at the end of the page log and their expiry times.
    """
    hits, saved_sessions = (
        read_table(spark, data_dir, name) for name in ("page_hits", "saved_sessions")
    )
    lifetimes_df = materialize(
        lifetimes.session_lifetimes(
            hits, saved_sessions, read_districts(spark, data_dir)
        )
    )
    Table(resolve_output_dir(spark, out)).replace(
        lifetimes.get_active_sessions(lifetimes_df, saved_sessions)
    )
    return lifetimes_df
