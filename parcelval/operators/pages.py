"""Extract price requests and page views from the raw web access log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from parcelval.functions.url_query import has_no_parameters, get_query_parameter
from parcelval.operators.requests import (
    FORM_DEFAULTS,
    filter_accepted,
    validate_forms,
    apply_form_defaults,
    deduplicate_by_key,
)
from parcelval.operators.sessions import saved_last_quotes
from parcelval.operators.timeline import Timeline
from parcelval.schema import FOREST, FORM_FIELDS, LINEAR
from parcelval.sources.workspace import materialize

# Maps each model to its page's URL path and the query parameter that triggers a prediction.
PAGES = {LINEAR: ("/linear/", "predict"), FOREST: ("/analytics/", "rf_predict")}

_HIT_COLUMNS = ("hit_id", "session_id", "ts", "model")


def _filter_model_page_hits(hits: DataFrame) -> DataFrame:
    """Filter to model page hits and add ``model``. POSTs are excluded as they only redirect."""
    path = col("url_path")
    model = coalesce(*[when(path == page, key) for key, (page, _) in PAGES.items()])
    is_view = path.isin([page for page, _ in PAGES.values()]) & (
        col("http_method") != "POST"
    )
    return hits.where(is_view).withColumn("model", model)


def page_requests(
    hits: DataFrame, districts: DataFrame, model: str | None = None
) -> DataFrame:
    """Return one validated request per hit that requests a price, optionally for one ``model``.

    The URL path determines the model; query parameters cannot override it. The four form fields
    are extracted first so that the full query string is not shuffled.
    """
    query = col("url_query")
    is_price_request = lit(False)
    for path, flag in [PAGES[model]] if model else PAGES.values():
        is_price_request |= (col("url_path") == path) & (
            get_query_parameter(query, flag) == "1"
        )
    fields = [get_query_parameter(query, name).alias(name) for name in FORM_FIELDS]
    forms = (
        _filter_model_page_hits(hits)
        .where(is_price_request)
        .select(*_HIT_COLUMNS, *fields)
    )
    return validate_forms(
        deduplicate_by_key(apply_form_defaults(forms), "hit_id"), districts
    )


def page_views(hits: DataFrame) -> DataFrame:
    """Return distinct model page views, flagging those without query parameters as ``is_plain``."""
    is_plain = has_no_parameters(col("url_query")).alias("is_plain")
    return _filter_model_page_hits(hits).select(*_HIT_COLUMNS, is_plain).distinct()


def plain_views(hits: DataFrame) -> DataFrame:
    """Return distinct model page views that have no query parameters."""
    return page_views(hits).where("is_plain").drop("is_plain")


def restore_forms(
    hits: DataFrame, saved_sessions: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return the prefilled form inputs and their ``origin`` for each plain view.

    Inputs come from the session's last accepted request on that page (``hit``), falling back to
    the saved session (``saved``), then to the defaults. Saved forms have a null timestamp, so
    they sort before all hits in the timeline.
    """
    form = struct(col("hit_id").alias("quote_hit_id"), *FORM_FIELDS).alias("form")
    requests = filter_accepted(
        page_requests(hits.where("session_id IS NOT NULL"), districts)
    )
    saved_quotes = saved_last_quotes(saved_sessions).withColumnRenamed(
        "request_id", "hit_id"
    )
    forms = requests.select(*_HIT_COLUMNS, form).unionByName(
        saved_quotes.select(*_HIT_COLUMNS, form)
    )
    events = materialize(forms.unionByName(plain_views(hits), allowMissingColumns=True))

    timeline = Timeline.of(events, keys=["session_id", "model"], order=["ts", "hit_id"])
    views = timeline.with_previous("shown", col("form")).rows.where("form IS NULL")
    last_form = col("shown")
    origin = when(last_form.isNull(), "default").when(
        last_form.quote_hit_id.isNull(), "saved"
    )
    return views.select(
        "hit_id",
        "model",
        origin.otherwise("hit").alias("origin"),
        "shown.quote_hit_id",
        *[
            when(last_form.isNull(), default).otherwise(last_form[name]).alias(name)
            for name, default in FORM_DEFAULTS.items()
        ],
    )
