"""Determine when a source's model is refitted and which model was active at any point in time.

Each source stores one model with the modification time of its training file. A check that finds
the same time reuses the model. Any other time, earlier or later, triggers a refit. If the file is
unusable, the refit fails and the old model remains stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct, when

from parcelval.functions.prices import quote_prices
from parcelval.models.linear_groups import (
    coefficient_columns,
    prediction_from_coefficients,
)
from parcelval.operators.joins import lookup_join
from parcelval.operators.timeline import Timeline
from parcelval.schema import FEATURES, TOTAL_PRICE, UNIT_PRICE
from parcelval.sources.workspace import materialize

_COUNT_COLUMNS = ("check_count", "fit_count", "failed_count")


def mark_fittable(checks: DataFrame, usable_files: DataFrame) -> DataFrame:
    """Add ``fittable``, true for checks with a modification time and a file in ``usable_files``."""
    joined = lookup_join(
        checks, usable_files.selectExpr("file_id", "true AS usable"), "file_id"
    )
    is_fittable = expr("usable IS NOT NULL AND modified_at IS NOT NULL")
    return joined.select(*checks.columns, is_fittable.alias("fittable"))


def build_check_history(marked_checks: DataFrame) -> DataFrame:
    """Derive each check's ``action`` and the resulting ``model_file_id`` and ``model_modified_at``.

    The rule looks sequential but needs no iteration. After a fittable check, the stored
    modification time equals that check's, whether it refitted or reused, and no other check
    changes it. Each check therefore depends only on the previous fittable one. Three counters
    feed the per-source totals, and a fit records the previous model's file as ``replaced_file_id``.
    """
    is_fittable = col("fittable")
    modified_at = col("modified_at")
    action = (
        when(modified_at == col("stored"), "reuse")
        .when(is_fittable, "fit")
        .otherwise("failed")
    )
    fit = when(col("action") == "fit", struct("file_id", "modified_at"))
    timeline = (
        Timeline.of(marked_checks, keys=["source_id"], order=["checked_at", "check_id"])
        .with_previous("stored", when(is_fittable, modified_at))
        .with_column("action", action)
        .with_previous("earlier_fit", fit)
        .with_column("model", coalesce(fit, "earlier_fit"))
    )
    history = timeline.rows.withColumns(
        {
            "check_count": lit(1),
            "fit_count": (col("action") == "fit").cast("int"),
            "failed_count": (col("action") == "failed").cast("int"),
        }
    )
    if "settled" in history.columns:
        history = history.withColumns(
            {x: coalesce(f"settled.{x}", x) for x in ("action", *_COUNT_COLUMNS)}
        )
    return history.selectExpr(
        "source_id",
        "checked_at",
        "check_id",
        "action",
        "model.file_id AS model_file_id",
        "model.modified_at AS model_modified_at",
        "IF(action = 'fit', earlier_fit.file_id, NULL) AS replaced_file_id",
        *_COUNT_COLUMNS,
    )


def source_states(history: DataFrame) -> DataFrame:
    """Return one row per source with its check counts, latest check and stored model."""
    state = struct(
        "checked_at", "check_id", "action", "model_file_id", "model_modified_at"
    )
    return (
        history.groupBy("source_id")
        .agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            F.max(state).alias("last"),
        )
        .select("source_id", *_COUNT_COLUMNS, "last.*")
        .withColumnRenamed("action", "last_action")
    )


def seed_checks_from_states(states: DataFrame, later_checks: DataFrame) -> DataFrame:
    """Build incremental input for ``build_check_history``, using states in place of past checks.

    Each source's state becomes a synthetic check of the stored model's file, with its last action
    and accumulated counts in ``settled``.
    """
    seed_checks = states.select(
        "source_id",
        "checked_at",
        "check_id",
        col("model_file_id").alias("file_id"),
        col("model_modified_at").alias("modified_at"),
        isnotnull("model_file_id").alias("fittable"),
        struct(col("last_action").alias("action"), *_COUNT_COLUMNS).alias("settled"),
    )
    return seed_checks.unionByName(later_checks, allowMissingColumns=True)


def quote_as_of(
    requests: DataFrame, history: DataFrame, models: DataFrame
) -> DataFrame:
    """Price accepted linear requests with their source's model as of the request time.

    Each request is matched to the last check at or before it. If there is none or it failed, the
    status is ``no_model``. A failed check means the source's file is known to be unusable, so
    there is no fallback to the older model.
    """
    active_file_id = when(col("action") != "failed", col("model_file_id")).alias(
        "file_id"
    )
    check_events = history.select(
        "source_id",
        col("checked_at").alias("ts"),
        "check_id",
        struct("check_id", active_file_id).alias("check"),
    )
    request_events = requests.select("source_id", "ts", "request_id", *FEATURES)
    events = materialize(
        request_events.unionByName(check_events, allowMissingColumns=True)
    )
    # Checks have a null request_id, so they sort before requests with the same timestamp.
    timeline = Timeline.of(
        events, keys=["source_id"], order=["ts", "request_id", "check_id"]
    )
    matched = (
        timeline.with_previous("last_check", col("check"))
        .rows.where("request_id IS NOT NULL")
        .select("request_id", *FEATURES, "last_check.*")
    )
    return (
        lookup_join(
            matched, models.select("file_id", *coefficient_columns()), "file_id"
        )
        .withColumns(quote_prices(prediction_from_coefficients(), col("area_m2")))
        .selectExpr(
            "request_id",
            "check_id",
            "IF(file_id IS NULL, 'no_model', 'priced') AS status",
            "file_id AS model_file_id",
            UNIT_PRICE,
            TOTAL_PRICE,
        )
    )
