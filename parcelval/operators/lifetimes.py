"""Session expiry. A session expires two weeks after its last update; reads do not reset the TTL."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, lag, pmod, when

from parcelval.functions.periods import epoch_microseconds
from parcelval.operators import pages
from parcelval.operators.page_sessions import SLOT_BY_MODEL
from parcelval.operators.requests import filter_accepted

SESSION_TTL = timedelta(days=14)


def session_lifetimes(
    hits: DataFrame,
    saved_sessions: DataFrame,
    districts: DataFrame,
    ttl: timedelta = SESSION_TTL,
) -> DataFrame:
    """Return one row per session lifetime: a run of updates less than ``ttl`` apart.

    Saves and accepted requests count as updates. A lifetime is ``expired`` if the latest hit in the
    log is at or after its expiry. Updates are pre-aggregated into ``ttl``-sized time buckets, within
    which no lifetime can end, so even the busiest session sends few rows to the merging window.
    """
    requests = filter_accepted(
        pages.page_requests(hits.where("session_id IS NOT NULL"), districts)
    )
    updates = requests.select("session_id", "ts", "model").unionByName(
        saved_sessions.selectExpr("session_id", "saved_at AS ts"),
        allowMissingColumns=True,
    )
    count_columns = {f"{slot}_quotes": model for model, slot in SLOT_BY_MODEL.items()}
    bucket_start = epoch_microseconds("ts") - pmod(
        epoch_microseconds("ts"), ttl // timedelta(microseconds=1)
    )
    buckets = updates.groupBy("session_id", bucket_start).agg(
        F.min("ts").alias("started_at"),
        (F.max("ts") + ttl).alias("expires_at"),
        bool_or(isnull("model")).alias("has_saved"),
        *[
            count_if(col("model") == model).alias(name)
            for name, model in count_columns.items()
        ],
    )
    window = Window.partitionBy("session_id").orderBy("started_at")
    is_new_lifetime = col("started_at") >= lag("expires_at").over(window)
    max_event_time = hits.agg(F.max("ts")).scalar()
    return (
        buckets.withColumn("lapsed", is_new_lifetime)
        .withColumn("lifetime_no", 1 + count_if("lapsed").over(window).cast("int"))
        .groupBy("session_id", "lifetime_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("expires_at").alias("expires_at"),
            bool_or("has_saved").alias("has_saved"),
            *[F.sum(name).alias(name) for name in count_columns],
        )
        .withColumn("expired", (col("expires_at") <= max_event_time).eqNullSafe(True))
    )


def get_active_sessions(lifetimes: DataFrame, saved_sessions: DataFrame) -> DataFrame:
    """Return unexpired sessions with their expiry time and any saved state that is still valid.

    Saved state expires with the lifetime in which it was saved, even if the visitor returns.
    """
    agg_exprs = F.max("expires_at").alias("expires_at"), bool_or("has_saved").alias(
        "heir"
    )
    active_sessions = (
        lifetimes.where("NOT expired").groupBy("session_id").agg(*agg_exprs)
    )
    state_columns = ("recent", *(f"last_{slot}" for slot in SLOT_BY_MODEL.values()))
    return active_sessions.join(saved_sessions, "session_id", "left").select(
        "session_id",
        "expires_at",
        *[when(col("heir"), col(x)).alias(x) for x in state_columns],
    )
