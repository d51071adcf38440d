"""A persistent log of checks, with state snapshots to avoid a full replay in every micro-batch."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from parcelval.operators import refresh_rule
from parcelval.operators.joins import lookup_join
from parcelval.sources.location import Location
from parcelval.sources.sinks import Table
from parcelval.sources.workspace import materialize

# How late a row can arrive without forcing a full log scan. Does not affect correctness.
LATENESS_MARGIN_DAYS = 30


class CheckLog:
    """Stores all checks and a snapshot of each source's state before a cutoff date (the horizon).

    A late check can change the outcome of every subsequent check for its source. Histories are
    therefore replayed from the snapshot, and the horizon lags incoming rows by a margin.
    """

    def __init__(self, folder: Location):
        self._checks = Table(folder / "checks", sorted_by=["checked_at"])
        self._settled = Table(folder / "settled")

    def add(
        self, marked_checks: DataFrame, batch_id: int, requests: DataFrame | None = None
    ) -> DataFrame:
        """Append a batch of marked checks and return the check history of their sources.

        The history has every check from the batch's earliest onward, and covers any ``requests``.
        """
        events = self._checks.append(marked_checks, batch_id).select(
            "source_id", "checked_at"
        )
        if requests is not None:
            events = events.union(requests.select("source_id", "ts"))
        earliest_date = events.agg(F.min("checked_at").cast("date")).first()[0]
        if earliest_date is None:
            return refresh_rule.build_check_history(self._checks.read().limit(0))
        horizon = self._horizon_before(earliest_date.toordinal())
        source_ids = events.select("source_id").distinct()
        source_checks = lookup_join(
            self._from(horizon), source_ids, "source_id", "semi"
        )
        return refresh_rule.build_check_history(materialize(source_checks))

    def _horizon_before(self, day: int) -> int:
        """Return the horizon, moving it if ``day`` is before or far past it. Days are ordinals."""
        current = self._settled.facts().get("horizon")
        if current and 0 <= day - current <= 3 * LATENESS_MARGIN_DAYS:
            return current
        horizon = max(day - LATENESS_MARGIN_DAYS, date.min.toordinal())
        checks = (
            self._from(current) if current and current <= day else self._checks.read()
        )
        history = refresh_rule.build_check_history(checks.where(_is_before(horizon)))
        self._settled.replace(refresh_rule.source_states(history), horizon=horizon)
        return horizon

    def _from(self, horizon: int) -> DataFrame:
        recent_checks = self._checks.read().where(~_is_before(horizon))
        return refresh_rule.seed_checks_from_states(self._settled.read(), recent_checks)


def _is_before(day: int) -> Column:
    return col("checked_at") < lit(date.fromordinal(day).isoformat()).cast(
        "timestamp_ntz"
    )
