"""Streaming jobs that process checks of branch office files."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from parcelval.models.linear_groups import fit_per_group
from parcelval.operators import refresh_rule
from parcelval.operators.file_cleaning import CleanedFiles
from parcelval.operators.joins import fetch_by_keys
from parcelval.operators.requests import filter_accepted, validate
from parcelval.schema import FEATURES, LINEAR
from parcelval.settings import DEFAULTS, Settings
from parcelval.sources.location import Location
from parcelval.sources.sinks import KeyedTable, Table
from parcelval.sources.workspace import new_scratch_dir, write_rows
from parcelval.streaming.batches import for_each_batch
from parcelval.streaming.check_log import CheckLog


def follow_checks(
    checks: DataFrame, usable_files: DataFrame, out: Location
) -> DataStreamWriter:
    """Track each source's check outcomes and its model's training file in ``out/sources``."""
    check_log = CheckLog(out)
    states_table = KeyedTable(out / "sources", "source_id")

    def upsert_source_states(batch_df: DataFrame, batch_id: int) -> None:
        history = check_log.add(
            refresh_rule.mark_fittable(batch_df, usable_files), batch_id
        )
        states_table.upsert(refresh_rule.source_states(history), ["source_id"])

    return for_each_batch(checks, out, upsert_source_states)


def serve_branches(
    requests: DataFrame,
    checks: DataFrame,
    read_files: Callable[[], DataFrame],
    districts: DataFrame,
    out: Location,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Write linear model quotes to ``out/quotes``, refitting on changed files without downtime.

    Each micro-batch first fits models on the unseen files in its checks and appends them to
    ``out/models``; ``read_files`` is called every batch to pick up new files. Each request is then
    priced with the model in effect at its timestamp, based on the checks received so far. Existing
    quotes are not revised when a late check arrives.
    """
    check_log = CheckLog(out)
    quotes_table = Table(out / "quotes")
    models_table = Table(out / "models")

    def refit_and_quote(batch_df: DataFrame, batch_id: int) -> None:
        # Read back in the caller's session: AQE is disabled in a stateful stream's session.
        events = write_rows(batch_df, new_scratch_dir(out.spark))
        new_checks = events.where("check_id IS NOT NULL").select(*checks.columns)
        new_requests = events.where("request_id IS NOT NULL")
        models = _fit_new_files(new_checks, read_files(), models_table, settings)
        history = check_log.add(
            refresh_rule.mark_fittable(new_checks, models), batch_id, new_requests
        )
        quotes_table.append(
            refresh_rule.quote_as_of(new_requests, history, models), batch_id
        )

    accepted = filter_accepted(validate(requests, districts), LINEAR)
    accepted = accepted.select("request_id", "source_id", "ts", *FEATURES)
    return for_each_batch(
        accepted.unionByName(checks, allowMissingColumns=True), out, refit_and_quote
    )


def _fit_new_files(
    checks: DataFrame, files: DataFrame, models_table: Table, settings: Settings
) -> DataFrame:
    """Fit models for files in ``checks`` not yet in ``models_table``; return all usable models.

    Unusable files are recorded without coefficients so that they are not reprocessed.
    """
    new_file_ids = checks.select("file_id").distinct()
    if version := models_table.version():
        new_file_ids = new_file_ids.join(models_table.read(), "file_id", "anti")
    if not version or not new_file_ids.isEmpty():
        new_files = fetch_by_keys(files, new_file_ids, "file_id")
        cleaned = CleanedFiles.write(
            new_files, new_scratch_dir(models_table.root.spark), settings
        )
        models = fit_per_group(
            cleaned.plots().where("NOT is_test"), "file_id", settings=settings
        )
        outcomes = cleaned.outcomes().select("file_id", "status")
        models_table.append(outcomes.join(models, "file_id", "left"), version)
    return models_table.read().where("status = 'usable'")
