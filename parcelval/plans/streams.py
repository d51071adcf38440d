"""Streaming jobs that process all available input in a data directory and then stop.

Each job returns its current state. Rerunning with the same ``out``, after an interruption or after
new files are added to the source table, resumes with only the unprocessed input.
"""

from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from parcelval.models.linear import LinearModel
from parcelval.operators.cleaning import TrimBounds
from parcelval.plans.inputs import BranchOffices
from parcelval.plans.market import Market
from parcelval.schema import TABLE_SCHEMAS
from parcelval.sources.location import Location
from parcelval.sources.publication import VersionedOutput
from parcelval.sources.sinks import VersionedTable
from parcelval.sources.tables import read_districts, read_table, get_table_location
from parcelval.sources.workspace import resolve_output_dir
from parcelval.streaming import branches, listings, requests
from parcelval.streaming.arrivals import read_table_stream, run_until_caught_up

_UNUSED_COLUMNS = ("ward", "seller_id", "description")


def _read_table_stream(table: Location, folder: Location) -> DataFrame:
    full_schema = StructType.fromDDL(TABLE_SCHEMAS[table.name.removesuffix(".parquet")])
    schema = StructType(
        [field for field in full_schema if field.name not in _UNUSED_COLUMNS]
    )
    return read_table_stream(table, schema, folder)


def _run_streaming_job(
    job: Callable[..., DataStreamWriter],
    table: Location,
    out: str | None,
    *static_inputs
) -> Location:
    """Run ``job(stream, *static_inputs, output_dir)`` until caught up and return ``output_dir``."""
    output_dir = resolve_output_dir(table.spark, out)
    run_until_caught_up(
        table.spark,
        job(_read_table_stream(table, output_dir), *static_inputs, output_dir),
    )
    return output_dir


def stream_quotes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Price each incoming request once, using the saved model it specifies."""
    source = get_table_location(spark, data_dir, "quote_requests")
    static_inputs = read_districts(spark, data_dir), Market.open(spark, data_dir).models
    return VersionedTable(
        _run_streaming_job(requests.answer_requests, source, out, *static_inputs)
    ).read()


def stream_recent_quotes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain each session's eight latest linear quotes as requests arrive."""
    source = get_table_location(spark, data_dir, "quote_requests")
    static_inputs = read_districts(spark, data_dir), Market.open(spark, data_dir).linear
    return (
        VersionedTable(
            _run_streaming_job(requests.keep_histories, source, out, *static_inputs)
        )
        .read()
        .drop("ts")
    )


def stream_latest_quote(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain the latest quote per session and model as requests arrive."""
    source = get_table_location(spark, data_dir, "quote_requests")
    static_inputs = read_districts(spark, data_dir), Market.open(spark, data_dir).models
    return VersionedTable(
        _run_streaming_job(requests.keep_last_quotes, source, out, *static_inputs)
    ).read()


def stream_hourly_outcomes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain hourly counts of requests per model and rejections per validation rule."""
    source = get_table_location(spark, data_dir, "quote_requests")
    output_dir = _run_streaming_job(
        requests.count_outcomes, source, out, read_districts(spark, data_dir)
    )
    return VersionedTable(output_dir).read()


def stream_listing_intake(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse and validate incoming listings; return the union of accepted and quarantined rows."""
    output_dir = _run_streaming_job(
        listings.take_in, get_table_location(spark, data_dir, "listings"), out
    )
    accepted, quarantined = (
        VersionedTable(output_dir / name).read() for name in ("accepted", "quarantine")
    )
    return accepted.union(quarantined.select(*accepted.columns))


def stream_district_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain an exact district report as listings arrive and the trim bounds change."""
    source = get_table_location(spark, data_dir, "listings")
    output_dir = _run_streaming_job(
        listings.keep_district_report, source, out, read_districts(spark, data_dir)
    )
    return VersionedTable(output_dir / "report").read()


def stream_linear_refit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refit and republish the linear model as listings arrive; return the latest model's terms."""
    output_dir = _run_streaming_job(
        listings.keep_linear_model, get_table_location(spark, data_dir, "listings"), out
    )
    model = LinearModel.load(VersionedOutput(output_dir / "model").current())
    return model.terms(spark).withColumn(
        "train_count", lit(model.train_count).cast("long")
    )


def stream_model_errors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Monitor the linear model's error on incoming listings by month and district to detect drift.

    The baseline model and trim bounds come from the first run's listings and stay frozen after it.
    """
    output_dir = resolve_output_dir(spark, out)

    def write_baseline(staging_dir: Location) -> None:
        market = Market.open(spark, data_dir)
        market.linear.save(staging_dir)
        (staging_dir / "trim.json").write_json(asdict(market.trim))

    baseline = VersionedOutput(output_dir / "baseline").current_or_publish(
        write_baseline
    )
    model = LinearModel.load(baseline)
    bounds = TrimBounds(**(baseline / "trim.json").read_json())
    source = get_table_location(spark, data_dir, "listings")
    districts = read_districts(spark, data_dir)
    _run_streaming_job(
        listings.watch_model_errors, source, output_dir.path, districts, model, bounds
    )
    return VersionedTable(output_dir).read()


def stream_source_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Process incoming file checks and track which file each source's model is trained on."""
    checks = get_table_location(spark, data_dir, "source_checks")
    usable_files = BranchOffices(spark, data_dir).cleaned.usable()
    output_dir = _run_streaming_job(branches.follow_checks, checks, out, usable_files)
    return VersionedTable(output_dir / "sources").read().drop("checked_at", "check_id")


def stream_quotes_live_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the branch service: price requests, refitting and hot-swapping models as files change.

    Requests and file checks are separate streams. Each request is priced using checks from the
    same or earlier batches, and its quote is never revised. Results therefore differ from
    ``quotes_with_model_in_force``, which sees the full history, only for late-arriving checks that
    predate a request but arrive in a later batch.
    """
    output_dir = resolve_output_dir(spark, out)
    request_stream, check_stream = (
        _read_table_stream(get_table_location(spark, data_dir, name), output_dir / name)
        for name in ("quote_requests", "source_checks")
    )
    read_files = partial(read_table, spark, data_dir, "listing_files")
    districts = read_districts(spark, data_dir)
    run_until_caught_up(
        spark,
        branches.serve_branches(
            request_stream, check_stream, read_files, districts, output_dir
        ),
    )
    return VersionedTable(output_dir / "quotes").read()
