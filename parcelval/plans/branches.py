"""Jobs for the branch offices, each of which delivers its own file and has its own model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from parcelval.models.forest_groups import predict_test_rows
from parcelval.models.linear_groups import (
    coefficient_columns,
    prediction_from_coefficients,
    with_test_metrics,
)
from parcelval.operators import refresh_rule, statistics
from parcelval.operators.evaluation import best_model, total_price_metrics
from parcelval.operators.joins import fetch_by_keys, lookup_join
from parcelval.operators.partitions import repartition_small_table
from parcelval.operators.refit_audit import audit_refits
from parcelval.operators.requests import filter_accepted
from parcelval.plans.inputs import BranchOffices, validated_requests
from parcelval.schema import LINEAR
from parcelval.sources.delivered_files import (
    LISTING_DDL,
    VERDICT_DDL,
    validate_files,
    write_listings,
)
from parcelval.sources.publication import VersionedOutput
from parcelval.sources.sinks import Table
from parcelval.sources.tables import read_districts, read_table
from parcelval.sources.workspace import materialize, resolve_output_dir


def file_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered CSV file is ``ok``, missing columns or malformed."""
    return validate_files(
        repartition_small_table(read_table(spark, data_dir, "listing_files"))
    )


def ingest_listing_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally load new files into the raw listings table and return the full table.

    Records from valid files go to ``out/listings``, and every file's validation result goes to
    ``out/files``. The results are committed last and determine the batch ID, so a run that fails
    between the two writes is retried with the same ID and adds no duplicates.
    """
    output_dir = resolve_output_dir(spark, out)
    listings = Table(output_dir / "listings")
    ingestion_log = Table(output_dir / "files")
    files = repartition_small_table(read_table(spark, data_dir, "listing_files"))
    if batch_id := ingestion_log.version():
        new_file_ids = files.select("file_id").join(
            ingestion_log.read(), "file_id", "anti"
        )
        files = fetch_by_keys(files, materialize(new_file_ids), "file_id")
    staging = VersionedOutput(output_dir).draft()
    new_listings, validation_results = write_listings(files, staging)
    listings.append_written(new_listings, LISTING_DDL, batch_id)
    ingestion_log.append_written(validation_results, VERDICT_DDL, batch_id)
    staging.remove()
    return listings.read()


def file_cleaning_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each delivered file independently and report which are ``usable`` for training."""
    return BranchOffices(spark, data_dir).cleaned.outcomes()


def file_linear_models(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish a linear model for every usable file, with metrics on that file's own holdout."""
    offices = BranchOffices(spark, data_dir)
    test_plots = offices.cleaned.plots().where("is_test")
    models = with_test_metrics(offices.fit_models(), test_plots, "file_id").select(
        "file_id",
        "train_count",
        "test_count",
        *coefficient_columns(),
        "mae",
        "rmse",
        "r2",
    )
    return Table(resolve_output_dir(spark, out)).replace(models)


def refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file check's action (``fit``, ``reuse`` or ``failed``) and resulting model."""
    history = BranchOffices(spark, data_dir).history()
    return history.select("check_id", "source_id", "action", "model_file_id")


def refit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added and removed listings and price changes for each refit that replaced a model."""
    offices = BranchOffices(spark, data_dir)
    return audit_refits(offices.history(), offices.cleaned.plots(), offices.models())


def quotes_with_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each accepted linear request with its source's active model as of the request time."""
    offices = BranchOffices(spark, data_dir)
    requests = filter_accepted(validated_requests(spark, data_dir), LINEAR)
    return refresh_rule.quote_as_of(requests, offices.history(), offices.models())


def source_district_reports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish every source's district report, using the file its current model was trained on."""
    offices = BranchOffices(spark, data_dir)
    district_stats = statistics.compute_district_stats(
        offices.cleaned.plots(), within=["file_id"]
    )
    reports = statistics.reports_by_file(
        offices.current_files(), district_stats, read_districts(spark, data_dir)
    )
    columns = [
        "source_id",
        "district_code",
        "file_id",
        "label",
        *statistics.DISTRICT_STAT_COLUMNS,
    ]
    return Table(resolve_output_dir(spark, out)).replace(reports.select(*columns))


def source_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear and forest models for every source on the holdout of its current file."""
    offices = BranchOffices(spark, data_dir)
    sources = materialize(offices.current_files())
    plots = materialize(
        lookup_join(offices.cleaned.plots(), sources, "file_id", "semi")
    )
    metrics = (
        lookup_join(predict_test_rows(plots), offices.models(), "file_id", "inner")
        .withColumn(LINEAR, prediction_from_coefficients())
        .groupBy("file_id")
        .agg(
            count("*").alias("test_count"),
            *total_price_metrics(LINEAR, "linear_"),
            *total_price_metrics("predicted", "forest_"),
        )
    )
    return sources.join(metrics, "file_id").select(
        "source_id",
        "file_id",
        "test_count",
        "linear_rmse",
        "linear_r2",
        "forest_rmse",
        "forest_r2",
        best_model("linear_r2", "forest_r2").alias("best_model"),
    )
