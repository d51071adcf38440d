"""Prepared inputs shared by several groups of jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelval.models.linear_groups import fit_per_group
from parcelval.operators import refresh_rule
from parcelval.operators.file_cleaning import CleanedFiles
from parcelval.operators.requests import validate
from parcelval.settings import DEFAULTS, Settings
from parcelval.sources.fingerprint import fingerprint
from parcelval.sources.publication import VersionedOutput
from parcelval.sources.sinks import Table
from parcelval.sources.tables import read_districts, read_table, get_table_location
from parcelval.sources.workspace import store


def validated_requests(
    spark: SparkSession, data_dir: str, once: bool = True
) -> DataFrame:
    """Read the request log from ``data_dir`` and apply ``operators.requests.validate``."""
    requests = read_table(spark, data_dir, "quote_requests")
    return validate(requests, read_districts(spark, data_dir), once)


class BranchOffices:
    """The branch office files and source checks in a data directory.

    Parsing, cleaning and model fitting run lazily, once per version of the files table.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        version = fingerprint(
            get_table_location(spark, data_dir, "listing_files"), settings
        )
        self._folder = store(spark) / "branch_offices" / version
        self._spark = spark
        self._data_dir = data_dir
        self._settings = settings

    @cached_property
    def cleaned(self) -> CleanedFiles:
        """The cleaning outcome of every file, and the cleaned plots from usable files."""
        files = read_table(self._spark, self._data_dir, "listing_files")
        cleaned_dir = VersionedOutput(self._folder / "cleaned").current_or_publish(
            lambda output_dir: CleanedFiles.write(files, output_dir, self._settings)
        )
        return CleanedFiles(cleaned_dir)

    def fit_models(self) -> DataFrame:
        """Fit and save a linear model per usable file, overwriting any existing models."""
        train_plots = self.cleaned.plots().where("NOT is_test")
        models = fit_per_group(train_plots, "file_id", settings=self._settings)
        return Table(self._folder / "models").replace(models)

    def models(self) -> DataFrame:
        """Return the saved linear models for all usable files, fitting them if none exist."""
        models_table = Table(self._folder / "models")
        return models_table.read() if models_table.version() else self.fit_models()

    def history(self) -> DataFrame:
        """Return every check with its action and the model that was active afterwards."""
        checks = read_table(self._spark, self._data_dir, "source_checks")
        return refresh_rule.build_check_history(
            refresh_rule.mark_fittable(checks, self.cleaned.usable())
        )

    def current_files(self) -> DataFrame:
        """Return the current model's training ``file_id`` for each source that has a model."""
        states = refresh_rule.source_states(self.history())
        return states.select(
            "source_id", col("model_file_id").alias("file_id")
        ).dropna()
