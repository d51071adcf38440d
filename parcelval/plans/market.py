"""A listings dataset and its derived artifacts, computed once and shared across jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from parcelval.models.bagging import fit_forest
from parcelval.models.forest import ForestModel
from parcelval.models.linear import LinearModel, SplitMoments
from parcelval.operators import cleaning, evaluation, sampling
from parcelval.operators.pricing import PriceModel
from parcelval.schema import FOREST, LINEAR, NUMBERS
from parcelval.settings import DEFAULTS, Settings
from parcelval.sources.fingerprint import fingerprint
from parcelval.sources.location import Location
from parcelval.sources.publication import VersionedOutput
from parcelval.sources.tables import get_listings_location, read_listings
from parcelval.sources.workspace import store, write_rows

CLEAN_COLUMNS = ("listing_id", "district", *NUMBERS)
_OPTIONAL_COLUMNS = ("seller_id", "posted_at")


class Market:
    """Parsed listings, trim bounds, holdout and models, each cached in ``folder`` on first use.

    Raw listings are wide and expensive to parse, and exact bounds require several passes. A narrow
    projection of the in-range rows is therefore materialized once and reused across passes and
    jobs. Never reuse ``folder`` for different listings or settings.
    """

    def __init__(
        self,
        read_raw: Callable[[], DataFrame],
        folder: Location,
        settings: Settings = DEFAULTS,
    ):
        self._read_raw = read_raw
        self._folder = folder
        self.spark = folder.spark
        self.settings = settings

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> Market:
        """Open the market for ``data_dir``. Changing its listing files invalidates the cache."""
        version = fingerprint(get_listings_location(spark, data_dir), settings)
        cache_dir = store(spark) / "markets" / version
        return cls(lambda: read_listings(spark, data_dir), cache_dir, settings)

    def _saved(self, name: str) -> VersionedOutput:
        return VersionedOutput(self._folder / name)

    @cached_property
    def raw(self) -> DataFrame:
        """The unparsed source listings."""
        return self._read_raw()

    def _write_cleaning(self, folder: Location) -> None:
        df = cleaning.in_range_listings(self.raw, self.settings)
        df = df.select(
            [c for c in (*CLEAN_COLUMNS, *_OPTIONAL_COLUMNS) if c in df.columns]
        )
        if "listing_id" not in df.columns:
            df = sampling.with_content_ids(df)
        table_dir = folder / "in_range"
        df = write_rows(sampling.with_split_prefix(df, self.settings), table_dir)
        null_id_df = df.where("listing_id IS NULL").drop("listing_id", "split_prefix")
        if not null_id_df.isEmpty():
            backfilled_df = sampling.with_split_prefix(
                sampling.with_content_ids(null_id_df), self.settings
            )
            table_dir = folder / "in_range_with_ids"
            df = write_rows(
                df.where("listing_id IS NOT NULL").unionByName(backfilled_df), table_dir
            )
        bounds = cleaning.compute_exact_trim_bounds(df, self.settings)
        metadata = {
            "table": table_dir.name,
            "columns": df.schema.toDDL(),
            "trim": asdict(bounds),
        }
        (folder / "cleaning.json").write_json(metadata)

    @cached_property
    def _cleaning(self) -> tuple[DataFrame, cleaning.TrimBounds]:
        folder = self._saved("cleaning").current_or_publish(self._write_cleaning)
        metadata = (folder / "cleaning.json").read_json()
        df = self.spark.read.schema(metadata["columns"]).parquet(
            (folder / metadata["table"]).path
        )
        return df, cleaning.TrimBounds(**metadata["trim"])

    @property
    def in_range(self) -> DataFrame:
        """The valid parsed listings, before unit price outliers are trimmed."""
        return self._cleaning[0]

    @property
    def trim(self) -> cleaning.TrimBounds:
        """The exact unit price trim bounds."""
        return self._cleaning[1]

    @cached_property
    def clean(self) -> DataFrame:
        """The listings that pass all rules. Raises ``TooFewRowsError`` if too few remain."""
        cleaning.require_min_rows(self.trim.kept, self.settings)
        return self.in_range.where(self.trim.keeps())

    def _write_holdout(self, folder: Location) -> None:
        holdout = sampling.Holdout.find(self.clean, self.trim.kept, self.settings)
        (folder / "holdout.json").write_json(asdict(holdout))

    @cached_property
    def _holdout(self) -> sampling.Holdout:
        folder = self._saved("holdout").current_or_publish(self._write_holdout)
        return sampling.Holdout(**(folder / "holdout.json").read_json())

    @cached_property
    def split(self) -> DataFrame:
        """The clean listings with ``split_key`` and ``is_test``."""
        return self._holdout.mark(self.clean)

    @property
    def train_count(self) -> int:
        return self.trim.kept - self._holdout.test_count

    @property
    def train(self) -> DataFrame:
        return self.split.where("NOT is_test")

    @property
    def test(self) -> DataFrame:
        return self.split.where("is_test")

    @cached_property
    def moments(self) -> SplitMoments:
        return SplitMoments.of(self.split)

    def _write_linear(self, folder: Location) -> None:
        self.moments.fit(self.settings).save(folder)

    def _write_forest(self, folder: Location) -> None:
        fit_forest(self.train, self.settings).save(folder)

    def fit_linear(self) -> LinearModel:
        """Fit, save and reload the linear model, even if a saved version exists."""
        return LinearModel.load(self._saved(LINEAR).publish(self._write_linear))

    def fit_forest(self) -> ForestModel:
        """Fit, save and reload the forest, even if a saved version exists."""
        return ForestModel.load(self._saved(FOREST).publish(self._write_forest))

    @cached_property
    def linear(self) -> LinearModel:
        """The saved linear model, fitted on demand if none exists."""
        return LinearModel.load(
            self._saved(LINEAR).current_or_publish(self._write_linear)
        )

    @cached_property
    def forest(self) -> ForestModel:
        """The saved forest, fitted on demand if none exists."""
        return ForestModel.load(
            self._saved(FOREST).current_or_publish(self._write_forest)
        )

    @property
    def models(self) -> dict[str, PriceModel]:
        return {LINEAR: self.linear, FOREST: self.forest}

    def comparison(self) -> DataFrame:
        """Compute holdout metrics for both models and flag the better one."""
        return evaluation.compare_models(self.test, self.models, self.train_count)

    def prediction_chart(self, num_points: int) -> DataFrame:
        """Return actual and predicted unit prices for the first test rows in split order."""
        return evaluation.prediction_chart(self.test, self.models, num_points)
