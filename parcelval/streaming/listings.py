"""Streaming jobs that process raw listings."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from parcelval.functions.periods import month_start
from parcelval.models.linear import LinearModel, SplitMoments
from parcelval.models.moments import Moments, aggregate_moments
from parcelval.operators import cleaning, sampling, statistics
from parcelval.operators.evaluation import total_price_metrics
from parcelval.operators.joins import filter_known_districts, lookup_join
from parcelval.schema import FEATURES, MEASURES, NUMBERS, UNIT_PRICE
from parcelval.settings import DEFAULTS, Settings
from parcelval.sources.location import Location
from parcelval.sources.publication import VersionedOutput
from parcelval.sources.sinks import KeyedTable, Table
from parcelval.streaming.batches import for_each_batch, upsert_aggregates
from parcelval.streaming.ledger import ListingMomentsStore, TrimmedMoments

logger = logging.getLogger(__name__)

INPUT_COLUMNS = ("listing_id", "status", "district", *NUMBERS)


def take_in(
    listings: DataFrame, out: Location, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Append parsed listings to ``out/accepted`` and rejects with raw values to ``out/quarantine``.

    Price trimming requires the full dataset, so it is left to readers of the accepted table.
    """
    validated = cleaning.flag_rejects(listings, settings=settings)
    validated = validated.withColumn("status", coalesce("reason", lit("accepted")))
    is_accepted = col("status") == "accepted"
    accepted_table = Table(out / "accepted")
    quarantine_table = Table(out / "quarantine")

    def route_listings(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            accepted_table.append(
                batch_df.where(is_accepted).select(*INPUT_COLUMNS), batch_id
            )
            quarantine_table.append(batch_df.where(~is_accepted), batch_id)
        finally:
            batch_df.unpersist()

    return for_each_batch(
        validated.select(*INPUT_COLUMNS, "column_name", "raw"), out, route_listings
    )


def keep_district_report(
    listings: DataFrame,
    districts: DataFrame,
    out: Location,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Overwrite ``out/report`` after each micro-batch with the report for all listings so far.

    Changing trim bounds can include or exclude earlier listings. ``ListingMomentsStore`` accounts
    for this exactly.
    """
    store = ListingMomentsStore(out / "ledger", "district", (UNIT_PRICE, "area_m2"))
    report_table = Table(out / "report")

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        # Unknown districts only affect the trim bounds, so they need no separate aggregates.
        joined = lookup_join(
            batch_df, districts.selectExpr("district", "district AS known"), "district"
        )
        store.add(
            joined.selectExpr("known AS district", UNIT_PRICE, "area_m2"), batch_id
        )
        trimmed = store.trimmed(settings)
        means = col("mean")
        if _has_enough_rows(trimmed.trim, settings):
            district_stats = statistics.merge_district_stats(
                trimmed.cells, means[0], means[1]
            )
            report_table.replace(statistics.district_report(district_stats, districts))

    in_range = cleaning.in_range_listings(listings, settings)
    return for_each_batch(
        in_range.select("district", "area_m2", UNIT_PRICE), out, update_report
    )


def keep_linear_model(
    listings: DataFrame, out: Location, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Refit on all rows so far and publish to ``out/model`` after each batch with usable rows.

    ``ListingMomentsStore`` keeps the trim bounds, train/test split and scaling up to date as the
    dataset grows. A failed refit publishes nothing and is retried on restart.
    """
    store = ListingMomentsStore(out / "ledger", "band", MEASURES)

    def refit_model(batch_df: DataFrame, batch_id: int) -> None:
        if store.add(batch_df, batch_id):
            trimmed = store.trimmed(settings)
            if _has_enough_rows(trimmed.trim, settings):
                model = _compute_split_moments(store, trimmed, settings).fit(settings)
                VersionedOutput(out / "model").publish(model.save)

    in_range = cleaning.in_range_listings(listings, settings).select(
        "listing_id", *MEASURES
    )
    prefixed = sampling.with_split_prefix(in_range, settings)
    return for_each_batch(
        prefixed.withColumn("band", sampling.split_band(settings)), out, refit_model
    )


def _compute_split_moments(
    store: ListingMomentsStore, trimmed: TrimmedMoments, settings: Settings
) -> SplitMoments:
    """Merge per-band moments into train and test moments, rescanning only the boundary band."""
    band_moments = trimmed.cells.toArrow().sort_by("band")
    bands = band_moments["band"].to_numpy()
    counts = band_moments["count"].to_numpy()
    test_count = sampling.holdout_size(trimmed.trim.kept, settings)
    boundary_band = int(bands[np.searchsorted(counts.cumsum(), test_count)])

    boundary_rows = store.rows().where(
        (col("band") == boundary_band) & trimmed.trim.keeps()
    )
    split_df = sampling.split_boundary_band(
        boundary_rows, test_count - int(counts[bands < boundary_band].sum()), settings
    )
    boundary_moments = aggregate_moments(split_df, ["is_test"], MEASURES).toArrow()
    interior_moments = band_moments.set_column(
        0, "is_test", pa.array(bands < boundary_band)
    ).filter(bands != boundary_band)
    combined = pa.concat_tables(
        [interior_moments, boundary_moments.cast(interior_moments.schema)]
    )
    moments = Moments.from_arrow(combined, len(MEASURES))
    is_test = combined["is_test"].to_numpy()
    return SplitMoments(FEATURES, moments[~is_test].pooled(), moments[is_test].pooled())


def _has_enough_rows(trim: cleaning.TrimBounds, settings: Settings) -> bool:
    if trim.kept < settings.min_rows:
        logger.warning(
            "Only %d listings are clean so far; nothing is published", trim.kept
        )
    return trim.kept >= settings.min_rows


def watch_model_errors(
    listings: DataFrame,
    districts: DataFrame,
    model: LinearModel,
    trim: cleaning.TrimBounds,
    out: Location,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Track a fixed model's errors on incoming clean listings in ``out``, by month and district."""
    in_range = cleaning.in_range_listings(listings, settings)
    clean_listings = filter_known_districts(
        in_range.where(trim.keeps() & isnotnull("posted_at")), districts
    )
    metrics = (
        model.transform(clean_listings)
        .groupBy(month_start("posted_at").alias("month_start"), "district")
        .agg(
            count("*").alias("listing_count"),
            avg(UNIT_PRICE).alias("avg_actual"),
            avg("predicted").alias("avg_predicted"),
            *total_price_metrics("predicted"),
        )
        .drop("mse", "r2")
    )
    return upsert_aggregates(
        metrics, KeyedTable(out, "month_start"), ["month_start", "district"]
    )
