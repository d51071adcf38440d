"""Store streamed listings with pre-aggregated moments to avoid a full scan in every micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from parcelval.models.moments import aggregate_moments, merge_moments
from parcelval.operators import cleaning
from parcelval.operators.quantiles import Histogram, log_bucket
from parcelval.schema import UNIT_PRICE
from parcelval.settings import Settings
from parcelval.sources.location import Location
from parcelval.sources.sinks import Table

# Buckets per unit of log price, making each bucket about 1.6% wide.
_BUCKET_RESOLUTION = 64
# Partial aggregates allowed per (key, bucket) cell before compaction; readers merge them anyway.
_ROWS_PER_CELL = 4


@dataclass(frozen=True)
class TrimmedMoments:
    """Exact trim bounds over all listings so far, and partial moments of the rows within them."""

    trim: cleaning.TrimBounds
    cells: DataFrame


class ListingMomentsStore:
    """Stores in-range listings and their moments, aggregated by ``key`` and price bucket.

    Trim bounds change with every batch, which can include or exclude earlier listings. Buckets
    fully within the bounds use their stored moments. Only the two boundary buckets are rescanned,
    from parts that are sorted so that Parquet can skip the remaining rows.
    """

    def __init__(self, folder: Location, key: str, measures: Sequence[str]):
        self._key, self._measures = key, measures
        self._rows = Table(folder / "rows", sorted_by=[key, UNIT_PRICE])
        self._cells = Table(folder / "cells")

    def add(self, listings: DataFrame, batch_id: int) -> bool:
        """Add a batch idempotently and return whether it contains any rows."""
        batch_df = self._rows.append(listings, batch_id)
        if self._cells.facts().get("batch") != batch_id:
            keys = [self._key, "bucket"]
            bucketed = batch_df.withColumn(
                "bucket", log_bucket(col(UNIT_PRICE), _BUCKET_RESOLUTION)
            )
            moments = aggregate_moments(bucketed, keys, self._measures)
            if version := self._cells.version():
                moments = moments.union(self._cells.read())
                if version % _ROWS_PER_CELL == 0:
                    moments = merge_moments(moments, keys, len(self._measures))
            self._cells.replace(moments, batch=batch_id)
        return not batch_df.isEmpty()

    def rows(self) -> DataFrame:
        """Return all stored listings. Filter by key or unit price to benefit from data skipping."""
        return self._rows.read()

    def trimmed(self, settings: Settings) -> TrimmedMoments:
        """Trim all stored listings by price and return the bounds and resulting moments."""
        rows = self.rows()
        moments = self._cells.read()
        price_idx = self._measures.index(UNIT_PRICE)
        low = col("low")[price_idx]
        high = col("high")[price_idx]
        bucket_stats = (
            moments.groupBy("bucket")
            .agg(F.min(low), F.max(high), F.sum("count"))
            .toArrow()
        )
        histogram = Histogram(
            *(x.to_numpy() for x in bucket_stats.sort_by("bucket").columns[1:])
        )
        trim = cleaning.compute_exact_trim_bounds(rows, settings, histogram)

        is_boundary_row = lit(False)
        is_boundary_bucket = lit(False)
        for bucket_min, bucket_max in zip(
            histogram.low.tolist(), histogram.high.tolist(), strict=True
        ):
            if (
                bucket_min < trim.low <= bucket_max
                or bucket_min <= trim.high < bucket_max
            ):
                is_boundary_row |= col(UNIT_PRICE).between(bucket_min, bucket_max)
                is_boundary_bucket |= low.between(bucket_min, bucket_max)
        interior_moments = moments.where(
            low.between(lit(trim.low), lit(trim.high)) & ~is_boundary_bucket
        )
        boundary_rows = rows.where(is_boundary_row & trim.keeps())
        boundary_moments = aggregate_moments(boundary_rows, [self._key], self._measures)
        return TrimmedMoments(
            trim, interior_moments.drop("bucket").union(boundary_moments)
        )
