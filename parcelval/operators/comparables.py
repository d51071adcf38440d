"""Exact k-nearest-neighbor join of plots to similarly sized listings in the same district.

A sample is used to partition each district into boxes whose listings fit in one task. Each plot
first searches its own box, which gives a radius containing enough listings. Other boxes are
searched only if that radius crosses the box boundary. Each query emits only its nearest listings,
so the number of shuffled rows is a fixed multiple of the input, regardless of listing density.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from parcelval.operators.joins import lookup_join
from parcelval.operators.partitions import estimate_partition_count
from parcelval.operators.size_trees import Region, find_nearest_neighbors
from parcelval.schema import SIZES, UNIT_PRICE
from parcelval.sources.workspace import materialize

_BOX_LISTINGS = 100_000
_PROBES_PER_BOX = 64
# A box queried by more plots than this is salted across several tasks.
_PLOTS_AT_ONCE = 100_000
_BYTES_PER_TASK = 8 * 2**20

# Each row is either a listing and its ``distance``, or a ``box`` to search within that distance.
_NEIGHBOR_SCHEMA = pa.schema(
    {
        "plot": pa.string(),
        "district": pa.string(),
        "box": pa.int32(),
        "listing_id": pa.int64(),
    }
    | dict.fromkeys((*SIZES, "distance", UNIT_PRICE), pa.float64())
)


def with_comparables(
    plots: DataFrame,
    listings: DataFrame,
    deviations: Mapping[str, float],
    count: int = 5,
) -> DataFrame:
    """Add ``comparables``: ``distance``, ``listing_id`` and unit price of the nearest listings.

    Distance is Euclidean over the sizes, each scaled by its deviation, and rounded to six
    decimals. Ties are broken by descending id. The list is shorter than ``count`` only if the
    plot's ``district`` has too few listings. Identical plots are deduplicated for the search.
    """
    plots = materialize(plots.withColumn("plot", concat_ws(" ", *SIZES, "district")))
    distinct_plots = plots.select("plot", "district", *SIZES).distinct()
    candidates = _Boxes.of(listings, deviations, count).candidates(distinct_plots)
    distance_window = Window.partitionBy("plot").orderBy("distance", desc("listing_id"))
    comparable = struct("position", "distance", "listing_id", UNIT_PRICE)
    comparables = (
        candidates.withColumn("position", row_number().over(distance_window))
        .where(col("position") <= count)
        .groupBy("plot")
        .agg(sort_array(collect_list(comparable)).alias("comparables"))
    )
    joined = lookup_join(plots, materialize(comparables), "plot").drop("plot")
    return joined.withColumn("comparables", coalesce("comparables", array()))


@dataclass(frozen=True)
class _Boxes:
    """A spatial index: materialized ``listings`` and the ``layout`` that assigns them to boxes."""

    listings: DataFrame
    layout: "_Layout"

    @classmethod
    def of(
        cls, listings: DataFrame, deviations: Mapping[str, float], count: int
    ) -> "_Boxes":
        duplicate_window = Window.partitionBy("district", *SIZES).orderBy(
            desc("listing_id")
        )
        listings = listings.select("district", *SIZES, "listing_id", UNIT_PRICE)
        listings = listings.withColumn("twin", row_number().over(duplicate_window))
        listings = materialize(listings.where(col("twin") <= count).drop("twin"))

        is_sampled = (
            xxhash64(*listings.columns) % (_BOX_LISTINGS // _PROBES_PER_BOX) == 0
        )
        sample = listings.where(is_sampled).select("district", *SIZES).toArrow()
        sizes = _to_size_matrix(sample)
        scales = np.array([[deviations[name]] for name in SIZES])
        regions = {
            district: Region.of(sizes[:, indices], scales, _PROBES_PER_BOX)
            for district, indices in _group_indices_by_district(sample)
        }
        return cls(listings, _Layout(regions, scales, count))

    def candidates(self, plots: DataFrame) -> DataFrame:
        """Return the candidate nearest listings for each ``plot``, with their ``distance``."""
        initial_queries = self.layout.placed(plots).withColumn(
            "distance", lit(float("inf"))
        )
        first_pass = materialize(
            self._searched(materialize(initial_queries), goes_on=True)
        )
        second_pass = self._searched(first_pass.where("box IS NOT NULL"), goes_on=False)
        neighbors = first_pass.where("box IS NULL").union(second_pass)
        return neighbors.select("plot", "distance", "listing_id", UNIT_PRICE)

    def _searched(self, queries: DataFrame, goes_on: bool) -> DataFrame:
        """Cogroup materialized ``queries`` and listings by box and search in bounded groups."""
        num_partitions = max(
            estimate_partition_count(df, _BYTES_PER_TASK)
            for df in (queries, self.listings)
        )
        layout = self.layout
        key = concat_ws(" ", "box", "district").alias("key")
        queries = queries.select(key, "plot", "district", *SIZES, "box", "distance")
        salt_counts = ceil(F.count("*") / _PLOTS_AT_ONCE).cast("int").alias("shares")
        salt_counts = materialize(queries.groupBy("key").agg(salt_counts))
        queries = lookup_join(queries, salt_counts, "key").withColumn(
            "share", pmod(F.hash("plot"), "shares")
        )
        listings = layout.placed(self.listings).select(
            key, *SIZES, "listing_id", UNIT_PRICE
        )
        all_salts = explode(sequence(lit(0), col("shares") - 1))
        listings = lookup_join(listings, salt_counts, "key", "inner").withColumn(
            "share", all_salts
        )
        queries, listings = (
            df.drop("shares")
            .repartition(num_partitions, "key", "share")
            .groupBy("key", "share")
            for df in (queries, listings)
        )
        return queries.cogroup(listings).applyInArrow(
            lambda plots, box_listings: layout.search(plots, box_listings, goes_on),
            from_arrow_schema(_NEIGHBOR_SCHEMA),
        )


@dataclass(frozen=True)
class _Layout:
    """Box metadata sent to executors. A district missing from ``regions`` is a single box."""

    regions: Mapping[str | None, Region]
    scales: np.ndarray
    count: int

    def placed(self, rows: DataFrame) -> DataFrame:
        """Assign each row to the ``box`` of its district that contains it."""

        def assign_boxes(*columns: pa.Array) -> pa.Array:
            batch = pa.table(list(columns), ["district", *SIZES])
            sizes = _to_size_matrix(batch)
            boxes = np.zeros(len(batch), np.int32)
            for district, indices in _group_indices_by_district(batch):
                boxes[indices] = self.regions.get(district, Region()).homes(
                    sizes[:, indices]
                )
            return pa.array(boxes)

        return rows.withColumn(
            "box", arrow_udf(assign_boxes, "int")("district", *SIZES)
        )

    def search(self, plots: pa.Table, listings: pa.Table, goes_on: bool) -> pa.Table:
        """Return the nearest listings in one box and, if ``goes_on``, the other boxes to search."""
        sizes = _to_size_matrix(plots)
        radii = plots["distance"].to_numpy().copy()
        parts = []
        if len(listings):
            listings = listings.sort_by([("listing_id", "descending")])
            plot_idx, listing_idx, distance = find_nearest_neighbors(
                sizes, _to_size_matrix(listings), self.scales, radii, self.count
            )
            matches = {
                name: listings[name].take(listing_idx)
                for name in ("listing_id", UNIT_PRICE)
            }
            parts.append(
                pa.table(
                    matches
                    | {"plot": plots["plot"].take(plot_idx), "distance": distance}
                )
            )
            is_kth = (
                np.arange(len(plot_idx)) - plot_idx.searchsorted(plot_idx)
                == self.count - 1
            )
            radii[plot_idx[is_kth]] = distance[is_kth]
        if goes_on:
            region = self.regions.get(plots["district"][0].as_py(), Region())
            overlaps = region.reached(sizes, self.scales, radii)
            plot_idx, box = overlaps[:, overlaps[1] != plots["box"][0].as_py()]
            next_queries = {
                name: plots[name].take(plot_idx)
                for name in ("plot", "district", *SIZES)
            }
            parts.append(
                pa.table(next_queries | {"box": box, "distance": radii[plot_idx]})
            )
        matches = pa.concat_tables(
            [_NEIGHBOR_SCHEMA.empty_table(), *parts], promote_options="permissive"
        )
        return matches.cast(_NEIGHBOR_SCHEMA)


def _to_size_matrix(rows: pa.Table) -> np.ndarray:
    return np.array([rows[name].to_numpy() for name in SIZES], float)


def _group_indices_by_district(
    rows: pa.Table,
) -> Iterator[tuple[str | None, np.ndarray]]:
    """Return each ``district`` paired with its row indices."""
    indexed = pa.table({"district": rows["district"], "row": np.arange(len(rows))})
    groups = indexed.group_by("district", use_threads=False).aggregate(
        [("row", "list")]
    )
    return zip(
        groups["district"].to_pylist(), groups["row_list"].to_numpy(), strict=True
    )
