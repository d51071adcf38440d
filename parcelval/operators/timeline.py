"""Forward-fill values in time order per key, handling heavily skewed keys.

A window partitioned by key would send a bot's whole session to one task. Instead, hot keys are
detected by sampling and range-partitioned in time order into slices of roughly equal size, even if
all their timestamps are equal. The window runs within each slice, and only each slice's last value
has to be propagated to later slices. Without hot keys, this is a plain window.

Unioning two tables into one timeline and forward-filling from one to the other is an as-of join.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    inline,
    last,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from parcelval.functions.periods import MICROSECOND_TIMESTAMP_OPTIONS
from parcelval.operators.partitions import get_shuffle_partition_count

# Keys with at most this many rows are not worth splitting.
UNCUT_ROWS = 20_000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class Timeline:
    """Rows with a ``slice`` number. The ``order`` columns uniquely identify a row within a key."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    slices: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Timeline:
        """Assign slices to ``rows``, which are scanned several times. Nulls always sort first.

        A row's slice is the number of boundaries at or before it, found by binary search. The
        assignment is therefore deterministic per row, and the sample only affects load balancing.
        """
        rows = rows.withColumns({"place": struct(*keys, *order), "slice": lit(0)})
        bounds = _find_hot_key_boundaries(rows.select("place"), keys)
        # JSON encoding makes the boundaries a single literal, regardless of their count and types.
        array_type = ArrayType(rows.schema["place"].dataType)
        bounds_col = from_json(
            lit(json.dumps(bounds)), array_type, MICROSECOND_TIMESTAMP_OPTIONS
        )
        for bit in reversed(range(len(bounds).bit_length())):
            candidate = col("slice") + 2**bit
            advance = try_element_at(bounds_col, candidate) <= col("place")
            rows = rows.withColumn(
                "slice", when(advance, candidate).otherwise(col("slice"))
            )
        return cls(rows.drop("place"), tuple(keys), tuple(order), len(bounds) + 1)

    def with_column(self, name: str, value: Column) -> Timeline:
        """Add a column computed from a row-level expression."""
        return replace(self, rows=self.rows.withColumn(name, value))

    def with_previous(self, name: str, value: Column) -> Timeline:
        """Add the last non-null ``value`` among the strictly earlier rows of the same key."""
        window = self._within_slice().rowsBetween(Window.unboundedPreceding, -1)
        rows = self.rows.withColumn(name, last(value, ignorenulls=True).over(window))
        if self.slices > 1:
            rows = self._inherit(rows, self._last_values(value))
            rows = rows.withColumn(name, coalesce(name, "inherited")).drop("inherited")
        return replace(self, rows=rows)

    def with_rank(self, name: str) -> Timeline:
        """Add the zero-based row number within each key."""
        rows = self.rows.withColumn(name, row_number().over(self._within_slice()) - 1)
        if self.slices > 1:
            rows = self._inherit(rows, self._earlier_counts())
            rows = rows.withColumn(name, col(name) + zeroifnull("inherited")).drop(
                "inherited"
            )
        return replace(self, rows=rows)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "slice").orderBy(*self.order)

    def _inherit(self, rows: DataFrame, carryover: DataFrame) -> DataFrame:
        """Broadcast-join ``carryover`` (one row per slice) and add its value where keys match."""
        matched_value = when(
            col("handed.key") == struct(*self.keys), col("handed.value")
        )
        joined = rows.join(broadcast(carryover), "slice", "left")
        return joined.withColumn("inherited", matched_value).drop("handed")

    def _earlier_counts(self) -> DataFrame:
        """For each slice that starts partway through a key, count that key's preceding rows."""
        cumsum = F.sum("count").over(Window.partitionBy(*self.keys).orderBy("slice"))
        key = struct(*self.keys).alias("key")
        offset = (cumsum - col("count")).alias("value")
        counts = self.rows.groupBy(*self.keys, "slice").count()
        carryover = counts.select("slice", struct(key, offset).alias("handed"))
        return carryover.where("handed.value > 0")

    def _last_values(self, value: Column) -> DataFrame:
        """Return the last non-null value before each slice, along with its key."""
        entry = struct(
            struct(*self.keys).alias("key"), *self.order, value.alias("value")
        )
        non_null_rows = self.rows.where(value.isNotNull())
        tails = non_null_rows.groupBy("slice").agg(F.max(entry).alias("handed"))
        fill_ranges_sql = f"""transform(tails, (tail, i) -> struct(
            tail.handed,
            tail.slice + 1 AS first,
            coalesce(get(tails, i + 1).slice, {self.slices}) AS last))"""
        return (
            tails.agg(
                sort_array(collect_list(struct("slice", "handed"))).alias("tails")
            )
            .select(inline(expr(fill_ranges_sql)))
            .select(explode(sequence("first", "last")).alias("slice"), "handed")
        )


def _find_hot_key_boundaries(places: DataFrame, keys: Sequence[str]) -> list[dict]:
    """Sample a few evenly spaced boundaries per task, keeping those whose key spans several."""
    row_count = places.count()
    if row_count <= UNCUT_ROWS:
        return []
    sample_size = (
        get_shuffle_partition_count(places.sparkSession)
        * _SLICES_PER_TASK
        * _SAMPLES_PER_SLICE
    )
    sorted_keys = sort_array(collect_list("place"))
    quantiles = F.filter(
        sorted_keys, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
    )
    sample = places.sample(min(1.0, sample_size / row_count), seed=0)
    candidates = json.loads(
        sample.agg(to_json(quantiles, MICROSECOND_TIMESTAMP_OPTIONS)).first()[0]
    )

    by_key = defaultdict(list)
    for bound in candidates:
        by_key[tuple(bound.get(key) for key in keys)].append(bound)
    min_bounds = max(2, len(candidates) * UNCUT_ROWS / row_count)
    return [
        bound
        for bounds in by_key.values()
        if len(bounds) >= min_bounds
        for bound in bounds
    ]
