"""Deterministic train/test splits and sampling.

Rows are ordered by a seeded hash of their id instead of at random, so results are independent of
input order and partitioning, and stable across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    conv,
    count,
    explode,
    least,
    lit,
    log2,
    md5,
    posexplode,
    row_number,
    sequence,
    signum,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from parcelval.errors import TooFewRowsError
from parcelval.operators.partitions import get_shuffle_partition_count
from parcelval.operators.quantiles import value_at_rank
from parcelval.settings import DEFAULTS, Settings

# 28 bits: with a trillion listings, about 4,000 share each prefix.
_PREFIX_DIGITS = 7
_COPIES_PER_CHUNK = 100_000


def shuffle_key(namespace: str, seed: int, id_column: str = "listing_id") -> Column:
    """Return the MD5 hash of ``namespace:seed:id``. Each namespace gives an independent order."""
    return md5(concat(lit(f"{namespace}:{seed}:"), col(id_column).cast("string")))


def with_split_prefix(listings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``split_prefix``, the leading hex digits of the split key as an integer.

    Storing it allows nearly all rows to be assigned to train or test without rehashing.
    """
    digits = substring(shuffle_key("split", settings.seed), 1, _PREFIX_DIGITS)
    return listings.withColumn("split_prefix", conv(digits, 16, 10).cast("int"))


def split_band(settings: Settings = DEFAULTS) -> Column:
    """Bucket ``split_prefix`` into bands that halve in width towards the expected holdout cutoff.

    For n rows, the band containing the actual cutoff holds on the order of sqrt(n) rows.
    """
    offset = col("split_prefix") - math.floor(settings.test_share * 16**_PREFIX_DIGITS)
    return (signum(offset) * ceil(log2(1 + F.abs(offset)))).cast("int")


def holdout_size(row_count: int, settings: Settings = DEFAULTS) -> int:
    """Return the test set size, rounded down. Raise ``TooFewRowsError`` if it is zero."""
    test_count = math.floor(row_count * settings.test_share)
    if not test_count:
        raise TooFewRowsError(row_count, math.ceil(1 / settings.test_share))
    return test_count


def split_boundary_band(
    rows: DataFrame, test_count: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the first ``test_count`` rows of one ``band``, in split order, as ``is_test``.

    A single task sorts the band, so use this only for the narrow band containing the cutoff.
    """
    order = Window.partitionBy("band").orderBy(
        shuffle_key("split", settings.seed), "listing_id"
    )
    return rows.withColumn("is_test", row_number().over(order) <= test_count)


@dataclass(frozen=True)
class Holdout:
    """A test set of the first ``test_count`` rows ordered by ``split_key``, then ``listing_id``."""

    seed: int
    test_count: int
    last_key: str
    last_id: int

    @classmethod
    def find(
        cls, rows: DataFrame, row_count: int, settings: Settings = DEFAULTS
    ) -> Holdout:
        """Find the cutoff that holds out exactly the test share of ``row_count``, rounded down.

        Requires ``split_prefix``. Only the few rows sharing the last test row's prefix are sorted.
        """
        test_count = holdout_size(row_count, settings)
        ties = value_at_rank(rows, "split_prefix", test_count - 1)
        last_test_row = (
            rows.where(col("split_prefix") == int(ties.low))
            .select(
                shuffle_key("split", settings.seed).alias("split_key"), "listing_id"
            )
            .orderBy("split_key", "listing_id")
            .offset(test_count - 1 - ties.below)
            .first()
        )
        return cls(settings.seed, test_count, *last_test_row)

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``split_key`` and ``is_test`` to rows that have a ``split_prefix``."""
        key = shuffle_key("split", self.seed)
        prefix = col("split_prefix")
        last_prefix = int(self.last_key[:_PREFIX_DIGITS], 16)
        is_test = (
            when(prefix != last_prefix, prefix < last_prefix)
            .when(key != self.last_key, key < self.last_key)
            .otherwise(col("listing_id") <= self.last_id)
        )
        return rows.withColumns({"split_key": key, "is_test": is_test})


def is_stable_test(settings: Settings = DEFAULTS) -> Column:
    """Return a test set predicate that depends only on the listing's id and the seed.

    The threshold is fixed at the exact holdout's expected cutoff, so the two nearly coincide.
    """
    threshold = f"{math.floor(settings.test_share * 16**12):012x}"
    return shuffle_key("split", settings.seed) < threshold


def take_ordered(rows: DataFrame, order: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order``, with a one-based ``position``.

    Each task keeps only its local top-k rows, which avoids a global sort.
    """
    entry = struct(*order, *[name for name in rows.columns if name not in order])
    return (
        rows.orderBy(*order)
        .limit(limit)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries").alias("index", "entry"))
        .selectExpr("index + 1 AS position", "entry.*")
    )


def with_content_ids(listings: DataFrame) -> DataFrame:
    """Add a deterministic surrogate ``listing_id`` to listings that have no id.

    The id hashes the row's values and its index among identical rows. Duplicates are counted
    rather than collected, then exploded in chunks to spread heavily skewed listings across tasks.
    """
    columns = listings.columns
    chunk_starts = sequence(lit(1), col("copies"), lit(_COPIES_PER_CHUNK))
    chunk_end = least(col("chunk") + (_COPIES_PER_CHUNK - 1), col("copies"))
    return (
        listings.groupBy(*columns)
        .agg(count("*").alias("copies"))
        .withColumn("chunk", explode(chunk_starts))
        .repartition(
            get_shuffle_partition_count(listings.sparkSession), *columns, "chunk"
        )
        .withColumn("copy", explode(sequence("chunk", chunk_end)))
        .select(
            xxhash64(to_json(struct(*columns, "copy"))).alias("listing_id"), *columns
        )
    )
