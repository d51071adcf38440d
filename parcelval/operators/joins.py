"""Lookup joins that handle skewed join keys."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
)

from parcelval.operators.partitions import (
    is_simple_scan,
    estimate_size_bytes,
    get_shuffle_partition_count,
)
from parcelval.sources.workspace import materialize

# Size on disk. A table is several times larger in memory.
BROADCAST_BYTES = 16 * 2**20
# A key is salted if it exceeds one task's share of the rows; this is the floor for that threshold.
_MIN_HOT_KEY_FRACTION = 0.001
_MAX_PUSHDOWN_RANGES = 64


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a materialized ``table`` with few rows per ``key`` (left/inner/semi/anti).

    A table no larger than ``BROADCAST_BYTES`` is broadcast. Larger tables use a salted shuffle
    join: rows with hot keys are spread across all tasks, and only those keys' lookup rows are
    replicated. Hot keys are detected in ``keys_like``, a materialized table with a key distribution
    similar to ``rows``. If it is omitted, ``rows`` is materialized first to avoid recomputation,
    unless it is a simple scan. Hot keys cannot be detected on a stream, which falls back to a plain
    join, so streaming lookups against tables that can grow should run per micro-batch.
    """
    if estimate_size_bytes(table) <= BROADCAST_BYTES:
        return rows.join(broadcast(table), key, how)
    if rows.isStreaming:
        return rows.join(table, key, how)
    if keys_like is None:
        rows = keys_like = (
            rows if is_simple_scan(rows.select(key)) else materialize(rows)
        )
    num_salts = get_shuffle_partition_count(rows.sparkSession)
    hot_keys = keys_like.freqItems(
        [key], max(0.5 / num_salts, _MIN_HOT_KEY_FRACTION)
    ).first()[0]
    is_hot = col(key).isNull() | col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    row_hash = F.hash(to_json(struct("*")))
    row_salt = when(is_hot, pmod(row_hash, lit(num_salts))).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salt_col = f"salt_{uuid4().hex}"
    salted = rows.withColumn(salt_col, row_salt)
    return salted.join(
        table.withColumn(salt_col, all_salts), [key, salt_col], how
    ).drop(salt_col)


def fetch_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large materialized ``table`` whose ``key`` appears in ``keys_df``.

    Range filters covering the requested keys are pushed down to the scan. This skips most of the
    table when it is sorted by key or the keys are sequential, as in new deliveries. A few outlying
    integer keys, such as that of an old session that becomes active again, get their own ranges.
    """
    min_max = F.min(key), F.max(key)
    ranges = keys_df.agg(*min_max).toArrow()
    min_key, max_key = (column[0].as_py() for column in ranges.columns)
    if isinstance(min_key, int) and estimate_size_bytes(table) > BROADCAST_BYTES:
        bucket = shiftright(
            key, ((max_key - min_key) // _MAX_PUSHDOWN_RANGES).bit_length()
        )
        ranges = keys_df.groupBy(bucket).agg(*min_max).toArrow().remove_column(0)
    range_filter = lit(False)
    for bounds in zip(
        *(column.cast("string").to_pylist() for column in ranges.columns)
    ):
        range_filter |= col(key).between(
            *(lit(bound).cast(table.schema[key].dataType) for bound in bounds)
        )
    return lookup_join(table.where(range_filter), keys_df, key, "semi")


def filter_known_districts(rows: DataFrame, districts: DataFrame) -> DataFrame:
    """Return the rows whose ``district`` exactly matches a name in ``districts``."""
    return lookup_join(rows, districts, "district", "semi")
