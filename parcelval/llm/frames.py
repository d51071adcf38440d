"""DataFrame utilities shared by the corpus operators. All transformations run in the JVM."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from parcelval.operators.joins import lookup_join
from parcelval.sources.workspace import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 3 * 2**20


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless a limit is already configured.

    Buffers of this size are reused, whereas Spark's default inflates every worker's memory usage.
    The config is left set because Spark reads it only at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def unchecked_arithmetic(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable ANSI integer overflow checks for transformations defined in this context.

    The check costs far more than the addition or multiplication itself. Use only for arithmetic
    that cannot overflow. The transformations remain unchecked after the context exits, so no action
    needs to run inside it.
    """
    return setting(spark, "spark.sql.ansi.enabled", "false")


def stored(rows: DataFrame, large_rows: bool = False) -> DataFrame:
    """Materialize ``rows`` in the shared workspace and clean up the upstream shuffle files.

    If the session already configures shuffle file cleanup, that setting is respected.
    """
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        return materialize(rows, large_rows)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows, large_rows)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_SETTING)


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return one row for each value of ``key``.

    Rows with a null key cannot be referenced and are dropped. Rows that share a key are treated as
    duplicates of one record; if they differ, the one whose JSON representation sorts last is kept.
    Only rows with duplicate keys are shuffled.
    """
    rows = rows.where(col(key).isNotNull())
    duplicate_keys = rows.groupBy(key).count().where("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return rows
    duplicate_keys = stored(duplicate_keys)
    duplicate_rows = lookup_join(rows, duplicate_keys, key, "semi").select(
        key, struct("*").alias("row")
    )
    deduplicated = duplicate_rows.groupBy(key).agg(
        max_by("row", to_json("row")).alias("row")
    )
    return lookup_join(rows, duplicate_keys, key, "anti").unionByName(
        deduplicated.select("row.*")
    )


def with_prefix_sum(
    table: DataFrame, value: str, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` by ``order`` per ``within`` group.

    The materialized ``table`` is split into equal-sized range partitions, so a large group can span
    as many tasks as needed. Only one total per partition is carried over to later partitions.
    """
    partitioned = table.repartitionByRange(*within, *order).withColumn(
        "range", spark_partition_id()
    )
    partitioned = stored(partitioned).withColumn(
        "run", to_json(struct(*within, "range"))
    )

    def sum_preceding(partition_cols: Sequence[str], order_cols: Sequence[str]):
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(window), lit(0))

    totals = partitioned.groupBy("run", "range", *within).agg(F.sum(value).alias(value))
    offsets = stored(
        totals.select("run", sum_preceding(within, ["range"]).alias("before"))
    )
    prefix_sum = col("before") + sum_preceding(["run"], order)
    return (
        lookup_join(partitioned, offsets, "run")
        .withColumn("before", prefix_sum)
        .drop("run", "range")
    )


def assign_tiles(
    rows: DataFrame, group_col: str, id_col: str, slice_rows: int
) -> DataFrame:
    """Split the pairwise comparisons within each ``group_col`` group into tiles of bounded size.

    Each group is hashed into slices of about ``slice_rows`` rows. Every pair of slices forms one
    tile, identified by ``low`` and ``high``, and ``slice`` holds the row's own slice index. Most
    groups fit in a single tile.
    """
    slice_counts = rows.groupBy(group_col).agg(
        ceil(count("*") / slice_rows).cast("int").alias("slices")
    )
    sliced = lookup_join(
        rows, stored(slice_counts.where("slices > 1")), group_col
    ).fillna(1, ["slices"])
    sliced = sliced.withColumn("slice", pmod(F.hash(id_col), "slices"))
    paired = sliced.withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
    tile_cols = {"low": least("slice", "other"), "high": greatest("slice", "other")}
    return paired.withColumns(tile_cols).drop("slices", "other")
