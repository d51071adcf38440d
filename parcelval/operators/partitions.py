"""Estimate DataFrame sizes and choose partition counts."""

import math

from pyspark.sql import DataFrame, SparkSession

# Spark reports Long.MaxValue for a DataFrame without size statistics.
_UNKNOWN_SIZE = 2**60
_MIN_SPLIT_BYTES = 4 * 2**20
_SIMPLE_SCAN_NODES = {"Project", "Filter", "Union", "Repartition"}


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, raised if needed to use every core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def estimate_size_bytes(df: DataFrame) -> float:
    """Estimate the size from plan statistics without running a job; return infinity if unknown."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size if size < _UNKNOWN_SIZE else math.inf


def is_simple_scan(df: DataFrame) -> bool:
    """Return whether the plan is a simple scan with no join, aggregate, generator or Python UDF."""
    nodes = [df._jdf.queryExecution().optimizedPlan()]
    for node in nodes:
        children = node.children()
        if children.nonEmpty() and node.nodeName() not in _SIMPLE_SCAN_NODES:
            return False
        nodes += map(children.apply, range(children.size()))
    return True


def estimate_partition_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the partition count for compute-bound work on a stored table.

    Adaptive query execution only considers data size and would give such work too few cores.
    """
    spark = df.sparkSession
    size = estimate_size_bytes(df)
    if math.isinf(size):
        return get_shuffle_partition_count(spark)
    return max(spark.sparkContext.defaultParallelism, math.ceil(size / bytes_per_task))


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a stored table if it is too small for its scan to be split across all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * _MIN_SPLIT_BYTES
        else df
    )
