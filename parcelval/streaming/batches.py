"""Helpers for building ``foreachBatch`` and upsert writers and starting streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from parcelval.sources.location import Location
from parcelval.sources.sinks import KeyedTable
from parcelval.sources.workspace import short_lived_scratch

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with RocksDB state and one partition per core, unless configured otherwise.

    Some jobs keep every request ID in state, so state must not be limited by executor memory. A
    query retains the settings from its first start; the session config is restored afterwards.
    """
    default_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    unset_keys = [key for key in default_conf if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, default_conf[key])
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def for_each_batch(
    stream: DataFrame, folder: Location, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and its ID. A restart may replay the last batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            handler(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", (folder / "_checkpoint").path)


def upsert_aggregates(
    aggregates: DataFrame, table: KeyedTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Keep ``table`` in sync with a streaming aggregation by upserting the updated groups."""
    writer = for_each_batch(
        aggregates, table.root, lambda batch_df, _: table.upsert(batch_df, keys)
    )
    return writer.outputMode("update")
