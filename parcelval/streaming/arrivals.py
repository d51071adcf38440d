"""Helpers for running streaming jobs on stored tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from parcelval.operators.partitions import get_shuffle_partition_count
from parcelval.sources.location import Location
from parcelval.sources.publication import VersionedOutput
from parcelval.streaming.batches import start

# Process a backlog in at least this many micro-batches to limit the work lost on interruption.
BACKLOG_BATCHES = 3
_MAX_ROWS_PER_FILE = 100_000


def read_table_stream(table: Location, schema: StructType, out: Location) -> DataFrame:
    """Read a Parquet table as a file stream for the job whose output directory is ``out``.

    A directory is read in place, and files added later are picked up. A single-file table cannot
    grow; it is split once into smaller files, which are stored under ``out``.
    """
    spark = table.spark
    if table.is_file():
        source_df = spark.read.schema(schema).parquet(table.path)
        table = VersionedOutput(out / "pieces").current_or_publish(
            lambda folder: _split_into_files(source_df, folder)
        )
    file_count = len(spark.read.schema(schema).parquet(table.path).inputFiles())
    files_per_batch = min(
        max(round(file_count / BACKLOG_BATCHES), 1), get_shuffle_partition_count(spark)
    )
    return spark.readStream.load(
        table.path, "parquet", schema, maxFilesPerTrigger=files_per_batch
    )


def _split_into_files(df: DataFrame, folder: Location) -> None:
    rows_per_file = min(math.ceil(df.count() / BACKLOG_BATCHES), _MAX_ROWS_PER_FILE)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder.path)


def run_until_caught_up(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all data that arrived since its last run."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()
