"""Detect file changes from metadata, without reading file contents."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, xxhash64

from parcelval import __version__
from parcelval.settings import Settings
from parcelval.sources.location import Location


def list_file_metadata(source: Location) -> DataFrame:
    """Return ``path``, ``size`` and ``modified_at`` for every data file at or below ``source``."""
    files = source.spark.read.load(
        source.path, format="binaryFile", recursiveFileLookup=True
    )
    metadata = files.selectExpr(
        "path", "length AS size", "modificationTime AS modified_at"
    )
    return metadata.coalesce(source.spark.sparkContext.defaultParallelism)


def fingerprint(source: Location, settings: Settings) -> str:
    """Return a hash of all inputs that affect the results derived from ``source``.

    It covers the settings, the library version, and each file's path, size and modification time.
    A modification time that moves backwards therefore also counts as a change.
    """
    if source.is_file():
        return _digest(source.stamp(), settings)
    return fingerprint_file_metadata(list_file_metadata(source), settings)


def fingerprint_file_metadata(metadata: DataFrame, settings: Settings) -> str:
    """Compute the ``fingerprint`` of already listed files, using only the columns provided."""
    combined_hash = bit_xor(xxhash64(*metadata.columns))
    return _digest(tuple(metadata.agg(count("*"), combined_hash).first()), settings)


def _digest(file_summary: tuple, settings: Settings) -> str:
    return hashlib.sha256(
        repr((file_summary, settings, __version__)).encode()
    ).hexdigest()[:32]
