"""Ingest CSV files as raw bytes, allowing for files that were corrupted in transit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, lit

from parcelval.functions.cells import null_if_missing
from parcelval.operators.joins import lookup_join
from parcelval.schema import REQUIRED_COLUMNS
from parcelval.sources.csv_files import CsvFiles
from parcelval.sources.delivered_files import RAW_COLUMNS
from parcelval.sources.location import Location
from parcelval.sources.sinks import Table
from parcelval.sources.workspace import resolve_output_dir

# Replace the byte order mark with newlines to preserve byte offsets.
_BLANK_BOM_SQL = "overlay(content PLACING x'0A0A0A' FROM 1)"
_NORMALIZED_CONTENT_SQL = (
    f"concat(IF(startswith(content, x'EFBBBF'), {_BLANK_BOM_SQL}, content), x'0A')"
)


def read_deliveries(source: Location) -> DataFrame:
    """Recursively read the ``path`` and binary ``content`` of every file at ``source``."""
    files = source.spark.read.load(
        source.path, format="binaryFile", recursiveFileLookup=True
    )
    return files.select("path", "content")


def load_deliveries(deliveries: DataFrame, out: str | None = None) -> DataFrame:
    """Accept or reject each delivery as a whole, and return the validation results of all runs.

    A delivery has a unique ``path`` and binary ``content``; null counts as empty. Its ``status``
    is the first match among ``invalid_utf8``, ``unclosed_quote``, ``missing_columns``,
    ``malformed`` and ``ok``. For the first two, ``damage_offset`` is the zero-based byte offset of
    the invalid sequence or unclosed quote. ``record_count`` is 0 unless the delivery is accepted.
    An unquoted lone carriage return, as left by a truncated transfer, ends a line.

    Accepted records are appended to ``out/listings``, and rejected deliveries to ``out/quarantine``
    with their bytes unchanged. Validation results are committed to ``out/deliveries`` last, and
    paths listed there are skipped, so reruns are idempotent.
    """
    output_dir = resolve_output_dir(deliveries.sparkSession, out)
    ingestion_log = Table(output_dir / "deliveries")
    deliveries = deliveries.select(
        "path", coalesce("content", lit(b"")).alias("content")
    )
    if batch_id := ingestion_log.version():
        deliveries = lookup_join(
            deliveries, ingestion_log.read().select("path"), "path", "anti"
        )
    lines = deliveries.selectExpr(
        "path", "0L AS split", f"{_NORMALIZED_CONTENT_SQL} AS text"
    )
    files = CsvFiles.of(lines, RAW_COLUMNS, REQUIRED_COLUMNS, returns_end_lines=True)

    records = files.cells(
        "path", array_contains("names", RAW_COLUMNS[0]).alias("has_property_type")
    )
    records = records.withColumns(
        {name: null_if_missing(col(name)) for name in RAW_COLUMNS}
    )
    validation_results = files.verdicts().selectExpr(
        "path",
        "status",
        "damage_offset",
        "IF(status = 'ok', records - 1, 0) AS record_count",
    )
    rejected = validation_results.where("status != 'ok'").drop("record_count")
    Table(output_dir / "listings").append(records, batch_id)
    Table(output_dir / "quarantine").append(
        lookup_join(deliveries, rejected, "path", "inner"), batch_id
    )
    ingestion_log.append(validation_results, batch_id)
    return ingestion_log.read()
