"""Read and write listings as a CSV file or a directory of CSV files, optionally compressed.

Spark's built-in CSV reader cannot be used: it maps all files to one header by position, reads each
multiline file in a single task, and either requires one line ending or rewrites those inside
fields. Instead, the text reader splits uncompressed files and ``CsvFiles`` parses the splits.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, bool_or, col, struct, when

from parcelval.errors import MalformedFileError, MissingColumnsError
from parcelval.functions.cells import null_if_missing
from parcelval.functions.periods import MICROSECOND_TIMESTAMP_OPTIONS
from parcelval.schema import REQUIRED_COLUMNS, require_columns
from parcelval.sources.csv_files import CsvFiles
from parcelval.sources.location import Location

_COLUMN_TYPES = dict.fromkeys(
    ("property_type", *REQUIRED_COLUMNS, "ward", "description"), "string"
) | {
    "listing_id": "bigint",
    "seller_id": "bigint",
    "posted_at": "timestamp_ntz",
}
_CORRUPTION_MESSAGES = {
    "invalid_utf8": "invalid UTF-8",
    "unclosed_quote": "a quote that is never closed",
}


def write_listing_export(
    listings: DataFrame, target: Location, compression: str = "none"
) -> None:
    """Write a new directory of UTF-8 CSV files, each with a header. Nulls become empty fields."""
    listings.write.options(**MICROSECOND_TIMESTAMP_OPTIONS).csv(
        target.path,
        header=True,
        compression=compression,
        lineSep="\n",
        escape='"',
        charToEscapeQuoteEscaping='"',
        # Without quoting, a trailing CR in the last field would be read as part of the line ending.
        quoteAll=True,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_listing_export(source: Location) -> DataFrame:
    """Read raw listings, resolving columns by name from each file's own header.

    Missing-value markers become null; all other values are preserved verbatim. Records end in any
    mix of LF and CRLF, or in CR if the header does. Unknown columns are ignored, and short records
    are padded with nulls.

    Files are read once and materialized in the workspace. An error naming the file is raised for
    invalid UTF-8, an unclosed quote, missing required columns, a record with more fields than the
    header, or a decompression failure. Files with no records are skipped.
    """
    reader = source.spark.read.option("ignoreCorruptFiles", False)
    lines = reader.text(source.path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "concat(binary(value), x'0A') AS text",
    )
    files = CsvFiles.of(lines, list(_COLUMN_TYPES), REQUIRED_COLUMNS)
    first_failure, *column_presence = (
        files.verdicts()
        .where("records > 0 OR damage_offset IS NOT NULL")
        .agg(
            F.min(when(col("status") != "ok", struct("*"))),
            *[bool_or(array_contains("names", name)) for name in _COLUMN_TYPES],
        )
        .first()
    )
    if first_failure:
        _raise_validation_error(first_failure)
    if not any(column_presence):
        raise MissingColumnsError(REQUIRED_COLUMNS, source.path)
    columns = [
        null_if_missing(col(name)).try_cast(data_type).alias(name)
        for (name, data_type), is_present in zip(
            _COLUMN_TYPES.items(), column_presence, strict=True
        )
        if is_present
    ]
    has_property_type = array_contains("names", "property_type").alias(
        "has_property_type"
    )
    return files.cells(has_property_type).select(*columns, "has_property_type")


def _raise_validation_error(failure: Row) -> None:
    path = unquote(failure.path)
    if reason := _CORRUPTION_MESSAGES.get(failure.status):
        raise MalformedFileError(
            f"{path} has {reason}, {failure.damage_offset} bytes into its text"
        )
    require_columns(failure.names, path)
    raise MalformedFileError(
        f"Record {failure.long_record} of {path} has more fields than the header"
    )
