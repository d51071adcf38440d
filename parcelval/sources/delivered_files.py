"""Parse CSV files delivered by branch offices, stored one per row in a ``content`` column."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    exists,
    expr,
    get,
    lit,
    nullif,
    octet_length,
    posexplode,
    size,
    transform,
    when,
)

from parcelval.functions.cells import null_if_missing
from parcelval.functions.csv_text import split_csv_fields, split_csv_records, unquote
from parcelval.operators.joins import fetch_by_keys
from parcelval.schema import REQUIRED_COLUMNS
from parcelval.sources.location import Location

RAW_COLUMNS = ("property_type", *REQUIRED_COLUMNS)
HEADER_ROW = 0
# Files up to this size are processed entirely within a single task.
IN_TASK_BYTES = 16 * 2**20
# Status of a file deferred to the second pass.
DEFERRED = "deferred"

VERDICT_DDL = "file_id bigint, status string, missing string, has_property_type boolean"
LISTING_DDL = ", ".join(
    [
        "file_id bigint, row_no bigint, has_property_type boolean",
        *(f"{x} string" for x in RAW_COLUMNS),
    ]
)
_FILE_LEVEL_COLUMNS = ("file_id", "status", "missing", "has_property_type")


def write_by_kind(
    files: DataFrame,
    folder: Location,
    transform_small: Callable[[DataFrame], DataFrame],
    transform_large: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``transform_small`` to the files and write the result, partitioned by ``kind``.

    Files larger than ``IN_TASK_BYTES`` are passed with null content and get the ``status``
    ``DEFERRED``. The table is read again for ``transform_large`` only if such files exist.
    """
    is_large = octet_length("content") > IN_TASK_BYTES
    content = when(is_large, None).otherwise(coalesce("content", lit("")))
    first_pass_files = files.select("file_id", content.alias("content"))
    kind = when(col("status") == DEFERRED, DEFERRED).otherwise(col("kind"))
    transform_small(first_pass_files).withColumn("kind", kind).write.parquet(
        folder.path, partitionBy="kind"
    )
    if (deferred_partition := folder / f"kind={DEFERRED}").exists():
        deferred_ids = folder.spark.read.schema("file_id bigint").parquet(
            deferred_partition.path
        )
        rows = transform_large(fetch_by_keys(files, deferred_ids, "file_id"))
        rows.write.parquet(folder.path, mode="append", partitionBy="kind")


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's validation ``status``, ``missing`` columns and ``has_property_type``.

    The status is ``missing_columns`` if the header lacks a required column, ``malformed`` if a
    record has more fields than the header, and otherwise ``ok``.
    """
    return _inspect_files(files.fillna("", ["content"])).select(*_FILE_LEVEL_COLUMNS)


def extract_records(files: DataFrame) -> DataFrame:
    """Explode valid files into one row per ``record``, with the column indices in ``places``.

    ``row_no`` numbers the records from 1. Every file, valid or not, also produces a row numbered
    ``HEADER_ROW`` with its ``status``, so files without records are not dropped.
    """
    records = when(col("status") == "ok", col("records")).otherwise(array(lit("")))
    # Indices are zero-based. Columns missing from the header get -1, for which ``get`` returns null.
    field_indices = array(
        *[array_position("header", name).cast("int") - 1 for name in RAW_COLUMNS]
    )
    inspected = _inspect_files(files).withColumn("places", field_indices)
    return inspected.select(
        *_FILE_LEVEL_COLUMNS, "places", posexplode(records).alias("row_no", "record")
    )


def extract_and_repartition_records(files: DataFrame) -> DataFrame:
    """Repartition the output of ``extract_records`` to parallelize downstream processing."""
    return extract_records(files).repartition("file_id", "row_no")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the output of ``extract_records`` into ``RAW_COLUMNS``.

    Missing-value markers, fields absent from a short record and header row fields become null.
    """
    fields = when(col("row_no") != HEADER_ROW, split_csv_fields(col("record")))
    return (
        records.withColumn("fields", fields)
        .withColumns(
            {
                name: expr(f"get(fields, places[{i}])")
                for i, name in enumerate(RAW_COLUMNS)
            }
        )
        .withColumns({name: unquote(col(name)) for name in RAW_COLUMNS})
        .select(
            *_FILE_LEVEL_COLUMNS,
            "row_no",
            *[null_if_missing(col(name)).alias(name) for name in RAW_COLUMNS],
        )
    )


def write_listings(files: DataFrame, folder: Location) -> tuple[Location, Location]:
    """Write the raw listings of valid files and every file's validation result in one pass.

    Returns the two partition directories, with schemas ``LISTING_DDL`` and ``VERDICT_DDL``. A
    partition with no rows is not created.
    """

    def to_rows(records: DataFrame) -> DataFrame:
        kind = when(col("row_no") == HEADER_ROW, "verdict").otherwise("listing")
        return parse_records(records).withColumns(
            {"row_no": expr("bigint(row_no)"), "kind": kind}
        )

    write_by_kind(
        files,
        folder,
        lambda df: to_rows(extract_records(df)),
        lambda df: to_rows(extract_and_repartition_records(df)),
    )
    return folder / "kind=listing", folder / "kind=verdict"


def _inspect_files(files: DataFrame) -> DataFrame:
    first_record = coalesce(get("records", 0), lit(""))
    missing_columns = array_except(lit(list(REQUIRED_COLUMNS)), "header")
    has_extra_fields = exists(
        "records", lambda record: size(split_csv_fields(record)) > size("header")
    )
    status = (
        when(col("records").isNull(), DEFERRED)
        .when(col("missing").isNotNull(), "missing_columns")
        .when(has_extra_fields, "malformed")
        .otherwise("ok")
    )
    return (
        files.select("file_id", split_csv_records(col("content")).alias("records"))
        .withColumn("header", transform(split_csv_fields(first_record), unquote))
        .withColumn("missing", nullif(array_join(missing_columns, ", "), lit("")))
        .withColumns(
            {
                "status": status,
                "has_property_type": array_contains("header", "property_type"),
            }
        )
    )
