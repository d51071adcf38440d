"""Readers for input tables, each a ``NAME.parquet`` file or directory in the data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelval.schema import TABLE_SCHEMAS
from parcelval.sources.csv_export import read_listing_export
from parcelval.sources.location import Location

# Default districts, used when there is no districts table: (name, code, display label).
STANDARD_DISTRICTS = (
    ("Hai Chau", 1, "Hải Châu"),
    ("Thanh Khe", 2, "Thanh Khê"),
    ("Son Tra", 3, "Sơn Trà"),
    ("Ngu Hanh Son", 4, "Ngũ Hành Sơn"),
    ("Lien Chieu", 5, "Liên Chiểu"),
    ("Cam Le", 6, "Cẩm Lệ"),
    ("Hoa Vang", 7, "Hòa Vang"),
)


def get_table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the location of table ``name`` in ``data_dir``."""
    return Location(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_location(spark, data_dir, name).path
    )


def get_listings_location(spark: SparkSession, data_dir: str) -> Location:
    """The listings of a data folder: its Parquet table, or else a CSV export, ``listings.csv``."""
    table = get_table_location(spark, data_dir, "listings")
    csv_export = Location(spark, str(data_dir)) / "listings.csv"
    return csv_export if not table.exists() and csv_export.exists() else table


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw listings with their source schema so that missing columns can be detected."""
    source = get_listings_location(spark, data_dir)
    if source.name.endswith(".csv"):
        return read_listing_export(source)
    return spark.read.parquet(source.path)


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the districts table, falling back to the standard districts if it is missing."""
    if get_table_location(spark, data_dir, "districts").exists():
        return read_table(spark, data_dir, "districts")
    return create_standard_districts(spark)


def create_standard_districts(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of the seven standard districts."""
    return create_local_dataframe(spark, STANDARD_DISTRICTS, TABLE_SCHEMAS["districts"])


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model weights) that can be read without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
