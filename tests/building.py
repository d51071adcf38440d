"""Builders for small input tables. All listings, sessions and files are synthetic test data."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelval.models.linear import LinearModel
from parcelval.schema import FEATURES, REQUIRED_COLUMNS, TABLE_SCHEMAS
from parcelval.sources.tables import STANDARD_DISTRICTS

START_TIME = datetime(2026, 1, 5)
_DISTRICT_PRICES = (90, 52, 70, 42, 26, 30, 12)


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def make_listing(listing_id: int, **overrides) -> dict:
    """Build a listing whose defaults pass the first three cleaning rules."""
    return {
        "listing_id": listing_id,
        "property_type": "land",
        "area_m2": "100",
        "frontage_m": "5",
        "road_width_m": "7.5",
        "district": "Cam Le",
        "district_code": "6",
        "price_million_vnd": "3000",
        "price_per_m2_million": "30",
    } | overrides


def make_varied_listings(count: int, seed: int = 0, first_id: int = 1) -> list[dict]:
    """Generate random listings whose price depends nonlinearly on road width and district."""
    rng, rows = random.Random(seed), []
    for listing_id in range(first_id, first_id + count):
        name, code, _ = rng.choice(STANDARD_DISTRICTS)
        area = rng.uniform(40, 400)
        road_width = rng.choice([2.5, 3.75, 5.5, 7.5, 10.5, 21])
        unit_price = (
            _DISTRICT_PRICES[code - 1]
            * (road_width / 7.5) ** 0.3
            * rng.lognormvariate(0, 0.1)
        )
        rows.append(
            make_listing(
                listing_id,
                area_m2=f"{area:.1f}",
                frontage_m=f"{area / 25 + rng.random() * 3:.2f}",
                road_width_m=str(road_width),
                district=name,
                district_code=str(code),
                price_million_vnd=f"{unit_price * area:.0f}",
                price_per_m2_million=repr(unit_price),
                seller_id=rng.choice([1, 1, 2, 3, None]),
                posted_at=datetime(2025, 1, 1) + timedelta(days=rng.uniform(0, 120)),
            )
        )
    return rows


def make_request(
    request_id: int, session_id: int = 1, minute: float | None = None, **fields
) -> dict:
    ts = at(request_id if minute is None else minute)
    return {"request_id": request_id, "session_id": session_id, "ts": ts} | fields


def make_hit(hit_id: int, query: str | None = None, **fields) -> dict:
    http_fields = {"http_method": "GET", "url_path": "/linear/", "url_query": query}
    return {"hit_id": hit_id, "session_id": 1, "ts": at(hit_id)} | http_fields | fields


def make_check(
    check_id: int, file_id: int | None, modified: float | None, **fields
) -> dict:
    file_fields = {
        "file_id": file_id,
        "modified_at": None if modified is None else at(modified),
    }
    return (
        {"check_id": check_id, "source_id": 1, "checked_at": at(check_id)}
        | file_fields
        | fields
    )


def make_csv_content(
    rows: list[dict], columns=REQUIRED_COLUMNS, line_terminator: str = "\n"
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerows([columns, *([row.get(name) for name in columns] for row in rows)])
    return buffer.getvalue()


def make_listing_file(file_id: int, content: str, source_id: int = 1) -> dict:
    return {
        "file_id": file_id,
        "source_id": source_id,
        "file_path": "plots.csv",
        "content": content,
    }


def make_linear_model(intercept: float, **coefficients: float) -> LinearModel:
    """Build a linear model with the given coefficients in original units."""
    weights = [intercept, *(coefficients.get(name, 0.0) for name in FEATURES)]
    return LinearModel(list(FEATURES), weights, [0.0] * 5, [1.0] * 5, train_count=20)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table. Omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows),
        StructType.fromDDL(TABLE_SCHEMAS[table_name]),
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write input tables to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    districts = [
        {"district": name, "district_code": code, "label": label}
        for name, code, label in STANDARD_DISTRICTS
    ]
    for name, rows in {"districts": districts, **tables}.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)
