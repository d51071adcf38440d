import numpy as np
import pyarrow.parquet as pq
import pytest

from parcelval.errors import (
    MissingColumnsError,
    NoPublishedVersionError,
    TooFewRowsError,
)
from parcelval.operators import cleaning
from parcelval.plans import listings, steps
from parcelval.plans.market import Market
from parcelval.schema import UNIT_PRICE
from parcelval.settings import Settings
from parcelval.sources.sinks import Table
from tests.building import make_arrow_table, make_dataframe, make_listing, write_tables
from tests.comparing import index_by_key, to_records


def make_priced_listings(count):
    return [
        make_listing(price, price_per_m2_million=str(price))
        for price in range(1, count + 1)
    ]


def get_in_range_ids(raw_df):
    return sorted(
        row.listing_id for row in cleaning.in_range_listings(raw_df).collect()
    )


def test_error_lists_all_missing_columns_in_order(spark):
    raw_df = make_dataframe(spark, "listings", make_priced_listings(1)).drop(
        "district", "frontage_m"
    )
    with pytest.raises(MissingColumnsError, match="frontage_m, district$"):
        cleaning.in_range_listings(raw_df)


def test_property_type_must_equal_land_when_column_exists(spark):
    property_types = ["land", "Land", "land ", "house", "", None]
    raw_df = make_dataframe(
        spark,
        "listings",
        [make_listing(i, property_type=x) for i, x in enumerate(property_types)],
    )
    assert get_in_range_ids(raw_df) == [0]
    assert get_in_range_ids(raw_df.drop("property_type")) == [0, 1, 2, 3, 4, 5]


def test_range_filter_is_inclusive_and_allows_fractional_district_codes(spark):
    areas = ["19.99", "20", "5000", "5000.01"]
    rows = [
        make_listing(i, area_m2=area, district_code="2.5")
        for i, area in enumerate(areas)
    ]
    assert get_in_range_ids(make_dataframe(spark, "listings", rows)) == [1, 2]


def test_range_filter_accepts_numeric_columns(spark):
    raw_df = make_dataframe(
        spark, "listings", [make_listing(1), make_listing(2, area_m2="NaN")]
    )
    assert get_in_range_ids(
        raw_df.withColumn("area_m2", raw_df.area_m2.cast("double"))
    ) == [1]


def test_flag_rejects_reports_first_failed_check(spark):
    cases = [
        ({}, None, None),
        ({"property_type": None, "area_m2": "?"}, "not_land", "property_type"),
        (
            {"area_m2": "1", "district": "NA", "district_code": ""},
            "missing_value",
            "district",
        ),
        (
            {"road_width_m": "101", "price_million_vnd": "1"},
            "out_of_range",
            "road_width_m",
        ),
        ({UNIT_PRICE: "50.01"}, "price_outlier", UNIT_PRICE),
        ({UNIT_PRICE: "50", "district": "Elsewhere"}, None, None),
    ]
    raw_df = make_dataframe(
        spark, "listings", [make_listing(i, **case[0]) for i, case in enumerate(cases)]
    )
    flagged_df = cleaning.flag_rejects(
        raw_df, cleaning.TrimBounds(10.0, 50.0, kept=2)
    ).orderBy("listing_id")
    assert flagged_df.select("reason", "column_name").collect() == [
        case[1:] for case in cases
    ]


def test_twenty_clean_rows_meet_the_minimum(spark, tmp_path):
    input_dir = write_tables(tmp_path, listings=make_priced_listings(24))
    assert listings.trim_bounds(spark, input_dir).first() == pytest.approx(
        (24, 2.15, 22.85, 2, 2)
    )
    assert sorted(
        index_by_key(listings.clean_listings(spark, input_dir), "listing_id")
    ) == list(range(3, 23))


def test_too_few_clean_rows_block_publishing_but_not_funnel_report(
    spark, tmp_path, folder
):
    input_dir = write_tables(tmp_path, listings=make_priced_listings(21))
    with pytest.raises(TooFewRowsError, match="Only 19"):
        listings.clean_listings(spark, input_dir, out=(folder / "clean").path)
    with pytest.raises(NoPublishedVersionError):
        Table(folder / "clean").read()
    assert listings.cleaning_funnel(spark, input_dir).collect()[-1] == (
        4,
        "trimmed",
        19,
        2,
        False,
    )


def test_empty_listings_table(spark, tmp_path):
    input_dir = write_tables(tmp_path, listings=[])
    assert [
        row.kept for row in listings.cleaning_funnel(spark, input_dir).collect()
    ] == [0] * 5
    assert listings.trim_bounds(spark, input_dir).collect() == [(0, None, None, 0, 0)]
    assert listings.approx_trim_bounds(spark, input_dir).collect() == [
        (5, 0, None),
        (95, 0, None),
    ]
    assert listings.listing_rejects(spark, input_dir).isEmpty()
    with pytest.raises(TooFewRowsError):
        listings.approx_clean_listings(spark, input_dir)


def test_clean_table_is_overwritten_only_by_valid_input(spark, tmp_path, folder):
    out = folder / "clean"
    listings.clean_listings(
        spark, write_tables(tmp_path, listings=make_priced_listings(24)), out.path
    )
    input_dir = write_tables(tmp_path, listings=make_priced_listings(41))
    listings.clean_listings(spark, input_dir, out.path)
    invalid_table = make_arrow_table("listings", make_priced_listings(60)).drop_columns(
        "area_m2"
    )
    pq.write_table(invalid_table, tmp_path / "listings.parquet")
    with pytest.raises(MissingColumnsError):
        listings.clean_listings(spark, input_dir, out.path)
    assert Table(out).read().count() == 37


def test_cached_cleaning_result_is_reused_only_with_same_settings(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(tmp_path, listings=make_priced_listings(41))
    assert Market.open(spark, input_dir).trim.kept == 37
    assert (
        Market.open(spark, input_dir, Settings(trim_quantiles=(0.25, 0.75))).trim.kept
        == 21
    )
    monkeypatch.delattr(cleaning, "in_range_listings")
    assert Market.open(spark, input_dir).clean.count() == 37


@pytest.mark.parametrize(
    "change", [{"trim_quantiles": (0.9, 0.1)}, {"test_share": 1}, {"max_cells": 2**32}]
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        Settings(**change)


def test_quarantine_preserves_raw_values(spark, tmp_path, folder):
    input_dir = write_tables(
        tmp_path, listings=[make_listing(1), make_listing(2, area_m2="90 m2")]
    )
    listings.listing_rejects(spark, input_dir, out=(folder / "quarantine").path)
    (row,) = Table(folder / "quarantine").read().collect()
    assert (row.listing_id, row.reason, row.area_m2) == (2, "missing_value", "90 m2")


def assert_close_in_rank(estimate, percentile, prices):
    quantile, count = percentile / 100, len(prices)
    assert (prices < estimate).sum() <= (quantile + 0.001) * count + 1
    assert (prices <= estimate).sum() >= (quantile - 0.001) * count - 1


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    in_range = steps.range_filter(spark, data_dir).toPandas()
    for row in listings.approx_trim_bounds(spark, data_dir).collect():
        assert row.row_count == len(in_range)
        assert_close_in_rank(row.bound, row.percent, in_range[UNIT_PRICE])
    district_quantiles = listings.approx_district_price_quantiles(
        spark, data_dir
    ).collect()
    assert len(district_quantiles) == 7 * 5
    for row in district_quantiles:
        prices = in_range[UNIT_PRICE][in_range.district == row.district]
        assert row.row_count == len(prices)
        assert_close_in_rank(row.unit_price, row.percent, prices)


def test_approx_cleaning_publishes_retained_rows_and_trim_bounds(
    spark, data_dir, folder
):
    rows = to_records(listings.approx_clean_listings(spark, data_dir, folder.path))
    trim = Table(folder).facts()["trim"]
    prices = np.array([row[UNIT_PRICE] for row in rows])
    assert_close_in_rank(trim["low"], 5, prices)
    assert_close_in_rank(trim["high"], 95, prices)
    assert all(
        row["kept"] == (trim["low"] <= row[UNIT_PRICE] <= trim["high"]) for row in rows
    )
    assert (
        Table(folder).read().count() == trim["kept"] == sum(row["kept"] for row in rows)
    )
