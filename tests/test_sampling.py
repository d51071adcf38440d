import hashlib

import pytest

from parcelval.errors import TooFewRowsError
from parcelval.operators import sampling
from parcelval.operators.sampling import (
    Holdout,
    take_ordered,
    is_stable_test,
    with_split_prefix,
)
from parcelval.plans.market import Market
from parcelval.plans.training import stable_holdout_split
from parcelval.sources.tables import create_local_dataframe


def ids(spark, count, partitions=3):
    return spark.range(-5, count - 5, 1, partitions).toDF("listing_id")


def held_out(df, count):
    df = with_split_prefix(df)
    return {
        row.listing_id
        for row in Holdout.find(df, count).mark(df).where("is_test").collect()
    }


def expected_holdout_ids(count):
    sorted_ids = sorted(
        range(-5, count - 5), key=lambda i: hashlib.md5(b"split:42:%d" % i).digest()
    )
    return set(sorted_ids[: count // 5])


@pytest.mark.parametrize(
    ("count", "partitions"), [(5, 1), (24, 3), (25, 7), (30_004, 5)]
)
def test_holdout_is_first_20_percent_in_hash_order(spark, count, partitions):
    assert held_out(ids(spark, count, partitions), count) == expected_holdout_ids(count)


def test_holdout_is_exact_with_hash_prefix_collisions(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_PREFIX_DIGITS", 1)
    assert held_out(ids(spark, 1003), 1003) == expected_holdout_ids(1003)


@pytest.mark.parametrize("count", [5, 24, 30_004])
def test_splitting_boundary_band_yields_exact_holdout(spark, count):
    banded_df = with_split_prefix(ids(spark, count)).withColumn(
        "band", sampling.split_band()
    )
    band_by_id = {row.listing_id: row.band for row in banded_df.collect()}
    boundary_band = sorted(band_by_id.values())[count // 5]
    lower_band_ids = {
        listing_id for listing_id, band in band_by_id.items() if band < boundary_band
    }
    boundary_df = banded_df.where(banded_df.band == boundary_band)
    split_rows = sampling.split_boundary_band(
        boundary_df, count // 5 - len(lower_band_ids)
    ).collect()
    assert lower_band_ids | {
        row.listing_id for row in split_rows if row.is_test
    } == expected_holdout_ids(count)
    assert len(split_rows) <= 2 * count**0.5


def test_holdout_raises_with_too_few_rows(spark):
    with pytest.raises(TooFewRowsError):
        held_out(ids(spark, 4), 4)


def test_stable_holdout_is_about_20_percent_and_consistent_as_data_grows(spark):
    small, large = (
        set(ids(spark, n).where(is_stable_test()).collect()) for n in (2500, 10_000)
    )
    assert small == {row for row in large if row.listing_id < 2495}
    assert abs(len(small) - 500) <= 101
    assert abs(len(large) - 2000) <= 201


def test_stable_split_holds_out_about_20_percent_per_district_and_id_range(
    spark, data_dir
):
    split_pdf = (
        stable_holdout_split(spark, data_dir).toPandas().sort_values("listing_id")
    )
    assert (
        split_pdf.listing_id.is_unique
        and len(split_pdf) == Market.open(spark, data_dir).trim.kept
    )
    halves = split_pdf[: len(split_pdf) // 2], split_pdf[len(split_pdf) // 2 :]
    for subset in (
        split_pdf,
        *halves,
        *(group for _, group in split_pdf.groupby("district")),
    ):
        assert abs(subset.is_test.sum() - len(subset) / 5) <= 2 * len(subset) ** 0.5 + 1


def test_take_ordered_numbers_rows_in_sort_order(spark):
    df = create_local_dataframe(
        spark, [("x", 3), ("y", 1), ("z", 2)], "name string, rank int"
    )
    assert take_ordered(df, ["rank"], 2).collect() == [(1, 1, "y"), (2, 2, "z")]
    assert take_ordered(df, ["rank"], 9).count() == 3


def test_content_ids_preserve_duplicates_and_are_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "_COPIES_PER_CHUNK", 4)
    values = [(1.0, 2.0)] * 10 + [(1.0, None), (None, 1.0)]
    df = create_local_dataframe(spark, values, "a double, b double")
    first, second = (
        sorted(sampling.with_content_ids(df.repartition(n)).collect()) for n in (1, 5)
    )
    assert first == second
    assert len(first) == len({row.listing_id for row in first}) == 12
