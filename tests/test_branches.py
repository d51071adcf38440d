"""Tests for delivered file ingestion, per-file models and the model refresh rule."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from parcelval.models import forest_groups
from parcelval.models.bagging import fit_forest
from parcelval.operators import joins, refresh_rule, timeline
from parcelval.operators.file_cleaning import CleanedFiles
from parcelval.plans import branches
from parcelval.plans.inputs import BranchOffices
from parcelval.plans.sql import build_statement
from parcelval.schema import FEATURES, REQUIRED_COLUMNS, UNIT_PRICE
from parcelval.settings import DEFAULTS
from parcelval.sources import delivered_files
from parcelval.sources.delivered_files import (
    LISTING_DDL,
    validate_files,
    write_listings,
)
from parcelval.sources.sinks import Table
from parcelval.sources.tables import read_table, create_local_dataframe
from tests import brute_force
from tests.building import (
    at,
    make_check,
    make_csv_content,
    make_listing_file,
    make_dataframe,
    make_listing,
    make_request,
    make_varied_listings,
    write_tables,
)
from tests.comparing import assert_same_rows, index_by_key, to_records, run_duckdb_sql

HEADER = ",".join(REQUIRED_COLUMNS)
ALL_MISSING_COLUMNS = ", ".join(REQUIRED_COLUMNS)


def make_files_df(spark, contents):
    return make_dataframe(
        spark,
        "listing_files",
        [make_listing_file(i, x) for i, x in enumerate(contents)],
    )


def test_validation_returns_status_for_every_file(spark):
    cases = {
        "": ("missing_columns", ALL_MISSING_COLUMNS, False),
        HEADER.replace(",", ";"): ("missing_columns", ALL_MISSING_COLUMNS, False),
        f"property_type, {HEADER}\n" + "," * 20: ("missing_columns", "area_m2", True),
        f"{HEADER}\n1,2\n1,2,3,4,5,6,7,": ("malformed", None, False),
        f'\ufeff"property_type",{HEADER}': ("ok", None, True),
        f'\n{HEADER}\r\n"1,2,3,4,5,6,7,8"\r\n"never closed': ("ok", None, False),
    }
    actual = validate_files(make_files_df(spark, cases)).collect()
    assert [row[1:] for row in actual] == list(cases.values())


def test_rows_are_numbered_and_columns_mapped_by_header(spark, folder):
    header = f"note,district,{HEADER}"
    content = f'{header}\n\n"a\nb", first ,"NA"," 5"\n\n{header}\n,"x ""y"""'
    output_dir, _ = write_listings(
        make_files_df(spark, [content, "unfit\n1", HEADER]), folder / "out"
    )
    df = spark.read.schema(LISTING_DDL).parquet(output_dir.path)
    assert df.select(
        "row_no", "district", "area_m2", "frontage_m", "road_width_m"
    ).collect() == [
        (1, " first ", None, " 5", None),
        (2, "district", "area_m2", "frontage_m", "road_width_m"),
        (3, 'x "y"', None, None, None),
    ]


def test_ingestion_is_idempotent_after_partial_failure(
    spark, tmp_path, folder, monkeypatch
):
    def ingest(*files):
        input_dir = write_tables(tmp_path, listing_files=list(files))
        df = branches.ingest_listing_files(spark, input_dir, (folder / "out").path)
        return sorted(df.select("file_id", "row_no").collect())

    files = [
        make_listing_file(i, make_csv_content([make_listing(1)] * 2)) for i in (1, 2)
    ]
    files.append(make_listing_file(3, "unfit"))
    assert ingest(files[0]) == [(1, 1), (1, 2)]
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(branches, "VERDICT_DDL")
        ingest(*files)
    assert ingest(*files) == ingest(*files) == [(1, 1), (1, 2), (2, 1), (2, 2)]
    status_df = Table(folder / "out" / "files").read().select("file_id", "status")
    assert sorted(status_df.collect()) == [(1, "ok"), (2, "ok"), (3, "missing_columns")]


@pytest.mark.parametrize("write", [write_listings, CleanedFiles.write])
def test_small_file_content_is_read_once(spark, folder, write):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    files_df = make_files_df(
        spark, [make_csv_content(make_varied_listings(30)), HEADER, "unfit"]
    )
    write(files_df.mapInArrow(count_reads, files_df.schema), folder / "out")
    assert read_count.value == 3


def test_refit_impact_compares_rows_by_content(spark, tmp_path):
    def make_plots(count, area, price, **overrides):
        return [
            make_listing(0, area_m2=area, price_per_m2_million=price, **overrides)
        ] * count

    # The unit price is 30 in the first file and 50 - area / 5 in the second.
    first = make_plots(15, 100, 30) + make_plots(9, 200, 30)
    second = (
        make_plots(12, 200, 10)
        + make_plots(13, "1e2", 30)
        + make_plots(5, 100, 30, price_million_vnd=999)
    )
    contents = [make_csv_content(first), make_csv_content(second), "unfit"]
    observations = [(0, 1), (0, 1), (2, 2), (1, 3), (1, 4), (0, 1)]
    input_dir = write_tables(
        tmp_path,
        listing_files=[
            make_listing_file(i, content) for i, content in enumerate(contents)
        ],
        source_checks=[
            make_check(i, *file_and_time)
            for i, file_and_time in enumerate(observations)
        ],
    )
    assert sorted(branches.refit_impact(spark, input_dir).collect()) == [
        pytest.approx((3, 1, 0, 1, 13, 17, 11, 20 * 12 / 30, 20)),
        (4, 1, 1, 1, 30, 0, 0, 0, 0),
        pytest.approx((5, 1, 1, 0, 13, 11, 17, 20 * 9 / 24, 20)),
    ]


def test_files_are_cleaned_independently(spark, tmp_path):
    def make_plots(count):
        return [
            make_listing(0, price_per_m2_million=price) for price in range(1, count + 1)
        ]

    houses_csv = make_csv_content(
        [make_listing(0, property_type="house")] * 30,
        ("property_type", *REQUIRED_COLUMNS),
    )
    contents = [
        make_csv_content(make_plots(24)),
        make_csv_content(make_plots(21)),
        houses_csv,
        "unfit",
    ]
    input_dir = write_tables(
        tmp_path,
        listing_files=[make_listing_file(i, x) for i, x in enumerate(contents)],
    )
    assert sorted(branches.file_cleaning_outcomes(spark, input_dir).collect()) == [
        pytest.approx((0, "usable", 24, 2.15, 22.85, 20)),
        (1, "too_few_rows", 21, 2, 20, 19),
        (2, "too_few_rows", 0, None, None, 0),
        (3, "missing_columns", None, None, None, None),
    ]


def test_refresh_rule_assigns_action_and_model_to_each_check(spark):
    cases = [
        ((None, None), "failed", None),
        ((1, 10), "fit", 1),
        ((2, 10), "reuse", 1),
        ((9, 20), "failed", 1),
        ((9, 20), "failed", 1),
        ((9, 10), "reuse", 1),
        ((2, None), "failed", 1),
        ((2, 20), "fit", 2),
        ((1, 10), "fit", 1),
        ((None, 10), "reuse", 1),
    ]
    checks = [
        make_check(i, *file_and_time) for i, (file_and_time, *_) in enumerate(cases)
    ]
    usable_df = create_local_dataframe(spark, [(1,), (2,)], "file_id long")
    marked_df = refresh_rule.mark_fittable(
        make_dataframe(spark, "source_checks", checks[::-1]), usable_df
    )
    history_df = refresh_rule.build_check_history(marked_df).orderBy("check_id")
    assert [(row.action, row.model_file_id) for row in history_df.collect()] == [
        case[1:] for case in cases
    ]


def test_quotes_use_active_model_as_of_request_time(spark, tmp_path):
    def make_constant_price_file(file_id, price):
        return make_listing_file(
            file_id,
            make_csv_content([make_listing(0, price_per_m2_million=price)] * 20),
        )

    minutes = [0, 10, 20, 35, 40]
    input_dir = write_tables(
        tmp_path,
        listing_files=[
            make_constant_price_file(1, "11"),
            make_constant_price_file(2, "22"),
        ],
        source_checks=[
            make_check(10, 1, 1),
            make_check(30, None, None),
            make_check(40, 1, 1),
            make_check(41, 2, 2, checked_at=at(40)),
        ],
        quote_requests=[make_request(i, source_id=1) for i in minutes]
        + [make_request(50), make_request(50)],
    )
    assert sorted(branches.quotes_with_model_in_force(spark, input_dir).collect()) == [
        (0, None, "no_model", None, None, None),
        (10, 10, "priced", 1, 11, 1100),
        (20, 10, "priced", 1, 11, 1100),
        (35, 30, "no_model", None, None, None),
        (40, 41, "priced", 2, 22, 2200),
        (50, None, "no_model", None, None, None),
    ]


@pytest.mark.parametrize(
    "job", [branches.refresh_history, branches.quotes_with_model_in_force]
)
def test_splitting_and_salting_skewed_sources_preserves_results(
    spark, data_dir, monkeypatch, job
):
    monkeypatch.setattr(timeline, "UNCUT_ROWS", 10)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_same_rows(
        job(spark, data_dir), run_duckdb_sql(build_statement(job.__name__), data_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        branches.file_linear_models,
        branches.source_district_reports,
        branches.source_model_comparison,
    ],
)
def test_returns_no_rows_without_usable_files(spark, tmp_path, job):
    files = [make_listing_file(1, HEADER)]
    checks = [make_check(1, 1, 1)]
    assert job(
        spark, write_tables(tmp_path, listing_files=files, source_checks=checks)
    ).isEmpty()


def test_per_source_forest_rmse_matches_exhaustive_split_search(spark, data_dir):
    comparisons = index_by_key(
        branches.source_model_comparison(spark, data_dir), "source_id"
    )
    states = to_records(
        run_duckdb_sql(
            build_statement("source_states") + " WHERE fit_count > 0", data_dir
        )
    )
    assert {source_id: row["file_id"] for source_id, row in comparisons.items()} == {
        state["source_id"]: state["model_file_id"] for state in states
    }
    linear_models = index_by_key(
        run_duckdb_sql(build_statement("file_linear_models"), data_dir), "file_id"
    )
    plots_pdf = BranchOffices(spark, data_dir).cleaned.plots().toPandas()
    splits = plots_pdf.groupby(["file_id", "is_test"])
    rmse_ratios = []
    for row in comparisons.values():
        linear_model = linear_models[row["file_id"]]
        assert (
            row["test_count"],
            row["linear_rmse"],
            row["linear_r2"],
        ) == pytest.approx(
            (linear_model["test_count"], linear_model["rmse"], linear_model["r2"])
        )
        assert (row["best_model"] == "random_forest") == (
            row["forest_r2"] > row["linear_r2"]
        )
        train, test = (
            splits.get_group((row["file_id"], is_test)) for is_test in (False, True)
        )
        x_train, x_test = (split[list(FEATURES)].to_numpy() for split in (train, test))
        predictions = brute_force.predict_forest(
            x_train, train[UNIT_PRICE].to_numpy(), x_test, trees=100
        )
        total_prices = (
            test[UNIT_PRICE].to_numpy() * x_test[:, 0],
            predictions * x_test[:, 0],
        )
        rmse_ratios.append(
            row["forest_rmse"]
            / brute_force.compute_regression_metrics(*total_prices)["rmse"]
        )
    assert np.median(rmse_ratios) == pytest.approx(1, abs=0.03)


def test_distributed_forest_training_matches_single_task(
    spark, tmp_path, folder, monkeypatch
):
    files = [
        make_listing_file(n, make_csv_content(make_varied_listings(n, n)))
        for n in (40, 300, 500, 600)
    ]
    plots_df = BranchOffices(
        spark, write_tables(tmp_path, listing_files=files)
    ).cleaned.plots()
    settings = replace(DEFAULTS, trees=200, pilot_rows=250)
    single_task = index_by_key(
        forest_groups.predict_test_rows(plots_df, settings), "file_id", "row_no"
    )
    monkeypatch.setattr(forest_groups, "IN_TASK_ROWS", 100)
    assert (
        index_by_key(
            forest_groups.predict_test_rows(plots_df, settings), "file_id", "row_no"
        )
        == single_task
    )

    file_df = plots_df.where(col("file_id") == 600)
    standalone_forest = fit_forest(
        file_df.where("NOT is_test"), settings, "row_no"
    ).save(folder / "forest")
    for row in standalone_forest.transform(file_df.where("is_test")).collect():
        assert row.predicted == pytest.approx(
            single_task[600, row.row_no]["predicted"], rel=1e-11
        )


def test_distributed_cleaning_of_large_files_matches_single_task(
    spark, data_dir, folder, monkeypatch
):
    edge_cases = [
        HEADER + "\n" * 5000,
        "unfit\n" * 1000,
        make_csv_content([make_listing(0)] * 4000),
    ]
    files_df = read_table(spark, data_dir, "listing_files").union(
        make_files_df(spark, edge_cases)
    )
    single_task = CleanedFiles.write(files_df, folder / "in_tasks")
    monkeypatch.setattr(delivered_files, "IN_TASK_BYTES", 5000)
    monkeypatch.setattr(timeline, "UNCUT_ROWS", 100)
    distributed = CleanedFiles.write(files_df, folder / "across_tasks")
    assert_same_rows(distributed.outcomes(), single_task.outcomes(), tolerance=0)
    assert_same_rows(distributed.plots(), single_task.plots(), tolerance=0)


def test_distributed_ingestion_of_large_files_matches_reference_sql(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(delivered_files, "IN_TASK_BYTES", 5000)
    expected = run_duckdb_sql(build_statement("ingest_listing_files"), data_dir)
    assert_same_rows(branches.ingest_listing_files(spark, data_dir), expected)
