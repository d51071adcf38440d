"""Test validation and pricing of requests from the request log and page hits."""

import pandas as pd
import pytest

from parcelval.operators import pages, timeline
from parcelval.operators.pricing import quotes_and_rejections
from parcelval.operators.requests import validate
from parcelval.plans import demand, quotes, sessions
from parcelval.plans.market import Market
from parcelval.plans.sql import build_statement
from parcelval.schema import FOREST, LINEAR, MODEL_NAMES, QUOTE_PRICES
from parcelval.sources.sinks import Table
from parcelval.sources.tables import create_standard_districts
from tests import brute_force
from tests.building import at, make_linear_model, make_dataframe, make_hit, make_request
from tests.comparing import assert_same_rows, index_by_key, to_records, run_duckdb_sql

MODELS = {
    LINEAR: make_linear_model(50, area_m2=-0.1, district_code=1),
    FOREST: make_linear_model(7),
}


def validate_request_rows(spark, rows):
    return validate(
        make_dataframe(spark, "quote_requests", rows), create_standard_districts(spark)
    )


def test_validation_reports_first_error_per_request(spark):
    cases = [
        ({}, None),
        ({"area_m2": "9999999", "frontage_m": "0", "road_width_m": "-0"}, None),
        ({"area_m2": "", "district": "Nowhere"}, "not_numeric"),
        ({"road_width_m": "NA"}, "not_numeric"),
        ({"frontage_m": "inf"}, "not_numeric"),
        (
            {"area_m2": "0", "district": "Cẩm Lệ", "algorithm": "svm"},
            "unknown_district",
        ),
        ({"district": ""}, "unknown_district"),
        ({"area_m2": "0", "algorithm": "Linear"}, "unknown_algorithm"),
        ({"area_m2": "0", "frontage_m": "-1"}, "area_not_positive"),
        ({"road_width_m": "-0.1"}, "negative_dimension"),
    ]
    validated_df = validate_request_rows(
        spark, [make_request(i, **fields) for i, (fields, _) in enumerate(cases)] * 2
    )
    assert [row.error for row in validated_df.orderBy("request_id").collect()] == [
        error for _, error in cases
    ]


def test_pricing_uses_requested_model(spark):
    rows = [
        make_request(1),
        make_request(2, algorithm="best", district="Hai Chau"),
        make_request(3, algorithm="random_forest"),
        make_request(4, area_m2="1000"),
        make_request(5, area_m2="-1"),
    ]
    assert sorted(
        quotes_and_rejections(validate_request_rows(spark, rows), MODELS).collect()
    ) == [
        (1, None, "Linear Regression", 46, 4600, 4.6),
        (2, None, "Linear Regression", 41, 4100, 4.1),
        (3, None, "Random Forest", 7, 700, 0.7),
        (4, None, "Linear Regression", 0, 0, 0),
        (5, "area_not_positive", None, None, None, None),
    ]


def test_page_requests_require_page_specific_predict_flag(spark):
    hits = [
        make_hit(
            1,
            "predict=1&algorithm=random_forest&area_m2=1&area%5Fm2=9%30&district=Son+Tra",
        ),
        make_hit(
            2, "rf_predict=1&frontage_m", url_path="/analytics/", http_method="HEAD"
        ),
        make_hit(3, "predict=1&district=10%", session_id=None),
        make_hit(4, "rf_predict=1"),
        make_hit(5, "predict=1&predict=0"),
        make_hit(6, "predict=1", http_method="POST"),
        make_hit(7, "predict=1", url_path="/linear"),
        make_hit(8),
    ]
    requests_df = pages.page_requests(
        make_dataframe(spark, "page_hits", hits * 2), create_standard_districts(spark)
    )
    assert sorted(
        requests_df.select("hit_id", "model", "area_m2", "district", "error").collect()
    ) == [
        (1, LINEAR, 90, "Son Tra", None),
        (2, FOREST, 100, "Cam Le", "not_numeric"),
        (3, LINEAR, 100, "10%", "unknown_district"),
    ]


def test_view_without_parameters_restores_latest_valid_form_per_page(spark):
    hits = [
        make_hit(1),
        make_hit(2, "predict=1&area_m2=70"),
        make_hit(3, "predict=1&area_m2=0"),
        make_hit(4, "&"),
        make_hit(5, url_path="/analytics/"),
        make_hit(6, "utm=1"),
        make_hit(7, "predict=1&area_m2=80", ts=at(4)),
        make_hit(8, ts=at(4)),
        make_hit(9, "predict=1&area_m2=90", session_id=None),
        make_hit(10, session_id=None),
    ]
    saved_sessions = [
        {"session_id": 1, "saved_at": at(99), "last_linear": {"district": "Son Tra"}}
    ]
    restored_df = pages.restore_forms(
        make_dataframe(spark, "page_hits", hits * 2),
        make_dataframe(spark, "saved_sessions", saved_sessions),
        create_standard_districts(spark),
    )
    assert sorted(
        restored_df.drop("model", "frontage_m", "road_width_m").collect()
    ) == [
        (1, "saved", None, None, "Son Tra"),
        (4, "hit", 2, 70, "Cam Le"),
        (5, "default", None, 100, "Cam Le"),
        (8, "hit", 7, 80, "Cam Le"),
        (10, "default", None, 100, "Cam Le"),
    ]


def test_restored_quotes_are_unchanged_when_skewed_session_is_split(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(timeline, "UNCUT_ROWS", 10)
    expected = run_duckdb_sql(build_statement("restored_quotes"), data_dir)
    assert_same_rows(sessions.restored_quotes(spark, data_dir), expected)


@pytest.fixture(scope="module")
def unit_prices(spark, small_data_dir):
    """Return a non-Spark function that computes both models' non-negative unit prices for a validated request."""
    nodes = index_by_key(
        Market.open(spark, small_data_dir).forest.nodes(), "tree", "node"
    )
    terms = to_records(run_duckdb_sql(build_statement("linear_fit"), small_data_dir))

    def predict_unit_prices(features):
        linear_price = sum(
            term["coefficient"] * features.get(term["term"], 1) for term in terms
        )
        return {
            LINEAR: max(linear_price, 0.0),
            FOREST: brute_force.predict_from_nodes(nodes, features),
        }

    return predict_unit_prices


def expected_prices(request, unit_prices):
    if request["error"]:
        return dict.fromkeys(QUOTE_PRICES)
    unit_price = unit_prices(request)[request["model"]]
    total_price = unit_price * request["area_m2"]
    return dict(
        zip(QUOTE_PRICES, (unit_price, total_price, total_price / 1000), strict=True)
    )


def test_price_quotes_is_idempotent(spark, small_data_dir, unit_prices, folder):
    expected = [
        {
            "request_id": request["request_id"],
            "error": request["error"],
            "algorithm": None if request["error"] else MODEL_NAMES[request["model"]],
        }
        | expected_prices(request, unit_prices)
        for request in to_records(
            run_duckdb_sql(build_statement("request_validation"), small_data_dir)
        )
    ]
    for _ in range(2):
        quotes.price_quotes(spark, small_data_dir, folder.path)
    assert_same_rows(Table(folder).read(), expected)


def test_forest_page_quotes(spark, small_data_dir, unit_prices):
    expected = [
        {
            name: request[name]
            for name in ("hit_id", "session_id", "district_label", "error")
        }
        | expected_prices(request, unit_prices)
        for request in to_records(
            run_duckdb_sql(build_statement("checked_page_requests"), small_data_dir)
        )
        if request["model"] == FOREST
    ]
    assert_same_rows(quotes.forest_page_quotes(spark, small_data_dir), expected)


def test_model_disagreement(spark, small_data_dir, unit_prices):
    requests = to_records(
        run_duckdb_sql(
            build_statement("request_validation") + " WHERE error IS NULL",
            small_data_dir,
        )
    )
    predictions = pd.DataFrame(
        [
            {"district": request["district"], **unit_prices(request)}
            for request in requests
        ]
    )
    predictions["gap"] = abs(predictions[LINEAR] - predictions[FOREST])
    expected = predictions.groupby("district", as_index=False).agg(
        request_count=("gap", "size"),
        linear_mean=(LINEAR, "mean"),
        forest_mean=(FOREST, "mean"),
        mean_gap=("gap", "mean"),
        max_gap=("gap", "max"),
    )
    assert_same_rows(
        demand.model_disagreement(spark, small_data_dir), expected.to_dict("records")
    )


def test_approx_daily_sessions_are_within_tolerance(spark, data_dir):
    valid_requests = run_duckdb_sql(
        build_statement("checked_requests") + " WHERE error IS NULL", data_dir
    ).to_pandas()
    valid_requests["day"] = valid_requests.ts.dt.date
    actual = index_by_key(
        demand.approx_daily_sessions(spark, data_dir), "quote_date", "model"
    )
    assert set(actual) == set(
        zip(valid_requests.day, valid_requests.model, strict=True)
    )
    for (day, model), row in actual.items():
        cumulative = valid_requests[
            (valid_requests.model == model) & (valid_requests.day <= day)
        ]
        daily = cumulative[cumulative.day == day]
        assert row["quote_count"] == len(daily)
        for name, requests in (("day_sessions", daily), ("total_sessions", cumulative)):
            assert row[name] == pytest.approx(
                requests.session_id.nunique(), rel=0.05, abs=2
            )
