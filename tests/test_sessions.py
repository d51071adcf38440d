import pytest

from parcelval.plans import quotes, sessions
from parcelval.plans.sql import build_statement
from parcelval.schema import FOREST, FORM_FIELDS, LINEAR, QUOTE_PRICES
from tests.building import at, make_request, make_varied_listings, write_tables
from tests.comparing import assert_same_rows, index_by_key, to_records, run_duckdb_sql

OLD_ENTRY = {"area_m2": 60.0, "district": "Sơn Trà", "price_billion_vnd": 1.23}
OLD_QUOTE = {"area_m2": 60.0, "price_million_vnd": 1234.0}
SAVED = [
    {
        "session_id": 1,
        "recent": [OLD_ENTRY] * 8,
        "last_linear": OLD_QUOTE,
        "last_forest": OLD_QUOTE,
    },
    {"session_id": 2, "recent": [None, OLD_ENTRY, None, {}], "last_linear": {}},
    {"session_id": 3, "recent": []},
    {"session_id": 4},
]


@pytest.fixture(scope="module")
def with_requests(spark, tmp_path_factory):
    """Return a function that writes a request log alongside fixed listings and saved sessions."""
    data_dir = tmp_path_factory.mktemp("sessions")
    saved_sessions = [session | {"saved_at": at(999)} for session in SAVED]
    write_tables(
        data_dir, listings=make_varied_listings(120), saved_sessions=saved_sessions
    )
    return lambda *rows: write_tables(data_dir, quote_requests=list(rows))


def test_history_contains_eight_latest_linear_quotes(spark, with_requests):
    data_dir = with_requests(
        *[make_request(i, minute=5) for i in range(1, 10)] * 2,
        make_request(10, minute=1),
        make_request(11, algorithm="random_forest"),
        make_request(12, area_m2="0"),
        make_request(
            13, area_m2="7.25", frontage_m="7.35", road_width_m="7.45", algorithm="best"
        ),
    )
    history = sorted(sessions.recent_quotes(spark, data_dir).collect())
    assert [row.request_id for row in history] == [13, 9, 8, 7, 6, 5, 4, 3]
    assert history[0][:-1] == (1, 1, 13, 7.2, 7.3, 7.5, "Cẩm Lệ", "Linear Regression")


def test_merge_prepends_to_saved_history_and_is_idempotent(
    spark, with_requests, folder
):
    def merge_batch(*rows):
        return sorted(
            sessions.merge_recent_quotes(
                spark, with_requests(*rows), folder.path
            ).collect()
        )

    first_batch = [make_request(5), make_request(6), make_request(7, session_id=2**40)]
    first_result = merge_batch(*first_batch)
    assert [row[:4] for row in first_result] == [
        (1, 1, 6, 100),
        (1, 2, 5, 100),
        *[(1, position, None, 60) for position in range(3, 9)],
        (2, 1, None, 60),
        (2, 2, None, None),
        (2**40, 1, 7, 100),
    ]
    assert first_result[2].price_billion_vnd == 1.23
    assert merge_batch(*first_batch) == merge_batch() == first_result

    second_result = merge_batch(make_request(6), make_request(8, minute=5.5))
    assert [row.request_id for row in second_result[:8]] == [
        6,
        8,
        5,
        None,
        None,
        None,
        None,
        None,
    ]
    assert second_result[8:] == first_result[8:]


def test_latest_quotes_are_upserted_by_session_and_model(spark, with_requests, folder):
    def upsert_batch(*rows):
        return sorted(
            sessions.upsert_latest_quotes(
                spark, with_requests(*rows), folder.path
            ).collect()
        )

    first_batch = [
        make_request(5, area_m2="70"),
        make_request(6, area_m2="x"),
        make_request(7, minute=1),
        make_request(8, session_id=2, algorithm="random_forest"),
    ]
    first_result = upsert_batch(*first_batch)
    assert [row[:5] for row in first_result] == [
        (1, LINEAR, "updated", 5, 70),
        (1, FOREST, "kept", None, 60),
        (2, LINEAR, "kept", None, None),
        (2, FOREST, "inserted", 8, 100),
    ]
    assert (
        upsert_batch(*first_batch)
        == upsert_batch(make_request(9, minute=2))
        == first_result
    )
    second_result = upsert_batch(
        make_request(10, session_id=2, algorithm="random_forest")
    )
    assert second_result[:3] == first_result[:3]
    assert second_result[3][:4] == (2, FOREST, "updated", 10)


def test_latest_quote_returns_most_recent_per_session_and_model(spark, small_data_dir):
    quotes_by_id = index_by_key(
        quotes.price_quotes(spark, small_data_dir), "request_id"
    )
    valid_requests_sql = (
        build_statement("checked_requests")
        + " WHERE error IS NULL ORDER BY ts, request_id"
    )
    latest_requests = {
        (x["session_id"], x["model"]): x
        for x in to_records(run_duckdb_sql(valid_requests_sql, small_data_dir))
    }
    expected = [
        {
            name: request[name]
            for name in ("session_id", "model", "request_id", "ts", *FORM_FIELDS)
        }
        | {
            name: quotes_by_id[request["request_id"]][name]
            for name in ("algorithm", *QUOTE_PRICES)
        }
        for request in latest_requests.values()
    ]
    assert_same_rows(sessions.latest_quote(spark, small_data_dir), expected)
