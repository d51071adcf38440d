"""Test sessions built from the page log against hand-computed values and a sequential replay."""

from collections import defaultdict

import pytest

from parcelval.operators import timeline
from parcelval.plans import quotes, sessions
from parcelval.schema import FOREST, LINEAR, TOTAL_PRICE, UNIT_PRICE
from parcelval.sources.tables import read_table
from tests.building import at, make_hit, make_listing, write_tables
from tests.comparing import assert_same_rows, index_by_key, to_records

BOT_SESSION_ID = 9
SAVED = [
    {
        "session_id": 1,
        "recent": [None, {"price_billion_vnd": 1.23}, {}],
        "last_linear": {UNIT_PRICE: 7.0},
    },
    {"session_id": 2, "last_forest": {"area_m2": 60.0, TOTAL_PRICE: 99.0}},
    {"session_id": 3},
]
HITS = [
    make_hit(1),
    *[make_hit(2, "predict=1&area_m2=200.04")] * 2,
    make_hit(3, "predict=1&area_m2=%zz"),
    make_hit(4, "&"),
    make_hit(5, "area_m2=50"),
    make_hit(6, url_path="/analytics/"),
    make_hit(7, "rf_predict=1", url_path="/analytics/"),
    make_hit(8, url_path="/analytics/", session_id=2),
    make_hit(9, "predict=1", session_id=None),
    make_hit(10, session_id=None),
    make_hit(11, "predict=1", http_method="POST"),
    *[
        make_hit(
            100 + i, f"predict=1&area_m2={i}00", session_id=BOT_SESSION_ID, ts=at(0)
        )
        for i in range(1, 301)
    ],
    make_hit(12, session_id=BOT_SESSION_ID),
]


@pytest.fixture(scope="module")
def with_hits(tmp_path_factory):
    """Return a function that writes page hits to a dataset where every listing costs 30 per square metre."""
    input_dir = tmp_path_factory.mktemp("pages")
    saved_sessions = [session | {"saved_at": at(999)} for session in SAVED]
    write_tables(
        input_dir,
        listings=[make_listing(i) for i in range(30)],
        saved_sessions=saved_sessions,
    )
    return lambda hits: write_tables(input_dir, page_hits=hits)


def test_session_store_handles_late_and_duplicate_batches(spark, with_hits, folder):
    for hits in (HITS[-5:], HITS[:-3], HITS):
        store_df = sessions.page_session_store(spark, with_hits(hits), folder.path)
        store = index_by_key(store_df, "session_id")
        assert store[BOT_SESSION_ID]["linear_hit_id"] == 400
    assert store == index_by_key(
        sessions.page_session_store(spark, with_hits(HITS)), "session_id"
    )

    def summarize(row):
        quote_columns = [
            f"{prefix}_{suffix}"
            for prefix in ("linear", "forest")
            for suffix in ("hit_id", "total_price")
        ]
        return [entry["price_billion_vnd"] for entry in row["recent"]], *map(
            row.get, quote_columns
        )

    assert {session_id: summarize(row) for session_id, row in store.items()} == {
        1: ([6.0, 1.23, None], 2, 30 * 200.04, 7, 3000),
        2: ([], None, None, None, 99),
        3: ([], None, None, None, None),
        BOT_SESSION_ID: (
            [3 * i for i in range(300, 292, -1)],
            400,
            900_000,
            None,
            None,
        ),
    }
    assert [*store[1]["recent"][0].values()] == [
        200,
        5,
        7.5,
        "Cẩm Lệ",
        "Linear Regression",
        6,
    ]
    assert [*store[1]["linear_inputs"].values()] == [200.04, 5, 7.5, "Cam Le"]
    assert [*store[2]["forest_inputs"].values()] == [60, None, None, None]
    assert store[2]["linear_inputs"] is None


def test_page_view_prices_when_skewed_session_is_split(spark, with_hits, monkeypatch):
    monkeypatch.setattr(timeline, "UNCUT_ROWS", 10)
    views = sorted(sessions.page_view_prices(spark, with_hits(HITS)).collect())
    null_prices = (None, None)
    history = [6, 1.23, None]
    assert views[:11] == [
        (1, LINEAR, "saved", None, 7, None, *null_prices, [1.23, None]),
        (2, LINEAR, "new", 2, 30, 30 * 200.04, *null_prices, history),
        (3, LINEAR, "rejected", None, *null_prices, *null_prices, history),
        (4, LINEAR, "hit", 2, 30, 30 * 200.04, *null_prices, history),
        (5, LINEAR, "form", None, *null_prices, *null_prices, history),
        (6, FOREST, "default", None, *null_prices, *null_prices, None),
        (7, FOREST, "new", 7, *null_prices, 30, 3000, None),
        (8, FOREST, "saved", None, *null_prices, None, 99, None),
        (9, LINEAR, "new", 9, 30, 3000, *null_prices, [3]),
        (10, LINEAR, "default", None, *null_prices, *null_prices, []),
        (
            12,
            LINEAR,
            "hit",
            400,
            30,
            900_000,
            *null_prices,
            [3 * i for i in range(300, 292, -1)],
        ),
    ]
    assert [view.recent_prices for view in views[11:]] == [
        [3 * i for i in range(last, 0, -1)][:8] for last in range(1, 301)
    ]


def test_views_and_store_match_sequential_log_replay(spark, small_data_dir):
    quotes_by_hit = index_by_key(
        quotes.linear_page_quotes(spark, small_data_dir), "hit_id"
    )
    quotes_by_hit |= index_by_key(
        quotes.forest_page_quotes(spark, small_data_dir), "hit_id"
    )
    states = defaultdict(lambda: {"recent": []})
    for saved in to_records(read_table(spark, small_data_dir, "saved_sessions")):
        recent = [
            entry["price_billion_vnd"] for entry in saved["recent"] or [] if entry
        ][:8]
        last_quotes = {
            model_key: saved[f"last_{model_key}"] for model_key in ("linear", "forest")
        }
        states[saved["session_id"]] = {"recent": recent} | last_quotes

    pages = {"/linear/": (LINEAR, "linear"), "/analytics/": (FOREST, "forest")}
    expected_views = []
    hits_df = (
        read_table(spark, small_data_dir, "page_hits")
        .distinct()
        .orderBy("ts", "hit_id")
    )
    for hit_id, session_id, _, method, path, query in hits_df.collect():
        if method == "POST" or path not in pages:
            continue
        state, (model, model_key) = (
            states[(hit_id,) if session_id is None else session_id],
            pages[path],
        )
        origin, quote = "form", {}
        if hit_id in quotes_by_hit and quotes_by_hit[hit_id]["error"]:
            origin = "rejected"
        elif hit_id in quotes_by_hit:
            origin, quote, state[model_key] = (
                "new",
                quotes_by_hit[hit_id],
                quotes_by_hit[hit_id],
            )
            if model == LINEAR:
                state["recent"] = [
                    round(quote["price_billion_vnd"], 2),
                    *state["recent"],
                ][:8]
        elif not (query or "").strip("&"):
            quote = state.get(model_key) or {}
            origin = "hit" if "hit_id" in quote else "saved" if quote else "default"
        prices = {
            f"{prefix}_{price_type}_price": (
                quote.get(column) if prefix == model_key else None
            )
            for prefix in ("linear", "forest")
            for price_type, column in (("unit", UNIT_PRICE), ("total", TOTAL_PRICE))
        }
        view = {"hit_id": hit_id, "model": model, "origin": origin}
        recent = {"recent_prices": state["recent"] if model == LINEAR else None}
        expected_views.append(
            view | {"quote_hit_id": quote.get("hit_id")} | prices | recent
        )
    assert_same_rows(sessions.page_view_prices(spark, small_data_dir), expected_views)

    for row in to_records(sessions.page_session_store(spark, small_data_dir)):
        state = states[row["session_id"]]
        assert [entry["price_billion_vnd"] for entry in row["recent"]] == state[
            "recent"
        ]
        for model_key in ("linear", "forest"):
            assert row[f"{model_key}_total_price"] == (state.get(model_key) or {}).get(
                TOTAL_PRICE
            )
