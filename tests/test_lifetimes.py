"""Test that sessions expire two weeks after their last update."""

from parcelval.plans.sessions import expire_sessions
from parcelval.sources.sinks import Table
from tests.building import at, make_hit, write_tables

TWO_WEEKS_IN_MINUTES = 14 * 24 * 60
MICROSECOND_IN_MINUTES = 1 / 60_000_000
ENTRY = {"area_m2": 80.0, "district": "Cẩm Lệ"}


def test_expire_sessions_computes_lifetimes_and_purges_store(spark, tmp_path, folder):
    saved_sessions = [
        {"session_id": i, "saved_at": at(0), "recent": [ENTRY]} for i in (1, 2, 3)
    ]
    hits = [
        *[
            make_hit(
                1, "predict=1", ts=at(TWO_WEEKS_IN_MINUTES - MICROSECOND_IN_MINUTES)
            )
        ]
        * 2,
        make_hit(2, "predict=1", session_id=2, ts=at(TWO_WEEKS_IN_MINUTES)),
        make_hit(
            3,
            "rf_predict=1",
            session_id=2,
            ts=at(TWO_WEEKS_IN_MINUTES),
            url_path="/analytics/",
        ),
        make_hit(
            4, "predict=1&area_m2=%zz", session_id=3, ts=at(TWO_WEEKS_IN_MINUTES - 1)
        ),
        make_hit(5, None, session_id=3, ts=at(TWO_WEEKS_IN_MINUTES - 1)),
        make_hit(6, "predict=1", session_id=None, ts=at(TWO_WEEKS_IN_MINUTES + 5)),
        make_hit(7, "predict=1", session_id=4, ts=at(5)),
    ]
    input_dir = write_tables(tmp_path, page_hits=hits, saved_sessions=saved_sessions)
    output_dir = folder / "store"
    for _ in range(2):
        assert sorted(expire_sessions(spark, input_dir, output_dir.path).collect()) == [
            (
                1,
                1,
                at(0),
                at(2 * TWO_WEEKS_IN_MINUTES - MICROSECOND_IN_MINUTES),
                True,
                1,
                0,
                False,
            ),
            (2, 1, at(0), at(TWO_WEEKS_IN_MINUTES), True, 0, 0, True),
            (
                2,
                2,
                at(TWO_WEEKS_IN_MINUTES),
                at(2 * TWO_WEEKS_IN_MINUTES),
                False,
                1,
                1,
                False,
            ),
            (3, 1, at(0), at(TWO_WEEKS_IN_MINUTES), True, 0, 0, True),
            (4, 1, at(5), at(TWO_WEEKS_IN_MINUTES + 5), False, 1, 0, True),
        ]
        store_df = (
            Table(output_dir)
            .read()
            .selectExpr("session_id", "expires_at", "recent.area_m2")
        )
        active_sessions = [
            (1, at(2 * TWO_WEEKS_IN_MINUTES - MICROSECOND_IN_MINUTES), [80]),
            (2, at(2 * TWO_WEEKS_IN_MINUTES), None),
        ]
        assert sorted(store_df.collect()) == active_sessions


def test_no_sessions_expire_when_page_log_is_empty(spark, tmp_path):
    saved_sessions = [{"session_id": 1, "saved_at": at(-99 * TWO_WEEKS_IN_MINUTES)}]
    input_dir = write_tables(tmp_path, page_hits=[], saved_sessions=saved_sessions)
    assert [row.expired for row in expire_sessions(spark, input_dir).collect()] == [
        False
    ]
