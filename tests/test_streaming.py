"""Tests for streaming jobs with late data, duplicate deliveries, restarts and batch replays."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from parcelval.models.linear import LinearModel
from parcelval.operators import refresh_rule
from parcelval.operators.cleaning import TrimBounds
from parcelval.plans import quotes, sessions, statistics, streams, training
from parcelval.plans.sql import build_statement
from parcelval.schema import FOREST, LINEAR, TABLE_SCHEMAS, UNIT_PRICE
from parcelval.settings import DEFAULTS
from parcelval.sources.publication import VersionedOutput
from parcelval.sources.sinks import VersionedTable, Table
from parcelval.sources.tables import create_local_dataframe, create_standard_districts
from parcelval.streaming import (
    arrivals,
    batches,
    branches,
    histories,
    listings,
    requests,
)
from parcelval.streaming.ledger import ListingMomentsStore
from tests.building import (
    make_arrow_table,
    at,
    make_check,
    make_csv_content,
    make_listing_file,
    make_linear_model,
    make_dataframe,
    make_listing,
    make_request,
    make_varied_listings,
    write_tables,
)
from tests.comparing import assert_same_rows, index_by_key, run_duckdb_sql

MODELS = {LINEAR: make_linear_model(10), FOREST: make_linear_model(20)}
DAY = 24 * 60


class Inbox:
    """A streaming file source for one input table; each delivery adds a Parquet file."""

    def __init__(self, spark, base_dir: Path, table: str):
        self._folder = base_dir / f"{table}.parquet"
        self._table = table
        self._deliveries = 0
        self._folder.mkdir()
        self.stream = spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(
            str(self._folder)
        )

    def deliver(self, *rows: dict) -> None:
        self._deliveries += 1
        file_path = self._folder / f"{self._deliveries}.parquet"
        pq.write_table(make_arrow_table(self._table, list(rows)), file_path)


def catch_up(job) -> None:
    arrivals.run_until_caught_up(SparkSession.active(), job)


@pytest.fixture
def break_off(monkeypatch):
    """Return a function that runs a job and fails it mid-batch, after its first table commit."""
    original_commit = VersionedOutput.commit

    def commit_and_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    def run_until_failure(job) -> None:
        with monkeypatch.context() as patch:
            patch.setattr(VersionedOutput, "commit", commit_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                catch_up(job)

    return run_until_failure


@pytest.fixture
def districts(spark):
    return create_standard_districts(spark)


@pytest.fixture
def out(folder):
    return folder / "out"


def read_sorted_rows(location, *columns):
    return sorted(VersionedTable(location).read().selectExpr(*columns).collect())


def feed_requests(source, job, run_until_failure):
    source.deliver(
        *(make_request(i, minute=100 + i) for i in range(1, 10)),
        make_request(10, area_m2="x"),
    )
    catch_up(job)
    source.deliver(
        make_request(1, minute=101),
        make_request(9, minute=109),
        make_request(11, minute=105.5),
        make_request(12, minute=-400 * DAY),
        make_request(13, minute=2, algorithm="random_forest"),
        make_request(13, minute=2, algorithm="random_forest"),
    )
    run_until_failure(job)
    catch_up(job)


def test_each_request_is_answered_exactly_once(
    spark, tmp_path, districts, out, break_off
):
    source = Inbox(spark, tmp_path, "quote_requests")
    job = requests.answer_requests(source.stream, districts, MODELS, out)
    feed_requests(source, job, break_off)
    responses = read_sorted_rows(out, "request_id", "error", "price_million_vnd")
    assert [response.request_id for response in responses] == list(range(1, 14))
    assert responses[9:] == [
        (10, "not_numeric", None),
        (11, None, 1000),
        (12, None, 1000),
        (13, None, 2000),
    ]


def test_state_is_stored_on_disk_and_session_conf_is_unchanged(
    spark, tmp_path, districts, out
):
    source = Inbox(spark, tmp_path, "quote_requests")
    original_conf = spark.conf.getAll
    source.deliver(make_request(1))
    catch_up(requests.answer_requests(source.stream, districts, MODELS, out))
    assert any(Path(out.path).rglob("*.changelog"))
    assert spark.conf.getAll == original_conf


def test_history_orders_late_quotes_by_event_time(
    spark, tmp_path, districts, out, break_off
):
    source = Inbox(spark, tmp_path, "quote_requests")
    job = requests.keep_histories(source.stream, districts, MODELS[LINEAR], out)
    feed_requests(source, job, break_off)
    assert read_sorted_rows(out, "position", "request_id") == list(
        enumerate([9, 8, 7, 6, 11, 5, 4, 3], 1)
    )


def test_late_quote_does_not_overwrite_newer_quote(
    spark, tmp_path, districts, out, break_off
):
    source = Inbox(spark, tmp_path, "quote_requests")
    job = requests.keep_last_quotes(source.stream, districts, MODELS, out)
    feed_requests(source, job, break_off)
    assert read_sorted_rows(out, "model", "request_id") == [(LINEAR, 9), (FOREST, 13)]


@pytest.mark.parametrize(
    ("job", "models"),
    [(requests.keep_histories, MODELS[LINEAR]), (requests.keep_last_quotes, MODELS)],
)
def test_batch_reads_only_affected_sessions_regardless_of_state_size(
    spark, tmp_path, districts, out, monkeypatch, job, models
):
    original_read = VersionedTable._read
    read_row_counts = []

    def read_and_count(*args):
        read_row_counts.append(original_read(*args).count())
        return original_read(*args)

    monkeypatch.setattr(VersionedTable, "_read", read_and_count)
    source = Inbox(spark, tmp_path, "quote_requests")
    read_costs = []
    writer = job(source.stream, districts, models, out).trigger(availableNow=True)
    for num_stored, num_sessions in ((0, 300), (300, 3000)):
        source.deliver(
            *(make_request(i, session_id=i) for i in range(num_stored, num_sessions))
        )
        catch_up(writer)
        source.deliver(
            *(
                make_request(9 * num_sessions + i, session_id=i)
                for i in range(0, num_sessions, num_sessions // 100)
            )
        )
        read_row_counts.clear()
        query = batches.start(spark, writer)
        query.awaitTermination()
        (state_metrics,) = query.lastProgress.stateOperators
        assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (
            num_sessions,
            100,
        )
        # Only the part of the table written by this batch is read.
        assert len(read_row_counts) == 1 and read_row_counts[0] < 300
        read_costs.append(
            query.lastProgress.numInputRows
            + state_metrics.customMetrics["rocksdbGetCount"]
        )
    assert read_costs[0] == read_costs[1]


def test_task_emits_only_latest_entries_for_hot_session(monkeypatch):
    monkeypatch.setattr(histories, "_ROWS_HELD", 50)
    sort_keys = random.Random(0).choices(range(2000), k=9000)
    rows = [{"session_id": 7, "entry": f"{key:032} quote"} for key in sort_keys]
    rows += [{"session_id": 8, "entry": f"{max(sort_keys):032} quote"}]
    pruned_batches = histories._prune_history_candidates(
        pa.Table.from_pylist(rows).to_batches(40)
    )
    emitted = [
        (row["session_id"], int(row["entry"][:32]))
        for batch in pruned_batches
        for row in batch.to_pylist()
    ]
    assert emitted == [(7, key) for key in sorted(set(sort_keys))[:-9:-1]] + [
        (8, max(sort_keys))
    ]


def test_late_requests_update_hourly_counts(spark, tmp_path, districts, out, break_off):
    source = Inbox(spark, tmp_path, "quote_requests")
    feed_requests(
        source, requests.count_outcomes(source.stream, districts, out), break_off
    )
    assert read_sorted_rows(out, "*") == [
        (at(-400 * DAY), LINEAR, 1),
        (at(0), "not_numeric", 1),
        (at(0), FOREST, 1),
        (at(60), LINEAR, 10),
    ]


def test_ingestion_routes_each_listing_exactly_once(spark, tmp_path, out, break_off):
    source = Inbox(spark, tmp_path, "listings")
    job = listings.take_in(source.stream, out)
    source.deliver(
        make_listing(1, price_per_m2_million="-5"), make_listing(2, area_m2="7,5")
    )
    break_off(job)
    source.deliver(make_listing(3), make_listing(4, property_type="house"))
    catch_up(job)
    assert read_sorted_rows(out / "accepted", "listing_id", "area_m2") == [
        (1, 100),
        (3, 100),
    ]
    assert read_sorted_rows(
        out / "quarantine", "listing_id", "status", "raw.area_m2"
    ) == [
        (2, "missing_value", "7,5"),
        (4, "not_land", "100"),
    ]


def feed_growing_market(source, job, output_location, run_until_failure):
    """Deliver listings in ascending price order so the trim bounds change with every batch."""
    rows = sorted(
        make_varied_listings(200), key=lambda row: float(row["price_per_m2_million"])
    )
    source.deliver(*rows[:15])
    catch_up(job)
    assert VersionedOutput(output_location).latest().number == 0
    source.deliver(*rows[15:80])
    catch_up(job)
    source.deliver(*rows[80:])
    run_until_failure(job)
    assert VersionedOutput(output_location).latest().number == 1
    catch_up(job)


def test_district_report_tracks_changing_trim_bounds(
    spark, tmp_path, districts, out, break_off
):
    source = Inbox(spark, tmp_path, "listings")
    job = listings.keep_district_report(source.stream, districts, out)
    feed_growing_market(source, job, out / "report", break_off)
    expected_df = statistics.district_report(spark, str(tmp_path))
    assert_same_rows(VersionedTable(out / "report").read(), expected_df)


def test_model_is_republished_only_for_new_rows(spark, tmp_path, out, break_off):
    source = Inbox(spark, tmp_path, "listings")
    job = listings.keep_linear_model(source.stream, out)
    feed_growing_market(source, job, out / "model", break_off)
    source.deliver()
    catch_up(job)
    assert VersionedOutput(out / "model").latest().number == 2
    model = LinearModel.load(VersionedOutput(out / "model").current())
    assert_same_rows(model.terms(spark), training.linear_fit(spark, str(tmp_path)))


def test_moments_store_stays_compact_and_exact_on_batch_replay(spark, out):
    store = ListingMomentsStore(out, "district", [UNIT_PRICE])
    batch_df = spark.range(1, 22).selectExpr(
        "'Cam Le' AS district", f"double(id) AS {UNIT_PRICE}"
    )
    for batch_id in (0, 1, 1, 2, 3, 4, 4, 5):
        store.add(batch_df, batch_id)
    trimmed = store.trimmed(DEFAULTS)
    moments = trimmed.cells.collect()
    assert trimmed.trim == TrimBounds(2.0, 20.0, 6 * 19)
    assert sum(row["count"] * row.mean[0] for row in moments) == 6 * sum(range(2, 21))
    assert len(moments) == 2 * 19


@pytest.mark.parametrize("job", ["report", "model"])
def test_only_rows_near_trim_bounds_are_reread(
    spark, tmp_path, districts, out, monkeypatch, job
):
    read_row_counts = []
    original_rows = ListingMomentsStore.rows

    def spy_on_rows(store):
        """Return a proxy for the stored rows that only allows `where` and records its row count."""

        def where(condition):
            read_row_counts.append(original_rows(store).where(condition).count())
            return original_rows(store).where(condition)

        return SimpleNamespace(where=where)

    monkeypatch.setattr(ListingMomentsStore, "rows", spy_on_rows)
    source = Inbox(spark, tmp_path, "listings")
    source.deliver(*make_varied_listings(20_000))
    if job == "report":
        catch_up(listings.keep_district_report(source.stream, districts, out))
    else:
        catch_up(listings.keep_linear_model(source.stream, out))
    assert 0 < max(read_row_counts) < 400


def test_late_listings_update_monthly_error_metrics(
    spark, tmp_path, districts, out, break_off
):
    source = Inbox(spark, tmp_path, "listings")
    job = listings.watch_model_errors(
        source.stream, districts, MODELS[LINEAR], TrimBounds(5.0, 50.0, 0), out
    )
    source.deliver(
        make_listing(1, posted_at=at(0)),
        make_listing(2, posted_at=at(90 * DAY)),
        make_listing(3),
    )
    catch_up(job)
    source.deliver(
        make_listing(4, posted_at=at(1), price_per_m2_million="10"),
        make_listing(5, posted_at=at(1), price_per_m2_million="51"),
        make_listing(6, posted_at=at(1), district="Elsewhere"),
    )
    break_off(job)
    catch_up(job)
    assert read_sorted_rows(
        out, "month(month_start)", "listing_count", "avg_actual", "mae"
    ) == [
        (1, 2, 20, 1000),
        (4, 1, 30, 2000),
    ]


def test_late_check_revises_subsequent_check_outcomes(spark, tmp_path, out, break_off):
    source = Inbox(spark, tmp_path, "source_checks")
    job = branches.follow_checks(
        source.stream, create_local_dataframe(spark, [(1,), (2,)], "file_id long"), out
    )
    source.deliver(
        make_check(5, 1, modified=3), make_check(6, 9, modified=3, source_id=2)
    )
    catch_up(job)
    source.deliver(make_check(7, 2, modified=3, checked_at=at(4)))
    break_off(job)
    catch_up(job)
    assert read_sorted_rows(out / "sources", "* EXCEPT (checked_at, check_id)") == [
        (1, 2, 1, 0, "reuse", 2, at(3)),
        (2, 1, 0, 1, "failed", None, None),
    ]


def test_old_checks_are_finalized_and_reprocessed_for_very_late_check(
    spark, tmp_path, out
):
    source = Inbox(spark, tmp_path, "source_checks")
    rng = random.Random(4)
    usable_files_df = create_local_dataframe(spark, [(1,), (2,)], "file_id long")
    job = branches.follow_checks(source.stream, usable_files_df, out)
    checks, horizons = [], []
    for day in (0, 200, 400, 100, 600):
        for _ in range(12):
            file_metadata = rng.choice([1, 2, 9]), rng.choice([None, 1, 2])
            overrides = {"source_id": rng.randrange(6), "checked_at": at(day * DAY)}
            checks.append(make_check(len(checks), *file_metadata, **overrides))
        source.deliver(*checks[-12:])
        catch_up(job)
        horizons.append(Table(out / "settled").facts()["horizon"] - at(0).toordinal())
        marked_df = refresh_rule.mark_fittable(
            make_dataframe(spark, "source_checks", checks), usable_files_df
        )
        expected_df = refresh_rule.source_states(
            refresh_rule.build_check_history(marked_df)
        )
        assert_same_rows(VersionedTable(out / "sources").read(), expected_df)
    assert horizons == [-30, 170, 370, 70, 570]


def test_new_listing_file_hot_swaps_model_while_serving(
    spark, tmp_path, districts, out, break_off
):
    def make_constant_price_file(file_id, price):
        return make_listing_file(
            file_id,
            make_csv_content([make_listing(0, price_per_m2_million=price)] * 20),
        )

    request_source = Inbox(spark, tmp_path, "quote_requests")
    check_source = Inbox(spark, tmp_path, "source_checks")
    files = [make_constant_price_file(1, "11")]
    job = branches.serve_branches(
        request_source.stream,
        check_source.stream,
        lambda: make_dataframe(spark, "listing_files", files),
        districts,
        out,
    )
    check_source.deliver(make_check(2, 1, modified=1))
    request_source.deliver(make_request(1, source_id=1), make_request(3, source_id=1))
    break_off(job)

    query = job.trigger(processingTime="0 seconds").start()
    try:
        query.processAllAvailable()
        files.append(make_constant_price_file(2, "22"))
        check_source.deliver(make_check(5, 2, modified=4))
        query.processAllAvailable()
        request_source.deliver(*(make_request(i, source_id=1) for i in (3, 4, 6)))
        query.processAllAvailable()
        request_source.deliver(make_request(7, minute=300 * DAY, source_id=1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_sorted_rows(out / "quotes", "request_id", "price_per_m2_million") == [
        (1, None),
        (3, 11),
        (4, 11),
        (6, 22),
        (7, 22),
    ]
    assert read_sorted_rows(out / "models", "file_id", "intercept") == [
        (1, 11),
        (2, 22),
    ]


def test_service_resumes_and_late_check_does_not_revise_quotes(spark, tmp_path, out):
    csv_by_file_id = {
        i: make_csv_content([make_listing(0, price_per_m2_million=11 * i)] * 20)
        for i in (1, 2)
    }
    data_dir = write_tables(
        tmp_path, listing_files=[make_listing_file(*x) for x in csv_by_file_id.items()]
    )
    request_source, check_source = (
        Inbox(spark, tmp_path, name) for name in ("quote_requests", "source_checks")
    )

    def run_and_collect_quotes():
        quotes_df = streams.stream_quotes_live_refresh(spark, data_dir, out.path)
        return sorted(
            quotes_df.select("request_id", "check_id", "price_per_m2_million").collect()
        )

    check_source.deliver(make_check(1, 1, modified=1))
    request_source.deliver(make_request(5, source_id=1))
    assert run_and_collect_quotes() == [(5, 1, 11)]
    check_source.deliver(make_check(2, 2, modified=2))
    request_source.deliver(
        make_request(5, source_id=1), make_request(6, minute=5, source_id=1)
    )
    assert (
        run_and_collect_quotes() == run_and_collect_quotes() == [(5, 1, 11), (6, 2, 22)]
    )
    assert VersionedTable(out / "quotes").version() == 2


def test_live_quotes_match_batch_quotes_except_for_late_checks(spark, small_data_dir):
    live_quotes = index_by_key(
        streams.stream_quotes_live_refresh(spark, small_data_dir), "request_id"
    )
    batch_result = run_duckdb_sql(
        build_statement("quotes_with_model_in_force"), small_data_dir
    )
    batch_quotes = index_by_key(batch_result, "request_id")
    assert live_quotes.keys() == batch_quotes.keys()
    matching_ids = [
        i
        for i in live_quotes
        if live_quotes[i]["check_id"] == batch_quotes[i]["check_id"]
    ]
    assert len(matching_ids) > 0.9 * len(live_quotes)
    assert_same_rows(
        [live_quotes[i] for i in matching_ids], [batch_quotes[i] for i in matching_ids]
    )


@pytest.mark.parametrize(
    ("stream_job", "batch_job"),
    [
        (streams.stream_quotes, quotes.price_quotes),
        (streams.stream_latest_quote, sessions.latest_quote),
    ],
)
def test_streaming_output_matches_batch_output(
    spark, small_data_dir, out, stream_job, batch_job
):
    expected = batch_job(spark, small_data_dir).toArrow()
    for _ in range(2):
        assert_same_rows(stream_job(spark, small_data_dir, out.path), expected)
        assert VersionedTable(out).version() == 3


def test_restarted_job_processes_new_files_incrementally(spark, tmp_path, out):
    source = Inbox(spark, tmp_path, "listings")
    source.deliver(*(make_listing(i, posted_at=at(0)) for i in range(20)))
    streams.stream_model_errors(spark, str(tmp_path), out.path)
    source.deliver(make_listing(20, posted_at=at(0)))
    source.deliver(
        *(
            make_listing(-i, posted_at=at(0), price_per_m2_million="99")
            for i in range(1, 50)
        )
    )
    errors_df = streams.stream_model_errors(spark, str(tmp_path), out.path)
    assert errors_df.select("listing_count", "avg_predicted", "mae").collect() == [
        (21, 30, 0)
    ]
