"""Tests for operators that must handle data skew by splitting hot keys."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from parcelval.operators import joins, timeline
from parcelval.operators.joins import lookup_join
from parcelval.operators.timeline import Timeline
from parcelval.sources.tables import create_local_dataframe
from tests.building import at
from tests.comparing import assert_same_rows


def make_events(count, keys, timestamps, non_null_fraction):
    rng = random.Random(count)
    return [
        (
            rng.choice(keys),
            rng.choice(timestamps),
            i,
            i if rng.random() < non_null_fraction else None,
        )
        for i in range(count)
    ]


def expected_previous_values(rows):
    last_by_key, previous_by_event = {}, {}
    for key, _, event_id, value in sorted(
        rows, key=lambda row: (row[1] or at(-1), row[2])
    ):
        previous_by_event[event_id] = last_by_key.get(key)
        if value is not None:
            last_by_key[key] = value
    return previous_by_event


def make_timeline(spark, rows):
    events_df = create_local_dataframe(
        spark, rows, "key long, ts timestamp_ntz, id long, value long"
    )
    return Timeline.of(events_df, keys=["key"], order=["ts", "id"])


TIMES = [None, *(at(step / 7_000_000) for step in range(500))]
KEYS = [7] * 30 + [None] * 20 + list(range(40))


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(make_events(3000, KEYS, TIMES, 0.3), id="many values"),
        pytest.param(
            make_events(3001, KEYS, TIMES, 0.003), id="most slices without a value"
        ),
        pytest.param(
            make_events(3002, [7], [at(0)], 0.01), id="one key at one instant"
        ),
        pytest.param(make_events(3003, KEYS, TIMES, 0), id="no values"),
    ],
)
def test_splitting_hot_keys_preserves_previous_values(spark, monkeypatch, rows):
    monkeypatch.setattr(timeline, "UNCUT_ROWS", 50)
    result_df = make_timeline(spark, rows).with_previous("previous", col("value")).rows
    assert dict(
        result_df.select("id", "previous").collect()
    ) == expected_previous_values(rows)
    slice_stats = (
        result_df.groupBy("key", "slice")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert slice_stats[0] < len(rows) / 10
    assert slice_stats[1] == len(rows)


def test_ranks_are_consecutive_across_slices(spark, monkeypatch):
    monkeypatch.setattr(timeline, "UNCUT_ROWS", 50)
    rows = make_events(3000, KEYS, [at(0)], 0)
    counters = defaultdict(itertools.count)
    expected = {event_id: next(counters[key]) for key, _, event_id, _ in rows}
    ranked = make_timeline(spark, rows).with_rank("rank")
    assert ranked.slices > 10
    assert dict(ranked.rows.select("id", "rank").collect()) == expected


@pytest.mark.parametrize("count", [0, 40, 3000])
def test_keys_below_threshold_are_not_split(spark, monkeypatch, count):
    monkeypatch.setattr(timeline, "UNCUT_ROWS", 50)
    rows = make_events(count, range(300), TIMES, 0.3)
    result = make_timeline(spark, rows).with_previous("previous", col("value"))
    assert result.slices == 1
    assert dict(
        result.rows.select("id", "previous").collect()
    ) == expected_previous_values(rows)


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_non_broadcast_lookup_join_matches_regular_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    df = spark.range(3000).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 400).selectExpr("id AS key", "-id AS found")
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


def test_non_broadcast_lookup_join_evaluates_input_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    keys_df = spark.range(3000).selectExpr("IF(id % 3 = 0, 7, id) AS key")
    df = keys_df.mapInArrow(count_rows, keys_df.schema)
    lookup_df = spark.range(400).toDF("key")
    assert (
        len(lookup_join(df, lookup_df, "key").collect()) == rows_evaluated.value == 3000
    )
    assert len(lookup_join(df, lookup_df, "key", keys_like=keys_df).collect()) == 3000
    assert rows_evaluated.value == 6000
