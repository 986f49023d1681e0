"""Test generic operators against plain Python on skewed inputs, where one key has at least a third of the rows."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, least, lit

from martloom.functions.clock import timestamp_literal
from martloom.operators.expiry import replay_cache
from martloom.operators.quantiles import compute_quantiles
from martloom.operators.ranking import sample_distinct_keys, latest_by_key
from martloom.operators.screening import filter_valid_rows, filter_rejected_rows
from martloom.operators.sequences import with_ids, with_previous
from martloom.operators.sessions import event_spans, with_session_start
from martloom.session import run_concurrently

HOUR = timedelta(hours=1)


def make_skewed_keys(rng, count):
    return [0 if rng.random() < 0.5 else rng.randrange(1, 40) for _ in range(count)]


def make_timestamped_keys(rng, count, start, span, step):
    return [
        (key, start + rng.randrange(span // step) * step)
        for key in make_skewed_keys(rng, count)
    ]


def test_rows_are_accepted_or_rejected_with_first_failed_rule(spark):
    df = spark.createDataFrame(
        [(1, 1), (None, 1), (1, -1), (None, None)], "a int, b int"
    )
    rules = {"no_a": "a IS NOT NULL", "bad_b": "b >= 0"}
    assert list(map(tuple, filter_valid_rows(df, rules).collect())) == [(1, 1)]
    assert [row.reason for row in filter_rejected_rows(df, rules).collect()] == [
        "no_a",
        "bad_b",
        "no_a",
    ]


def test_latest_by_key_returns_whole_rows_in_one_pass_or_in_batches(spark):
    versions = [(1, 1, 1, "old"), (1, 2, 1, "tied"), (1, 2, 2, None), (2, 0, 3, "only")]
    df = spark.createDataFrame(versions, "key int, day int, seq int, text string")
    batches = [
        latest_by_key(df.filter(predicate), ["key"], ["day", "seq"])
        for predicate in ("seq = 1", "seq > 1")
    ]
    for candidates in (df, batches[0].union(batches[1])):
        latest = latest_by_key(candidates, ["key"], ["day", "seq"])
        assert sorted(map(tuple, latest.collect())) == [
            (1, 2, 2, None),
            (2, 0, 3, "only"),
        ]


@pytest.mark.parametrize(("keys", "expected"), [(100_000, 5), (8, 5), (3, 3)])
def test_sample_returns_enough_distinct_keys_despite_duplicates(spark, keys, expected):
    df = spark.range(100_000).select(least("id", lit(keys - 1)).alias("key"))
    sampled = [row.key for row in sample_distinct_keys(df, "key", 5, 100_000).collect()]
    assert len(sampled) == len(set(sampled)) == expected


def test_with_previous_links_rows_of_a_skewed_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "60",
        }
    )
    rows = list(enumerate(make_skewed_keys(random.Random(1), 200)))
    last_position, expected = {}, {}
    for position, key in rows:
        expected[position], last_position[key] = last_position.get(key), position
    lagged = with_previous(
        spark.createDataFrame(rows, "position int, key int"),
        ["key"],
        ["position"],
        ["position"],
    )
    assert (
        dict(lagged.selectExpr("position", "previous.position AS previous").collect())
        == expected
    )


def test_ids_are_unique_and_do_not_depend_on_partitioning(spark):
    numbered = [
        with_ids(spark.range(70_000, numPartitions=partitions), "seq", ["id"], above=41)
        for partitions in (1, 5)
    ]
    distinct_count, min_id = (
        numbered[0].agg(count_distinct("seq"), F.min("seq")).first()
    )
    assert distinct_count == 70_000 and min_id > 41
    assert numbered[0].exceptAll(numbered[1]).isEmpty()


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(2)
    metrics = {
        "spread": [rng.randrange(-(10**6), 10**6) for _ in range(3001)],
        "mostly equal": make_skewed_keys(rng, 1000),
        "few": [7, 3],
        "constant": [5] * 10,
    }
    df = spark.createDataFrame(
        [(name, value) for name in metrics for value in metrics[name]],
        ["metric", "value"],
    )
    assert compute_quantiles(df, 5, accuracy) == {
        name: [
            sorted(values)[math.ceil(quintile * len(values) / 5) - 1]
            for quintile in range(1, 5)
        ]
        for name, values in metrics.items()
    }


@pytest.mark.parametrize("start", [datetime(2025, 3, 8), datetime(1969, 12, 30)])
def test_new_session_starts_when_inactivity_exceeds_gap(spark, start):
    events = make_timestamped_keys(random.Random(3), 300, start, 96 * HOUR, HOUR / 6)
    expected, open_sessions = defaultdict(int), {}
    for key, time in sorted(events):
        session_start, session_end = open_sessions.get(key, (time, time))
        open_sessions[key] = (
            time if time - session_end > HOUR else session_start,
            time,
        )
        expected[key, open_sessions[key][0]] += 1

    df = spark.createDataFrame(events, "key int, time timestamp_ntz")
    spans = with_session_start(
        event_spans(df, ["key"], "time", HOUR, F.count("*").alias("events")),
        ["key"],
        HOUR,
    )
    assert {
        row[:2]: row[2]
        for row in spans.groupBy("key", "session_start").sum("events").collect()
    } == expected


@pytest.mark.parametrize(
    ("count", "span", "step"),
    [
        (8000, 100 * HOUR, timedelta(microseconds=1)),
        (3000, 200 * HOUR, HOUR / 4),
        (300, 500 * HOUR, HOUR),
    ],
)
def test_cache_replay_matches_sequential_simulation(spark, count, span, step):
    requests = make_timestamped_keys(
        random.Random(4), count, datetime(2025, 3, 7, 22), span, step
    )
    expected = {}
    for key, time in sorted(requests):
        total, misses, last_miss = expected.get(key, (0, 0, datetime.min))
        expected[key] = (
            (total + 1, misses, last_miss)
            if time - last_miss < HOUR
            else (total + 1, misses + 1, time)
        )
    replayed = replay_cache(
        spark.createDataFrame(requests, "key int, time timestamp_ntz"),
        "key",
        "time",
        HOUR,
    )
    assert {row.key: row[1:] for row in replayed.collect()} == expected


def test_cache_replay_handles_hot_key_with_a_million_requests_in_a_day(spark):
    step = timedelta(microseconds=86_399)
    start = datetime(2025, 3, 7)
    requests = spark.range(1_000_000).select(
        lit(0).alias("key"), (timestamp_literal(start) + col("id") * step).alias("time")
    )
    miss_indices = range(0, 1_000_000, math.ceil(HOUR / step))
    expected = (0, 1_000_000, len(miss_indices), start + miss_indices[-1] * step)
    assert replay_cache(requests, "key", "time", HOUR).collect() == [expected]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]
