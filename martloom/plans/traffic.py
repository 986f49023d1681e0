"""Visitor, page view and session metrics from the behaviour fact table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, hour, when

from martloom.functions.clock import seconds_between
from martloom.functions.measures import estimate_distinct, safe_divide
from martloom.operators.sessions import event_spans, with_session_start

SESSION_GAP = timedelta(minutes=30)
VISITOR_KEYS = ("user_id", "source")


def _hour_keys() -> list[Column]:
    return [col("behavior_date").alias("dt"), hour("behavior_time").alias("hour")]


def _event_counts() -> list[Column]:
    return [
        count("*").alias("event_count"),
        count_if(col("behavior_type") == "view").alias("pv"),
    ]


def traffic_stat_1h(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate exact unique visitors, page views, session count and mean session duration by hour and source.

    Sessions are attributed to the hour in which they start.
    """
    spans = event_spans(
        events, [*VISITOR_KEYS, *_hour_keys()], "behavior_time", gap, *_event_counts()
    )
    session_end = F.max("span_end").over(
        Window.partitionBy(*VISITOR_KEYS, "session_start")
    )
    is_session_start = col("span_start") == col("session_start")
    spans_with_duration = with_session_start(spans, VISITOR_KEYS, gap).withColumn(
        "duration",
        when(is_session_start, seconds_between(col("session_start"), session_end)),
    )
    return spans_with_duration.groupBy("dt", "hour", "source").agg(
        count_distinct("user_id").alias("uv"),
        F.sum("pv").alias("pv"),
        count("duration").alias("session_count"),
        safe_divide(F.sum("duration").cast("double"), count("duration")).alias(
            "avg_session_duration"
        ),
    )


def traffic_estimates_1h(events: DataFrame) -> DataFrame:
    """Count events, page views and approximate unique visitors by hour and source. Supports streaming input."""
    return events.groupBy(*_hour_keys(), "source").agg(
        *_event_counts(), estimate_distinct("user_id").alias("uv")
    )


def build_partial_sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate events into partial sessions for `merge_sessions` to combine."""
    spans = event_spans(events, VISITOR_KEYS, "behavior_time", gap, *_event_counts())
    return spans.withColumnsRenamed(
        {"span_start": "session_start", "span_end": "session_end"}
    )


def merge_sessions(
    partial_sessions: DataFrame, *aggregates: Column, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge a visitor's sessions that overlap or are at most `gap` apart."""
    spans = partial_sessions.withColumnsRenamed(
        {"session_start": "span_start", "session_end": "span_end"}
    )
    return (
        with_session_start(spans, VISITOR_KEYS, gap)
        .groupBy(*VISITOR_KEYS, "session_start")
        .agg(
            F.max("span_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("pv").alias("pv"),
            *aggregates,
        )
    )
