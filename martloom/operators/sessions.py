"""Sessionization: split each visitor's events into sessions wherever inactivity exceeds a gap.

Events are first pre-aggregated into spans, one per visitor and gap-sized time bucket; events in the same bucket
always share a session. Window functions then process at most 48 spans per visitor per day for a 30-minute gap,
even if one shared account generates most of the traffic.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from martloom.functions.clock import time_bucket


def event_spans(
    events: DataFrame,
    keys: Sequence[Column | str],
    time_col: str,
    gap: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Aggregate events per key and time bucket into `span_start` (min time), `span_end` (max time) and `aggregates`."""
    return (
        events.groupBy(*keys, time_bucket(col(time_col), gap).alias("slot"))
        .agg(
            F.min(time_col).alias("span_start"),
            F.max(time_col).alias("span_end"),
            *aggregates
        )
        .drop("slot")
    )


def with_session_start(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add `session_start` to each span. Spans may overlap; inactivity of exactly `gap` does not end a session."""
    window = Window.partitionBy(*keys).orderBy("span_start", "span_end")
    max_prior_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "continues", coalesce(col("span_start") <= max_prior_end + gap, lit(False))
    )
    session_start = F.max(when(~col("continues"), col("span_start"))).over(window)
    return flagged.withColumn("session_start", session_start).drop("continues")
