"""Replay requests against a cache whose entries expire a fixed TTL after the miss that created them.

Whether a request misses depends on the previous miss, so a naive replay scans all requests for a key in one task.
Instead, each request timestamp points to the timestamp that would miss next if it were itself a miss. The actual
misses form the chain starting at the key's first timestamp, and pointer doubling finds n of them in log2(n) passes.
Timestamps are never collected into arrays, so a key may have any number of them.
"""

from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, desc, explode, lit, when

from martloom.functions.clock import time_bucket
from martloom.storage.scratch import held, materialize

# Bounds the sort size per key: a task sorts the timestamps in one time bucket, and then one row per bucket.
BUCKET_DURATION = timedelta(seconds=10)


def find_cache_misses(
    requests: DataFrame, key_col: str, time_col: str, ttl: timedelta
) -> DataFrame:
    """Return the (`key_col`, `time_col`) pair of every cache miss, starting from an empty cache.

    A request is a hit if the key's latest miss was less than `ttl` earlier. Hits do not refresh the TTL.
    """
    request_times = requests.select(
        col(key_col).alias("key"), col(time_col).alias("time")
    ).distinct()
    with ExitStack() as stack:
        chains = stack.enter_context(
            held(_with_next_miss(request_times, ttl), "misses")
        )
        while not chains.filter("misses AND next IS NOT NULL").isEmpty():
            with stack.pop_all():
                chains = stack.enter_context(
                    held(_apply_pointer_doubling(chains), "misses")
                )
        return materialize(
            chains.filter("misses").select("key", "time"), "misses"
        ).toDF(key_col, time_col)


def replay_cache(
    requests: DataFrame, key_col: str, time_col: str, ttl: timedelta
) -> DataFrame:
    """Return the `requests` count, `misses` count and `last_miss` time per key, using `find_cache_misses`."""
    misses = find_cache_misses(requests, key_col, time_col, ttl).groupBy(key_col)
    request_counts = requests.groupBy(key_col).agg(count("*").alias("requests"))
    return request_counts.join(
        misses.agg(count("*").alias("misses"), F.max(time_col).alias("last_miss")),
        key_col,
    )


def _with_next_miss(request_times: DataFrame, ttl: timedelta) -> DataFrame:
    """Add `next`, the key's first request at least `ttl` later, and `misses`, true only for its first request."""
    events = request_times.withColumn(
        "mark", explode(array("time", col("time") + lit(ttl)))
    )
    request_time = when(col("mark") == col("time"), col("time"))
    events = events.withColumns(
        {"slot": time_bucket(col("mark"), BUCKET_DURATION), "requested": request_time}
    )

    later_buckets = (
        Window.partitionBy("key")
        .orderBy(desc("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = events.groupBy("key", "slot").agg(
        F.min(F.min("requested")).over(later_buckets).alias("after_slot"),
        F.min(F.min("requested")).over(Window.partitionBy("key")).alias("first"),
    )
    next_in_bucket = F.min("requested").over(
        Window.partitionBy("key", "slot").orderBy(desc("mark"))
    )
    expiries = (
        events.withColumn("in_slot", next_in_bucket)
        .filter("requested IS NULL")
        .join(buckets, ["key", "slot"])
    )
    return expiries.selectExpr(
        "key", "time", "coalesce(in_slot, after_slot) AS next", "time = first AS misses"
    )


def _apply_pointer_doubling(chains: DataFrame) -> DataFrame:
    """Mark the successors of known misses, drop unreferenced non-miss rows, and double each pointer's distance."""
    targets = chains.groupBy("key", col("next").alias("time")).agg(
        bool_or("misses").alias("reached")
    )
    candidates = chains.join(targets, ["key", "time"], "left").filter(
        "misses OR reached IS NOT NULL"
    )
    successors = chains.selectExpr("key", "time AS next", "next AS beyond")
    return candidates.join(successors, ["key", "next"], "left").selectExpr(
        "key", "time", "beyond AS next", "misses OR reached AS misses"
    )
