"""The document search query log: new entries, latency statistics and query replay."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    left,
    lit,
    md5,
    percentile_approx,
    struct,
    to_json,
)

from martloom.functions.clock import timestamp_literal
from martloom.functions.text import name_uuid
from martloom.functions.vectors import VECTOR_WIDTH, is_valid_vector
from martloom.operators.expiry import find_cache_misses, replay_cache
from martloom.operators.neighbours import (
    DEFAULT_ANN_CONFIG,
    AnnConfig,
    nearest_neighbours,
)
from martloom.plans.documents import IS_LIVE

MAX_LOGGED_TEXT_LENGTH = 500
LOGGED_FILTERS = ("source_type", "tags", "date_from", "date_to", "author")
CACHE_TTL = timedelta(hours=1)

_FILTER_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def query_id() -> Column:
    """Derive a deterministic log id from the request, so reruns can detect entries that are already logged."""
    return name_uuid(concat_ws("@", "request_id", "requested_at")).alias("query_id")


def entries(requests: DataFrame, results: DataFrame, latency: timedelta) -> DataFrame:
    """Build one log row per processed request. A request that supplies its own vector is not a cache hit."""
    result_counts = results.groupBy("request_id").agg(count("*").alias("results"))
    filters = struct(*(f"filters.{name}" for name in LOGGED_FILTERS))
    return requests.join(result_counts, "request_id", "left").select(
        query_id(),
        left("query_text", lit(MAX_LOGGED_TEXT_LENGTH)).alias("query_text"),
        "query_vector",
        to_json(filters, _FILTER_JSON_OPTIONS).alias("filters"),
        "top_k",
        coalesce("results", lit(0)).cast("int").alias("result_count"),
        lit(latency // timedelta(milliseconds=1)).alias("latency_ms"),
        "cache_hit" if "cache_hit" in requests.columns else lit(0).alias("cache_hit"),
        col("requested_at").alias("logged_at"),
    )


def get_search_latencies(logs: DataFrame) -> DataFrame:
    """Return deduplicated searches with their date, cache hit flag and latency."""
    return logs.selectExpr(
        "query_id", "date(logged_at) AS query_date", "cache_hit", "latency_ms"
    ).distinct()


def latency_stats_1d(searches: DataFrame) -> DataFrame:
    """Aggregate `get_search_latencies` by day and cache hit flag: count, exact mean, and approximate p50 and p99."""
    percentiles = percentile_approx("latency_ms", [0.5, 0.99]).cast("array<double>")
    return searches.groupBy("query_date", "cache_hit").agg(
        count("*").alias("query_count"),
        (F.sum("latency_ms") / count("*")).alias("avg_latency"),
        percentiles[0].alias("p50_latency"),
        percentiles[1].alias("p99_latency"),
    )


def with_cache_hits(requests: DataFrame, ttl: timedelta = CACHE_TTL) -> DataFrame:
    """Add `cache_hit` (0 or 1) by replaying requests in time and id order against a cold embedding cache.

    A request with `use_cache` set to false neither reads nor populates the cache.
    """
    uses_cache = coalesce("use_cache", lit(True))
    join_keys = ["query_text", "requested_at"]
    cacheable_requests = requests.filter(uses_cache)
    miss_candidates = cacheable_requests.join(
        find_cache_misses(cacheable_requests, *join_keys, ttl), join_keys
    )
    misses = miss_candidates.groupBy(*join_keys).agg(
        F.min("request_id").alias("missed_by")
    )
    is_hit = uses_cache & ~col("request_id").eqNullSafe(col("missed_by"))
    flagged = requests.join(misses, join_keys, "left").withColumn(
        "cache_hit", is_hit.cast("int")
    )
    return flagged.select(*requests.columns, "cache_hit")


def simulate_embedding_cache(
    logs: DataFrame, now: datetime, ttl: timedelta = CACHE_TTL
) -> DataFrame:
    """Simulate an embedding cache with the given TTL and count hits and misses per query text."""
    searches = logs.select(
        "query_id",
        concat(lit("emb:"), md5("query_text")).alias("cache_key"),
        "logged_at",
    )
    return replay_cache(searches.distinct(), "cache_key", "logged_at", ttl).select(
        "cache_key",
        col("requests").alias("query_count"),
        (col("requests") - col("misses")).alias("hit_count"),
        col("misses").alias("miss_count"),
        col("last_miss").alias("last_embedded_at"),
        (col("last_miss") > timestamp_literal(now - ttl)).alias("still_cached"),
    )


def replay_searches(
    logs: DataFrame,
    chunks: DataFrame,
    top_k: int = 10,
    ann_config: AnnConfig = DEFAULT_ANN_CONFIG,
    width: int = VECTOR_WIDTH,
) -> DataFrame:
    """Replay logged searches against the live chunks using unfiltered approximate nearest neighbour search."""
    searches = (
        logs.filter(is_valid_vector("query_vector", width))
        .select(
            "query_id", col("query_vector").alias("vector"), lit(top_k).alias("depth")
        )
        .dropDuplicates(["query_id"])
    )
    live_chunks = chunks.filter(IS_LIVE).filter(is_valid_vector("embedding", width))
    items = live_chunks.selectExpr("insert_seq", "embedding AS vector", "chunk_id")
    matches = nearest_neighbours(
        searches, items, "query_id", "insert_seq", top_k, ann_config
    )
    return matches.selectExpr(
        "query_id", "rank", "insert_seq", "chunk_id", "score AS similarity_score"
    )
