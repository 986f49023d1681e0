"""Batch search jobs. Each job writes the `answers` and `rejected` datasets to an output directory."""

import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, md5, when

from martloom.functions.clock import timestamp_literal
from martloom.functions.vectors import VECTOR_WIDTH, valid_vector_sql
from martloom.operators.cell_index import CellIndex
from martloom.operators.combining import filter_by_keys
from martloom.operators.embedding import DEFAULT_EMBEDDER, QUERY_PREFIX, Embedder
from martloom.plans import (
    document_search,
    product_search,
    query_log,
    vector_recommendations,
)
from martloom.plans.document_search import Reranker
from martloom.plans.documents import IS_LIVE
from martloom.plans.product_vectors import searchable_items
from martloom.plans.requests import (
    DOCUMENT_SEARCH,
    SEARCH_MODE_RULES,
    PRODUCT_SEARCH,
    SIMILAR_PRODUCTS,
)
from martloom.session import run_concurrently
from martloom.storage import catalog
from martloom.storage.scratch import (
    broadcast_if_small,
    materialize,
    materialize_all,
    save,
)
from martloom.storage.warehouse import Warehouse

PRODUCT_COLUMNS = ("product_name", "category_1", "category_2", "brand", "price")
CHUNK_TEXT_COLUMNS = ("content", "tags")


def _write_results(results: DataFrame, rejected: DataFrame, output: str) -> DataFrame:
    saved_results, _ = run_concurrently(
        results.sparkSession,
        lambda: save(results, f"{output}/answers"),
        lambda: save(rejected, f"{output}/rejected"),
    )
    return saved_results


def _join_text_columns(
    results: DataFrame, table: DataFrame, *columns: str
) -> DataFrame:
    """Join large text columns from `table` onto the results, fetching them only for matched rows."""
    matches = broadcast_if_small(materialize(results, "answers"))
    return matches.join(table.select("insert_seq", *columns), "insert_seq").select(
        *results.columns, *columns
    )


def embed_requests(
    requests: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Embed each request's text as `query_vector` and add a `cache_hit` flag.

    Query texts are deduplicated before embedding, and embeddings cached within the last hour are reused.
    Requests with `use_cache` set to false bypass both cache reads and writes.
    """
    cache = warehouse[catalog.EMBEDDING_CACHE]
    unexpired = cache.current().filter(
        col("embedded_at") > timestamp_literal(now - query_log.CACHE_TTL)
    )
    text = col("query_text")
    join_keys = {
        "cache_key": when(text != "", concat(lit(f"{embedder.name}:"), md5(text))),
        "cacheable": coalesce("use_cache", lit(True)),
    }
    keyed_requests = requests.drop("query_vector").withColumns(join_keys)
    texts = (
        keyed_requests.filter("cache_key IS NOT NULL")
        .select(*join_keys, text)
        .distinct()
    )
    texts = texts.join(
        unexpired.withColumn("cacheable", lit(True)), list(join_keys), "left"
    )

    new_columns = {
        "embedding": embedder.embed(concat(lit(QUERY_PREFIX), text)),
        "embedded_at": timestamp_literal(now),
    }
    misses = texts.filter("embedded_at IS NULL").withColumns(
        new_columns | {"cache_hit": lit(0)}
    )
    hits = texts.filter("embedded_at IS NOT NULL").withColumn("cache_hit", lit(1))
    resolved = materialize(hits.union(misses), "query-vectors")

    cache.rewrite(
        unexpired.union(
            resolved.filter("cacheable AND cache_hit = 0").select(*unexpired.columns)
        )
    )
    vectors = resolved.select(
        *join_keys, col("embedding").alias("query_vector"), "cache_hit"
    )
    return keyed_requests.join(vectors, list(join_keys), "left").select(
        *requests.columns, "cache_hit"
    )


def search_products(
    requests: DataFrame, vectors: DataFrame, output: str, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Run the product searches in `requests`, using each request's search mode."""
    valid_requests = PRODUCT_SEARCH.valid(requests, **SEARCH_MODE_RULES)
    matches = product_search.search_by_mode(
        valid_requests, vectors, (*PRODUCT_COLUMNS, "insert_seq"), width
    )
    results = _join_text_columns(
        matches.withColumnRenamed("search_mode", "match_reason"), vectors, "description"
    ).select(
        "request_id",
        "rank",
        "product_id",
        *PRODUCT_COLUMNS,
        "similarity_score",
        "match_reason",
        "description",
    )
    return _write_results(
        results, PRODUCT_SEARCH.invalid(requests, **SEARCH_MODE_RULES), output
    )


def search_index(
    requests: DataFrame, index: CellIndex, output: str, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Run the product searches in `requests` as approximate vector searches, ignoring their search mode."""
    results = product_search.search_by_index(
        PRODUCT_SEARCH.valid(requests), index, width
    )
    return _write_results(results, PRODUCT_SEARCH.invalid(requests), output)


def find_similar_products(
    requests: DataFrame, vectors: DataFrame, output: str, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Run similar-product requests, rejecting those whose product has no valid vector."""
    valid_requests = SIMILAR_PRODUCTS.valid(requests)
    products = searchable_items(
        filter_by_keys(vectors, valid_requests, "product_id"), width=width
    )
    unmatched = valid_requests.join(products, "product_id", "left_anti").withColumn(
        "reason", lit("unknown_product")
    )
    results = vector_recommendations.find_similar_for_requests(
        valid_requests, vectors, width
    )
    return _write_results(
        results, SIMILAR_PRODUCTS.invalid(requests).unionByName(unmatched), output
    )


def search_documents(
    requests: DataFrame,
    chunks: DataFrame,
    warehouse: Warehouse,
    output: str,
    reranker: Reranker | None = None,
    width: int = VECTOR_WIDTH,
) -> DataFrame:
    """Run the document searches in `requests` and record each one in the query log idempotently.

    Without a `reranker`, results are ordered by similarity even if reranking was requested. Requests are
    processed as one batch, so each search is logged with the latency of the whole batch.
    """
    start_time = time.monotonic()
    vector_rules = {"unusable_query_vector": valid_vector_sql("query_vector", width)}
    valid_requests = DOCUMENT_SEARCH.valid(requests, **vector_rules)
    if reranker is None:
        matches = document_search.search_by_similarity(valid_requests, chunks, width)
    else:
        matches = document_search.search_and_rerank(
            valid_requests, chunks, reranker, width=width
        )
    rejected = DOCUMENT_SEARCH.invalid(requests, **vector_rules)
    results = _write_results(
        _join_text_columns(matches, chunks, *CHUNK_TEXT_COLUMNS), rejected, output
    )

    latency = timedelta(seconds=time.monotonic() - start_time)
    warehouse[catalog.QUERY_LOG].insert_missing(
        query_log.entries(valid_requests, results, latency)
    )
    return results


def search_documents_by_text(
    requests: DataFrame,
    chunks: DataFrame,
    warehouse: Warehouse,
    output: str,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Run `search_documents` after embedding chunks and queries with the same model, ignoring existing vectors.

    Each distinct query text is embedded once. Results include their request's `cache_hit` and `query_embedding`.
    """
    valid_requests = query_log.with_cache_hits(
        DOCUMENT_SEARCH.valid(requests).drop("query_vector")
    )
    query_vector = embedder.embed(concat(lit(QUERY_PREFIX), "query_text"))
    vectors = (
        valid_requests.select("query_text")
        .distinct()
        .withColumn("query_vector", query_vector)
    )
    searches, embedded_chunks = materialize_all(
        searches=valid_requests.join(vectors, "query_text"),
        chunks=chunks.filter(IS_LIVE)
        .filter("content <> ''")
        .withColumn("embedding", embedder.embed("content")),
    )
    all_requests = searches.unionByName(
        DOCUMENT_SEARCH.invalid(requests).drop("reason"), allowMissingColumns=True
    )
    results = search_documents(
        all_requests, embedded_chunks, warehouse, output, width=embedder.width
    )
    metadata = searches.selectExpr(
        "request_id", "cache_hit = 1 AS cache_hit", "query_vector AS query_embedding"
    )
    return results.join(metadata, "request_id")
