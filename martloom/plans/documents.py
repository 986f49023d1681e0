"""The document store: chunk ingestion, lookups, wiki sync and daily statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    length,
    lit,
    md5,
    sha2,
    size,
    when,
)

from martloom.functions.text import (
    extract_json_number,
    parse_json_string_array,
    null_to_empty,
)
from martloom.operators.combining import filter_by_keys, union_with_label
from martloom.operators.embedding import QUERY_PREFIX, Embedder
from martloom.operators.ranking import latest_by_key, top_per_group

IS_LIVE = "is_deleted = 0"


def build_chunks(
    documents: DataFrame, embedder: Embedder, stored_at: Column, version: Column
) -> DataFrame:
    """Convert each document to a single active chunk with an embedding of its full content."""
    return documents.withColumns(
        {
            "chunk_id": concat("doc_id", lit("_chunk_0")),
            **embedder.columns("content"),
            "metadata": lit("{}"),
            "created_at": stored_at,
            "updated_at": stored_at,
            "version": version,
            "is_deleted": lit(0),
        }
    )


def look_up(requests: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the first chunk of each requested document's latest non-deleted version, if there is one."""
    requested_chunks = filter_by_keys(chunks.filter(IS_LIVE), requests, "doc_id")
    first_chunks = top_per_group(
        requested_chunks,
        ["doc_id"],
        [desc("version"), "chunk_id", desc("insert_seq")],
        1,
    )
    return requests.join(first_chunks, "doc_id").select(
        "request_id",
        "doc_id",
        "chunk_id",
        "title",
        "content",
        "author",
        "tags",
        "created_at",
        "updated_at",
    )


def plan_wiki_sync(pages: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the `action` needed to sync each wiki page to the store, and its resulting `version`.

    `content` is set only for the pages that must be embedded.
    """
    content_hash = sha2("content", 256)
    versions = chunks.filter(col("doc_id").startswith("wiki_")).select(
        "doc_id",
        "version",
        "insert_seq",
        expr(IS_LIVE).alias("live"),
        content_hash.alias("stored_digest"),
    )
    latest_versions = latest_by_key(versions, ["doc_id"], ["version", "insert_seq"])
    is_published = col("status").eqNullSafe("published")
    action = (
        when(~is_published, when(col("live"), "delete").otherwise("none"))
        .when(isnull("version"), "insert")
        .when(col("live") & (col("stored_digest") == content_hash), "none")
        .otherwise("update")
    )
    joined = pages.withColumn("doc_id", concat(lit("wiki_"), "id")).join(
        latest_versions, "doc_id", "left"
    )
    is_upsert = col("action").isin("insert", "update")
    return joined.withColumn("action", action).select(
        "doc_id",
        "action",
        when(is_upsert, coalesce("version", lit(0)) + 1)
        .otherwise(col("version"))
        .alias("version"),
        "title",
        null_to_empty("author"),
        parse_json_string_array(col("tags")).alias("tags"),
        when(is_upsert, col("content")).alias("content"),
    )


def growth_1d(chunks: DataFrame) -> DataFrame:
    """Count total and deleted chunks per day and source. Supports streaming input."""
    return chunks.groupBy(
        col("created_at").cast("date").alias("doc_date"), "source_type"
    ).agg(
        count("*").alias("doc_count"),
        count_if(col("is_deleted") == 1).alias("deleted_count"),
    )


def quality_1d(chunks: DataFrame) -> DataFrame:
    """Compute chunk count, mean length, missing embeddings, duplicates and ingest latency per day and source."""
    return chunks.groupBy(
        col("created_at").cast("date").alias("metric_date"), "source_type"
    ).agg(
        count("*").alias("doc_count"),
        avg(length("content")).alias("avg_chunk_size"),
        count_if(size("embedding") == 0).alias("null_embedding_count"),
        (count("*") - count_distinct(sha2("content", 256))).alias("duplicate_count"),
        avg(extract_json_number(col("metadata"), "ingest_ms")).alias("avg_latency_ms"),
    )


def embed_distinct_texts(
    chunks: DataFrame, query_logs: DataFrame, embedder: Embedder
) -> DataFrame:
    """Embed each distinct document text and query text. Queries get the model's instruction prefix."""
    texts_by_kind = {
        "document": chunks.selectExpr("content AS text"),
        "query": query_logs.selectExpr("query_text AS text"),
    }
    model_input = concat(
        when(col("kind") == "query", QUERY_PREFIX).otherwise(""), "text"
    )
    return (
        union_with_label(texts_by_kind, "kind")
        .filter("text <> ''")
        .distinct()
        .select(
            "kind",
            md5("text").alias("text_md5"),
            md5(model_input).alias("input_md5"),
            embedder.embed(model_input).alias("embedding"),
        )
    )
