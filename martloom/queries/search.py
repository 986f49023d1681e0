"""Product search, document search and similar-product recommendations."""

from pyspark.sql import DataFrame, SparkSession

from martloom.jobs import search, vectors
from martloom.operators.combining import union_with_label
from martloom.operators.embedding import DEFAULT_EMBEDDER, Embedder
from martloom.plans import document_search as document_plans
from martloom.plans import product_search as product_plans
from martloom.plans import query_log
from martloom.plans.requests import DOCUMENT_SEARCH, PRODUCT_SEARCH
from martloom.queries.shop import Shop
from martloom.session import run_concurrently
from martloom.storage import catalog

# With only 64 dimensions, noise would outweigh the signal from a one- or two-word query.
TEXT_SEARCH_EMBEDDER = Embedder(width=256)


def product_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run each product search in its requested mode: vector, keyword or hybrid."""
    shop = Shop(spark, source_dir)
    return search.search_products(
        shop.requests, shop["semantic_product"], shop.output
    ).drop("description")


def product_text_search(
    spark: SparkSession, source_dir: str, embedder: Embedder = TEXT_SEARCH_EMBEDDER
) -> DataFrame:
    """Embed products and queries with the same model, caching query embeddings, then search as in `product_search`."""
    shop = Shop(spark, source_dir)
    warehouse = shop.warehouse
    _, requests = run_concurrently(
        spark,
        lambda: vectors.vectorize_all(shop.products, warehouse, shop.now, embedder),
        lambda: search.embed_requests(
            PRODUCT_SEARCH.calls(shop.requests), warehouse, shop.now, embedder
        ),
    )
    results = search.search_products(
        requests, shop.stored(catalog.PRODUCT_VECTORS), shop.output, embedder.width
    )
    return results.drop("description")


def product_vector_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each request's top products by cosine similarity, applying its category, brand and price filters."""
    shop = Shop(spark, source_dir)
    return product_plans.search_by_vector(
        PRODUCT_SEARCH.valid(shop.requests), shop["semantic_product"]
    )


def product_dot_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 products in the unfiltered catalogue by dot product with each query vector."""
    shop = Shop(spark, source_dir)
    return product_plans.search_by_dot_product(
        PRODUCT_SEARCH.calls(shop.requests), shop["semantic_product"]
    )


def product_keyword_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each request, return products whose name or description contains the full query text."""
    shop = Shop(spark, source_dir)
    return product_plans.search_by_keyword(
        PRODUCT_SEARCH.valid(shop.requests), shop["semantic_product"]
    )


def product_word_match_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products for each request by the number of matching query terms."""
    shop = Shop(spark, source_dir)
    return product_plans.search_by_terms(
        PRODUCT_SEARCH.valid(shop.requests), shop["semantic_product"]
    )


def product_hybrid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combine each request's vector and keyword results using weighted reciprocal rank fusion."""
    shop = Shop(spark, source_dir)
    return product_plans.hybrid(
        PRODUCT_SEARCH.valid(shop.requests), shop["semantic_product"]
    )


def product_threshold_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each request's most similar in-stock products above a similarity threshold."""
    shop = Shop(spark, source_dir)
    return product_plans.search_in_stock(
        PRODUCT_SEARCH.valid(shop.requests), shop["semantic_product"], shop.products
    )


def personalised_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a vector search that boosts categories the requesting user has purchased from."""
    shop = Shop(spark, source_dir)
    requests = PRODUCT_SEARCH.valid(shop.requests)
    return product_plans.search_personalised(
        requests, shop["semantic_product"], shop.preferences_of(requests)
    )


def product_ann_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and save the approximate nearest neighbour (ANN) product index, then run the filtered searches on it."""
    shop = Shop(spark, source_dir)
    vectors.build_index(shop["semantic_product"], shop.warehouse)
    return product_plans.search_by_index(
        PRODUCT_SEARCH.valid(shop.requests), vectors.load_index(shop.warehouse)
    )


def item_recommend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the products most similar to each requested product, optionally excluding its own category."""
    shop = Shop(spark, source_dir)
    return search.find_similar_products(
        shop.requests, shop["semantic_product"], shop.output
    )


def item_recommend_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the five nearest neighbours of every product, including products with no sales."""
    shop = Shop(spark, source_dir)
    vectors.store_neighbours(shop["semantic_product"], shop.warehouse)
    return shop.stored(catalog.PRODUCT_NEIGHBOURS)


def document_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run and log the document searches, ranking by cosine similarity with source, tag, date and author filters."""
    shop = Shop(spark, source_dir)
    results = search.search_documents(
        shop.requests, shop["doc_chunks"], shop.warehouse, shop.output
    )
    return results.drop(*search.CHUNK_TEXT_COLUMNS)


def document_text_search(
    spark: SparkSession, source_dir: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Embed document chunks and queries with the same model, caching query embeddings, then run and log searches."""
    shop = Shop(spark, source_dir)
    results = search.search_documents_by_text(
        shop.requests, shop["doc_chunks"], shop.warehouse, shop.output, embedder
    )
    chunk_columns = [
        "insert_seq",
        "doc_id",
        "chunk_id",
        "title",
        "content",
        "author",
        "tags",
        "created_at",
    ]
    return results.select(
        "request_id",
        "rank",
        *chunk_columns,
        "similarity_score",
        "cache_hit",
        "query_embedding"
    )


def document_model_rerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retrieve `2 * top_k` candidate chunks per request, rerank them by their text and keep the best `top_k`."""
    shop = Shop(spark, source_dir)
    requests = DOCUMENT_SEARCH.valid(shop.requests)
    return document_plans.search_and_rerank(
        requests, shop["doc_chunks"], document_plans.wording_reranker, always=True
    )


def document_rerank_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate similarity-only and reranked document search results against human relevance judgements."""
    shop = Shop(spark, source_dir)
    rankings = {
        "similarity": document_plans.search_by_similarity(
            DOCUMENT_SEARCH.valid(shop.requests), shop["doc_chunks"]
        ),
        "reranked": document_model_rerank(spark, source_dir),
    }
    metrics = {
        name: document_plans.evaluate_ranking(df, shop["search_judgements"])
        for name, df in rankings.items()
    }
    return union_with_label(metrics, "ranking")


def query_log_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the document searches and return the rows appended to the existing query log."""
    shop = Shop(spark, source_dir)
    shop.adopt(catalog.QUERY_LOG)
    search.search_documents(
        shop.requests, shop["doc_chunks"], shop.warehouse, shop.output
    )
    query_ids = DOCUMENT_SEARCH.calls(shop.requests).select(
        "request_id", query_log.query_id()
    )
    log_entries = shop.stored(catalog.QUERY_LOG).drop("query_vector")
    return query_ids.join(log_entries, "query_id").select(
        "request_id", *log_entries.columns
    )


def query_log_ann_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay every logged search against the current document store."""
    return query_log.replay_searches(
        *Shop(spark, source_dir).open("query_logs", "doc_chunks")
    )
