"""Queries that embed products, orders and texts, and maintain the product vector table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from martloom.jobs import maintenance, vectors
from martloom.operators.combining import union_all
from martloom.operators.embedding import DEFAULT_EMBEDDER, Embedder
from martloom.plans import (
    order_semantics,
    product_search,
    product_vectors,
    query_log,
    surveyed_intents,
)
from martloom.plans.product_vectors import SHORT_TEXT_COLUMNS, product_text
from martloom.plans.requests import PRODUCT_SEARCH, VECTORIZE_PRODUCT
from martloom.queries.shop import EXTRACT_TIME, Shop
from martloom.storage import catalog


def vectorize_products(
    spark: SparkSession, source_dir: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Embed the text of every product and write the results to the product vector table."""
    shop = Shop(spark, source_dir)
    vectors.vectorize_all(shop.products, shop.warehouse, shop.now, embedder)
    return shop.stored(catalog.PRODUCT_VECTORS).select(
        "product_id",
        "product_name",
        *product_search.FILTER_COLUMNS,
        product_text().alias("embed_text"),
        "embedding"
    )


def vectorize_requested_products(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Upsert vectors for the requested products and return the table with the action taken on each row."""
    shop = Shop(spark, source_dir, now)
    table = shop.warehouse[catalog.PRODUCT_VECTORS]
    maintenance.adopt(product_vectors.current_items(shop["semantic_product"]), table)
    is_unchanged = col("insert_seq") <= table.greatest("insert_seq")
    vectors.vectorize_requested(
        VECTORIZE_PRODUCT.calls(shop.requests), shop.products, shop.warehouse, now
    )

    existing_ids = (
        shop["semantic_product"]
        .select("product_id", lit(True).alias("known"))
        .distinct()
    )
    action = (
        when(is_unchanged, "kept").when(col("known"), "updated").otherwise("inserted")
    )
    embed_text = when(~is_unchanged, product_text(SHORT_TEXT_COLUMNS))
    return (
        table.read()
        .join(existing_ids, "product_id", "left")
        .withColumns({"action": action, "embed_text": embed_text})
        .select(
            "product_id",
            "action",
            "product_name",
            "price",
            "embed_text",
            "created_at",
            "embedding",
        )
    )


def embed_changed_products(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Refresh product vectors, embedding only new products and those with changed text or invalid vectors."""
    shop = Shop(spark, source_dir, now)
    shop.adopt(catalog.PRODUCT_VECTORS)
    return vectors.vectorize_changed(shop.products, shop.warehouse, now)


def semantic_product_compact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compact the product vector table, keeping the latest row for each product."""
    shop = Shop(spark, source_dir)
    shop.adopt(catalog.PRODUCT_VECTORS)
    return maintenance.compact_product_vectors(shop.warehouse).drop(
        *catalog.EMBEDDING_LINEAGE_COLUMNS
    )


def vector_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the product vector table: totals, products per category, top brands and embedding dimensions."""
    return product_vectors.compute_vector_stats(
        Shop(spark, source_dir)["semantic_product"]
    )


def vector_version_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the embedding drift between consecutive versions of each product's vector."""
    return product_vectors.compute_embedding_drift(
        Shop(spark, source_dir)["semantic_product"]
    )


def ivf_index_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the product IVF index, and return each product's cell and distance to its centroid."""
    shop = Shop(spark, source_dir)
    index = vectors.build_index(shop["semantic_product"], shop.warehouse)
    return index.items.select("product_id", "cell_id", "distance")


def ann_recall_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report product search recall and cost by the number of index cells probed."""
    shop = Shop(spark, source_dir)
    index = vectors.build_index(shop["semantic_product"], shop.warehouse)
    return product_search.evaluate_index_recall(
        PRODUCT_SEARCH.calls(shop.requests), index
    )


def embed_texts(
    spark: SparkSession, source_dir: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Store a vector for every distinct document text and query text."""
    shop = Shop(spark, source_dir)
    vectors.vectorize_texts(
        *shop.open("doc_chunks", "query_logs"), shop.warehouse, embedder
    )
    return shop.stored(catalog.TEXT_VECTORS)


def embedding_cache_replay(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Replay the query log through an embedding cache with a one-hour TTL, counting hits and misses per text."""
    return query_log.simulate_embedding_cache(
        Shop(spark, source_dir)["query_logs"], now
    )


def semantic_order(
    spark: SparkSession, source_dir: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Concatenate each order's product names and store that text with its embedding."""
    shop = Shop(spark, source_dir)
    vectors.vectorize_orders(shop.order_lines, shop.products, shop.warehouse, embedder)
    return shop.stored(catalog.ORDER_VECTORS).drop("intent_label")


def order_intent_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label every order as a daily, gift or promotion purchase, based on its product mix and embedding."""
    shop = Shop(spark, source_dir)
    return order_semantics.label_order_intents(
        shop["ods_order_info"], shop.order_lines, shop.products
    )


def order_intent_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each order's intent from basket, price and date features with a model trained on survey responses."""
    shop = Shop(spark, source_dir)
    orders, survey = shop.open("ods_order_info", "order_intent_survey")
    return surveyed_intents.predict_intents(
        orders, shop.order_lines, shop.products, survey
    )


def order_intent_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate the accuracy of each labelling method and an always-'daily' baseline on held-out survey responses."""
    orders, survey = Shop(spark, source_dir).open(
        "ods_order_info", "order_intent_survey"
    )
    predictions = [
        order_intent_labels(spark, source_dir).selectExpr(
            "label_basis AS method", "order_id", "intent_label"
        ),
        order_intent_model(spark, source_dir).selectExpr(
            "'learned' AS method", "order_id", "intent_label"
        ),
        orders.selectExpr(
            "'always_daily' AS method", "order_id", "'daily' AS intent_label"
        ),
    ]
    return surveyed_intents.evaluate_holdout_accuracy(union_all(predictions), survey)
