"""The product vector table: latest rows, embedding input text and refresh planning."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, desc, isnull, md5, sha2, when

from martloom.functions.clock import timestamp_literal
from martloom.functions.vectors import (
    VECTOR_WIDTH,
    cosine_similarity,
    euclidean_distance,
    is_valid_vector,
)
from martloom.operators.combining import union_all
from martloom.operators.embedding import Embedder
from martloom.operators.ranking import latest_by_key
from martloom.operators.sequences import with_ids, with_previous
from martloom.storage.scratch import materialize

# Ordering columns that determine a product's latest row.
VERSION_COLUMNS = ("created_at", "insert_seq")

# Columns concatenated into the embedding input. The short form is used for on-demand embedding.
FULL_TEXT_COLUMNS = ("product_name", "category_1", "category_2", "brand", "description")
SHORT_TEXT_COLUMNS = ("product_name", "description")


def product_text(columns: tuple[str, ...] = FULL_TEXT_COLUMNS) -> Column:
    """Build the text to embed for a conformed product."""
    return concat_ws(" ", *columns)


def current_items(vectors: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row for each product. Pass the required `columns` to prune the rest before the shuffle."""
    if columns:
        vectors = vectors.select(
            *dict.fromkeys(("product_id", *VERSION_COLUMNS, *columns))
        )
    return latest_by_key(vectors, ["product_id"], VERSION_COLUMNS)


def searchable_items(
    vectors: DataFrame, *columns: str, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Return `product_id`, `vector` and `columns` for the current items with a valid embedding."""
    items = current_items(vectors, "embedding", *columns).filter(
        is_valid_vector("embedding", width)
    )
    return items.select("product_id", col("embedding").alias("vector"), *columns)


def build_vector_rows(
    products: DataFrame,
    text: Column,
    embedder: Embedder,
    now: datetime,
    last_seq: int = 0,
) -> DataFrame:
    """Build vector table rows from conformed products, with `insert_seq` starting after `last_seq`."""
    numbered = with_ids(products, "insert_seq", ["product_id"], above=last_seq)
    return numbered.withColumns(
        embedder.columns(text) | {"created_at": timestamp_literal(now)}
    )


def with_model_vectors(
    products: DataFrame, stored_vectors: DataFrame, embedder: Embedder
) -> DataFrame:
    """Return `product_id`, `product_name` and this model's `vector` per product, embedding only on a cache miss."""
    join_keys = ["product_id", "text_md5"]
    model_vectors = stored_vectors.filter(col("model") == embedder.name).select(
        *join_keys, col("embedding").alias("vector")
    )
    hashed_products = products.withColumn("text_md5", md5(product_text()))
    reused_vectors = hashed_products.join(
        model_vectors.dropDuplicates(join_keys), join_keys
    )
    new_vectors = hashed_products.join(
        model_vectors, join_keys, "left_anti"
    ).withColumn("vector", embedder.embed(product_text()))
    return reused_vectors.unionByName(new_vectors).select(
        "product_id", "product_name", "vector"
    )


def plan_vector_refresh(
    products: DataFrame, vectors: DataFrame, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Determine the vector refresh `action` for each product in either table.

    Texts are compared by hash to avoid shuffling descriptions. `insert_seq` comes from the latest vector row.
    """
    text_hash = sha2(product_text(), 256)
    source = products.select(
        "product_id", text_hash.alias("wanted"), md5(product_text()).alias("text_md5")
    )
    target = vectors.withColumns(
        {"stored": text_hash, "usable": is_valid_vector("embedding", width)}
    )
    action = (
        when(isnull("wanted"), "remove")
        .when(isnull("stored"), "new")
        .when(col("wanted") != col("stored"), "changed")
        .when(~col("usable"), "repair")
        .otherwise("keep")
    )
    joined = source.join(
        current_items(target, "stored", "usable"), "product_id", "full"
    )
    return joined.select("product_id", action.alias("action"), "text_md5", "insert_seq")


def compute_embedding_drift(vectors: DataFrame) -> DataFrame:
    """Compute cosine similarity and Euclidean distance between consecutive embeddings of each product."""
    history = with_previous(
        vectors.select("product_id", *VERSION_COLUMNS, "embedding"),
        ["product_id"],
        VERSION_COLUMNS,
        ["insert_seq", "embedding"],
    )
    return history.filter("previous IS NOT NULL").select(
        "insert_seq",
        "product_id",
        col("previous.insert_seq").alias("previous_seq"),
        cosine_similarity("embedding", "previous.embedding").alias("cosine_similarity"),
        euclidean_distance("embedding", "previous.embedding").alias(
            "euclidean_distance"
        ),
    )


def compute_vector_stats(vectors: DataFrame, top_brands: int = 10) -> DataFrame:
    """Return (metric, label, total) rows: four overall counts and item counts by category, top brand and dimension."""
    labels = vectors.selectExpr(
        "product_id",
        *VERSION_COLUMNS,
        "category_1 AS category",
        "brand",
        "string(size(embedding)) AS dimension"
    )
    label_counts = materialize(
        latest_by_key(labels, ["product_id"], VERSION_COLUMNS, count("*").alias("rows"))
        .unpivot("rows", ["category", "brand", "dimension"], "metric", "label")
        .groupBy("metric", "label")
        .agg(count("*").alias("total"), F.sum("rows").alias("rows")),
        "label-counts",
    )
    overall_counts = label_counts.selectExpr(
        "'' AS label",
        "coalesce(sum(rows) FILTER (WHERE metric = 'category'), 0) AS stored_rows",
        "coalesce(sum(total) FILTER (WHERE metric = 'category'), 0) AS products",
        "count_if(metric = 'category') AS categories",
        "count_if(metric = 'brand') AS brands",
    ).unpivot("label", None, "metric", "total")
    brand_counts = (
        label_counts.filter("metric = 'brand'")
        .orderBy(desc("total"), "label")
        .limit(top_brands)
    )
    return union_all(
        [
            label_counts.filter("metric <> 'brand'").drop("rows"),
            brand_counts.selectExpr("'top_brand' AS metric", "label", "total"),
            overall_counts,
        ]
    )
