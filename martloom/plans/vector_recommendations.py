"""Item-to-item and user-to-item recommendations based on vector similarity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    desc,
    format_string,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from martloom.functions.vectors import VECTOR_WIDTH, is_valid_vector, vector_sum
from martloom.operators.combining import filter_by_keys
from martloom.operators.embedding import Embedder
from martloom.operators.matching import SearchSpec, top_matches
from martloom.operators.neighbours import (
    DEFAULT_ANN_CONFIG,
    AnnConfig,
    nearest_neighbours,
    nearest_unseen,
)
from martloom.operators.ranking import top_per_group
from martloom.operators.scoring import cosine, differs, filtered_scorer
from martloom.plans.conform import paid_lines
from martloom.plans.preference_recommendations import POPULAR_REASON
from martloom.plans.product_vectors import searchable_items, with_model_vectors
from martloom.plans.revenue import popular_products
from martloom.storage.scratch import materialize, materialize_all

# Profile text template listing a user's top categories and brands, and the user-facing recommendation reason.
PROFILE_TEMPLATE = "喜欢购买 %s 类商品，偏好品牌 %s"
MAX_PROFILE_VALUES = 3
PROFILE_REASON = "基于用户画像的向量推荐"


def find_similar_for_requests(
    requests: DataFrame, vectors: DataFrame, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Return the products most similar to each valid request's seed product, excluding the seed itself.

    If `exclude_same_category` is set, products that share both category levels with the seed are also excluded.
    """
    items = searchable_items(
        vectors, "product_name", "category_1", "category_2", width=width
    ).select(
        "product_id",
        "vector",
        "product_name",
        to_json(array("category_1", "category_2")).alias("category"),
    )
    seeds = searchable_items(
        filter_by_keys(vectors, requests, "product_id"),
        "category_1",
        "category_2",
        width=width,
    )
    excluded_category = when(
        col("exclude_same_category"), to_json(array("category_1", "category_2"))
    )
    queries = requests.join(seeds, "product_id").select(
        "request_id",
        col("top_k").alias("depth"),
        "product_id",
        "vector",
        excluded_category.alias("category"),
    )
    scorer = filtered_scorer(cosine, differs("product_id"), differs("category"))
    matches = top_matches(
        queries,
        items,
        SearchSpec(scorer, "request_id", "product_id", ("product_name",)),
    )
    return matches.join(
        requests.selectExpr("request_id", "product_id AS seed_product_id"), "request_id"
    ).selectExpr(
        "request_id",
        "rank",
        "seed_product_id",
        "product_id",
        "product_name",
        "score AS similarity_score",
    )


def find_similar_for_all_products(
    vectors: DataFrame,
    top_k: int = 5,
    accuracy: AnnConfig = DEFAULT_ANN_CONFIG,
    width: int = VECTOR_WIDTH,
) -> DataFrame:
    """Return the `top_k` approximate nearest neighbours of each product with a valid vector, excluding itself."""
    items = searchable_items(vectors, width=width)
    # Fetch one extra neighbour because each product matches itself.
    seeds = items.withColumn("depth", lit(top_k + 1))
    candidates = items.withColumnRenamed("product_id", "similar_product_id")
    hits = nearest_neighbours(
        seeds, candidates, "product_id", "similar_product_id", top_k + 1, accuracy
    )
    top_hits = top_per_group(
        hits.filter("product_id <> similar_product_id"),
        ["product_id"],
        [desc("score"), "similar_product_id"],
        top_k,
    )
    return top_hits.selectExpr(
        "product_id", "rank", "similar_product_id", "score AS similarity_score"
    )


def _distinct_purchases(order_lines: DataFrame) -> DataFrame:
    return paid_lines(order_lines).select("user_id", "product_id").distinct()


def _purchase_centroids(
    purchases: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Sum the vectors of each user's purchased items; the sum gives the same cosine similarity as the mean."""
    sums = (
        purchases.join(items, "product_id")
        .groupBy("user_id")
        .agg(vector_sum("vector", width).alias("vector"))
    )
    return sums.filter(is_valid_vector("vector", width))


def _recommend_unpurchased(
    users: DataFrame,
    items: DataFrame,
    purchases: DataFrame,
    top_k: int,
    accuracy: AnnConfig | None,
) -> DataFrame:
    key_columns = ["user_id", "product_id"]
    if accuracy:
        matches = nearest_unseen(
            users, items, purchases.select(*key_columns), *key_columns, top_k, accuracy
        )
    else:
        spec = SearchSpec(cosine, *key_columns, carry=("product_name",))
        matches = top_matches(
            users.withColumn("depth", lit(top_k)),
            items,
            spec,
            purchases.select(*key_columns),
        )
    recommendations = matches.selectExpr(
        "user_id", "rank", "product_id", "product_name", "score AS recommend_score"
    )
    return recommendations.withColumn("recommend_reason", lit(PROFILE_REASON))


def recommend_for_requests(
    requests: DataFrame,
    order_lines: DataFrame,
    vectors: DataFrame,
    top_k: int = 10,
    width: int = VECTOR_WIDTH,
) -> DataFrame:
    """For each request, return the unpurchased products nearest to the user's purchase centroid."""
    items, purchases = materialize_all(
        items=searchable_items(vectors, width=width),
        purchases=_distinct_purchases(filter_by_keys(order_lines, requests, "user_id")),
    )
    requesters = requests.select("request_id", "user_id")
    queries = requesters.join(
        _purchase_centroids(purchases, items, width), "user_id"
    ).withColumn("depth", lit(top_k))
    spec = SearchSpec(cosine, "request_id", "product_id")
    matches = top_matches(
        queries, items, spec, excluded=requesters.join(purchases, "user_id")
    )
    return matches.join(requesters, "request_id").selectExpr(
        "request_id", "rank", "user_id", "product_id", "score AS recommend_score"
    )


def recommend_for_all_buyers(
    order_lines: DataFrame,
    vectors: DataFrame,
    top_k: int = 10,
    accuracy: AnnConfig = DEFAULT_ANN_CONFIG,
    width: int = VECTOR_WIDTH,
) -> DataFrame:
    """Recommend unpurchased products near each buyer's purchase centroid, using approximate search."""
    items, purchases = materialize_all(
        items=searchable_items(vectors, "product_name", width=width),
        purchases=_distinct_purchases(order_lines),
    )
    centroids = _purchase_centroids(purchases, items, width)
    return _recommend_unpurchased(centroids, items, purchases, top_k, accuracy)


def build_profile_texts(purchases: DataFrame) -> DataFrame:
    """Build each user's profile text from their top categories and brands by number of products purchased."""
    counts = (
        purchases.unpivot("user_id", ["category_1", "brand"], "attribute", "value")
        .groupBy("user_id", "attribute", "value")
        .count()
    )
    # Rank empty strings last and drop them during aggregation, so users with no other values still get a profile.
    sort_order = [col("value") == "", desc("count"), "value"]
    top_values = top_per_group(
        counts, ["user_id", "attribute"], sort_order, MAX_PROFILE_VALUES
    )

    def concat_values(attribute: str):
        ranked_value = when(
            (col("attribute") == attribute) & (col("value") != ""),
            struct("rank", "value"),
        )
        return array_join(sort_array(collect_list(ranked_value))["value"], ", ")

    profile_text = format_string(
        PROFILE_TEMPLATE, concat_values("category_1"), concat_values("brand")
    )
    return top_values.groupBy("user_id").agg(profile_text.alias("profile_text"))


def recommend_from_profiles(
    users: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    vectors: DataFrame,
    embedder: Embedder,
    top_k: int = 10,
    accuracy: AnnConfig | None = DEFAULT_ANN_CONFIG,
) -> DataFrame:
    """Recommend unpurchased products whose text embeddings are similar to each user's profile embedding.

    Both embeddings must come from the same model, so products with no vector from that model in `vectors` are
    embedded here. If `accuracy` is None, the search is exact and builds no index, which suits a small set of users.
    Users with no purchases fall back to the best sellers.
    """
    enriched = _distinct_purchases(order_lines).join(
        products.select("product_id", "category_1", "brand"), "product_id"
    )
    purchases, items, popular = materialize_all(
        purchases=filter_by_keys(enriched, users, "user_id"),
        items=with_model_vectors(products, vectors, embedder),
        popular=popular_products(order_lines, products, top_k),
    )
    profiles = materialize(build_profile_texts(purchases), "profiles")
    queries = profiles.select("user_id", embedder.embed("profile_text").alias("vector"))
    personalized = _recommend_unpurchased(
        queries, items, purchases, top_k, accuracy
    ).join(profiles, "user_id")
    best_sellers = popular.agg(
        collect_list(struct("rank", "product_id", "product_name"))
    ).scalar()
    fallback = (
        users.join(profiles, "user_id", "left_anti")
        .select("user_id", best_sellers.alias("best_sellers"))
        .select(
            "user_id",
            inline("best_sellers"),
            lit(POPULAR_REASON).alias("recommend_reason"),
        )
    )
    return personalized.unionByName(fallback, allowMissingColumns=True)
