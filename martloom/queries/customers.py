"""User portrait (profile), segmentation and recommendation queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martloom.jobs import lookups, maintenance, recommend, refresh
from martloom.operators.combining import filter_by_keys
from martloom.plans import portraits, preference_recommendations, vector_recommendations
from martloom.plans.requests import GET_PORTRAIT, USER_RECOMMEND
from martloom.queries.shop import EXTRACT_TIME, Shop
from martloom.session import run_concurrently
from martloom.storage import catalog


def user_portrait(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return each user's RFM score, segment, and preferred categories, brands and price range."""
    return Shop(spark, source_dir, now).portraits


def user_portrait_basic(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return each user's RFM score and segment, measuring recency from registration for users with no orders."""
    shop = Shop(spark, source_dir, now)
    return portraits.basic_portrait(shop.users, shop.order_lines, shop.today)


def user_segments(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Aggregate user count, spend and order frequency by customer segment."""
    return portraits.summarize_segments(user_portrait_basic(spark, source_dir, now))


def user_rfm_quantiles(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Score customers by recency, frequency and monetary quintiles, and assign each to one of eight segments."""
    shop = Shop(spark, source_dir, now)
    return portraits.score_rfm_quintiles(shop.order_lines, shop.today)


def portrait_lookup(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute portraits for the requested users, using only their orders."""
    shop = Shop(spark, source_dir, now)
    requests = GET_PORTRAIT.calls(shop.requests)
    users, order_lines = (
        filter_by_keys(df, requests, "user_id") for df in (shop.users, shop.order_lines)
    )
    return portraits.look_up(
        requests, portraits.user_portrait(users, order_lines, shop.products, shop.today)
    )


def portrait_json_export(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Export the portraits as JSON Lines and return the main columns read back from the export."""
    shop = Shop(spark, source_dir, now)
    exported = maintenance.export_json(shop.portraits, shop.output)
    scores = ["recency", "monetary", "rfm_score", "user_type"]
    return exported.select(
        "user_id",
        "username",
        "city",
        *scores,
        "prefer_category",
        "prefer_brand",
        "last_order_date"
    )


def product_recommend(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Write seven recommendations per user based on category, brand and price preferences, each with a reason."""
    shop = Shop(spark, source_dir, now)
    preferences = portraits.with_preferences(
        shop.users, shop.order_lines, shop.products
    )
    recommend.recommend_by_preference(preferences, shop.products, shop.warehouse, now)
    return shop.stored(catalog.PREFERENCE_RECOMMENDATIONS).select(
        "user_id",
        "rank",
        "product_id",
        "product_name",
        "recommend_score",
        "recommend_reason",
    )


def recommendation_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute preference-based recommendations for the requested users, using only their orders."""
    shop = Shop(spark, source_dir)
    requests = USER_RECOMMEND.calls(shop.requests).select("request_id", "user_id")
    recommendations = preference_recommendations.recommend(
        shop.preferences_of(requests), shop.products
    )
    return requests.join(recommendations, "user_id").select(
        "request_id", *recommendations.columns
    )


def warehouse_lookups(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Write portraits, recommendations, documents and vectors, then serve lookup requests from those tables.

    Return the status and result count of each request.
    """
    shop = Shop(spark, source_dir, now)

    def store_user_marts() -> None:
        refresh.store_portraits(shop.portraits, shop.warehouse, now)
        recommend.recommend_by_preference(
            shop.stored(catalog.USER_PORTRAIT), shop.products, shop.warehouse, now
        )

    shop.adopt(catalog.DOCUMENT_STORE)
    run_concurrently(
        spark, store_user_marts, lambda: shop.adopt(catalog.PRODUCT_VECTORS)
    )
    return lookups.answer_lookups(shop.requests, shop.warehouse, shop.output)


def recommend_feedback(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Backtest recommendations as of 30 days ago and flag those clicked or purchased during their validity period."""
    shop = Shop(spark, source_dir, now)
    recommend.backtest(
        shop.users,
        shop.order_lines,
        shop.products,
        shop.events,
        shop.warehouse,
        shop.today,
    )
    return shop.stored(catalog.PREFERENCE_RECOMMENDATIONS).select(
        "user_id", "product_id", "rank", "recommend_score", "is_clicked", "is_purchased"
    )


def user_vector_recommend(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Write ten recommendations per user from their profile embedding, or best sellers if they have no profile."""
    shop = Shop(spark, source_dir, now)
    recommend.recommend_by_profile(
        shop.users, shop.order_lines, shop.products, shop.warehouse, now
    )
    return shop.stored(catalog.PROFILE_RECOMMENDATIONS).select(
        "user_id",
        "rank",
        "product_id",
        "recommend_score",
        "profile_text",
        "recommend_reason",
    )


def user_centroid_recommend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten unpurchased products nearest to each requested user's purchase centroid, using exact search."""
    shop = Shop(spark, source_dir)
    requests = USER_RECOMMEND.calls(shop.requests)
    return vector_recommendations.recommend_for_requests(
        requests, shop.order_lines, shop["semantic_product"]
    )


def user_centroid_recommend_all(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Write ten recommendations per buyer from the unpurchased products near their purchase centroid."""
    shop = Shop(spark, source_dir, now)
    recommend.recommend_by_purchases(
        shop.order_lines, shop["semantic_product"], shop.warehouse, now
    )
    return shop.stored(catalog.CENTROID_RECOMMENDATIONS).select(
        "user_id", "rank", "product_id", "recommend_score"
    )
