"""Recommendations by category, brand and price preference, with click and purchase feedback.

All products are ranked for every user without a cross join. A *match key* (the `shelf` column) is a
combination of category, brand and price range, where any of the three may be a null wildcard. Every
product under a key scores at least that key's points for a user whose preferences match it, and ties
are broken by the lowest product id. So only the top N products of each matched key can appear in that
user's recommendations, and an equi-join of users with these top-N lists gives the exact result.
"""

import itertools
import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    format_string,
    inline,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from martloom.functions.clock import timestamp_literal
from martloom.operators.combining import repartition_by_key
from martloom.operators.ranking import top_per_group
from martloom.plans.conform import paid_lines
from martloom.plans.portraits import price_range
from martloom.storage.scratch import materialize

RECOMMENDATION_TTL = timedelta(days=30)

# Each matched preference adds points to the base that every product gets. One point is 0.1 of the score.
BASE_POINTS = 1
MATCH_POINTS = {"category_1": 4, "brand": 3, "price_range": 2}

# User-facing recommendation reasons.
BRAND_AND_CATEGORY_REASON = "您喜欢的品牌「%s」在「%s」类目"
CATEGORY_REASON = "根据您对「%s」的偏好推荐"
BRAND_REASON = "您喜欢的品牌「%s」推荐"
POPULAR_REASON = "热门商品推荐"

# All possible point totals for a match key, in descending order.
_MATCH_OUTCOMES = itertools.product(*((0, weight) for weight in MATCH_POINTS.values()))
SCORE_TIERS = sorted(
    {BASE_POINTS + sum(outcome) for outcome in _MATCH_OUTCOMES}, reverse=True
)

MAX_BROADCAST_SHELVES = 250_000

# Collecting lists per user makes each task sort its matched keys. This many take about 70 MB and do not spill.
PREFERENCE_KEYS_PER_TASK = 500_000


def _explode_match_keys(
    df: DataFrame, attribute_values: dict[str, Column]
) -> DataFrame:
    """Explode each row into one row per match key (`shelf`): every combination of attribute values and null wildcards."""
    for attribute, values in attribute_values.items():
        df = df.withColumn(
            attribute, explode(array_append(values, lit(None).cast("string")))
        )
    return df.withColumn("shelf", struct(*MATCH_POINTS))


def _top_products_per_match_key(products: DataFrame, top_n: int) -> DataFrame:
    """Return each match key's `points` and, in `front`, the ids and names of its first `top_n` products by id."""
    bucketed = products.withColumn("price_range", price_range(col("price")))
    # A wildcard key's top N is a subset of the top N of the fully specified keys it covers, so prune those first.
    pruned = top_per_group(bucketed, list(MATCH_POINTS), ["product_id"], top_n)
    exploded = _explode_match_keys(
        pruned, {attribute: array(attribute) for attribute in MATCH_POINTS}
    )
    points = sum(
        isnotnull(f"shelf.{attribute}").cast("int") * weight
        for attribute, weight in MATCH_POINTS.items()
    )
    return (
        top_per_group(exploded, ["shelf"], ["product_id"], top_n)
        .groupBy("shelf")
        .agg(collect_list(struct("product_id", "product_name")).alias("front"))
        .withColumn("points", points + BASE_POINTS)
    )


def _reason() -> Column:
    category = col("shelf.category_1")
    brand = col("shelf.brand")
    return (
        when(
            category.isNotNull() & brand.isNotNull(),
            format_string(BRAND_AND_CATEGORY_REASON, brand, category),
        )
        .when(category.isNotNull(), format_string(CATEGORY_REASON, category))
        .when(brand.isNotNull(), format_string(BRAND_REASON, brand))
        .otherwise(POPULAR_REASON)
    )


def recommend(portraits: DataFrame, products: DataFrame, top_n: int = 7) -> DataFrame:
    """Return each user's `top_n` products, including past purchases, with a score from 0.1 to 1 and a reason."""
    products_by_key = materialize(
        _top_products_per_match_key(products, top_n), "shelves"
    )
    ids_by_key = products_by_key.selectExpr(
        "shelf", "points", "front.product_id AS ids"
    )
    # Larger lookups use a shuffle join, where Spark splits the partitions skewed by hot keys.
    if products_by_key.count() <= MAX_BROADCAST_SHELVES:
        ids_by_key = broadcast(ids_by_key)

    preferred_values = {
        "category_1": col("prefer_category"),
        "brand": col("prefer_brand"),
        "price_range": array("prefer_price_range"),
    }
    preferences = materialize(
        portraits.select(
            "user_id", "prefer_category", "prefer_brand", "prefer_price_range"
        ),
        "tastes",
    )
    fan_out = math.prod(
        size(values).cast("bigint") + 1 for values in preferred_values.values()
    )
    num_partitions = math.ceil(
        (preferences.agg(F.sum(fan_out)).first()[0] or 0) / PREFERENCE_KEYS_PER_TASK
    )
    # Each user explodes into dozens of match keys. Repartition by user first to avoid shuffling the exploded rows.
    matches = _explode_match_keys(
        repartition_by_key(preferences, "user_id", num_partitions), preferred_values
    ).join(ids_by_key, "shelf")

    def collect_top_ids(points: int) -> Column:
        ids = flatten(collect_list(when(col("points") == points, col("ids"))))
        return F.slice(sort_array(ids), 1, top_n)

    tiers = {f"tier_{points}": points for points in SCORE_TIERS}
    ids_by_tier = matches.groupBy("user_id").agg(
        *(collect_top_ids(points).alias(name) for name, points in tiers.items())
    )
    top_products = ids_by_tier.select(
        "*",
        posexplode(F.slice(array_distinct(concat(*tiers)), 1, top_n)).alias(
            "position", "product_id"
        ),
    )
    product_points = coalesce(
        *(when(array_contains(name, col("product_id")), tiers[name]) for name in tiers)
    )

    product_details = products_by_key.select(
        "points", _reason().alias("recommend_reason"), inline("front")
    )
    return (
        top_products.withColumn("points", product_points)
        .join(product_details, ["product_id", "points"])
        .withColumns(
            {"rank": col("position") + 1, "recommend_score": col("points") / 10}
        )
        .select(
            "user_id",
            "rank",
            "product_id",
            "product_name",
            "recommend_score",
            "recommend_reason",
        )
    )


def with_feedback(
    recommendations: DataFrame,
    events: DataFrame,
    order_lines: DataFrame,
    issued_at: datetime,
) -> DataFrame:
    """Set `is_clicked` and `is_purchased` on the recommendations made at `issued_at`, leaving other rows unchanged."""
    start = timestamp_literal(issued_at)
    end = timestamp_literal(issued_at + RECOMMENDATION_TTL)
    join_keys = ["user_id", "product_id"]
    feedback_sources = {
        "is_clicked": (events.filter("behavior_type = 'click'"), col("behavior_time")),
        "is_purchased": (paid_lines(order_lines), col("order_time")),
    }
    for flag, (source, event_time) in feedback_sources.items():
        interactions = (
            source.filter((event_time >= start) & (event_time < end))
            .select(*join_keys, lit(1).alias("reacted"))
            .distinct()
        )
        flag_value = when(
            col("recommend_time") == start, coalesce("reacted", lit(0))
        ).otherwise(col(flag))
        recommendations = (
            recommendations.join(interactions, join_keys, "left")
            .withColumn(flag, flag_value)
            .drop("reacted")
        )
    return recommendations
