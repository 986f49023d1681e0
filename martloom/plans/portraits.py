"""User profiles: recency, frequency and monetary (RFM) scores, segments and purchase preferences."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    datediff,
    floor,
    isnotnull,
    least,
    lit,
    sort_array,
    when,
)

from martloom.functions.measures import label_by_threshold, to_money, money_sum
from martloom.operators.quantiles import compute_quantiles
from martloom.plans.conform import paid_lines
from martloom.plans.rollups import trade_user_1d
from martloom.sources.schemas import STRINGS
from martloom.storage.scratch import materialize

# One RFM point per 30 days, per 10 orders and per 1000 spent, up to 5 each; weights are in tenths.
RFM_UNITS = {"recency": 30, "frequency": 10, "monetary": 1000}
RFM_WEIGHTS = {"recency": 3, "frequency": 3, "monetary": 4}
MAX_RFM_SCORE = 5

# The minimum RFM score for each customer segment, and the minimum price for each price range.
SEGMENT_THRESHOLDS = {"重要价值客户": 4, "重要发展客户": 3, "一般价值客户": 2}
LOWEST_SEGMENT = "一般发展客户"
PRICE_THRESHOLDS = {"高端": 5000, "中高端": 2000, "中端": 500}
LOWEST_PRICE_RANGE = "大众"

# Quintile scores (1 to 5) at or above this threshold count as high.
HIGH_QUINTILE_THRESHOLD = 3


def price_range(total: Column, count: Column | int = 1) -> Column:
    """Bucket the mean price `total / count` into a price range, without dividing so that nothing is rounded."""
    return label_by_threshold(
        lambda threshold: total >= count * threshold,
        PRICE_THRESHOLDS,
        LOWEST_PRICE_RANGE,
    )


def _order_history(order_lines: DataFrame) -> DataFrame:
    daily_mean = col("total_amount").cast("double") / col("order_count")
    return (
        trade_user_1d(order_lines)
        .groupBy("user_id")
        .agg(
            F.max("dt").alias("last_order_date"),
            F.sum("order_count").alias("frequency"),
            money_sum("total_amount").alias("monetary"),
            avg(daily_mean).alias("avg_order_amount"),
        )
    )


def _with_rfm_scores(order_history: DataFrame, today: date) -> DataFrame:
    def score_metric(metric: str) -> Column:
        # `least` skips nulls, so a null recency falls in the oldest bucket.
        bucket = least(floor(col(metric) / RFM_UNITS[metric]), lit(MAX_RFM_SCORE)).cast(
            "bigint"
        )
        return MAX_RFM_SCORE - bucket if metric == "recency" else bucket

    weighted_sum = sum(
        score_metric(metric) * weight for metric, weight in RFM_WEIGHTS.items()
    )
    rfm_metrics = order_history.fillna(
        0, ["frequency", "avg_order_amount"]
    ).withColumns(
        {
            "recency": datediff(lit(today), "last_order_date"),
            "monetary": to_money("monetary"),
        }
    )
    segment = label_by_threshold(
        lambda threshold: col("rfm_score") >= threshold,
        SEGMENT_THRESHOLDS,
        LOWEST_SEGMENT,
    )
    return rfm_metrics.withColumn("rfm_score", weighted_sum / 10).withColumn(
        "user_type", segment
    )


def with_preferences(
    users: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the categories and brands that each user has paid for, and the range of the mean price paid."""
    preferences = (
        paid_lines(order_lines)
        .join(products.select("product_id", "category_1", "brand"), "product_id")
        .groupBy("user_id")
        .agg(
            sort_array(collect_set("category_1")).alias("prefer_category"),
            sort_array(collect_set("brand")).alias("prefer_brand"),
            price_range(F.sum("price"), F.count("*")).alias("prefer_price_range"),
        )
    )
    empty_array = array().cast(STRINGS)
    return users.join(preferences, "user_id", "left").withColumns(
        {
            "prefer_category": coalesce("prefer_category", empty_array),
            "prefer_brand": coalesce("prefer_brand", empty_array),
            "prefer_price_range": coalesce(
                "prefer_price_range", lit(LOWEST_PRICE_RANGE)
            ),
        }
    )


def user_portrait(
    users: DataFrame, order_lines: DataFrame, products: DataFrame, today: date
) -> DataFrame:
    """Build each user's profile from the full order history: attributes, RFM score, segment and preferences."""
    scored = _with_rfm_scores(
        users.join(_order_history(order_lines), "user_id", "left"), today
    )
    return with_preferences(scored, order_lines, products).selectExpr(
        "user_id",
        "username",
        "gender",
        "age",
        "city",
        "user_level",
        "recency",
        "frequency",
        "monetary",
        "rfm_score",
        "user_type",
        "prefer_category",
        "prefer_brand",
        "prefer_price_range",
        "avg_order_amount",
        "frequency AS total_orders",
        "last_order_date",
    )


def basic_portrait(users: DataFrame, order_lines: DataFrame, today: date) -> DataFrame:
    """Compute each user's RFM score and segment. `last_order_date` defaults to the registration date."""
    order_history = users.join(_order_history(order_lines), "user_id", "left")
    scored = _with_rfm_scores(
        order_history.withColumn(
            "last_order_date", coalesce("last_order_date", "register_date")
        ),
        today,
    )
    return scored.select(
        "user_id",
        *RFM_UNITS,
        "rfm_score",
        "user_type",
        "avg_order_amount",
        "last_order_date"
    )


def summarize_segments(portraits: DataFrame) -> DataFrame:
    """Return the user count, total spend and mean order count for each segment."""
    return portraits.groupBy("user_type").agg(
        F.count("*").alias("user_count"),
        money_sum("monetary").alias("total_monetary"),
        to_money(F.sum("frequency").cast("decimal(20,0)") / F.count("*")).alias(
            "avg_frequency"
        ),
    )


def score_rfm_quintiles(order_lines: DataFrame, today: date) -> DataFrame:
    """Score customers by quintile (1 to 5) on each RFM metric, and assign each to one of eight segments.

    A score is 1 + floor(5 * share of customers who are strictly worse). That is the number of quintile
    cut points that the value exceeds, plus one, so no global ranking is needed.
    """
    order_history = _order_history(order_lines).withColumn(
        "recency", datediff(lit(today), "last_order_date")
    )
    customers = materialize(order_history.select("user_id", *RFM_UNITS), "customers")
    metrics = {
        "r_score": -col("recency"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    cut_points = compute_quantiles(
        customers.unpivot(
            [], [metrics[name].alias(name) for name in metrics], "metric", "value"
        ),
        5,
    )
    scores = {
        name: sum(
            ((metrics[name] > cut).cast("int") for cut in cut_points[name]), lit(1)
        )
        for name in metrics
    }

    is_recent, is_frequent, is_high_value = (
        col(name) >= HIGH_QUINTILE_THRESHOLD for name in metrics
    )
    value_tier = when(is_high_value, "重要").otherwise("一般")
    lifecycle_stage = (
        when(is_recent & is_frequent, "价值")
        .when(is_recent, "发展")
        .when(is_frequent, "保持")
        .otherwise("挽留")
    )
    return customers.withColumns(scores).withColumn(
        "segment", concat(value_tier, lifecycle_stage, lit("客户"))
    )


def look_up(requests: DataFrame, portraits: DataFrame) -> DataFrame:
    """Return one row per request with a `found` flag and, if the user exists, the main profile columns."""
    return requests.join(
        portraits.withColumn("known", lit(True)), "user_id", "left"
    ).select(
        "request_id",
        "user_id",
        isnotnull("known").alias("found"),
        "username",
        "rfm_score",
        "user_type",
        "prefer_category",
        "prefer_brand",
        "prefer_price_range",
        "recency",
        "total_orders",
        "monetary",
    )
