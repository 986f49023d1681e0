"""The summary layer: daily rollups of the order line and event fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from martloom.functions.measures import PRICE_TYPE, to_money, money_sum
from martloom.plans.conform import IS_PAID, paid_lines

# User event types that are counted per product.
INTEREST_TYPES = ("view", "cart", "favorite")


def trade_user_1d(order_lines: DataFrame) -> DataFrame:
    """Aggregate by user and day: orders and products of any status; count, amount and mean price of paid lines."""
    is_paid = expr(IS_PAID)
    mean_price = try_divide(F.sum(when(is_paid, col("price"))), count_if(is_paid))
    return order_lines.groupBy("user_id", col("order_date").alias("dt")).agg(
        count_distinct("order_id").alias("order_count"),
        count_if(is_paid).alias("payment_count"),
        money_sum(when(is_paid, col("amount"))).alias("total_amount"),
        count_distinct("product_id").alias("product_count"),
        to_money(mean_price, PRICE_TYPE).alias("avg_price"),
    )


def product_sale_1d(order_lines: DataFrame) -> DataFrame:
    """Aggregate paid orders, units sold and revenue by product and day."""
    return (
        paid_lines(order_lines)
        .groupBy("product_id", col("order_date").alias("dt"))
        .agg(
            count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("sale_count"),
            money_sum("amount").alias("sale_amount"),
        )
    )


def product_interest_1d(events: DataFrame) -> DataFrame:
    """Count view, cart and favourite events for each product and day with any event."""
    return events.groupBy("product_id", col("behavior_date").alias("dt")).agg(
        *(
            count_if(col("behavior_type") == event_type).alias(f"{event_type}_count")
            for event_type in INTEREST_TYPES
        )
    )


def _fill_nulls_with_zero(df: DataFrame, keys: list[str]) -> list[Column]:
    return [
        coalesce(name, lit(0)).cast(dtype).alias(name)
        for name, dtype in df.dtypes
        if name not in keys
    ]


def product_sale_full_1d(sales: DataFrame, interest: DataFrame) -> DataFrame:
    """Full outer join daily sales with daily interest, filling missing metrics with zero."""
    join_keys = ["product_id", "dt"]
    joined = sales.join(interest, join_keys, "full")
    return joined.select(*join_keys, *_fill_nulls_with_zero(joined, join_keys))


def conversion_rates(sales_and_interest: DataFrame) -> DataFrame:
    """Compute view-to-cart and view-to-order rates per product over all input days, or null if it has no views."""
    totals = sales_and_interest.groupBy("product_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("view_count", "cart_count", "order_count")
        )
    )
    return totals.withColumns(
        {
            "cart_rate": try_divide("cart_count", "view_count"),
            "order_rate": try_divide("order_count", "view_count"),
        }
    )


def gmv_1d(paid_order_lines: DataFrame) -> DataFrame:
    """Compute daily revenue, distinct orders and distinct buyers from paid lines or their per-order totals."""
    # Each order has one buyer, so order counts are additive across buyers. This avoids the Expand step that two
    # distinct counts would require.
    buyer_totals = paid_order_lines.groupBy(
        col("order_date").alias("dt"), "user_id"
    ).agg(F.sum("amount").alias("amount"), count_distinct("order_id").alias("orders"))
    return buyer_totals.groupBy("dt").agg(
        money_sum("amount").alias("gmv"),
        F.sum("orders").alias("order_count"),
        count("*").alias("user_count"),
    )
