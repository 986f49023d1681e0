"""The detail layer: source tables conformed into dimensions and facts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from martloom.functions.measures import AMOUNT_TYPE, PRICE_TYPE, to_money
from martloom.functions.text import null_to_empty, sql_list
from martloom.operators.screening import filter_valid_rows, filter_rejected_rows
from martloom.sources.schemas import BEHAVIOR_TYPES, ORDER_STATUSES, PAID_STATUSES

ORPHAN_REASON = "unknown_order"

LINE_RULES = {
    ORPHAN_REASON: "user_id IS NOT NULL",
    "missing_order_time": "order_time IS NOT NULL",
    "invalid_order_status": f"order_status IN {sql_list(ORDER_STATUSES)}",
    "missing_price": "price IS NOT NULL",
    "invalid_quantity": "quantity >= 0",
}

EVENT_RULES = {
    "missing_behavior_time": "behavior_time IS NOT NULL",
    "invalid_behavior_type": f"behavior_type IN {sql_list(BEHAVIOR_TYPES)}",
}

IS_PAID = f"order_status IN {sql_list(PAID_STATUSES)}"


def dim_user(users: DataFrame, update_time: Column) -> DataFrame:
    """Build the user dimension: one row per source user, with defaults for null and invalid values."""
    return users.select(
        "user_id",
        "username",
        expr("IF(gender IN ('M', 'F'), gender, 'U') AS gender"),
        expr("IF(age BETWEEN 0 AND 255, age, 0) AS age"),
        null_to_empty("city"),
        expr("date(register_time) AS register_date"),
        expr("coalesce(user_level, 1) AS user_level"),
        lit(1).alias("is_active"),
        update_time.alias("update_time"),
    )


def dim_product(products: DataFrame, update_time: Column) -> DataFrame:
    """Build the product dimension: one row per source product, with defaults for null and invalid values."""
    return products.select(
        "product_id",
        "product_name",
        null_to_empty("category_1"),
        null_to_empty("category_2"),
        null_to_empty("brand"),
        to_money("price", PRICE_TYPE).alias("price"),
        greatest("stock", lit(0)).alias("stock"),
        null_to_empty("description"),
        update_time.alias("update_time"),
    )


def fact_order_detail(
    lines: DataFrame, orders: DataFrame, now: datetime, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Build the order fact: one row per valid line, with its order's attributes and any source columns in `keep`."""
    return filter_valid_rows(lines.join(orders, "order_id"), LINE_RULES).selectExpr(
        "id AS order_detail_id",
        "order_id",
        "user_id",
        "product_id",
        "quantity",
        "price",
        f"CAST(quantity * price AS {AMOUNT_TYPE}) AS amount",
        "order_status",
        "coalesce(payment_type, '') AS payment_type",
        "date(order_time) AS order_date",
        "order_time",
        "coalesce(payment_time, order_time) AS payment_time",
        f"TIMESTAMP_NTZ '{now.isoformat()}' AS etl_time",
        "'mysql_cdc' AS data_source",
        *keep,
    )


def rejected_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the source lines rejected by `fact_order_detail`, each with its rejection `reason`."""
    return filter_rejected_rows(
        lines.join(orders, "order_id", "left"), LINE_RULES
    ).select(*lines.columns, "reason")


def paid_lines(order_lines: DataFrame) -> DataFrame:
    """Filter the order fact to the rows that count as revenue."""
    return order_lines.filter(IS_PAID)


def fact_user_behavior(events: DataFrame, now: datetime) -> DataFrame:
    """Build the user behavior fact: one row per valid event. Supports batch and streaming input."""
    return filter_valid_rows(events, EVENT_RULES).selectExpr(
        "id",
        "user_id",
        "product_id",
        "behavior_type",
        "date(behavior_time) AS behavior_date",
        "behavior_time",
        "coalesce(source, 'web') AS source",
        f"TIMESTAMP_NTZ '{now.isoformat()}' AS etl_time",
    )


def rejected_events(events: DataFrame) -> DataFrame:
    """Return the source events rejected by `fact_user_behavior`, each with its rejection `reason`."""
    return filter_rejected_rows(events, EVENT_RULES)


def dim_date(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Build the date dimension: one row per day, covering full years from the first to the last order or event."""
    timestamps = orders.select(col("order_time").alias("time")).union(
        events.select("behavior_time")
    )
    bounds = timestamps.agg(F.min("time").alias("first"), F.max("time").alias("last"))
    dates = bounds.selectExpr(
        "explode(sequence(make_date(year(first), 1, 1), make_date(year(last), 12, 31))) AS date_id"
    )
    return dates.selectExpr(
        "date_id",
        "year(date_id) AS year",
        "quarter(date_id) AS quarter",
        "month(date_id) AS month",
        "day(date_id) AS day",
        "weekofyear(date_id) AS week",
        "weekday(date_id) + 1 AS weekday",
        "int(weekday(date_id) >= 5) AS is_weekend",
        "0 AS is_holiday",
    )
