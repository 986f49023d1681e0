"""Data profiling of the order fact, for diagnosing empty or sparse rollups."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lit,
    struct,
    when,
)

from martloom.functions.clock import WINDOW_DAYS, window_start
from martloom.functions.measures import label_by_threshold, money_sum
from martloom.plans.conform import IS_PAID

# Age bucket labels, each mapped to its maximum age in days (inclusive).
AGE_LABELS = {"今天": 0, "昨天": 1, "最近7天": 7, "最近30天": 30}
OLDEST_LABEL = "30天前"


def date_range(order_lines: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest order dates and the line count."""
    return order_lines.agg(F.min("order_date"), F.max("order_date"), count("*")).toDF(
        "first", "last", "lines"
    )


def window_coverage(
    order_lines: DataFrame, today: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return one row with the fact's date range and the row counts a refresh of the last `days` would produce."""
    in_window = col("order_date") >= window_start(today, days)
    min_date = F.min("order_date")
    max_date = F.max("order_date")
    user_date_key = when(in_window, struct("user_id", "order_date"))
    product_date_key = when(
        in_window & expr(IS_PAID), struct("product_id", "order_date")
    )
    return order_lines.agg(
        min_date.alias("min_date"),
        max_date.alias("max_date"),
        datediff(max_date, min_date).alias("date_span_days"),
        datediff(lit(today), max_date).alias("days_ago"),
        count("*").alias("total_count"),
        count_if(in_window).alias(f"within_{days}_days"),
        count_distinct(user_date_key).alias("trade_user_rows"),
        count_distinct(product_date_key).alias("product_sale_rows"),
        (count_if(in_window) == 0).alias("window_empty"),
    )


def daily_profile(order_lines: DataFrame, today: date) -> DataFrame:
    """Return each day's line, order and user counts, total amount and age bucket, across all order statuses."""
    per_user = order_lines.groupBy(col("order_date").alias("dt"), "user_id").agg(
        count("*").alias("lines"),
        count_distinct("order_id").alias("orders"),
        F.sum("amount").alias("amount"),
    )
    age_bucket = label_by_threshold(
        lambda days: col("dt") >= window_start(today, days), AGE_LABELS, OLDEST_LABEL
    )
    return per_user.groupBy("dt").agg(
        F.sum("lines").alias("line_count"),
        F.sum("orders").alias("order_count"),
        count("*").alias("user_count"),
        money_sum("amount").alias("total_amount"),
        age_bucket.alias("time_range"),
    )


def status_profile(order_lines: DataFrame) -> DataFrame:
    """Return the line count and total amount for each order status."""
    return order_lines.groupBy("order_status").agg(
        count("*").alias("line_count"), money_sum("amount").alias("total_amount")
    )
