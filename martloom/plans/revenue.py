"""Revenue dashboards and best-seller reports, built from the daily rollups where possible."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    expr,
    first,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from martloom.functions.clock import window_start
from martloom.functions.measures import (
    estimate_distinct,
    growth_percent,
    to_money,
    money_sum,
)
from martloom.operators.combining import union_with_label
from martloom.operators.ranking import top_rows
from martloom.plans.conform import IS_PAID, paid_lines

TREND_DAYS = 7


def _gmv_growth(lag_rows: int) -> Column:
    # An unpartitioned window is safe here because the input has only one row per day.
    return growth_percent(col("gmv"), lag("gmv", lag_rows).over(Window.orderBy("dt")))


def gmv_dashboard(trade: DataFrame) -> DataFrame:
    """Aggregate `trade_user_1d` into daily totals, with GMV growth at lags of seven rows and one row.

    The growth columns are named `gmv_yoy` and `gmv_mom` for dashboard compatibility. A day without orders has
    no row and shifts both lags; use `calendar_growth` to compare calendar dates.
    """
    totals = trade.groupBy("dt").agg(
        money_sum("total_amount").alias("gmv"),
        F.sum("order_count").alias("order_count"),
        count("*").alias("user_count"),
        F.sum("product_count").alias("product_count"),
    )
    return totals.withColumns({"gmv_yoy": _gmv_growth(7), "gmv_mom": _gmv_growth(1)})


def gmv_estimates(order_lines: DataFrame) -> DataFrame:
    """Compute daily dashboard totals from the fact table. User counts are approximate to avoid a per-user rollup."""
    return order_lines.groupBy(col("order_date").alias("dt")).agg(
        money_sum(when(expr(IS_PAID), col("amount"))).alias("gmv"),
        count_distinct("order_id").alias("order_count"),
        estimate_distinct("user_id").alias("user_count"),
        count_distinct("user_id", "product_id").alias("product_count"),
    )


def gmv_trend(dashboard: DataFrame, today: date, days: int = TREND_DAYS) -> DataFrame:
    """Return the last `days` days of the dashboard with the average order value."""
    return dashboard.filter(col("dt") >= window_start(today, days)).select(
        "dt",
        "gmv",
        "order_count",
        "user_count",
        to_money(try_divide("gmv", "order_count")).alias("avg_order_amount"),
    )


def calendar_growth(order_lines: DataFrame) -> DataFrame:
    """Compute revenue for every calendar day, with day-over-day, week-over-week and year-over-year growth."""
    daily_revenue = (
        paid_lines(order_lines)
        .groupBy("order_date")
        .agg(F.sum("amount").alias("amount"))
    )
    gap_end_date = date_sub(lead("order_date").over(Window.orderBy("order_date")), 1)
    gap_filled = (
        daily_revenue.withColumn("until", coalesce(gap_end_date, "order_date"))
        .withColumn("dt", explode(sequence("order_date", "until")))
        .select(
            "dt",
            to_money(when(col("dt") == col("order_date"), col("amount"))).alias("gmv"),
        )
    )
    days_in_year = datediff("dt", add_months("dt", -12))
    return gap_filled.withColumns(
        {
            "growth_day": _gmv_growth(1),
            "growth_week": _gmv_growth(7),
            "growth_year": when(days_in_year == 366, _gmv_growth(366)).otherwise(
                _gmv_growth(365)
            ),
        }
    )


def top_dimensions(
    sales: DataFrame, trade: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the top category, brand and buyer city by revenue for each day with sales, or '' if there is none."""
    product_revenue = sales.join(products, "product_id", "left").unpivot(
        ["dt", col("sale_amount").alias("amount")],
        [col("category_1").alias("category"), "brand"],
        "dimension",
        "value",
    )
    buyer_revenue = (
        trade.filter("payment_count > 0")
        .join(users, "user_id")
        .selectExpr(
            "dt", "total_amount AS amount", "'city' AS dimension", "city AS value"
        )
    )
    totals = (
        product_revenue.unionByName(buyer_revenue)
        .groupBy("dt", "dimension", "value")
        .agg(F.sum("amount").alias("amount"))
    )

    def top_value(dimension: str) -> Column:
        is_candidate = (col("dimension") == dimension) & (col("value") != "")
        best_value = min_by(
            "value", when(is_candidate, struct(-col("amount"), "value"))
        )
        return coalesce(best_value, lit("")).alias(f"top_{dimension}")

    return totals.groupBy("dt").agg(*map(top_value, ("category", "brand", "city")))


def top_products(sales: DataFrame, products: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the best sellers in `product_sale_1d`. Products relisted under a new id are aggregated together."""
    measures = {
        "total_sales": "sale_amount",
        "total_count": "sale_count",
        "order_count": "order_count",
    }
    group_columns = ["product_name", "brand", "category_1"]
    totals = (
        sales.groupBy("product_id")
        .agg(
            *(
                F.sum(daily_column).alias(total_column)
                for total_column, daily_column in measures.items()
            )
        )
        .join(products, "product_id")
        .groupBy(*group_columns)
        .agg(*(F.sum(total_column).alias(total_column) for total_column in measures))
        .withColumn("total_sales", to_money("total_sales"))
    )
    return top_rows(totals, [desc("total_sales"), *group_columns], top_k)


def popular_products(
    order_lines: DataFrame, products: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the all-time best sellers, falling back to the first products by id if there are no sales."""
    product_revenue = (
        paid_lines(order_lines).groupBy("product_id").agg(F.sum("amount").alias("sold"))
    )
    catalogue = products.select(
        "product_id", "product_name", "brand", "category_1", "price"
    )
    ranked = top_rows(
        catalogue.join(product_revenue, "product_id", "left"),
        [desc_nulls_last("sold"), "product_id"],
        top_k,
    )
    has_no_sales = first("sold").over(Window.orderBy("rank")).isNull()
    return (
        ranked.withColumn("listed", isnotnull("sold") | has_no_sales)
        .filter("listed")
        .select("rank", *catalogue.columns, to_money("sold").alias("total_sales"))
    )


def top_users(order_lines: DataFrame, users: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the top users by total spend. Users missing from `users` are included with a null username."""
    user_spend = (
        paid_lines(order_lines)
        .groupBy("user_id")
        .agg(
            money_sum("amount").alias("total_amount"),
            count_distinct("order_id").alias("order_count"),
        )
    )
    enriched = user_spend.join(users, "user_id", "left").select(
        "user_id", "username", "total_amount", "order_count"
    )
    return top_rows(enriched, [desc("total_amount"), "user_id"], top_k)


def layer_top_rows(
    trade: DataFrame, sales: DataFrame, portraits: DataFrame, top_k: int = 20
) -> DataFrame:
    """Union the top rows of both rollups (latest day first) and of the user portraits."""

    def select_top_rows(
        df: DataFrame, id_column: str, date_expr: str, value_column: str
    ) -> DataFrame:
        projected = df.select(id_column, expr(date_expr), to_money(value_column)).toDF(
            "entity_id", "dt", "sort_value"
        )
        return top_rows(projected, [desc("dt"), desc("sort_value"), "entity_id"], top_k)

    views = {
        "trade_user_1d": select_top_rows(trade, "user_id", "dt", "total_amount"),
        "product_sale_1d": select_top_rows(sales, "product_id", "dt", "sale_amount"),
        "user_portrait": select_top_rows(
            portraits, "user_id", "date(NULL)", "rfm_score"
        ),
    }
    return union_with_label(views, "view_name")


def compare_daily_revenue(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of the daily revenue view, filling in zeros for days missing from either one."""
    joined = before.select("dt", col("gmv").alias("earlier")).join(after, "dt", "full")
    return joined.select(
        "dt",
        to_money("earlier").alias("gmv_before"),
        to_money("gmv").alias("gmv_after"),
        to_money(to_money("gmv") - to_money("earlier")).alias("gmv_change"),
        *(coalesce(name, lit(0)).alias(name) for name in ("order_count", "user_count")),
    )
