"""Daily rollups, traffic, revenue dashboards and best sellers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martloom.functions.clock import window_start
from martloom.jobs import refresh, sync
from martloom.plans import revenue, rollups
from martloom.queries.shop import EXTRACT_TIME, Shop
from martloom.storage import catalog


def trade_user_1d(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Aggregate the last 30 days of order lines by user and day."""
    return rollups.trade_user_1d(Shop(spark, source_dir, now).recent_lines)


def product_sale_1d(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Aggregate the last 30 days of paid order lines by product and day."""
    return rollups.product_sale_1d(Shop(spark, source_dir, now).recent_lines)


def product_sale_full_1d(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Write and return the last 30 days of sales, views, cart additions and favourites per product and day."""
    shop = Shop(spark, source_dir, now)
    refresh.refresh_product_funnel(
        shop.order_lines, shop.events, shop.warehouse, window_start(shop.today)
    )
    return shop.stored(catalog.PRODUCT_SALE_FULL_1D)


def product_conversion_rate(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute each product's view-to-cart and view-to-order conversion rates over the last 30 days."""
    shop = Shop(spark, source_dir, now)
    sales = rollups.product_sale_1d(shop.recent_lines)
    engagement = rollups.product_interest_1d(shop.recent_events)
    return rollups.conversion_rates(rollups.product_sale_full_1d(sales, engagement))


def traffic_stat_1h(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return hourly unique visitors, page views, sessions and mean session duration per traffic source."""
    shop = Shop(spark, source_dir)
    refresh.refresh_traffic(shop.events, shop.warehouse)
    return shop.stored(catalog.TRAFFIC_STAT_1H)


def gmv_dashboard(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Build the 30-day revenue dashboard: daily GMV, two growth rates, and order, user and product counts."""
    return revenue.gmv_dashboard(trade_user_1d(spark, source_dir, now))


def dashboard_publish(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Write the dashboard table with each day's top category, brand and city, and export its JSON feed."""
    shop = Shop(spark, source_dir, now)
    sync.load_sales(shop, shop.warehouse, now)
    return refresh.publish_dashboard(shop.warehouse, now)


def gmv_daily_approx(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute daily revenue metrics for the last 30 days, with an approximate distinct count of ordering users."""
    return revenue.gmv_estimates(Shop(spark, source_dir, now).recent_lines)


def gmv_calendar_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily revenue over the full history, with day-over-day, week-over-week and year-over-year growth."""
    return revenue.calendar_growth(Shop(spark, source_dir).order_lines)


def gmv_top_dims(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the top category, brand and buyer city by revenue for each of the last 30 days."""
    shop = Shop(spark, source_dir, now)
    sales = rollups.product_sale_1d(shop.recent_lines)
    user_trade = rollups.trade_user_1d(shop.recent_lines)
    return revenue.top_dimensions(sales, user_trade, shop.products, shop.users)


def top_products(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the top 10 products by revenue over the last 30 days, grouping relisted products together."""
    shop = Shop(spark, source_dir, now)
    return revenue.top_products(
        rollups.product_sale_1d(shop.recent_lines), shop.products
    )


def popular_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 10 all-time best sellers, used as cold-start recommendations for users without purchases."""
    shop = Shop(spark, source_dir)
    return revenue.popular_products(shop.order_lines, shop.products)


def top_users(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the top 10 users by paid amount over the last 30 days."""
    shop = Shop(spark, source_dir, now)
    return revenue.top_users(shop.recent_lines, shop.users)


def layer_top_rows(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the top 20 rows each from the user rollup, product rollup and user profiles, for overview pages."""
    shop = Shop(spark, source_dir, now)
    user_trade = rollups.trade_user_1d(shop.recent_lines)
    sales = rollups.product_sale_1d(shop.recent_lines)
    return revenue.layer_top_rows(user_trade, sales, shop.portraits)
