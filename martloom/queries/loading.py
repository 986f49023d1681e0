"""Queries that load the detail (DWD) layer and build or refresh the full warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martloom.jobs import build, maintenance, refresh, sync
from martloom.queries.shop import EXTRACT_TIME, Shop
from martloom.session import run_concurrently
from martloom.storage import catalog


def dim_user(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Load source users into the user dimension, with defaults applied."""
    shop = Shop(spark, source_dir, now)
    sync.load_users(shop, shop.warehouse, now)
    return shop.stored(catalog.DIM_USER)


def dim_product(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Load source products into the product dimension, with defaults applied."""
    shop = Shop(spark, source_dir, now)
    sync.load_products(shop, shop.warehouse, now)
    return shop.stored(catalog.DIM_PRODUCT)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the date dimension for all years spanned by orders and user events."""
    shop = Shop(spark, source_dir)
    sync.load_calendar(shop, shop.warehouse)
    return shop.stored(catalog.DIM_DATE)


def fact_order_detail(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Load valid order lines, joined to their orders, into the order fact table; quarantine invalid rows."""
    shop = Shop(spark, source_dir, now)
    sync.load_order_lines(shop, shop.warehouse, now)
    return shop.stored(catalog.FACT_ORDER_DETAIL)


def fact_user_behavior(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Load valid user events into the behaviour fact table; quarantine invalid rows."""
    shop = Shop(spark, source_dir, now)
    sync.load_events(shop, shop.warehouse, now)
    return shop.stored(catalog.FACT_USER_BEHAVIOR)


def ods_to_dwd_sync(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Load both dimensions and both fact tables, then reconcile row counts against the source."""
    shop = Shop(spark, source_dir, now)
    sync.load_all(shop, shop.warehouse, now)
    return sync.reconcile_row_counts(shop, shop.warehouse, now)


def warehouse_init(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Build all layers from the five operational tables and return the row count of each warehouse table."""
    shop = Shop(spark, source_dir, now)
    return build.build_warehouse(shop, shop.warehouse, now)


def warehouse_refresh(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Run the nightly refresh of rollups and marts, and return the last week's revenue trend."""
    shop = Shop(spark, source_dir, now)
    sync.load_sales(shop, shop.warehouse, now)
    return refresh.nightly_refresh(shop.warehouse, now)


def ads_refresh(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Overwrite the dashboard, portrait, recommendation and best-seller marts; return a control total for each."""
    shop = Shop(spark, source_dir, now)
    warehouse = shop.warehouse
    run_concurrently(
        spark,
        lambda: sync.load_sales(shop, warehouse, now),
        lambda: refresh.rebuild_rollups(shop.recent_lines, warehouse, now),
    )
    return refresh.refresh_marts(warehouse, now)


def ttl_retention(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Apply retention to both fact tables, the document store and the query log; count expired and retained rows."""
    shop = Shop(spark, source_dir, now)
    warehouse = shop.warehouse
    run_concurrently(
        spark,
        lambda: warehouse[catalog.FACT_ORDER_DETAIL].overwrite(shop.order_lines),
        lambda: warehouse[catalog.FACT_USER_BEHAVIOR].overwrite(shop.events),
        lambda: shop.adopt(catalog.DOCUMENT_STORE),
        lambda: shop.adopt(catalog.QUERY_LOG),
    )
    return maintenance.apply_retention(warehouse, now)
