"""Streaming and change data capture (CDC) queries that run until the extract is fully processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martloom.jobs import changes
from martloom.queries.shop import EXTRACT_TIME, Shop
from martloom.storage import catalog
from martloom.streaming import imports, views
from martloom.streaming.changes import start_dimension, start_order_fact


def gmv_1d_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the order line stream into daily paid revenue with exact distinct order and buyer counts."""
    shop = Shop(spark, source_dir)
    order_lines = shop.stream("ods_order_detail")
    views.start_revenue(
        order_lines, lambda: shop["ods_order_info"], shop.warehouse
    ).awaitTermination()
    return shop.stored(catalog.GMV_VIEW)


def product_conversion_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the user event stream into daily view, add-to-cart and favourite counts per product."""
    shop = Shop(spark, source_dir)
    views.start_conversion(
        shop.stream("ods_user_behavior"), shop.warehouse
    ).awaitTermination()
    return shop.stored(catalog.CONVERSION_VIEW).drop("batch_id")


def traffic_1h_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the user event stream into hourly page views and approximate unique visitors per source."""
    shop = Shop(spark, source_dir)
    views.start_traffic(
        shop.stream("ods_user_behavior"), shop.warehouse
    ).awaitTermination()
    return shop.stored(catalog.TRAFFIC_VIEW)


def user_sessions_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessionize the user event stream by user and source."""
    shop = Shop(spark, source_dir)
    views.start_sessions(
        shop.stream("ods_user_behavior"), shop.warehouse
    ).awaitTermination()
    return shop.stored(catalog.USER_SESSIONS).drop("batch_id")


def query_stats_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the query log stream into daily search volume and latency by cache-hit flag."""
    shop = Shop(spark, source_dir)
    views.start_query_stats(
        shop.stream("query_logs"), shop.warehouse
    ).awaitTermination()
    return shop.stored(catalog.QUERY_STATS_VIEW)


def doc_growth_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the document chunk stream into daily total and deleted chunk counts per source."""
    shop = Shop(spark, source_dir)
    views.start_document_growth(
        shop.stream("doc_chunks"), shop.warehouse
    ).awaitTermination()
    return shop.stored(catalog.DOC_GROWTH_VIEW)


def document_import_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the file stream and return the resulting document store."""
    shop = Shop(spark, source_dir)
    imports.start_import(shop.stream("import_files"), shop.warehouse).awaitTermination()
    lineage_columns = ["file_name", "doc_index"]
    audit_columns = ["created_at", "version", "is_deleted"]
    return shop.stored(catalog.DOCUMENT_STORE).select(
        *lineage_columns,
        "doc_id",
        "chunk_id",
        "title",
        "source_type",
        *audit_columns,
        "embedding"
    )


def cdc_dim_user_stream(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the user dimension after applying the CDC stream of inserts, updates and deletes."""
    shop = Shop(spark, source_dir, now)
    start_dimension(
        changes.USER_DIMENSION, shop.stream("ods_change_log"), shop, shop.warehouse, now
    ).awaitTermination()
    return shop.stored(catalog.DIM_USER).drop("is_active")


def cdc_dim_product_merge(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the product dimension after merging the change log in a single batch."""
    shop = Shop(spark, source_dir, now)
    changes.PRODUCT_DIMENSION.start_from(shop, shop.warehouse, now)
    changes.PRODUCT_DIMENSION.apply(shop["ods_change_log"], shop.warehouse)
    return shop.stored(catalog.DIM_PRODUCT)


def cdc_order_fact_stream(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the order fact table after applying the interleaved order and order line CDC streams."""
    shop = Shop(spark, source_dir, now)
    start_order_fact(
        shop.stream("ods_change_log"), shop, shop.warehouse, now
    ).awaitTermination()
    return shop.stored(catalog.FACT_ORDER_DETAIL).drop("etl_time", "data_source")


def cdc_gmv_restatement(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compare daily revenue before and after late payments, cancellations and corrections."""
    shop = Shop(spark, source_dir, now)
    return changes.restate_revenue(shop, shop["ods_change_log"], shop.warehouse, now)
