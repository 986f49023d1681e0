"""Data quality checks and diagnostics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martloom.jobs import build, monitoring, refresh, sync
from martloom.operators.combining import union_with_label
from martloom.plans import diagnosis, quality
from martloom.queries.shop import EXTRACT_TIME, Shop
from martloom.session import run_concurrently
from martloom.sources.schemas import OPERATIONAL_TABLES

# Checks run nightly at 03:00. These are the first two runs after the extract.
FIRST_CHECK = datetime(2025, 9, 16, 3)
SECOND_CHECK = datetime(2025, 9, 17, 3)

# Business key columns of the large tables, excluding surrogate keys.
BUSINESS_KEYS = {
    "ods_order_detail": ("order_id", "product_id"),
    "ods_user_behavior": ("user_id", "product_id", "behavior_type", "behavior_time"),
    "ods_change_log": ("change_id",),
    "semantic_product": ("product_id",),
    "doc_chunks": ("chunk_id",),
    "query_logs": ("query_id",),
}

# Table name -> (timestamp column, maximum allowed age in hours).
FRESHNESS_LIMITS = {
    "ods_product_info": ("updated_time", 24),
    "ods_order_info": ("order_time", 24),
    "ods_order_detail": ("created_time", 24),
    "ods_user_behavior": ("behavior_time", 24),
    "wiki_documents": ("updated_at", 24),
    "query_logs": ("logged_at", 24),
    "semantic_product": ("created_at", 48),
    "doc_chunks": ("updated_at", 48),
}


def data_quality_run(
    spark: SparkSession,
    source_dir: str,
    now: datetime = EXTRACT_TIME,
    checked_at: datetime = SECOND_CHECK,
) -> DataFrame:
    """Load the warehouse at `now`, then run and record its daily checks at `checked_at`."""
    shop = Shop(spark, source_dir, now)
    warehouse = shop.warehouse
    sync.load_sales(shop, warehouse, now)
    run_concurrently(
        spark,
        lambda: build.build_revenue_tables(warehouse, now),
        lambda: refresh.refresh_portraits(warehouse, now),
    )
    return monitoring.check_warehouse(warehouse, checked_at)


def dq_null_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the null ratio of every column in the five operational tables."""
    tables = zip(OPERATIONAL_TABLES, Shop(spark, source_dir).open(*OPERATIONAL_TABLES))
    return union_with_label(
        {name: quality.null_profile(df) for name, df in tables}, "table_name"
    )


def dq_duplicate_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact duplicate ratio of each large table by business key."""
    tables = zip(BUSINESS_KEYS.items(), Shop(spark, source_dir).open(*BUSINESS_KEYS))
    return union_with_label(
        {name: quality.duplicate_profile(df, keys) for (name, keys), df in tables},
        "table_name",
    )


def dq_duplicate_ratio_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the duplicate ratio of each large table by business key, at lower cost than an exact count."""
    tables = zip(BUSINESS_KEYS.items(), Shop(spark, source_dir).open(*BUSINESS_KEYS))
    return union_with_label(
        {name: quality.duplicate_estimate(df, keys) for (name, keys), df in tables},
        "table_name",
    )


def dq_freshness(
    spark: SparkSession, source_dir: str, checked_at: datetime = FIRST_CHECK
) -> DataFrame:
    """Compute the age of each table's latest row and flag tables that exceed their freshness limit."""
    tables = zip(
        FRESHNESS_LIMITS.items(), Shop(spark, source_dir).open(*FRESHNESS_LIMITS)
    )
    profiles = {
        name: quality.freshness_profile(df, column, hours, checked_at)
        for (name, (column, hours)), df in tables
    }
    return union_with_label(profiles, "table_name")


def dq_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile source tables with their target tables by row count and by key."""
    shop = Shop(spark, source_dir)

    def reconcile(
        source: str, key: str, target: str, target_keys: DataFrame
    ) -> tuple[str, DataFrame]:
        counts = quality.reconcile_keys(shop[source].select(key), target_keys)
        return source, counts.select(lit(target).alias("target_table"), "*")

    results = [
        reconcile(
            "ods_order_detail",
            "id",
            "fact_order_detail",
            shop.order_lines.select("order_detail_id"),
        ),
        reconcile(
            "ods_user_behavior", "id", "fact_user_behavior", shop.events.select("id")
        ),
        reconcile(
            "ods_product_info",
            "product_id",
            "semantic_product",
            shop["semantic_product"].select("product_id"),
        ),
    ]
    return union_with_label(dict(results), "source_table")


def dq_history(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Backfill daily null checks for orders and user events, and summarize the last week's alerts."""
    shop = Shop(spark, source_dir, now)
    monitoring.backfill_null_checks(shop, shop.warehouse)
    return monitoring.recent_alarms(shop.warehouse, shop.today)


def enum_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count valid, null and invalid values in every enum column, and quarantine invalid rows."""
    shop = Shop(spark, source_dir)
    return monitoring.validate_enums(shop, shop.warehouse)


def dws_diagnosis(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Diagnose empty or sparse rollups by comparing the order fact table's date range with the refresh window."""
    shop = Shop(spark, source_dir, now)
    return monitoring.diagnose(shop.order_lines, shop.warehouse, shop.today).coverage


def order_daily_profile(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Aggregate the order fact table by day and label each day with its recency bucket."""
    shop = Shop(spark, source_dir, now)
    return diagnosis.daily_profile(shop.order_lines, shop.today)


def order_status_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order line count and total amount per order status."""
    return diagnosis.status_profile(Shop(spark, source_dir).order_lines)
