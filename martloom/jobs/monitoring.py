"""Data quality checks and diagnostics for warehouse and source tables."""

import logging
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from martloom.functions.clock import window_start
from martloom.operators.combining import union_with_label
from martloom.plans import diagnosis, quality
from martloom.plans.quality import (
    Check,
    duplicate_check,
    freshness_check,
    null_check,
    volume_check,
)
from martloom.session import run_concurrently
from martloom.sources import schemas
from martloom.sources.extract import Extract
from martloom.storage import catalog
from martloom.storage.table import TableSpec
from martloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each source table to its enum column and the allowed values.
ENUMERATED_COLUMNS = {
    "ods_user_info": ("gender", schemas.GENDERS),
    "ods_order_info": ("order_status", schemas.ORDER_STATUSES),
    "ods_user_behavior": ("behavior_type", schemas.BEHAVIOR_TYPES),
    "wiki_documents": ("status", schemas.WIKI_STATUSES),
    "doc_chunks": ("source_type", schemas.DOCUMENT_SOURCES),
}

# Source tables that get daily null checks, mapped to their event time column.
DATED_SOURCES = {"ods_order_info": "order_time", "ods_user_behavior": "behavior_time"}


def daily_checks(checked_at: datetime) -> list[tuple[TableSpec, list[Check]]]:
    """Return the daily data quality checks for each table."""
    order_checks = [
        volume_check(100),
        null_check("user_id"),
        duplicate_check("order_id", "order_detail_id"),
        freshness_check("etl_time", 24, checked_at),
    ]
    return [
        (catalog.FACT_ORDER_DETAIL, order_checks),
        (catalog.DIM_USER, [volume_check(50), null_check("username", 0)]),
        (catalog.DIM_PRODUCT, [volume_check(50), null_check("product_name", 0)]),
        (
            catalog.TRADE_USER_1D,
            [volume_check(10), freshness_check("update_time", 48, checked_at)],
        ),
        (catalog.PRODUCT_SALE_1D, [volume_check(10)]),
        (
            catalog.GMV_DASHBOARD,
            [volume_check(1), freshness_check("update_time", 48, checked_at)],
        ),
        (catalog.USER_PORTRAIT, [volume_check(10)]),
    ]


def check_warehouse(warehouse: Warehouse, checked_at: datetime) -> DataFrame:
    """Run the daily checks, upsert the metrics into the monitor table and return them.

    A rerun on the same day replaces that day's metrics. Each abnormal metric is logged as a
    warning, and those from the last week are summarized in the `quality_alarms` report.
    """
    metrics_by_table = {
        f"{spec.layer}_layer.{spec.name}": quality.run_checks(
            warehouse[spec].read(), checks
        )
        for spec, checks in daily_checks(checked_at)
    }
    today = checked_at.date()
    monitor = warehouse[catalog.QUALITY_MONITOR]
    monitor.upsert(
        union_with_label(metrics_by_table, "table_name").withColumn(
            "check_date", lit(today)
        )
    )

    metrics = monitor.read_days(today, today).filter(
        col("table_name").isin(*metrics_by_table)
    )
    alerts = metrics.filter("is_abnormal = 1").select(
        "table_name", "metric_name", "metric_value", "threshold"
    )
    for alert in alerts.collect():
        log.warning("%s: %s is %g, the threshold is %g.", *alert)
    warehouse.report("quality_alarms", recent_alarms(warehouse, today))
    return metrics


def backfill_null_checks(extract: Extract, warehouse: Warehouse) -> None:
    """Backfill null metrics for every column of the `DATED_SOURCES` tables, for each date that has rows."""
    metrics = {
        table: quality.daily_null_metrics(extract[table], time_column)
        for table, time_column in DATED_SOURCES.items()
    }
    warehouse[catalog.QUALITY_MONITOR].upsert(union_with_label(metrics, "table_name"))


def recent_alarms(warehouse: Warehouse, today: date) -> DataFrame:
    """Summarize the last week's abnormal metrics from the monitor table."""
    start_date = window_start(today, quality.HISTORY_DAYS)
    return quality.summarize_recent_alerts(
        warehouse[catalog.QUALITY_MONITOR].read_days(start_date), today
    )


def validate_enums(extract: Extract, warehouse: Warehouse) -> DataFrame:
    """Quarantine source rows with a null or unknown enum value, and return their counts per column."""
    profiles, violations = {}, {}
    for (table, (column, allowed_values)), df in zip(
        ENUMERATED_COLUMNS.items(), extract.open(*ENUMERATED_COLUMNS)
    ):
        profiles[table] = quality.enum_profile(df, column, allowed_values)
        violations[table] = quality.enum_violations(
            df, df.columns[0], column, allowed_values
        )
    warehouse[catalog.REJECTED_VALUES].overwrite(
        union_with_label(violations, "table_name")
    )
    return union_with_label(profiles, "table_name")


class Diagnosis(NamedTuple):
    """Order fact diagnostics: refresh window coverage and row distribution by day and by status."""

    coverage: DataFrame
    days: DataFrame
    statuses: DataFrame


def diagnose(order_lines: DataFrame, warehouse: Warehouse, today: date) -> Diagnosis:
    """Write the three `diagnosis_*` reports for the order fact. No table is modified."""
    diagnostics = Diagnosis(
        diagnosis.window_coverage(order_lines, today),
        diagnosis.daily_profile(order_lines, today),
        diagnosis.status_profile(order_lines),
    )
    write_tasks = (
        partial(warehouse.report, f"diagnosis_{name}", df)
        for name, df in diagnostics._asdict().items()
    )
    return Diagnosis(*run_concurrently(warehouse.spark, *write_tasks))
