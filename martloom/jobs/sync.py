"""Jobs that load the operational tables into the warehouse's dimension and fact tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from martloom.functions.clock import timestamp_literal
from martloom.operators.combining import union_with_label
from martloom.plans import conform
from martloom.session import run_concurrently
from martloom.sources.extract import Extract
from martloom.sources.schemas import OPERATIONAL_TABLES
from martloom.storage import catalog
from martloom.storage.warehouse import Warehouse

# (target table, source table, quarantine table for rejected rows)
SYNCED_TABLES = (
    (catalog.DIM_USER, "ods_user_info", None),
    (catalog.DIM_PRODUCT, "ods_product_info", None),
    (catalog.FACT_ORDER_DETAIL, "ods_order_detail", catalog.REJECTED_LINES),
    (catalog.FACT_USER_BEHAVIOR, "ods_user_behavior", catalog.REJECTED_EVENTS),
)
RECONCILIATION_CATEGORIES = ("source", "loaded", "orphan", "rejected")


def load_users(extract: Extract, warehouse: Warehouse, now: datetime) -> None:
    """Upsert all source users into the user dimension."""
    warehouse[catalog.DIM_USER].upsert(
        conform.dim_user(extract["ods_user_info"], timestamp_literal(now))
    )


def load_products(extract: Extract, warehouse: Warehouse, now: datetime) -> None:
    """Upsert all source products into the product dimension."""
    warehouse[catalog.DIM_PRODUCT].upsert(
        conform.dim_product(extract["ods_product_info"], timestamp_literal(now))
    )


def load_order_lines(extract: Extract, warehouse: Warehouse, now: datetime) -> None:
    """Overwrite the order fact table and its quarantine table."""
    lines, orders = extract.open("ods_order_detail", "ods_order_info")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[catalog.FACT_ORDER_DETAIL].overwrite(
            conform.fact_order_detail(lines, orders, now)
        ),
        lambda: warehouse[catalog.REJECTED_LINES].overwrite(
            conform.rejected_lines(lines, orders)
        ),
    )


def load_events(extract: Extract, warehouse: Warehouse, now: datetime) -> None:
    """Overwrite the behaviour fact table and its quarantine table."""
    events = extract["ods_user_behavior"]
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[catalog.FACT_USER_BEHAVIOR].overwrite(
            conform.fact_user_behavior(events, now)
        ),
        lambda: warehouse[catalog.REJECTED_EVENTS].overwrite(
            conform.rejected_events(events)
        ),
    )


def load_calendar(extract: Extract, warehouse: Warehouse) -> None:
    """Overwrite the date dimension."""
    warehouse[catalog.DIM_DATE].overwrite(
        conform.dim_date(extract["ods_order_info"], extract["ods_user_behavior"])
    )


def load_sales(extract: Extract, warehouse: Warehouse, now: datetime) -> None:
    """Load the inputs of the sales rollups and marts: the user and product dimensions and the order fact table."""
    loaders = (load_order_lines, load_users, load_products)
    run_concurrently(
        warehouse.spark, *(partial(load, extract, warehouse, now) for load in loaders)
    )


def load_all(extract: Extract, warehouse: Warehouse, now: datetime) -> None:
    """Load the user and product dimensions and both fact tables, validating all source schemas before any write."""
    extract.open(*OPERATIONAL_TABLES)
    run_concurrently(
        warehouse.spark,
        *(partial(load, extract, warehouse, now) for load in (load_events, load_sales)),
    )


def reconcile_row_counts(
    extract: Extract, warehouse: Warehouse, loaded_at: datetime
) -> DataFrame:
    """Return source, loaded, orphan and rejected row counts per synced table for the load at `loaded_at`."""
    counts = [
        expr(f"count_if(fate = '{category}') AS {category}_rows")
        for category in RECONCILIATION_CATEGORIES
    ]
    counts_by_table = {}
    for spec, source, quarantine in SYNCED_TABLES:
        loaded = warehouse[spec].read()
        if "update_time" in spec.columns:
            # Dimensions retain rows deleted from the source, so count only rows written by this load.
            loaded = loaded.filter(col("update_time") == timestamp_literal(loaded_at))
        labels = (
            extract[source]
            .selectExpr("'source' AS fate")
            .union(loaded.selectExpr("'loaded'"))
        )
        if quarantine:
            rejected = warehouse[quarantine].read()
            labels = labels.union(
                rejected.selectExpr(
                    f"IF(reason = '{conform.ORPHAN_REASON}', 'orphan', 'rejected')"
                )
            )
        counts_by_table[spec.name] = labels.agg(*counts)
    return union_with_label(counts_by_table, "table_name")


def sync_new_events(events: DataFrame, warehouse: Warehouse, now: datetime) -> None:
    """Append source events with ids above the last run's high watermark. Cheap enough to run every few minutes.

    The watermark is only an optimization: rows above it that an interrupted run already wrote are skipped.
    It is stored in the fact table's directory, so a full reload resets it.
    """
    fact = warehouse[catalog.FACT_USER_BEHAVIOR]
    quarantine = warehouse[catalog.REJECTED_EVENTS]
    watermark_path = fact.location / "_synced_up_to_id"
    watermark = watermark_path.read_text()
    is_new = col("id") > int(watermark) if watermark else lit(True)
    max_id = events.filter(is_new).agg(F.max("id")).first()[0]
    if max_id is None and fact.exists():
        return

    new_events = events.filter(is_new & (col("id") <= lit(max_id)))
    run_concurrently(
        warehouse.spark,
        lambda: fact.append(
            fact.missing(conform.fact_user_behavior(new_events, now), among=is_new)
        ),
        lambda: quarantine.append(
            quarantine.missing(conform.rejected_events(new_events), among=is_new)
        ),
    )
    if max_id is not None:
        watermark_path.write_text(str(max_id))


def events_per_day(warehouse: Warehouse) -> DataFrame:
    """Return the daily row count, distinct user count and id range of the behaviour fact table, to verify syncs."""
    return (
        warehouse[catalog.FACT_USER_BEHAVIOR]
        .read()
        .groupBy("behavior_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("user_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
