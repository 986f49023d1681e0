"""Full warehouse build from an extract."""

from datetime import datetime

from pyspark.sql import DataFrame

from martloom.functions.clock import window_start
from martloom.jobs import monitoring, refresh, sync
from martloom.operators.combining import union_with_label
from martloom.session import run_concurrently
from martloom.sources.extract import Extract
from martloom.sources.schemas import OPERATIONAL_TABLES
from martloom.storage import catalog
from martloom.storage.warehouse import Warehouse

DIMENSIONS = (catalog.DIM_USER, catalog.DIM_PRODUCT)
BUILT_TABLES = {
    "dwd": (*DIMENSIONS, catalog.FACT_ORDER_DETAIL, catalog.FACT_USER_BEHAVIOR),
    "dws": (
        catalog.TRADE_USER_1D,
        catalog.PRODUCT_SALE_1D,
        catalog.GMV_VIEW,
        catalog.CONVERSION_VIEW,
    ),
    "ads": (catalog.GMV_DASHBOARD, catalog.USER_PORTRAIT, catalog.RECOMMENDATIONS),
}


def build_revenue_tables(warehouse: Warehouse, now: datetime) -> None:
    """Rebuild both sales rollups from scratch for the current reporting window, then build the dashboard from them."""
    refresh.rebuild_rollups(
        warehouse[catalog.FACT_ORDER_DETAIL].read_days(window_start(now.date())),
        warehouse,
        now,
    )
    refresh.refresh_dashboard(warehouse, now)


def build_warehouse(extract: Extract, warehouse: Warehouse, now: datetime) -> DataFrame:
    """Build or rebuild all layers, run data quality checks, and return the row count of every table."""
    extract.open(*OPERATIONAL_TABLES)
    # Truncate these tables first: the steps below load them incrementally, but overwrite all the others.
    for spec in (*DIMENSIONS, *catalog.RECOMMENDATIONS_BY_METHOD):
        warehouse[spec].truncate()
    sync.load_all(extract, warehouse, now)
    run_concurrently(
        warehouse.spark,
        lambda: refresh.refresh_user_marts(warehouse, now),
        lambda: build_revenue_tables(warehouse, now),
        lambda: refresh.rebuild_views(warehouse),
    )
    monitoring.check_warehouse(warehouse, now)

    layers = {"ods": {name: extract[name] for name in OPERATIONAL_TABLES}}
    layers |= {
        layer: {spec.name: warehouse[spec].read() for spec in specs}
        for layer, specs in BUILT_TABLES.items()
    }
    return union_with_label(
        {layer: refresh.row_counts(tables) for layer, tables in layers.items()}, "layer"
    )
