"""Jobs that refresh the rollups and marts from the dimension and fact tables."""

import logging
from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    to_json,
)

from martloom.functions.clock import WINDOW_DAYS, timestamp_literal, window_start
from martloom.functions.measures import to_money, money_sum
from martloom.jobs.recommend import recommend_by_preference
from martloom.operators.combining import union_with_label
from martloom.plans import diagnosis, portraits, revenue, rollups, traffic
from martloom.plans.conform import paid_lines
from martloom.session import run_concurrently
from martloom.storage import catalog
from martloom.storage.table import TableSpec
from martloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

REFRESH_MODES = ("full", "dws", "ads")
FEED_OPTIONS = {"ignoreNullFields": "false"}


def _with_update_time(df: DataFrame, now: datetime) -> DataFrame:
    """Add the `update_time` column used by freshness checks."""
    return df.withColumn("update_time", timestamp_literal(now))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    counts = {
        name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")


def rebuild_rollups(
    order_lines: DataFrame, warehouse: Warehouse, now: datetime
) -> None:
    """Overwrite both daily sales rollups with aggregates of `order_lines`."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[catalog.TRADE_USER_1D].overwrite(
            _with_update_time(rollups.trade_user_1d(order_lines), now)
        ),
        lambda: warehouse[catalog.PRODUCT_SALE_1D].overwrite(
            _with_update_time(rollups.product_sale_1d(order_lines), now)
        ),
    )


def refresh_rollups(
    warehouse: Warehouse, now: datetime, days: int = WINDOW_DAYS
) -> None:
    """Recompute both daily sales rollups for the last `days` days, leaving earlier dates unchanged."""
    fact = warehouse[catalog.FACT_ORDER_DETAIL]
    start_date = window_start(now.date(), days)
    log.info(
        "The order fact runs from %s to %s and has %d lines.",
        *diagnosis.date_range(fact.read()).first(),
    )
    recent_lines = fact.read_days(start_date)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[catalog.TRADE_USER_1D].replace_days(
            _with_update_time(rollups.trade_user_1d(recent_lines), now), start_date
        ),
        lambda: warehouse[catalog.PRODUCT_SALE_1D].replace_days(
            _with_update_time(rollups.product_sale_1d(recent_lines), now), start_date
        ),
    )


def rollup_totals(warehouse: Warehouse) -> DataFrame:
    """Return the daily row count, order count and amount of each sales rollup, for reconciling a refresh."""

    def compute_daily_totals(spec: TableSpec, amount_column: str) -> DataFrame:
        aggregations = [
            count("*").alias("row_count"),
            F.sum("order_count").alias("order_count"),
        ]
        return (
            warehouse[spec]
            .read()
            .groupBy("dt")
            .agg(*aggregations, money_sum(amount_column).alias("amount"))
        )

    amount_columns = (
        (catalog.TRADE_USER_1D, "total_amount"),
        (catalog.PRODUCT_SALE_1D, "sale_amount"),
    )
    return union_with_label(
        {
            spec.name: compute_daily_totals(spec, column)
            for spec, column in amount_columns
        },
        "table_name",
    )


def refresh_product_funnel(
    order_lines: DataFrame, events: DataFrame, warehouse: Warehouse, start_date: date
) -> None:
    """Recompute the daily rollup of sales and engagement per product from `start_date` onward."""
    sales = rollups.product_sale_1d(order_lines.filter(col("order_date") >= start_date))
    engagement = rollups.product_interest_1d(
        events.filter(col("behavior_date") >= start_date)
    )
    warehouse[catalog.PRODUCT_SALE_FULL_1D].replace_days(
        rollups.product_sale_full_1d(sales, engagement), start_date
    )


def refresh_traffic(
    events: DataFrame, warehouse: Warehouse, start_date: date | None = None
) -> None:
    """Recompute the hourly traffic rollup, either in full or from `start_date` onward.

    `events` must include the day before `start_date` so that sessions that started earlier can be detected.
    """
    table = warehouse[catalog.TRAFFIC_STAT_1H]
    hourly_stats = traffic.traffic_stat_1h(events)
    if start_date is None:
        table.overwrite(hourly_stats)
    else:
        table.replace_days(hourly_stats.filter(col("dt") >= start_date), start_date)


def refresh_behavior_rollups(
    warehouse: Warehouse, now: datetime, days: int = WINDOW_DAYS
) -> None:
    """Recompute the product funnel and hourly traffic rollups for the last `days` days."""
    start_date = window_start(now.date(), days)
    order_lines = warehouse[catalog.FACT_ORDER_DETAIL].read_days(start_date)
    events = warehouse[catalog.FACT_USER_BEHAVIOR].read_days(
        window_start(start_date, 1)
    )
    run_concurrently(
        warehouse.spark,
        lambda: refresh_product_funnel(order_lines, events, warehouse, start_date),
        lambda: refresh_traffic(events, warehouse, start_date),
    )


def rebuild_views(warehouse: Warehouse) -> None:
    """Rebuild the revenue and conversion views from the full fact tables, for use without their streaming jobs."""
    paid_order_lines = paid_lines(warehouse[catalog.FACT_ORDER_DETAIL].read())
    engagement = rollups.product_interest_1d(
        warehouse[catalog.FACT_USER_BEHAVIOR].read()
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[catalog.GMV_VIEW].overwrite(rollups.gmv_1d(paid_order_lines)),
        lambda: warehouse[catalog.CONVERSION_VIEW].overwrite(
            engagement.withColumn("batch_id", lit(None))
        ),
    )


def refresh_dashboard(
    warehouse: Warehouse, now: datetime, days: int = WINDOW_DAYS
) -> None:
    """Rebuild the revenue dashboard from the rollups. Days without revenue get '' for the three top dimensions."""
    start_date = window_start(now.date(), days)
    sales, trade = (
        warehouse[spec].read_days(start_date)
        for spec in (catalog.PRODUCT_SALE_1D, catalog.TRADE_USER_1D)
    )
    products, users = (
        warehouse[spec].read() for spec in (catalog.DIM_PRODUCT, catalog.DIM_USER)
    )
    dashboard = revenue.gmv_dashboard(trade).join(
        revenue.top_dimensions(sales, trade, products, users), "dt", "left"
    )
    warehouse[catalog.GMV_DASHBOARD].overwrite(
        _with_update_time(dashboard.fillna(""), now)
    )


def publish_dashboard(
    warehouse: Warehouse, now: datetime, days: int = WINDOW_DAYS
) -> DataFrame:
    """Bring the sales rollups and the dashboard up to date, and write the feed `reports/dashboard_feed.json`.

    The feed lists the dashboard's days, the ten best sellers and the ten biggest spenders. Returns the dashboard.
    """
    refresh_rollups(warehouse, now, days)
    refresh_dashboard(warehouse, now, days)
    start_date = window_start(now.date(), days)
    dashboard = warehouse[catalog.GMV_DASHBOARD].read()
    sales, order_lines = (
        warehouse[spec].read_days(start_date)
        for spec in (catalog.PRODUCT_SALE_1D, catalog.FACT_ORDER_DETAIL)
    )
    sections = {
        "gmv_trend": dashboard,
        "top_products": revenue.top_products(
            sales, warehouse[catalog.DIM_PRODUCT].read()
        ),
        "top_users": revenue.top_users(order_lines, warehouse[catalog.DIM_USER].read()),
    }
    # Each section is sorted by its first column, which is the date or the rank.
    sorted_rows = sort_array(collect_list(struct("*")))
    feed = to_json(
        struct(
            *(df.agg(sorted_rows).scalar().alias(name) for name, df in sections.items())
        ),
        FEED_OPTIONS,
    )
    (warehouse.root / "reports" / "dashboard_feed.json").write_text(
        warehouse.spark.range(1).select(feed).first()[0]
    )
    return dashboard


def store_portraits(df: DataFrame, warehouse: Warehouse, now: datetime) -> None:
    """Overwrite the user portrait table with `df`."""
    warehouse[catalog.USER_PORTRAIT].overwrite(_with_update_time(df, now))


def refresh_portraits(warehouse: Warehouse, now: datetime) -> None:
    """Rebuild the user portraits from the order fact, since the rollups may not cover enough history."""
    users, order_lines, products = (
        warehouse[spec].read()
        for spec in (catalog.DIM_USER, catalog.FACT_ORDER_DETAIL, catalog.DIM_PRODUCT)
    )
    store_portraits(
        portraits.user_portrait(users, order_lines, products, now.date()),
        warehouse,
        now,
    )


def refresh_user_marts(warehouse: Warehouse, now: datetime) -> None:
    """Rebuild the user portraits, then the preference recommendations derived from them."""
    refresh_portraits(warehouse, now)
    products = warehouse[catalog.DIM_PRODUCT].read()
    recommend_by_preference(
        warehouse[catalog.USER_PORTRAIT].read(), products, warehouse, now
    )


def refresh_marts(
    warehouse: Warehouse, now: datetime, days: int = WINDOW_DAYS
) -> DataFrame:
    """Rebuild the dashboard, portraits and recommendations, and write the `top_products` report.

    Returns the row count and a control total of each stored output.
    """
    sales = warehouse[catalog.PRODUCT_SALE_1D].read_days(window_start(now.date(), days))
    _, _, top_products = run_concurrently(
        warehouse.spark,
        lambda: refresh_user_marts(warehouse, now),
        lambda: refresh_dashboard(warehouse, now, days),
        lambda: warehouse.report(
            "top_products",
            revenue.top_products(sales, warehouse[catalog.DIM_PRODUCT].read()),
        ),
    )

    def compute_control_totals(df: DataFrame, measure: str) -> DataFrame:
        return df.agg(
            count("*").alias("row_count"), money_sum(to_money(measure)).alias("total")
        )

    totals = {
        "gmv_dashboard": compute_control_totals(
            warehouse[catalog.GMV_DASHBOARD].read(), "gmv"
        ),
        "user_portrait": compute_control_totals(
            warehouse[catalog.USER_PORTRAIT].read(), "monetary"
        ),
        "product_recommend": compute_control_totals(
            warehouse[catalog.PREFERENCE_RECOMMENDATIONS].read(), "recommend_score"
        ),
        "top_products": compute_control_totals(top_products, "total_sales"),
    }
    return union_with_label(totals, "table_name")


def nightly_refresh(
    warehouse: Warehouse, now: datetime, mode: str = "full"
) -> DataFrame | None:
    """Refresh the rollups ('dws'), the dashboard and portraits ('ads'), or both in that order ('full').

    Refreshing the marts also writes the `gmv_trend` and `user_segments` reports, and returns `gmv_trend`.
    """
    if mode not in REFRESH_MODES:
        raise ValueError(
            f"The mode must be one of {', '.join(REFRESH_MODES)}, not {mode!r}."
        )
    input_specs = (catalog.FACT_ORDER_DETAIL, catalog.DIM_USER, catalog.DIM_PRODUCT)
    for row in row_counts(
        {spec.name: warehouse[spec].read() for spec in input_specs}
    ).collect():
        log.info("%s has %d rows.", *row)

    if mode != "ads":
        refresh_rollups(warehouse, now)
    if mode == "dws":
        return None

    def refresh_dashboard_and_trend() -> DataFrame:
        refresh_dashboard(warehouse, now)
        return warehouse.report(
            "gmv_trend",
            revenue.gmv_trend(warehouse[catalog.GMV_DASHBOARD].read(), now.date()),
        )

    def refresh_portraits_and_segments() -> None:
        refresh_portraits(warehouse, now)
        warehouse.report(
            "user_segments",
            portraits.summarize_segments(warehouse[catalog.USER_PORTRAIT].read()),
        )

    return run_concurrently(
        warehouse.spark, refresh_dashboard_and_trend, refresh_portraits_and_segments
    )[0]
