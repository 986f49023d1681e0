"""DuckDB SQL equivalents of the `quality` queries."""

from martloom.queries.loading_sql import (
    EVENTS,
    ORDER_LINES,
    PAID,
    PRODUCTS,
    TODAY,
    USERS,
    WINDOW_START,
)
from martloom.queries.sales_sql import (
    DAILY_TOTALS,
    DAILY_PRODUCT_SALES,
    DAILY_USER_TRADE,
)


def _union(*statements: str) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def _metric(
    table: str, source_sql: str, metric_name: str, value_expr: str, threshold: float
) -> str:
    return f"""
    SELECT '{table}' AS table_name, DATE '2025-09-17' AS check_date, '{metric_name}' AS metric_name,
           ({value_expr})::DOUBLE AS metric_value, {threshold}::DOUBLE AS threshold,
           (metric_value {"<" if metric_name == "row_count" else ">"} threshold)::INT AS is_abnormal
    FROM ({source_sql})
    """


def _null_ratio(column: str) -> str:
    return f"coalesce(avg(({column} IS NULL)::INT), 0)"


_LOAD_AGE = "if(count(*) = 0, 999, 39)"
_DUPLICATE_LINE_RATIO = (
    "(count(*) - count(DISTINCT (order_id, order_detail_id))) / greatest(count(*), 1)"
)

DAILY_METRICS = _union(
    _metric("dwd_layer.fact_order_detail", ORDER_LINES, "row_count", "count(*)", 100),
    _metric(
        "dwd_layer.fact_order_detail",
        ORDER_LINES,
        "null_ratio_user_id",
        _null_ratio("user_id"),
        0.01,
    ),
    _metric(
        "dwd_layer.fact_order_detail",
        ORDER_LINES,
        "duplicate_ratio",
        _DUPLICATE_LINE_RATIO,
        0.001,
    ),
    _metric(
        "dwd_layer.fact_order_detail",
        ORDER_LINES,
        "hours_since_last_update",
        _LOAD_AGE,
        24,
    ),
    _metric("dwd_layer.dim_user", USERS, "row_count", "count(*)", 50),
    _metric(
        "dwd_layer.dim_user", USERS, "null_ratio_username", _null_ratio("username"), 0
    ),
    _metric("dwd_layer.dim_product", PRODUCTS, "row_count", "count(*)", 50),
    _metric(
        "dwd_layer.dim_product",
        PRODUCTS,
        "null_ratio_product_name",
        _null_ratio("product_name"),
        0,
    ),
    _metric("dws_layer.trade_user_1d", DAILY_USER_TRADE, "row_count", "count(*)", 10),
    _metric(
        "dws_layer.trade_user_1d",
        DAILY_USER_TRADE,
        "hours_since_last_update",
        _LOAD_AGE,
        48,
    ),
    _metric(
        "dws_layer.product_sale_1d", DAILY_PRODUCT_SALES, "row_count", "count(*)", 10
    ),
    _metric("ads_layer.gmv_dashboard", DAILY_TOTALS, "row_count", "count(*)", 1),
    _metric(
        "ads_layer.gmv_dashboard",
        DAILY_TOTALS,
        "hours_since_last_update",
        _LOAD_AGE,
        48,
    ),
    _metric("ads_layer.user_portrait", USERS, "row_count", "count(*)", 10),
)


def _non_null_counts(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count, filled
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE filled)
    """


_ODS_TABLES = (
    "ods_user_info",
    "ods_product_info",
    "ods_order_info",
    "ods_order_detail",
    "ods_user_behavior",
)

NULL_RATIOS = f"""
SELECT table_name, column_name, row_count, row_count - filled AS null_count,
       null_count / greatest(row_count, 1) AS null_ratio, (null_ratio > 0.01)::INT AS is_abnormal
FROM ({_union(*map(_non_null_counts, _ODS_TABLES))})
"""


def _duplicate_stats(table: str, key_columns: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(*) AS distinct_keys,
           (row_count - distinct_keys) / greatest(row_count, 1) AS duplicate_ratio,
           (duplicate_ratio > 0.001)::INT AS is_abnormal
    FROM (SELECT count(*) AS copies FROM {table} GROUP BY {key_columns})
    """


DUPLICATE_RATIOS = _union(
    _duplicate_stats("ods_order_detail", "order_id, product_id"),
    _duplicate_stats(
        "ods_user_behavior", "user_id, product_id, behavior_type, behavior_time"
    ),
    _duplicate_stats("ods_change_log", "change_id"),
    _duplicate_stats("semantic_product", "product_id"),
    _duplicate_stats("doc_chunks", "chunk_id"),
    _duplicate_stats("query_logs", "query_id"),
)


def _freshness(table: str, time_column: str, max_age_hours: int) -> str:
    return f"""
    SELECT '{table}' AS table_name, max({time_column}) AS latest_time,
           coalesce(date_diff('hour', latest_time, TIMESTAMP '2025-09-16 03:00:00'), 999) AS hours_since_last,
           {max_age_hours} AS threshold, (hours_since_last > threshold)::INT AS is_abnormal
    FROM {table}
    """


TABLE_FRESHNESS = _union(
    _freshness("ods_product_info", "updated_time", 24),
    _freshness("ods_order_info", "order_time", 24),
    _freshness("ods_order_detail", "created_time", 24),
    _freshness("ods_user_behavior", "behavior_time", 24),
    _freshness("wiki_documents", "updated_at", 24),
    _freshness("query_logs", "logged_at", 24),
    _freshness("semantic_product", "created_at", 48),
    _freshness("doc_chunks", "updated_at", 48),
)


def _reconciliation(source: str, key: str, target: str, target_keys_sql: str) -> str:
    return f"""
    SELECT '{source}' AS source_table, '{target}' AS target_table, source_count, target_count,
           coalesce(abs(source_count - target_count) / nullif(source_count, 0), 0) AS diff_ratio,
           (diff_ratio > 0.05)::INT AS is_abnormal, missing_keys, extra_keys
    FROM (
        WITH s AS (SELECT {key} FROM {source}), t AS ({target_keys_sql})
        SELECT (SELECT count(*) FROM s) AS source_count, (SELECT count(*) FROM t) AS target_count,
               (SELECT count(*) FROM (FROM s EXCEPT FROM t)) AS missing_keys,
               (SELECT count(*) FROM (FROM t EXCEPT FROM s)) AS extra_keys
    )
    """


RECONCILIATION = _union(
    _reconciliation(
        "ods_order_detail",
        "id",
        "fact_order_detail",
        f"SELECT order_detail_id FROM ({ORDER_LINES})",
    ),
    _reconciliation(
        "ods_user_behavior", "id", "fact_user_behavior", f"SELECT id FROM ({EVENTS})"
    ),
    _reconciliation(
        "ods_product_info",
        "product_id",
        "semantic_product",
        "SELECT product_id FROM semantic_product",
    ),
)


def _daily_null_ratios(table: str, time_column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, 'null_ratio_' || name AS metric_name, share
    FROM (
        UNPIVOT (SELECT avg((COLUMNS(*) IS NULL)::INT) FROM {table} WHERE {time_column} >= {TODAY} - 7 GROUP BY {time_column}::DATE)
        ON COLUMNS(*) INTO NAME name VALUE share
    )
    """


RECENT_NULL_ALERTS = f"""
SELECT table_name, metric_name, count(*) AS abnormal_count, round(avg(share)::DECIMAL(18,12), 4)::DOUBLE AS avg_value
FROM ({_union(_daily_null_ratios("ods_order_info", "order_time"), _daily_null_ratios("ods_user_behavior", "behavior_time"))})
WHERE share > 0.01 GROUP BY ALL
"""


def _enum_counts(table: str, column: str, allowed_values: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           count(*) FILTER (list_contains(string_split('{allowed_values}', ' '), {column})) AS valid_rows,
           count(*) - count({column}) AS null_rows, count({column}) - valid_rows AS invalid_rows
    FROM {table}
    """


ENUM_COUNTS = _union(
    _enum_counts("ods_user_info", "gender", "M F U"),
    _enum_counts(
        "ods_order_info", "order_status", "created paid shipped completed cancelled"
    ),
    _enum_counts("ods_user_behavior", "behavior_type", "view cart favorite click"),
    _enum_counts("wiki_documents", "status", "draft published archived"),
    _enum_counts("doc_chunks", "source_type", "wiki log chat api manual txt"),
)

WINDOW_COVERAGE = f"""
SELECT min(order_date) AS min_date, max(order_date) AS max_date, (max_date - min_date)::INT AS date_span_days,
       ({TODAY} - max_date)::INT AS days_ago, count(*) AS total_count, count(*) FILTER (recent) AS within_30_days,
       count(DISTINCT (user_id, order_date)) FILTER (recent) AS trade_user_rows,
       count(DISTINCT (product_id, order_date)) FILTER (recent AND {PAID}) AS product_sale_rows,
       within_30_days = 0 AS window_empty
FROM (SELECT *, order_date >= {WINDOW_START} AS recent FROM ({ORDER_LINES}))
"""

ORDERS_PER_DAY = f"""
SELECT order_date AS dt, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT user_id) AS user_count, sum(amount)::DECIMAL(18,2) AS total_amount,
       CASE WHEN dt >= {TODAY} THEN '今天' WHEN dt >= {TODAY} - 1 THEN '昨天' WHEN dt >= {TODAY} - 7 THEN '最近7天'
            WHEN dt >= {WINDOW_START} THEN '最近30天' ELSE '30天前' END AS time_range
FROM ({ORDER_LINES}) GROUP BY dt
"""

ORDERS_PER_STATUS = f"""
SELECT order_status, count(*) AS line_count, sum(amount)::DECIMAL(18,2) AS total_amount
FROM ({ORDER_LINES}) GROUP BY order_status
"""
