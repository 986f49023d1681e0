"""DuckDB reference SQL for the `incremental` queries, computing each final result in a single batch."""

from martloom.queries.loading_sql import (
    NOW,
    PAID,
    PAID_LINES,
    PRODUCT_COLUMNS,
    USER_COLUMNS,
    build_order_lines_sql,
)


def _daily_revenue(paid_lines_sql: str) -> str:
    return f"""
    SELECT order_date AS dt, sum(amount)::DECIMAL(18,2) AS gmv, count(DISTINCT order_id) AS order_count,
           count(DISTINCT user_id) AS user_count
    FROM ({paid_lines_sql}) GROUP BY dt
    """


def _apply_change_log(
    table: str, primary_key: str, log_key: str, after_image: str, *foreign_keys: str
) -> str:
    not_null_predicate = " AND ".join(
        f"{column} IS NOT NULL" for column in (after_image, *foreign_keys)
    )
    return f"""(
        WITH latest AS (
            FROM ods_change_log
            WHERE source_table = '{table}' AND {log_key} IS NOT NULL
              AND (op = 'delete' OR op IN ('insert', 'update') AND {not_null_predicate})
            QUALIFY row_number() OVER (PARTITION BY {log_key} ORDER BY change_id DESC) = 1
        )
        SELECT *, {NOW} AS update_time FROM {table} WHERE {primary_key} NOT IN (SELECT {log_key} FROM latest)
        UNION ALL BY NAME
        SELECT {", ".join((f"{log_key} AS {primary_key}", *foreign_keys))}, unnest({after_image}), commit_time AS update_time
        FROM latest WHERE op <> 'delete'
    )"""


DAILY_REVENUE = _daily_revenue(PAID_LINES)

DOCUMENT_GROWTH = """
SELECT created_at::DATE AS doc_date, source_type, count(*) AS doc_count,
       count(*) FILTER (is_deleted = 1) AS deleted_count
FROM doc_chunks GROUP BY ALL
"""

DAILY_LATENCIES = """
SELECT logged_at::DATE AS query_date, cache_hit, count(*) AS query_count, avg(latency_ms) AS avg_latency,
       list(latency_ms ORDER BY latency_ms) AS latencies
FROM (SELECT DISTINCT ON (query_id) * FROM query_logs) GROUP BY ALL
"""

CHANGED_USERS = f"""
SELECT {USER_COLUMNS}, update_time FROM {_apply_change_log("ods_user_info", "user_id", "user_id", "user_row")}
"""

CHANGED_PRODUCTS = f"""
SELECT {PRODUCT_COLUMNS}, update_time
FROM {_apply_change_log("ods_product_info", "product_id", "product_id", "product_row")}
"""

CHANGED_ORDER_LINES = build_order_lines_sql(
    _apply_change_log(
        "ods_order_detail", "id", "detail_id", "detail_row", "order_id", "product_id"
    ),
    _apply_change_log("ods_order_info", "order_id", "order_id", "order_row", "user_id"),
)

RESTATED_REVENUE = f"""
SELECT dt, coalesce(b.gmv, 0)::DECIMAL(18,2) AS gmv_before, coalesce(a.gmv, 0)::DECIMAL(18,2) AS gmv_after,
       (gmv_after - gmv_before)::DECIMAL(18,2) AS gmv_change, coalesce(a.order_count, 0) AS order_count,
       coalesce(a.user_count, 0) AS user_count
FROM ({DAILY_REVENUE}) b FULL JOIN ({_daily_revenue(f"{CHANGED_ORDER_LINES} AND {PAID}")}) a USING (dt)
"""
