"""DuckDB SQL equivalents of the `loading` queries, and the conformed tables shared by the other SQL modules."""

NOW = "TIMESTAMP '2025-09-15 12:00:00'"
TODAY = "DATE '2025-09-15'"
WINDOW_START = "DATE '2025-08-16'"
PAID = "order_status IN ('paid', 'shipped', 'completed')"

USER_COLUMNS = """
user_id, username, CASE WHEN gender IN ('M', 'F') THEN gender ELSE 'U' END AS gender,
CASE WHEN age BETWEEN 0 AND 255 THEN age ELSE 0 END AS age, coalesce(city, '') AS city,
register_time::DATE AS register_date, coalesce(user_level, 1) AS user_level
"""

PRODUCT_COLUMNS = """
product_id, product_name, coalesce(category_1, '') AS category_1, coalesce(category_2, '') AS category_2,
coalesce(brand, '') AS brand, coalesce(price, 0)::DECIMAL(10,2) AS price,
CASE WHEN stock > 0 THEN stock ELSE 0 END AS stock, coalesce(description, '') AS description
"""

USERS = (
    f"SELECT {USER_COLUMNS}, 1 AS is_active, {NOW} AS update_time FROM ods_user_info"
)

PRODUCTS = f"SELECT {PRODUCT_COLUMNS}, {NOW} AS update_time FROM ods_product_info"


def build_order_lines_sql(lines_table: str, orders_table: str) -> str:
    """Build SQL that joins order lines to orders and keeps valid rows. Both inputs must use the source schemas."""
    return f"""
    SELECT id AS order_detail_id, order_id, user_id, product_id, quantity, price,
           (quantity * price)::DECIMAL(18,2) AS amount, order_status, coalesce(payment_type, '') AS payment_type,
           order_time::DATE AS order_date, order_time, coalesce(payment_time, order_time) AS payment_time
    FROM {lines_table} d JOIN {orders_table} o USING (order_id)
    WHERE order_time IS NOT NULL AND price IS NOT NULL AND quantity >= 0
      AND ({PAID} OR order_status IN ('created', 'cancelled'))
    """


ORDER_LINES = f"""
SELECT *, {NOW} AS etl_time, 'mysql_cdc' AS data_source
FROM ({build_order_lines_sql("ods_order_detail", "ods_order_info")})
"""

PAID_LINES = f"SELECT * FROM ({ORDER_LINES}) WHERE {PAID}"

EVENTS = f"""
SELECT id, user_id, product_id, behavior_type, behavior_time::DATE AS behavior_date, behavior_time,
       coalesce(source, 'web') AS source, {NOW} AS etl_time
FROM ods_user_behavior
WHERE behavior_time IS NOT NULL AND behavior_type IN ('view', 'cart', 'favorite', 'click')
"""

CALENDAR = """
WITH times AS (SELECT order_time AS t FROM ods_order_info UNION ALL SELECT behavior_time FROM ods_user_behavior),
span AS (SELECT make_date(year(min(t)), 1, 1) AS low, make_date(year(max(t)), 12, 31) AS high FROM times),
days AS (SELECT unnest(generate_series(low, high, INTERVAL 1 DAY))::DATE AS d FROM span)
SELECT d AS date_id, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
       day(d)::INT AS day, week(d)::INT AS week, isodow(d)::INT AS weekday, (isodow(d) > 5)::INT AS is_weekend,
       0 AS is_holiday
FROM days
"""

ROW_COUNT_RECONCILIATION = f"""
SELECT *, source_rows - loaded_rows - orphan_rows AS rejected_rows
FROM (
    SELECT 'dim_user' AS table_name, count(*) AS source_rows, count(*) AS loaded_rows, 0::BIGINT AS orphan_rows
    FROM ods_user_info
    UNION ALL SELECT 'dim_product', count(*), count(*), 0 FROM ods_product_info
    UNION ALL SELECT 'fact_user_behavior', count(*), (SELECT count(*) FROM ({EVENTS})), 0 FROM ods_user_behavior
    UNION ALL SELECT 'fact_order_detail', count(*), (SELECT count(*) FROM ({ORDER_LINES})),
                     count(*) FILTER (order_id NOT IN (SELECT order_id FROM ods_order_info))
    FROM ods_order_detail
)
"""

TABLE_COUNTS = f"""
WITH lines AS ({ORDER_LINES}), events AS ({EVENTS}), recent AS (FROM lines WHERE order_date >= {WINDOW_START})
SELECT 'ods' AS layer, 'ods_user_info' AS table_name, count(*) AS row_count FROM ods_user_info
UNION ALL SELECT 'ods', 'ods_product_info', count(*) FROM ods_product_info
UNION ALL SELECT 'ods', 'ods_order_info', count(*) FROM ods_order_info
UNION ALL SELECT 'ods', 'ods_order_detail', count(*) FROM ods_order_detail
UNION ALL SELECT 'ods', 'ods_user_behavior', count(*) FROM ods_user_behavior
UNION ALL SELECT 'dwd', 'dim_user', count(*) FROM ods_user_info
UNION ALL SELECT 'dwd', 'dim_product', count(*) FROM ods_product_info
UNION ALL SELECT 'dwd', 'fact_order_detail', count(*) FROM lines
UNION ALL SELECT 'dwd', 'fact_user_behavior', count(*) FROM events
UNION ALL SELECT 'dws', 'trade_user_1d', count(DISTINCT (user_id, order_date)) FROM recent
UNION ALL SELECT 'dws', 'product_sale_1d', count(DISTINCT (product_id, order_date)) FROM recent WHERE {PAID}
UNION ALL SELECT 'dws', 'mv_gmv_1d', count(DISTINCT order_date) FROM lines WHERE {PAID}
UNION ALL SELECT 'dws', 'mv_product_conversion', count(DISTINCT (product_id, behavior_date)) FROM events
UNION ALL SELECT 'ads', 'gmv_dashboard', count(DISTINCT order_date) FROM recent
UNION ALL SELECT 'ads', 'user_portrait', count(*) FROM ods_user_info
UNION ALL SELECT 'ads', 'product_recommend', count(*) * (SELECT least(count(*), 7) FROM ods_product_info)
          FROM ods_user_info
"""


def rounded_mean_sql(total: str, count: str) -> str:
    """Build SQL for `total / count`, rounded half up to two decimals using integer arithmetic."""
    cents = (
        f"sign({total}) * ((abs({total}) * 200 + {count})::HUGEINT // (2 * {count}))"
    )
    return f"(({cents})::DECIMAL(18,0) * 0.01)::DECIMAL(18,2)"


REVENUE_TREND = f"""
SELECT *, {rounded_mean_sql("gmv", "order_count")} AS avg_order_amount
FROM (
    SELECT order_date AS dt, coalesce(sum(amount) FILTER ({PAID}), 0)::DECIMAL(18,2) AS gmv,
           count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS user_count
    FROM ({ORDER_LINES}) WHERE order_date >= {TODAY} - 7 GROUP BY dt
)
"""

RETENTION_COUNTS = f"""
SELECT table_name, period, count(*) FILTER (NOT expired) AS kept_rows, count(*) FILTER (expired) AS expired_rows
FROM (
    SELECT 'fact_order_detail' AS table_name, strftime(order_date, '%Y%m') AS period,
           order_date <= DATE '2023-09-15' AS expired FROM ({ORDER_LINES})
    UNION ALL SELECT 'fact_user_behavior', strftime(behavior_date, '%Y%m'), behavior_date <= DATE '2025-03-15'
              FROM ({EVENTS})
    UNION ALL SELECT 'doc_chunks', strftime(created_at, '%Y%m'), created_at <= {NOW} - INTERVAL 6 MONTH
              FROM doc_chunks
    UNION ALL SELECT 'query_logs', strftime(logged_at, '%Y%m%d'), logged_at <= {NOW} - INTERVAL 30 DAY
              FROM query_logs
)
GROUP BY ALL
"""
