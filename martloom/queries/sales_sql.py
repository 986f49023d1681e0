"""DuckDB SQL equivalents of the `sales` queries, and control totals for the data marts."""

from martloom.queries.customers_sql import PORTRAITS, PREFERENCE_RECOMMENDATIONS
from martloom.queries.loading_sql import (
    EVENTS,
    ORDER_LINES,
    PAID,
    PAID_LINES,
    PRODUCTS,
    WINDOW_START,
    rounded_mean_sql,
)

_RECENT_LINES = f"SELECT * FROM ({ORDER_LINES}) WHERE order_date >= {WINDOW_START}"
_RECENT_PAID_LINES = f"{PAID_LINES} AND order_date >= {WINDOW_START}"


def _growth(previous_gmv: str) -> str:
    return f"CASE WHEN {previous_gmv} > 0 THEN (d.gmv - {previous_gmv})::DOUBLE / {previous_gmv}::DOUBLE * 100 ELSE 0 END"


DAILY_USER_TRADE = f"""
SELECT user_id, order_date AS dt, count(DISTINCT order_id) AS order_count,
       count(*) FILTER ({PAID}) AS payment_count,
       coalesce(sum(amount) FILTER ({PAID}), 0)::DECIMAL(18,2) AS total_amount,
       count(DISTINCT product_id) AS product_count,
       coalesce({rounded_mean_sql(f"sum(price) FILTER ({PAID})", "greatest(payment_count, 1)")}, 0)::DECIMAL(10,2)
           AS avg_price
FROM ({_RECENT_LINES}) GROUP BY user_id, dt
"""

DAILY_PRODUCT_SALES = f"""
SELECT product_id, order_date AS dt, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS sale_count,
       sum(amount)::DECIMAL(18,2) AS sale_amount
FROM ({_RECENT_PAID_LINES}) GROUP BY ALL
"""

PRODUCT_INTEREST = f"""
SELECT product_id, behavior_date AS dt, count(*) FILTER (behavior_type = 'view') AS view_count,
       count(*) FILTER (behavior_type = 'cart') AS cart_count,
       count(*) FILTER (behavior_type = 'favorite') AS favorite_count
FROM ({EVENTS}) GROUP BY ALL
"""

PRODUCT_FUNNEL = f"""
SELECT product_id, dt, coalesce(order_count, 0) AS order_count, coalesce(sale_count, 0) AS sale_count,
       coalesce(sale_amount, 0)::DECIMAL(18,2) AS sale_amount, coalesce(view_count, 0) AS view_count,
       coalesce(cart_count, 0) AS cart_count, coalesce(favorite_count, 0) AS favorite_count
FROM ({DAILY_PRODUCT_SALES}) FULL JOIN ({PRODUCT_INTEREST}) USING (product_id, dt)
WHERE dt >= {WINDOW_START}
"""

CONVERSION_RATES = f"""
SELECT product_id, sum(view_count)::BIGINT AS view_count, sum(cart_count)::BIGINT AS cart_count,
       sum(order_count)::BIGINT AS order_count, sum(cart_count) / nullif(sum(view_count), 0) AS cart_rate,
       sum(order_count) / nullif(sum(view_count), 0) AS order_rate
FROM ({PRODUCT_FUNNEL}) GROUP BY product_id
"""

SESSIONS = f"""
SELECT user_id, source, min(behavior_time) AS session_start, max(behavior_time) AS session_end,
       count(*) AS event_count, count(*) FILTER (behavior_type = 'view') AS pv
FROM (
    SELECT *, sum(if(pause > 1800, 1, 0)) OVER (PARTITION BY user_id, source ORDER BY behavior_time) AS visit
    FROM (
        SELECT *, epoch(behavior_time - lag(behavior_time) OVER visitor) AS pause
        FROM ({EVENTS}) WINDOW visitor AS (PARTITION BY user_id, source ORDER BY behavior_time)
    )
)
GROUP BY user_id, source, visit
"""

HOURLY_EVENTS = f"""
SELECT behavior_date AS dt, hour(behavior_time)::INT AS hour, source, count(*) AS event_count,
       count(*) FILTER (behavior_type = 'view') AS pv, count(DISTINCT user_id) AS uv
FROM ({EVENTS}) GROUP BY ALL
"""

HOURLY_TRAFFIC = f"""
SELECT dt, hour, source, uv, pv, coalesce(sessions, 0) AS session_count, coalesce(seconds, 0) AS avg_session_duration
FROM ({HOURLY_EVENTS}) LEFT JOIN (
    SELECT session_start::DATE AS dt, hour(session_start)::INT AS hour, source, count(*) AS sessions,
           avg(epoch(session_end - session_start)) AS seconds
    FROM ({SESSIONS}) GROUP BY ALL
) USING (dt, hour, source)
"""

DAILY_TOTALS = f"""
SELECT order_date AS dt, coalesce(sum(amount) FILTER ({PAID}), 0)::DECIMAL(18,2) AS gmv,
       count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT (user_id, product_id)) AS product_count
FROM ({_RECENT_LINES}) GROUP BY dt
"""

DASHBOARD = f"""
SELECT *, {_growth("(lag(gmv, 7) OVER days)")} AS gmv_yoy, {_growth("(lag(gmv) OVER days)")} AS gmv_mom
FROM ({DAILY_TOTALS}) d WINDOW days AS (ORDER BY dt)
"""

CALENDAR_GROWTH = f"""
WITH paid AS ({PAID_LINES}),
days AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS dt FROM paid),
daily AS (
    SELECT dt, coalesce(sum(amount), 0)::DECIMAL(18,2) AS gmv FROM days LEFT JOIN paid ON order_date = dt GROUP BY dt
)
SELECT d.dt, d.gmv, {_growth("a.gmv")} AS growth_day, {_growth("w.gmv")} AS growth_week,
       {_growth("y.gmv")} AS growth_year
FROM daily d LEFT JOIN daily a ON a.dt = d.dt - 1 LEFT JOIN daily w ON w.dt = d.dt - 7
     LEFT JOIN daily y ON y.dt = (d.dt - INTERVAL 1 YEAR)::DATE
"""


def _top_dimension_value(column: str) -> str:
    return f"""coalesce((
        SELECT {column} FROM labelled l WHERE l.dt = d.dt AND {column} <> ''
        GROUP BY {column} ORDER BY sum(amount) DESC, {column} LIMIT 1
    ), '')"""


DAILY_TOP_SELLERS = f"""
WITH labelled AS (
    SELECT order_date AS dt, amount, category_1, brand, city
    FROM ({_RECENT_PAID_LINES}) LEFT JOIN ods_product_info USING (product_id) LEFT JOIN ods_user_info USING (user_id)
)
SELECT dt, {_top_dimension_value("category_1")} AS top_category, {_top_dimension_value("brand")} AS top_brand, {_top_dimension_value("city")} AS top_city
FROM (SELECT DISTINCT dt FROM labelled) d
"""

PUBLISHED_DASHBOARD = f"""
SELECT d.*, coalesce(top_category, '') AS top_category, coalesce(top_brand, '') AS top_brand,
       coalesce(top_city, '') AS top_city, TIMESTAMP '2025-09-15 12:00:00' AS update_time
FROM ({DASHBOARD}) d LEFT JOIN ({DAILY_TOP_SELLERS}) USING (dt)
"""

RECENT_BEST_SELLERS = f"""
SELECT row_number() OVER (ORDER BY sum(amount) DESC, product_name, brand, category_1)::INT AS rank,
       product_name, brand, category_1, sum(amount)::DECIMAL(18,2) AS total_sales,
       sum(quantity)::BIGINT AS total_count, count(DISTINCT (order_id, product_id)) AS order_count
FROM ({_RECENT_PAID_LINES}) JOIN ({PRODUCTS}) USING (product_id)
GROUP BY product_name, brand, category_1 QUALIFY rank <= 10
"""

ALL_TIME_BEST_SELLERS = f"""
WITH sales AS (
    SELECT p.*, (SELECT sum(amount) FROM ({PAID_LINES}) l WHERE l.product_id = p.product_id) AS sold
    FROM ({PRODUCTS}) p
)
SELECT row_number() OVER (ORDER BY sold DESC, product_id)::INT AS rank, product_id, product_name, brand,
       category_1, price, coalesce(sold, 0)::DECIMAL(18,2) AS total_sales
FROM sales WHERE sold IS NOT NULL OR (SELECT count(sold) FROM sales) = 0 QUALIFY rank <= 10
"""

TOP_SPENDERS = f"""
SELECT row_number() OVER (ORDER BY sum(amount) DESC, user_id)::INT AS rank, user_id, username,
       sum(amount)::DECIMAL(18,2) AS total_amount, count(DISTINCT order_id) AS order_count
FROM ({_RECENT_PAID_LINES}) LEFT JOIN ods_user_info USING (user_id)
GROUP BY user_id, username QUALIFY rank <= 10
"""

TOP_ROWS_PER_VIEW = f"""
SELECT view_name, row_number() OVER (PARTITION BY view_name ORDER BY dt DESC, sort_value DESC, entity_id)::INT AS rank,
       entity_id, dt, sort_value
FROM (
    SELECT 'trade_user_1d' AS view_name, user_id AS entity_id, dt, total_amount AS sort_value FROM ({DAILY_USER_TRADE})
    UNION ALL SELECT 'product_sale_1d', product_id, dt, sale_amount FROM ({DAILY_PRODUCT_SALES})
    UNION ALL SELECT 'user_portrait', user_id, NULL, rfm_score::DECIMAL(18,2) FROM ({PORTRAITS})
)
QUALIFY rank <= 20
"""


def _control_total_sql(table: str, measure: str, source_sql: str) -> str:
    total = f"coalesce(sum({measure}::DECIMAL(18,2)), 0)::DECIMAL(18,2)"
    return f"SELECT '{table}' AS table_name, count(*) AS row_count, {total} AS total FROM ({source_sql})"


MART_TOTALS = f"""
{_control_total_sql("gmv_dashboard", "gmv", DASHBOARD)}
UNION ALL {_control_total_sql("user_portrait", "monetary", PORTRAITS)}
UNION ALL {_control_total_sql("product_recommend", "recommend_score", PREFERENCE_RECOMMENDATIONS)}
UNION ALL {_control_total_sql("top_products", "total_sales", RECENT_BEST_SELLERS)}
"""
