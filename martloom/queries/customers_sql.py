"""DuckDB reference SQL for the `customers` queries."""

from martloom.queries.documents_sql import REQUESTED_DOCUMENTS
from martloom.queries.loading_sql import (
    ORDER_LINES,
    PAID,
    PAID_LINES,
    PRODUCTS,
    TODAY,
    USERS,
    WINDOW_START,
    rounded_mean_sql,
)
from martloom.queries.vectors_sql import SEARCHABLE_ITEMS, cosine_sql, usable

ORDER_HISTORIES = f"""
SELECT user_id, max(order_date) AS last_order_date, sum(orders)::BIGINT AS frequency,
       sum(paid)::DECIMAL(18,2) AS monetary, avg(paid::DOUBLE / orders) AS avg_order_amount
FROM (
    SELECT user_id, order_date, count(DISTINCT order_id) AS orders, coalesce(sum(amount) FILTER ({PAID}), 0) AS paid
    FROM ({ORDER_LINES}) GROUP BY ALL
)
GROUP BY user_id
"""


def _scored_users(last_date: str) -> str:
    return f"""
    SELECT *, CASE WHEN rfm_score >= 4 THEN '重要价值客户' WHEN rfm_score >= 3 THEN '重要发展客户'
                   WHEN rfm_score >= 2 THEN '一般价值客户' ELSE '一般发展客户' END AS user_type
    FROM (
        SELECT *, (3 * CASE WHEN recency IS NULL THEN 0 ELSE 5 - least(floor(recency / 30), 5) END
                   + 3 * least(frequency // 10, 5) + 4 * least(floor(monetary / 1000), 5)) / 10 AS rfm_score
        FROM (
            SELECT u.*, {last_date} AS last_order_date, ({TODAY} - {last_date})::INT AS recency,
                   coalesce(frequency, 0) AS frequency, coalesce(monetary, 0)::DECIMAL(18,2) AS monetary,
                   coalesce(avg_order_amount, 0) AS avg_order_amount
            FROM ({USERS}) u LEFT JOIN ({ORDER_HISTORIES}) h USING (user_id)
        )
    )
    """


def _price_range(total: str, count: str) -> str:
    return f"""CASE WHEN {total} >= 5000 * {count} THEN '高端' WHEN {total} >= 2000 * {count} THEN '中高端'
                    WHEN {total} >= 500 * {count} THEN '中端' ELSE '大众' END"""


def _preferences(paid_lines_sql: str) -> str:
    return f"""
    SELECT user_id, list_sort(list_distinct(list(category_1))) AS prefer_category,
           list_sort(list_distinct(list(brand))) AS prefer_brand,
           {_price_range("sum(paid_price)", "count(paid_price)")} AS prefer_price_range
    FROM ods_user_info LEFT JOIN (
        SELECT user_id, category_1, brand, l.price AS paid_price
        FROM ({paid_lines_sql}) l JOIN ({PRODUCTS}) p USING (product_id)
    ) USING (user_id)
    GROUP BY user_id
    """


def _recommendations(preferences_sql: str) -> str:
    return f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY points DESC, product_id)::INT AS rank,
           product_id, product_name, points / 10 AS recommend_score,
           CASE WHEN c AND b THEN '您喜欢的品牌「' || brand || '」在「' || category_1 || '」类目'
                WHEN c THEN '根据您对「' || category_1 || '」的偏好推荐'
                WHEN b THEN '您喜欢的品牌「' || brand || '」推荐' ELSE '热门商品推荐' END AS recommend_reason
    FROM (
        SELECT user_id, product_id, product_name, category_1, brand,
               list_contains(prefer_category, category_1) AS c, list_contains(prefer_brand, brand) AS b,
               1 + 4 * c::INT + 3 * b::INT + 2 * (prefer_price_range = {_price_range("price", "1")})::INT AS points
        FROM ({preferences_sql}), ({PRODUCTS})
    )
    QUALIFY rank <= 7
    """


PREFERENCES = _preferences(PAID_LINES)

PORTRAITS = f"""
SELECT user_id, username, gender, age, city, user_level, recency, frequency, monetary, rfm_score, user_type,
       prefer_category, prefer_brand, prefer_price_range, avg_order_amount, frequency AS total_orders,
       last_order_date
FROM ({_scored_users("h.last_order_date")}) JOIN ({PREFERENCES}) USING (user_id)
"""

BASIC_PORTRAITS = f"""
SELECT user_id, recency, frequency, monetary, rfm_score, user_type, avg_order_amount, last_order_date
FROM ({_scored_users("coalesce(h.last_order_date, register_date)")})
"""

SEGMENTS = f"""
SELECT user_type, count(*) AS user_count, sum(monetary)::DECIMAL(18,2) AS total_monetary,
       {rounded_mean_sql("sum(frequency)", "count(*)")} AS avg_frequency
FROM ({BASIC_PORTRAITS}) GROUP BY user_type
"""

RFM_QUINTILES = f"""
SELECT *, if(m_score >= 3, '重要', '一般')
          || CASE WHEN r_score >= 3 AND f_score >= 3 THEN '价值' WHEN r_score >= 3 THEN '发展'
                  WHEN f_score >= 3 THEN '保持' ELSE '挽留' END || '客户' AS segment
FROM (
    SELECT user_id, ({TODAY} - last_order_date)::INT AS recency, frequency, monetary,
           (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
    FROM ({ORDER_HISTORIES})
)
"""

REQUESTED_PORTRAITS = f"""
SELECT request_id, r.user_id, p.user_id IS NOT NULL AS found, username, rfm_score, user_type, prefer_category,
       prefer_brand, prefer_price_range, recency, total_orders, monetary
FROM api_requests r LEFT JOIN ({PORTRAITS}) p ON p.user_id = r.user_id
WHERE endpoint = 'user_portrait'
"""

EXPORTED_PORTRAITS = f"""
SELECT user_id, username, city, recency, monetary, rfm_score, user_type, prefer_category, prefer_brand,
       last_order_date
FROM ({PORTRAITS})
"""

PREFERENCE_RECOMMENDATIONS = _recommendations(PREFERENCES)

REQUESTED_RECOMMENDATIONS = f"""
SELECT request_id, r.* FROM api_requests JOIN ({PREFERENCE_RECOMMENDATIONS}) r USING (user_id)
WHERE endpoint = 'user_recommend'
"""

LOOKUP_COUNTS = f"""
WITH answers AS (
    SELECT request_id FROM ({REQUESTED_PORTRAITS}) WHERE found
    UNION ALL SELECT request_id FROM ({REQUESTED_DOCUMENTS})
    UNION ALL SELECT request_id FROM ({REQUESTED_RECOMMENDATIONS}) JOIN api_requests USING (request_id)
    WHERE top_k IS NULL OR rank <= top_k
)
SELECT request_id, endpoint,
       CASE WHEN if(endpoint = 'document_get', doc_id IS NULL, user_id IS NULL) THEN 'invalid'
            WHEN endpoint = 'user_recommend' AND top_k < 1 THEN 'invalid'
            WHEN n IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       coalesce(n, 0)::INT AS result_count
FROM api_requests LEFT JOIN (SELECT request_id, count(*) AS n FROM answers GROUP BY ALL) USING (request_id)
WHERE endpoint IN ('user_portrait', 'user_recommend', 'document_get')
"""

RECOMMENDATION_FEEDBACK = f"""
SELECT user_id, product_id, rank, recommend_score,
       EXISTS (FROM ods_user_behavior e
               WHERE e.user_id = r.user_id AND e.product_id = r.product_id AND behavior_type = 'click'
                 AND behavior_time >= {WINDOW_START} AND behavior_time < {TODAY})::INT AS is_clicked,
       EXISTS (FROM ({PAID_LINES}) l
               WHERE l.user_id = r.user_id AND l.product_id = r.product_id
                 AND order_time >= {WINDOW_START} AND order_time < {TODAY})::INT AS is_purchased
FROM ({_recommendations(_preferences(f"{PAID_LINES} AND order_time < {WINDOW_START}"))}) r
"""

NEAREST_TO_PURCHASES = f"""
WITH items AS ({SEARCHABLE_ITEMS}),
bought AS (SELECT DISTINCT user_id, product_id, embedding FROM ({PAID_LINES}) JOIN items USING (product_id)),
elements AS (SELECT user_id, unnest(embedding)::DOUBLE AS x, generate_subscripts(embedding, 1) AS i FROM bought),
profiles AS (
    SELECT user_id, list(mean ORDER BY i) AS profile
    FROM (SELECT user_id, i, avg(x) AS mean FROM elements GROUP BY ALL) GROUP BY user_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY recommend_score DESC, product_id)::INT AS rank,
       product_id, recommend_score
FROM (
    SELECT user_id, product_id, {cosine_sql("profile", "embedding")} AS recommend_score
    FROM profiles, items WHERE {usable("profile")}
) ANTI JOIN bought USING (user_id, product_id)
QUALIFY rank <= 10
"""

NEAREST_TO_REQUESTED_PURCHASES = f"""
SELECT request_id, rank, user_id, n.product_id, recommend_score
FROM api_requests JOIN ({NEAREST_TO_PURCHASES}) n USING (user_id)
WHERE endpoint = 'user_recommend'
"""
