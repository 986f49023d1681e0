"""DuckDB SQL equivalents of the `vectors` queries. Model-generated columns are omitted."""

from martloom.queries.loading_sql import NOW, ORDER_LINES, PRODUCTS

_FULL_TEXT = "concat_ws(' ', product_name, category_1, category_2, brand, description)"


def _is_finite_sql(vector: str) -> str:
    return f"len(list_filter({vector}, lambda x: isfinite(x))) = len({vector})"


def usable(vector: str) -> str:
    """Return a SQL predicate that checks that a vector has 64 finite values, not all zero."""
    return f"(len({vector}) = 64 AND {_is_finite_sql(vector)} AND len(list_filter({vector}, lambda x: x <> 0)) > 0)"


def dot_product_sql(a: str, b: str) -> str:
    """Return SQL for the dot product of two vectors in double precision."""
    return f"list_dot_product({a}::DOUBLE[], {b}::DOUBLE[])"


def _exact_cosine_sql(a: str, b: str) -> str:
    return f"{dot_product_sql(a, b)} / nullif(sqrt({dot_product_sql(a, a)}) * sqrt({dot_product_sql(b, b)}), 0)"


def cosine_sql(a: str, b: str) -> str:
    """Return SQL for the cosine similarity of two vectors, rounded to six decimal places."""
    return f"round({_exact_cosine_sql(a, b)}, 6)"


LATEST_ITEMS = """
SELECT product_id, * EXCLUDE (product_id), count(*) OVER (PARTITION BY product_id) AS version_count
FROM semantic_product
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, insert_seq DESC) = 1
"""

SEARCHABLE_ITEMS = f"SELECT * FROM ({LATEST_ITEMS}) WHERE {usable('embedding')}"

PRODUCT_TEXTS = f"""
SELECT product_id, product_name, category_1, category_2, brand, price, {_FULL_TEXT} AS embed_text FROM ({PRODUCTS})
"""

UPSERTED_ITEMS = f"""
WITH requested AS (
    FROM ({PRODUCTS}) WHERE product_id IN (SELECT product_id FROM api_requests WHERE endpoint = 'product_vectorize')
)
SELECT product_id, if(product_id IN (SELECT product_id FROM semantic_product), 'updated', 'inserted') AS action,
       product_name, price, product_name || ' ' || description AS embed_text, {NOW} AS created_at
FROM requested
UNION ALL
SELECT product_id, 'kept', product_name, price, NULL, created_at
FROM ({LATEST_ITEMS}) ANTI JOIN requested USING (product_id)
"""

REFRESH_ACTIONS = f"""
SELECT product_id,
       CASE WHEN embed_text IS NULL THEN 'remove' WHEN stored_text IS NULL THEN 'new'
            WHEN embed_text <> stored_text THEN 'changed' WHEN NOT {usable("embedding")} THEN 'repair'
            ELSE 'keep' END AS action,
       md5(embed_text) AS text_md5
FROM ({PRODUCT_TEXTS})
FULL JOIN (SELECT product_id, embedding, {_FULL_TEXT} AS stored_text FROM ({LATEST_ITEMS})) USING (product_id)
"""

TABLE_SUMMARY = f"""
WITH items AS ({LATEST_ITEMS})
SELECT 'stored_rows' AS metric, '' AS label, count(*) AS total FROM semantic_product
UNION ALL SELECT 'products', '', count(*) FROM items
UNION ALL SELECT 'categories', '', count(DISTINCT category_1) FROM items
UNION ALL SELECT 'brands', '', count(DISTINCT brand) FROM items
UNION ALL SELECT 'category', category_1, count(*) FROM items GROUP BY category_1
UNION ALL SELECT 'dimension', len(embedding)::VARCHAR, count(*) FROM items GROUP BY 2
UNION ALL (SELECT 'top_brand', brand, count(*) FROM items GROUP BY brand ORDER BY 3 DESC, brand LIMIT 10)
"""

VERSION_DISTANCES = f"""
SELECT insert_seq, product_id, previous_seq,
       CASE WHEN comparable THEN {_exact_cosine_sql("embedding", "previous")} END AS cosine_similarity,
       CASE WHEN comparable THEN list_distance(embedding::DOUBLE[], previous::DOUBLE[]) END AS euclidean_distance
FROM (
    SELECT *, len(embedding) = len(previous) AND len(embedding) > 0
              AND {_is_finite_sql("embedding")} AND {_is_finite_sql("previous")} AS comparable
    FROM (
        SELECT *, lag(insert_seq) OVER versions AS previous_seq, lag(embedding) OVER versions AS previous
        FROM semantic_product WINDOW versions AS (PARTITION BY product_id ORDER BY created_at, insert_seq)
    )
)
WHERE previous_seq IS NOT NULL
"""

TEXT_DIGESTS = """
SELECT 'document' AS kind, md5(content) AS text_md5, md5(content) AS input_md5 FROM doc_chunks WHERE content <> ''
UNION
SELECT 'query', md5(query_text), md5('为这个句子生成表示以用于检索相关文章：' || query_text)
FROM query_logs WHERE query_text <> ''
"""

CACHE_REPLAY = f"""
WITH RECURSIVE misses AS (
    SELECT query_text, min(logged_at) AS missed_at FROM query_logs GROUP BY query_text
    UNION ALL
    SELECT query_text, min(logged_at) FROM misses JOIN query_logs USING (query_text)
    WHERE logged_at >= missed_at + INTERVAL 3600 SECOND GROUP BY query_text
)
SELECT 'emb:' || md5(query_text) AS cache_key, query_count, query_count - count(*) AS hit_count,
       count(*) AS miss_count, max(missed_at) AS last_embedded_at,
       max(missed_at) > {NOW} - INTERVAL 1 HOUR AS still_cached
FROM misses
JOIN (SELECT query_text, count(DISTINCT query_id) AS query_count FROM query_logs GROUP BY ALL) USING (query_text)
GROUP BY query_text, query_count
"""

ORDER_TEXTS = f"""
SELECT order_id, user_id, order_date, string_agg(product_name, ' ' ORDER BY product_name) AS order_text
FROM (SELECT DISTINCT order_id, user_id, order_date, product_id FROM ({ORDER_LINES}))
JOIN ods_product_info USING (product_id)
GROUP BY ALL
"""
