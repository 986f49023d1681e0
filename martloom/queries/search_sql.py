"""DuckDB SQL equivalents of the `search` queries, using brute-force comparison of every request with every item."""

from string import ascii_lowercase, ascii_uppercase

from martloom.queries.customers_sql import PREFERENCES
from martloom.queries.vectors_sql import (
    LATEST_ITEMS,
    SEARCHABLE_ITEMS,
    cosine_sql,
    dot_product_sql,
    usable,
)

_SEARCH_REQUESTS = """
SELECT request_id, user_id, query_text, query_vector, filters, coalesce(top_k, 10) AS k,
       coalesce(search_mode, 'vector') AS mode,
       regexp_extract_all(query_text, '[^\\pZ\\t-\\r\\x85]+') AS words
FROM api_requests
WHERE endpoint = 'product_search' AND length(query_text) BETWEEN 1 AND 500 AND k BETWEEN 1 AND 50
"""

_FILTER_PREDICATE = """
coalesce(filters.category_1, '') IN ('', i.category_1) AND coalesce(filters.category_2, '') IN ('', i.category_2)
AND coalesce(filters.brand, '') IN ('', i.brand)
AND coalesce(i.price >= filters.min_price, true) AND coalesce(i.price <= filters.max_price, true)
"""


def _contains_term_sql(term: str) -> str:
    def lower_ascii(expr: str) -> str:
        return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"

    return f"(contains({lower_ascii('product_name')}, {lower_ascii(term)}) OR contains({lower_ascii('description')}, {lower_ascii(term)}))"


def _top_k_sql(
    pairs_sql: str,
    columns: str,
    order: str = "similarity_score DESC, product_id",
    length: str = "k",
) -> str:
    return f"""
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {order})::INT AS rank, {columns}
    FROM ({pairs_sql}) QUALIFY rank <= {length}
    """


_VECTOR_PAIRS = f"""
SELECT request_id, k, user_id, product_id, category_1, price,
       {cosine_sql("query_vector", "embedding")} AS similarity_score
FROM (FROM ({_SEARCH_REQUESTS}) WHERE {usable("query_vector")}), ({SEARCHABLE_ITEMS}) i WHERE {_FILTER_PREDICATE}
"""

_KEYWORD_PAIRS = f"""
SELECT request_id, k, product_id, least(len(words) / 10, 1) AS similarity_score
FROM ({_SEARCH_REQUESTS}), ({LATEST_ITEMS}) i WHERE {_FILTER_PREDICATE} AND {_contains_term_sql("query_text")}
"""

VECTOR_MATCHES = _top_k_sql(_VECTOR_PAIRS, "product_id, similarity_score")

KEYWORD_MATCHES = _top_k_sql(_KEYWORD_PAIRS, "product_id, similarity_score")

WORD_MATCHES = _top_k_sql(
    f"""
    SELECT request_id, k, product_id, count(*)::INT AS matched_words
    FROM (SELECT *, unnest(words) AS word FROM ({_SEARCH_REQUESTS})), ({LATEST_ITEMS}) i
    WHERE {_FILTER_PREDICATE} AND {_contains_term_sql("word")} GROUP BY ALL
    """,
    "product_id, matched_words, least(matched_words / 10, 1) AS similarity_score",
    order="matched_words DESC, product_id",
)

FUSED_MATCHES = _top_k_sql(
    f"""
    WITH v AS ({_top_k_sql(_VECTOR_PAIRS, "k, product_id", length="2 * k")}),
    w AS ({_top_k_sql(_KEYWORD_PAIRS, "k, product_id", length="2 * k")})
    SELECT request_id, k, product_id, v.rank AS vector_rank, w.rank AS keyword_rank,
           round(coalesce(0.7::DOUBLE / (60 + v.rank), 0) + coalesce(0.3::DOUBLE / (60 + w.rank), 0), 12)
               AS similarity_score
    FROM v FULL JOIN w USING (request_id, k, product_id)
    """,
    "product_id, vector_rank, keyword_rank, similarity_score",
)

MATCHES_BY_MODE = f"""
SELECT request_id, rank, product_id, product_name, category_1, category_2, brand, price, similarity_score,
       mode AS match_reason
FROM (
    SELECT *, 'vector' AS mode FROM ({VECTOR_MATCHES})
    UNION ALL BY NAME SELECT *, 'keyword' AS mode FROM ({KEYWORD_MATCHES})
    UNION ALL BY NAME SELECT *, 'hybrid' AS mode FROM ({FUSED_MATCHES})
)
JOIN ({_SEARCH_REQUESTS}) USING (request_id, mode) JOIN ({LATEST_ITEMS}) USING (product_id)
"""

DOT_PRODUCT_MATCHES = _top_k_sql(
    f"""
    SELECT request_id, i.*, round({dot_product_sql("query_vector", "embedding")}, 6) AS similarity
    FROM (FROM api_requests WHERE endpoint = 'product_search' AND {usable("query_vector")}), ({SEARCHABLE_ITEMS}) i
    """,
    "product_id, product_name, brand, category_1, price, similarity",
    order="similarity DESC, product_id",
    length="10",
)

IN_STOCK_MATCHES = _top_k_sql(
    f"""
    SELECT v.*, stock FROM ({_VECTOR_PAIRS}) v JOIN ods_product_info USING (product_id)
    WHERE stock > 0 AND similarity_score > 0.5
    """,
    "product_id, price, stock, similarity_score",
)

PERSONALISED_MATCHES = _top_k_sql(
    f"""
    SELECT request_id, k, product_id, similarity_score AS base_score,
           if(list_contains(prefer_category, category_1), 1.5, 1)::DOUBLE AS weight,
           round(base_score * weight, 7) AS final_score
    FROM ({_VECTOR_PAIRS}) LEFT JOIN ({PREFERENCES}) USING (user_id)
    """,
    "product_id, base_score, weight, final_score",
    order="final_score DESC, product_id",
)

SIMILAR_PRODUCTS_BY_REQUEST = _top_k_sql(
    f"""
    SELECT request_id, coalesce(top_k, 5) AS k, s.product_id AS seed_product_id, i.product_id, i.product_name,
           {cosine_sql("s.embedding", "i.embedding")} AS similarity_score
    FROM api_requests r JOIN ({SEARCHABLE_ITEMS}) s ON s.product_id = r.product_id, ({SEARCHABLE_ITEMS}) i
    WHERE endpoint = 'product_recommend' AND k BETWEEN 1 AND 20 AND i.product_id <> s.product_id
      AND (exclude_same_category AND i.category_1 = s.category_1 AND i.category_2 = s.category_2) IS NOT TRUE
    """,
    "seed_product_id, product_id, product_name, similarity_score",
)

SIMILAR_PRODUCTS_BY_PRODUCT = f"""
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY similarity_score DESC, similar_product_id)::INT AS rank,
       similar_product_id, similarity_score
FROM (
    SELECT s.product_id, i.product_id AS similar_product_id,
           {cosine_sql("s.embedding", "i.embedding")} AS similarity_score
    FROM ({SEARCHABLE_ITEMS}) s, ({SEARCHABLE_ITEMS}) i WHERE i.product_id <> s.product_id
)
QUALIFY rank <= 5
"""

_ACTIVE_CHUNKS = (
    f"SELECT * FROM doc_chunks WHERE is_deleted = 0 AND {usable('embedding')}"
)

_DOCUMENT_SEARCHES = f"""
SELECT request_id, requested_at, query_text, query_vector, filters, coalesce(top_k, 10) AS k
FROM api_requests
WHERE endpoint = 'document_search' AND length(query_text) BETWEEN 1 AND 1000 AND k BETWEEN 1 AND 100
  AND {usable("query_vector")}
"""

DOCUMENT_MATCHES = _top_k_sql(
    f"""
    SELECT request_id, k, c.*, {cosine_sql("query_vector", "embedding")} AS similarity_score
    FROM ({_DOCUMENT_SEARCHES}), ({_ACTIVE_CHUNKS}) c
    WHERE coalesce(filters.source_type, '') IN ('', c.source_type) AND coalesce(filters.author, '') IN ('', c.author)
      AND (coalesce(len(filters.tags), 0) = 0 OR list_has_any(filters.tags, c.tags))
      AND (filters.date_from IS NULL OR filters.date_to IS NULL
           OR created_at BETWEEN filters.date_from AND filters.date_to)
    """,
    "insert_seq, doc_id, chunk_id, title, author, created_at, similarity_score",
    order="similarity_score DESC, insert_seq",
)

LOGGED_SEARCHES = f"""
SELECT request_id, query_text[:500] AS query_text, k AS top_k, count(rank)::INT AS result_count,
       requested_at AS logged_at
FROM ({_DOCUMENT_SEARCHES}) LEFT JOIN ({DOCUMENT_MATCHES}) USING (request_id) GROUP BY ALL
"""

REPLAYED_SEARCHES = f"""
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY similarity_score DESC, insert_seq)::INT AS rank,
       insert_seq, chunk_id, similarity_score
FROM (
    SELECT query_id, insert_seq, chunk_id, {cosine_sql("query_vector", "embedding")} AS similarity_score
    FROM (SELECT DISTINCT query_id, query_vector FROM query_logs WHERE {usable("query_vector")}), ({_ACTIVE_CHUNKS})
)
QUALIFY rank <= 10
"""
