"""Tests that every query with an exact result matches its reference SQL."""

import pytest

from martloom.queries import (
    customers,
    customers_sql,
    documents,
    documents_sql,
    incremental,
    incremental_sql,
    loading,
    loading_sql,
    quality,
    quality_sql,
    sales,
    sales_sql,
    search,
    search_sql,
    vectors,
    vectors_sql,
)
from tests.support import assert_same_rows

REFERENCE_SQL = {
    loading.dim_user: loading_sql.USERS,
    loading.dim_product: loading_sql.PRODUCTS,
    loading.dim_date: loading_sql.CALENDAR,
    loading.fact_order_detail: loading_sql.ORDER_LINES,
    loading.fact_user_behavior: loading_sql.EVENTS,
    loading.ods_to_dwd_sync: loading_sql.ROW_COUNT_RECONCILIATION,
    loading.warehouse_init: loading_sql.TABLE_COUNTS,
    loading.warehouse_refresh: loading_sql.REVENUE_TREND,
    loading.ads_refresh: sales_sql.MART_TOTALS,
    loading.ttl_retention: loading_sql.RETENTION_COUNTS,
    sales.trade_user_1d: sales_sql.DAILY_USER_TRADE,
    sales.product_sale_1d: sales_sql.DAILY_PRODUCT_SALES,
    sales.product_sale_full_1d: sales_sql.PRODUCT_FUNNEL,
    sales.product_conversion_rate: sales_sql.CONVERSION_RATES,
    sales.traffic_stat_1h: sales_sql.HOURLY_TRAFFIC,
    sales.gmv_dashboard: sales_sql.DASHBOARD,
    sales.dashboard_publish: sales_sql.PUBLISHED_DASHBOARD,
    sales.gmv_calendar_growth: sales_sql.CALENDAR_GROWTH,
    sales.gmv_top_dims: sales_sql.DAILY_TOP_SELLERS,
    sales.top_products: sales_sql.RECENT_BEST_SELLERS,
    sales.popular_products: sales_sql.ALL_TIME_BEST_SELLERS,
    sales.top_users: sales_sql.TOP_SPENDERS,
    sales.layer_top_rows: sales_sql.TOP_ROWS_PER_VIEW,
    customers.user_portrait: customers_sql.PORTRAITS,
    customers.user_portrait_basic: customers_sql.BASIC_PORTRAITS,
    customers.user_segments: customers_sql.SEGMENTS,
    customers.user_rfm_quantiles: customers_sql.RFM_QUINTILES,
    customers.portrait_lookup: customers_sql.REQUESTED_PORTRAITS,
    customers.portrait_json_export: customers_sql.EXPORTED_PORTRAITS,
    customers.product_recommend: customers_sql.PREFERENCE_RECOMMENDATIONS,
    customers.recommendation_lookup: customers_sql.REQUESTED_RECOMMENDATIONS,
    customers.warehouse_lookups: customers_sql.LOOKUP_COUNTS,
    customers.recommend_feedback: customers_sql.RECOMMENDATION_FEEDBACK,
    customers.user_centroid_recommend: customers_sql.NEAREST_TO_REQUESTED_PURCHASES,
    search.product_search: search_sql.MATCHES_BY_MODE,
    search.product_vector_search: search_sql.VECTOR_MATCHES,
    search.product_dot_search: search_sql.DOT_PRODUCT_MATCHES,
    search.product_keyword_search: search_sql.KEYWORD_MATCHES,
    search.product_word_match_search: search_sql.WORD_MATCHES,
    search.product_hybrid_search: search_sql.FUSED_MATCHES,
    search.product_threshold_search: search_sql.IN_STOCK_MATCHES,
    search.personalised_search: search_sql.PERSONALISED_MATCHES,
    search.item_recommend: search_sql.SIMILAR_PRODUCTS_BY_REQUEST,
    search.document_search: search_sql.DOCUMENT_MATCHES,
    vectors.embed_changed_products: vectors_sql.REFRESH_ACTIONS,
    vectors.semantic_product_compact: vectors_sql.LATEST_ITEMS,
    vectors.vector_stats: vectors_sql.TABLE_SUMMARY,
    vectors.vector_version_distance: vectors_sql.VERSION_DISTANCES,
    vectors.embedding_cache_replay: vectors_sql.CACHE_REPLAY,
    documents.import_txt_paragraphs: documents_sql.TEXT_PARAGRAPHS,
    documents.wiki_document_sync: documents_sql.WIKI_ACTIONS,
    documents.document_soft_delete: documents_sql.STORE_AFTER_DELETES,
    documents.document_lookup: documents_sql.REQUESTED_DOCUMENTS,
    documents.doc_quality_metrics: documents_sql.DAILY_QUALITY,
    quality.data_quality_run: quality_sql.DAILY_METRICS,
    quality.dq_null_ratio: quality_sql.NULL_RATIOS,
    quality.dq_duplicate_ratio: quality_sql.DUPLICATE_RATIOS,
    quality.dq_freshness: quality_sql.TABLE_FRESHNESS,
    quality.dq_consistency: quality_sql.RECONCILIATION,
    quality.dq_history: quality_sql.RECENT_NULL_ALERTS,
    quality.enum_validation: quality_sql.ENUM_COUNTS,
    quality.dws_diagnosis: quality_sql.WINDOW_COVERAGE,
    quality.order_daily_profile: quality_sql.ORDERS_PER_DAY,
    quality.order_status_profile: quality_sql.ORDERS_PER_STATUS,
    incremental.gmv_1d_stream: incremental_sql.DAILY_REVENUE,
    incremental.product_conversion_stream: sales_sql.PRODUCT_INTEREST,
    incremental.user_sessions_stream: sales_sql.SESSIONS,
    incremental.doc_growth_stream: incremental_sql.DOCUMENT_GROWTH,
    incremental.cdc_dim_user_stream: incremental_sql.CHANGED_USERS,
    incremental.cdc_dim_product_merge: incremental_sql.CHANGED_PRODUCTS,
    incremental.cdc_order_fact_stream: incremental_sql.CHANGED_ORDER_LINES,
    incremental.cdc_gmv_restatement: incremental_sql.RESTATED_REVENUE,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, extract, result):
    assert_same_rows(result, extract.sql(REFERENCE_SQL[query]))
