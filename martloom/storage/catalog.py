"""Definitions of all warehouse tables, grouped by layer."""

from dataclasses import replace
from datetime import date

from martloom.functions.measures import AMOUNT_TYPE, PRICE_TYPE
from martloom.sources import schemas
from martloom.sources.schemas import STRINGS, TIME, VECTOR, Columns
from martloom.storage.table import Partitioning, TableSpec


def _count_columns(*names: str) -> Columns:
    return dict.fromkeys(names, "bigint")


# ods: change data capture (CDC) history of the source tables.


def _change_table_spec(name: str, source_columns: Columns) -> TableSpec:
    key = next(iter(source_columns))
    columns = {
        "change_id": "bigint",
        "op": "string",
        "commit_time": TIME,
    } | source_columns
    return TableSpec(
        "ods",
        name,
        columns,
        (key, "change_id"),
        Partitioning("id_range", key),
        sort_by=(key,),
    )


# Applied changes. The order and order line tables also include the rows of the initial snapshot.
USER_CHANGES = _change_table_spec("user_changes", schemas.USER_INFO)
PRODUCT_CHANGES = _change_table_spec("product_changes", schemas.PRODUCT_INFO)
ORDER_CHANGES = _change_table_spec("order_changes", schemas.ORDER_INFO)
LINE_CHANGES = _change_table_spec("line_changes", schemas.ORDER_DETAIL)

# Maps each order to all of its current and former lines.
ORDER_LINE_INDEX = TableSpec(
    "ods",
    "lines_of_orders",
    {"order_id": "bigint", "id": "bigint"},
    keys=("order_id", "id"),
    partitioning=Partitioning("id_range", "order_id"),
    sort_by=("order_id",),
)

# dwd: conformed dimensions and facts.

DIM_USER = TableSpec(
    "dwd",
    "dim_user",
    {
        "user_id": "bigint",
        "username": "string",
        "gender": "string",
        "age": "int",
        "city": "string",
        "register_date": "date",
        "user_level": "int",
        "is_active": "int",
        "update_time": TIME,
    },
    keys=("user_id",),
    partitioning=Partitioning("id_range", "user_id"),
    sort_by=("user_id",),
)

DIM_PRODUCT = TableSpec(
    "dwd",
    "dim_product",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category_1": "string",
        "category_2": "string",
        "brand": "string",
        "price": PRICE_TYPE,
        "stock": "int",
        "description": "string",
        "update_time": TIME,
    },
    keys=("product_id",),
    partitioning=Partitioning("id_range", "product_id"),
    sort_by=("product_id",),
)

DIM_DATE = TableSpec(
    "dwd",
    "dim_date",
    {
        "date_id": "date",
        **dict.fromkeys(("year", "quarter", "month", "day", "week", "weekday"), "int"),
        "is_weekend": "int",
        "is_holiday": "int",
    },
    keys=("date_id",),
)

FACT_ORDER_DETAIL = TableSpec(
    "dwd",
    "fact_order_detail",
    {
        "order_detail_id": "bigint",
        "order_id": "bigint",
        "user_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "price": PRICE_TYPE,
        "amount": AMOUNT_TYPE,
        "order_status": "string",
        "payment_type": "string",
        "order_date": "date",
        "order_time": TIME,
        "payment_time": TIME,
        "etl_time": TIME,
        "data_source": "string",
    },
    keys=("order_detail_id",),
    partitioning=Partitioning("month", "order_date"),
    sort_by=("order_date",),
)

# CDC layout of the same table: day partitions nested under months, so a change rewrites only the affected days.
CDC_ORDER_FACT = replace(
    FACT_ORDER_DETAIL,
    partitioning=Partitioning("day", "order_date", inside="month"),
    sort_by=("order_id",),
)

FACT_USER_BEHAVIOR = TableSpec(
    "dwd",
    "fact_user_behavior",
    {
        "id": "bigint",
        "user_id": "bigint",
        "product_id": "bigint",
        "behavior_type": "string",
        "behavior_date": "date",
        "behavior_time": TIME,
        "source": "string",
        "etl_time": TIME,
    },
    keys=("id",),
    partitioning=Partitioning("month", "behavior_date", arrives_grouped=True),
)

QUALITY_MONITOR = TableSpec(
    "dwd",
    "data_quality_monitor",
    {
        "table_name": "string",
        "check_date": "date",
        "metric_name": "string",
        "metric_value": "double",
        "threshold": "double",
        "is_abnormal": "int",
    },
    keys=("table_name", "check_date", "metric_name"),
    partitioning=Partitioning("month", "check_date"),
)

# dws: rollups, incremental views maintained by streams, and the state tables for those views.

TRADE_USER_1D = TableSpec(
    "dws",
    "trade_user_1d",
    {
        "user_id": "bigint",
        "dt": "date",
        **_count_columns("order_count", "payment_count"),
        "total_amount": AMOUNT_TYPE,
        "product_count": "bigint",
        "avg_price": PRICE_TYPE,
        "update_time": TIME,
    },
    keys=("user_id", "dt"),
    partitioning=Partitioning("month", "dt"),
    sort_by=("dt",),
)

_PRODUCT_DAY_COLUMNS = {"product_id": "bigint", "dt": "date"}
_SALES_COLUMNS = {
    **_count_columns("order_count", "sale_count"),
    "sale_amount": AMOUNT_TYPE,
}
_ENGAGEMENT_COLUMNS = _count_columns("view_count", "cart_count", "favorite_count")
_BATCH_COLUMNS = {"batch_id": "bigint"}

PRODUCT_SALE_1D = TableSpec(
    "dws",
    "product_sale_1d",
    {**_PRODUCT_DAY_COLUMNS, **_SALES_COLUMNS, "update_time": TIME},
    keys=("product_id", "dt"),
    partitioning=Partitioning("month", "dt"),
    sort_by=("dt",),
)

PRODUCT_SALE_FULL_1D = replace(
    PRODUCT_SALE_1D,
    name="product_sale_full_1d",
    columns={**_PRODUCT_DAY_COLUMNS, **_SALES_COLUMNS, **_ENGAGEMENT_COLUMNS},
)

PRODUCT_SALE_PARTIALS = replace(
    PRODUCT_SALE_1D,
    name="product_sale_partials",
    columns={
        **_PRODUCT_DAY_COLUMNS,
        "sale_count": "bigint",
        "sale_amount": AMOUNT_TYPE,
        "partial_rows": "bigint",
    },
)

_SOURCE_HOUR_COLUMNS = {"dt": "date", "hour": "int", "source": "string"}

TRAFFIC_STAT_1H = TableSpec(
    "dws",
    "traffic_stat_1h",
    {
        **_SOURCE_HOUR_COLUMNS,
        **_count_columns("uv", "pv", "session_count"),
        "avg_session_duration": "double",
    },
    keys=tuple(_SOURCE_HOUR_COLUMNS),
    partitioning=Partitioning("month", "dt"),
)

TRAFFIC_VIEW = replace(
    TRAFFIC_STAT_1H,
    name="mv_traffic_1h",
    columns={**_SOURCE_HOUR_COLUMNS, **_count_columns("event_count", "pv", "uv")},
)

GMV_VIEW = TableSpec(
    "dws",
    "mv_gmv_1d",
    {"dt": "date", "gmv": AMOUNT_TYPE, **_count_columns("order_count", "user_count")},
    keys=("dt",),
    partitioning=Partitioning("month", "dt"),
)

GMV_BEFORE_CHANGES = replace(GMV_VIEW, name="gmv_1d_before_changes", partitioning=None)

PAID_ORDERS_SEEN = TableSpec(
    "dws",
    "paid_orders_seen",
    {
        "order_date": "date",
        "order_id": "bigint",
        "user_id": "bigint",
        "amount": AMOUNT_TYPE,
        **_BATCH_COLUMNS,
    },
    keys=("order_id", "batch_id"),
    partitioning=Partitioning("month", "order_date"),
    sort_by=("order_date",),
)

PENDING_ORDER_LINES = TableSpec(
    "dws", "lines_awaiting_orders", schemas.ORDER_DETAIL | _BATCH_COLUMNS, keys=("id",)
)

CONVERSION_VIEW = TableSpec(
    "dws",
    "mv_product_conversion",
    {**_PRODUCT_DAY_COLUMNS, **_ENGAGEMENT_COLUMNS, **_BATCH_COLUMNS},
    keys=("product_id", "dt"),
    partitioning=Partitioning("day", "dt"),
)

# Sessions are partitioned by end date. The rare sessions lasting a day or longer share a sentinel partition, so
# finding all sessions near a given time only requires scanning a few known partitions.
LONG_SESSION_SENTINEL_DATE = date(9999, 12, 31)
_SESSION_DAY = f"IF(session_end - session_start < INTERVAL 1 DAY, date(session_end), DATE '{LONG_SESSION_SENTINEL_DATE}')"

USER_SESSIONS = TableSpec(
    "dws",
    "user_sessions",
    {
        "user_id": "bigint",
        "source": "string",
        "session_start": TIME,
        "session_end": TIME,
        **_count_columns("event_count", "pv"),
        **_BATCH_COLUMNS,
    },
    keys=("user_id", "source", "session_end"),
    partitioning=Partitioning("day", _SESSION_DAY),
)

QUERIES_SEEN = TableSpec(
    "dws",
    "queries_seen",
    {
        "query_id": "string",
        "query_date": "date",
        "cache_hit": "int",
        "latency_ms": "int",
    },
    keys=("query_id",),
    partitioning=Partitioning("week", "query_date"),
    sort_by=("query_date",),
)

QUERY_STATS_VIEW = TableSpec(
    "dws",
    "mv_query_stats",
    {
        "query_date": "date",
        "cache_hit": "int",
        "query_count": "bigint",
        **dict.fromkeys(("avg_latency", "p50_latency", "p99_latency"), "double"),
    },
    keys=("query_date", "cache_hit"),
    partitioning=Partitioning("day", "query_date"),
)

DOC_GROWTH_VIEW = TableSpec(
    "dws",
    "mv_doc_growth",
    {
        "doc_date": "date",
        "source_type": "string",
        **_count_columns("doc_count", "deleted_count"),
    },
    keys=("doc_date", "source_type"),
    partitioning=Partitioning("month", "doc_date"),
)

# ads: data marts.

GMV_DASHBOARD = TableSpec(
    "ads",
    "gmv_dashboard",
    {
        "dt": "date",
        "gmv": AMOUNT_TYPE,
        **_count_columns("order_count", "user_count", "product_count"),
        "gmv_yoy": "double",
        "gmv_mom": "double",
        **dict.fromkeys(("top_category", "top_brand", "top_city"), "string"),
        "update_time": TIME,
    },
    keys=("dt",),
)

USER_PORTRAIT = TableSpec(
    "ads",
    "user_portrait",
    {
        "user_id": "bigint",
        "username": "string",
        "gender": "string",
        "age": "int",
        "city": "string",
        "user_level": "int",
        "recency": "int",
        "frequency": "bigint",
        "monetary": AMOUNT_TYPE,
        "rfm_score": "double",
        "user_type": "string",
        "prefer_category": STRINGS,
        "prefer_brand": STRINGS,
        "prefer_price_range": "string",
        "avg_order_amount": "double",
        "total_orders": "bigint",
        "last_order_date": "date",
        "update_time": TIME,
    },
    keys=("user_id",),
    sort_by=("user_id",),
)

_RECOMMENDATION_COLUMNS = {
    "user_id": "bigint",
    "rank": "int",
    "product_id": "bigint",
    "product_name": "string",
    "recommend_score": "double",
    "recommend_reason": "string",
    "profile_text": "string",
    "recommend_time": TIME,
    "is_clicked": "int",
    "is_purchased": "int",
}

# The recommendation table is read as a whole, but each method writes only its own partition.
RECOMMENDATIONS = TableSpec(
    "ads",
    "product_recommend",
    _RECOMMENDATION_COLUMNS | {"method": "string"},
    ("method", "user_id", "product_id"),
)
RECOMMENDATIONS_BY_METHOD = tuple(
    TableSpec(
        "ads",
        f"product_recommend/method={method}",
        _RECOMMENDATION_COLUMNS,
        keys=("user_id", "product_id"),
        partitioning=Partitioning("id_range", "user_id"),
        sort_by=("user_id", "rank"),
    )
    for method in ("preference", "profile", "centroid")
)
PREFERENCE_RECOMMENDATIONS, PROFILE_RECOMMENDATIONS, CENTROID_RECOMMENDATIONS = (
    RECOMMENDATIONS_BY_METHOD
)

# vector: embeddings, the vector index, the document store and its query log.

# The model and input text hash for each embedding; null for externally generated embeddings.
EMBEDDING_LINEAGE_COLUMNS = {"model": "string", "text_md5": "string"}

PRODUCT_VECTORS = TableSpec(
    "vector",
    "semantic_product",
    schemas.SEMANTIC_PRODUCT | EMBEDDING_LINEAGE_COLUMNS,
    keys=("product_id",),
    partitioning=Partitioning("id_range", "product_id"),
)

PRODUCT_NEIGHBOURS = TableSpec(
    "vector",
    "product_neighbours",
    {
        "product_id": "bigint",
        "rank": "int",
        "similar_product_id": "bigint",
        "similarity_score": "double",
    },
    keys=("product_id", "rank"),
    sort_by=("product_id", "rank"),
)

ORDER_VECTORS = TableSpec(
    "vector",
    "semantic_order",
    {
        "order_id": "bigint",
        "user_id": "bigint",
        "order_date": "date",
        "order_text": "string",
        "embedding": VECTOR,
        "intent_label": "string",
    },
    keys=("order_id",),
    partitioning=Partitioning("month", "order_date"),
)

TEXT_VECTORS = TableSpec(
    "vector",
    "text_vectors",
    {
        "kind": "string",
        "text_md5": "string",
        "input_md5": "string",
        "embedding": VECTOR,
    },
    keys=("kind", "text_md5"),
)

EMBEDDING_CACHE = TableSpec(
    "vector",
    "embedding_cache",
    {"cache_key": "string", "embedding": VECTOR, "embedded_at": TIME},
    keys=("cache_key",),
)

INDEX_CELLS = TableSpec(
    "vector",
    "product_index_cells",
    {
        "cell_id": "int",
        "centroid": "array<double>",
        "size": "bigint",
        "spread": "double",
        "index_params": "string",
        "item_count": "bigint",
    },
    keys=("cell_id",),
)

# A cell's items are co-located in one partition, where searches use file statistics for data skipping. One
# partition per cell would require listing hundreds of thousands of directories.
INDEX_ITEMS = TableSpec(
    "vector",
    "product_index_items",
    {
        "product_id": "bigint",
        "cell_id": "int",
        "distance": "double",
        "vector": VECTOR,
        "category_1": "string",
        "category_2": "string",
        "brand": "string",
        "price": PRICE_TYPE,
    },
    keys=("product_id",),
    partitioning=Partitioning("id_range", "cell_id", id_bits=6),
    sort_by=("cell_id",),
)

# Source file lineage for each chunk; null for chunks that were not imported from a file.
CHUNK_LINEAGE_COLUMNS = {
    "file_name": "string",
    "file_md5": "string",
    "doc_index": "int",
}

DOCUMENT_STORE = TableSpec(
    "vector",
    "doc_chunks",
    schemas.DOC_CHUNKS | CHUNK_LINEAGE_COLUMNS | EMBEDDING_LINEAGE_COLUMNS,
    keys=("insert_seq",),
    partitioning=Partitioning("month", "created_at"),
    sort_by=("doc_id",),
)

# Files already imported into the document store, with the maximum `insert_seq` for each file.
IMPORTED_FILES = TableSpec(
    "vector",
    "imported_files",
    {"file_name": "string", "file_md5": "string", "last_seq": "bigint"},
    keys=("file_name", "file_md5"),
)

QUERY_LOG = TableSpec(
    "vector",
    "query_logs",
    schemas.QUERY_LOGS,
    keys=("query_id",),
    partitioning=Partitioning("day", "logged_at", arrives_grouped=True),
)

# quarantine: rejected rows and their rejection reasons.

_REASON_COLUMNS = {"reason": "string"}

REJECTED_LINES = TableSpec(
    "quarantine",
    "rejected_order_lines",
    schemas.ORDER_DETAIL | _REASON_COLUMNS,
    ("id",),
)
REJECTED_EVENTS = TableSpec(
    "quarantine", "rejected_events", schemas.USER_BEHAVIOR | _REASON_COLUMNS, ("id",)
)

REJECTED_DOCUMENTS = TableSpec(
    "quarantine",
    "rejected_documents",
    {
        **CHUNK_LINEAGE_COLUMNS,
        "doc_id": "string",
        "received_at": TIME,
        **_REASON_COLUMNS,
    },
    keys=tuple(CHUNK_LINEAGE_COLUMNS),
)

REJECTED_VALUES = TableSpec(
    "quarantine",
    "rejected_enum_values",
    {
        "table_name": "string",
        "column_name": "string",
        "row_id": "bigint",
        "value": "string",
        **_REASON_COLUMNS,
    },
    keys=("table_name", "column_name", "row_id"),
)


def rejected_changes_spec(change_spec: TableSpec) -> TableSpec:
    """Return the quarantine table spec for change log entries rejected from `change_spec`."""
    return TableSpec(
        "quarantine",
        f"rejected_{change_spec.name}",
        schemas.CHANGE_LOG | _REASON_COLUMNS,
        ("change_id",),
    )


# Tables exposed for ad hoc SQL queries.
SQL_TABLES = (
    DIM_USER,
    DIM_PRODUCT,
    DIM_DATE,
    FACT_ORDER_DETAIL,
    FACT_USER_BEHAVIOR,
    QUALITY_MONITOR,
    TRADE_USER_1D,
    PRODUCT_SALE_1D,
    PRODUCT_SALE_FULL_1D,
    TRAFFIC_STAT_1H,
    TRAFFIC_VIEW,
    GMV_VIEW,
    CONVERSION_VIEW,
    USER_SESSIONS,
    QUERY_STATS_VIEW,
    DOC_GROWTH_VIEW,
    GMV_DASHBOARD,
    USER_PORTRAIT,
    RECOMMENDATIONS,
    PRODUCT_VECTORS,
    PRODUCT_NEIGHBOURS,
    ORDER_VECTORS,
    TEXT_VECTORS,
    DOCUMENT_STORE,
    QUERY_LOG,
    REJECTED_LINES,
    REJECTED_EVENTS,
    REJECTED_DOCUMENTS,
    REJECTED_VALUES,
)
