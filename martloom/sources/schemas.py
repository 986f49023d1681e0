"""Declared schemas of the source tables and the allowed values of their enum columns."""

from collections.abc import Mapping

from martloom.functions.measures import PRICE_TYPE

# Maps column names to Spark SQL types, in table order.
Columns = Mapping[str, str]

TIME = "timestamp_ntz"
VECTOR = "array<float>"
STRINGS = "array<string>"

GENDERS = ("M", "F", "U")
ORDER_STATUSES = ("created", "paid", "shipped", "completed", "cancelled")
PAID_STATUSES = ("paid", "shipped", "completed")
BEHAVIOR_TYPES = ("view", "cart", "favorite", "click")
WIKI_STATUSES = ("draft", "published", "archived")
DOCUMENT_SOURCES = ("wiki", "log", "chat", "api", "manual", "txt")
SEARCH_MODES = ("vector", "keyword", "hybrid")


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


def to_struct_ddl(columns: Columns, without: tuple[str, ...] = ()) -> str:
    """Format the columns as a DDL struct type, excluding those in `without`."""
    return (
        "struct<"
        + ",".join(f"{name}:{columns[name]}" for name in columns if name not in without)
        + ">"
    )


USER_INFO = {
    "user_id": "bigint",
    "username": "string",
    "gender": "string",
    "age": "int",
    "city": "string",
    "register_time": TIME,
    "last_login_time": TIME,
    "user_level": "int",
    "is_deleted": "int",
}

PRODUCT_INFO = {
    "product_id": "bigint",
    "product_name": "string",
    "category_1": "string",
    "category_2": "string",
    "brand": "string",
    "price": PRICE_TYPE,
    "stock": "int",
    "description": "string",
    "created_time": TIME,
    "updated_time": TIME,
    "is_deleted": "int",
}

ORDER_INFO = {
    "order_id": "bigint",
    "user_id": "bigint",
    "order_status": "string",
    "total_amount": PRICE_TYPE,
    "payment_type": "string",
    "order_time": TIME,
    "payment_time": TIME,
    "deliver_time": TIME,
}

ORDER_DETAIL = {
    "id": "bigint",
    "order_id": "bigint",
    "product_id": "bigint",
    "quantity": "int",
    "price": PRICE_TYPE,
    "created_time": TIME,
}

USER_BEHAVIOR = {
    "id": "bigint",
    "user_id": "bigint",
    "product_id": "bigint",
    "behavior_type": "string",
    "behavior_time": TIME,
    "source": "string",
}

CHANGE_LOG = {
    "change_id": "bigint",
    "source_table": "string",
    "op": "string",
    "commit_time": TIME,
    "user_id": "bigint",
    "product_id": "bigint",
    "order_id": "bigint",
    "detail_id": "bigint",
    "user_row": to_struct_ddl(USER_INFO, without=("user_id",)),
    "product_row": to_struct_ddl(PRODUCT_INFO, without=("product_id",)),
    "order_row": to_struct_ddl(ORDER_INFO, without=("order_id", "user_id")),
    "detail_row": to_struct_ddl(ORDER_DETAIL, without=("id", "order_id", "product_id")),
}

SEMANTIC_PRODUCT = {
    "insert_seq": "bigint",
    "product_id": "bigint",
    "product_name": "string",
    "description": "string",
    "embedding": VECTOR,
    "category_1": "string",
    "category_2": "string",
    "brand": "string",
    "price": PRICE_TYPE,
    "created_at": TIME,
}

WIKI_DOCUMENTS = {
    "id": "bigint",
    "title": "string",
    "content": "string",
    "author": "string",
    "tags": "string",
    "status": "string",
    "view_count": "int",
    "created_at": TIME,
    "updated_at": TIME,
}

DOC_CHUNKS = {
    "insert_seq": "bigint",
    "doc_id": "string",
    "chunk_id": "string",
    "content": "string",
    "embedding": VECTOR,
    "title": "string",
    "author": "string",
    "source_type": "string",
    "tags": STRINGS,
    "metadata": "string",
    "created_at": TIME,
    "updated_at": TIME,
    "version": "int",
    "is_deleted": "int",
}

QUERY_LOGS = {
    "query_id": "string",
    "query_text": "string",
    "query_vector": VECTOR,
    "filters": "string",
    "top_k": "int",
    "result_count": "int",
    "latency_ms": "int",
    "cache_hit": "int",
    "logged_at": TIME,
}

IMPORT_FILES = {"file_name": "string", "content": "string", "received_at": TIME}

REQUEST_FILTERS = {
    "category_1": "string",
    "category_2": "string",
    "brand": "string",
    "min_price": "double",
    "max_price": "double",
    "source_type": "string",
    "tags": STRINGS,
    "date_from": TIME,
    "date_to": TIME,
    "author": "string",
}

API_REQUESTS = {
    "request_id": "bigint",
    "endpoint": "string",
    "requested_at": TIME,
    "user_id": "bigint",
    "product_id": "bigint",
    "doc_id": "string",
    "query_text": "string",
    "query_vector": VECTOR,
    "search_mode": "string",
    "top_k": "int",
    "filters": to_struct_ddl(REQUEST_FILTERS),
    "use_cache": "boolean",
    "rerank": "boolean",
    "exclude_same_category": "boolean",
}

ORDER_INTENT_SURVEY = {
    "answer_id": "bigint",
    "order_id": "bigint",
    "intent": "string",
    "answered_at": TIME,
}

SEARCH_JUDGEMENTS = {
    "judgement_id": "bigint",
    "request_id": "bigint",
    "chunk_id": "string",
    "judge": "string",
    "grade": "int",
}

OPERATIONAL_TABLES = {
    "ods_user_info": USER_INFO,
    "ods_product_info": PRODUCT_INFO,
    "ods_order_info": ORDER_INFO,
    "ods_order_detail": ORDER_DETAIL,
    "ods_user_behavior": USER_BEHAVIOR,
}

SOURCE_TABLES = OPERATIONAL_TABLES | {
    "ods_change_log": CHANGE_LOG,
    "semantic_product": SEMANTIC_PRODUCT,
    "wiki_documents": WIKI_DOCUMENTS,
    "doc_chunks": DOC_CHUNKS,
    "query_logs": QUERY_LOGS,
    "import_files": IMPORT_FILES,
    "api_requests": API_REQUESTS,
    "order_intent_survey": ORDER_INTENT_SURVEY,
    "search_judgements": SEARCH_JUDGEMENTS,
}
