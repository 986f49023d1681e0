"""Serve lookup requests from warehouse tables only. No table is modified, and a rerun overwrites the output."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from martloom.operators.combining import union_all
from martloom.operators.screening import (
    filter_valid_rows,
    first_failed_rule,
    filter_rejected_rows,
)
from martloom.plans import documents, portraits, product_vectors
from martloom.plans.requests import GET_DOCUMENT, GET_PORTRAIT, USER_RECOMMEND
from martloom.session import run_concurrently
from martloom.storage import catalog
from martloom.storage.scratch import save
from martloom.storage.warehouse import Warehouse

LOOKUPS = (GET_PORTRAIT, USER_RECOMMEND, GET_DOCUMENT)

LOOKUP_RULES = {
    "missing_doc_id": f"endpoint <> '{GET_DOCUMENT.name}' OR doc_id IS NOT NULL",
    "missing_user_id": f"endpoint = '{GET_DOCUMENT.name}' OR user_id IS NOT NULL",
    "invalid_top_k": f"endpoint <> '{USER_RECOMMEND.name}' OR coalesce(top_k, 1) >= 1",
}


def answer_lookups(
    requests: DataFrame, warehouse: Warehouse, output_dir: str
) -> DataFrame:
    """Write `portraits`, `recommendations`, `documents`, `rejected` and `vector_stats` under `output_dir`.

    Also writes and returns `requests`: each lookup's `status` ('ok', 'not_found' or 'invalid') and `result_count`.
    """
    lookups = requests.filter(
        col("endpoint").isin(*(endpoint.name for endpoint in LOOKUPS))
    )
    portrait_requests, recommendation_requests, document_requests = (
        endpoint.calls(filter_valid_rows(lookups, LOOKUP_RULES)) for endpoint in LOOKUPS
    )
    results = {
        "portraits": portraits.look_up(
            portrait_requests, warehouse[catalog.USER_PORTRAIT].read()
        ).filter("found"),
        "recommendations": _lookup_recommendations(recommendation_requests, warehouse),
        "documents": documents.look_up(
            document_requests, warehouse[catalog.DOCUMENT_STORE].read()
        ),
        "rejected": filter_rejected_rows(lookups, LOOKUP_RULES),
        "vector_stats": product_vectors.compute_vector_stats(
            warehouse[catalog.PRODUCT_VECTORS].read()
        ),
    }
    write_tasks = (
        partial(save, df, f"{output_dir}/{name}") for name, df in results.items()
    )
    *responses, _, _ = run_concurrently(warehouse.spark, *write_tasks)

    counts = (
        union_all(df.select("request_id") for df in responses)
        .groupBy("request_id")
        .count()
    )
    is_invalid = first_failed_rule(LOOKUP_RULES).isNotNull()
    status = (
        when(is_invalid, "invalid").when(isnull("count"), "not_found").otherwise("ok")
    )
    request_statuses = lookups.join(counts, "request_id", "left").select(
        "request_id",
        "endpoint",
        status.alias("status"),
        expr("int(coalesce(count, 0)) AS result_count"),
    )
    return save(request_statuses, f"{output_dir}/requests")


def _lookup_recommendations(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the stored preference recommendations for each request, limited to its `top_k` if set."""
    table = warehouse[catalog.PREFERENCE_RECOMMENDATIONS]
    request_params = requests.select("request_id", "user_id", "top_k")
    recommendations = request_params.join(
        table.read(table.partitions_of(request_params)), "user_id"
    ).filter("rank <= coalesce(top_k, rank)")
    return recommendations.select(
        "request_id",
        "user_id",
        "rank",
        "product_id",
        "product_name",
        "recommend_score",
        "recommend_reason",
    )
