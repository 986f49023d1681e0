"""Defaults, validation rules and filtering for batches of service requests."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martloom.functions.text import sql_list
from martloom.operators.screening import Rules, filter_valid_rows, filter_rejected_rows
from martloom.sources.schemas import SEARCH_MODES


@dataclass(frozen=True)
class Endpoint:
    """A request type with its field defaults and validation rules. Defaults are applied before validation."""

    name: str
    defaults: Mapping[str, int | str | bool] = field(default_factory=dict)
    rules: Rules = field(default_factory=dict)

    def calls(self, requests: DataFrame) -> DataFrame:
        """Return all requests to this endpoint with defaults applied."""
        endpoint_requests = requests.filter(col("endpoint") == self.name)
        return (
            endpoint_requests.fillna(dict(self.defaults))
            if self.defaults
            else endpoint_requests
        )

    def valid(self, requests: DataFrame, **extra_rules: str) -> DataFrame:
        """Return the requests that pass validation."""
        return filter_valid_rows(self.calls(requests), {**self.rules, **extra_rules})

    def invalid(self, requests: DataFrame, **extra_rules: str) -> DataFrame:
        """Return the requests that fail validation, each with its rejection `reason`."""
        return filter_rejected_rows(self.calls(requests), {**self.rules, **extra_rules})


def _build_limit_rules(max_text_length: int, max_top_k: int) -> Rules:
    return {
        "invalid_query_text": f"length(query_text) BETWEEN 1 AND {max_text_length}",
        "invalid_top_k": f"top_k BETWEEN 1 AND {max_top_k}",
    }


PRODUCT_SEARCH = Endpoint(
    "product_search",
    {"top_k": 10, "search_mode": "vector"},
    _build_limit_rules(500, 50),
)
DOCUMENT_SEARCH = Endpoint(
    "document_search", {"top_k": 10, "rerank": False}, _build_limit_rules(1000, 100)
)
SIMILAR_PRODUCTS = Endpoint(
    "product_recommend",
    {"top_k": 5, "exclude_same_category": False},
    {
        "invalid_top_k": "top_k BETWEEN 1 AND 20",
        "missing_product_id": "product_id IS NOT NULL",
    },
)
VECTORIZE_PRODUCT = Endpoint("product_vectorize")
USER_RECOMMEND = Endpoint("user_recommend")
GET_PORTRAIT = Endpoint("user_portrait")
GET_DOCUMENT = Endpoint("document_get")
DELETE_DOCUMENT = Endpoint("document_delete")

# Additional validation rule for product searches that are routed by `search_mode`.
SEARCH_MODE_RULES = {"invalid_search_mode": f"search_mode IN {sql_list(SEARCH_MODES)}"}
