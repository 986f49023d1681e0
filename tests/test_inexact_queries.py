"""Tests for approximate and model-based queries: exact checks where possible, tolerances otherwise."""

import hashlib
import math
import re
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from martloom.operators.embedding import QUERY_PREFIX, hashing_model
from martloom.plans.document_search import (
    model_reranker,
    evaluate_ranking,
    search_and_rerank,
)
from martloom.plans.requests import DOCUMENT_SEARCH
from martloom.queries import (
    customers,
    customers_sql,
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
from martloom.sources.extract import Extract
from tests.support import (
    assert_rows_within_tolerance,
    assert_same_rows,
    assert_unit_vectors,
    group_by_key,
    recall,
    records,
    write_extract,
)

# Approximate search -> (exact reference SQL, query column, item column, score column).
APPROXIMATE_SEARCHES = {
    search.product_ann_search: (
        search_sql.VECTOR_MATCHES,
        "request_id",
        "product_id",
        "similarity_score",
    ),
    search.item_recommend_all: (
        search_sql.SIMILAR_PRODUCTS_BY_PRODUCT,
        "product_id",
        "similar_product_id",
        "similarity_score",
    ),
    search.query_log_ann_search: (
        search_sql.REPLAYED_SEARCHES,
        "query_id",
        "insert_seq",
        "similarity_score",
    ),
    customers.user_centroid_recommend_all: (
        customers_sql.NEAREST_TO_PURCHASES,
        "user_id",
        "product_id",
        "recommend_score",
    ),
}

# Embedding query -> (reference SQL for the non-embedding columns, column that determines the embedding).
EMBEDDING_QUERIES = {
    vectors.vectorize_products: (vectors_sql.PRODUCT_TEXTS, "embed_text"),
    vectors.vectorize_requested_products: (vectors_sql.UPSERTED_ITEMS, "embed_text"),
    vectors.semantic_order: (vectors_sql.ORDER_TEXTS, "order_text"),
    vectors.embed_texts: (vectors_sql.TEXT_DIGESTS, "input_md5"),
}


@pytest.mark.parametrize(
    "query", APPROXIMATE_SEARCHES, ids=lambda query: query.__name__
)
def test_approximate_search_is_complete_with_high_recall(query, extract, result):
    reference_sql, *columns = APPROXIMATE_SEARCHES[query]
    all_pairs_sql, num_replacements = re.subn(
        r"QUALIFY rank <= \w+\s*$", "", reference_sql
    )
    assert num_replacements == 1
    assert (
        recall(result, extract.sql(reference_sql), extract.sql(all_pairs_sql), *columns)
        >= 0.9
    )


@pytest.mark.parametrize("query", EMBEDDING_QUERIES, ids=lambda query: query.__name__)
def test_texts_match_reference_and_equal_texts_get_equal_unit_vectors(
    query, extract, result
):
    reference_sql, text_col = EMBEDDING_QUERIES[query]
    assert_same_rows(result.drop_columns("embedding"), extract.sql(reference_sql))
    embeddings = {
        (row[text_col], tuple(row["embedding"]))
        for row in records(result)
        if row[text_col] is not None
    }
    assert len(embeddings) == len(dict(embeddings))
    assert_unit_vectors(dict(embeddings).values())


def test_approximate_daily_user_counts_are_within_tolerance(spark, extract):
    estimates = sales.gmv_daily_approx(spark, extract.folder)
    assert_rows_within_tolerance(
        estimates, extract.sql(sales_sql.DAILY_TOTALS), ["dt"], "user_count", 0.05
    )


def test_approximate_distinct_key_counts_are_within_tolerance(spark, extract):
    estimates = quality.dq_duplicate_ratio_approx(spark, extract.folder).toArrow()
    columns = ["table_name", "row_count", "distinct_keys"]
    exact = extract.sql(quality_sql.DUPLICATE_RATIOS)
    assert_rows_within_tolerance(
        estimates.select(columns),
        exact.select(columns),
        ["table_name"],
        "distinct_keys",
        0.03,
    )
    for row in records(estimates):
        assert (
            row["duplicate_ratio"]
            == (row["row_count"] - row["distinct_keys"]) / max(row["row_count"], 1)
            >= 0
        )


def test_cosine_similarity_is_higher_for_documents_containing_query_terms(
    spark, sample
):
    embeddings = {
        (row.kind, row.text_md5): row.embedding
        for row in vectors.embed_texts(spark, sample.folder).collect()
    }
    queries = [
        row["query_text"]
        for row in sample.rows("SELECT DISTINCT query_text FROM query_logs")
    ]
    contents = [
        row["content"]
        for row in sample.rows(
            "SELECT DISTINCT content FROM doc_chunks WHERE content <> ''"
        )
    ]

    def stack_embeddings(kind, texts):
        return np.array(
            [embeddings[kind, hashlib.md5(text.encode()).hexdigest()] for text in texts]
        )

    similarities = (
        stack_embeddings("query", queries) @ stack_embeddings("document", contents).T
    )
    has_query_term = np.array(
        [
            [any(word in text for word in query.split()) for text in contents]
            for query in queries
        ]
    )
    assert (
        similarities[has_query_term].mean()
        > similarities[~has_query_term].mean() + 0.03
    )


def test_ivf_index_contains_each_searchable_product_once(spark, extract):
    embeddings = {
        row["product_id"]: tuple(row["embedding"])
        for row in extract.rows(vectors_sql.SEARCHABLE_ITEMS)
    }
    assignments = vectors.ivf_index_build(spark, extract.folder).collect()
    assert sorted(row.product_id for row in assignments) == sorted(embeddings)
    assert all(
        0 <= row.cell_id < math.ceil(math.sqrt(len(embeddings))) for row in assignments
    )
    assert len(
        {(embeddings[row.product_id], row.cell_id) for row in assignments}
    ) == len(set(embeddings.values()))


def test_recall_and_scanned_share_increase_with_probe_count(spark, sample):
    report = {
        row.probes: row
        for row in vectors.ann_recall_report(spark, sample.folder).collect()
    }
    for metric in ("recall", "scanned_share"):
        curve = [report[probes][metric] for probes in (1, 2, 4, 8, 16, 32, 0)]
        assert curve == sorted(curve)
        assert curve[-2:] == [1, 1]
    assert report[1].recall > 3 * report[1].scanned_share > 0


def test_recall_report_has_null_metrics_for_empty_input(spark, empty):
    report = vectors.ann_recall_report(spark, empty.folder).collect()
    assert [tuple(row)[1:] for row in report] == [(0, None, None)] * 7


def _embed(texts, width=64):
    matrix = hashing_model(width)(texts).reshape(-1, width)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_text_search_matches_brute_force_and_finds_queried_category(spark, sample):
    width = search.TEXT_SEARCH_EMBEDDER.width
    products = sample.rows(vectors_sql.PRODUCT_TEXTS)
    product_vectors = _embed([row["embed_text"] for row in products], width)
    categories = {row["category_2"] for row in products}
    unfiltered = sample.rows(
        "FROM api_requests WHERE filters IS NULL AND coalesce(search_mode, 'vector') = 'vector'"
    )
    results = group_by_key(
        search.product_text_search(spark, sample.folder).orderBy("rank"), "request_id"
    )

    category_matches = []
    for request in (
        request for request in unfiltered if request["request_id"] in results
    ):
        text, rows = request["query_text"], results[request["request_id"]]
        top_scores = np.sort(product_vectors @ _embed([QUERY_PREFIX + text], width)[0])[
            ::-1
        ][: request["top_k"] or 10]
        assert [row["similarity_score"] for row in rows] == pytest.approx(
            top_scores, abs=1e-5
        )
        category_matches += (
            [rows[0]["category_2"] == text] if text in categories else []
        )
    assert len(category_matches) > 5 and np.mean(category_matches) > 0.8


def test_text_search_does_not_require_query_vectors(spark, odd):
    answered_ids = {
        row.request_id
        for row in search.product_text_search(spark, odd.folder).collect()
    }
    assert answered_ids & {
        row["request_id"]
        for row in odd.rows("FROM api_requests WHERE query_vector IS NULL")
    }


def _profile_text(products):
    def format_top_values(column):
        counts = Counter(product[column] for product in products if product[column])
        return ", ".join(sorted(counts, key=lambda value: (-counts[value], value))[:3])

    return f"喜欢购买 {format_top_values('category_1')} 类商品，偏好品牌 {format_top_values('brand')}"


def test_profile_recommendations_exclude_purchases_and_have_exact_scores_and_high_recall(
    spark, extract
):
    products = {
        row["product_id"]: row for row in extract.rows(vectors_sql.PRODUCT_TEXTS)
    }
    product_vectors = _embed([row["embed_text"] for row in products.values()])
    purchases = group_by_key(extract.sql(loading_sql.PAID_LINES), "user_id")
    best_sellers = {
        row["rank"]: row["product_id"]
        for row in extract.rows(sales_sql.ALL_TIME_BEST_SELLERS)
    }
    recommendations = group_by_key(
        customers.user_vector_recommend(spark, extract.folder), "user_id"
    )
    assert set(recommendations) == {
        row["user_id"] for row in extract.rows("FROM ods_user_info")
    }

    top_k_hits = []
    for user_id, rows in recommendations.items():
        rows.sort(key=lambda row: row["rank"])
        purchased_ids = {
            line["product_id"] for line in purchases.get(user_id, [])
        } & set(products)
        explanations = {(row["profile_text"], row["recommend_reason"]) for row in rows}
        if not purchased_ids:
            assert explanations == {(None, "热门商品推荐")}
            assert {row["rank"]: row["product_id"] for row in rows} == best_sellers
            continue
        profile = _profile_text([products[key] for key in purchased_ids])
        assert explanations == {(profile, "基于用户画像的向量推荐")}
        scores = {
            key: score
            for key, score in zip(products, product_vectors @ _embed([profile])[0])
            if key not in purchased_ids
        }
        top_scores, actual_scores = sorted(scores.values(), reverse=True)[:10], [
            row["recommend_score"] for row in rows
        ]
        assert len({row["product_id"] for row in rows}) == len(rows) == len(top_scores)
        assert actual_scores == sorted(actual_scores, reverse=True)
        assert actual_scores == pytest.approx(
            [scores[row["product_id"]] for row in rows], abs=1e-5
        )
        top_k_hits += [score >= top_scores[-1] - 1e-5 for score in actual_scores]
    assert sum(top_k_hits) >= 0.9 * len(top_k_hits)


def _matches_filters(filters, chunk):
    filters = filters or {}
    date_range = filters.get("date_from"), filters.get("date_to")
    return (
        all(
            filters.get(name) in (None, "", chunk[name])
            for name in ("source_type", "author")
        )
        and (
            not filters.get("tags")
            or (set(filters["tags"]) - {None}) & set(chunk["tags"])
        )
        and (
            None in date_range or date_range[0] <= chunk["created_at"] <= date_range[1]
        )
    )


def test_document_text_search_matches_brute_force(spark, extract):
    chunks = extract.rows("FROM doc_chunks WHERE is_deleted = 0 AND content <> ''")
    chunk_vectors = _embed([chunk["content"] for chunk in chunks])
    valid_predicate = "length(query_text) BETWEEN 1 AND 1000 AND coalesce(top_k, 10) BETWEEN 1 AND 100"
    requests = extract.rows(
        f"FROM api_requests WHERE endpoint = 'document_search' AND {valid_predicate}"
    )
    results = group_by_key(
        search.document_text_search(spark, extract.folder).orderBy("rank"), "request_id"
    )
    last_miss_at = {}

    for request in sorted(
        requests, key=lambda request: (request["requested_at"], request["request_id"])
    ):
        text, time, rows = (
            request["query_text"],
            request["requested_at"],
            results.pop(request["request_id"], []),
        )
        use_cache = request["use_cache"] is not False
        is_hit = use_cache and time - last_miss_at.get(text, datetime.min) < timedelta(
            hours=1
        )
        last_miss_at |= {text: time} if use_cache and not is_hit else {}
        query_vector = _embed([QUERY_PREFIX + text])[0]
        scored = zip(chunks, chunk_vectors @ query_vector)
        scores = {
            chunk["insert_seq"]: score
            for chunk, score in scored
            if _matches_filters(request["filters"], chunk)
        }
        top_scores = pytest.approx(
            sorted(scores.values(), reverse=True)[: request["top_k"] or 10], abs=1e-5
        )
        assert (
            [row["similarity_score"] for row in rows]
            == top_scores
            == [scores[row["insert_seq"]] for row in rows]
        )
        assert all(
            row["cache_hit"] is is_hit
            and np.allclose(row["query_embedding"], query_vector)
            for row in rows
        )
    assert not results


def test_evaluate_ranking_discounts_grades_by_rank_and_deduplicates_chunks(spark):
    results = [(1, 1, "a"), (1, 2, "a"), (1, 3, "b"), (2, 1, "ungraded"), (3, 1, "a")]
    grades = [
        (1, "a", 1),
        (1, "a", 2),
        (1, "b", 3),
        (1, "b", -1),
        (2, "unfound", 3),
        (3, "a", None),
    ]
    metrics = evaluate_ranking(
        spark.createDataFrame(results, "request_id int, rank int, chunk_id string"),
        spark.createDataFrame(grades, "request_id int, chunk_id string, grade int"),
    )
    assert metrics.collect() == [(2, (1.5 + 3 / 2) / 2, 1.5 / 2)]


def test_reranking_improves_mean_dcg(spark, sample):
    metrics = {
        row.ranking: row
        for row in search.document_rerank_quality(spark, sample.folder).collect()
    }
    assert metrics["reranked"].requests == metrics["similarity"].requests > 100
    assert metrics["reranked"].mean_dcg > metrics["similarity"].mean_dcg


def test_reranking_promotes_chunks_containing_query_terms(spark, sample):
    contents = {
        row["insert_seq"]: row["content"] for row in sample.rows("FROM doc_chunks")
    }
    query_texts = {
        row["request_id"]: row["query_text"] for row in sample.rows("FROM api_requests")
    }

    def count_top_result_matches(rows):
        top_results = [
            (query_texts[row["request_id"]], contents[row["insert_seq"]])
            for row in rows
            if row["rank"] == 1
        ]
        return sum(
            word in content
            for text, content in top_results
            for word in set(text.split())
        )

    baseline = sample.rows(search_sql.DOCUMENT_MATCHES)
    reranked = records(search.document_model_rerank(spark, sample.folder))
    result_counts = Counter(row["request_id"] for row in baseline)
    assert Counter(row["request_id"] for row in reranked) == result_counts
    assert all(
        row["vector_rank"] <= 2 * result_counts[row["request_id"]] for row in reranked
    )
    assert count_top_result_matches(reranked) > 1.1 * count_top_result_matches(baseline)


def test_reranking_handles_edge_case_texts(spark, odd):
    reranked = records(search.document_model_rerank(spark, odd.folder))
    assert len(reranked) == len(odd.rows(search_sql.DOCUMENT_MATCHES))
    assert all(-1 <= row["rerank_score"] <= 1 for row in reranked)


def test_model_reranker_applies_only_when_rerank_is_requested(spark, sample):
    requests, chunks = Extract(spark, sample.folder).open("api_requests", "doc_chunks")
    length_reranker = model_reranker(
        lambda: lambda queries, texts: [len(text) for text in texts]
    )
    results = search_and_rerank(
        DOCUMENT_SEARCH.valid(requests), chunks, length_reranker
    )
    rows = (
        results.join(requests, "request_id")
        .join(chunks.select("insert_seq", "content"), "insert_seq")
        .collect()
    )
    assert any(row.rerank and row.rank != row.vector_rank for row in rows)
    assert all(
        (
            row.rerank_score == len(row.content)
            if row.rerank
            else row.rank == row.vector_rank
        )
        for row in rows
    )


def test_intent_model_outperforms_baselines_on_held_out_labels(spark, sample):
    metrics = {
        row.method: row
        for row in vectors.order_intent_accuracy(spark, sample.folder).collect()
    }
    model_metrics = metrics["learned"]
    rule_metrics = [metrics[basis] for basis in ("rule", "vector", "default")]
    assert model_metrics.orders == sum(row.orders for row in rule_metrics)
    rule_accuracy = (
        sum(row.orders * row.agree for row in rule_metrics) / model_metrics.orders
    )
    assert (
        model_metrics.agree > max(metrics["always_daily"].agree, rule_accuracy) + 0.03
    )


@pytest.mark.parametrize(
    "label",
    [vectors.order_intent_labels, vectors.order_intent_model],
    ids=["rules", "learned"],
)
def test_every_order_gets_one_intent_label(spark, extract, label):
    labels = label(spark, extract.folder).collect()
    assert sorted(row.order_id for row in labels) == sorted(
        group_by_key(extract.sql("FROM ods_order_info"), "order_id")
    )
    assert {row.intent_label for row in labels} <= {"daily", "gift", "promotion"}


def test_ambiguous_orders_inherit_intent_from_similar_rule_labeled_orders(
    spark, tmp_path
):
    names = [
        "tea 礼盒",
        "ribbon",
        "greeting card",
        "rice",
        "soap",
        "television",
        "wall mount",
    ]
    box, ribbon, card, rice, soap, television, mount = range(len(names))
    # Each order is (expected intent, {product: price paid}); every list price is 100.
    rule_labeled = [
        ("gift", {box: 100, ribbon: 100}),
        ("gift", {box: 100, card: 100}),
        ("daily", {rice: 100, soap: 100}),
        ("promotion", {television: 70, mount: 80}),
    ]
    ambiguous = [
        ("gift", {box: 100, ribbon: 100, card: 100}),
        ("daily", {box: 100, rice: 100, soap: 100}),
        ("daily", {rice: 95, soap: 100}),
        ("promotion", {television: 95, mount: 100}),
    ]
    baskets = [basket for _, basket in rule_labeled + ambiguous]
    lines = [
        (order, product, price)
        for order, basket in enumerate(baskets)
        for product, price in basket.items()
    ]
    base_order = {
        "user_id": 1,
        "order_status": "paid",
        "order_time": datetime(2025, 9, 1),
    }
    tables = {
        "ods_product_info": [
            {"product_id": key, "product_name": name, "price": Decimal(100)}
            for key, name in enumerate(names)
        ],
        "ods_order_info": [
            base_order | {"order_id": key} for key in range(len(baskets) + 1)
        ],
        "ods_order_detail": [
            {
                "id": key,
                "order_id": order_id,
                "product_id": product,
                "quantity": 1,
                "price": Decimal(price),
            }
            for key, (order_id, product, price) in enumerate(lines)
        ],
    }
    labels = (
        vectors.order_intent_labels(spark, write_extract(tmp_path, tables))
        .orderBy("order_id")
        .collect()
    )
    assert [(row.intent_label, row.label_basis) for row in labels] == [
        *((label, "rule") for label, _ in rule_labeled),
        *((label, "vector") for label, _ in ambiguous),
        ("daily", "default"),
    ]
