"""Tests for the physical plan properties that determine whether a job scales."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from martloom.operators import matching
from martloom.operators.combining import aggregate_for_skew_join
from martloom.plans import (
    conform,
    portraits,
    preference_recommendations,
    product_search,
    rollups,
)
from martloom.queries import customers, customers_sql, sales, search, search_sql
from martloom.queries.shop import EXTRACT_TIME, Shop
from martloom.storage import catalog
from tests.support import assert_same_rows

SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_date_and_status_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, small, plan_of
):
    plan = plan_of(sales.product_sale_1d(spark, small.folder))
    assert "GreaterThanOrEqual(order_time,2025-08-16" in plan
    assert "In(order_status, [completed,paid,shipped])" in plan
    assert not re.search(r"ReadSchema: .*(payment_type|created_time)", plan)


def test_read_days_prunes_older_partitions(spark, small, warehouse, plan_of):
    fact_table = warehouse[catalog.FACT_ORDER_DETAIL]
    fact_table.overwrite(Shop(spark, small.folder).order_lines)
    assert re.search(
        r"PartitionFilters: .*month#\d+ >= 202508",
        plan_of(fact_table.read_days(date(2025, 8, 16))),
    )


@pytest.mark.parametrize(
    "query",
    [
        customers.user_portrait,
        customers.user_centroid_recommend,
        sales.gmv_calendar_growth,
        sales.popular_products,
        search.product_hybrid_search,
        search.personalised_search,
        search.query_log_ann_search,
    ],
    ids=lambda query: query.__name__,
)
def test_unbounded_tables_are_not_broadcast_or_cross_joined(
    spark, small, settings, plan_of, query
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search("Broadcast|Cartesian", plan_of(query(spark, small.folder)))


def test_joining_hot_key_to_its_aggregate_uses_skew_join(spark, settings, plan_of):
    settings(SKEW_JOIN_SETTINGS)
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "IF(id % 5 = 0, id % 999, 0) AS key"
    )
    joined_df = df.join(aggregate_for_skew_join(df, "key", F.min("id")), "key")
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in plan_of(joined_df)


def test_cold_start_recommendations_use_skew_joins(
    spark, small, settings, monkeypatch, plan_of
):
    settings(SKEW_JOIN_SETTINGS | {"spark.sql.shuffle.partitions": "32"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(preference_recommendations, "MAX_BROADCAST_SHELVES", 0)
    shop = Shop(spark, small.folder)
    users_df = portraits.with_preferences(
        spark.range(20_000).toDF("user_id"), shop.order_lines, shop.products
    )
    recommendations_df = preference_recommendations.recommend(users_df, shop.products)
    assert len(recommendations_df.toArrow()) == 7 * 20_000
    assert plan_of(recommendations_df).split("\n\n")[0].count("skew=true") == 2


@pytest.mark.parametrize("users", [10_000, 40_000])
def test_preference_rows_sorted_per_task_stay_bounded_as_user_count_grows(
    spark, small, plan_of, users
):
    preferences_df = spark.range(users).selectExpr(
        "id AS user_id",
        "CAST(sequence(1, 9) AS array<string>) AS prefer_category",
        "CAST(sequence(1, 49) AS array<string>) AS prefer_brand",
        f"'{portraits.LOWEST_PRICE_RANGE}' AS prefer_price_range",
    )
    plan = plan_of(
        preference_recommendations.recommend(
            preferences_df, Shop(spark, small.folder).products
        )
    )
    num_tasks = int(
        re.search(r"hashpartitioning\(user_id#\w+, (\d+)\), REPARTITION_BY_NUM", plan)[
            1
        ]
    )
    assert users * 10 * 50 * 2 / num_tasks <= 500_000


def test_large_order_uses_skew_join_despite_downstream_aggregation(
    spark, settings, plan_of
):
    settings(SKEW_JOIN_SETTINGS)
    # Spark measures skew in compressed bytes, so the order lines need realistically varied values.
    lines_df = spark.range(50_000, numPartitions=8).selectExpr(
        "id",
        "IF(id % 5 = 0, id % 999, 0) AS order_id",
        "id AS product_id",
        "1 AS quantity",
        "id * 0.01 AS price",
    )
    orders_df = spark.range(999).selectExpr(
        "id AS order_id",
        "id % 2 AS user_id",
        "'paid' AS order_status",
        "'' AS payment_type",
        *(
            f"TIMESTAMP_NTZ '2025-09-01' AS {name}"
            for name in ("order_time", "payment_time")
        ),
    )
    revenue_df = rollups.gmv_1d(
        conform.fact_order_detail(lines_df, orders_df, EXTRACT_TIME)
    )
    assert [tuple(row)[1:] for row in revenue_df.collect()] == [(12_499_750, 999, 2)]
    assert "skew=true" in plan_of(revenue_df)


@pytest.mark.parametrize(
    "query", [search.product_word_match_search, search.product_hybrid_search]
)
def test_text_search_shuffles_products_once_without_descriptions(
    spark, small, plan_of, query
):
    result_df = query(spark, small.folder)
    result_df.collect()
    tree, *nodes = plan_of(result_df).split("\n\n")
    executed_ids = set(re.findall(r"\(\d+\)", tree.partition("== Initial Plan ==")[0]))
    shuffles = [
        node
        for node in nodes
        if "hashpartitioning(product_id" in node and node.split()[0] in executed_ids
    ]
    assert len(shuffles) == 1
    assert not any(
        "description" in node
        for node in nodes
        if re.match(r"\s*\(\d+\) (Exchange|\w*Aggregate)", node)
    )
    assert "WindowGroupLimit" in tree


def test_vector_search_prunes_description_column(spark, small, plan_of):
    assert not re.search(
        "ReadSchema: .*description",
        plan_of(search.product_vector_search(spark, small.folder)),
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (search.product_search, search_sql.MATCHES_BY_MODE),
        (search.product_word_match_search, search_sql.WORD_MATCHES),
        (search.document_search, search_sql.DOCUMENT_MATCHES),
        (
            customers.user_centroid_recommend,
            customers_sql.NEAREST_TO_REQUESTED_PURCHASES,
        ),
    ],
    ids=["products", "words", "documents", "purchases"],
)
def test_results_match_reference_sql_when_requests_exceed_broadcast_limit(
    spark, odd, settings, monkeypatch, query, statement
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    for name, size in {
        "MAX_BROADCAST_QUERIES": 1,
        "QUERIES_PER_BLOCK": 20,
        "ITEMS_PER_BLOCK": 20,
    }.items():
        monkeypatch.setattr(matching, name, size)
    monkeypatch.setattr(product_search, "MAX_BROADCAST_TERMS", 1)
    assert_same_rows(query(spark, odd.folder), odd.sql(statement))


def test_recommendations_match_reference_sql_when_product_groups_exceed_broadcast_limit(
    spark, odd, settings, monkeypatch, plan_of
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(preference_recommendations, "MAX_BROADCAST_SHELVES", 0)
    shop = Shop(spark, odd.folder)
    recommendations_df = preference_recommendations.recommend(
        shop.portraits, shop.products
    )
    assert not re.search("Broadcast|Cartesian", plan_of(recommendations_df))
    assert_same_rows(
        recommendations_df, odd.sql(customers_sql.PREFERENCE_RECOMMENDATIONS)
    )
