"""Tests for the warehouse state that jobs produce, including after reruns and interruptions."""

import json
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from martloom.jobs import (
    changes,
    documents,
    lookups,
    maintenance,
    monitoring,
    recommend,
    refresh,
    search,
    sync,
    vectors,
)
from martloom.operators.embedding import Embedder
from martloom.plans import rollups, traffic
from martloom.plans.requests import DELETE_DOCUMENT, VECTORIZE_PRODUCT
from martloom.queries import (
    customers_sql,
    documents_sql,
    incremental_sql,
    loading_sql,
    sales_sql,
    search_sql,
    vectors_sql,
)
from martloom.queries.search import query_log_append
from martloom.queries.shop import EXTRACT_TIME as NOW
from martloom.queries.shop import Shop
from martloom.sources.schemas import DOC_CHUNKS, SEMANTIC_PRODUCT
from martloom.storage import catalog
from martloom.storage.location import Location
from martloom.storage.table import Table
from tests.support import (
    assert_same_rows,
    group_by_key,
    list_data_files,
    get_parent_dirs,
    records,
    make_source_df,
    corrupt_data_files,
    stop_at,
    write_extract,
)

# Stub model that returns a sentinel vector, so tests can tell which rows a job embedded.
SENTINEL_VECTOR = [0.0] * 63 + [1.0]
SENTINEL_EMBEDDER = Embedder(
    lambda width: lambda texts: [[0.0] * (width - 1) + [1.0]] * len(texts)
)


@pytest.fixture
def shop(spark, odd, warehouse):
    shop = Shop(spark, odd.folder)
    shop.warehouse = warehouse
    return shop


def ids(rows, column):
    return sorted(row[column] for row in records(rows))


def test_sync_retry_loads_or_quarantines_each_source_row_exactly_once(
    shop, odd, warehouse
):
    with stop_at(
        Table,
        "overwrite",
        when=lambda table, _: table.spec == catalog.FACT_ORDER_DETAIL,
    ):
        sync.load_all(shop, warehouse, NOW - timedelta(hours=1))
    sync.load_all(shop, warehouse, NOW)

    assert_same_rows(
        sync.reconcile_row_counts(shop, warehouse, NOW),
        odd.sql(loading_sql.ROW_COUNT_RECONCILIATION),
    )
    assert_same_rows(shop.stored(catalog.DIM_USER), odd.sql(loading_sql.USERS))
    loaded = shop.stored(catalog.FACT_ORDER_DETAIL)
    rejected = shop.stored(catalog.REJECTED_LINES)
    assert sorted(ids(loaded, "order_detail_id") + ids(rejected, "id")) == ids(
        shop["ods_order_detail"], "id"
    )
    assert len(set(ids(rejected, "reason"))) == 5


def test_incremental_sync_resumes_after_failed_checkpoint_write(shop, odd, warehouse):
    behavior = shop["ods_user_behavior"]
    fact = warehouse[catalog.FACT_USER_BEHAVIOR]
    sync.sync_new_events(behavior.filter("id < 100"), warehouse, NOW)
    initial_files = list_data_files(fact)
    with stop_at(Location, "write_text"):
        sync.sync_new_events(behavior.filter("id < 300"), warehouse, NOW)
    for _ in range(2):
        sync.sync_new_events(behavior, warehouse, NOW)

    assert_same_rows(fact.read(), odd.sql(loading_sql.EVENTS))
    assert sorted(
        ids(fact.read(), "id") + ids(shop.stored(catalog.REJECTED_EVENTS), "id")
    ) == ids(behavior, "id")
    assert initial_files <= list_data_files(fact)


def test_rollup_refresh_overwrites_only_the_refresh_window(shop, odd, warehouse):
    sync.load_order_lines(shop, warehouse, NOW)
    partial_lines = shop.order_lines.filter("order_detail_id < 200")
    refresh.rebuild_rollups(partial_lines, warehouse, NOW)
    table = warehouse[catalog.TRADE_USER_1D]
    old_files = {name for name in list_data_files(table) if name < "month=202508"}
    with stop_at(Table, "_publish"):
        refresh.refresh_rollups(warehouse, NOW)
    refresh.refresh_rollups(warehouse, NOW)

    stored = table.read().drop("update_time")
    is_before_window = col("dt") < date(2025, 8, 16)
    assert_same_rows(
        stored.filter(~is_before_window), odd.sql(sales_sql.DAILY_USER_TRADE)
    )
    assert_same_rows(
        stored.filter(is_before_window),
        rollups.trade_user_1d(partial_lines).filter(is_before_window),
    )
    assert old_files and old_files <= list_data_files(table)


def test_traffic_refresh_handles_sessions_starting_before_the_window(
    shop, odd, warehouse
):
    sync.load_all(shop, warehouse, NOW)
    refresh.refresh_behavior_rollups(warehouse, NOW)
    full_rollup = traffic.traffic_stat_1h(shop.events)
    assert_same_rows(
        shop.stored(catalog.TRAFFIC_STAT_1H), full_rollup.filter("dt >= '2025-08-16'")
    )
    assert_same_rows(
        shop.stored(catalog.PRODUCT_SALE_FULL_1D), odd.sql(sales_sql.PRODUCT_FUNNEL)
    )


def test_nightly_refresh_mode_selects_layers(shop, odd, warehouse):
    with pytest.raises(ValueError, match="mode"):
        refresh.nightly_refresh(warehouse, NOW, "dwd")
    sync.load_sales(shop, warehouse, NOW)
    with stop_at(Table, "replace_days"):
        refresh.nightly_refresh(warehouse, NOW)
    assert refresh.nightly_refresh(warehouse, NOW, "dws") is None
    assert not warehouse[catalog.GMV_DASHBOARD].exists()
    for mode in ("ads", "full"):
        assert_same_rows(
            refresh.nightly_refresh(warehouse, NOW, mode),
            odd.sql(loading_sql.REVENUE_TREND),
        )
    assert (warehouse.root / "reports").names() == ["gmv_trend", "user_segments"]


def test_marts_and_quality_metrics_are_overwritten_not_appended(
    shop, odd, warehouse, caplog
):
    sync.load_sales(shop, warehouse, NOW)
    refresh.rebuild_rollups(shop.order_lines, warehouse, NOW)
    refresh.refresh_marts(warehouse, NOW - timedelta(days=300))
    assert_same_rows(
        refresh.refresh_marts(warehouse, NOW), odd.sql(sales_sql.MART_TOTALS)
    )
    flags = shop.stored(catalog.RECOMMENDATIONS).select(
        "method", "recommend_time", "is_clicked", "is_purchased"
    )
    assert list(map(tuple, flags.distinct().collect())) == [("preference", NOW, 0, 0)]

    for days in (2, 3, 3):
        monitoring.check_warehouse(warehouse, NOW + timedelta(days=days))
    assert shop.stored(catalog.QUALITY_MONITOR).count() == 2 * 14
    assert (
        "dwd_layer.fact_order_detail: hours_since_last_update is 48, the threshold is 24."
        in caplog.messages
    )
    alerts = {
        row[:2]: row[2:]
        for row in monitoring.recent_alarms(warehouse, date(2025, 9, 18)).collect()
    }
    assert alerts["dwd_layer.fact_order_detail", "hours_since_last_update"] == (2, 60)


def test_source_checks_are_idempotent(shop, warehouse):
    for _ in range(2):
        monitoring.backfill_null_checks(shop, warehouse)
        counts = monitoring.validate_enums(shop, warehouse).collect()
    metrics = shop.stored(catalog.QUALITY_MONITOR).select(*catalog.QUALITY_MONITOR.keys)
    assert metrics.count() == metrics.distinct().count()
    assert shop.stored(catalog.REJECTED_VALUES).count() == sum(
        row.null_rows + row.invalid_rows for row in counts
    )


def test_retention_preserves_newer_partitions_and_recovers_from_interruption(
    shop, odd, warehouse
):
    shop.adopt(catalog.DOCUMENT_STORE)
    store = warehouse[catalog.DOCUMENT_STORE]
    newer_files = {name for name in list_data_files(store) if name > "month=202504"}
    with stop_at(Table, "_empty_partition"):
        maintenance.apply_retention(warehouse, NOW)
    assert {
        row.expired_rows
        for row in maintenance.apply_retention(warehouse, NOW).collect()
    } == {0}
    retained = odd.sql(
        "FROM doc_chunks WHERE created_at > TIMESTAMP '2025-03-15 12:00:00'"
    )
    assert ids(store.read(), "insert_seq") == ids(retained, "insert_seq")
    assert newer_files and newer_files <= list_data_files(store)


def test_revenue_restatement_is_consistent_across_batches_and_replays(
    shop, odd, warehouse
):
    change_log = shop["ods_change_log"]
    changes.restate_revenue(
        shop, change_log.filter("change_id % 2 = 0"), warehouse, NOW
    )
    with stop_at(Table, "merge"):
        changes.restate_revenue(
            shop, change_log.filter("change_id % 2 = 1"), warehouse, NOW
        )
    for predicate in ("change_id % 2 = 1", "true"):
        report = changes.restate_revenue(
            shop, change_log.filter(predicate), warehouse, NOW
        )
        assert_same_rows(report, odd.sql(incremental_sql.RESTATED_REVENUE))


def test_order_change_touches_only_affected_partitions_and_is_idempotent(
    spark, warehouse, tmp_path
):
    keys = [id_range << 24 for id_range in range(4)]
    orders = [{"order_id": key, "user_id": 1, "order_status": "paid"} for key in keys]
    orders = [
        order | {"order_time": datetime(2025, 9, day)}
        for day, order in enumerate(orders, 1)
    ]
    lines = [
        {
            "id": key,
            "order_id": key,
            "product_id": 1,
            "quantity": 1,
            "price": Decimal(5),
        }
        for key in keys
    ]
    shop = Shop(
        spark,
        write_extract(
            tmp_path / "extract", {"ods_order_info": orders, "ods_order_detail": lines}
        ),
    )
    changes.init_order_fact(shop, warehouse, NOW)
    state_tables = [
        warehouse[spec]
        for spec in (
            catalog.ORDER_CHANGES,
            catalog.LINE_CHANGES,
            catalog.ORDER_LINE_INDEX,
        )
    ]
    for table in state_tables:
        corrupt_data_files(table, sparing="id_range=1")

    order_update = {
        "change_id": 1,
        "source_table": "ods_order_info",
        "op": "update",
        "order_id": keys[1],
        "user_id": 1,
    }
    change_log = make_source_df(
        spark, "ods_change_log", [order_update | {"order_row": orders[3]}] * 2
    )
    fact = warehouse[catalog.FACT_ORDER_DETAIL]
    initial_files = list_data_files(fact)
    changes.apply_order_changes(change_log, warehouse, NOW)
    assert get_parent_dirs(initial_files ^ list_data_files(fact)) == {
        "month=202509/day=20250902",
        "month=202509/day=20250904",
    }
    assert [day.day for day in ids(fact.read(), "order_date")] == [1, 3, 4, 4]
    assert warehouse[catalog.ORDER_CHANGES].read([1]).count() == 2

    files_before_replay = [list_data_files(table) for table in (fact, *state_tables)]
    changes.apply_order_changes(change_log, warehouse, NOW)
    assert [
        list_data_files(table) for table in (fact, *state_tables)
    ] == files_before_replay


def test_change_log_replay_does_not_rewrite_dimension_or_history(shop, warehouse):
    changes.USER_DIMENSION.start_from(shop, warehouse, NOW)
    files_by_run = []
    for _ in range(2):
        changes.USER_DIMENSION.apply(shop["ods_change_log"], warehouse)
        files_by_run.append(
            [
                list_data_files(warehouse[spec])
                for spec in (catalog.DIM_USER, catalog.USER_CHANGES)
            ]
        )
    assert files_by_run[0] == files_by_run[1]


def test_publish_retry_writes_complete_dashboard_and_feed(shop, odd, warehouse):
    sync.load_sales(shop, warehouse, NOW)
    with stop_at(
        Location, "write_text", when=lambda file, _: file.path.endswith(".json")
    ):
        refresh.publish_dashboard(warehouse, NOW - timedelta(days=300))
    assert_same_rows(
        refresh.publish_dashboard(warehouse, NOW),
        odd.sql(sales_sql.PUBLISHED_DASHBOARD),
    )

    feed = json.loads(
        (warehouse.root / "reports/dashboard_feed.json").read_text(),
        parse_float=Decimal,
    )
    assert [row["dt"] for row in feed["gmv_trend"]] == list(
        map(str, ids(odd.sql(sales_sql.DASHBOARD), "dt"))
    )
    assert feed["top_products"] == odd.rows(
        f"FROM ({sales_sql.RECENT_BEST_SELLERS}) ORDER BY rank"
    )
    assert feed["top_users"] == odd.rows(
        f"FROM ({sales_sql.TOP_SPENDERS}) ORDER BY rank"
    )


def test_lookups_read_stored_tables_without_modifying_them(shop, odd, warehouse):
    refresh.store_portraits(shop.portraits, warehouse, NOW)
    recommend.recommend_by_preference(shop.portraits, shop.products, warehouse, NOW)
    for spec in (catalog.DOCUMENT_STORE, catalog.PRODUCT_VECTORS):
        shop.adopt(spec)
    initial_files = [list_data_files(warehouse[spec]) for spec in catalog.SQL_TABLES]
    for _ in range(2):
        request_statuses = lookups.answer_lookups(shop.requests, warehouse, shop.output)

    assert [
        list_data_files(warehouse[spec]) for spec in catalog.SQL_TABLES
    ] == initial_files
    expected = {
        "portraits": f"FROM ({customers_sql.REQUESTED_PORTRAITS}) WHERE found",
        "documents": documents_sql.REQUESTED_DOCUMENTS,
        "vector_stats": vectors_sql.TABLE_SUMMARY,
    }
    for name, reference_sql in expected.items():
        assert_same_rows(
            shop.spark.read.parquet(f"{shop.output}/{name}"), odd.sql(reference_sql)
        )
    rejected = shop.spark.read.parquet(f"{shop.output}/rejected")
    assert (
        ids(rejected, "request_id")
        == ids(request_statuses.filter("status = 'invalid'"), "request_id")
        != []
    )


def test_vector_table_is_preserved_on_model_failure_or_empty_input(shop, warehouse):
    shop.adopt(catalog.PRODUCT_VECTORS)
    table = warehouse[catalog.PRODUCT_VECTORS]
    initial_files = list_data_files(table)
    failing_embedder = Embedder(
        lambda width: lambda texts: [[1.0 + int(text)] * width for text in texts]
    )
    with pytest.raises(Exception, match="invalid literal"):
        vectors.vectorize_all(shop.products, warehouse, NOW, failing_embedder)
    vectors.vectorize_all(shop.products.limit(0), warehouse, NOW)
    assert list_data_files(table) == initial_files

    vectors.vectorize_all(shop.products, warehouse, NOW, Embedder(width=8))
    assert ids(table.read().filter("size(embedding) = 8"), "product_id") == ids(
        shop.products, "product_id"
    )


def test_only_requested_products_are_embedded(shop, warehouse):
    shop.adopt(catalog.PRODUCT_VECTORS)
    requests = VECTORIZE_PRODUCT.calls(shop.requests)
    known_ids = [
        row.product_id for row in requests.collect() if row.product_id in range(40)
    ]
    for _ in range(2):
        counts = vectors.vectorize_requested(
            requests, shop.products, warehouse, NOW, SENTINEL_EMBEDDER
        )
    assert counts.first() == (
        requests.count(),
        len(known_ids),
        requests.count() - len(known_ids),
    )

    stored = records(shop.stored(catalog.PRODUCT_VECTORS))
    assert ids(
        [row for row in stored if row["embedding"] == SENTINEL_VECTOR], "product_id"
    ) == sorted(set(known_ids))
    assert ids(
        [row for row in stored if row["product_id"] in known_ids], "product_id"
    ) == sorted(set(known_ids))
    assert len(group_by_key(stored, "insert_seq")) == len(stored)


def test_only_changed_products_are_embedded(shop, odd, warehouse, caplog):
    shop.adopt(catalog.PRODUCT_VECTORS)
    plan = vectors.vectorize_changed(shop.products, warehouse, NOW, SENTINEL_EMBEDDER)
    unchanged_ids = set(ids(plan.filter("action = 'keep'"), "product_id"))
    old_embeddings = {
        row["product_id"]: row["embedding"]
        for row in odd.rows(vectors_sql.LATEST_ITEMS)
    }
    stored = shop.stored(catalog.PRODUCT_VECTORS)
    assert unchanged_ids
    for row in stored.collect():
        assert row.embedding == (
            old_embeddings[row.product_id]
            if row.product_id in unchanged_ids
            else SENTINEL_VECTOR
        )
        assert row.model == (
            None if row.product_id in unchanged_ids else SENTINEL_EMBEDDER.name
        )
    assert (
        f"semantic_product mixes incomparable vectors of {SENTINEL_EMBEDDER.name} and an unknown model."
        in caplog.messages
    )
    assert_same_rows(
        stored.select("product_id", "price"),
        shop.products.select("product_id", "price"),
    )
    assert set(
        ids(vectors.vectorize_changed(shop.products, warehouse, NOW), "action")
    ) == {"keep"}


def test_vector_compaction_is_idempotent(shop, odd, warehouse):
    shop.adopt(catalog.PRODUCT_VECTORS)
    maintenance.compact_product_vectors(warehouse)
    assert set(
        ids(maintenance.compact_product_vectors(warehouse), "version_count")
    ) == {1}
    latest = odd.sql(vectors_sql.LATEST_ITEMS).select(list(SEMANTIC_PRODUCT))
    assert_same_rows(
        shop.stored(catalog.PRODUCT_VECTORS).drop(*catalog.EMBEDDING_LINEAGE_COLUMNS),
        latest,
    )


def test_partial_sums_accumulate_across_loads_and_interrupted_compaction(
    spark, warehouse
):
    table = warehouse[catalog.PRODUCT_SALE_PARTIALS]
    day = date(2025, 9, 1)
    batch = spark.createDataFrame(
        [(1, day, 2, 5, 1), (1, day, 1, -5, 1), (2, day, 0, 0, 1)],
        list(table.spec.columns),
    )
    table.append(batch)
    with stop_at(Table, "_publish"):
        maintenance.compact_sums(table)
    table.append(batch)
    maintenance.compact_sums(table)
    assert sorted(map(tuple, table.read().collect())) == [
        (1, day, 6, 0, 4),
        (2, day, 0, 0, 2),
    ]


def test_index_round_trips_and_incomplete_build_is_rejected(shop, warehouse):
    built = vectors.build_index(shop["semantic_product"], warehouse)
    loaded = vectors.load_index(warehouse)
    assert (built.centroids == loaded.centroids).all() and (
        built.sizes == loaded.sizes
    ).all()
    with stop_at(
        Table,
        "overwrite",
        after=True,
        when=lambda table, _: table.spec == catalog.INDEX_ITEMS,
    ):
        vectors.build_index(shop["semantic_product"], warehouse)
    with pytest.raises(RuntimeError, match="did not finish"):
        vectors.load_index(warehouse)


def test_recommendations_are_replaced_per_user_and_expire_for_all_methods(
    shop, warehouse
):
    later = NOW + timedelta(days=10)
    recommend.recommend_by_preference(shop.portraits, shop.products, warehouse, NOW)
    recommend.recommend_by_profile(
        shop.users, shop.order_lines, shop.products, warehouse, NOW
    )
    before = records(shop.stored(catalog.RECOMMENDATIONS).drop("recommend_time"))
    recommend.recommend_by_profile(
        shop.users, shop.order_lines, shop.products, warehouse, later, user_id=3
    )
    assert {row["method"] for row in before} == {"preference", "profile"}
    assert_same_rows(
        shop.stored(catalog.RECOMMENDATIONS).drop("recommend_time"), before
    )

    recommend.expire_recommendations(warehouse, NOW + timedelta(days=30))
    remaining = (
        shop.stored(catalog.RECOMMENDATIONS)
        .select("method", "user_id", "recommend_time")
        .distinct()
    )
    assert list(map(tuple, remaining.collect())) == [("profile", 3, later)]


def test_single_user_recommendation_embeds_only_products_missing_a_vector_for_the_model(
    shop, warehouse
):
    def make_one_hot_embedder(position):
        return Embedder(
            lambda width: lambda texts: [[float(i == position) for i in range(width)]]
            * len(texts)
        )

    vectors.vectorize_all(
        shop.products.filter("product_id % 8 > 0"),
        warehouse,
        NOW,
        make_one_hot_embedder(0),
    )
    recommend.recommend_by_profile(
        shop.users,
        shop.order_lines,
        shop.products,
        warehouse,
        NOW,
        make_one_hot_embedder(1),
        user_id=3,
    )
    recommendations = shop.stored(catalog.PROFILE_RECOMMENDATIONS).collect()
    assert {
        (row.product_id % 8 > 0, row.recommend_score) for row in recommendations
    } == {(False, 1), (True, 0)}


def test_import_does_not_scan_document_store_and_warns_on_model_mismatch(
    spark, warehouse, caplog
):
    def make_files_df(*names):
        return make_source_df(
            spark,
            "import_files",
            [{"file_name": n, "content": n, "received_at": NOW} for n in names],
        )

    store = warehouse[catalog.DOCUMENT_STORE]
    documents.import_files(make_files_df("a.txt"), warehouse)
    first = store.read().first()
    initial_files = list_data_files(store)
    corrupt_data_files(store)
    documents.import_files(
        make_files_df("a.txt", "b.txt"), warehouse, SENTINEL_EMBEDDER
    )
    (added,) = spark.read.parquet(
        *(
            f"{store.location.path}/{name}"
            for name in list_data_files(store) - initial_files
        )
    ).collect()
    assert (added.file_name, added.model) == (
        "b.txt",
        SENTINEL_EMBEDDER.name,
    ) and added.insert_seq > first.insert_seq
    assert (
        f"doc_chunks mixes incomparable vectors of {SENTINEL_EMBEDDER.name} and {first.model}."
        in caplog.messages
    )


def test_file_is_reimported_only_when_content_changes(shop, warehouse):
    files = shop["import_files"].filter("file_name <> 'long.txt'")
    imported_count = sum(
        row.success for row in documents.import_files(files, warehouse).collect()
    )
    rejected_count = shop.stored(catalog.REJECTED_DOCUMENTS).count()
    new_content = when(col("file_name") == ".txt", "new text").otherwise(col("content"))
    documents.import_files(
        files.withColumns({"content": new_content, "received_at": lit("2026-01-01")}),
        warehouse,
    )
    assert shop.stored(catalog.DOCUMENT_STORE).count() == imported_count + 1
    assert shop.stored(catalog.REJECTED_DOCUMENTS).count() == rejected_count


def test_wiki_sync_mirrors_published_pages_to_document_store(spark, sample):
    shop = Shop(spark, sample.folder)
    shop.adopt(catalog.DOCUMENT_STORE)
    plan = documents.sync_wiki(
        shop["wiki_documents"], shop.warehouse, NOW, SENTINEL_EMBEDDER
    )
    actions = {row.doc_id: row.action for row in plan.collect()}
    assert set(actions.values()) == {"insert", "update", "delete", "none"}

    before = group_by_key(shop["doc_chunks"].orderBy("insert_seq"), "doc_id")
    after = group_by_key(
        shop.stored(catalog.DOCUMENT_STORE).select(*DOC_CHUNKS).orderBy("insert_seq"),
        "doc_id",
    )
    for doc_id in before.keys() | actions.keys():
        if actions.get(doc_id) in ("insert", "update"):
            assert [(row["embedding"], row["is_deleted"]) for row in after[doc_id]] == [
                (SENTINEL_VECTOR, 0)
            ]
        elif actions.get(doc_id) == "delete":
            assert after[doc_id] == [row | {"is_deleted": 1} for row in before[doc_id]]
        else:
            assert after.get(doc_id) == before.get(doc_id)
    assert set(
        ids(documents.sync_wiki(shop["wiki_documents"], shop.warehouse, NOW), "action")
    ) == {"none"}


def test_interrupted_soft_delete_loses_no_rows(shop, warehouse):
    shop.adopt(catalog.DOCUMENT_STORE)
    with stop_at(Table, "_publish"):
        documents.soft_delete(DELETE_DOCUMENT.calls(shop.requests), warehouse)
    assert documents.soft_delete(
        DELETE_DOCUMENT.calls(shop.requests), warehouse
    ).isEmpty()
    stored = shop.stored(catalog.DOCUMENT_STORE)
    assert ids(stored, "insert_seq") == ids(shop["doc_chunks"], "insert_seq")
    assert set(ids(stored.filter("doc_id IN ('doc_1', '')"), "is_deleted")) == {1}


def test_each_answered_search_is_logged_with_its_filters(spark, extract):
    logged = query_log_append(spark, extract.folder).toArrow()
    expected = extract.sql(search_sql.LOGGED_SEARCHES)
    assert_same_rows(logged.select(expected.column_names), expected)
    assert len(
        {uuid.UUID(query_id) for query_id in logged["query_id"].to_pylist()}
    ) == len(logged)
    filters = {
        row["request_id"]: row["filters"] or {}
        for row in extract.rows("FROM api_requests")
    }
    for row in records(logged):
        actual = json.loads(row["filters"])
        actual |= {
            name: datetime.fromisoformat(actual[name])
            for name in actual.keys() & {"date_from", "date_to"}
        }
        names = ("source_type", "tags", "date_from", "date_to", "author")
        assert actual == {
            name: value
            for name in names
            if (value := filters[row["request_id"]].get(name)) is not None
        }


def test_search_rerun_logs_or_rejects_each_request_exactly_once(shop, warehouse):
    shop.adopt(catalog.QUERY_LOG)
    for _ in range(2):
        search.search_documents(
            shop.requests, shop["doc_chunks"], warehouse, shop.output
        )
    logged_count = shop.stored(catalog.QUERY_LOG).count() - shop["query_logs"].count()
    rejected = shop.spark.read.parquet(f"{shop.output}/rejected")
    assert (
        logged_count + rejected.count()
        == shop.requests.filter("endpoint = 'document_search'").count()
    )
    assert set(ids(rejected, "reason")) == {
        "invalid_query_text",
        "invalid_top_k",
        "unusable_query_vector",
    }


def test_query_embedding_cache_has_one_hour_ttl_and_is_keyed_by_model(spark, warehouse):
    cases = [("tent", None), ("tent", False), ("pot", False), ("", True), (None, True)]
    rows = [
        {"request_id": key, "query_text": text, "use_cache": use_cache}
        for key, (text, use_cache) in enumerate(cases)
    ]
    requests = make_source_df(spark, "api_requests", rows)

    def embed_after(minutes, embedder):
        embedded = search.embed_requests(
            requests, warehouse, NOW + timedelta(minutes=minutes), embedder
        )
        return [
            (row.cache_hit, row.query_vector)
            for row in embedded.orderBy("request_id").collect()
        ]

    uncached = [(0, SENTINEL_VECTOR), (0, SENTINEL_VECTOR), (None, None), (None, None)]
    for minutes, cache_hit in ((0, 0), (59, 1), (60, 0)):
        assert embed_after(minutes, SENTINEL_EMBEDDER) == [
            (cache_hit, SENTINEL_VECTOR),
            *uncached,
        ]
    assert warehouse[catalog.EMBEDDING_CACHE].read().count() == 1
    assert embed_after(61, Embedder())[0][0] == 0


@pytest.mark.parametrize(
    ("job", "reasons"),
    [
        (
            search.search_products,
            {"invalid_query_text", "invalid_top_k", "invalid_search_mode"},
        ),
        (
            search.find_similar_products,
            {"invalid_top_k", "missing_product_id", "unknown_product"},
        ),
    ],
)
def test_rejected_requests_have_a_reason_and_no_results(shop, job, reasons):
    results = job(shop.requests, shop["semantic_product"], shop.output)
    rejected = shop.spark.read.parquet(f"{shop.output}/rejected")
    assert set(ids(rejected, "reason")) == reasons
    assert results.join(rejected, "request_id").isEmpty()


def test_export_overwrites_previous_output_and_preserves_json_types(shop):
    maintenance.export_json(
        shop.portraits.withColumn("user_id", -col("user_id")), shop.output
    )
    assert_same_rows(
        maintenance.export_json(shop.portraits, shop.output), shop.portraits
    )
    lines = [
        line
        for path in Path(shop.output).glob("*.json")
        for line in path.read_bytes().splitlines()
    ]
    assert len(lines) == shop.users.count()
    for portrait in map(json.loads, lines):
        assert isinstance(portrait["prefer_brand"], list) and isinstance(
            portrait["monetary"], float
        )
