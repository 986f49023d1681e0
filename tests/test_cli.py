"""End-to-end CLI tests covering the lifecycle of a small warehouse."""

import os

import pytest
from pyspark.errors import AnalysisException

from martloom.cli import COMMANDS, main
from martloom.plans import conform, rollups
from martloom.queries import (
    customers_sql,
    incremental_sql,
    loading_sql,
    sales_sql,
    search_sql,
    vectors_sql,
)
from martloom.sources import database
from martloom.sources.extract import Extract
from martloom.storage import catalog
from martloom.storage.warehouse import Warehouse
from tests.support import assert_same_rows

NOW = "2025-09-15T12:00"


@pytest.fixture(scope="module")
def folders(small, tmp_path_factory):
    root = tmp_path_factory.mktemp("cli")
    return {
        "SOURCE": ["--source", small.folder],
        "REQUESTS": ["--requests", f"{small.folder}/api_requests.parquet"],
        "WAREHOUSE": ["--warehouse", str(root / "warehouse")],
        "OUTPUT": ["--output", str(root / "output")],
        "NOW": ["--now", NOW],
    }


@pytest.fixture(scope="module")
def run(spark, folders):
    """Return a CLI runner that expands the placeholder keys of `folders` into their options."""
    return lambda command, *extra_args: main(
        [arg for token in command.split() for arg in folders.get(token, [token])]
        + [*extra_args]
    )


@pytest.fixture(scope="module")
def built(spark, folders, run):
    run("init SOURCE WAREHOUSE NOW")
    run("adopt SOURCE WAREHOUSE")
    return Warehouse(spark, folders["WAREHOUSE"][1])


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"usage: martloom {name}" in capsys.readouterr().out


def test_refresh_rejects_unknown_mode(run):
    with pytest.raises(SystemExit, match="2"):
        run("refresh dwd WAREHOUSE")


def test_nightly_commands(built, run, small, capsys):
    for command in (
        "sync SOURCE",
        "sync-behavior SOURCE",
        "refresh",
        "refresh-traffic",
        "refresh-marts",
    ):
        run(f"{command} WAREHOUSE NOW")
    run("refresh-rollups WAREHOUSE --today 2025-09-15 --days 7")
    assert_same_rows(
        built[catalog.FACT_USER_BEHAVIOR].read(), small.sql(loading_sql.EVENTS)
    )
    assert_same_rows(
        built[catalog.TRADE_USER_1D].read().drop("update_time"),
        small.sql(sales_sql.DAILY_USER_TRADE),
    )

    for command in ("check-quality", "check-sources SOURCE", "diagnose"):
        run(f"{command} WAREHOUSE NOW")
    stdout = capsys.readouterr().out
    assert all(
        word in stdout
        for word in (
            "orphan_rows",
            "avg_order_amount",
            "duplicate_ratio",
            "window_empty",
        )
    )


def test_search_commands(spark, built, run, folders, small):
    results_path = f"{folders['OUTPUT'][1]}/answers"
    expected_sql = {
        "search-products": f"""SELECT m.*, description FROM ({search_sql.MATCHES_BY_MODE}) m
                               JOIN ({vectors_sql.LATEST_ITEMS}) USING (product_id)""",
        "similar-products": search_sql.SIMILAR_PRODUCTS_BY_REQUEST,
        "search-documents": f"""SELECT m.*, content, tags FROM ({search_sql.DOCUMENT_MATCHES}) m
                                JOIN doc_chunks USING (insert_seq)""",
    }
    for command, statement in expected_sql.items():
        run(f"{command} REQUESTS OUTPUT WAREHOUSE")
        assert_same_rows(spark.read.parquet(results_path), small.sql(statement))

    run(
        "search-documents REQUESTS OUTPUT WAREHOUSE --reranker martloom.plans.document_search:wording_reranker"
    )
    assert "rerank_score" in spark.read.parquet(results_path).columns
    run("search-document-texts REQUESTS OUTPUT WAREHOUSE --width 32")
    assert {"content", "tags"} < set(spark.read.parquet(results_path).columns)


def test_lookup_and_dashboard_commands(spark, built, run, folders, small):
    run("look-up REQUESTS OUTPUT WAREHOUSE")
    assert_same_rows(
        spark.read.parquet(f"{folders['OUTPUT'][1]}/requests"),
        small.sql(customers_sql.LOOKUP_COUNTS),
    )
    run("publish-dashboard WAREHOUSE NOW")
    assert_same_rows(
        built[catalog.GMV_DASHBOARD].read(), small.sql(sales_sql.PUBLISHED_DASHBOARD)
    )


def test_vector_commands_with_custom_dimension(spark, run, folders, tmp_path):
    warehouse_option = f"--warehouse {tmp_path}"
    run(f"sync SOURCE NOW {warehouse_option}")
    for command in (
        "vectorize",
        "vectorize-changed",
        "vectorize-orders",
        "vectorize-requested REQUESTS",
        "build-neighbours",
        "recommend-by-purchases NOW",
        "build-index",
        "search-index REQUESTS OUTPUT --embed",
    ):
        run(f"{command} {warehouse_option} --width 24")
    run(f"compact product-vectors {warehouse_option}")
    run(f"record-feedback {warehouse_option} --issued-at {NOW}")

    warehouse = Warehouse(spark, tmp_path)
    assert {
        len(row.embedding)
        for row in warehouse[catalog.PRODUCT_VECTORS].read().collect()
    } == {24}
    assert not warehouse[catalog.PRODUCT_NEIGHBOURS].read().isEmpty()
    assert not warehouse[catalog.CENTROID_RECOMMENDATIONS].read().isEmpty()
    assert not spark.read.parquet(f"{folders['OUTPUT'][1]}/answers").isEmpty()


def test_stream_imports_skips_manually_imported_files(spark, run, tmp_path):
    inbox = tmp_path / "inbox"
    warehouse_dir = tmp_path / "warehouse"
    inbox.mkdir()
    (inbox / "a.txt").write_text("one\n\ntwo")
    (inbox / "b.txt").write_text("three")
    run(f"import {inbox / 'a.txt'} --warehouse {warehouse_dir}")
    run(f"stream-imports {inbox} --warehouse {warehouse_dir}")
    (inbox / "old.txt").write_text("four")
    os.utime(inbox / "old.txt", (0, 0))
    run(f"stream-imports {inbox} --warehouse {warehouse_dir}")
    docs_df = Warehouse(spark, warehouse_dir)[catalog.DOCUMENT_STORE].read()
    assert sorted(row.doc_id for row in docs_df.collect()) == [
        "txt_a_000",
        "txt_a_001",
        "txt_b_000",
        "txt_old_000",
    ]


def test_every_file_in_directory_is_imported_or_quarantined(spark, run, tmp_path):
    inbox = tmp_path / "in box"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    inbox.mkdir()
    for name, content in {
        "a.txt": "one",
        "_faq.txt": "two",
        "empty.json": "",
        "empty.csv": "",
    }.items():
        (inbox / name).write_text(content)
    run(f"import --warehouse {warehouse.root.path}", str(inbox))
    report_df = spark.read.parquet(f"{warehouse.root.path}/reports/document_import")
    assert sorted(report_df.select("file_name", "status", "success").collect()) == [
        ("_faq.txt", "ok", 1),
        ("a.txt", "ok", 1),
        ("empty.csv", "unreadable", 0),
        ("empty.json", "unreadable", 0),
    ]
    assert (
        warehouse[catalog.DOCUMENT_STORE].read().count()
        == warehouse[catalog.REJECTED_DOCUMENTS].read().count()
        == 2
    )


def test_streaming_and_cdc_commands(spark, run, small, tmp_path):
    for command in (
        "stream-view revenue",
        "stream-changes users NOW",
        "merge-changes products NOW",
    ):
        run(f"{command} SOURCE --warehouse {tmp_path}")
    warehouse = Warehouse(spark, tmp_path)
    assert_same_rows(
        warehouse[catalog.GMV_VIEW].read(), small.sql(incremental_sql.DAILY_REVENUE)
    )
    assert_same_rows(
        warehouse[catalog.DIM_USER].read().drop("is_active"),
        small.sql(incremental_sql.CHANGED_USERS),
    )
    assert_same_rows(
        warehouse[catalog.DIM_PRODUCT].read(),
        small.sql(incremental_sql.CHANGED_PRODUCTS),
    )


def test_order_changes_update_fact_table_and_revenue_view_in_same_warehouse(
    spark, run, small, tmp_path
):
    for target in ("orders", "revenue"):
        run(f"merge-changes {target} SOURCE NOW --warehouse {tmp_path}")
    warehouse = Warehouse(spark, tmp_path)
    fact_df = (
        warehouse[catalog.FACT_ORDER_DETAIL].read().drop("etl_time", "data_source")
    )
    assert_same_rows(fact_df, small.sql(incremental_sql.CHANGED_ORDER_LINES))
    assert_same_rows(
        warehouse[catalog.GMV_VIEW].read(), rollups.gmv_1d(conform.paid_lines(fact_df))
    )


def test_extract_does_not_overwrite_existing_output(
    spark, run, small, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        database,
        "read_database_table",
        lambda _, table, options: Extract(spark, small.folder)[table],
    )
    # The JDBC URL is a placeholder; no connection is opened.
    (tmp_path / "options.json").write_text('{"url": "jdbc:example:shop"}')
    command = f"extract --source {tmp_path} --jdbc-options {tmp_path / 'options.json'} --tables ods_user_info"
    run(command)
    with pytest.raises(AnalysisException, match="already exists"):
        run(command)
    assert_same_rows(
        Extract(spark, tmp_path)["ods_user_info"], small.sql("FROM ods_user_info")
    )


def test_document_and_maintenance_commands(spark, run, small, tmp_path):
    for command in (
        "adopt SOURCE",
        "sync-wiki SOURCE NOW",
        "delete-documents REQUESTS",
        "vectorize-texts",
        "expire NOW",
    ):
        run(f"{command} --warehouse {tmp_path}")
    run(f"adopt SOURCE --warehouse {tmp_path}")
    chunks = Warehouse(spark, tmp_path)[catalog.DOCUMENT_STORE].read().collect()
    deleted_ids = {
        row["doc_id"]
        for row in small.rows("FROM api_requests WHERE endpoint = 'document_delete'")
    }
    assert {row.is_deleted for row in chunks if row.doc_id in deleted_ids} == {1}
    assert min(row.created_at for row in chunks).isoformat() > "2025-03-15T12"


def test_single_user_recommendations_and_profile_export(spark, built, run, folders):
    user_id = built[catalog.DIM_USER].read().first().user_id
    run(f"recommend-by-profile WAREHOUSE NOW --user-id {user_id}")
    assert [
        row.user_id for row in built[catalog.PROFILE_RECOMMENDATIONS].read().collect()
    ] == [user_id] * 10
    run("export-portraits OUTPUT WAREHOUSE")
    assert (
        spark.read.json(f"{folders['OUTPUT'][1]}/user_portrait").count()
        == built[catalog.DIM_USER].read().count()
    )


def test_sql_command_registers_tables_and_vector_functions(built, run, capsys):
    select_exprs = "cosine_similarity(array(3, 4), array(4, 3)), euclidean_distance(array(3, 4), array(0, 0))"
    select_exprs += ", max(euclidean_distance(embedding, embedding))"
    run("sql WAREHOUSE", f"SELECT concat_ws('/', {select_exprs}) FROM doc_chunks")
    assert "0.96/5.0/0.0" in capsys.readouterr().out


def test_predefined_query_runs_without_warehouse_and_writes_full_result(
    spark, run, folders, small, capsys
):
    run("query sales.top_users SOURCE")
    assert "total_amount" in capsys.readouterr().out
    run("query loading.dim_user SOURCE OUTPUT")
    assert_same_rows(
        spark.read.parquet(f"{folders['OUTPUT'][1]}/result"),
        small.sql(loading_sql.USERS),
    )
