"""Tests for streaming jobs with out-of-order input, multiple micro-batches, restarts and batch replay."""

import math
import os
import random
import shutil
from contextlib import nullcontext
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from martloom.jobs import changes
from martloom.queries import documents, incremental, incremental_sql, sales_sql
from martloom.queries.shop import EXTRACT_TIME
from martloom.sources.extract import Extract
from martloom.storage import catalog
from martloom.storage.table import Table
from martloom.streaming import imports, runner, views
from martloom.streaming.changes import start_dimension, start_order_fact
from tests.support import (
    make_arrow_table,
    assert_rows_within_tolerance,
    assert_same_rows,
    assert_unit_vectors,
    list_data_files,
    get_parent_dirs,
    records,
    stop_at,
)


@pytest.fixture
def deliver(spark, odd, tmp_path):
    """Return a function that streams a table from the edge-case extract as four files over three runs.

    The second run fails right after the `last_write` method writes its batch to `target`, so the third
    run replays that batch. Each file's modification time is one year earlier than the previous file's.
    """

    def run(table, start, target, last_write="merge"):
        rows = pq.read_table(f"{odd.folder}/{table}.parquet")
        shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
        source_dir = tmp_path / "arrivals" / f"{table}.parquet"
        source_dir.mkdir(parents=True)
        failure = stop_at(
            Table,
            last_write,
            after=True,
            when=lambda written_table, *_: written_table.spec == target,
        )
        for file_indices, expectation in (
            ([0], nullcontext()),
            ([1], failure),
            ([2, 3], nullcontext()),
        ):
            for file_index in file_indices:
                pq.write_table(
                    rows.take(shuffled_indices[file_index::4]),
                    source_dir / f"{file_index}.parquet",
                )
                os.utime(
                    source_dir / f"{file_index}.parquet",
                    (0, datetime(2025 - file_index, 1, 1).timestamp()),
                )
            with expectation:
                start(
                    Extract(spark, source_dir.parent).stream(table, files_per_batch=1)
                ).awaitTermination()

    return run


def test_revenue_counts_distinct_orders_and_buyers_per_day(
    spark, odd, warehouse, deliver
):
    orders_df = Extract(spark, odd.folder)["ods_order_info"]
    deliver(
        "ods_order_detail",
        lambda df: views.start_revenue(df, lambda: orders_df, warehouse),
        catalog.GMV_VIEW,
    )
    assert_same_rows(
        warehouse[catalog.GMV_VIEW].read(), odd.sql(incremental_sql.DAILY_REVENUE)
    )


def test_order_line_stays_pending_until_its_order_arrives(
    spark, odd, warehouse, deliver
):
    orders_df = Extract(spark, odd.folder)["ods_order_info"]
    snapshots = (
        orders_df.filter(f"order_id % 4 <= {read_index}") for read_index in range(9)
    )
    deliver(
        "ods_order_detail",
        lambda df: views.start_revenue(df, snapshots.__next__, warehouse),
        catalog.GMV_VIEW,
    )
    assert_same_rows(
        warehouse[catalog.GMV_VIEW].read(), odd.sql(incremental_sql.DAILY_REVENUE)
    )
    unmatched_lines = odd.sql(
        "FROM ods_order_detail ANTI JOIN ods_order_info USING (order_id)"
    )
    assert_same_rows(
        warehouse[catalog.PENDING_ORDER_LINES].read().drop("batch_id"), unmatched_lines
    )


@pytest.mark.parametrize(
    ("start", "view", "rewritten", "rows"),
    [
        (
            views.start_conversion,
            catalog.CONVERSION_VIEW,
            {"day=20250902", "day=20250910"},
            10,
        ),
        (
            views.start_sessions,
            catalog.USER_SESSIONS,
            {"day=20250902", "day=99991231"},
            6,
        ),
    ],
    ids=["conversion", "sessions"],
)
def test_late_events_rewrite_only_affected_partitions(
    spark, warehouse, tmp_path, start, view, rewritten, rows
):
    daily_times = [datetime(2025, 9, day, 12) for day in range(1, 6)]
    long_session_times = [
        datetime(2025, 9, 10) + step * timedelta(minutes=30) for step in range(240)
    ]
    source_dir = tmp_path / "ods_user_behavior.parquet"
    files_by_run = []
    source_dir.mkdir()
    for run_index, times in enumerate(
        [daily_times + long_session_times, [daily_times[1], long_session_times[0]]]
    ):
        events = [
            {
                "user_id": 1,
                "product_id": 1,
                "behavior_type": "view",
                "behavior_time": time,
            }
            for time in times
        ]
        pq.write_table(
            make_arrow_table("ods_user_behavior", events),
            source_dir / f"{run_index}.parquet",
        )
        start(
            Extract(spark, tmp_path).stream("ods_user_behavior"), warehouse
        ).awaitTermination()
        files_by_run.append(list_data_files(warehouse[view]))
    assert get_parent_dirs(files_by_run[0] ^ files_by_run[1]) == rewritten
    assert warehouse[view].read().count() == rows


@pytest.mark.parametrize(
    ("table", "start", "view", "statement"),
    [
        (
            "ods_user_behavior",
            views.start_conversion,
            catalog.CONVERSION_VIEW,
            sales_sql.PRODUCT_INTEREST,
        ),
        (
            "ods_user_behavior",
            views.start_sessions,
            catalog.USER_SESSIONS,
            sales_sql.SESSIONS,
        ),
        (
            "doc_chunks",
            views.start_document_growth,
            catalog.DOC_GROWTH_VIEW,
            incremental_sql.DOCUMENT_GROWTH,
        ),
    ],
    ids=["conversion", "sessions", "document growth"],
)
def test_incremental_view_matches_full_recompute(
    odd, warehouse, deliver, table, start, view, statement
):
    deliver(table, partial(start, warehouse=warehouse), view)
    assert_same_rows(warehouse[view].read().drop("batch_id"), odd.sql(statement))


def test_running_stream_processes_new_files(spark, odd, warehouse, tmp_path):
    source_dir = tmp_path / "doc_chunks.parquet"
    source_dir.mkdir()
    stream = views.start_document_growth(
        Extract(spark, tmp_path).stream("doc_chunks"), warehouse, every="1 second"
    )
    try:
        shutil.copyfile(
            f"{odd.folder}/doc_chunks.parquet", source_dir / "_arriving"
        ).rename(source_dir / "first.parquet")
        # The first call can return based on a directory listing that started before the file existed.
        for _ in range(2):
            stream.processAllAvailable()
        assert stream.isActive
    finally:
        stream.stop()
    assert_same_rows(
        warehouse[catalog.DOC_GROWTH_VIEW].read(),
        odd.sql(incremental_sql.DOCUMENT_GROWTH),
    )


def assert_traffic(view_df, extract):
    assert_rows_within_tolerance(
        view_df,
        extract.sql(sales_sql.HOURLY_EVENTS),
        ["dt", "hour", "source"],
        "uv",
        0.05,
    )


def test_micro_batch_config_does_not_leak_into_parent_session(spark, odd, warehouse):
    def get_batch_config(session):
        return {key: session.conf.get(key, None) for key in runner.BATCH_DEFAULTS}

    def write_batch(batch_df, _):
        batch_configs.append(get_batch_config(batch_df.sparkSession))

    batch_configs = []
    chunks_df = Extract(spark, odd.folder).stream("doc_chunks")
    runner.start_stream(
        "settings", chunks_df, write_batch, warehouse, None
    ).awaitTermination()
    assert batch_configs == [runner.BATCH_DEFAULTS]
    assert not any(get_batch_config(spark).values())


def test_traffic_across_micro_batches(odd, warehouse, deliver):
    deliver(
        "ods_user_behavior",
        partial(views.start_traffic, warehouse=warehouse),
        catalog.TRAFFIC_VIEW,
    )
    assert_traffic(warehouse[catalog.TRAFFIC_VIEW].read(), odd)


def test_traffic_in_single_run(spark, extract):
    assert_traffic(incremental.traffic_1h_stream(spark, extract.folder), extract)


def assert_query_stats(view_df, extract):
    daily_stats = {
        (row["query_date"], row["cache_hit"]): row
        for row in extract.rows(incremental_sql.DAILY_LATENCIES)
    }
    rows = records(view_df)
    assert len(rows) == len(daily_stats)
    for row in rows:
        expected = daily_stats[row["query_date"], row["cache_hit"]]
        count = expected["query_count"]
        assert (row["query_count"], row["avg_latency"]) == (
            count,
            pytest.approx(expected["avg_latency"]),
        )
        for column, quantile in (("p50_latency", 0.5), ("p99_latency", 0.99)):
            low = max(math.floor((quantile - 0.005) * count), 1)
            high = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                expected["latencies"][low - 1]
                <= row[column]
                <= expected["latencies"][high - 1]
            )


def test_query_stats_across_micro_batches(odd, warehouse, deliver):
    deliver(
        "query_logs",
        partial(views.start_query_stats, warehouse=warehouse),
        catalog.QUERY_STATS_VIEW,
    )
    assert_query_stats(warehouse[catalog.QUERY_STATS_VIEW].read(), odd)


def test_query_stats_in_single_run(spark, extract):
    assert_query_stats(incremental.query_stats_stream(spark, extract.folder), extract)


@pytest.mark.parametrize(
    ("follower", "statement"),
    [
        (changes.USER_DIMENSION, incremental_sql.CHANGED_USERS),
        (changes.PRODUCT_DIMENSION, incremental_sql.CHANGED_PRODUCTS),
    ],
    ids=["users", "products"],
)
def test_late_cdc_events_do_not_revert_newer_updates_or_deletes(
    spark, odd, warehouse, deliver, follower, statement
):
    snapshot = Extract(spark, odd.folder)
    start = partial(
        start_dimension,
        follower,
        snapshot=snapshot,
        warehouse=warehouse,
        now=EXTRACT_TIME,
    )
    deliver("ods_change_log", start, follower.dimension)
    assert_same_rows(
        warehouse[follower.dimension].read().drop("is_active"), odd.sql(statement)
    )

    quarantined = (
        warehouse[catalog.rejected_changes_spec(follower.feed.history)].read().collect()
    )
    assert {row.reason for row in quarantined} == {
        "unknown_operation",
        "missing_key",
        "missing_image",
    }
    assert len({row.change_id for row in quarantined}) == len(quarantined)


@pytest.mark.parametrize(
    ("target", "last_write"),
    [(catalog.CDC_ORDER_FACT, "merge"), (catalog.ORDER_CHANGES, "append")],
)
def test_order_fact_applies_order_and_line_changes(
    spark, odd, warehouse, deliver, target, last_write
):
    start = partial(
        start_order_fact,
        snapshot=Extract(spark, odd.folder),
        warehouse=warehouse,
        now=EXTRACT_TIME,
    )
    deliver("ods_change_log", start, target, last_write)
    fact_table = warehouse[catalog.FACT_ORDER_DETAIL]
    assert_same_rows(
        fact_table.read().drop("etl_time", "data_source"),
        odd.sql(incremental_sql.CHANGED_ORDER_LINES),
    )
    assert (
        spark.read.parquet(fact_table.location.path)
        .filter(col("month") != fact_table.partition())
        .isEmpty()
    )


def assert_imported(spark, store_df, extract):
    columns = ["file_name", "doc_index", "doc_id", "title", "source_type"]
    readers = (
        documents.import_json_documents,
        documents.import_txt_paragraphs,
        documents.import_csv_documents,
    )
    expected = [
        row
        for reader in readers
        for row in records(reader(spark, extract.folder).select(*columns))
    ]
    assert_same_rows(store_df.select(*columns), expected)
    assert store_df.filter(
        "chunk_id <> doc_id || '_chunk_0' OR version <> 1 OR is_deleted <> 0"
    ).isEmpty()
    assert_unit_vectors(row.embedding for row in store_df.collect())


def test_import_across_micro_batches(spark, odd, warehouse, deliver):
    deliver(
        "import_files",
        partial(imports.start_import, warehouse=warehouse),
        catalog.DOCUMENT_STORE,
        "append",
    )
    store_df, quarantine_df = (
        warehouse[spec].read()
        for spec in (catalog.DOCUMENT_STORE, catalog.REJECTED_DOCUMENTS)
    )
    assert_imported(spark, store_df, odd)
    assert store_df.select("insert_seq").distinct().count() == store_df.count()
    assert quarantine_df.distinct().count() == quarantine_df.count() > 0


def test_import_in_single_run(spark, extract):
    assert_imported(
        spark, incremental.document_import_stream(spark, extract.folder), extract
    )
