"""Materialized views whose aggregates are incrementally maintained by streaming queries.

Each view is written by a single stream. Batch 0 means that the source is being read from the beginning,
so views that accumulate across batches are reset on that batch.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from martloom.operators.combining import filter_by_keys, sum_by_key
from martloom.plans import conform, documents, query_log, rollups, traffic
from martloom.storage import catalog
from martloom.storage.scratch import held
from martloom.storage.table import Table, TableSpec
from martloom.storage.warehouse import Warehouse
from martloom.streaming.runner import start_stream


def _upsert_totals(
    totals: DataFrame, view: TableSpec, warehouse: Warehouse, every: str | None
) -> StreamingQuery:
    """Upsert streaming aggregates with few enough keys per day to stay in Spark's state store indefinitely."""
    return start_stream(
        view.name,
        totals,
        lambda batch_df, _: warehouse[view].upsert(batch_df),
        warehouse,
        every,
    )


def start_document_growth(
    chunks: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain daily counts of stored and deleted chunks per source."""
    return _upsert_totals(
        documents.growth_1d(chunks), catalog.DOC_GROWTH_VIEW, warehouse, every
    )


def start_traffic(
    behavior: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly event counts, page views and approximate unique visitors per source."""
    events = conform.fact_user_behavior(behavior, datetime.now())
    return _upsert_totals(
        traffic.traffic_estimates_1h(events), catalog.TRAFFIC_VIEW, warehouse, every
    )


def _remember(df: DataFrame, state_table: Table, batch_id: int) -> DataFrame:
    """Insert a batch's new rows into the state table and return all rows for the affected dates.

    Distinct counts and percentiles are not additive, so they are recomputed for those dates from these rows.
    """
    date_col = state_table.spec.partitioning.source
    if batch_id == 0:
        state_table.overwrite(df)
        return state_table.read()
    with held(df, "batch") as batch_df:
        state_table.insert_missing(batch_df)
        dates = [value for (value,) in batch_df.select(date_col).distinct().collect()]
    return (
        state_table.read_days(min(dates), max(dates)).filter(col(date_col).isin(dates))
        if dates
        else state_table.no_rows()
    )


def start_revenue(
    lines: DataFrame,
    read_orders: Callable[[], DataFrame],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily revenue and exact distinct order and buyer counts from a stream of order lines.

    Orders are reloaded for each batch. Unmatched lines are buffered and counted in the first batch that finds
    their order. They keep their original batch ID so that a replayed batch does not double-count them.
    """
    pending_table = warehouse[catalog.PENDING_ORDER_LINES]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders = read_orders()
        pending_lines = pending_table.current().filter(col("batch_id") < batch_id)
        input_lines = batch_df.withColumn("batch_id", lit(batch_id)).unionByName(
            pending_lines
        )
        paid = conform.paid_lines(
            conform.fact_order_detail(
                input_lines, orders, datetime.now(), keep=("batch_id",)
            )
        )
        per_order = paid.groupBy("order_date", "order_id", "user_id", "batch_id").agg(
            F.sum("amount").alias("amount")
        )
        affected_rows = _remember(
            per_order, warehouse[catalog.PAID_ORDERS_SEEN], batch_id
        )
        warehouse[catalog.GMV_VIEW].upsert(rollups.gmv_1d(affected_rows))
        pending_table.overwrite(input_lines.join(orders, "order_id", "left_anti"))

    return start_stream(catalog.GMV_VIEW.name, lines, write_batch, warehouse, every)


def start_query_stats(
    logs: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain daily search volume and latency statistics, deduplicating redelivered log rows."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_rows = _remember(
            query_log.get_search_latencies(batch_df),
            warehouse[catalog.QUERIES_SEEN],
            batch_id,
        )
        warehouse[catalog.QUERY_STATS_VIEW].upsert(
            query_log.latency_stats_1d(affected_rows)
        )

    return start_stream(
        catalog.QUERY_STATS_VIEW.name, logs, write_batch, warehouse, every
    )


def _is_batch_applied(view: Table, partitions: list[int], batch_id: int) -> bool:
    """Return whether the batch has already been applied to `partitions`.

    Each row records the last batch that updated it, and batch writes are all-or-nothing after recovery.
    """
    view.recover()
    return not view.read(partitions).filter(col("batch_id") == batch_id).isEmpty()


def _add_counts(counts: DataFrame, view: Table, batch_id: int) -> None:
    keys = view.spec.keys
    partitions = view.partitions_of(counts)
    if _is_batch_applied(view, partitions, batch_id):
        return
    totals = sum_by_key(
        filter_by_keys(view.read(partitions), counts, *keys)
        .drop("batch_id")
        .unionByName(counts),
        keys,
    )
    view.merge(
        totals.withColumn("batch_id", lit(batch_id)), counts.select(*keys), partitions
    )


def start_conversion(
    behavior: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain daily view, cart and favourite counts per product by accumulating each batch's counts."""
    view = warehouse[catalog.CONVERSION_VIEW]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = rollups.product_interest_1d(
            conform.fact_user_behavior(batch_df, datetime.now())
        )
        if batch_id == 0:
            view.overwrite(counts.withColumn("batch_id", lit(batch_id)))
        else:
            with held(counts, "batch") as materialized_counts:
                _add_counts(materialized_counts, view, batch_id)

    return start_stream(view.spec.name, behavior, write_batch, warehouse, every)


def _merge_session_fragments(fragments: DataFrame) -> DataFrame:
    return traffic.merge_sessions(fragments, F.max("batch_id").alias("batch_id"))


def _get_affected_partitions(fragments: DataFrame, view: Table) -> list[int]:
    """Return the partitions of all sessions that the fragments could merge with or produce."""
    gap = lit(traffic.SESSION_GAP)
    start_date = (col("session_start") - gap).cast("date")
    end_date = (col("session_end") + gap).cast("date") + 1
    dates = fragments.select(
        explode(
            array_append(
                sequence(start_date, end_date), catalog.LONG_SESSION_SENTINEL_DATE
            )
        ).alias("day")
    )
    return view.partitions_of(
        dates.selectExpr("day AS session_start", "day AS session_end")
    )


def _upsert_sessions(fragments: DataFrame, view: Table, batch_id: int) -> None:
    partitions = _get_affected_partitions(fragments, view)
    if not partitions or _is_batch_applied(view, partitions, batch_id):
        return
    existing = filter_by_keys(view.read(partitions), fragments, *traffic.VISITOR_KEYS)
    with held(
        _merge_session_fragments(existing.unionByName(fragments)), "sessions"
    ) as sessions:
        is_changed = col("batch_id") == batch_id
        keys = list(view.spec.keys)
        superseded = existing.join(sessions.filter(~is_changed), keys, "left_anti")
        changed = sessions.filter(is_changed)
        view.merge(
            changed,
            superseded.select(*keys),
            view.partitions_of(superseded.unionByName(changed)),
        )


def start_sessions(
    behavior: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the sessions table, including open sessions. A late event can merge two existing sessions."""
    view = warehouse[catalog.USER_SESSIONS]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = conform.fact_user_behavior(batch_df, datetime.now())
        fragments = traffic.build_partial_sessions(events).withColumn(
            "batch_id", lit(batch_id)
        )
        if batch_id == 0:
            view.overwrite(_merge_session_fragments(fragments))
        else:
            with held(fragments, "batch") as materialized_fragments:
                _upsert_sessions(materialized_fragments, view, batch_id)

    return start_stream(view.spec.name, behavior, write_batch, warehouse, every)
