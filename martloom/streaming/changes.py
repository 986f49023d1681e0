"""Streaming consumers of the source change log (CDC). See `jobs.changes` for how changes are applied."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martloom.jobs import changes
from martloom.sources.extract import Extract
from martloom.storage import catalog
from martloom.storage.warehouse import Warehouse
from martloom.streaming.runner import start_stream


def start_dimension(
    follower: changes.DimensionUpdater,
    change_log: DataFrame,
    snapshot: Extract,
    warehouse: Warehouse,
    now: datetime,
    every: str | None = None,
) -> StreamingQuery:
    """Stream changes into a dimension table. `snapshot` is loaded as of `now` on the first run only."""
    follower.start_from(snapshot, warehouse, now)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        follower.apply(batch_df, warehouse)

    return start_stream(
        follower.dimension.name, change_log, write_batch, warehouse, every
    )


def start_order_fact(
    change_log: DataFrame,
    snapshot: Extract,
    warehouse: Warehouse,
    now: datetime,
    every: str | None = None,
) -> StreamingQuery:
    """Stream changes into the order fact table.

    `snapshot` is loaded on the first run only. Rows are timestamped with `now` plus the elapsed time.
    """
    clock_offset = now - datetime.now()
    changes.init_order_fact(snapshot, warehouse, now)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        changes.apply_order_changes(batch_df, warehouse, datetime.now() + clock_offset)

    return start_stream(
        catalog.FACT_ORDER_DETAIL.name, change_log, write_batch, warehouse, every
    )
