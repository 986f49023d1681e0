"""Change data capture (CDC): apply the source change log to the dimensions, the order fact and the revenue view.

The current state of a row is its version with the highest `change_id`, so duplicate and late changes need no
special handling. A change is appended to its history table only after it has been applied, so recorded changes
are skipped and those from an interrupted run are replayed.

History tables are range-partitioned by key, and only the partitions containing changed keys are read. The cost
of a batch therefore scales with the number of changes rather than with table size.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from martloom.jobs import sync
from martloom.operators.combining import filter_by_keys
from martloom.operators.ranking import latest_by_key
from martloom.operators.screening import Rules, filter_valid_rows, filter_rejected_rows
from martloom.plans import conform, revenue, rollups
from martloom.session import run_concurrently
from martloom.sources.extract import Extract
from martloom.storage import catalog
from martloom.storage.scratch import held
from martloom.storage.table import TableSpec
from martloom.storage.warehouse import Warehouse

# Rows of the initial snapshot are treated as inserts that precede all other changes.
SNAPSHOT_METADATA = {"change_id": -(1 << 63), "op": "insert", "commit_time": None}


@dataclass(frozen=True)
class ChangeFeed:
    """The CDC feed of one source table. `ids` maps its id columns, primary key first, to change log columns."""

    source_table: str
    ids: Mapping[str, str]
    image: str
    history: TableSpec

    @property
    def key(self) -> str:
        """The source table's primary key."""
        return next(iter(self.ids))

    @property
    def rules(self) -> Rules:
        """Validation rules for a change. A row image is valid only if all id columns are non-null."""
        has_complete_image = " AND ".join(
            f"{column} IS NOT NULL" for column in (self.image, *self.ids.values())
        )
        return {
            "unknown_operation": "op IN ('insert', 'update', 'delete')",
            "missing_key": f"{self.ids[self.key]} IS NOT NULL",
            "missing_image": f"op = 'delete' OR ({has_complete_image})",
        }

    def unapplied(self, change_log: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Return this table's valid, deduplicated changes not yet in its history, and quarantine invalid ones."""
        table_changes = change_log.filter(col("source_table") == self.source_table)
        id_exprs = (
            f"{log_column} AS {column}" for column, log_column in self.ids.items()
        )
        changes = filter_valid_rows(table_changes, self.rules).selectExpr(
            "change_id", "op", "commit_time", *id_exprs, f"{self.image}.*"
        )
        rejected_changes = filter_rejected_rows(
            table_changes, self.rules
        ).dropDuplicates(["change_id"])
        applied, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse[self.history].matching(
                changes.select(*self.history.keys)
            ),
            lambda: warehouse[
                catalog.rejected_changes_spec(self.history)
            ].insert_missing(rejected_changes),
        )
        return changes.join(applied, "change_id", "left_anti").dropDuplicates(
            ["change_id"]
        )

    def versions(
        self, keys: DataFrame, pending_changes: DataFrame, warehouse: Warehouse
    ) -> DataFrame:
        """Return all recorded and pending versions of the rows whose key is in `keys`."""
        recorded = warehouse[self.history].matching(keys.select(self.key))
        return recorded.unionByName(filter_by_keys(pending_changes, keys, self.key))

    def survivors(self, versions: DataFrame) -> DataFrame:
        """Return the latest version of each key, dropping keys whose latest version is a delete."""
        return latest_by_key(versions, [self.key], ["change_id"]).filter(
            "op <> 'delete'"
        )

    def start_history(self, extract: Extract, warehouse: Warehouse) -> None:
        """Initialize the history table with the extract's rows as the first versions."""
        metadata_columns = {
            name: lit(value) for name, value in SNAPSHOT_METADATA.items()
        }
        warehouse[self.history].overwrite(
            extract[self.source_table].withColumns(metadata_columns)
        )


USER_FEED = ChangeFeed(
    "ods_user_info", {"user_id": "user_id"}, "user_row", catalog.USER_CHANGES
)
PRODUCT_FEED = ChangeFeed(
    "ods_product_info",
    {"product_id": "product_id"},
    "product_row",
    catalog.PRODUCT_CHANGES,
)
ORDER_FEED = ChangeFeed(
    "ods_order_info",
    {"order_id": "order_id", "user_id": "user_id"},
    "order_row",
    catalog.ORDER_CHANGES,
)
ORDER_LINE_FEED = ChangeFeed(
    "ods_order_detail",
    {"id": "detail_id", "order_id": "order_id", "product_id": "product_id"},
    "detail_row",
    catalog.LINE_CHANGES,
)


@dataclass(frozen=True)
class DimensionUpdater:
    """Keeps one dimension in sync with the latest state of its source table."""

    feed: ChangeFeed
    dimension: TableSpec
    load: Callable[[Extract, Warehouse, datetime], None]
    conform: Callable[[DataFrame, Column], DataFrame]

    def start_from(self, extract: Extract, warehouse: Warehouse, now: datetime) -> None:
        """Load the initial snapshot if it has not been loaded yet."""
        warehouse.once(
            f"{self.dimension.name}_snapshot",
            lambda: self.load(extract, warehouse, now),
        )

    def apply(self, change_log: DataFrame, warehouse: Warehouse) -> None:
        """Merge an arbitrary batch of the change log into the dimension."""
        feed = self.feed
        dimension = warehouse[self.dimension]
        with held(feed.unapplied(change_log, warehouse), "changes") as changes:
            keys = changes.select(feed.key)
            if partitions := dimension.partitions_of(keys):
                current_rows = feed.survivors(feed.versions(keys, changes, warehouse))
                dimension.merge(
                    self.conform(current_rows, col("commit_time")), keys, partitions
                )
                warehouse[feed.history].append(changes)


USER_DIMENSION = DimensionUpdater(
    USER_FEED, catalog.DIM_USER, sync.load_users, conform.dim_user
)
PRODUCT_DIMENSION = DimensionUpdater(
    PRODUCT_FEED, catalog.DIM_PRODUCT, sync.load_products, conform.dim_product
)


@dataclass(frozen=True)
class OrderState:
    """The state of orders and order lines with a batch of pending changes applied."""

    order_changes: DataFrame
    line_changes: DataFrame
    warehouse: Warehouse

    def orders(self, order_ids: DataFrame) -> DataFrame:
        """Return all versions of the given orders, with an `order_date` column."""
        versions = ORDER_FEED.versions(order_ids, self.order_changes, self.warehouse)
        return versions.withColumn("order_date", col("order_time").cast("date"))

    def affected_orders(self) -> DataFrame:
        """Return all versions of the orders that changed or that ever contained a changed line.

        This covers every order and date that may need updating, whichever version the warehouse currently holds.
        """
        line_versions = ORDER_LINE_FEED.versions(
            self.line_changes, self.line_changes, self.warehouse
        )
        return self.orders(
            self.order_changes.select("order_id")
            .union(line_versions.select("order_id"))
            .distinct()
        )

    def line_ids(self, orders: DataFrame) -> DataFrame:
        """Return the `id` of every line that has ever belonged to one of `orders`."""
        recorded = self.warehouse[catalog.ORDER_LINE_INDEX].matching(
            orders.select("order_id")
        )
        return recorded.select("id").union(
            filter_by_keys(self.line_changes, orders, "order_id").select("id")
        )

    @contextmanager
    def fact_rows(
        self, order_versions: DataFrame, now: datetime
    ) -> Iterator[DataFrame]:
        """Yield the current fact rows for the orders in `order_versions`."""
        with held(self.line_ids(order_versions), "line-ids") as line_ids:
            current_lines = ORDER_LINE_FEED.survivors(
                ORDER_LINE_FEED.versions(line_ids, self.line_changes, self.warehouse)
            )
            # Materialize the orders so the join gets its own shuffle, which Spark can split if a large order skews it.
            with held(ORDER_FEED.survivors(order_versions), "orders") as current_orders:
                yield conform.fact_order_detail(current_lines, current_orders, now)

    def record(self) -> None:
        """Mark the changes as applied by updating the order line index and appending to the history tables."""
        self.warehouse[catalog.ORDER_LINE_INDEX].insert_missing(
            self.line_changes.filter("op <> 'delete'")
            .select("order_id", "id")
            .distinct()
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse[ORDER_FEED.history].append(self.order_changes),
            lambda: self.warehouse[ORDER_LINE_FEED.history].append(self.line_changes),
        )


@contextmanager
def _load_order_state(
    change_log: DataFrame, warehouse: Warehouse
) -> Iterator[OrderState]:
    with ExitStack() as stack:

        def stage_changes(feed: ChangeFeed) -> DataFrame:
            return stack.enter_context(
                held(feed.unapplied(change_log, warehouse), "changes")
            )

        yield OrderState(
            *run_concurrently(
                warehouse.spark,
                lambda: stage_changes(ORDER_FEED),
                lambda: stage_changes(ORDER_LINE_FEED),
            ),
            warehouse,
        )


def _init_order_snapshot(extract: Extract, warehouse: Warehouse) -> None:
    def load_snapshot() -> None:
        run_concurrently(
            warehouse.spark,
            lambda: ORDER_FEED.start_history(extract, warehouse),
            lambda: ORDER_LINE_FEED.start_history(extract, warehouse),
            lambda: warehouse[catalog.ORDER_LINE_INDEX].overwrite(
                extract[ORDER_LINE_FEED.source_table]
            ),
        )

    warehouse.once("order_snapshot", load_snapshot)


def _build_full_fact(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Build the full fact from the history tables. Rebalancing lets Spark split partitions skewed by a large order."""
    lines, orders = (
        feed.survivors(warehouse[feed.history].read())
        for feed in (ORDER_LINE_FEED, ORDER_FEED)
    )
    return conform.fact_order_detail(lines, orders.hint("rebalance"), now)


def _update_fact(book: OrderState, affected: DataFrame, now: datetime) -> None:
    """Rebuild the fact rows of the affected orders, rewriting only their date partitions."""
    fact = book.warehouse[catalog.CDC_ORDER_FACT]
    with book.fact_rows(affected, now) as fact_rows:
        fact.merge(
            fact_rows,
            affected.select("order_id"),
            fact.partitions_of(affected.filter("order_date IS NOT NULL")),
        )


def _update_revenue(book: OrderState, affected: DataFrame, now: datetime) -> None:
    """Recompute revenue for the affected order dates from every order that has a version on those dates."""
    warehouse = book.warehouse
    view = book.warehouse[catalog.GMV_VIEW]
    affected_dates = (
        affected.selectExpr("order_date AS dt").dropna().distinct().toArrow()
    )
    is_affected_date = (
        col("order_time").cast("date").isin(affected_dates["dt"].to_pylist())
    )
    order_ids = (
        warehouse[ORDER_FEED.history]
        .read()
        .filter(is_affected_date)
        .select("order_id")
        .union(affected.select("order_id"))
    )
    with held(
        book.orders(order_ids), "orders-of-days"
    ) as order_versions, book.fact_rows(order_versions, now) as fact_rows:
        merge_keys = warehouse.spark.createDataFrame(affected_dates)
        view.merge(
            rollups.gmv_1d(conform.paid_lines(fact_rows.filter(is_affected_date))),
            merge_keys,
            view.partitions_of(merge_keys),
        )


# Maps each initialization step to the updater that applies order changes once that step has run.
ORDER_UPDATERS = {
    "order_fact_snapshot": _update_fact,
    "revenue_snapshot": _update_revenue,
}


def init_order_fact(extract: Extract, warehouse: Warehouse, now: datetime) -> None:
    """Store the initial snapshot of orders and order lines and load the fact table, skipping completed steps."""

    def load_fact() -> None:
        rejected_lines = conform.rejected_lines(
            *extract.open(ORDER_LINE_FEED.source_table, ORDER_FEED.source_table)
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse[catalog.CDC_ORDER_FACT].overwrite(
                _build_full_fact(warehouse, now)
            ),
            lambda: warehouse[catalog.REJECTED_LINES].overwrite(rejected_lines),
        )

    _init_order_snapshot(extract, warehouse)
    warehouse.once("order_fact_snapshot", load_fact)


def apply_order_changes(
    change_log: DataFrame, warehouse: Warehouse, now: datetime
) -> None:
    """Apply an arbitrary batch of the change log to the order fact and the revenue view, where initialized."""
    with _load_order_state(change_log, warehouse) as state:
        if state.order_changes.isEmpty() and state.line_changes.isEmpty():
            return
        with held(state.affected_orders(), "affected-orders") as affected:
            for step, update in ORDER_UPDATERS.items():
                if warehouse.has_run(step):
                    update(state, affected, now)
        state.record()


def restate_revenue(
    extract: Extract, change_log: DataFrame, warehouse: Warehouse, now: datetime
) -> DataFrame:
    """Recompute the revenue view for every date affected by the changes, regardless of age.

    Returns a comparison of the initial snapshot's revenue with current revenue for all dates.
    """
    view = warehouse[catalog.GMV_VIEW]
    baseline = warehouse[catalog.GMV_BEFORE_CHANGES]

    def init_revenue_view() -> None:
        order_lines = conform.fact_order_detail(
            *extract.open(ORDER_LINE_FEED.source_table, ORDER_FEED.source_table), now
        )
        baseline.overwrite(rollups.gmv_1d(conform.paid_lines(order_lines)))
        view.overwrite(
            rollups.gmv_1d(conform.paid_lines(_build_full_fact(warehouse, now)))
        )

    _init_order_snapshot(extract, warehouse)
    warehouse.once("revenue_snapshot", init_revenue_view)
    apply_order_changes(change_log, warehouse, now)
    return revenue.compare_daily_revenue(baseline.read(), view.read())
