"""Shared context for the built-in queries."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martloom.functions.clock import timestamp_literal, window_start
from martloom.jobs.maintenance import adopt
from martloom.operators.combining import filter_by_keys
from martloom.plans import conform, portraits
from martloom.session import apply_session_defaults
from martloom.sources.extract import Extract
from martloom.storage.scratch import create_scratch_dir
from martloom.storage.table import TableSpec
from martloom.storage.warehouse import Warehouse

# Snapshot time of the extract, used as the default `now` for all queries.
EXTRACT_TIME = datetime(2025, 9, 15, 12)


class Shop(Extract):
    """An extract with lazily derived dimensions and facts, and a lazily created scratch warehouse."""

    def __init__(
        self, spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
    ):
        super().__init__(apply_session_defaults(spark), source_dir)
        self.now = now
        self.today = now.date()

    @cached_property
    def warehouse(self) -> Warehouse:
        """An initially empty scratch warehouse, scoped to the Spark application."""
        return Warehouse(self.spark, create_scratch_dir(self.spark, "warehouse"))

    @property
    def output(self) -> str:
        """The output directory for responses and exports."""
        return (self.warehouse.root / "output").path

    def stored(self, spec: TableSpec) -> DataFrame:
        """Read a table from the scratch warehouse."""
        return self.warehouse[spec].read()

    def adopt(self, spec: TableSpec) -> None:
        """Import a table from the extract into the scratch warehouse."""
        adopt(self[spec.name], self.warehouse[spec])

    @property
    def requests(self) -> DataFrame:
        """The batch of API requests."""
        return self["api_requests"]

    @cached_property
    def users(self) -> DataFrame:
        """The user dimension."""
        return conform.dim_user(self["ods_user_info"], timestamp_literal(self.now))

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension."""
        return conform.dim_product(
            self["ods_product_info"], timestamp_literal(self.now)
        )

    @cached_property
    def order_lines(self) -> DataFrame:
        """The order line fact table."""
        return conform.fact_order_detail(
            *self.open("ods_order_detail", "ods_order_info"), self.now
        )

    @cached_property
    def events(self) -> DataFrame:
        """The user behaviour fact table."""
        return conform.fact_user_behavior(self["ods_user_behavior"], self.now)

    @property
    def recent_lines(self) -> DataFrame:
        """Order lines within the reporting window."""
        return self.order_lines.filter(col("order_date") >= window_start(self.today))

    @property
    def recent_events(self) -> DataFrame:
        """Behaviour events within the reporting window."""
        return self.events.filter(col("behavior_date") >= window_start(self.today))

    def preferences_of(self, requests: DataFrame) -> DataFrame:
        """Compute purchase preferences for only the users referenced in `requests`."""
        users, order_lines = (
            filter_by_keys(df, requests, "user_id")
            for df in (self.users, self.order_lines)
        )
        return portraits.with_preferences(users, order_lines, self.products)

    @property
    def portraits(self) -> DataFrame:
        """Profiles of all users."""
        return portraits.user_portrait(
            self.users, self.order_lines, self.products, self.today
        )
