"""Warehouse directory layout: tables at `<root>/<layer>/<table>`, plus reports and job state."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martloom.functions.vectors import register_vector_functions
from martloom.session import apply_session_defaults
from martloom.storage.catalog import SQL_TABLES
from martloom.storage.location import Location
from martloom.storage.scratch import save
from martloom.storage.table import Table, TableSpec

# A table may have thousands of daily partitions, and by default Spark launches one listing task per partition.
LISTING_DEFAULTS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"}


class Warehouse:
    """Provides access to warehouse tables by spec, e.g. `warehouse[DIM_USER].read()`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_session_defaults(spark, LISTING_DEFAULTS)
        self.root = Location(spark, root)

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.root, spec)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the report at `reports/<name>` and read it back."""
        return save(df, (self.root / "reports" / name).path)

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which must be kept together with the tables it writes."""
        return (self.root / "_meta" / "streams" / stream_name).path

    def has_run(self, step: str) -> bool:
        """Return whether `once` has marked `step` as completed in this warehouse."""
        return (self.root / "_meta" / "finished" / step).exists()

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run `action` unless `step` has already completed in this warehouse."""
        if not self.has_run(step):
            action()
            (self.root / "_meta" / "finished" / step).write_text("")

    def register_sql(self) -> list[str]:
        """Register the vector SQL functions and temporary views of existing tables. Return the view names."""
        register_vector_functions(self.spark)
        existing_specs = [spec for spec in SQL_TABLES if self[spec].exists()]
        for spec in existing_specs:
            self[spec].read().createOrReplaceTempView(spec.name)
        return [spec.name for spec in existing_specs]
