"""Read a source system extract: a directory with one `<table>.parquet` file or subdirectory per table."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from martloom.sources.schemas import SOURCE_TABLES, to_ddl
from martloom.storage.location import Location

# By default a file stream ignores files over a week older than its newest one, which can drop moved or restored files.
STREAM_OPTIONS = {"maxFileAge": "1000000d"}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def read_source(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet data with the declared schema of the source table `table`."""
    _check_schema(spark, path, table, Location(spark, path).modification_time())
    return spark.read.schema(to_ddl(SOURCE_TABLES[table])).parquet(path)


@lru_cache(maxsize=256)
def _check_schema(
    spark: SparkSession, path: str, table: str, _modification_time: int
) -> None:
    """Validate the stored schema. Spark reads a missing column as null, so a load would silently reject every row.

    Schema inference triggers a Spark job, so the check is cached by path and modification time.
    """
    actual_types = dict(spark.read.parquet(path).dtypes)
    mismatches = [
        f"{name} should be {sql_type} but is {actual_types.get(name, 'missing')}"
        for name, sql_type in SOURCE_TABLES[table].items()
        if actual_types.get(name) != sql_type
    ]
    if mismatches:
        raise SchemaError(f"{table} at {path}: " + "; ".join(mismatches))


class Extract:
    """Batch and streaming reader for the tables in an extract directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        """Return a table. Its file listing is fixed on first access, so all steps of a job see the same rows."""
        if table not in self._tables:
            self._tables.setdefault(
                table, read_source(self.spark, f"{self.folder}/{table}.parquet", table)
            )
        return self._tables[table]

    def open(self, *tables: str) -> list[DataFrame]:
        """Return the given tables, raising `SchemaError` if any does not match its declared schema."""
        return [self[table] for table in tables]

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream that includes both existing and newly arriving files."""
        location = Location(self.spark, f"{self.folder}/{table}.parquet")
        is_empty_dir = location.exists() and not location.names()
        if not is_empty_dir:
            self.open(table)
        reader = self.spark.readStream.schema(to_ddl(SOURCE_TABLES[table])).options(
            **STREAM_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream accepts a single file only if its path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{table}}}.parquet")
