"""Parallel extraction of source tables from an operational database over JDBC."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from martloom.sources.schemas import SOURCE_TABLES

IDS_PER_TASK = 1_000_000
MAX_CONNECTIONS = 32
READ_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}

# Without this, MySQL's connector ignores the fetch size and buffers an entire partition in memory.
MYSQL_OPTIONS = {"useCursorFetch": "true"}


def read_database_table(
    spark: SparkSession,
    table: str,
    options: Mapping[str, str],
    max_connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Read a source table, range-partitioned on its numeric primary key, and cast it to the declared types.

    `options` are Spark JDBC options and must include `url`. `max_connections` limits the load on
    the database; it does not affect which rows are read.
    """
    columns = SOURCE_TABLES[table]
    primary_key = next(iter(columns))
    jdbc_options = {
        **READ_OPTIONS,
        **(MYSQL_OPTIONS if options["url"].startswith("jdbc:mysql:") else {}),
        **options,
    }
    bounds_query = (
        f"SELECT min({primary_key}) AS low, max({primary_key}) AS high FROM {table}"
    )
    low, high = spark.read.load(
        format="jdbc", query=bounds_query, **jdbc_options
    ).first()
    if low is not None:
        num_partitions = min(
            max_connections, math.ceil((high - low + 1) / IDS_PER_TASK)
        )
        jdbc_options |= {
            "partitionColumn": primary_key,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": num_partitions,
        }
    df = spark.read.load(format="jdbc", dbtable=table, **jdbc_options)
    return df.select(
        *(df[name].cast(sql_type).alias(name) for name, sql_type in columns.items())
    )


def extract_database(
    spark: SparkSession, tables: Iterable[str], options: Mapping[str, str], folder: str
) -> None:
    """Copy tables into a new extract directory. An existing extract is never overwritten."""
    for table in tables:
        read_database_table(spark, table, options).write.parquet(
            f"{folder}/{table}.parquet"
        )
