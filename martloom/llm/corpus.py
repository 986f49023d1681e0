"""Shared helpers for corpus operators: deduplicating by id, and materializing and joining intermediate results."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, max_by, struct, to_json

from martloom.llm.workers import WORKER_DEFAULTS
from martloom.session import SQL_DEFAULTS, apply_session_defaults
from martloom.storage.scratch import broadcast_if_small, held

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame, str], DataFrame]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield `checkpoint(df, label)`, which materializes `df` in the shared scratch directory until the context exits.

    Once a step is materialized, its shuffle files only waste executor disk space. Eager shuffle cleanup is therefore
    enabled within the context, unless the session already configures it explicitly.
    """
    apply_session_defaults(spark, SQL_DEFAULTS | WORKER_DEFAULTS)
    with ExitStack() as cleanup:
        if spark.conf.get(SHUFFLE_CLEANUP, None) is None:
            spark.conf.set(SHUFFLE_CLEANUP, True)
            cleanup.callback(spark.conf.unset, SHUFFLE_CLEANUP)
        yield lambda df, label: cleanup.enter_context(held(df, label))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return one row per non-null `key`, keeping the row with the greatest `order_by` value.

    Duplicate detection reads only the key column, and only rows with duplicate keys are aggregated.
    """
    df = df.filter(isnotnull(key))
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    if not duplicate_keys.count():
        return df
    row_struct = struct("*")
    max_row = max_by(row_struct, struct(order_by, to_json(row_struct))).alias("chosen")
    deduplicated = (
        df.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("chosen.*")
    )
    return (
        df.limit(0)
        .unionByName(df.join(duplicate_keys, key, "left_anti"))
        .unionByName(deduplicated)
    )


def with_derived(
    df: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate `value` once per row, and add or replace the columns that `derive` builds from it."""
    temp_column = unique_column_name(df, "derived")
    return (
        df.withColumn(temp_column, value)
        .withColumns(dict(derive(col(temp_column))))
        .drop(temp_column)
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join materialized `results` and set the columns `derive` builds from each result (null if unmatched)."""
    temp_column = unique_column_name(docs, "finding")
    result_structs = broadcast_if_small(results.select(struct("*").alias(temp_column)))
    joined = docs.join(
        result_structs, col("doc_id") == col(temp_column)["doc_id"], "left"
    )
    return joined.withColumns(dict(derive(col(temp_column)))).drop(temp_column)
