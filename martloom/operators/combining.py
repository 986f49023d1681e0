"""Helpers for combining DataFrames: unions, semi-joins and aggregations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union like `union_all`, prepending a `label_col` column with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Left semi-join `df` to `keys_df` on `keys`. Useful for pruning rows before an aggregation."""
    return df.join(keys_df.select(*keys), list(keys), "left_semi")


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by `key` while keeping a downstream join eligible for skew join optimization.

    Spark splits skewed partitions only if both join sides come directly from a shuffle. A redundant second grouping
    column prevents the join from reusing the aggregation's partitioning.
    """
    return (
        df.groupBy(key, isnull(key).alias("needless")).agg(*aggregates).drop("needless")
    )


def repartition_by_key(df: DataFrame, key: str, min_partitions: int = 1) -> DataFrame:
    """Hash-partition by `key` across all shuffle partitions before a fan-out. The explicit count stops AQE coalescing.

    Use `min_partitions` to raise the partition count when the expected row count is known.
    """
    return df.repartition(
        max(
            min_partitions,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
        key,
    )


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns, preserving their data types.

    Only valid for additive measures such as counts and sums, not for averages or distinct counts.
    """
    sum_exprs = [
        f"CAST(sum({name}) AS {sql_type}) AS {name}"
        for name, sql_type in df.dtypes
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*map(expr, sum_exprs))
