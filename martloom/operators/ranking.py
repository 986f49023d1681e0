"""Top-k selection, deduplication and sampling. All of these reduce their input before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, max_by, pmod, row_number, struct, xxhash64

Order = Sequence[Column | str]

OVERSAMPLING_FACTOR = 64


def latest_by_key(
    df: DataFrame, keys: Sequence[str], version: Order, *aggregates: Column
) -> DataFrame:
    """Return the row with the highest `version` for each key, plus any `aggregates` over all of the key's rows."""
    latest_row = max_by(
        struct(*(name for name in df.columns if name not in keys)), struct(*version)
    )
    grouped = df.groupBy(*keys).agg(latest_row.alias("newest"), *aggregates)
    return grouped.select(
        *("newest.*" if name == "newest" else name for name in grouped.columns)
    )


def top_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows, with a 1-based `rank` as the first column."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def sample_distinct_keys(
    df: DataFrame, key_col: str, sample_size: int, approx_row_count: int
) -> DataFrame:
    """Sample `sample_size` pseudo-random rows with distinct keys, or one row per key if there are fewer keys.

    Rows are pre-filtered by hash; otherwise every task would send `sample_size` rows to the final merge.
    """
    fraction = OVERSAMPLING_FACTOR * sample_size / max(approx_row_count, 1)
    while True:
        sample = df.filter(
            pmod(xxhash64(key_col), lit(1 << 53)) < fraction * (1 << 53)
        ).dropDuplicates([key_col])
        if fraction >= 1 or sample.count() >= sample_size:
            return sample.orderBy(xxhash64(key_col)).limit(sample_size)
        fraction *= OVERSAMPLING_FACTOR


def top_per_group(
    df: DataFrame, keys: Order, order_by: Order, k: int | Column
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `rank` column.

    With a constant `k`, Spark applies the group limit within each task before the shuffle. Pass
    a column only if the groups are already small.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)
