"""Lag and ID generation without shuffling a whole key, or a whole table, into one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

ID_HASH_BUCKETS = 1 << 16


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous`: a struct of `columns` from the key's preceding row, or null for its first row.

    This is a skew-tolerant `lag`. Range partitioning splits a large key into runs of similar size. Only the first
    and last rows of each run are then shuffled together to link the runs. `order_by` must be unique within a key.
    """
    run_window = Window.partitionBy(*keys, "run").orderBy(*order_by)
    runs = df.repartitionByRange(*keys, *order_by).withColumn(
        "run", spark_partition_id()
    )
    runs = runs.withColumns(
        {
            "previous": lag(struct(*columns)).over(run_window),
            "ends_run": lead("run").over(run_window).isNull(),
        }
    )
    is_interior = isnotnull("previous") & ~col("ends_run")
    boundary_window = Window.partitionBy(*keys, when(is_interior, col("run"))).orderBy(
        *order_by
    )
    previous = coalesce("previous", lag(struct(*columns)).over(boundary_window))
    return runs.withColumn("previous", previous).drop("run", "ends_run")


def with_ids(
    df: DataFrame, id_col: str, keys: Sequence[str], above: int = 0
) -> DataFrame:
    """Add unique, non-consecutive IDs greater than `above`. Rows must be unique on `keys`.

    Rows are numbered within hash buckets. Unlike `monotonically_increasing_id`, the IDs depend only on
    the keys, so they are deterministic across task retries.
    """
    bucket = pmod(xxhash64(*keys), lit(ID_HASH_BUCKETS))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
    )
    return df.withColumn(
        id_col, (row_number - 1) * ID_HASH_BUCKETS + bucket + (above + 1)
    )
