"""Utilities for materializing intermediate results for reuse."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from martloom.session import run_concurrently
from martloom.storage.location import Location

BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 32


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application."""
    return (
        Location(spark, _get_scratch_root(spark))
        .subfolder_until_exit(f"martloom-{label}")
        .path
    )


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to `path` as Parquet, overwriting existing data, and read the result back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Evaluate `rows` once and store the result in shared scratch storage.

    The result survives executor loss and changes to the source tables. The planner knows its actual size
    and can apply skew join optimization, which is not possible if one side is already partitioned.
    """
    return save(rows, f"{create_scratch_dir(rows.sparkSession, label)}/rows")


def materialize_all(**dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently, using each keyword as the label."""
    spark = next(iter(dfs.values())).sparkSession
    return run_concurrently(
        spark, *(partial(materialize, rows, label) for label, rows in dfs.items())
    )


@contextmanager
def held(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows` and clean up on context exit, so long-running streams do not accumulate scratch files."""
    spark = rows.sparkSession
    with Location(spark, _get_scratch_root(spark)).subfolder_until_done(
        f"martloom-{label}"
    ) as temp_dir:
        yield save(rows, (temp_dir / "rows").path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the memory needed to hold `rows` in a hash table, in bytes."""
    return (
        rows.agg(
            F.sum(octet_length(to_json(struct("*"))) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table estimated at `BROADCAST_BYTES` or less; larger tables are shuffled."""
    return (
        broadcast(stored) if estimate_size_bytes(stored) <= BROADCAST_BYTES else stored
    )
