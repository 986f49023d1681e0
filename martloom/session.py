"""Spark session configuration and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# By default AQE skips skew join optimization when a downstream aggregation could reuse the join's partitioning.
# A single order, user or product can account for much of a fact table, so the extra shuffle is always worth it here.
SQL_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Streaming state is never evicted, so long-running jobs should keep it on disk rather than on the heap.
STREAMING_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}

MAX_PARALLEL_ACTIONS = 8


def start_session(app_name: str = "martloom") -> SparkSession:
    """Get or create a session for jobs. Master and resources come from spark-submit or spark-defaults."""
    return apply_session_defaults(
        SparkSession.builder.appName(app_name).getOrCreate(),
        SQL_DEFAULTS | STREAMING_DEFAULTS,
    )


def apply_session_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = SQL_DEFAULTS
) -> SparkSession:
    """Apply defaults to a session without overriding explicitly configured settings."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Returns their results in order. The first failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
