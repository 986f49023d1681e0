"""Python worker memory management: Arrow batch size limits and per-worker singletons reused across tasks."""

import gc
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from martloom.session import apply_session_defaults

# Keep batches small: each is copied several times in transit to Python, always outside the executor's heap.
WORKER_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def broadcast_worker_singleton[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast `factory` with its closure, and return a getter that lazily creates one instance per worker.

    Workers retain broadcast values across the tasks of a stage, so they are a good place for models and caches.
    """
    broadcast = apply_session_defaults(spark, WORKER_DEFAULTS).sparkContext.broadcast(
        {"make": cloudpickle.dumps(factory)}
    )

    def get_instance() -> T:
        state = broadcast.value
        if "made" not in state:
            # A reference cycle may be keeping an earlier stage's instance alive.
            gc.collect()
            state.update(made=cloudpickle.loads(state["make"])(), make=None)
        return state["made"]

    return get_instance
