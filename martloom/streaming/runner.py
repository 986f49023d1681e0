"""Runner for streaming queries that write their micro-batches with `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martloom.session import apply_session_defaults
from martloom.storage.warehouse import Warehouse

# Even a small batch may touch hundreds of daily partitions, which Spark would write sequentially in a single task.
# Each stream runs in a cloned session, so this setting does not affect other jobs.
BATCH_DEFAULTS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"}


def start_stream(
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the stream `name`, or resume it from its checkpoint.

    `trigger_interval` is a duration such as '30 seconds'; if None, the stream processes all available data and stops.
    On restart, Spark replays any unfinished batch with the same ID, so `write_batch` must be idempotent.
    """

    def write_batch_with_defaults(batch_df: DataFrame, batch_id: int) -> None:
        apply_session_defaults(batch_df.sparkSession, BATCH_DEFAULTS)
        write_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch_with_defaults)
        .option("checkpointLocation", warehouse.checkpoint_folder(name))
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
