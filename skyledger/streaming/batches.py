"""Exactly-once writes of streaming micro-batches to warehouse tables.

Running aggregates are held in Spark's state store, which emits only the keys a batch changed.
Captures can arrive days late and none may be dropped, so there is no watermark, and state grows
with the number of keys. RocksDB keeps the state on disk, and changelog checkpointing writes only
each batch's changes.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.sources.files import Folder
from skyledger.sources.warehouse import Warehouse

_STATE_STORE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.boundedMemoryUsage": "true",
    # Tracking the row count costs an extra lookup on every write.
    "rocksdb.trackTotalNumberOfRows": "false",
}


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return an unstarted `foreachBatch` writer that checkpoints under the warehouse root."""
    checkpoint_path = f"{warehouse.root}/checkpoints/{name}"
    return stream.writeStream.foreachBatch(batch_fn).option(
        "checkpointLocation", checkpoint_path
    )


def for_each_change(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_fn: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Like `for_each_batch`, but pass `batch_fn` the updated rows of a streaming aggregation.

    `batch_fn` must evaluate them exactly once, since evaluation updates the state. A replayed batch
    starts from the same state and gets the same rows. Unset state store options are given defaults
    here, which persist for the rest of the session.
    """
    conf = aggregated_df.sparkSession.conf
    for setting, value in _STATE_STORE_SETTINGS.items():
        if conf.get(f"spark.sql.streaming.stateStore.{setting}", None) is None:
            conf.set(f"spark.sql.streaming.stateStore.{setting}", value)
    return for_each_batch(aggregated_df, warehouse, name, batch_fn).outputMode("update")


def catch_up(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_single_batch(writer: DataStreamWriter) -> None:
    """Process at most one micro-batch, respecting the stream's rate limits, then stop."""
    query = writer.trigger(processingTime="36500 days").start()
    try:
        while not query.awaitTermination(0.02):
            if query.status["message"].startswith("Waiting for"):
                break
    finally:
        query.stop()


def get_batch_time(
    warehouse: Warehouse, batch_name: str, clock: Callable[[], datetime]
) -> datetime:
    """Return the time of the batch's first attempt, persisted so that replays get the same value."""
    times_folder = Folder(warehouse.spark, f"{warehouse.root}/batch_times")
    if not times_folder.holds(batch_name):
        times_folder.publish_text(batch_name, clock().isoformat())
    return datetime.fromisoformat(times_folder.read_text(batch_name))
