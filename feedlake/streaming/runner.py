"""Start streaming queries with consistent checkpoint, trigger and state store settings."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedlake.session import scoped_settings
from feedlake.storage.locations import Location
from feedlake.storage.scratch import scratch_scope

# Keep large state (one entry per event ID) on disk in RocksDB, with changelog checkpointing.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config on startup, so queries must not start concurrently.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamRunner:
    """Start streaming queries with a given checkpoint location and trigger.

    With an `interval` such as '1 minute', the query runs until stopped. Without one, it processes
    the available data and exits, which suits scheduled jobs. Both resume from the checkpoint.

    `state_partitions` is fixed on the first run. It defaults to the session's shuffle partitions.
    """

    checkpoint: Location
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self, writer: DataStreamWriter, large_state: bool = False
    ) -> StreamingQuery:
        """Start the query, using the RocksDB state store if `large_state` is set."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint.path).trigger(
            **trigger
        )
        settings = dict(ROCKSDB_STATE_SETTINGS) if large_state else {}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _start_lock, scoped_settings(self.checkpoint.spark, settings):
            return writer.start()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` with each micro-batch and its ID.

        A batch may be retried after a failure, so `process_batch` must be idempotent.
        """

        def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_in_scratch_scope
        )
        return self.start(writer, large_state)

    def append_to(
        self, stream_df: DataFrame, sink: Location, large_state: bool = False
    ) -> StreamingQuery:
        """Start a query that appends each row to a Parquet table exactly once."""
        writer = stream_df.writeStream.format("parquet").option("path", sink.path)
        return self.start(writer, large_state)


def read_appended(sink: Location, schema: str) -> DataFrame:
    """Read the committed rows of a table written by `StreamRunner.append_to`."""
    return sink.spark.read.schema(schema).parquet(sink.path)
