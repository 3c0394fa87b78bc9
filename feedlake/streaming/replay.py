"""Replay stored rows through a streaming job in batches.

Use this to backfill a new stream and to exercise checkpoint recovery: the job stops after each
replay batch and resumes from its checkpoint for the next. The rows themselves are not modified.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators.ordering import quantile_bucket
from feedlake.storage.locations import MAX_BATCH_BYTES
from feedlake.storage.scratch import new_scratch_location
from feedlake.streaming.runner import StreamRunner

# Minimum batches per replay, and the rows per batch above which an ordered replay adds batches.
REPLAY_BATCHES = 3
MAX_BATCH_ROWS = 500_000_000
_BYTES_PER_STATE_PARTITION = 64 << 20


class Replay:
    """Expose `df` as a file stream. `batch_id` assigns each row a batch in [0, `num_batches`).

    Each replay batch is one micro-batch, unless `max_batch_bytes` splits it into unordered ones.
    """

    def __init__(
        self,
        df: DataFrame,
        batch_id: Column,
        num_batches: int = REPLAY_BATCHES,
        max_batch_bytes: int | None = None,
    ) -> None:
        scratch_dir = new_scratch_location(df.sparkSession, "replay")
        self._held = scratch_dir / "held"
        self._arrived = scratch_dir / "arrived"
        df.withColumn("delivery", batch_id).write.partitionBy("delivery").parquet(
            self._held.path
        )
        self.deliveries = num_batches
        self.stored_bytes = self._held.size_in_bytes()
        self.stream = self._arrived.stream_parquet(df.schema, max_batch_bytes)

    @classmethod
    def in_any_order(
        cls, df: DataFrame, *key_columns: str, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> "Replay":
        """Hash-partition the rows evenly into batches by `key_columns`."""
        return cls(
            df,
            F.pmod(F.xxhash64(*key_columns), F.lit(REPLAY_BATCHES)),
            REPLAY_BATCHES,
            max_batch_bytes,
        )

    @classmethod
    def in_order_of(
        cls, df: DataFrame, sort_key: Column, max_batch_rows: int = MAX_BATCH_ROWS
    ) -> "Replay":
        """Split the rows at quantiles of a numeric `sort_key`, keeping ties in the same batch."""
        num_batches = max(REPLAY_BATCHES, math.ceil(df.count() / max_batch_rows))
        return cls(df, quantile_bucket(df, sort_key, num_batches), num_batches)

    def deliver(self, batch_id: int) -> None:
        """Move one batch's staged files into the stream's source directory."""
        batch_dir = self._held / f"delivery={batch_id}"
        if batch_dir.exists():
            batch_dir.move_to(self._arrived / str(batch_id))


def run_replay(
    start_query: Callable[[StreamRunner], StreamingQuery], *replays: Replay
) -> None:
    """For each replay batch, deliver its files, start the query and wait for it to terminate.

    The total input size is known up front, so it is used to choose the number of state partitions.
    """
    spark = replays[0].stream.sparkSession
    partitions_by_size = (
        sum(replay.stored_bytes for replay in replays) // _BYTES_PER_STATE_PARTITION
    )
    num_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
    runner = StreamRunner(
        new_scratch_location(spark, "progress"), state_partitions=num_partitions
    )
    for batch_id in range(max(replay.deliveries for replay in replays)):
        for replay in replays:
            replay.deliver(batch_id)
        start_query(runner).awaitTermination()
