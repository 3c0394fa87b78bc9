"""Streaming deduplication using watermark-bounded state instead of an unbounded ledger."""

from collections.abc import Iterator
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.times import timestamp_literal
from feedlake.schemas import LEDGER_KEY


def deduplicate_arrow_batches(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch.

    Streaming deduplication has no map-side combine, so without this step every duplicate of a hot
    key would be shuffled to a single task.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_cols)).append_column(
                "row", pa.arange(0, batch.num_rows)
            )
            first_indices = keys.group_by(key_cols, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)


def deduplicate_within_horizon(
    df: DataFrame, horizon: timedelta = timedelta(days=3), clock: datetime | None = None
) -> DataFrame:
    """Deduplicate by feed and event ID, expiring state after `horizon` based on `published_at`.

    An ID may be emitted again, but never twice within the horizon. Rows that arrive late by half
    the horizon or more are dropped; see `count_dropped_late_rows`. Event times are capped at
    `clock` (default: now) so that a future timestamp cannot advance the watermark and make all
    other rows late.
    """
    now = F.current_timestamp() if clock is None else timestamp_literal(clock)
    # Spark's watermark starts at the Unix epoch, so placeholder timestamps at or before it would
    # immediately count as late.
    event_time = F.least(F.greatest("published_at", F.timestamp_seconds(F.lit(1))), now)
    # Halve the horizon: Spark retains each key for the delay, and the watermark also lags by it.
    delay_ms = horizon / 2 // timedelta(milliseconds=1)
    return (
        deduplicate_arrow_batches(df, LEDGER_KEY)
        .withColumn("remembered_from", event_time)
        .withWatermark("remembered_from", f"{delay_ms} milliseconds")
        .dropDuplicatesWithinWatermark(LEDGER_KEY)
        .drop("remembered_from")
    )


def count_dropped_late_rows(query: StreamingQuery) -> int:
    """Count late rows dropped in recent micro-batches. Duplicates in an Arrow batch count once."""
    operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    return sum(op.numRowsDroppedByWatermark for op in operators)
