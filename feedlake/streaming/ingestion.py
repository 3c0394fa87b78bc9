"""Streaming ingestion of pages, using the ledger as durable state for exact deduplication."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake import schemas
from feedlake.ingestion import routing, writes
from feedlake.ingestion.options import RunOptions
from feedlake.schemas import FEED
from feedlake.session import create_empty_df, run_concurrently
from feedlake.storage.warehouse import LEDGER, Warehouse
from feedlake.streaming.runner import StreamRunner

DECISION_SCHEMA = (
    f"{schemas.FEED_RECORDS}, event_time TIMESTAMP, outcome STRING, failed_rule STRING, "
    "failure_message STRING"
)


class BatchIngestion:
    """Ingests micro-batches of complete pages, which must arrive in order within each feed.

    `options.run_id` identifies the stream and must stay the same across restarts; batch N runs as
    `<run_id>-N`. With `live_clock`, each batch uses the current time instead of `options.clock`.
    """

    def __init__(
        self, warehouse: Warehouse, options: RunOptions, live_clock: bool = False
    ) -> None:
        if not options.quarantine:
            raise ValueError(
                "a stream cannot abort single feeds, so it needs quarantine"
            )
        self._warehouse = warehouse
        self._options = options
        self._live_clock = live_clock
        self._journal = warehouse.location / "runs" / options.folder_name / "decisions"

    def __call__(self, records: DataFrame, number: int) -> None:
        """Classify one micro-batch and write it to the warehouse.

        Routing decisions go to a write-ahead log before any table changes. A retry replays them,
        because reclassifying would find the batch's own IDs in the ledger and report them as
        duplicates.
        """
        warehouse = self._warehouse
        batch_dir = self._journal / f"batch-{number}"
        clock = datetime.now(UTC) if self._live_clock else self._options.clock
        options = replace(
            self._options, run_id=f"{self._options.run_id}-{number}", clock=clock
        )
        known_ids = routing.KnownIds(warehouse.ledger.keys())
        # New decisions contain no IDs from the ledger, so only a retry needs to check it again.
        ids_to_check = (
            None
            if batch_dir.exists()
            else create_empty_df(warehouse.spark, LEDGER.schema)
        )
        batch_dir.write_once(
            lambda: routing.classify_records(records, known_ids, options.rules)
        )
        decisions = batch_dir.read_parquet(DECISION_SCHEMA)
        log_entries = writes.build_run_log_entries(
            _summarize(records, decisions), options
        )
        run_concurrently(
            warehouse.spark,
            lambda: writes.store_rows(warehouse, decisions, options),
            lambda: warehouse.run_log.insert_absent(log_entries),
        )
        writes.remember(
            warehouse, routing.get_classified_ids(decisions), clock, ids_to_check
        )

    def start(self, records: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start ingesting a stream with the `FEED_RECORDS` schema."""
        return runner.for_each_batch(records, self)

    def decisions(self) -> DataFrame:
        """Return the records landed or quarantined by all batches so far."""
        return self._journal.read_parquet(DECISION_SCHEMA)


def _summarize(records: DataFrame, decisions: DataFrame) -> DataFrame:
    read_counts = records.groupBy(FEED).agg(
        F.count_distinct("page_no").alias("pages_read"),
        F.count("*").alias("records_read"),
    )
    counts = read_counts.join(
        decisions.groupBy(FEED).agg(*routing.outcome_counts()), FEED, "left"
    )
    null_cursor = F.lit(None).cast("string")
    return routing.with_duplicate_count(counts).withColumn("final_cursor", null_cursor)
