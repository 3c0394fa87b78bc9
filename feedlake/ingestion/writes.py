"""Write classified records to the warehouse. All writes are idempotent."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import timestamp_literal
from feedlake.ingestion.options import RunOptions
from feedlake.ingestion.routing import LANDED, QUARANTINED, has_outcome
from feedlake.operators.joins import exclude_existing_keys
from feedlake.schemas import LEDGER_KEY, RECORD_KEY
from feedlake.session import run_concurrently
from feedlake.storage.warehouse import Warehouse


def land(warehouse: Warehouse, decisions: DataFrame, clock: datetime) -> None:
    """Insert landed records whose id is not yet in bronze.

    If several feeds deliver the same id, the feed whose name sorts first takes precedence.
    """
    timestamp_columns = {
        "occurred_at": F.col("event_time"),
        "ingested_at": timestamp_literal(clock),
    }
    landed = decisions.filter(has_outcome(LANDED)).withColumns(timestamp_columns)
    warehouse.bronze.insert_absent(landed, first_by=RECORD_KEY)


def quarantine(warehouse: Warehouse, decisions: DataFrame, options: RunOptions) -> None:
    """Insert rejected records into quarantine with the run id, skipping existing rows."""
    quarantined = decisions.filter(has_outcome(QUARANTINED)).withColumns(
        {
            "occurred_at": F.col("event_time"),
            "payload": F.coalesce("payload", F.lit("null")),
            "run_id": F.lit(options.run_id),
            "quarantined_at": timestamp_literal(options.clock),
        }
    )
    warehouse.quarantine.insert_absent(quarantined)


def store_rows(warehouse: Warehouse, decisions: DataFrame, options: RunOptions) -> None:
    """Write to the bronze and quarantine tables concurrently."""
    run_concurrently(
        warehouse.spark,
        lambda: land(warehouse, decisions, options.clock),
        lambda: quarantine(warehouse, decisions, options),
    )


def remember(
    warehouse: Warehouse,
    ids: DataFrame,
    clock: datetime,
    unchecked_ids: DataFrame | None = None,
) -> None:
    """Insert each feed's distinct ids into the ledger, skipping existing entries.

    A caller that has already checked `ids` against most of the ledger can pass the remaining ledger
    entries as `unchecked_ids` to avoid shuffling the full ledger again.
    """
    entries = ids.withColumn("processed_at", timestamp_literal(clock))
    if unchecked_ids is None:
        warehouse.ledger.insert_absent(entries)
    else:
        warehouse.ledger.append(
            exclude_existing_keys(entries, unchecked_ids, LEDGER_KEY)
        )


def save_cursors(warehouse: Warehouse, cursors: DataFrame, clock: datetime) -> None:
    """Upsert each feed's `saved_cursor`."""
    warehouse.checkpoints.upsert(
        cursors.withColumn("updated_at", timestamp_literal(clock))
    )


def build_run_log_entries(summary: DataFrame, options: RunOptions) -> DataFrame:
    """Convert a run summary to run log rows. Feeds with null counters get a null `finished_at`."""
    return summary.withColumns(
        {
            "run_id": F.lit(options.run_id),
            "started_at": timestamp_literal(options.clock),
            "finished_at": F.when(
                F.col("pages_read").isNotNull(), timestamp_literal(options.clock)
            ),
        }
    )
