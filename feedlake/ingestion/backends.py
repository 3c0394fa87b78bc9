"""Storage backends for ingestion state: warehouse tables or JSON files."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.ingestion import writes
from feedlake.ingestion.options import RunOptions
from feedlake.ingestion.outcome import RunOutcome
from feedlake.ingestion.routing import (
    QUARANTINED,
    KnownIds,
    has_outcome,
    find_orphaned_ids,
)
from feedlake.operators.joins import prefilter_keys
from feedlake.schemas import FEED, LEDGER_KEY
from feedlake.session import run_concurrently
from feedlake.sources import quarantine_files
from feedlake.sources.checkpoint_files import CheckpointFolder
from feedlake.storage.locations import Location
from feedlake.storage.warehouse import PRODUCTION, Warehouse


@dataclass(frozen=True)
class FeedState:
    """Saved cursors and processed ids per feed, plus the feeds whose state is unreadable."""

    cursors: DataFrame
    known_ids: KnownIds
    unreadable: DataFrame | None = None


class Backend(Protocol):
    """Storage interface for a run. With `use_bronze`, records need an event time and a payload."""

    location: Location
    use_bronze: bool

    def load_progress(self, feeds: list[str] | None) -> FeedState:
        """Load the saved state of the given feeds, or of all feeds if None."""

    def store_rows(self, outcome: RunOutcome, options: RunOptions) -> None:
        """Write the landed and quarantined records."""

    def save_progress(
        self, previous_state: FeedState, outcome: RunOutcome, options: RunOptions
    ) -> None:
        """Save ids and cursors. Called last, so a crash can cause reprocessing but no data loss."""


class TableBackend:
    """Backend using a warehouse's bronze, quarantine, ledger, checkpoint and run log tables.

    Bronze requires a parseable event time and a payload. An unvalidated feed aborts before a page
    with a record missing either. If `use_bronze` is false, the feed continues and its records are
    only written to the run output.
    """

    def __init__(self, warehouse: Warehouse, use_bronze: bool = True) -> None:
        self.warehouse = warehouse
        self.location = warehouse.location
        self.use_bronze = use_bronze

    def load_progress(self, feeds: list[str] | None) -> FeedState:
        cursors = self.warehouse.checkpoints.read_feeds(feeds)
        return FeedState(cursors, KnownIds(self.warehouse.ledger.keys(feeds), cursors))

    def store_rows(self, outcome: RunOutcome, options: RunOptions) -> None:
        actions = []
        if self.use_bronze:
            actions.append(
                lambda: writes.land(self.warehouse, outcome.decisions, options.clock)
            )
        if options.quarantine:
            actions.append(
                lambda: writes.quarantine(self.warehouse, outcome.decisions, options)
            )
        run_concurrently(self.warehouse.spark, *actions)

    def save_progress(
        self, previous_state: FeedState, outcome: RunOutcome, options: RunOptions
    ) -> None:
        warehouse = self.warehouse
        # Only feeds that started without a checkpoint can have reprocessed an id in the ledger.
        uncheckpointed_ids = find_orphaned_ids(
            outcome.processed_ids, previous_state.cursors
        )
        unchecked_ids = prefilter_keys(
            previous_state.known_ids.ledger, uncheckpointed_ids, LEDGER_KEY
        )
        # Don't defer the run log write: a retry that finds the ids in the ledger has nothing to report.
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.run_log.insert_absent(
                writes.build_run_log_entries(outcome.summary, options)
            ),
            lambda: writes.remember(
                warehouse, outcome.processed_ids, options.clock, unchecked_ids
            ),
        )
        writes.save_cursors(warehouse, outcome.new_cursors, options.clock)


class FileBackend:
    """Backend using a JSON checkpoint and a JSON Lines quarantine per feed, with no bronze table."""

    use_bronze = False

    def __init__(self, location: Location) -> None:
        self.location = location
        self.checkpoints = CheckpointFolder(location)
        self.quarantine_folder = location / "quarantine"

    def load_progress(self, feeds: list[str] | None) -> FeedState:
        documents = self.checkpoints.load(feeds)
        unreadable_feeds = documents.heads.filter("NOT file_ok").select(FEED)
        return FeedState(
            documents.cursors(), KnownIds(documents.known_ids), unreadable_feeds
        )

    def store_rows(self, outcome: RunOutcome, options: RunOptions) -> None:
        if options.quarantine:
            quarantined = outcome.decisions.filter(has_outcome(QUARANTINED))
            quarantine_rows = quarantined.withColumn("run_id", F.lit(options.run_id))
            quarantine_files.append_by_feed(quarantine_rows, self.quarantine_folder)

    def save_progress(
        self, previous_state: FeedState, outcome: RunOutcome, options: RunOptions
    ) -> None:
        ids = previous_state.known_ids.ledger.unionByName(outcome.processed_ids)
        self.checkpoints.save(outcome.new_cursors, ids)


def open_backend(
    spark: SparkSession, kind: str, location: str | None, target: str = PRODUCTION
) -> Backend:
    """Create a 'table' or 'file' backend at `location`."""
    if kind not in ("table", "file"):
        raise ValueError(f"unknown kind of storage: {kind!r}; use 'table' or 'file'")
    if not location:
        location_type = "checkpoint" if kind == "file" else "warehouse"
        raise ValueError(f"{kind} storage needs a {location_type} location")
    if kind == "file":
        return FileBackend(Location(spark, location))
    return TableBackend(Warehouse(spark, location, target))
