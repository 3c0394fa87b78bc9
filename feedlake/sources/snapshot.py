"""Read snapshots: exports of the sources, stores and logs as named Parquet tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from feedlake import schemas
from feedlake.session import configure
from feedlake.sources.paging import PagedSource
from feedlake.storage.locations import Location
from feedlake.storage.scratch import new_scratch_location
from feedlake.storage.store import TableSpec
from feedlake.storage.warehouse import Warehouse

# Snapshot queries use this as the current time so that their results are reproducible.
SNAPSHOT_CLOCK = datetime(2026, 7, 15, 12, tzinfo=UTC)

TABLE_SCHEMAS = {
    "feed_pages": schemas.FEED_PAGES,
    "feed_records": schemas.FEED_RECORDS,
    "page_dumps": schemas.PAGE_DUMPS,
    "raw_events": schemas.RAW_EVENTS,
    "quarantine_events": schemas.QUARANTINE_EVENTS,
    "feed_checkpoints": schemas.FEED_CHECKPOINTS,
    "processed_event_ids": schemas.PROCESSED_EVENT_IDS,
    "checkpoint_files": schemas.CHECKPOINT_FILES,
    "quarantine_lines": schemas.QUARANTINE_LINES,
    "quarantine_fixes": schemas.QUARANTINE_FIXES,
    "ingest_runs": schemas.INGEST_RUNS,
    "task_attempts": schemas.TASK_ATTEMPTS,
    "webhook_responses": schemas.WEBHOOK_RESPONSES,
}


class Snapshot:
    """Read-only access to the tables stored at `<folder>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self._folder = Location(spark, folder).absolute()

    def path(self, name: str) -> str:
        """Return the path of table `name`."""
        return (self._folder / f"{name}.parquet").path

    def table(self, name: str) -> DataFrame:
        """Read table `name`, using its declared schema if it has one."""
        reader = self.spark.read
        if name in TABLE_SCHEMAS:
            reader = reader.schema(TABLE_SCHEMAS[name])
        return reader.parquet(self.path(name))

    def tables(self, *names: str) -> list[DataFrame]:
        """Read the named tables and return them in the order given."""
        return [self.table(name) for name in names]

    def source(self) -> PagedSource:
        """Return the feed pages and records as a `PagedSource`."""
        return PagedSource(*self.tables("feed_pages", "feed_records"))

    def trial_warehouse(self, *seed_specs: TableSpec) -> Warehouse:
        """Create a scratch warehouse, seeding only the `seed_specs` stores from this snapshot."""
        seed_paths = {spec.name: self.path(spec.name) for spec in seed_specs}
        return Warehouse(
            self.spark,
            new_scratch_location(self.spark, "warehouse").path,
            "trial",
            seed_paths,
        )
