"""Maintenance jobs and audits over a snapshot folder. Writes go to copies of its tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.times import utc_day
from feedlake.ingestion.routing import find_orphaned_ids, get_source_ids
from feedlake.maintenance import bootstrap, checkpoints, compaction, ledger
from feedlake.operators.bloom import BloomTable
from feedlake.operators.ordering import quantile_bucket
from feedlake.schemas import LEDGER_KEY
from feedlake.sources.checkpoint_files import CheckpointFolder, parse_checkpoints
from feedlake.sources.snapshot import SNAPSHOT_CLOCK, Snapshot
from feedlake.storage.scratch import new_scratch_location
from feedlake.storage.warehouse import (
    BRONZE,
    CHECKPOINTS,
    INGESTION_STATE,
    LEDGER,
    QUARANTINE,
)


def warehouse_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four ingestion tables into a new warehouse and return daily row counts.

    The bootstrap runs twice to demonstrate that it is idempotent.
    """
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.trial_warehouse()
    tables = {spec.name: snapshot.table(spec.name) for spec in INGESTION_STATE}
    bootstrap.bootstrap(warehouse, tables)
    bootstrap.bootstrap(warehouse, tables)
    return bootstrap.build_inventory(warehouse)


def bronze_compaction(
    spark: SparkSession,
    folder: str,
    loads: int = 4,
    target_bytes: int = compaction.TARGET_BYTES,
) -> DataFrame:
    """Load a new bronze table in batches, compact it, and report daily row and file counts."""
    snapshot = Snapshot(spark, folder)
    bronze = snapshot.trial_warehouse().bronze
    events = snapshot.table(BRONZE.name)
    bucket = quantile_bucket(events, F.unix_micros("ingested_at"), loads)
    for batch_index in range(loads):
        bronze.append(events.filter(bucket == batch_index))
    before = compaction.get_daily_file_stats(bronze).toDF(
        "event_date", "files_before", "bytes_before"
    )
    compaction.compact_bronze(bronze, target_bytes)
    after = compaction.get_daily_file_stats(bronze).selectExpr(
        "event_date", "files AS files_after"
    )
    return (
        bronze.read()
        .groupBy(utc_day("occurred_at").alias("event_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum(F.octet_length("payload")).alias("payload_bytes"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .join(before, "event_date")
        .join(after, "event_date")
    )


def checkpoint_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Restore checkpoint cursors from the run log and return the updated checkpoints."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.trial_warehouse(CHECKPOINTS)
    return checkpoints.restore_from_log(warehouse, snapshot.table("ingest_runs"))


def checkpoint_file_import(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate file-based checkpoints to table storage and report the result for each file."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.trial_warehouse(CHECKPOINTS, LEDGER)
    files = parse_checkpoints(snapshot.table("checkpoint_files"))
    return checkpoints.import_files(warehouse, files, SNAPSHOT_CLOCK)


def checkpoint_file_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each feed's checkpoint to a JSON file and return the IDs read back from the files."""
    warehouse = Snapshot(spark, folder).trial_warehouse(CHECKPOINTS, LEDGER)
    export_folder = CheckpointFolder(new_scratch_location(spark, "checkpoints"))
    checkpoints.export_files(warehouse, export_folder)
    return export_folder.load().ids_in_order()


def ledger_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the processed IDs whose feed has no checkpoint."""
    return find_orphaned_ids(
        *Snapshot(spark, folder).tables(LEDGER.name, CHECKPOINTS.name)
    )


def ledger_prune_archive(
    spark: SparkSession, folder: str, retention: timedelta = timedelta(days=30)
) -> DataFrame:
    """Archive IDs older than `retention` and count those still present in the source."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.trial_warehouse(LEDGER)
    ledger.archive_ids(warehouse, SNAPSHOT_CLOCK - retention)
    return ledger.build_archive_report(warehouse, snapshot.table("feed_records"))


def ledger_membership_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save a Bloom filter of the ledger, then probe it with every source ID."""
    processed_ids, records = Snapshot(spark, folder).tables(LEDGER.name, "feed_records")
    location = new_scratch_location(spark, "ledger-filter")
    BloomTable.build(processed_ids, LEDGER_KEY, processed_ids.count()).save(location)
    return BloomTable.load(location).probe(get_source_ids(records), "maybe_known")


def purge_test_feeds(
    spark: SparkSession, folder: str, name_like: str = "test-%"
) -> DataFrame:
    """Delete test feeds' checkpoints and ledger rows; report each feed's state before and after."""
    warehouse = Snapshot(spark, folder).trial_warehouse(CHECKPOINTS, LEDGER)
    return ledger.purge_feeds(warehouse, name_like)


def silent_drop_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find events that are marked as processed but not stored, or stored but not in the ledger."""
    tables = Snapshot(spark, folder).tables(LEDGER.name, BRONZE.name, QUARANTINE.name)
    return ledger.find_ledger_mismatches(*tables)
