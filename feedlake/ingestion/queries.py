"""Ingestion queries over a snapshot folder. Writes go to copies of the snapshot's data."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.ingestion import routing, writes
from feedlake.ingestion.backends import FileBackend, TableBackend
from feedlake.ingestion.backlog import plan_drain
from feedlake.ingestion.options import RunOptions
from feedlake.ingestion.outcome import compute_outcome
from feedlake.ingestion.run import ingest
from feedlake.quality.rules import ValidationRules
from feedlake.schemas import FEED, RECORD_KEY, RUN_SUMMARY
from feedlake.sources.paging import Reading, plan_resume
from feedlake.sources.snapshot import SNAPSHOT_CLOCK, Snapshot
from feedlake.storage.scratch import new_scratch_location
from feedlake.storage.warehouse import BRONZE, CHECKPOINTS, INGESTION_STATE, LEDGER

log = logging.getLogger(__name__)

_RULES = ValidationRules(SNAPSHOT_CLOCK)


def _prepare_next_run(snapshot: Snapshot) -> tuple[Reading, routing.KnownIds]:
    """Return the next run's input and the processed ids to deduplicate against."""
    checkpoints, ledger = snapshot.tables("feed_checkpoints", "processed_event_ids")
    return plan_resume(snapshot.source(), checkpoints), routing.KnownIds(
        ledger, checkpoints
    )


def ingest_route_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each pending record would be landed, quarantined or skipped as a duplicate."""
    reading, known_ids = _prepare_next_run(Snapshot(spark, folder))
    return routing.route_records(
        reading.records, routing.classify_records(reading.records, known_ids, _RULES)
    )


def ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all feeds with quarantine enabled and return a summary per feed."""
    snapshot = Snapshot(spark, folder)
    backend = TableBackend(snapshot.trial_warehouse(*INGESTION_STATE))
    run = ingest(snapshot.source(), backend, RunOptions(SNAPSHOT_CLOCK))
    return run.summary.select(FEED, *RUN_SUMMARY)


def ingest_page_capped(
    spark: SparkSession, folder: str, max_pages: int = 3
) -> DataFrame:
    """Ingest at most `max_pages` pages per feed; `capped` flags feeds with pages remaining."""
    snapshot = Snapshot(spark, folder)
    backend = TableBackend(snapshot.trial_warehouse(*INGESTION_STATE))
    run = ingest(
        snapshot.source(), backend, RunOptions(SNAPSHOT_CLOCK, max_pages=max_pages)
    )
    return run.summary.select(FEED, *RUN_SUMMARY, "capped")


def ingest_fail_fast(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest without quarantine and return each feed's abort status, landed count and cursor."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.trial_warehouse(BRONZE, CHECKPOINTS, LEDGER)
    options = RunOptions(SNAPSHOT_CLOCK, quarantine=False)
    run = ingest(snapshot.source(), TableBackend(warehouse), options)
    landed_counts = run.outcome.landed.groupBy(FEED).agg(
        F.count("*").alias("records_landed")
    )
    cursors = warehouse.checkpoints.read().selectExpr(
        FEED, "saved_cursor AS cursor_after"
    )
    return (
        run.summary.selectExpr(
            FEED, "bad_page_no IS NOT NULL AS aborted", "bad_page_no"
        )
        .join(landed_counts, FEED, "left")
        .join(cursors, FEED, "left")
        .fillna({"records_landed": 0})
    )


def ingest_abort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run without quarantine and report where each feed would abort, with failure messages."""
    options = RunOptions(SNAPSHOT_CLOCK, quarantine=False)
    return compute_outcome(*_prepare_next_run(Snapshot(spark, folder)), options).aborts


def ingest_unvalidated(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all feeds with validation disabled and return each record's outcome."""
    snapshot = Snapshot(spark, folder)
    backend = TableBackend(
        snapshot.trial_warehouse(CHECKPOINTS, LEDGER), use_bronze=False
    )
    run = ingest(snapshot.source(), backend, RunOptions(SNAPSHOT_CLOCK, validate=False))
    routed = routing.route_records(run.outcome.reading.records, run.outcome.decisions)
    return routed.select(*RECORD_KEY, "event_id", "outcome")


def ingest_unchecked(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all feeds without validation or quarantine, so duplicates within a page also land."""
    snapshot = Snapshot(spark, folder)
    backend = TableBackend(
        snapshot.trial_warehouse(CHECKPOINTS, LEDGER), use_bronze=False
    )
    options = RunOptions(SNAPSHOT_CLOCK, validate=False, quarantine=False)
    return ingest(snapshot.source(), backend, options).summary.select(
        FEED, *RUN_SUMMARY
    )


def ingest_file_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest with the file backend and return each feed's summary and checkpointed id count."""
    snapshot = Snapshot(spark, folder)
    backend = FileBackend(new_scratch_location(spark, "file-storage"))
    backend.checkpoints.restore(snapshot.table("checkpoint_files"))
    run = ingest(snapshot.source(), backend, RunOptions(SNAPSHOT_CLOCK))
    checkpoints = backend.checkpoints.load().heads
    return checkpoints.join(
        run.summary.select(FEED, *RUN_SUMMARY), FEED, "left"
    ).selectExpr(
        FEED, "file_ok AS checkpoint_ok", *RUN_SUMMARY, "listed_ids AS ids_saved"
    )


def landing_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the next run's records into bronze and return the table; `inserted` flags new rows."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.trial_warehouse(BRONZE)
    reading, known_ids = _prepare_next_run(snapshot)
    decisions = routing.classify_and_stage(reading.records, known_ids, _RULES)
    merge = partial(writes.land, warehouse, decisions, SNAPSHOT_CLOCK)
    log.info(
        "%d rows were inserted into bronze", warehouse.bronze.rows_gained_by(merge)
    )
    return warehouse.bronze.read_marking_additions("inserted")


def ledger_after_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger after the next run; `added` flags newly landed or quarantined ids."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.trial_warehouse(LEDGER)
    reading = plan_resume(snapshot.source(), snapshot.table("feed_checkpoints"))
    # New ids are recorded whether they land or are quarantined, so validation can be skipped.
    writes.remember(warehouse, routing.get_source_ids(reading.records), SNAPSHOT_CLOCK)
    return warehouse.ledger.read_marking_additions("added")


def backlog_drain_runs(
    spark: SparkSession, folder: str, pages_per_run: int = 10
) -> DataFrame:
    """Return the page-capped runs needed to clear each feed's backlog."""
    return plan_drain(
        *_prepare_next_run(Snapshot(spark, folder)), _RULES, pages_per_run
    )
