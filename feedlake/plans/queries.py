"""Run the daily pipeline and recovery procedures against copies of a snapshot's tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.times import utc_day
from feedlake.ingestion.backends import TableBackend
from feedlake.ingestion.options import RunOptions
from feedlake.ingestion.run import ingest
from feedlake.monitoring.tasks import SUCCESS
from feedlake.operators.joins import left_join_all
from feedlake.plans import recovery
from feedlake.plans.daily import DailyRun
from feedlake.quality.contract_config import load_contracts
from feedlake.schemas import FEED, RUN_SUMMARY
from feedlake.sources.snapshot import SNAPSHOT_CLOCK, Snapshot
from feedlake.storage.warehouse import BRONZE, INGESTION_STATE, QUARANTINE


def _build_daily_run(
    snapshot: Snapshot, gate_threshold: float | None = None
) -> DailyRun:
    warehouse = snapshot.trial_warehouse(*INGESTION_STATE)
    options = RunOptions(SNAPSHOT_CLOCK)
    datasets = {name: snapshot.table(name) for name in load_contracts().schemas}
    return DailyRun(
        warehouse, snapshot.source(), datasets, options, gate_threshold=gate_threshold
    )


def daily_run_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline and return the gold table with a `tests_passed` column."""
    job = _build_daily_run(Snapshot(spark, folder))
    tests_passed = job.run()["transform"] == SUCCESS
    return job.warehouse.gold.read().withColumn("tests_passed", F.lit(tests_passed))


def daily_run_quarantine_gate(
    spark: SparkSession, folder: str, threshold: float = 1
) -> DataFrame:
    """Run the daily pipeline and return each feed's quarantine gate result and failed task."""
    job = _build_daily_run(Snapshot(spark, folder), threshold)
    return job.feed_report(job.run()).drop("run_id", "warning")


def transform_failure_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine events that fail the transform; return gold with daily quarantine counts."""
    warehouse = Snapshot(spark, folder).trial_warehouse(BRONZE, QUARANTINE)
    options = RunOptions(SNAPSHOT_CLOCK)
    recovery.repair_transform(warehouse, options)
    quarantined_by_day = (
        warehouse.quarantine.read_feeds([recovery.REPAIR_FEED])
        .filter(F.col("run_id") == options.run_id)
        .groupBy(utc_day("occurred_at").alias("event_date"))
    )
    quarantine_counts_df = quarantined_by_day.agg(
        F.count("*").alias("events_set_aside")
    )
    daily_df = quarantine_counts_df.join(warehouse.gold.read(), "event_date", "full")
    return daily_df.fillna(0, ["events_set_aside", "event_count"])


def ingest_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest twice from an unchanged source, and return the summary of the second run."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.trial_warehouse(*INGESTION_STATE)
    ingest(snapshot.source(), TableBackend(warehouse), RunOptions(SNAPSHOT_CLOCK))
    rerun = recovery.rerun_ingestion(
        warehouse, snapshot.source(), RunOptions(SNAPSHOT_CLOCK)
    )
    return rerun.summary.select(FEED, *RUN_SUMMARY)


def ingest_crash_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a crash before checkpointing, restart the run, and count each feed's stored rows."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.trial_warehouse(*INGESTION_STATE)
    crash_options = RunOptions(SNAPSHOT_CLOCK)
    restart_options = RunOptions(SNAPSHOT_CLOCK)
    recovery.simulate_partial_run(warehouse, snapshot.source(), crash_options)
    restart = recovery.rerun_ingestion(warehouse, snapshot.source(), restart_options)

    quarantine_counts = [
        F.count_if(F.col("run_id") == crash_options.run_id).alias("quarantined_first"),
        F.count_if(F.col("run_id") == restart_options.run_id).alias(
            "quarantined_second"
        ),
    ]
    stored_df = restart.outcome.landed.join(
        warehouse.bronze.read().select("event_id"), "event_id"
    )
    return left_join_all(
        restart.summary.select(FEED),
        [FEED],
        warehouse.quarantine.read().groupBy(FEED).agg(*quarantine_counts),
        warehouse.ledger.read().groupBy(FEED).agg(F.count("*").alias("ledger_ids")),
        stored_df.groupBy(FEED).agg(F.count("*").alias("bronze_rows")),
    ).fillna(0)


def backfill_reset_rerun(
    spark: SparkSession, folder: str, feeds: list[str] | None = None
) -> DataFrame:
    """Reset `feeds` (all by default), re-ingest them from the start and rebuild the layers."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.trial_warehouse(*INGESTION_STATE)
    options = RunOptions(SNAPSHOT_CLOCK, feeds=feeds)
    return recovery.backfill(warehouse, snapshot.source(), options).results


def backfill_date_window(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2026, 7, 1),
    last_day: date = date(2026, 7, 7),
) -> DataFrame:
    """Backfill a range of event dates and return the daily metrics before and after."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.trial_warehouse(BRONZE, QUARANTINE)
    options = RunOptions(SNAPSHOT_CLOCK)
    return recovery.backfill_days(
        warehouse, snapshot.source(), first_day, last_day, options
    )


def full_reset_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all tables and layers from the source alone, and return the gold table."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.trial_warehouse()
    recovery.rebuild_warehouse(warehouse, snapshot.source(), RunOptions(SNAPSHOT_CLOCK))
    return warehouse.gold.read()
