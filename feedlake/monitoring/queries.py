"""Monitoring reports and alerts over a snapshot folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.times import timestamp_literal
from feedlake.monitoring import alerts, feeds, runs, tasks, webhook
from feedlake.monitoring.forecast import VolumeModel
from feedlake.schemas import FEED
from feedlake.sources.paging import plan_resume
from feedlake.sources.snapshot import SNAPSHOT_CLOCK, Snapshot
from feedlake.storage.scratch import new_scratch_location
from feedlake.storage.warehouse import Warehouse

TRAINING_END = datetime(2026, 7, 8, tzinfo=UTC)


def ingestion_alerts(
    spark: SparkSession,
    folder: str,
    on_zero_records: bool = True,
    on_quarantine: bool = True,
) -> DataFrame:
    """Record zero-record and quarantine alerts for all logged runs and return the alerts table."""
    snapshot = Snapshot(spark, folder)
    table = snapshot.trial_warehouse().alerts
    run_log = snapshot.table("ingest_runs")
    table.insert_absent(
        alerts.build_run_alerts(run_log, on_zero_records, on_quarantine)
    )
    return table.read().selectExpr(
        "alert_ref AS run_id", "event_type", FEED, "message", "body"
    )


def task_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Record alerts for tasks that exhausted their retries; return failure and recovery times."""
    snapshot = Snapshot(spark, folder)
    failures = tasks.find_exhausted_tasks(snapshot.table("task_attempts"))
    snapshot.trial_warehouse().alerts.insert_absent(alerts.build_task_alerts(failures))
    return failures


def _prepare_warehouse_with_alerts(spark: SparkSession, folder: str) -> Warehouse:
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.trial_warehouse()
    logs = snapshot.tables("ingest_runs", "task_attempts")
    all_alerts = alerts.build_all_alerts(
        *logs, checkpoint_staleness(spark, folder), SNAPSHOT_CLOCK
    )
    warehouse.alerts.insert_absent(all_alerts)
    return warehouse


def alert_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Write alerts of every type to the outbox table and return its contents."""
    return _prepare_warehouse_with_alerts(spark, folder).alerts.read()


def alert_delivery(spark: SparkSession, folder: str, passes: int = 3) -> DataFrame:
    """Simulate delivery of all alerts using the snapshot's webhook responses."""
    sender = webhook.make_stub_sender(
        Snapshot(spark, folder).table("webhook_responses")
    )
    return webhook.deliver_alerts(
        _prepare_warehouse_with_alerts(spark, folder), sender, passes
    ).results


def daily_run_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each daily run completed before business hours, with escalation severity."""
    return tasks.build_sla_report(Snapshot(spark, folder).table("task_attempts"))


def zero_record_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of three or more consecutive runs that ingested no records."""
    return runs.find_empty_streaks(Snapshot(spark, folder).table("ingest_runs"))


def quarantine_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each run's quarantine count with its feed's trailing average."""
    return runs.flag_quarantine_spikes(Snapshot(spark, folder).table("ingest_runs"))


def quarantine_ratio_gate(
    spark: SparkSession, folder: str, threshold: float = 1.0
) -> DataFrame:
    """Classify each run as pass, warn or fail based on its quarantine ratio."""
    results = runs.evaluate_quarantine_gate(
        Snapshot(spark, folder).table("ingest_runs"), threshold
    )
    return results.select("run_id", FEED, "quarantine_ratio", "gate")


def landed_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the rows each run wrote against the counts it reported."""
    table_names = [
        "ingest_runs",
        "processed_event_ids",
        "raw_events",
        "quarantine_events",
    ]
    return runs.reconcile_row_counts(*Snapshot(spark, folder).tables(*table_names))


def checkpoint_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's checkpoint, flagged as stale if not updated within 24 hours."""
    tables = Snapshot(spark, folder).tables(
        "feed_checkpoints", "processed_event_ids", "feed_pages"
    )
    return feeds.compute_checkpoint_ages(*tables, SNAPSHOT_CLOCK)


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's latest event time in bronze, flagged as stale if over a week old."""
    tables = Snapshot(spark, folder).tables(
        "processed_event_ids", "raw_events", "feed_checkpoints"
    )
    return feeds.compute_data_freshness(*tables, SNAPSHOT_CLOCK)


def feed_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of health metrics per feed for incident triage."""
    snapshot = Snapshot(spark, folder)
    read_plan = plan_resume(snapshot.source(), snapshot.table("feed_checkpoints"))
    return feeds.build_health_report(
        read_plan, *snapshot.tables("ingest_runs", "quarantine_events")
    )


def run_volume_forecast(
    spark: SparkSession, folder: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Fit and save a volume model on runs before `training_end`, then score the remaining runs."""
    finished = runs.get_finished_runs(Snapshot(spark, folder).table("ingest_runs"))
    is_training = F.col("started_at") < timestamp_literal(training_end)
    location = new_scratch_location(spark, "volume-model")
    VolumeModel.fit(finished.filter(is_training)).save(location)
    predictions = VolumeModel.load(location).predict(finished.filter(~is_training))
    return predictions.select("run_id", FEED, "records_ingested", "expected_records")
