"""Quarantine report and replay queries over a snapshot folder. Writes go to copies of its tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.ingestion.options import RunOptions
from feedlake.quality.rules import ValidationRules, revalidate
from feedlake.quarantine import clusters, loading, metrics, rendering, replay, triage
from feedlake.schemas import QUARANTINE_KEY
from feedlake.sources import quarantine_files
from feedlake.sources.snapshot import SNAPSHOT_CLOCK, Snapshot
from feedlake.storage.scratch import new_scratch_location
from feedlake.storage.warehouse import BRONZE, LEDGER, QUARANTINE

RELAXED_RULES = ValidationRules(
    SNAPSHOT_CLOCK, timedelta(days=90), alternatives={"value": ["amount"]}
)

_ROW_COLUMNS = [
    *QUARANTINE_KEY,
    "occurred_at",
    "payload",
    "failed_rule",
    "failure_message",
]


def _read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table(QUARANTINE.name)


def quarantine_metrics_table(
    spark: SparkSession, folder: str, recent_limit: int = metrics.RECENT_LIMIT
) -> DataFrame:
    """Return the unfiltered and per-feed quarantine reports, also saving them as text and JSON."""
    report_lines = metrics.build_all_table_reports(
        _read_quarantine(spark, folder), recent_limit
    )
    title = F.expr("IF(filtered, concat('feed ', feed_filter), 'all feeds')")
    return rendering.save_reports(
        report_lines, title, new_scratch_location(spark, "reports")
    )


def quarantine_metrics_files(
    spark: SparkSession, folder: str, recent_limit: int = metrics.RECENT_LIMIT
) -> DataFrame:
    """Return a report for each JSON Lines quarantine file, also saving them as text and JSON."""
    raw_lines = Snapshot(spark, folder).table("quarantine_lines")
    output = new_scratch_location(spark, "reports")
    report_lines = metrics.build_file_reports(
        raw_lines, raw_lines.select("file_name"), output / "entries", recent_limit
    )
    return rendering.save_reports(report_lines, F.col("file_name"), output)


def quarantine_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each feed's quarantined records, newest first."""
    return triage.rank_by_recency(_read_quarantine(spark, folder))


def quarantine_triage_sample(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of up to five records per feed and rule."""
    return triage.sample_for_review(_read_quarantine(spark, folder), seed=seed)


def quarantine_repeat_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event IDs that were quarantined more than once."""
    return triage.find_repeatedly_quarantined_ids(_read_quarantine(spark, folder))


def quarantine_failure_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each quarantined record to a cluster of records that failed in the same way."""
    return clusters.cluster_failures(_read_quarantine(spark, folder))


def quarantine_revalidate(
    spark: SparkSession, folder: str, rules: ValidationRules = RELAXED_RULES
) -> DataFrame:
    """Revalidate quarantined records and flag those that would pass `rules`.

    The default rules accept `amount` as an alternative to `value` and use a 90-day window.
    """
    revalidated = revalidate(_read_quarantine(spark, folder), rules)
    return revalidated.select(*QUARANTINE_KEY, "failed_rule", "new_rule", "replayable")


def quarantine_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Load the JSON Lines files and return the quarantine table; `inserted` flags the new rows."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.trial_warehouse(QUARANTINE)
    raw_lines = snapshot.table("quarantine_lines")
    loading.load_lines(
        warehouse, raw_lines, warehouse.location / "loaded_lines", SNAPSHOT_CLOCK
    )
    merged = warehouse.quarantine.read_marking_additions("inserted")
    return merged.select(*_ROW_COLUMNS, "quarantined_at", "inserted")


def quarantine_export_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Export the quarantine table to a new JSON Lines folder and read the rows back."""
    output = new_scratch_location(spark, "quarantine-export")
    quarantine_files.append_rows(_read_quarantine(spark, folder), output)
    return quarantine_files.read_rows(output).select(*_ROW_COLUMNS)


def quarantine_replay_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Replay operator-corrected records and return the outcome of each."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.trial_warehouse(BRONZE, QUARANTINE)
    fixes = snapshot.table("quarantine_fixes")
    return replay.replay_corrected(warehouse, fixes, ValidationRules(SNAPSHOT_CLOCK))


def quarantine_replay_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Re-ingest the IDs that operators marked for refetch and return the outcome of each."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.trial_warehouse(BRONZE, QUARANTINE, LEDGER)
    fixes, records = snapshot.tables("quarantine_fixes", "feed_records")
    return replay.replay_from_source(
        warehouse, fixes, records, RunOptions(SNAPSHOT_CLOCK)
    )
