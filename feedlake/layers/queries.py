"""Silver and gold queries over a snapshot folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.times import timestamp_literal
from feedlake.layers import audits, export, gold, silver
from feedlake.layers.transform import run_transform
from feedlake.sources.snapshot import Snapshot
from feedlake.storage.scratch import new_scratch_location
from feedlake.storage.warehouse import BRONZE, QUARANTINE

LAST_FULL_BUILD = datetime(2026, 7, 13, tzinfo=UTC)


def _stores(spark: SparkSession, folder: str) -> list[DataFrame]:
    return Snapshot(spark, folder).tables(BRONZE.name, QUARANTINE.name)


def silver_events(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Return the typed silver events from the catalog view over bronze and quarantine.

    If `strict`, read the tables directly and fail on any value that is neither numeric nor JSON null.
    """
    if strict:
        return silver.silver_rows(*_stores(spark, folder), strict=True)
    return silver.publish_view(
        Snapshot(spark, folder).trial_warehouse(BRONZE, QUARANTINE)
    )


def gold_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Fully rebuild the gold table and return its daily count, total and mean."""
    return gold.rebuild_gold(
        Snapshot(spark, folder).trial_warehouse(BRONZE, QUARANTINE)
    )


def transform_build_and_test(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and gold in a sandbox warehouse and return the twelve column test results."""
    return run_transform(
        Snapshot(spark, folder).trial_warehouse(BRONZE, QUARANTINE)
    ).results


def gold_incremental_refresh(
    spark: SparkSession, folder: str, cutoff: datetime = LAST_FULL_BUILD
) -> DataFrame:
    """Build gold as of `cutoff`, then incrementally refresh the days that have changed since."""
    warehouse = Snapshot(spark, folder).trial_warehouse(BRONZE, QUARANTINE)
    bronze = warehouse.bronze.read().filter(
        F.col("ingested_at") < timestamp_literal(cutoff)
    )
    quarantine = warehouse.quarantine.read().filter(
        F.col("quarantined_at") < timestamp_literal(cutoff)
    )
    warehouse.gold.replace(
        gold.compute_daily_metrics(silver.silver_rows(bronze, quarantine))
    )
    before = warehouse.gold.read().selectExpr(
        "event_date", "event_count AS count_before"
    )

    refreshed_days = gold.refresh_gold(warehouse, cutoff)
    after = (
        warehouse.gold.read()
        .join(before, "event_date", "left")
        .fillna({"count_before": 0})
    )
    return after.withColumn(
        "refreshed", F.col("event_date").cast("string").isin(refreshed_days)
    )


def gold_restatement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Report how late-arriving events changed each day's count and total, by load date."""
    return gold.compute_restatements(silver.silver_rows(*_stores(spark, folder)))


def silver_value_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver events that fail the not-null test on `event_value`, with the cause."""
    return silver.find_value_failures(*_stores(spark, folder))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily bronze row counts with the silver rows that gold aggregates."""
    return audits.reconcile(*_stores(spark, folder))


def silver_hidden_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bronze events excluded from silver because their id is quarantined."""
    return audits.find_hidden_events(*_stores(spark, folder))


def landing_export_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Export all of bronze as JSON files in event-time order, and return the numbered records."""
    bronze = Snapshot(spark, folder).table(BRONZE.name)
    return export.export_in_time_order(
        bronze, new_scratch_location(spark, "bronze-export")
    )
