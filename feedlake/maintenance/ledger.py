"""Archive, purge and reconcile the ledger of processed event IDs."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import timestamp_literal
from feedlake.ingestion.routing import get_source_ids
from feedlake.operators.joins import merge_by_key, union_all
from feedlake.schemas import FEED, LEDGER_KEY
from feedlake.storage.warehouse import LEDGER, Warehouse

ARCHIVE = replace(LEDGER, name="archived_event_ids")


def archive_ids(warehouse: Warehouse, processed_before: datetime) -> None:
    """Move IDs older than `processed_before` from the ledger to the archive table.

    Idempotent: the archive is written first and skips existing keys, so a rerun or restart neither
    loses nor duplicates rows.
    """
    is_expired = F.col("processed_at") < timestamp_literal(processed_before)
    warehouse.store(ARCHIVE).insert_absent(warehouse.ledger.read().filter(is_expired))
    warehouse.ledger.delete_where(is_expired)


def build_archive_report(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Count retained and archived IDs per feed.

    `still_served` counts archived IDs that are still in `records` and could be re-ingested.
    """
    retained = warehouse.ledger.read().selectExpr(FEED, "processed_at AS kept_at")
    source_ids = get_source_ids(records).withColumn("served", F.lit(True))
    archived = warehouse.store(ARCHIVE).read().join(source_ids, LEDGER_KEY, "left")
    return (
        union_all(retained, archived)
        .groupBy(FEED)
        .agg(
            F.count("kept_at").alias("kept_ids"),
            F.count("event_id").alias("archived_ids"),
            F.min("kept_at").alias("oldest_kept_at"),
            F.count("served").alias("still_served"),
        )
    )


def purge_feeds(warehouse: Warehouse, name_like: str) -> DataFrame:
    """Delete the ledger rows and checkpoints of feeds that match a SQL LIKE pattern.

    Ledger rows are deleted first so that an interrupted purge leaves no orphans. Returns each
    feed's state before and after the purge.
    """

    def read_feed_state(suffix: str) -> list[DataFrame]:
        return [
            warehouse.checkpoints.read().select(
                FEED, F.lit(True).alias(f"checkpoint_{suffix}")
            ),
            warehouse.ledger.read()
            .groupBy(FEED)
            .agg(F.count("*").alias(f"ledger_{suffix}")),
        ]

    before = read_feed_state("before")
    for store in (warehouse.ledger, warehouse.checkpoints):
        store.delete_where(F.col(FEED).like(name_like))
    report = (
        merge_by_key([FEED], *before, *read_feed_state("after")).fillna(0).fillna(False)
    )
    return report.select(
        FEED, "checkpoint_before", "checkpoint_after", "ledger_before", "ledger_after"
    )


def find_ledger_mismatches(
    ledger: DataFrame, bronze: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Reconcile the ledger against bronze and quarantine, returning only the mismatches.

    `finding` is 'lost' for an ID that is marked as processed but is in neither table, and
    'unmarked_bronze' or 'unmarked_quarantine' for a stored ID that is missing from the ledger.
    """
    quarantined = quarantine.groupBy(*LEDGER_KEY).agg(
        F.min("quarantined_at").alias("quarantined_at")
    )
    missing_from_bronze = ledger.join(
        bronze.select("event_id"), "event_id", "left_anti"
    )
    lost = missing_from_bronze.join(quarantined, LEDGER_KEY, "left_anti")
    bronze_only = bronze.join(
        ledger.select("event_id").distinct(), "event_id", "left_anti"
    )
    quarantine_only = quarantined.join(ledger, LEDGER_KEY, "left_anti")

    def label_findings(finding: str, df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.selectExpr(
            f"'{finding}' AS finding", *LEDGER_KEY, f"{timestamp_col} AS seen_at"
        )

    return union_all(
        label_findings("lost", lost, "processed_at"),
        label_findings(
            "unmarked_bronze", bronze_only.withColumn(FEED, F.lit("")), "ingested_at"
        ),
        label_findings("unmarked_quarantine", quarantine_only, "quarantined_at"),
    )
