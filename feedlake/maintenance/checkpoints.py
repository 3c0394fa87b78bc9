"""Restore checkpoints from the run log and migrate them between table and file storage."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.ingestion import writes
from feedlake.operators.joins import left_join_all
from feedlake.operators.ordering import first_row_per_group
from feedlake.schemas import FEED
from feedlake.sources.checkpoint_files import CheckpointFolder, Checkpoints
from feedlake.storage.scratch import stage
from feedlake.storage.warehouse import Warehouse


def restore_from_log(warehouse: Warehouse, run_log: DataFrame) -> DataFrame:
    """Upsert each feed's cursor from its latest finished run, unless its checkpoint is newer.

    Returns the merged checkpoints, with `merge_action` 'inserted', 'updated' or 'kept'.
    """
    finished = run_log.dropna(subset=["finished_at", "final_cursor"])
    latest_runs = first_row_per_group(
        finished, [FEED], [F.desc("finished_at"), F.desc("run_id")]
    )
    keep_existing = F.expr("finished_at IS NULL OR finished_at < updated_at")
    is_new = F.col("updated_at").isNull()
    action = F.when(keep_existing, "kept").when(is_new, "inserted").otherwise("updated")
    cursor = F.when(keep_existing, F.col("saved_cursor")).otherwise(
        F.col("final_cursor")
    )
    joined = warehouse.checkpoints.read().join(latest_runs, FEED, "full")
    merged = joined.select(
        FEED,
        cursor.alias("saved_cursor"),
        F.greatest("updated_at", "finished_at").alias("updated_at"),
        action.alias("merge_action"),
    )
    merged = stage(merged, "checkpoints")
    warehouse.checkpoints.replace(merged)
    return merged


def import_files(
    warehouse: Warehouse, files: Checkpoints, imported_at: datetime
) -> DataFrame:
    """Import checkpoint files into the warehouse, writing processed IDs before cursors.

    Returns one row per file with its read status, the number of IDs added and the new feed state.
    """

    def count_per_feed(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(FEED).agg(F.count("*").alias(alias))

    ledger_before = count_per_feed(warehouse.ledger.read(), "ledger_before")
    writes.remember(warehouse, files.known_ids, imported_at)
    writes.save_cursors(warehouse, files.cursors(), imported_at)
    report = left_join_all(
        files.heads.select(FEED, "file_ok"),
        [FEED],
        count_per_feed(files.known_ids, "ids_in_file"),
        ledger_before,
        count_per_feed(warehouse.ledger.read(), "ledger_ids"),
        warehouse.checkpoints.read(),
    )
    return report.fillna(0).selectExpr(
        FEED,
        "file_ok",
        "ids_in_file",
        "ledger_ids - ledger_before AS ids_added",
        "saved_cursor",
        "ledger_ids",
    )


def export_files(warehouse: Warehouse, folder: CheckpointFolder) -> None:
    """Write a file for each feed that has a checkpoint, overwriting any existing one."""
    folder.save(warehouse.checkpoints.read(), warehouse.ledger.read())
