"""Process operator requests (`QUARANTINE_FIXES`) to replay quarantined event IDs.

Silver excludes every ID that has a quarantine row, so a replay must delete those rows. That delete
is always the last write: the request stays active until then, so an interrupted replay can be
retried.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import null_to_empty
from feedlake.functions.times import timestamp_literal
from feedlake.ingestion import writes
from feedlake.ingestion.options import RunOptions
from feedlake.ingestion.routing import get_classified_ids, classify_and_stage
from feedlake.operators.joins import join_lookup
from feedlake.operators.ordering import first_row_per_group
from feedlake.quality.rules import ValidationRules, with_first_failure
from feedlake.schemas import FEED, LEDGER_KEY, QUARANTINE_KEY
from feedlake.storage.scratch import stage
from feedlake.storage.warehouse import Warehouse

CORRECT = "correct"
REFETCH = "refetch"


def _requests(fixes: DataFrame, quarantine: DataFrame, action: str) -> DataFrame:
    """Return the latest fix per feed and event ID, if it requests `action`.

    `held_rows` is the number of matching quarantine rows, or null if there are none.
    """
    latest_fixes = first_row_per_group(
        fixes, LEDGER_KEY, [F.desc("submitted_at"), F.desc("fix_id")]
    )
    quarantine_counts = quarantine.groupBy(*LEDGER_KEY).agg(
        F.count("*").alias("held_rows")
    )
    return latest_fixes.filter(F.col("fix_action") == action).join(
        quarantine_counts, LEDGER_KEY, "left"
    )


def _release_from_quarantine(
    warehouse: Warehouse, keys: DataFrame, released_at: datetime
) -> None:
    """Delete quarantine rows, first logging their IDs so a gold refresh finds the affected days."""
    ids = keys.select("event_id").distinct()
    warehouse.releases.insert_absent(
        ids.withColumn("released_at", timestamp_literal(released_at))
    )
    warehouse.quarantine.delete_matching(keys)


def replay_corrected(
    warehouse: Warehouse, fixes: DataFrame, rules: ValidationRules
) -> DataFrame:
    """Insert valid corrections into bronze and release the matching quarantine rows of each feed.

    Returns each fix's `outcome`: 'not_quarantined', 'still_invalid', 'already_landed' or
    'inserted'. `still_blocked` is true if a quarantine row, possibly from another feed, still
    excludes the ID from silver.
    """
    validated = with_first_failure(
        _requests(fixes, warehouse.quarantine.read(), CORRECT), rules
    )
    validated = stage(validated, "corrections")
    is_quarantined = F.col("held_rows").isNotNull()
    is_valid = F.col("failed_rule").isNull()
    accepted = validated.filter(is_quarantined & is_valid)
    timestamps = {
        "occurred_at": F.col("event_time"),
        "ingested_at": timestamp_literal(rules.clock),
    }
    new_rows = stage(
        warehouse.bronze.absent(accepted.withColumns(timestamps), ["fix_id"]), "gains"
    )
    warehouse.bronze.append(new_rows)
    _release_from_quarantine(warehouse, accepted.select(*LEDGER_KEY), rules.clock)

    blocked_ids = (
        warehouse.quarantine.read().selectExpr("event_id", "true AS blocked").distinct()
    )
    outcome = (
        F.when(~is_quarantined, "not_quarantined")
        .when(~is_valid, "still_invalid")
        .when(F.col("gained").isNull(), "already_landed")
        .otherwise("inserted")
    )
    return (
        join_lookup(validated, blocked_ids, ["event_id"], spread_by=[FEED], how="left")
        .join(new_rows.selectExpr(*LEDGER_KEY, "true AS gained"), LEDGER_KEY, "left")
        .select(
            *LEDGER_KEY,
            "fix_id",
            outcome.alias("outcome"),
            F.when(is_quarantined, F.col("failed_rule")).alias("failed_rule"),
            F.when(is_quarantined & is_valid, F.col("held_rows"))
            .otherwise(0)
            .alias("rows_released"),
            F.col("blocked").isNotNull().alias("still_blocked"),
        )
    )


def replay_from_source(
    warehouse: Warehouse, fixes: DataFrame, records: DataFrame, options: RunOptions
) -> DataFrame:
    """Remove the requested IDs from the ledger and re-ingest them from current source `records`.

    The `outcome` is 'not_served', 'quarantined' (again, under this run's ID) or 'recovered'.
    `page_no` and `pos` locate the ID's first record.
    """
    quarantine = warehouse.quarantine.read()
    requests = _requests(fixes, quarantine, REFETCH).filter(
        F.col("held_rows").isNotNull()
    )
    requests = stage(
        requests.selectExpr(*LEDGER_KEY, "held_rows AS rows_released"), "refetches"
    )
    requested_keys = requests.select(*LEDGER_KEY)
    records = records.withColumn("event_id", null_to_empty("event_id"))
    refetched = join_lookup(
        records, requested_keys, LEDGER_KEY, ["page_no", "pos"], "left_semi"
    )
    classified = classify_and_stage(refetched, None, options.rules)

    warehouse.ledger.delete_matching(requested_keys)
    writes.store_rows(warehouse, classified, options)
    writes.remember(warehouse, get_classified_ids(classified), options.clock)
    previous_keys = quarantine.filter(F.col("run_id") != options.run_id).select(
        *QUARANTINE_KEY
    )
    keys_to_release = join_lookup(
        previous_keys, requested_keys, LEDGER_KEY, ["run_id"], "left_semi"
    )
    _release_from_quarantine(
        warehouse, stage(keys_to_release, "released"), options.clock
    )

    results = classified.groupBy(*LEDGER_KEY).agg(
        F.max("failed_rule").alias("failed_rule"),
        F.min("page_no").alias("page_no"),
        F.min("pos").alias("pos"),
    )
    outcome = (
        F.when(F.col("page_no").isNull(), "not_served")
        .when(F.col("failed_rule").isNotNull(), "quarantined")
        .otherwise("recovered")
    )
    return requests.join(results, LEDGER_KEY, "left").select(
        *LEDGER_KEY,
        "rows_released",
        outcome.alias("outcome"),
        "failed_rule",
        "page_no",
        "pos",
    )
