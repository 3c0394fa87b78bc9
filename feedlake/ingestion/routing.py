"""Classify each record as landed, quarantined or duplicate.

The outcome depends on delivery order, but only the first two deliveries of an id in a feed matter:

* an id that the feed has already processed is always a duplicate;
* the first delivery lands if it is valid, and is quarantined otherwise;
* the second is quarantined as an in-page duplicate if the first landed from the same page;
* every other delivery is a duplicate.

Map tasks therefore drop all but two deliveries per id before the shuffle. This prevents skew from
hot keys, and payloads are parsed only for new records.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.text import null_to_empty
from feedlake.operators.joins import (
    can_broadcast,
    join_lookup,
    prefilter_keys,
    exclude_existing_keys,
)
from feedlake.operators.ordering import top_n_per_group
from feedlake.quality.messages import DUPLICATE_IN_PAGE, UNIQUENESS
from feedlake.quality.rules import ValidationRules, with_first_failure
from feedlake.schemas import FEED, LEDGER_KEY, RECORD_KEY
from feedlake.storage.scratch import stage

LANDED = "landed"
QUARANTINED = "quarantined"
DUPLICATE = "duplicate"

DELIVERY_ORDER = ["page_no", "pos"]

# The id comes first because Spark sorts by a prefix of the first column, and feed names repeat.
_DEDUP_KEY = ["event_id", FEED]


def has_outcome(outcome: str) -> Column:
    """Return a predicate matching classified records with the given outcome."""
    return F.col("outcome") == outcome


def outcome_counts() -> list[Column]:
    """Return the `records_ingested` and `records_quarantined` aggregates for classified records."""
    return [
        F.count_if(has_outcome(LANDED)).alias("records_ingested"),
        F.count_if(has_outcome(QUARANTINED)).alias("records_quarantined"),
    ]


def with_duplicate_count(counts: DataFrame) -> DataFrame:
    """Add `duplicates_skipped`: `records_read` minus the ingested and quarantined counts."""
    duplicate_count = F.expr("records_read - records_ingested - records_quarantined")
    filled_counts = counts.fillna(0, ["records_ingested", "records_quarantined"])
    return filled_counts.withColumn("duplicates_skipped", duplicate_count)


def get_source_ids(records: DataFrame) -> DataFrame:
    """Return the distinct ids per feed, with nulls normalized to '' as in the ledger."""
    return records.select(FEED, null_to_empty("event_id").alias("event_id")).distinct()


@dataclass(frozen=True)
class KnownIds:
    """Processed ids from the ledger. If `checkpoints` is given, feeds without one are ignored."""

    ledger: DataFrame
    checkpoints: DataFrame | None = None

    def near(self, records: DataFrame) -> DataFrame:
        """Return the applicable ids that may occur in `records`, without shuffling the rest."""
        candidate_ids = prefilter_keys(self.ledger, records, _DEDUP_KEY)
        if self.checkpoints is None:
            return candidate_ids
        return join_lookup(
            candidate_ids,
            self.checkpoints.select(FEED),
            [FEED],
            ["event_id"],
            "left_semi",
        )


def find_orphaned_ids(ledger: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the ledger rows that a run ignores because their feed has no checkpoint."""
    return join_lookup(
        ledger, checkpoints.select(FEED), [FEED], ["event_id"], "left_anti"
    )


def get_classified_ids(decisions: DataFrame) -> DataFrame:
    """Return distinct ids per feed. Only in-page duplicates repeat an id, so no shuffle is needed."""
    return decisions.filter(~F.col("failed_rule").eqNullSafe(UNIQUENESS)).select(
        *LEDGER_KEY
    )


def _get_first_two_deliveries(
    records: DataFrame, known_ids: DataFrame | None
) -> DataFrame:
    """Return the first two deliveries of each new id in a feed.

    If `known_ids` can be broadcast, matches are dropped at the scan to avoid shuffling their payloads.
    """
    if known_ids is not None and can_broadcast(known_ids):
        records = records.join(F.broadcast(known_ids), _DEDUP_KEY, "left_anti")
        known_ids = None
    deliveries = top_n_per_group(records, _DEDUP_KEY, DELIVERY_ORDER, 2, "delivery")
    return (
        deliveries
        if known_ids is None
        else exclude_existing_keys(deliveries, known_ids, _DEDUP_KEY)
    )


def classify_records(
    records: DataFrame, known_ids: KnownIds | None, rules: ValidationRules | None
) -> DataFrame:
    """Return the records to land or quarantine; all others are dropped as duplicates.

    Keeps the input columns, replaces null ids with '', and adds `event_time`, `outcome`,
    `failed_rule` and `failure_message`. Both windows and the ledger join share one shuffle on
    (feed, id).
    """
    records = records.withColumn("event_id", null_to_empty("event_id"))
    new_records = _get_first_two_deliveries(
        records, known_ids and known_ids.near(records)
    )

    is_first = F.col("delivery") == 1
    is_valid = F.col("failed_rule").isNull()
    delivery_window = Window.partitionBy(*_DEDUP_KEY).orderBy(*DELIVERY_ORDER)
    first_landed_page = F.lag(F.when(is_valid, F.col("page_no"))).over(delivery_window)
    duplicate_message = F.concat(F.lit(DUPLICATE_IN_PAGE), "event_id")
    return (
        with_first_failure(new_records, rules)
        .withColumn("first_landed_from", first_landed_page)
        .filter(is_first | (F.col("first_landed_from") == F.col("page_no")))
        .select(
            *records.columns,
            "event_time",
            F.when(is_first & is_valid, LANDED).otherwise(QUARANTINED).alias("outcome"),
            F.when(is_first, F.col("failed_rule"))
            .otherwise(UNIQUENESS)
            .alias("failed_rule"),
            F.when(is_first, F.col("failure_message"))
            .otherwise(duplicate_message)
            .alias("failure_message"),
        )
    )


def classify_and_stage(
    records: DataFrame, known_ids: KnownIds | None, rules: ValidationRules | None
) -> DataFrame:
    """Materialize the result of `classify_records` so that downstream writes can reuse it."""
    return stage(classify_records(records, known_ids, rules), "decisions")


def route_records(records: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the key, id and outcome of every record, including duplicates."""
    outcomes = decisions.select(
        *RECORD_KEY, "outcome", "failed_rule", "failure_message"
    )
    record_keys = records.select(
        *RECORD_KEY, null_to_empty("event_id").alias("event_id")
    )
    return record_keys.join(outcomes, RECORD_KEY, "left").fillna({"outcome": DUPLICATE})
