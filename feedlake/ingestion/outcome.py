"""Compute a run's full outcome before writing any output."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import null_to_empty
from feedlake.ingestion.options import RunOptions
from feedlake.ingestion.routing import (
    LANDED,
    QUARANTINED,
    KnownIds,
    get_classified_ids,
    has_outcome,
    outcome_counts,
    classify_and_stage,
    with_duplicate_count,
)
from feedlake.operators.joins import join_lookup, left_join_all
from feedlake.quality.messages import SCHEMA, UNSTORABLE
from feedlake.quality.rules import with_first_failure
from feedlake.quality.suite import find_failed_pages
from feedlake.schemas import FEED, PAGE_KEY, RUN_SUMMARY
from feedlake.sources.paging import Reading, join_feed_values
from feedlake.storage.scratch import stage


@dataclass(frozen=True)
class RunOutcome:
    """The result of processing a run's input. Later writes to storage do not affect it.

    Attributes:
        reading: The pages and records that were read.
        decisions: The records to land or quarantine, as returned by `routing.classify_records`.
        processed_ids: The distinct ids to add to the ledger, excluding aborted feeds.
        aborts: For a run that can abort, each aborted feed's `bad_page_no`, with the page's
            `failed_rules` and a `report` of the failure messages.
    """

    reading: Reading
    decisions: DataFrame
    processed_ids: DataFrame
    aborts: DataFrame | None = None

    @property
    def landed(self) -> DataFrame:
        """The records accepted for ingestion."""
        return self.decisions.filter(has_outcome(LANDED))

    @cached_property
    def summary(self) -> DataFrame:
        """One row per feed with `RUN_SUMMARY` (null if aborted), `capped` and `bad_page_no`."""
        counts = self.decisions.groupBy(FEED).agg(*outcome_counts())
        summary = with_duplicate_count(
            left_join_all(self.reading.progress(), [FEED], counts)
        )
        if self.aborts is None:
            summary = summary.withColumn("bad_page_no", F.lit(None).cast("long"))
        else:
            summary = left_join_all(summary, [FEED], self.aborts)
        summary_exprs = [
            f"IF(bad_page_no IS NULL, {name}, NULL) AS {name}" for name in RUN_SUMMARY
        ]
        return stage(
            summary.selectExpr(FEED, *summary_exprs, "capped", "bad_page_no"), "summary"
        )

    @property
    def new_cursors(self) -> DataFrame:
        """The `saved_cursor` to store for each feed that finished."""
        finished_feeds = self.summary.filter("bad_page_no IS NULL")
        return finished_feeds.selectExpr(FEED, "final_cursor AS saved_cursor")


def _get_first_page_copies(records: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return all occurrences of each classified id on the page where it first appeared."""
    normalized = records.withColumn("event_id", null_to_empty("event_id"))
    return normalized.join(decisions, [*PAGE_KEY, "event_id"], "left_semi")


def _abort_at_invalid_pages(
    reading: Reading, decisions: DataFrame, options: RunOptions
) -> RunOutcome:
    """Abort each feed at its first page with a record that would otherwise be quarantined."""
    rejected_by_feed = decisions.filter(has_outcome(QUARANTINED)).groupBy(FEED)
    bad_pages = stage(
        rejected_by_feed.agg(F.min("page_no").alias("bad_page_no")), "bad-pages"
    )
    joined = join_feed_values(decisions, bad_pages, "left")
    is_finished = F.col("bad_page_no").isNull()
    landed = joined.filter(is_finished | F.expr("page_no < bad_page_no")).select(
        *decisions.columns
    )
    bad_page_keys = bad_pages.withColumnRenamed("bad_page_no", "page_no")
    bad_page_records = reading.source.records.join(bad_page_keys, PAGE_KEY, "left_semi")
    records_to_validate = _get_first_page_copies(
        bad_page_records, joined.filter("page_no = bad_page_no")
    )
    aborts = find_failed_pages(stage(records_to_validate, "bad-records"), options.rules)
    aborts = stage(aborts.withColumnRenamed("page_no", "bad_page_no"), "aborts")
    return RunOutcome(
        reading, landed, get_classified_ids(joined.filter(is_finished)), aborts
    )


def abort_at_unstorable_pages(outcome: RunOutcome) -> RunOutcome:
    """Abort each unvalidated feed at its first page that would land a null event time or payload."""
    unstorable = outcome.landed.filter("event_time IS NULL OR payload IS NULL")
    first_failure = F.min(F.struct("page_no", "pos", "event_id"))
    aborts = unstorable.groupBy(FEED).agg(
        first_failure["page_no"].alias("bad_page_no"),
        F.lit(SCHEMA).alias("failed_rules"),
        F.concat(F.lit(f"{SCHEMA}: {UNSTORABLE}"), first_failure["event_id"]).alias(
            "report"
        ),
    )
    aborts = stage(aborts, "aborts")
    joined = join_feed_values(
        outcome.decisions, aborts.select(FEED, "bad_page_no"), "left"
    )
    decisions = joined.filter("bad_page_no IS NULL OR page_no < bad_page_no").drop(
        "bad_page_no"
    )
    processed_ids = join_lookup(
        outcome.processed_ids, aborts, [FEED], ["event_id"], "left_anti"
    )
    return RunOutcome(outcome.reading, decisions, processed_ids, aborts)


def compute_outcome(
    reading: Reading, known_ids: KnownIds | None, options: RunOptions
) -> RunOutcome:
    """Classify the records in `reading`, deduplicating against each feed's processed ids."""
    decisions = classify_and_stage(reading.records, known_ids, options.rules)
    if options.quarantine:
        return RunOutcome(reading, decisions, get_classified_ids(decisions))
    if options.validate:
        return _abort_at_invalid_pages(reading, decisions, options)
    # With validation and quarantine both disabled, duplicates within a page also land.
    accepted = with_first_failure(
        _get_first_page_copies(reading.records, decisions), None
    )
    landed = stage(accepted.withColumn("outcome", F.lit(LANDED)), "landed")
    return RunOutcome(reading, landed, get_classified_ids(decisions))
