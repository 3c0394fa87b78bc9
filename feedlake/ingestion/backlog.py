"""Plan catch-up runs for feeds with a backlog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.ingestion.routing import (
    KnownIds,
    classify_records,
    outcome_counts,
    with_duplicate_count,
)
from feedlake.operators.ordering import with_preceding_sum
from feedlake.quality.rules import ValidationRules
from feedlake.schemas import FEED, PAGE_KEY, RUN_COUNTERS
from feedlake.sources.paging import Reading


def plan_drain(
    reading: Reading, known_ids: KnownIds, rules: ValidationRules, pages_per_run: int
) -> DataFrame:
    """Return the counters and `records_left` for each page-capped run needed to clear a backlog.

    Each run deduplicates against earlier runs, so the whole backlog is classified once and the
    outcomes are aggregated per run. Nothing is persisted.
    """
    if pages_per_run < 1:
        raise ValueError(f"a run must read at least one page, not {pages_per_run}")
    page_counts = (
        classify_records(reading.records, known_ids, rules)
        .groupBy(*PAGE_KEY)
        .agg(*outcome_counts())
    )
    runs = (
        reading.in_read_order()
        .counted_pages()
        .join(page_counts, PAGE_KEY, "left")
        .groupBy(
            FEED, F.expr(f"(read_order - 1) DIV {pages_per_run} + 1").alias("run_no")
        )
        .agg(
            F.count("*").alias("pages_read"),
            F.sum("record_count").alias("records_read"),
            F.sum("records_ingested").alias("records_ingested"),
            F.sum("records_quarantined").alias("records_quarantined"),
        )
    )
    runs = with_preceding_sum(
        runs, [FEED], [F.desc("run_no")], F.col("records_read"), "records_left"
    )
    return with_duplicate_count(runs).select(
        FEED, "run_no", *RUN_COUNTERS, "records_left"
    )
