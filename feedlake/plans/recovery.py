"""Recovery procedures: restart after a crash, repair a transform, backfill, and rebuild."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import timestamp_literal, parse_event_time, utc_day
from feedlake.ingestion import writes
from feedlake.ingestion.backends import TableBackend
from feedlake.ingestion.options import RunOptions
from feedlake.ingestion.routing import classify_and_stage
from feedlake.ingestion.run import RunResult, ingest
from feedlake.layers import gold, silver
from feedlake.layers.transform import run_transform
from feedlake.operators.costly import filter_without_pushdown
from feedlake.operators.joins import (
    union_distinct_keys,
    prefilter_keys,
    left_join_all,
    exclude_existing_keys,
)
from feedlake.quality.messages import NOT_NUMERIC, SCHEMA
from feedlake.quality.reports import CheckReport, ChecksFailed
from feedlake.schemas import FEED, FEED_CHECKPOINTS, RUN_SUMMARY
from feedlake.session import create_empty_df, run_concurrently
from feedlake.sources.paging import PagedSource, plan_resume, join_feed_values
from feedlake.storage.scratch import stage
from feedlake.storage.warehouse import GOLD, INGESTION_STATE, Warehouse

# Feed name recorded for events quarantined by a repair, regardless of their source feed.
REPAIR_FEED = "transform-repair"


def check_bronze_unique(warehouse: Warehouse) -> None:
    """Raise `ChecksFailed` if bronze contains duplicate event ids."""
    duplicate_count = (
        warehouse.bronze.read().groupBy("event_id").count().filter("count > 1").count()
    )
    if duplicate_count:
        raise ChecksFailed(f"bronze holds {duplicate_count} ids more than once")


def rerun_ingestion(
    warehouse: Warehouse, source: PagedSource, options: RunOptions
) -> RunResult:
    """Resume ingestion from the persisted state and verify that bronze has no duplicates."""
    result = ingest(source, TableBackend(warehouse), options)
    check_bronze_unique(warehouse)
    return result


def simulate_partial_run(
    warehouse: Warehouse, source: PagedSource, options: RunOptions
) -> None:
    """Simulate a crash by writing the first half of each feed's pages without saving progress."""
    progress = TableBackend(warehouse).load_progress(options.feeds)
    read_plan = plan_resume(source.only(options.feeds), progress.cursors)
    limits_df = read_plan.pages.groupBy(FEED).agg(
        F.expr("(count(*) + 1) DIV 2").alias("half")
    )
    pages_df = join_feed_values(read_plan.in_read_order().pages, limits_df).filter(
        "read_order <= half"
    )
    records = replace(read_plan, pages=stage(pages_df, "first-half")).records
    classified = classify_and_stage(records, progress.known_ids, options.rules)
    writes.store_rows(warehouse, classified, options)


def repair_transform(warehouse: Warehouse, options: RunOptions) -> CheckReport:
    """Run the transform; if it fails, quarantine events without a numeric value and retry.

    Gold is published only by a build that passes, and bronze is not changed. Returns the report of
    the last build.
    """
    if (initial_report := run_transform(warehouse, publish_failing=False)).passed:
        return initial_report
    failures_df = silver.find_value_failures(
        warehouse.bronze.read(), warehouse.quarantine.read()
    )
    quarantine_cols = {
        "failed_rule": F.lit(SCHEMA),
        "failure_message": F.concat(F.lit(NOT_NUMERIC), "cause"),
        FEED: F.lit(REPAIR_FEED),
        "run_id": F.lit(options.run_id),
        "quarantined_at": timestamp_literal(options.clock),
    }
    # Silver excludes ids that are already quarantined, so these keys are new.
    warehouse.quarantine.append(failures_df.withColumns(quarantine_cols))
    return run_transform(warehouse, publish_failing=False)


def reset_progress(
    warehouse: Warehouse, source: PagedSource, options: RunOptions
) -> None:
    """Delete the selected feeds' ledger entries and reset their cursors to the first page."""
    checkpoints_df = warehouse.checkpoints.read_feeds(options.feeds)
    feeds_df = stage(
        union_distinct_keys(FEED, source.only(options.feeds).pages, checkpoints_df),
        "feeds",
    )
    empty_cursors = feeds_df.withColumn("saved_cursor", F.lit(""))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.ledger.delete_matching(feeds_df),
        lambda: writes.save_cursors(warehouse, empty_cursors, options.clock),
    )


def backfill(
    warehouse: Warehouse, source: PagedSource, options: RunOptions
) -> CheckReport:
    """Reset the selected feeds, re-ingest them from the start, and rebuild and test the layers.

    Bronze and quarantine keep their rows, so most records count as ingested without being inserted.
    Each feed's summary in the report therefore also includes `rows_inserted`, the number of rows
    actually added to bronze. The report fails if any column test fails.
    """
    old_ledger = warehouse.ledger.read_feeds(options.feeds)
    old_bronze = warehouse.bronze.keys()
    reset_progress(warehouse, source, options)
    run_result = ingest(source, TableBackend(warehouse), options)
    test_report = run_transform(warehouse)

    landed_df = run_result.outcome.landed
    deduped_df = landed_df.groupBy("event_id").agg(F.min(FEED).alias(FEED))
    inserted_df = exclude_existing_keys(
        deduped_df, prefilter_keys(old_bronze, landed_df, ["event_id"]), ["event_id"]
    )
    report_df = left_join_all(
        run_result.summary,
        [FEED],
        old_ledger.groupBy(FEED).agg(F.count("*").alias("ledger_rows_deleted")),
        inserted_df.groupBy(FEED).agg(F.count("*").alias("rows_inserted")),
    ).fillna(0, ["ledger_rows_deleted", "rows_inserted"])
    summary_df = report_df.select(
        FEED, "ledger_rows_deleted", *RUN_SUMMARY, "rows_inserted"
    )
    return CheckReport(summary_df, test_report.failed)


def backfill_days(
    warehouse: Warehouse,
    source: PagedSource,
    first_day: date,
    last_day: date,
    options: RunOptions,
) -> DataFrame:
    """Re-ingest events in an inclusive UTC date range; return gold before and after.

    Cursors and the ledger are neither read nor updated.
    """
    bronze_df = warehouse.bronze.read()
    quarantine_df = warehouse.quarantine.read()
    old_gold = gold.compute_daily_metrics(silver.silver_rows(bronze_df, quarantine_df))
    empty_cursors = create_empty_df(warehouse.spark, FEED_CHECKPOINTS)
    records = plan_resume(source.only(options.feeds), empty_cursors).records
    parsed_df = records.withColumn("event_time", parse_event_time("occurred_at"))
    in_range_df = filter_without_pushdown(
        parsed_df, utc_day("event_time").between(first_day, last_day)
    )
    classified = classify_and_stage(in_range_df.drop("event_time"), None, options.rules)
    writes.store_rows(warehouse, classified, options)
    return gold.compare_gold(old_gold, gold.rebuild_gold(warehouse))


def rebuild_warehouse(
    warehouse: Warehouse, source: PagedSource, options: RunOptions
) -> CheckReport:
    """Clear the ingestion state and layers, re-ingest all feeds, then rebuild and test."""
    if options.feeds is not None:
        raise ValueError(
            "a full rebuild empties the stores of all feeds, so it must run them all"
        )
    silver.drop_view(warehouse)
    for spec in (GOLD, *reversed(INGESTION_STATE)):
        warehouse.store(spec).truncate()
    ingest(source, TableBackend(warehouse), options)
    return run_transform(warehouse)
