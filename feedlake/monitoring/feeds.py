"""Feed health reports with one row per feed. Tables are aggregated by feed before joining on it."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import null_to_empty
from feedlake.functions.times import timestamp_literal, seconds_between
from feedlake.operators.joins import merge_by_key
from feedlake.schemas import FEED
from feedlake.sources.paging import Reading


def compute_checkpoint_ages(
    checkpoints: DataFrame,
    ledger: DataFrame,
    other_feeds: DataFrame,
    as_of: datetime,
    max_age: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return each feed's checkpoint state, flagged `stale` if missing or older than `max_age`.

    `other_feeds` is any table listing additional feeds to include, such as the source's pages.
    """
    ledger_counts = ledger.groupBy(FEED).agg(F.count("*").alias("ledger_ids"))
    updated_at = F.col("updated_at")
    known_ids = F.when(updated_at.isNotNull(), F.col("ledger_ids"))
    return merge_by_key(
        [FEED], checkpoints, ledger_counts, other_feeds.select(FEED)
    ).select(
        FEED,
        null_to_empty("saved_cursor").alias("saved_cursor"),
        F.coalesce(known_ids, F.lit(0)).alias("known_ids"),
        updated_at,
        seconds_between(updated_at, timestamp_literal(as_of)).alias("age_seconds"),
        F.coalesce(updated_at < timestamp_literal(as_of - max_age), F.lit(True)).alias(
            "stale"
        ),
    )


def compute_data_freshness(
    ledger: DataFrame,
    bronze: DataFrame,
    checkpoints: DataFrame,
    as_of: datetime,
    max_age: timedelta = timedelta(days=7),
) -> DataFrame:
    """Compute bronze data freshness per feed. Future-dated events don't count as fresh."""
    is_future = F.col("occurred_at") > timestamp_literal(as_of)
    events = ledger.join(bronze, "event_id", "left")
    feed_stats = (
        events.unionByName(checkpoints.select(FEED), allowMissingColumns=True)
        .groupBy(FEED)
        .agg(
            F.count("ingested_at").alias("landed_events"),
            F.count_if(is_future).alias("future_events"),
            F.max(F.when(~is_future, F.col("occurred_at"))).alias("newest_event_at"),
            F.max("ingested_at").alias("newest_load_at"),
        )
    )
    is_stale = F.col("newest_event_at") < timestamp_literal(as_of - max_age)
    return feed_stats.withColumn("stale", F.coalesce(is_stale, F.lit(True)))


def build_health_report(
    read_plan: Reading, run_log: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Report each feed's backlog, last finished run, crash count and top quarantine reason."""
    backlog = (
        read_plan.counted_pages()
        .groupBy(FEED)
        .agg(
            F.count("*").alias("pending_pages"),
            F.sum("record_count").alias("pending_records"),
            F.min("published_at").alias("oldest_pending_at"),
        )
    )
    crashed_run_id = F.when(F.col("finished_at").isNull(), F.col("run_id"))
    run_stats = run_log.groupBy(FEED).agg(
        F.max("finished_at").alias("last_finished_at"),
        F.count_distinct(crashed_run_id).alias("crashed_runs"),
    )
    quarantine_stats = (
        quarantine.groupBy(FEED, "failed_rule")
        .count()
        .groupBy(FEED)
        .agg(
            F.sum("count").alias("quarantine_rows"),
            F.min_by("failed_rule", F.struct(-F.col("count"), "failed_rule")).alias(
                "top_rule"
            ),
        )
    )
    report = merge_by_key(
        [FEED], read_plan.feeds.select(FEED), backlog, run_stats, quarantine_stats
    )
    return report.fillna(
        0, ["pending_pages", "pending_records", "crashed_runs", "quarantine_rows"]
    )
