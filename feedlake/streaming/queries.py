"""Streaming queries that run over the tables in a snapshot directory.

Each job receives its input in several batches and restarts from its checkpoint between them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.ingestion.options import RunOptions
from feedlake.schemas import LEDGER_KEY, PAGE_KEY, QUARANTINE_KEY, RECORD_KEY
from feedlake.sources.snapshot import SNAPSHOT_CLOCK, Snapshot
from feedlake.storage.scratch import new_scratch_location
from feedlake.streaming import layers, monitors
from feedlake.streaming.cursors import FETCHED_RECORD_SCHEMA, CursorStream, StoredPages
from feedlake.streaming.dedup import deduplicate_within_horizon
from feedlake.streaming.ingestion import BatchIngestion
from feedlake.streaming.replay import REPLAY_BATCHES, Replay, run_replay
from feedlake.streaming.runner import read_appended


def stream_ingest_routing(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream all pages into empty stores and return the ingested and quarantined records."""
    snapshot = Snapshot(spark, snapshot_dir)
    pages = Replay.in_order_of(snapshot.table("feed_records"), F.col("page_no"))
    ingestion = BatchIngestion(snapshot.trial_warehouse(), RunOptions(SNAPSHOT_CLOCK))
    run_replay(partial(ingestion.start, pages.stream), pages)
    return ingestion.decisions().select(
        *RECORD_KEY, "event_id", "outcome", "failed_rule"
    )


def stream_cursor_source(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Paginate each feed from its first cursor and return the records in the landing directory."""
    source = StoredPages(Snapshot(spark, snapshot_dir).source(), REPLAY_BATCHES)
    landing = new_scratch_location(spark, "landing")

    def write_batch(pages_df: DataFrame, batch_id: int) -> None:
        (landing / f"batch-{batch_id}").write_once(lambda: source.records_on(pages_df))

    stream = CursorStream(
        new_scratch_location(spark, "cursor-stream"), source, write_batch
    )
    stream.begin(source.first_cursors())
    stream.drain()
    return landing.read_parquet(FETCHED_RECORD_SCHEMA)


def stream_silver_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream bronze events into a silver table and return that table."""
    bronze_df, quarantine_df = Snapshot(spark, snapshot_dir).tables(
        "raw_events", "quarantine_events"
    )
    events = Replay.in_any_order(bronze_df, "event_id")
    sink = new_scratch_location(spark, "silver")
    run_replay(
        partial(layers.stream_silver, events.stream, quarantine_df, sink), events
    )
    return read_appended(sink, schemas.SILVER_EVENTS)


def stream_gold_daily(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream bronze events into daily metrics and return the gold table."""
    snapshot = Snapshot(spark, snapshot_dir)
    bronze_df, quarantine_df = snapshot.tables("raw_events", "quarantine_events")
    events = Replay.in_any_order(bronze_df, "event_id")
    warehouse = snapshot.trial_warehouse()
    run_replay(
        partial(layers.stream_gold, events.stream, quarantine_df, warehouse), events
    )
    return warehouse.gold.read()


def stream_gold_retractions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream both bronze and quarantined events into daily metrics and return the gold table."""
    snapshot = Snapshot(spark, snapshot_dir)
    events = Replay.in_any_order(snapshot.table("raw_events"), "event_id")
    quarantined = Replay.in_any_order(
        snapshot.table("quarantine_events"), *QUARANTINE_KEY
    )
    warehouse = snapshot.trial_warehouse()
    start_query = partial(
        layers.stream_gold_with_retractions,
        events.stream,
        quarantined.stream,
        warehouse,
    )
    run_replay(start_query, events, quarantined)
    return warehouse.gold.read()


def stream_dedup_bounded_state(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Deduplicate streamed records by ID within a three-day horizon and return the result."""
    source = Snapshot(spark, snapshot_dir).source()
    timestamped_df = (
        source.records.join(source.pages, PAGE_KEY)
        .select(*LEDGER_KEY, "published_at")
        .dropna()
    )
    events = Replay.in_order_of(timestamped_df, F.unix_micros("published_at"))
    deduped_df = deduplicate_within_horizon(events.stream)
    sink = new_scratch_location(spark, "deliveries")
    run_replay(
        lambda runner: runner.append_to(deduped_df, sink, large_state=True), events
    )
    return read_appended(sink, timestamped_df.schema.toDDL())


def stream_quarantine_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream quarantined events and return their counts by feed, day and rule."""
    snapshot = Snapshot(spark, snapshot_dir)
    quarantined = Replay.in_any_order(
        snapshot.table("quarantine_events"), *QUARANTINE_KEY
    )
    warehouse = snapshot.trial_warehouse()
    run_replay(
        partial(monitors.count_quarantine, quarantined.stream, warehouse), quarantined
    )
    return warehouse.store(monitors.QUARANTINE_COUNTS).read()


def stream_zero_streak_alerts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream the run log through the outage monitor and return the resulting alerts."""
    snapshot = Snapshot(spark, snapshot_dir)
    run_log = Replay.in_order_of(
        snapshot.table("ingest_runs"), F.unix_micros("started_at")
    )
    warehouse = snapshot.trial_warehouse()
    run_replay(partial(monitors.watch_streaks, run_log.stream, warehouse), run_log)
    return warehouse.store(monitors.STREAK_ALERTS).read()
