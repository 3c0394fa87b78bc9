"""Tests for streaming failure recovery, batch idempotency and state management."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.ingestion.options import RunOptions
from feedlake.layers import gold, silver
from feedlake.session import create_local_df
from feedlake.streaming import layers, monitors, queries
from feedlake.streaming.cursors import CursorStream, StoredPages
from feedlake.streaming.dedup import deduplicate_within_horizon, count_dropped_late_rows
from feedlake.streaming.ingestion import BatchIngestion
from feedlake.streaming.replay import Replay, run_replay
from feedlake.streaming.runner import StreamRunner, read_appended
from tests.building import (
    FIXED_NOW,
    make_bronze_df,
    make_bronze_row,
    make_event,
    july_timestamp,
    make_quarantine_df,
    refusal,
    collect_sorted_rows,
    make_paged_source,
    collect_column_values,
)
from tests.comparing import run_sql


def stop(*arguments):
    raise ConnectionError("stopped")


@pytest.fixture
def runner(location):
    return StreamRunner(location / "progress", state_partitions=2)


def test_reprocessed_batch_is_stored_and_logged_once(spark, warehouse):
    pages = [
        [make_event("a"), make_event("a"), make_event("bad", None)],
        [make_event("a"), make_event("bad"), make_event("b")],
    ]
    records_df = make_paged_source(spark, shop=pages).records
    ingestion = BatchIngestion(warehouse, RunOptions(FIXED_NOW, "live"))
    for batch_id in (1, 1, 2):
        ingestion(records_df.filter(F.col("page_no") == batch_id), batch_id)

    assert collect_column_values(warehouse.bronze.read()) == ["a", "b"]
    assert collect_column_values(warehouse.ledger.read()) == ["a", "b", "bad"]
    assert collect_column_values(warehouse.quarantine.read(), "run_id") == [
        "live-1",
        "live-1",
    ]
    assert collect_sorted_rows(
        warehouse.run_log.read(), "run_id", *schemas.RUN_COUNTERS
    ) == [
        ("live-1", 1, 1, 0, 2),
        ("live-2", 1, 1, 2, 0),
    ]


def test_retractions_are_exact_after_partial_batch_failure(
    spark, warehouse, runner, monkeypatch
):
    def run_gold_stream():
        streams = warehouse.bronze.read_stream(), warehouse.quarantine.read_stream()
        layers.stream_gold_with_retractions(
            *streams, warehouse, runner
        ).awaitTermination()

    large_value = "12345678901234567890123456789.123456789"
    events = [
        make_bronze_row("huge", large_value),
        make_bronze_row("stays", 2),
        make_bronze_row("alone", -3, day=2),
    ]
    events += [
        make_bronze_row("valued", 5, day=3),
        make_bronze_row("text", "n/a", day=3),
    ]
    warehouse.bronze.append(make_bronze_df(spark, *events))
    warehouse.quarantine.append(make_quarantine_df(spark, refusal("comes later")))
    run_gold_stream()

    warehouse.bronze.append(make_bronze_df(spark, make_bronze_row("comes later", 100)))
    warehouse.quarantine.append(
        make_quarantine_df(spark, *map(refusal, ["huge", "alone", "valued"]))
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse.gold, "replace", stop)
        run_gold_stream()
    warehouse.quarantine.append(make_quarantine_df(spark, refusal("huge", run="run-2")))
    run_gold_stream()

    assert collect_sorted_rows(warehouse.gold.read()) == [
        (date(2026, 7, 1), 1, Decimal(2), 2.0),
        (date(2026, 7, 3), 1, None, None),
    ]


def test_retractions_tolerate_clock_skew_and_overflow_across_batches(
    spark, warehouse, runner, monkeypatch
):
    def run_and_verify_gold_stream(hour):
        monkeypatch.setattr(
            F, "current_timestamp", lambda: F.lit(july_timestamp(1, hour))
        )
        streams = [store.read_stream(max_batch_bytes=1) for store in stores]
        query = layers.stream_gold_with_retractions(*streams, warehouse, runner)
        query.awaitTermination()
        rebuilt_df = gold.compute_daily_metrics(
            silver.silver_rows(*[store.read() for store in stores])
        )
        assert collect_sorted_rows(warehouse.gold.read()) == collect_sorted_rows(
            rebuilt_df
        )
        return len(query.recentProgress), collect_column_values(
            rebuilt_df, "total_value"
        )

    stores = warehouse.bronze, warehouse.quarantine
    warehouse.bronze.append(
        make_bronze_df(
            spark, make_bronze_row("a", "9e28"), make_bronze_row("b", "-0.25")
        )
    )
    warehouse.bronze.append(make_bronze_df(spark, make_bronze_row("c", "9e28")))
    assert run_and_verify_gold_stream(hour=10) == (2, [None])
    warehouse.quarantine.append(make_quarantine_df(spark, refusal("c")))
    assert run_and_verify_gold_stream(hour=9) == (1, [Decimal(f"8{'9' * 28}.75")])


def test_row_limited_batches_preserve_page_boundaries_and_order(spark):
    records_df = make_paged_source(
        spark, shop=[[make_event("a"), make_event("b")]] * 10
    ).records
    replay = Replay.in_order_of(records_df, F.col("page_no"), max_batch_rows=4)
    batches = []

    def record_batch(batch_df, batch_id):
        batches.append(collect_column_values(batch_df, "page_no"))

    run_replay(
        lambda runner: runner.for_each_batch(replay.stream, record_batch), replay
    )
    assert batches == [
        [page_no, page_no, page_no + 1, page_no + 1] for page_no in (1, 3, 5, 7, 9)
    ]


def test_dedup_expires_state_at_horizon_and_counts_dropped_late_rows(
    spark, location, runner
):
    schema = "pipeline_name STRING, event_id STRING, published_at TIMESTAMP, batch INT"
    batches = [[("a", 1), ("x", 3)], [("a", 3), ("y", 4)], [("a", 5), ("late", 2)]]
    rows = [
        ("shop", event_id, july_timestamp(day), batch_id)
        for batch_id, batch in enumerate(batches)
        for event_id, day in batch
    ]
    replay = Replay(create_local_df(spark, rows, schema), F.col("batch"))
    dropped_counts = []
    deduplicated_df = deduplicate_within_horizon(replay.stream, clock=FIXED_NOW)
    for batch_id in range(len(batches)):
        replay.deliver(batch_id)
        (
            query := runner.append_to(
                deduplicated_df, location / "out", large_state=True
            )
        ).awaitTermination()
        dropped_counts.append(count_dropped_late_rows(query))
    output_rows = collect_sorted_rows(
        read_appended(location / "out", schema), "event_id", "batch"
    )
    assert (output_rows, dropped_counts) == (
        [("a", 0), ("a", 2), ("x", 0), ("y", 1)],
        [0, 0, 1],
    )


def test_cursor_stream_resumes_after_restart_without_gaps_or_duplicates(
    spark, location
):
    source = make_paged_source(
        spark,
        shop=[
            [make_event("a")],
            [],
            [make_event("b")],
            [make_event("c")],
            [make_event("d")],
        ],
    )
    pages = StoredPages(source, batches=3)
    processed_batches = []

    def record_batch(batch_df, batch_id):
        processed_batches.append(
            (batch_id, collect_column_values(pages.records_on(batch_df)))
        )

    def open_stream(handler):
        stream = CursorStream(location, pages, handler)
        stream.begin(pages.first_cursors())
        return stream

    assert open_stream(record_batch).step()
    with pytest.raises(StreamingQueryException):
        open_stream(stop).step()
    open_stream(record_batch).drain()
    assert processed_batches == [(0, ["a"]), (1, ["b", "c"]), (2, ["d"])]


def test_dedup_emits_id_again_after_horizon(spark, location):
    schema = "pipeline_name STRING, event_id STRING, published_at TIMESTAMP"
    events = [("a", 1), ("a", 2), ("b", 10), ("a", 20), ("a", 21)]
    events_df = create_local_df(
        spark,
        [("shop", event_id, july_timestamp(day)) for event_id, day in events],
        schema,
    )
    replay = Replay(events_df, F.floor(F.day("published_at") / 10))
    deduplicated_df = deduplicate_within_horizon(replay.stream)
    run_replay(
        lambda runner: runner.append_to(deduplicated_df, location, large_state=True),
        replay,
    )
    assert collect_column_values(read_appended(location, schema)) == ["a", "a", "b"]


def test_dedup_emits_every_id_without_duplicates_within_horizon(
    spark, at_scale, awkward_folder
):
    statement = """
        SELECT pipeline_name, event_id, epoch_us(published_at) AS moment
        FROM feed_records JOIN feed_pages USING (pipeline_name, page_no)
    """
    input_table = run_sql(awkward_folder, statement).drop_null()
    input_rows = {tuple(row.values()) for row in input_table.to_pylist()}
    result_df = queries.stream_dedup_bounded_state(spark, awkward_folder)
    output_rows = collect_sorted_rows(
        result_df.withColumn("published_at", F.unix_micros("published_at"))
    )
    timestamps_by_key = defaultdict(list)
    for feed, event_id, epoch_micros in output_rows:
        timestamps_by_key[feed, event_id].append(timedelta(microseconds=epoch_micros))
    assert set(output_rows) <= input_rows
    assert timestamps_by_key.keys() == {row[:2] for row in input_rows}
    gaps = [
        later - earlier
        for timestamps in timestamps_by_key.values()
        for earlier, later in pairwise(timestamps)
    ]
    assert gaps and min(gaps) >= timedelta(hours=72)


def test_streaks_span_batches_and_reprocessing_does_not_duplicate_alerts(
    spark, warehouse
):
    record_counts = [5, 0, 0, 0, None, 7]
    run_log = [
        (
            f"run-{day}",
            "shop",
            july_timestamp(day),
            july_timestamp(day),
            1,
            count,
            0,
            0,
            "",
        )
        for day, count in enumerate(record_counts, start=1)
    ]
    for batch in (run_log[:3], run_log[2:4], run_log[2:4], run_log[4:]):
        monitors.update_streaks(
            warehouse, create_local_df(spark, batch, schemas.INGEST_RUNS)
        )
    streak_alerts_df = warehouse.store(monitors.STREAK_ALERTS).read()
    assert collect_sorted_rows(
        streak_alerts_df, "run_id", "alert_kind", "empty_runs"
    ) == [
        ("run-4", "outage", 3),
        ("run-6", "recovered", 4),
    ]
    assert collect_sorted_rows(warehouse.alerts.read(), "event_type", "alert_ref") == [
        ("outage", "run-4")
    ]
