"""Boundary tests for each report, using hand-written rows at, below and above its threshold."""

from datetime import date, timedelta

import pytest

from feedlake.registry import discover_snapshot_queries
from tests.awkward_snapshot import write_snapshot
from tests.building import (
    FIXED_NOW,
    make_bronze_row,
    make_event,
    july_timestamp,
    make_ingest_run_row,
    refusal,
    collect_sorted_rows,
)

TICK = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    queries = discover_snapshot_queries()
    return lambda name, **tables: queries[name](
        spark, write_snapshot(tmp_path, **tables)
    )


def test_sla_requires_completion_before_8am(run):
    end_times = {"before": july_timestamp(1, 8) - TICK, "exactly": july_timestamp(1, 8)}
    attempts = [
        (feed, date(2026, 7, 1), task, 1, "success", july_timestamp(1, 2), end_time)
        for feed, end_time in end_times.items()
        for task in ("ingest", "transform", "contracts")
    ]
    report = run("daily_run_sla", task_attempts=attempts)
    assert collect_sorted_rows(report, "pipeline_name", "sla_met") == [
        ("before", True),
        ("exactly", False),
    ]


def test_spike_requires_more_than_three_times_seven_run_baseline(run):
    counts = {"a": [99, *[2] * 7, 6], "b": [99, *[2] * 7, 7]}
    counts |= {"c": [0] * 8 + [3], "d": [0] * 8 + [4]}
    run_log = [
        make_ingest_run_row(day, 1, n, feed)
        for feed in counts
        for day, n in enumerate(counts[feed], 1)
    ]
    report = run("quarantine_spikes", ingest_runs=run_log).filter("run_id LIKE '%-9'")
    assert collect_sorted_rows(report, "run_id", "baseline", "spike") == [
        ("a-9", 2.0, False),
        ("b-9", 2.0, True),
        ("c-9", 0.0, False),
        ("d-9", 0.0, True),
    ]


def test_streak_requires_three_consecutive_empty_runs(run):
    run_log = [
        make_ingest_run_row(day, count)
        for day, count in enumerate([0, 0, 1, 0, None, 0, 1, 0, 0, 0], 1)
    ]
    assert collect_sorted_rows(
        run("zero_record_streaks", ingest_runs=run_log), "first_run_id", "ongoing"
    ) == [
        ("shop-4", False),
        ("shop-8", True),
    ]


def test_checkpoint_is_stale_after_more_than_24_hours(run):
    cutoff = FIXED_NOW - timedelta(hours=24)
    checkpoints = [("beyond", "", cutoff - TICK), ("exactly", "", cutoff)]
    report = run("checkpoint_staleness", feed_checkpoints=checkpoints)
    assert collect_sorted_rows(report, "pipeline_name", "stale") == [
        ("beyond", True),
        ("exactly", False),
    ]


def test_source_is_stale_after_more_than_seven_days_ignoring_future_events(run):
    cutoff = FIXED_NOW - timedelta(days=7)
    event_times = {
        "beyond": cutoff - TICK,
        "exactly": cutoff,
        "future": FIXED_NOW + TICK,
        "now": FIXED_NOW,
    }
    report = run(
        "source_freshness",
        processed_event_ids=[(name, name, FIXED_NOW) for name in event_times],
        raw_events=[
            (name, time, "{}", FIXED_NOW) for name, time in event_times.items()
        ],
    )
    expected_stale = {"beyond": True, "exactly": False, "future": True, "now": False}
    assert dict(collect_sorted_rows(report, "pipeline_name", "stale")) == expected_stale


def test_run_window_includes_start_and_end_timestamps(run):
    load_times = {
        "a": july_timestamp(1) - TICK,
        "b": july_timestamp(1),
        "c": july_timestamp(1, 11),
        "d": july_timestamp(1, 11) + TICK,
    }
    report = run(
        "landed_per_run",
        ingest_runs=[make_ingest_run_row(1, 3, 0)],
        processed_event_ids=[("shop", *entry) for entry in load_times.items()],
        raw_events=[
            make_bronze_row(event_id, loaded=time)
            for event_id, time in load_times.items()
        ],
        quarantine_events=[refusal("q", run="shop-1")],
    )
    assert collect_sorted_rows(report) == [("shop-1", "shop", 2, 2, 1, 1, -1)]


def test_silent_drop_audit_matches_quarantined_ids_within_same_feed(run):
    report = run(
        "silent_drop_audit",
        processed_event_ids=[
            ("shop", event_id, FIXED_NOW) for event_id in ("landed", "own", "theirs")
        ],
        raw_events=[make_bronze_row("landed"), make_bronze_row("Landed")],
        quarantine_events=[refusal("own"), refusal("theirs", feed="other")],
    )
    assert collect_sorted_rows(report, "finding", "pipeline_name", "event_id") == [
        ("lost", "shop", "theirs"),
        ("unmarked_bronze", "", "Landed"),
        ("unmarked_quarantine", "other", "theirs"),
    ]


def test_event_at_watermark_is_lost_and_one_day_lateness_threshold_is_exclusive(run):
    watermark = july_timestamp(10)
    day = timedelta(days=1)
    pages = {
        1: [watermark],
        2: [watermark + TICK, watermark, watermark - day, watermark - day - TICK],
    }
    records = [
        ("shop", page, pos, *make_event(f"{page}-{pos}", time=time.isoformat()))
        for page, event_times in pages.items()
        for pos, time in enumerate(event_times)
    ]
    assert collect_sorted_rows(run("watermark_loss_audit", feed_records=records)) == [
        ("shop", 5, 3, 1, 86_400)
    ]


def test_redelivery_conflicts_compare_utc_timestamp_and_exact_payload(run):
    deliveries = [
        make_event("a"),
        make_event("a", time="2026-07-01T12:00:00+02:00"),
        make_event("a", time=(july_timestamp(1) + TICK).isoformat()),
        make_event("a", 1.0),
    ]
    records = [("shop", 1, pos, *record) for pos, record in enumerate(deliveries)]
    report = run("conflicting_redeliveries", feed_records=records)
    changes = collect_sorted_rows(report, "pos", "time_changed", "payload_changed")
    assert changes == [(2, True, False), (3, False, True)]
