"""Tests for the daily run and the recovery procedures."""

import json
from dataclasses import replace
from datetime import datetime

import pytest

from feedlake.ingestion.backends import TableBackend
from feedlake.ingestion.options import RunOptions
from feedlake.ingestion.run import ingest
from feedlake.plans import daily, recovery
from feedlake.quality.contract_config import load_contracts
from feedlake.quality.reports import ChecksFailed
from feedlake.schemas import FEED
from feedlake.session import create_local_df
from tests.building import (
    FIXED_NOW,
    make_bronze_df,
    make_bronze_row,
    make_event,
    make_quarantine_df,
    refusal,
    collect_sorted_rows,
    make_paged_source,
    collect_column_values,
)


@pytest.fixture
def job(spark, warehouse):
    rows_by_table = {
        "orders": [(1, 7, "O", 9.5, datetime(2026, 7, 1), "low")],
        "customer": [(7, "a made-up buyer", 0, 1.0, "retail")],
        "nation": [(0, "nowhere", 0)],
    }
    schemas = load_contracts().schemas
    datasets = {
        name: create_local_df(spark, rows_by_table[name], schemas[name])
        for name in schemas
    }
    page = [make_event("a", 10), make_event("b", "n/a"), make_event("c", None)]
    source = make_paged_source(spark, shop=[page], idle=[[]])
    return daily.DailyRun(warehouse, source, datasets, RunOptions(FIXED_NOW, "today"))


def test_failed_task_alerts_skips_downstream_and_can_be_retried(spark, warehouse, job):
    assert job.run() == {
        "ingest": "success",
        "transform": "failed",
        "contracts": "skipped",
    }
    alert_rows = collect_sorted_rows(
        warehouse.alerts.read(), "event_type", FEED, "body"
    )
    assert [alert[:2] for alert in alert_rows] == [
        ("airflow_task_failure", "daily"),
        ("ingestion_quarantine", "shop"),
        ("zero_record_ingestion", "idle"),
    ]
    assert (
        json.loads(alert_rows[0][2]).items()
        >= {"task_id": "transform", "run_id": "today"}.items()
    )

    warehouse.quarantine.append(make_quarantine_df(spark, refusal("b")))
    assert job.run(["transform", "contracts"]) == {
        "transform": "success",
        "contracts": "success",
    }
    assert collect_sorted_rows(warehouse.gold.read(), "event_count", "total_value") == [
        (1, 10)
    ]
    attempts_df = (
        warehouse.store(daily.TASK_LOG).read().filter("task_id != 'contracts'")
    )
    assert collect_sorted_rows(attempts_df, "task_id", "try_number", "task_state") == [
        ("ingest", 1, "success"),
        ("transform", 1, "failed"),
        ("transform", 2, "success"),
    ]


def test_quarantine_gate_fails_individual_feeds_and_preserves_status_on_retry(
    spark, warehouse, job
):
    feeds = {
        "bad": [[make_event("x", None)]],
        "mixed": [[make_event("a"), make_event("b", None)]],
        "idle": [[]],
    }
    job = replace(job, source=make_paged_source(spark, **feeds), gate_threshold=1)
    assert job.run() == {
        "ingest": "failed",
        "transform": "success",
        "contracts": "success",
    }
    retry_report_df = job.feed_report(job.run(["ingest"]))
    assert collect_sorted_rows(
        retry_report_df, FEED, "gate", "warning", "failed_task"
    ) == [
        ("bad", "fail", None, "ingest"),
        ("idle", "pass", None, None),
        (
            "mixed",
            "warn",
            "Ingestion quarantined 1 record(s) after validation failures",
            None,
        ),
    ]
    failure_alerts_df = warehouse.alerts.read().filter(
        "alert_ref = '2026-07-15/ingest'"
    )
    assert collect_column_values(failure_alerts_df, FEED) == ["bad"]
    assert collect_column_values(warehouse.ledger.read()) == ["a", "b", "x"]
    contract_results_df = (warehouse.location / "contract_results").read_parquet(
        "check_status STRING"
    )
    assert set(collect_column_values(contract_results_df, "check_status")) == {"passed"}


def test_run_stops_when_all_feeds_fail_quarantine_gate(job):
    job = replace(job, source=job.source.only(["shop"]), gate_threshold=1 / 3)
    assert job.run() == {
        "ingest": "failed",
        "transform": "skipped",
        "contracts": "skipped",
    }


def test_repair_quarantines_invalid_events_and_publishes_gold_only_if_checks_pass(
    spark, warehouse
):
    def append_and_repair(*rows):
        warehouse.bronze.append(make_bronze_df(spark, *rows))
        report = recovery.repair_transform(warehouse, RunOptions(FIXED_NOW))
        return report.passed, collect_sorted_rows(
            warehouse.gold.read(), "event_count", "total_value"
        )

    assert append_and_repair(
        make_bronze_row("a", 2), make_bronze_row("text", "n/a")
    ) == (True, [(1, 2)])
    assert append_and_repair(
        make_bronze_row("huge", "9e28"), make_bronze_row("too", "9e28")
    ) == (False, [(1, 2)])
    assert collect_column_values(warehouse.quarantine.read()) == ["text"]
    assert len((warehouse.location / "test_results").matches("*")) == 4


def test_unexpected_error_is_logged_and_reraised(warehouse, job, monkeypatch):
    def failing_ingest(*args):
        raise ConnectionError("the storage is gone")

    monkeypatch.setattr(daily, "ingest", failing_ingest)
    with pytest.raises(ConnectionError):
        job.run()
    states = collect_column_values(warehouse.store(daily.TASK_LOG).read(), "task_state")
    assert states == ["failed", "skipped", "skipped"]
    assert collect_column_values(warehouse.alerts.read(), "message") == [
        "Task ingest failed in DAG daily: the storage is gone"
    ]


def test_backfill_resets_only_selected_feeds_and_preserves_bronze(spark, warehouse):
    initial_source = make_paged_source(
        spark, shop=[[make_event("a", 1)], [make_event("b")]], other=[[make_event("x")]]
    )
    ingest(initial_source, TableBackend(warehouse), RunOptions(FIXED_NOW))
    corrected_pages = [[make_event("a", 9), make_event("missed")], [make_event("b")]]
    updated_source = make_paged_source(
        spark, shop=corrected_pages, other=[[make_event("y")]]
    )

    report = recovery.backfill(
        warehouse, updated_source, RunOptions(FIXED_NOW, feeds=["shop"])
    )
    assert report.passed and collect_sorted_rows(report.results) == [
        ("shop", 2, 2, 3, 0, 0, "p2", 1)
    ]
    assert collect_column_values(warehouse.ledger.read()) == ["a", "b", "missed", "x"]
    assert collect_sorted_rows(warehouse.gold.read(), "event_count", "total_value") == [
        (4, 4)
    ]


def test_full_rebuild_discards_existing_data(spark, warehouse):
    initial_source = make_paged_source(
        spark, shop=[[make_event("old")], [make_event("a", None)]]
    )
    ingest(initial_source, TableBackend(warehouse), RunOptions(FIXED_NOW))
    updated_source = make_paged_source(spark, shop=[[make_event("a", 5)]])
    assert recovery.rebuild_warehouse(
        warehouse, updated_source, RunOptions(FIXED_NOW)
    ).passed
    assert collect_sorted_rows(warehouse.gold.read(), "event_count", "total_value") == [
        (1, 5)
    ]
    assert warehouse.quarantine.read().isEmpty()


def test_detects_duplicate_ids_in_bronze(spark, warehouse):
    warehouse.bronze.append(
        make_bronze_df(spark, make_bronze_row("a"), make_bronze_row("a", day=2))
    )
    with pytest.raises(ChecksFailed, match="1 ids more than once"):
        recovery.check_bronze_unique(warehouse)
