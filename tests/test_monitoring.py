"""Tests for alerts, alert delivery, configurable thresholds, and the volume forecast."""

import json
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.monitoring import alerts, queries, runs, webhook
from feedlake.monitoring.forecast import VolumeModel
from feedlake.session import create_local_df
from feedlake.sources.snapshot import Snapshot
from tests.awkward_snapshot import write_snapshot
from tests.building import (
    inserted,
    july_timestamp,
    make_ingest_run_row,
    collect_sorted_rows,
    collect_column_values,
)
from tests.comparing import run_sql


def make_ingest_runs_df(spark, *rows):
    return create_local_df(spark, rows, schemas.INGEST_RUNS)


def test_alert_body_includes_null_fields(spark):
    (body,) = collect_column_values(
        alerts.build_run_alerts(
            make_ingest_runs_df(spark, make_ingest_run_row(1, 4, 2))
        ),
        "body",
    )
    assert json.loads(body) == {
        "event_type": "ingestion_quarantine",
        "pipeline_name": "shop",
        "message": "Ingestion quarantined 2 record(s) after validation failures",
        "summary": dict(zip(schemas.RUN_SUMMARY, [1, 4, 0, 2, "p2"], strict=True)),
        "dag_id": None,
        "task_id": None,
        "run_id": None,
    }


def test_alerts_can_be_disabled_by_type_and_are_deduplicated(spark, warehouse):
    runs_df = make_ingest_runs_df(spark, make_ingest_run_row(1, 0, 2))
    table = warehouse.alerts
    assert inserted(table, alerts.build_run_alerts(runs_df, False, False)) == 0
    assert inserted(table, alerts.build_run_alerts(runs_df, on_quarantine=False)) == 1
    assert collect_column_values(table.read(), "event_type") == [alerts.ZERO_RECORDS]
    assert inserted(table, alerts.build_run_alerts(runs_df)) == 1
    assert inserted(table, alerts.build_run_alerts(runs_df)) == 0


def test_alert_stays_pending_until_delivered(spark, warehouse):
    def reject_zero_record_alerts(body):
        if "zero_record" in body:
            raise ConnectionRefusedError("nobody listens")
        return 204

    def deliver(post_fn, max_attempts):
        report = webhook.deliver_alerts(
            warehouse, post_fn and webhook.make_sender(post_fn, 2), max_attempts
        )
        return report.passed, [row[3:] for row in collect_sorted_rows(report.results)]

    alerts_df = alerts.build_run_alerts(
        make_ingest_runs_df(spark, make_ingest_run_row(1, 0, 2))
    )
    warehouse.alerts.insert_absent(alerts_df)
    assert deliver(None, 3) == (True, [(False, 0, None)] * 2)
    assert deliver(reject_zero_record_alerts, 2) == (
        False,
        [(True, 1, 204), (False, 2, None)],
    )
    errors = collect_column_values(warehouse.store(webhook.ALERT_POSTS).read(), "error")
    assert errors == [None, *["ConnectionRefusedError('nobody listens')"] * 2]
    assert deliver(lambda body: 200, 3) == (True, [(True, 1, 204), (True, 3, 200)])
    warehouse.alerts.insert_absent(alerts_df)
    assert deliver(reject_zero_record_alerts, 1) == (
        True,
        [(True, 1, 204), (True, 3, 200)],
    )


def test_task_and_outage_alerts_are_deduplicated_and_delivered(
    spark, warehouse, tmp_path, monkeypatch
):
    def capture_alert(body):
        (tmp_path / json.loads(body)["event_type"]).write_text(body)
        return 200

    snapshot_dir = write_snapshot(
        tmp_path,
        ingest_runs=[make_ingest_run_row(day, 0) for day in (1, 2, 3, 4)],
        task_attempts=[
            (
                "shop",
                july_timestamp(1).date(),
                "ingest",
                3,
                "failed",
                july_timestamp(1),
                july_timestamp(1),
            )
        ],
    )
    monkeypatch.setattr(Snapshot, "trial_warehouse", lambda *_: warehouse)
    for _ in range(2):
        queries.task_failure_alerts(spark, snapshot_dir)
        assert collect_column_values(warehouse.alerts.read(), "alert_ref") == [
            "2026-07-01/ingest"
        ]
    outbox_df = queries.alert_outbox(spark, snapshot_dir)
    assert outbox_df.count() == 6
    assert collect_column_values(
        outbox_df.filter("event_type = 'outage'"), "alert_ref"
    ) == ["shop-3"]
    assert webhook.deliver_alerts(
        warehouse, webhook.make_sender(capture_alert, 1), passes=1
    ).passed
    task_alert = json.loads((tmp_path / alerts.TASK_FAILURE).read_text())
    assert (
        task_alert.items()
        >= {"dag_id": "shop", "task_id": "ingest", "run_id": "2026-07-01"}.items()
    )
    assert (
        json.loads((tmp_path / alerts.OUTAGE).read_text())["message"]
        == alerts.OUTAGE_MESSAGE
    )


def test_http_sender_posts_json_with_timeout():
    # The URL is fake and urlopen is mocked, so no request is sent.
    with patch.object(webhook, "urlopen") as mock_urlopen:
        webhook.post_json("https://hooks.invalid/alerts", '{"a": "é"}')
    (request,), kwargs = mock_urlopen.call_args
    assert (request.get_method(), request.data) == ("POST", '{"a": "é"}'.encode())
    assert request.get_header("Content-type") == "application/json"
    assert kwargs == {"timeout": 5.0}


def test_quarantine_gate_threshold_is_configurable(spark):
    runs_df = make_ingest_runs_df(
        spark,
        make_ingest_run_row(1, 1, 1),
        make_ingest_run_row(2, 2, 1),
        make_ingest_run_row(3, 0, 0),
    )
    gate_results = collect_sorted_rows(
        runs.evaluate_quarantine_gate(runs_df, threshold=0.5), "run_id", "gate"
    )
    assert gate_results == [("shop-1", "fail"), ("shop-2", "warn"), ("shop-3", "pass")]


def test_forecast_learns_weekly_seasonality_despite_outage(spark, location):
    def typical_volume(day):
        return 20 if july_timestamp(day).weekday() >= 5 else 100

    training_rows = [
        make_ingest_run_row(day, 0 if 6 <= day <= 12 else typical_volume(day))
        for day in range(1, 29)
    ]
    VolumeModel.fit(make_ingest_runs_df(spark, *training_rows)).save(location)
    test_df = make_ingest_runs_df(
        spark,
        make_ingest_run_row(25, 0),
        make_ingest_run_row(29, 0),
        make_ingest_run_row(29, 0, feed="new"),
    )
    forecast_df = VolumeModel.load(location).predict(test_df)
    predictions = dict(collect_sorted_rows(forecast_df, "run_id", "expected_records"))
    assert predictions == pytest.approx({"shop-25": 20, "shop-29": 100, "new-29": 75})


def test_forecast_handles_empty_training_set_without_data_leakage(spark, tmp_path):
    snapshot_dir = write_snapshot(
        tmp_path,
        ingest_runs=[make_ingest_run_row(9, 500), make_ingest_run_row(10, None)],
    )
    assert collect_sorted_rows(queries.run_volume_forecast(spark, snapshot_dir)) == [
        ("shop-10", "shop", 0, 0.0),
        ("shop-9", "shop", 500, 0.0),
    ]


def test_forecast_beats_feed_mean_baseline_on_holdout_runs(spark, test_data):
    snapshot_dir = str(test_data / "sf0.1")
    baseline = run_sql(
        snapshot_dir,
        f"""
        SELECT count(*) AS runs, avg(abs(records - coalesce(feed_mean, overall_mean))) AS error
        FROM (
            SELECT coalesce(records_ingested, 0) AS records,
                started_at < TIMESTAMPTZ '{queries.TRAINING_END}' AS training,
                avg(records) FILTER (training) OVER (PARTITION BY pipeline_name) AS feed_mean,
                avg(records) FILTER (training) OVER () AS overall_mean
            FROM (SELECT DISTINCT * FROM ingest_runs WHERE finished_at IS NOT NULL)
        )
        WHERE NOT training
        """,
    ).to_pylist()[0]
    mae_expr = F.avg(F.abs(F.col("records_ingested") - F.col("expected_records")))
    forecast_df = queries.run_volume_forecast(spark, snapshot_dir)
    prediction_count, model_mae = forecast_df.agg(F.count("*"), mae_expr).first()
    assert prediction_count == baseline["runs"]
    assert model_mae < 0.95 * baseline["error"]
