"""End-to-end CLI tests covering flags, printed output and exit codes."""

import json

import pytest

from feedlake.cli import main
from feedlake.quality.contract_config import load_contracts
from feedlake.reports import REPORT_NAMES
from feedlake.storage.warehouse import Warehouse
from tests.awkward_snapshot import write_snapshot
from tests.building import FIXED_NOW, make_bronze_df, make_bronze_row, make_event


@pytest.fixture
def command(spark, tmp_path, capsys):
    records = [make_event("a", 10), make_event("b", 20), make_event("c", None)]
    source = write_snapshot(
        tmp_path,
        feed_pages=[("shop", 1, "", None, FIXED_NOW)],
        feed_records=[("shop", 1, pos, *record) for pos, record in enumerate(records)],
        quarantine_fixes=[
            (1, "shop", "c", "correct", *make_event("c", 3)[1:], FIXED_NOW)
        ],
    )

    def run_command(name, *flags, reads_source=False, location="lake"):
        source_flags = (
            ["--source", source, "--clock", FIXED_NOW.isoformat()]
            if reads_source
            else []
        )
        exit_code = main(
            [name, "--location", str(tmp_path / location), *source_flags, *flags], spark
        )
        return exit_code, capsys.readouterr().out

    return run_command


def test_ingest_replay_and_transform_populate_gold(spark, command):
    exit_code, stdout = command("ingest", "--alert-on", "quarantine", reads_source=True)
    assert (exit_code, json.loads(stdout)["records_quarantined"]) == (0, 1)
    assert json.loads(command("quarantine-report", "--json")[1])["by_pipeline"] == {
        "shop": 1
    }
    assert json.loads(command("replay", reads_source=True)[1])["outcome"] == "inserted"
    exit_code, stdout = command("transform")
    assert (exit_code, len(stdout.splitlines())) == (0, 12)
    assert spark.table("gold.fct_daily_event_metrics").first().total_value == 33


def test_backfill_with_failed_data_tests_exits_1_until_repaired(
    spark, command, tmp_path
):
    Warehouse(spark, str(tmp_path / "lake")).bronze.append(
        make_bronze_df(spark, make_bronze_row("x", "n/a"))
    )
    assert command("backfill", reads_source=True)[0] == 1
    assert command("repair-transform")[0] == 0
    assert json.loads(command("compact")[1])["compacted_days"] == ["2026-07-01"]
    command("gather-alerts", "--clock", FIXED_NOW.isoformat())
    exit_code, stdout = command("send-alerts")
    assert (exit_code, json.loads(stdout)["event_type"]) == (0, "ingestion_quarantine")
    assert command(
        "report", "quarantine_triage", "--output", str(tmp_path / "out")
    ) == (0, "")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_ingest_exits_1_when_feed_aborts(command):
    exit_code, stdout = command("ingest", "--fail-fast", reads_source=True)
    assert exit_code == 1
    assert "missing required payload fields for: c" in stdout


def test_quarantine_report_reads_from_file_storage(command):
    command("ingest", "--storage", "file", "--run-id", "run-1", reads_source=True)
    _, stdout = command(
        "quarantine-report", "--storage", "file", location="lake/quarantine"
    )
    assert stdout.splitlines()[:2] == ["# shop", "total_records: 1"]
    assert stdout.splitlines()[-1] == "  run-1"


def test_all_reports_run_on_live_warehouse(command):
    assert command("daily", reads_source=True)[0] == 0
    outputs = {
        name: command("report", name, "--clock", "2026-07-17")[1]
        for name in REPORT_NAMES
    }
    assert json.loads(outputs["checkpoint_staleness"])["stale"]
    assert json.loads(outputs["landed_per_run"])["ingested_gap"] == 0
    assert json.loads(outputs["daily_run_sla"])["severity"] == "none"
    assert outputs["silent_drop_audit"] == outputs["ledger_orphans"] == ""


def test_poll_ingests_feed_and_purge_removes_it(command, tmp_path):
    # Serve a mock API response from a local file.
    record = {"event_id": "a", "occurred_at": "2026-07-14", "payload": {"value": 1}}
    (tmp_path / "test-api-.json").write_text(json.dumps({"records": [record]}))
    url_template = tmp_path.as_uri() + "/{feed}-{cursor}.json"
    flags = ["--url-template", url_template, "--clock", FIXED_NOW.isoformat()]
    exit_code, stdout = command("poll", *flags, "--feeds", "test-api")
    assert (exit_code, json.loads(stdout)["records_ingested"]) == (0, 1)
    purge_summary = json.loads(command("purge-feeds", "--name-like", "test-%")[1])
    assert (purge_summary["ledger_before"], purge_summary["ledger_after"]) == (1, 0)


def test_check_contracts_validates_plain_csv_files(spark, tmp_path, capsys):
    rows = {
        "orders": "1,7,O,9.5,2026-07-01T10:00:00,low",
        "customer": "7,a made-up buyer,0,-1,retail",
        "nation": "0,nowhere,0",
    }
    for name, schema in load_contracts().schemas.items():
        header = ",".join(column.split()[0] for column in schema.split(","))
        (tmp_path / f"{name}.csv").write_text(f"{header}\n{rows[name]}\n")
    assert main(["check-contracts", "--datasets", str(tmp_path)], spark) == 1
    results = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [row["rule_name"] for row in results if row["check_status"] != "passed"] == [
        "range"
    ]
