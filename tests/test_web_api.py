"""Tests for web API polling. Responses are stubbed with files or functions; no network is used."""

import json
from urllib.error import HTTPError

from feedlake.functions import json_parts
from feedlake.ingestion.options import RunOptions
from feedlake.schemas import FEED
from feedlake.session import create_local_df
from feedlake.sources.web_api import HttpTransport, WebPages
from feedlake.streaming.cursors import REQUEST_SCHEMA
from feedlake.streaming.polling import poll_feeds
from tests.building import FIXED_NOW, collect_sorted_rows, collect_column_values


def test_fetch_retries_transient_errors_and_isolates_permanent_failures_per_feed(spark):
    calls = []

    def flaky_transport(feed, cursor):
        calls.append(feed)
        if feed == "down" or (feed == "slow" and calls.count(feed) == 1):
            raise TimeoutError("no answer")
        if feed == "forbidden" or (feed == "busy" and calls.count(feed) < 3):
            raise HTTPError(
                "", 403 if feed == "forbidden" else 429, "refused", None, None
            )
        return (
            '{"records": ['
            if feed == "torn" and calls.count(feed) == 1
            else '{"records": []}'
        )

    feeds = ["busy", "down", "forbidden", "slow", "torn"]
    requests_df = create_local_df(
        spark, [(feed, "", 1) for feed in feeds], REQUEST_SCHEMA
    )
    pages_df = WebPages(flaky_transport, pause_seconds=0, connections=2).fetch(
        requests_df
    )
    assert collect_sorted_rows(
        pages_df.selectExpr(FEED, "attempts", "error IS NULL AS fetched")
    ) == [
        ("busy", 3, True),
        ("down", 3, False),
        ("forbidden", 1, False),
        ("slow", 2, True),
        ("torn", 2, True),
    ]


def test_polling_stops_on_cursor_cycle_and_resumes_from_failed_page(
    spark, warehouse, tmp_path
):
    def write_page(feed, cursor, event_ids, next_cursor):
        records = [
            {"event_id": event_id, "occurred_at": "2026-07-14", "payload": {"value": 1}}
            for event_id in event_ids
        ]
        body = json.dumps({"records": records, "next_cursor": next_cursor})
        (tmp_path / f"{feed}-{cursor}.json").write_text(body)

    def run_poll(run_id):
        api = WebPages(
            HttpTransport(tmp_path.as_uri() + "/{feed}-{cursor}.json"), 2, retries=0
        )
        feeds_df = create_local_df(
            spark, [("loop",), ("shop",)], "pipeline_name STRING"
        )
        report_df = poll_feeds(warehouse, feeds_df, api, RunOptions(FIXED_NOW, run_id))
        report_exprs = [
            "pages_read",
            "records_ingested",
            "saved_cursor",
            "error IS NULL AS complete",
        ]
        return collect_sorted_rows(report_df.selectExpr(FEED, *report_exprs))

    write_page("shop", "", ["a", "b"], "p 2")
    write_page("loop", "", ["x"], "1")
    write_page("loop", "1", [], "2")
    write_page("loop", "2", ["y"], "1")
    assert run_poll("first") == [
        ("loop", 3, 2, "1", True),
        ("shop", 1, 2, "p 2", False),
    ]

    write_page("shop", "p 2", ["b", "c"], None)
    assert run_poll("second") == [
        ("loop", 2, 0, "1", True),
        ("shop", 1, 1, "p 2", True),
    ]
    assert collect_column_values(warehouse.bronze.read()) == ["a", "b", "c", "x", "y"]


def test_polling_stops_at_max_pages_and_saves_cursor(spark, warehouse):
    def unbounded_transport(feed, cursor):
        return json.dumps({"records": [], "next_cursor": cursor + "+"})

    feeds_df = create_local_df(spark, [("shop",)], "pipeline_name STRING")
    api = WebPages(unbounded_transport, 2)
    report_df = poll_feeds(warehouse, feeds_df, api, RunOptions(FIXED_NOW, max_pages=3))
    assert collect_sorted_rows(report_df, "pages_read", "saved_cursor") == [(3, "+++")]


def test_deeply_nested_and_long_payloads_are_ingested(spark, warehouse):
    notes = {"deep": "[" * 30_000 + "]" * 30_000, "long": "7" * 5000, "plain": "1"}
    payloads = {
        event_id: f'{{"value":1,"note":{note}}}' for event_id, note in notes.items()
    }
    records_json = ",".join(
        f'{{"event_id": "{event_id}", "occurred_at": "2026-07-14", "payload": {payload}}}'
        for event_id, payload in payloads.items()
    )
    feeds_df = create_local_df(spark, [("shop",)], "pipeline_name STRING")
    api = WebPages(lambda feed, cursor: f'{{"records": [{records_json}]}}', retries=0)
    poll_feeds(warehouse, feeds_df, api, RunOptions(FIXED_NOW))
    assert collect_sorted_rows(warehouse.bronze.read(), "event_id", "payload") == list(
        payloads.items()
    )


def test_page_exceeding_parser_limits_is_quarantined_intact(
    spark, warehouse, monkeypatch
):
    # Raise the limit so the long key is not rewritten, simulating a page larger than 128 MiB.
    monkeypatch.setattr(json_parts, "_SAFE_KEY_CHARS", 60_000)
    body = json.dumps({"records": [{"event_id": "a", "payload": {"k" * 60_000: 1}}]})
    feeds_df = create_local_df(spark, [("shop",)], "pipeline_name STRING")
    poll_feeds(
        warehouse, feeds_df, WebPages(lambda feed, cursor: body), RunOptions(FIXED_NOW)
    )
    assert collect_column_values(warehouse.quarantine.read(), "payload") == [body]
