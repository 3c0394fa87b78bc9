"""Test every JSON reader on valid synthetic payloads that exceed Spark's parser limits."""

import pytest
from pyspark.sql import functions as F

from feedlake.profiling.drift import profile_payload_fields
from feedlake.session import create_local_df
from feedlake.sources.page_dumps import parse_bodies
from feedlake.sources.quarantine_files import append_rows, read_rows
from tests.building import FIXED_NOW, collect_sorted_rows

DEEP_LIST = "[" * 1500 + "]" * 1500
LONG_KEY = "k" * 60_000
PAYLOADS = {
    "deep": f'{{"value":1,"x":{DEEP_LIST}}}',
    "deep list": DEEP_LIST,
    "long key": f'{{"{LONG_KEY}":true}}',
    "long number": '{"value":null,"x":0.' + "1" * 1100 + "}",
    "long string": '{"value":1,"x":"\\n' + "a" * 20_000_001 + '"}',
    "ordinary": '{"value":1.50}',
}


@pytest.mark.parametrize("name", PAYLOADS)
def test_oversized_payload_does_not_corrupt_page_records(spark, name):
    payload = PAYLOADS[name]
    records_json = (
        f'{{"event_id": "\\u00e9", "payload": {payload}}}, 5, {{"event_id": 1e2}}'
    )
    body = f'{{"records": [{records_json}],\n"next_cursor": "two"}}'
    bodies_df = create_local_df(
        spark, enumerate([body, body[:-1], body + "}"]), "dump INT, body STRING"
    )
    columns = (
        "dump",
        "pos",
        "corrupt",
        "event_id",
        "payload",
        "has_value",
        "next_cursor",
    )
    assert collect_sorted_rows(parse_bodies(bodies_df), *columns) == [
        (0, 0, False, "é", payload, '"value"' in payload, "two"),
        (0, 1, False, None, None, False, "two"),
        (0, 2, False, "1e2", None, False, "two"),
        (1, -1, True, None, None, None, None),
        (2, -1, True, None, None, None, None),
    ]


def test_quarantine_rows_round_trip_without_truncation(spark, location):
    payloads = PAYLOADS | {"torn": DEEP_LIST[:-1]}
    df = create_local_df(spark, payloads.items(), "event_id STRING, payload STRING")
    metadata_cols = {
        name: F.lit(name)
        for name in ("failed_rule", "failure_message", "pipeline_name")
    }
    df = df.withColumns(
        {**metadata_cols, "run_id": F.lit("run"), "occurred_at": F.lit(FIXED_NOW)}
    )
    append_rows(df, location / "lines")
    expected = PAYLOADS | {"torn": f'"{DEEP_LIST[:-1]}"'}
    actual = collect_sorted_rows(
        read_rows(location / "lines"), "event_id", "payload", "run_id"
    )
    assert actual == [(*row, "run") for row in expected.items()]


def test_profile_includes_oversized_payloads(spark):
    rows = [("shop", 1, payload) for payload in PAYLOADS.values()]
    records_df = create_local_df(
        spark, rows, "pipeline_name STRING, page_no BIGINT, payload STRING"
    )
    assert collect_sorted_rows(
        profile_payload_fields(records_df), "member_name", "json_type", "share"
    ) == [
        (LONG_KEY, "boolean", 0.2),
        ("value", "null", 0.2),
        ("value", "number", 0.6),
        ("x", "list", 0.2),
        ("x", "number", 0.2),
        ("x", "string", 0.2),
    ]
