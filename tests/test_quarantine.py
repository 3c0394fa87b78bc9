"""Tests for quarantine reporting, sampling, clustering and replay."""

import json
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.ingestion.options import RunOptions
from feedlake.layers import gold
from feedlake.quality.rules import ValidationRules
from feedlake.quarantine import clusters, loading, metrics, rendering, replay, triage
from feedlake.session import create_local_df
from feedlake.sources.quarantine_files import TEXT_FIELDS
from feedlake.sources.snapshot import Snapshot
from tests.building import (
    FIXED_NOW,
    make_bronze_df,
    make_bronze_row,
    make_event,
    list_files,
    july_timestamp,
    make_quarantine_df,
    refusal,
    collect_sorted_rows,
    make_paged_source,
    collect_column_values,
)


def collect_text(text_df):
    return "\n".join(row.text for row in text_df.collect())


def make_fixes_df(spark, action, *records):
    rows = [
        (index, "shop", event_id, action, occurred_at, payload, FIXED_NOW)
        for index, (event_id, occurred_at, payload) in enumerate(records)
    ]
    return create_local_df(spark, rows, schemas.QUARANTINE_FIXES)


@pytest.fixture
def quarantine(spark):
    return make_quarantine_df(
        spark,
        refusal("bad", "required_fields", run="run-1", at=july_timestamp(1)),
        refusal("bad", "schema", run="run-2", at=july_timestamp(2)),
        refusal(
            "old", "freshness", feed='the "other"', run="run-3", at=july_timestamp(3)
        ),
    )


def test_filtered_text_report_still_counts_all_feeds(at_scale, quarantine):
    assert collect_text(
        rendering.as_text(metrics.build_table_report(quarantine, "shop"))
    ).split("\n") == [
        "total_records: 2",
        "by_failed_rule:",
        "  required_fields: 1",
        "  schema: 1",
        "by_pipeline:",
        "  shop: 2",
        '  the "other": 1',
        "recent_run_ids:",
        "  run-2",
        "  run-1",
    ]


def test_report_renders_as_json(quarantine):
    report_df = metrics.build_table_report(quarantine, recent_limit=2)
    assert json.loads(collect_text(rendering.as_json(report_df))) == {
        "total_records": 3,
        "by_failed_rule": {"freshness": 1, "required_fields": 1, "schema": 1},
        "by_pipeline": {"shop": 2, 'the "other"': 1},
        "recent_run_ids": ["run-3", "run-2"],
    }


def test_missing_file_reports_zero_records(location):
    report_df = metrics.build_location_reports(location / "missing.jsonl")
    assert collect_text(rendering.as_text(report_df)) == "total_records: 0"
    assert json.loads(collect_text(rendering.as_json(report_df))) == {
        "total_records": 0,
        "by_failed_rule": {},
        "by_pipeline": {},
        "recent_run_ids": [],
    }


def test_load_lines_separates_invalid_lines_and_is_idempotent(
    spark, warehouse, location
):
    # Synthetic lines: valid, blank, truncated and missing the payload.
    text_fields = dict.fromkeys(TEXT_FIELDS, "x")
    raw_lines = [
        json.dumps(text_fields | {"payload": None}),
        " ",
        '{"event_id',
        json.dumps(text_fields),
    ]
    numbered_lines = [("f", *line) for line in enumerate(raw_lines)]
    lines_df = create_local_df(spark, numbered_lines, schemas.QUARANTINE_LINES)
    for folder, expected_inserts in [("first", 1), ("second", 0)]:
        load = partial(
            loading.load_lines, warehouse, lines_df, location / folder, FIXED_NOW
        )
        assert warehouse.quarantine.rows_gained_by(load) == expected_inserts
    invalid_df = spark.read.parquet((location / "first" / "usable=false").path)
    assert (
        collect_sorted_rows(invalid_df, "line_no", "line_text")
        == list(enumerate(raw_lines))[2:]
    )


def test_review_sample_is_stratified_uniform_and_deterministic(spark):
    rows = [
        refusal(f"e{index}", feed=f"f{feed}")
        for feed in range(300)
        for index in range(10)
    ]
    rows += [refusal("rare", "schema", feed="f0")]
    sample = collect_sorted_rows(
        triage.sample_for_review(make_quarantine_df(spark, *rows), seed=1)
    )
    reordered_df = make_quarantine_df(spark, *reversed(rows)).repartition(5)
    assert sample == collect_sorted_rows(triage.sample_for_review(reordered_df, seed=1))
    assert sample != collect_sorted_rows(triage.sample_for_review(reordered_df, seed=2))

    sample_sizes = Counter(
        (feed, rule, group_rows) for feed, _, _, rule, _, group_rows in sample
    )
    assert len(sample_sizes) == 301
    assert all(
        size == min(5, group_rows) for (_, _, group_rows), size in sample_sizes.items()
    )
    id_counts = Counter(event_id for _, event_id, *_ in sample)
    assert all(115 <= id_counts[f"e{index}"] <= 185 for index in range(10))


def test_failures_cluster_by_cause_regardless_of_optional_fields(spark, either_scale):
    # Synthetic failures with known causes, each with the same mix of optional fields.
    causes = {
        "renamed": ("required_fields", '{{"amount": 1{}}}'),
        "capital": ("required_fields", '{{"Value": 1{}}}'),
        "stale": ("freshness", '{{"value": 1{}}}'),
        "copy": ("uniqueness", '{{"value": 1{}}}'),
        "torn": ("schema", '{{"value": 1{}'),
        "listed": ("schema", '[{{"value": 1{}}}]'),
    }
    optional_fields = [
        "",
        ', "note": "x"',
        ', "tags": [], "note": "y"',
        ', "ctx": {}',
    ] * 3
    rows = [
        refusal(f"{cause}-{index}", rule, payload=template.format(fields))
        for cause, (rule, template) in causes.items()
        for index, fields in enumerate(optional_fields)
    ]
    clustered_rows = clusters.cluster_failures(
        make_quarantine_df(spark, *rows)
    ).collect()
    assignments = {
        (row.event_id.partition("-")[0], row.cluster_id) for row in clustered_rows
    }
    assert len(clustered_rows) == len(rows)
    assert (
        len(assignments)
        == len({cluster_id for _, cluster_id in assignments})
        == len(causes)
    )
    renamed_row = next(row for row in clustered_rows if row.event_id == "renamed-2")
    assert (
        renamed_row.message_pattern,
        renamed_row.traits,
        renamed_row.cluster_rows,
    ) == (
        "required_fields failed for <id>",
        "amount:number",
        12,
    )


def test_each_edge_case_record_is_assigned_to_one_cluster(spark, awkward_folder):
    quarantine_df = Snapshot(spark, awkward_folder).table("quarantine_events")
    key_cols = schemas.QUARANTINE_KEY
    assert collect_sorted_rows(
        clusters.cluster_failures(quarantine_df), *key_cols
    ) == collect_sorted_rows(quarantine_df, *key_cols)


def test_corrected_replay_inserts_and_releases_records_once(spark, warehouse):
    quarantined_rows = [
        refusal("a"),
        refusal("a", run="run-2"),
        refusal("b"),
        refusal("a", feed="other"),
    ]
    warehouse.quarantine.append(make_quarantine_df(spark, *quarantined_rows))
    fixes_df = make_fixes_df(
        spark, replay.CORRECT, make_event("a", 5), make_event("b", None)
    )
    outcomes = []
    for _ in range(2):
        report_df = replay.replay_corrected(
            warehouse, fixes_df, ValidationRules(FIXED_NOW)
        )
        outcomes += collect_sorted_rows(
            report_df.filter("event_id = 'a'"), "outcome", "rows_released"
        )
        assert collect_sorted_rows(warehouse.bronze.read(), "event_id", "payload") == [
            ("a", '{"value": 5}')
        ]
        remaining_keys = collect_sorted_rows(
            warehouse.quarantine.read(), *schemas.LEDGER_KEY
        )
        assert remaining_keys == [("other", "a"), ("shop", "b")]
    assert outcomes == [("inserted", 2), ("not_quarantined", 0)]


def test_refetch_updates_bronze_ledger_and_quarantine(spark, warehouse):
    event_ids = ["fixed", "gone", "still bad", "unasked"]
    warehouse.quarantine.append(make_quarantine_df(spark, *map(refusal, event_ids)))
    ledger_rows = [("shop", event_id, july_timestamp(1)) for event_id in event_ids]
    warehouse.ledger.append(
        create_local_df(spark, ledger_rows, schemas.PROCESSED_EVENT_IDS)
    )
    source = make_paged_source(
        spark,
        shop=[
            [make_event("fixed"), make_event("still bad", None), make_event("unasked")]
        ],
    )
    fixes_df = make_fixes_df(
        spark, replay.REFETCH, *[(event_id, None, None) for event_id in event_ids[:3]]
    )

    replay.replay_from_source(
        warehouse, fixes_df, source.records, RunOptions(FIXED_NOW, "replay")
    )
    assert collect_column_values(warehouse.bronze.read()) == ["fixed"]
    assert collect_column_values(warehouse.ledger.read()) == [
        "fixed",
        "still bad",
        "unasked",
    ]
    assert collect_sorted_rows(warehouse.quarantine.read(), "event_id", "run_id") == [
        ("still bad", "replay"),
        ("unasked", "run-1"),
    ]


@pytest.mark.parametrize("action", [replay.CORRECT, replay.REFETCH])
def test_gold_refresh_after_replay_matches_full_rebuild(spark, warehouse, action):
    events = make_bronze_row("seen", 1, loaded=july_timestamp(2)), make_bronze_row(
        "hidden", 5, loaded=july_timestamp(2)
    )
    warehouse.bronze.append(make_bronze_df(spark, *events))
    warehouse.quarantine.append(
        make_quarantine_df(spark, refusal("hidden", at=july_timestamp(2)))
    )
    gold.rebuild_gold(warehouse)
    fixes_df = make_fixes_df(spark, action, make_event("hidden"))
    if action == replay.CORRECT:
        replay.replay_corrected(warehouse, fixes_df, ValidationRules(FIXED_NOW))
    else:
        replay.replay_from_source(
            warehouse, fixes_df, make_paged_source(spark).records, RunOptions(FIXED_NOW)
        )
    assert gold.refresh_gold(warehouse, july_timestamp(10)) == ["2026-07-01"]
    assert collect_sorted_rows(warehouse.gold.read(), "event_count", "total_value") == [
        (2, 6)
    ]
    assert collect_sorted_rows(warehouse.gold.read()) == collect_sorted_rows(
        gold.rebuild_gold(warehouse)
    )


def test_save_reports_writes_text_and_json(quarantine, location):
    rendering.save_reports(
        metrics.build_table_report(quarantine, "shop", 1), F.lit("shop"), location
    )
    text_report, json_report = (
        "".join(path.read_text() for path in list_files(location / fmt))
        for fmt in ("text", "json")
    )
    assert text_report.splitlines()[:2] == ["# shop", "total_records: 2"]
    assert (
        json.loads(json_report).items()
        >= {"report": "shop", "total_records": 2}.items()
    )
