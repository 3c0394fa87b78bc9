"""Tests for ingestion runs: stored data, run summaries and resuming from checkpoints."""

import gzip
import json
import random
from dataclasses import replace

import pytest

from feedlake.ingestion import routing, writes
from feedlake.ingestion.backends import TableBackend, open_backend
from feedlake.ingestion.options import RunOptions
from feedlake.ingestion.run import ingest
from feedlake.operators import joins
from feedlake.quality.rules import ValidationRules
from feedlake.schemas import FEED, RUN_SUMMARY
from feedlake.session import create_local_df, scoped_settings
from feedlake.sources.paging import PagedSource, plan_resume
from feedlake.storage.scratch import stage
from tests.building import (
    FIXED_NOW,
    make_event,
    list_files,
    read_json_lines,
    get_physical_plan,
    collect_sorted_rows,
    make_paged_source,
    get_scan_ancestors,
    collect_column_values,
)

TWO_PAGES = [[make_event("a"), make_event("b")], [make_event("c")]]
MIXED_PAGES = [
    [make_event("good-1")],
    [
        make_event("good-2"),
        make_event("bad", None),
        make_event("twice"),
        make_event("twice"),
    ],
]


def run(source, warehouse, **options):
    return ingest(source, TableBackend(warehouse), RunOptions(FIXED_NOW, **options))


def collect_run_summary(result):
    return collect_sorted_rows(result.summary, *RUN_SUMMARY)


def test_rerun_rereads_last_page_without_ingesting_duplicates(spark, warehouse):
    source = make_paged_source(spark, shop=TWO_PAGES)
    first_run = run(source, warehouse)
    assert collect_run_summary(first_run) == [(2, 3, 0, 0, "p2")]
    assert [
        line["payload"] for line in read_json_lines(first_run.output / "landed")
    ] == [{"value": 1}] * 3
    assert read_json_lines(first_run.output / "summary")[0]["records_ingested"] == 3

    assert collect_run_summary(run(source, warehouse)) == [(1, 0, 1, 0, "p2")]
    assert (
        collect_column_values(warehouse.bronze.read())
        == collect_column_values(warehouse.ledger.read())
        == list("abc")
    )
    assert collect_column_values(warehouse.run_log.read(), "records_ingested") == [0, 3]


def test_large_source_output_is_complete_and_compressed(spark, warehouse):
    # Synthetic records whose IDs are MD5 hashes of a counter.
    records_df = spark.range(40_000).selectExpr(
        *(f"'shop' {FEED}", "1L page_no", "id pos", "md5(string(id)) event_id"),
        *("'2026-07-14' occurred_at", "to_json(struct(id value)) payload"),
    )
    source = replace(
        make_paged_source(spark, shop=[[]]), records=stage(records_df, "records")
    )
    files = list_files(run(source, warehouse).output / "landed")
    assert {path.suffix for path in files} == {".gz"}
    decompressed = b"".join(gzip.decompress(path.read_bytes()) for path in files)
    values = [
        json.loads(line)["payload"]["value"] for line in decompressed.splitlines()
    ]
    assert sorted(values) == list(range(40_000))
    assert sum(path.stat().st_size for path in files) < len(decompressed) / 3


def test_page_limited_runs_resume_from_checkpoint_and_skip_unselected_feeds(
    spark, warehouse
):
    source = make_paged_source(spark, shop=TWO_PAGES, other=[[make_event("x")]])
    assert collect_run_summary(run(source, warehouse, feeds=["shop"], max_pages=1)) == [
        (1, 2, 0, 0, "p2")
    ]
    assert collect_run_summary(run(source, warehouse, feeds=["shop"], max_pages=0)) == [
        (0, 0, 0, 0, "p2")
    ]
    assert (
        collect_column_values(warehouse.bronze.read())
        == collect_column_values(warehouse.ledger.read())
        == ["a", "b"]
    )
    assert collect_column_values(warehouse.checkpoints.read(), FEED) == ["shop"]


def test_quarantines_invalid_records_and_ingests_valid_records(spark, warehouse):
    result = run(make_paged_source(spark, shop=MIXED_PAGES), warehouse, run_id="run/1")
    assert collect_run_summary(result) == [(2, 3, 0, 2, "p2")]
    assert collect_column_values(warehouse.bronze.read()) == [
        "good-1",
        "good-2",
        "twice",
    ]
    assert collect_column_values(warehouse.ledger.read()) == [
        "bad",
        "good-1",
        "good-2",
        "twice",
    ]
    assert collect_sorted_rows(
        warehouse.quarantine.read(), "failed_rule", "failure_message", "run_id"
    ) == [
        ("required_fields", "missing required payload fields for: bad", "run/1"),
        ("uniqueness", "duplicate event_id in page: twice", "run/1"),
    ]


def test_invalid_page_aborts_only_its_feed_when_quarantine_is_disabled(
    spark, warehouse
):
    result = run(
        make_paged_source(spark, shop=MIXED_PAGES, other=TWO_PAGES),
        warehouse,
        quarantine=False,
    )
    assert read_json_lines(result.output / "aborts") == [
        {
            FEED: "shop",
            "bad_page_no": 2,
            "failed_rules": "required_fields,uniqueness",
            "report": "required_fields: missing required payload fields for: bad; "
            "uniqueness: duplicate event_id values: twice",
        }
    ]
    assert collect_column_values(warehouse.bronze.read()) == ["a", "b", "c", "good-1"]
    assert set(collect_column_values(warehouse.ledger.read(), FEED)) == {"other"}
    assert collect_column_values(warehouse.checkpoints.read(), FEED) == ["other"]
    assert collect_column_values(
        warehouse.run_log.read().filter("finished_at IS NULL"), FEED
    ) == ["shop"]


def test_in_page_duplicates_pass_without_validation_but_are_deduplicated_in_bronze(
    spark, warehouse
):
    result = run(
        make_paged_source(spark, shop=MIXED_PAGES),
        warehouse,
        quarantine=False,
        validate=False,
    )
    assert collect_run_summary(result) == [(2, 5, 0, 0, "p2")]
    expected_ids = ["bad", "good-1", "good-2", "twice"]
    assert (
        collect_column_values(warehouse.bronze.read())
        == collect_column_values(warehouse.ledger.read())
        == expected_ids
    )


@pytest.mark.parametrize("step", ["land", "remember", "save_cursors"])
def test_retry_is_idempotent_after_failure_at_any_write_step(
    spark, warehouse, monkeypatch, step
):
    def fail_write(*args, **kwargs):
        raise ConnectionError("stopped")

    source = make_paged_source(spark, shop=MIXED_PAGES)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(writes, step, fail_write)
        run(source, warehouse, run_id="daily")
    assert warehouse.checkpoints.read().isEmpty()

    run(source, warehouse, run_id="daily")
    assert collect_column_values(warehouse.bronze.read()) == [
        "good-1",
        "good-2",
        "twice",
    ]
    assert collect_column_values(warehouse.quarantine.read()) == ["bad", "twice"]
    assert collect_column_values(warehouse.ledger.read()) == [
        "bad",
        "good-1",
        "good-2",
        "twice",
    ]
    assert collect_column_values(warehouse.checkpoints.read(), "saved_cursor") == ["p2"]
    assert collect_sorted_rows(warehouse.run_log.read(), *RUN_SUMMARY) == [
        (2, 3, 0, 2, "p2")
    ]


def test_file_backend_resumes_from_json_and_skips_feed_with_truncated_checkpoint(
    spark, location, tmp_path
):
    # Synthetic checkpoints, one of them deliberately truncated.
    (tmp_path / "my shop+1.json").write_text(
        '{"cursor": "p2", "processed_ids": ["good-2", "é"]}'
    )
    (tmp_path / "torn.json").write_text('{"cursor": "p')
    source = make_paged_source(spark, **{"my shop+1": MIXED_PAGES, "torn": TWO_PAGES})
    backend = open_backend(spark, "file", location.path)
    options = RunOptions(FIXED_NOW, "run-1")

    first_run = ingest(source, backend, options)
    assert collect_run_summary(first_run) == [(1, 1, 1, 2, "p2")]
    assert collect_column_values(first_run.not_run, FEED) == ["torn"]
    assert json.loads((tmp_path / "my shop+1.json").read_bytes()) == {
        "cursor": "p2",
        "processed_ids": ["bad", "good-2", "twice", "é"],
    }
    assert read_json_lines(backend.quarantine_folder)[0] == {
        "event_id": "bad",
        "occurred_at": "2026-07-01T10:00:00Z",
        "payload": {},
        "failed_rule": "required_fields",
        "failure_message": "missing required payload fields for: bad",
        FEED: "my shop+1",
        "run_id": "run-1",
    }

    second_run = ingest(source, backend, replace(options, run_id="run-2"))
    assert collect_run_summary(second_run) == [(1, 0, 4, 0, "p2")]
    assert (tmp_path / "torn.json").read_text() == '{"cursor": "p'


@pytest.mark.parametrize(
    ("kind", "path", "complaint"),
    [
        ("file", None, "needs a checkpoint location"),
        ("tape", "x", "unknown kind of storage"),
    ],
)
def test_open_backend_rejects_invalid_storage_config(spark, kind, path, complaint):
    with pytest.raises(ValueError, match=complaint):
        open_backend(spark, kind, path)


def test_resume_selects_large_backlog_without_shuffling_records(spark):
    page_numbers_df = spark.range(30_000).selectExpr(
        "'shop' AS pipeline_name", "id AS page_no"
    )
    pages_df = page_numbers_df.filter("page_no NOT IN (500, 29999)").selectExpr(
        "*", "string(page_no) AS page_cursor", "'more' AS next_cursor"
    )
    source = PagedSource(pages_df, page_numbers_df.selectExpr("*", "0 AS pos"))
    cursors_df = create_local_df(
        spark, [("shop", "100")], "pipeline_name STRING, saved_cursor STRING"
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        records_df = plan_resume(source, cursors_df).records
        assert "Exchange hashpartitioning" not in get_physical_plan(records_df)
    assert collect_column_values(records_df, "page_no") == [
        *range(100, 500),
        *range(501, 29_999),
    ]


@pytest.mark.parametrize(
    ("broadcast_limit", "filter_keys"), [("20k", 10**6), ("-1", 60)]
)
def test_single_page_increment_does_not_shuffle_stored_ids(
    spark, warehouse, monkeypatch, written_plans, broadcast_limit, filter_keys
):
    records_df = spark.range(50_000).selectExpr(
        *(f"'shop' {FEED}", "id DIV 100 page_no", "id pos", "md5(string(id)) event_id"),
        *("'2026-07-14' occurred_at", "to_json(struct(1 value)) payload"),
    )
    cursor_exprs = "string(page_no) page_cursor", "'more' next_cursor"
    pages_df = records_df.selectExpr(FEED, "page_no", *cursor_exprs).distinct()
    source = PagedSource(stage(pages_df, "pages"), stage(records_df, "records"))
    timestamp_exprs = [
        f"now() {name}" for name in ("occurred_at", "ingested_at", "processed_at")
    ]
    history_df = records_df.filter("pos < 49910").selectExpr(
        FEED, "event_id", "payload", *timestamp_exprs
    )
    warehouse.bronze.append(history_df)
    warehouse.ledger.append(history_df)
    writes.save_cursors(
        warehouse, spark.sql(f"SELECT 'shop' {FEED}, '499' saved_cursor"), FIXED_NOW
    )

    monkeypatch.setattr(joins, "MAX_FILTER_KEYS", filter_keys)
    sql_conf = {
        "autoBroadcastJoinThreshold": broadcast_limit,
        "maxMetadataStringLength": "999",
    }
    with scoped_settings(
        spark, {f"spark.sql.{name}": sql_conf[name] for name in sql_conf}
    ):
        assert collect_run_summary(run(source, warehouse)) == [(2, 90, 10, 0, "")]
    for table in (warehouse.bronze, warehouse.ledger):
        scan_ancestors = [
            nodes
            for plan in written_plans
            for nodes in get_scan_ancestors(plan, table.data.path)
        ]
        assert scan_ancestors and not any(
            "Exchange" in node for nodes in scan_ancestors for node in nodes
        )
        assert (
            table.read().count()
            == table.read().select("event_id").distinct().count()
            == 50_000
        )


def test_bronze_schema_violation_aborts_only_its_feed_when_validation_is_disabled(
    spark, warehouse
):
    pages = [
        [make_event("a")],
        [make_event("b"), make_event("timeless", time="soon")],
        [make_event("c")],
    ]
    result = run(
        make_paged_source(spark, shop=pages, other=[[make_event("x")]]),
        warehouse,
        validate=False,
    )
    assert collect_sorted_rows(result.outcome.aborts) == [
        (
            "shop",
            2,
            "schema",
            "schema: bronze needs a readable time and a payload for: timeless",
        )
    ]
    assert collect_column_values(warehouse.bronze.read()) == ["a", "x"]
    assert collect_column_values(warehouse.ledger.read()) == ["x"]
    assert collect_column_values(warehouse.checkpoints.read(), FEED) == ["other"]


def compute_expected_outcomes(pages, known_ids):
    """Yield the expected routing outcome for each record in a feed, given its ID's prior state."""
    state_by_id = dict.fromkeys(known_ids, "done")
    for page_no, page in enumerate(pages):
        for event_id, _, payload in page:
            prior_state = state_by_id.get(event_id or "")
            is_accepted = prior_state is None and bool(event_id) and payload != "{}"
            state_by_id[event_id or ""] = page_no if is_accepted else "done"
            yield (
                "landed"
                if is_accepted
                else "quarantined" if prior_state in (None, page_no) else "duplicate"
            )


def test_routing_matches_sequential_reference_implementation(spark, either_scale):
    rng = random.Random(8)
    ids = [None, "", *"abcdefg"]

    def make_random_page():
        sampled_ids = rng.choices(ids, k=rng.randrange(8))
        return [
            make_event(event_id, rng.choice([1, 1, None])) for event_id in sampled_ids
        ]

    feeds = {f"feed{i:03}": [make_random_page() for _ in range(4)] for i in range(200)}
    known_ids = {feed: rng.sample(ids[1:], rng.randrange(3)) for feed in feeds}
    ledger_rows = [(feed, event_id) for feed in feeds for event_id in known_ids[feed]]
    ledger_df = create_local_df(
        spark, ledger_rows, "pipeline_name STRING, event_id STRING"
    )
    records_df = make_paged_source(spark, **feeds).records
    routed_df = routing.route_records(
        records_df,
        routing.classify_records(
            records_df, routing.KnownIds(ledger_df), ValidationRules(FIXED_NOW)
        ),
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(routed_df, FEED, "page_no", "pos", "outcome")
    ] == [
        outcome
        for feed, pages in feeds.items()
        for outcome in compute_expected_outcomes(pages, known_ids[feed])
    ]


def test_hot_key_duplicates_are_pruned_before_single_record_shuffle(spark, at_scale):
    records_df = stage(make_paged_source(spark, shop=MIXED_PAGES).records, "records")
    known_ids = routing.KnownIds(records_df.select(FEED, "event_id"))
    plan = get_physical_plan(
        routing.classify_records(records_df, known_ids, ValidationRules(FIXED_NOW))
    )
    post_shuffle_plan, record_side, ledger_side = plan.split(
        "Exchange hashpartitioning"
    )
    assert "row_number(), 2, Partial" in record_side
    assert "Join" in post_shuffle_plan and "Join" not in record_side + ledger_side
    assert "payload" not in ledger_side
