"""Maintenance jobs are idempotent and can be restarted after a partial failure."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.maintenance import bootstrap, checkpoints, compaction, ledger, queries
from feedlake.session import create_local_df
from feedlake.sources.checkpoint_files import parse_checkpoints
from feedlake.sources.snapshot import Snapshot
from feedlake.storage.warehouse import CHECKPOINTS, LEDGER, Warehouse
from tests.building import (
    FIXED_NOW,
    make_bronze_df,
    make_bronze_row,
    list_files,
    july_timestamp,
    read_active_rows,
    collect_sorted_rows,
    collect_column_values,
)


@pytest.fixture
def snapshot(spark, awkward_folder):
    return Snapshot(spark, awkward_folder)


def test_bootstrap_creates_tables_and_loads_each_key_once(spark, warehouse):
    rows = make_bronze_row("a", day=2), make_bronze_row("a"), make_bronze_row("b")
    seed_tables = {"raw_events": make_bronze_df(spark, *rows)}
    bootstrap.bootstrap(warehouse, {})
    assert spark.table("meta.feed_checkpoints").isEmpty()
    load = partial(bootstrap.bootstrap, warehouse, seed_tables)
    assert [warehouse.bronze.rows_gained_by(load) for _ in range(2)] == [2, 0]
    assert collect_column_values(spark.table("bronze.raw_events")) == ["a", "b"]


def test_checkpoint_restore_is_idempotent(snapshot):
    warehouse = snapshot.trial_warehouse(CHECKPOINTS)
    runs_df = snapshot.table("ingest_runs")
    merged_rows = collect_sorted_rows(
        checkpoints.restore_from_log(warehouse, runs_df).drop("merge_action")
    )
    checkpoints.restore_from_log(warehouse, runs_df)
    assert collect_sorted_rows(warehouse.checkpoints.read()) == merged_rows


def test_checkpoint_file_import_is_idempotent(spark, warehouse):
    body = '{"cursor": "p2", "processed_ids": ["a", "\\u0061", 7, "b"]}'
    parsed_files = parse_checkpoints(
        create_local_df(spark, [("shop", body)], schemas.CHECKPOINT_FILES)
    )
    for expected_inserts in (2, 0):
        report_df = checkpoints.import_files(warehouse, parsed_files, FIXED_NOW)
        assert collect_sorted_rows(report_df) == [
            ("shop", True, 2, expected_inserts, "p2", 2)
        ]


def test_archive_retry_keeps_each_row_exactly_once(snapshot, monkeypatch):
    def failing_delete(condition):
        raise ConnectionError("stopped before pruning")

    warehouse = snapshot.trial_warehouse(LEDGER)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse.ledger, "delete_where", failing_delete)
        ledger.archive_ids(warehouse, july_timestamp(5))
    ledger.archive_ids(warehouse, july_timestamp(5))

    retained_df = warehouse.ledger.read()
    archived_df = warehouse.store(ledger.ARCHIVE).read()
    assert not retained_df.isEmpty() and not archived_df.isEmpty()
    assert collect_sorted_rows(retained_df.union(archived_df)) == collect_sorted_rows(
        snapshot.table(LEDGER.name)
    )


def test_purge_preserves_other_feeds_and_rerun_is_noop(snapshot):
    warehouse = snapshot.trial_warehouse(CHECKPOINTS, LEDGER)
    stores = warehouse.checkpoints, warehouse.ledger
    ledger.purge_feeds(warehouse, "%hot")
    pointers = [store.pointer() for store in stores]
    for store in stores:
        expected_df = snapshot.table(store.spec.name).filter(
            "pipeline_name NOT IN ('hot', ' hot')"
        )
        assert collect_sorted_rows(store.read()) == collect_sorted_rows(expected_df)
    ledger.purge_feeds(warehouse, "%hot")
    assert [store.pointer() for store in stores] == pointers


def test_ledger_filter_has_no_false_negatives_and_few_false_positives(
    spark, at_scale, snapshot, awkward_folder
):
    ledger_keys = set(
        collect_sorted_rows(snapshot.table(LEDGER.name), *schemas.LEDGER_KEY)
    )
    source_keys = set(
        collect_sorted_rows(snapshot.source().records.fillna(""), *schemas.LEDGER_KEY)
    )
    probe_results = collect_sorted_rows(
        queries.ledger_membership_filter(spark, awkward_folder)
    )
    positive_keys = {
        (feed, event_id) for feed, event_id, maybe_known in probe_results if maybe_known
    }
    assert [row[:2] for row in probe_results] == sorted(source_keys)
    assert positive_keys >= source_keys & ledger_keys
    assert len(positive_keys - ledger_keys) <= 0.02 * len(source_keys - ledger_keys)


def test_buckets_resize_to_fit_data_and_deleted_rows_are_reclaimable(
    spark, warehouse, tmp_path
):
    feed_expr = "IF(id < 12000, 'hot', concat('test-', id % 40)) pipeline_name"
    processed_at_expr = "timestamp'2026-07-01 12:00:00Z' + make_interval(0, 0, 0, int(id % 3)) processed_at"
    warehouse.ledger.append(
        spark.range(24_000).selectExpr(
            feed_expr, "md5(string(id)) event_id", processed_at_expr
        )
    )
    buckets = compaction.resize_buckets(warehouse.ledger, target_bytes=100_000)
    assert 4 < buckets.count < 16 and list(buckets.spreads.values()) == [
        (buckets.count + 1) // 2
    ]

    reopened_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    store = reopened_warehouse.ledger
    assert store.pointer().buckets == buckets
    assert store.read_feeds(["hot", "test-7"]).count() == 12_300
    store.delete_where(F.expr("event_id = md5('0')"))
    assert 0 < store.read(store.pointer().slices).count() < 6000

    ledger.archive_ids(reopened_warehouse, july_timestamp(2))
    ledger.purge_feeds(reopened_warehouse, "test-1%")
    assert store.read().count() == 8000 + 29 * 200
    assert collect_sorted_rows(read_active_rows(store)) == collect_sorted_rows(
        store.read()
    )


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, warehouse, monkeypatch
):
    def failing_switch(pointer):
        raise ConnectionError("stopped before the switch")

    store = warehouse.bronze
    batches = [
        [make_bronze_row(f"{batch_id}-{n}", n) for n in range(500)]
        for batch_id in range(6)
    ]
    for batch in [*batches, [make_bronze_row("alone", day=2)]]:
        store.append(make_bronze_df(spark, *batch))
    original_df = store.read()
    target_bytes = sum(path.stat().st_size for path in list_files(store.data)) // 3
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(store, "_switch", failing_switch)
        compaction.compact_bronze(store, target_bytes)
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(original_df)

    assert compaction.compact_bronze(store, target_bytes) == ["2026-07-01"]
    assert compaction.compact_bronze(store, target_bytes) == []
    assert collect_column_values(compaction.get_daily_file_stats(store), "files") == [
        1,
        2,
    ]
    store.insert_absent(original_df)
    assert (
        collect_sorted_rows(store.read())
        == collect_sorted_rows(read_active_rows(store))
        == collect_sorted_rows(original_df)
    )


def test_trial_compaction_preserves_all_events(spark, snapshot, awkward_folder):
    daily_stats = queries.bronze_compaction(spark, awkward_folder).collect()
    payloads = collect_column_values(snapshot.table("raw_events"), "payload")
    assert sum(row.row_count for row in daily_stats) == len(payloads)
    assert sum(row.payload_bytes for row in daily_stats) == len(
        "".join(payloads).encode()
    )
    assert (
        {row.files_after for row in daily_stats}
        == {1}
        != {row.files_before for row in daily_stats}
    )
