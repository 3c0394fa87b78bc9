"""Tests for keyed tables: key uniqueness, atomic writes and catalog registration."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedlake.storage import scratch
from feedlake.storage.warehouse import BRONZE, QUARANTINE, Warehouse
from tests.building import (
    make_bronze_df,
    make_bronze_row,
    list_files,
    inserted,
    get_physical_plan,
    make_quarantine_df,
    refusal,
    collect_sorted_rows,
    get_shuffle_bytes,
    collect_column_values,
)


def test_insert_adds_new_keys_once_and_preserves_existing_rows(spark, warehouse):
    store = warehouse.bronze
    assert inserted(store, make_bronze_df(spark)) == 0
    assert inserted(store, make_bronze_df(spark, make_bronze_row("a", 1))) == 1
    batch_df = make_bronze_df(
        spark,
        make_bronze_row("a", 2),
        make_bronze_row("A", 4, day=2),
        make_bronze_row("A", 3),
    )
    assert inserted(store, batch_df, first_by=["occurred_at"]) == 1
    assert inserted(store, batch_df, first_by=["occurred_at"]) == 0
    assert collect_sorted_rows(store.read(), "event_id", "payload") == [
        ("A", '{"value": 3}'),
        ("a", '{"value": 1}'),
    ]


def test_finding_new_ids_does_not_shuffle_their_payloads(spark, warehouse, at_scale):
    # Synthetic events with payloads padded to 1 KiB.
    timestamp_exprs = "timestamp_seconds(id) occurred_at", "now() ingested_at"
    batch_df = spark.range(2_000).selectExpr(
        "string(id) event_id", "rpad(id, 1024, 'x') payload", *timestamp_exprs
    )
    warehouse.bronze.append(batch_df.filter("int(event_id) % 100 = 0"))
    new_df = warehouse.bronze.absent(
        batch_df.union(batch_df.filter("event_id LIKE '%01'")), ["occurred_at"]
    )
    new_ids = sorted(int(row.event_id) for row in new_df.collect())
    assert new_ids == [event_id for event_id in range(2_000) if event_id % 100]
    assert 0 < get_shuffle_bytes(new_df) < 2_000 * 1_024 / 5


def test_null_in_required_column_rejects_entire_batch(spark, warehouse):
    event_id, occurred_at, _, ingested_at = make_bronze_row("b")
    batch_df = make_bronze_df(
        spark, make_bronze_row("a"), (event_id, occurred_at, None, ingested_at)
    )
    with pytest.raises(Exception, match="null in required column raw_events.payload"):
        warehouse.bronze.insert_absent(batch_df.repartition(2))
    assert warehouse.bronze.read().isEmpty()


def test_insert_retry_does_not_commit_orphaned_task_files(spark, warehouse):
    batch_df = make_bronze_df(spark, make_bronze_row("a"))
    orphaned_task_path = (
        "_temporary/0/task_1_0000_m_000000/version=initial/event_day=2026-07-01"
    )
    (warehouse.bronze.data / orphaned_task_path).write_table(batch_df)
    warehouse.bronze.insert_absent(batch_df)
    assert collect_column_values(warehouse.bronze.read()) == ["a"]


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.bronze.append(make_bronze_df(spark, make_bronze_row("old")))
    error_expr = F.raise_error("disk full").cast("string")
    replacement_df = (
        make_bronze_df(spark, make_bronze_row("new"))
        .repartition(1)
        .withColumn("payload", error_expr)
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.bronze.replace(replacement_df)
    assert collect_column_values(warehouse.bronze.read()) == ["old"]


def test_reader_keeps_its_snapshot_after_replace(spark, warehouse):
    warehouse.bronze.append(make_bronze_df(spark, make_bronze_row("old")))
    snapshot_df = warehouse.bronze.read()
    warehouse.bronze.replace(make_bronze_df(spark, make_bronze_row("new")))
    assert (
        collect_column_values(snapshot_df),
        collect_column_values(warehouse.bronze.read()),
    ) == (["old"], ["new"])
    (superseded_folder,) = warehouse.bronze.superseded_folders()
    assert superseded_folder.endswith("version=initial")


def test_delete_rewrites_only_affected_partitions(spark, warehouse):
    store = warehouse.bronze
    rows = [
        make_bronze_row(event_id, day=int(event_id[0]))
        for event_id in ("1a", "1b", "2a", "3a")
    ]
    store.append(make_bronze_df(spark, *rows))
    files_before = set(list_files(store.data))
    store.delete_where(F.col("event_id").isin("1a", "2a"))
    (rewritten_file,) = set(list_files(store.data)) - files_before
    assert rewritten_file.parent.name == "event_day=2026-07-01"

    pointer = store.pointer()
    store.delete_where(F.col("event_id") == "1a")
    assert store.pointer() == pointer
    store.insert_absent(
        make_bronze_df(
            spark, make_bronze_row("2a", day=2), make_bronze_row("3b", day=3)
        )
    )
    assert collect_column_values(store.read()) == ["1b", "2a", "3a", "3b"]


def test_writes_to_seeded_table_leave_seed_files_unchanged(spark, location):
    seed = location / "seed"
    seed.write_table(
        make_bronze_df(spark, make_bronze_row("a"), make_bronze_row("b", day=2))
    )
    seed_files = list_files(seed)
    store = Warehouse(spark, location.path, seeds={BRONZE.name: seed.path}).bronze
    store.insert_absent(
        make_bronze_df(spark, make_bronze_row("a"), make_bronze_row("c"))
    )
    flagged_df = store.read_marking_additions("added")
    assert collect_sorted_rows(flagged_df, "event_id", "added") == [
        ("a", False),
        ("b", False),
        ("c", True),
    ]
    store.delete_where(F.col("event_id") == "a")
    assert collect_column_values(store.read()) == ["b", "c"]
    store.truncate()
    assert store.read().isEmpty()
    assert list_files(seed) == seed_files


def test_reading_by_day_or_feed_prunes_partitions(spark, warehouse):
    warehouse.bronze.append(
        make_bronze_df(spark, make_bronze_row("a"), make_bronze_row("b", day=2))
    )
    warehouse.quarantine.append(
        make_quarantine_df(spark, *[refusal(name, feed=name) for name in "abcdef"])
    )
    day_df = warehouse.bronze.read([date(2026, 7, 2)])
    feed_df = warehouse.quarantine.read_feeds(["c"])
    assert (collect_column_values(day_df), collect_column_values(feed_df)) == (
        ["b"],
        ["c"],
    )
    assert "PartitionFilters: [isnotnull(event_day" in get_physical_plan(day_df)
    assert "PartitionFilters: [isnotnull(feed_bucket" in get_physical_plan(feed_df)


def test_published_catalog_table_reflects_store_changes(spark, location):
    warehouse = Warehouse(spark, (location / "it's here").path, target="ci")
    warehouse.publish(QUARANTINE)
    assert {"ci_bronze", "ci_silver", "ci_gold", "ci_meta"} <= {
        namespace.name for namespace in spark.catalog.listDatabases()
    }
    assert spark.table("ci_bronze.quarantine_events").columns == QUARANTINE.columns
    warehouse.quarantine.append(
        make_quarantine_df(spark, *[refusal(name, feed=name) for name in "abc"])
    )
    warehouse.quarantine.delete_where(F.col("event_id") == "b")
    assert collect_column_values(spark.table("ci_bronze.quarantine_events")) == [
        "a",
        "c",
    ]


def test_target_must_be_valid_identifier(spark, location):
    with pytest.raises(ValueError, match="identifier"):
        Warehouse(spark, location.path, target="../prod")


def test_scratch_scope_uses_shared_folder_and_cleans_up_only_its_own_data(spark):
    staged_df = scratch.stage(spark.range(3), "kept")
    with scratch.scratch_scope(spark):
        scoped_location = scratch.new_scratch_location(spark, "passing").make_folder()
    assert scoped_location.path.startswith(scratch.get_shared_folder(spark))
    assert not scoped_location.exists()
    assert staged_df.count() == 3


def test_shared_folder_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
