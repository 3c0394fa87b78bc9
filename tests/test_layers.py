"""Tests for the silver and gold layers and the transform job."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from feedlake.ingestion.backends import TableBackend
from feedlake.ingestion.options import RunOptions
from feedlake.ingestion.run import ingest
from feedlake.layers import gold, silver
from feedlake.layers.export import export_in_time_order
from feedlake.layers.transform import run_transform
from feedlake.session import run_concurrently
from feedlake.storage.scratch import stage
from feedlake.storage.warehouse import Warehouse
from tests.building import (
    FIXED_NOW,
    make_bronze_df,
    make_bronze_row,
    list_files,
    read_json_lines,
    july_timestamp,
    get_physical_plan,
    make_quarantine_df,
    refusal,
    collect_sorted_rows,
    make_paged_source,
    collect_column_values,
)


def test_transform_builds_silver_and_gold_and_passes_all_data_tests(spark, warehouse):
    warehouse.bronze.append(
        make_bronze_df(spark, make_bronze_row("a", 10), make_bronze_row("b", 20))
    )
    report = run_transform(warehouse)
    assert report.passed and report.results.count() == 12
    assert collect_column_values(spark.table("silver.stg_events"), "event_value") == [
        10,
        20,
    ]
    assert collect_sorted_rows(spark.table("gold.fct_daily_event_metrics")) == [
        (date(2026, 7, 1), 2, Decimal(30), 15.0)
    ]


def test_transform_reports_failed_data_tests_and_still_builds_gold(spark, warehouse):
    warehouse.bronze.append(make_bronze_df(spark, make_bronze_row("a", "n/a")))
    assert run_transform(warehouse).failed == [
        "fct_daily_event_metrics.total_value.not_null",
        "stg_events.event_value.not_null",
    ]
    assert collect_sorted_rows(warehouse.gold.read()) == [
        (date(2026, 7, 1), 1, None, None)
    ]


def test_silver_view_reflects_bronze_and_quarantine_changes(spark, warehouse):
    assert silver.publish_view(warehouse).isEmpty()
    rows = make_bronze_row("a"), make_bronze_row("b"), make_bronze_row("c", None)
    warehouse.bronze.append(make_bronze_df(spark, *rows))
    warehouse.quarantine.append(
        make_quarantine_df(spark, refusal("a", feed="any other"))
    )
    assert collect_column_values(spark.table("silver.stg_events")) == ["b"]
    warehouse.quarantine.delete_where(F.col("event_id") == "a")
    assert collect_column_values(spark.table("silver.stg_events")) == ["a", "b"]


def test_warehouses_sharing_catalog_names_read_their_own_views(spark, location):
    def publish_and_read(name):
        warehouse = Warehouse(spark, (location / name).path)
        for _ in range(3):
            warehouse.bronze.replace(make_bronze_df(spark, make_bronze_row(name)))
            assert collect_column_values(silver.publish_view(warehouse)) == [name]

    run_concurrently(spark, *[partial(publish_and_read, name) for name in "abc"])


def test_strict_silver_raises_only_for_unquarantined_non_numeric_values(spark):
    json_null_row = ("a", july_timestamp(1), '{"value": null}', july_timestamp(2))
    bronze_df = make_bronze_df(
        spark, json_null_row, make_bronze_row("b", "2.5"), make_bronze_row("c", True)
    )
    silver_df = silver.silver_rows(
        bronze_df, make_quarantine_df(spark, refusal("c")), strict=True
    )
    assert collect_column_values(silver_df, "event_value") == [None, Decimal("2.5")]
    with pytest.raises(Exception, match="the value of event c is not numeric"):
        silver.silver_rows(bronze_df, make_quarantine_df(spark), strict=True).collect()


def test_gold_prunes_payload_column_before_shuffle(spark, at_scale):
    bronze_df = stage(make_bronze_df(spark, make_bronze_row("a")), "bronze")
    quarantine_df = stage(make_quarantine_df(spark, refusal("b")), "quarantine")
    plan = get_physical_plan(
        gold.compute_daily_metrics(silver.silver_rows(bronze_df, quarantine_df))
    )
    post_shuffle_plan, _, _ = plan.partition("Exchange hashpartitioning(event_id")
    assert "LeftAnti" in post_shuffle_plan and "payload" not in post_shuffle_plan
    assert "ingested_at" not in plan and "Python" not in plan


def test_incremental_refresh_rewrites_or_deletes_only_affected_dates(spark, warehouse):
    initial_rows = [
        make_bronze_row(event_id, day=day, loaded=july_timestamp(5))
        for day, event_id in enumerate("abc", start=1)
    ]
    warehouse.bronze.append(make_bronze_df(spark, *initial_rows))
    gold.rebuild_gold(warehouse)
    initial_files = set(list_files(warehouse.gold.data))
    assert gold.refresh_gold(warehouse, since=july_timestamp(6)) == []

    warehouse.bronze.append(make_bronze_df(spark, make_bronze_row("late", day=2)))
    warehouse.quarantine.append(make_quarantine_df(spark, refusal("c")))
    for _ in range(2):
        assert gold.refresh_gold(warehouse, since=july_timestamp(6)) == [
            "2026-07-02",
            "2026-07-03",
        ]
        assert collect_sorted_rows(
            warehouse.gold.read(), "event_date", "event_count"
        ) == [
            (date(2026, 7, 1), 1),
            (date(2026, 7, 2), 2),
        ]
    rewritten_df = spark.read.parquet(
        *map(str, set(list_files(warehouse.gold.data)) - initial_files)
    )
    assert set(collect_column_values(rewritten_df, "event_date")) == {date(2026, 7, 2)}


def test_exported_files_are_in_event_time_order(spark, at_scale, location):
    rows = [make_bronze_row(f"e{i}", day=1 + i * 7 % 28) for i in range(60)]
    export_in_time_order(make_bronze_df(spark, *rows), location / "export")
    assert len(list_files(location)) > 1
    assert read_json_lines(location) == [
        {
            "event_id": event_id,
            "occurred_at": f"{occurred_at:%Y-%m-%dT%H:%M:%SZ}",
            "payload": payload,
        }
        for event_id, occurred_at, payload, _ in sorted(
            rows, key=lambda row: (row[1], row[0])
        )
    ]


def test_payloads_exceeding_parser_limits_are_ingested_and_reach_silver(
    spark, warehouse
):
    extra_fields = {
        "number": '"x":0.' + "1" * 1100,
        "key": f'"{"k" * 60_000}":1',
        "note": f'"note":"\\n{"n" * 20_000_001}"',
        "depth": '"x":' + "[" * 3000 + "]" * 3000,
        "value": '"value":1.' + "0" * 1100,
        "unclosed": '"x":' + "[" * 3000 + "]" * 2999,
    }
    page = [
        (name + space, "2026-07-14", f'{{{space}"value":1,{extra_field}}}')
        for name, extra_field in extra_fields.items()
        for space in ("", " ")
    ]
    source = make_paged_source(spark, shop=[page])
    source = replace(source, records=stage(source.records, "records"))
    ingest(source, TableBackend(warehouse), RunOptions(FIXED_NOW))
    assert collect_column_values(warehouse.quarantine.read()) == [
        "unclosed",
        "unclosed ",
    ]
    assert (
        collect_column_values(silver.publish_view(warehouse), "event_value") == [1] * 10
    )
