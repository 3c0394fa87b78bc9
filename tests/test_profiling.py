"""Approximate profiling results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedlake import definitions
from feedlake.profiling import overlap, queries, sketches
from feedlake.sources.snapshot import Snapshot
from tests.building import collect_sorted_rows
from tests.comparing import assert_matches_definition, run_sql


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_folder, test_data):
    return awkward_folder if request.param == "awkward" else str(test_data / "sf0.01")


def deliveries(snapshot_dir):
    table = run_sql(snapshot_dir, "SELECT pipeline_name, event_id FROM feed_records")
    return list(zip(*table.to_pydict().values(), strict=True))


def test_approx_distinct_ids(spark, folder):
    ids_by_group = defaultdict(list)
    for feed, event_id in deliveries(folder):
        if event_id is not None:
            ids_by_group[False, feed].append(event_id)
            ids_by_group[True, ""].append(event_id)
    actual = collect_sorted_rows(queries.approx_distinct_ids(spark, folder))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(ids)) for key, ids in ids_by_group.items()
    )
    for all_feeds, feed, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(ids_by_group[all_feeds, feed])), rel=0.05, abs=3
        )


def test_incremental_batches_merge_into_stored_sketches(spark, location):
    def make_batch_df(start):
        ids_df = spark.range(start, start + 60_000)
        return ids_df.selectExpr("'shop' AS pipeline_name", "string(id) AS event_id")

    sketch_store = sketches.DistinctIdSketches(location)
    assert collect_sorted_rows(sketch_store.estimates()) == [(True, "", 0, 0)]
    sketch_store.add(make_batch_df(0), "monday")
    sketch_store.add(make_batch_df(40_000), "tuesday")
    sketch_store.add(make_batch_df(40_000), "tuesday")
    overall = sketch_store.estimates().filter("all_feeds").first()
    assert (overall.deliveries, overall.distinct_ids) == (
        120_000,
        pytest.approx(100_000, rel=0.03),
    )


def assert_heavy_hitters(actual, exact_counts):
    total = exact_counts.total()
    heavy_hitters = {
        event_id for event_id, count in exact_counts.items() if count >= 0.002 * total
    }
    assert {row.event_id for row in actual} >= heavy_hitters
    for event_id, estimate, total_rows in actual:
        assert total_rows == total and exact_counts[event_id] >= 0.001 * total
        assert abs(estimate - exact_counts[event_id]) <= 0.001 * total


def test_approx_heavy_hitters(spark, folder):
    exact_counts = Counter(event_id or "" for _, event_id in deliveries(folder))
    assert_heavy_hitters(
        queries.approx_heavy_ids(spark, folder).collect(), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    event_id = F.when(id_col % 500 == 0, "just heavy").when(
        id_col % 1100 == 1, "just light"
    )
    records_df = spark.range(500_000).withColumn(
        "event_id", event_id.otherwise(id_col.cast("string"))
    )
    exact_counts = Counter(records_df.toArrow()["event_id"].to_pylist())
    assert_heavy_hitters(
        sketches.find_heavy_hitters(records_df).collect(), exact_counts
    )


def test_approx_daily_quantiles(spark, folder):
    values_by_day = defaultdict(list)
    for row in (
        run_sql(folder, definitions.build_statement("silver_events"))
        .drop_null()
        .to_pylist()
    ):
        values_by_day[row["occurred_at"].utctimetuple()[:3]].append(
            float(row["event_value"])
        )
    actual = collect_sorted_rows(queries.approx_value_quantiles(spark, folder))
    assert len(actual) == len(values_by_day)
    for day, count, *estimates in actual:
        values = sorted(values_by_day[day.timetuple()[:3]])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.95, 0.99], estimates, strict=True):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_tiled_feed_overlap_matches_sql_definition(spark, awkward_folder):
    ledger_df = Snapshot(spark, awkward_folder).table("processed_event_ids")
    overlap_df = overlap.shared_ids(ledger_df, feeds_per_tile=2)
    assert_matches_definition(overlap_df, "feed_overlap", awkward_folder)
