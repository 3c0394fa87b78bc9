"""Test the skew-safe operators against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from feedlake.operators import chains, joins, ordering, sparse_joins
from feedlake.operators.bloom import BloomTable
from feedlake.operators.quantiles import compute_exact_percentiles
from feedlake.operators.spans import range_join
from feedlake.session import create_local_df, scoped_settings
from tests.building import (
    FIXED_NOW,
    get_physical_plan,
    collect_sorted_rows,
    collect_column_values,
)


@pytest.fixture
def groups():
    """Return values by group, with one skewed group large enough to span several partitions."""
    rng = random.Random(3)
    sizes = {"": 2, "a": 1, "hot": 300, "z": 40}
    return {
        name: [rng.randrange(-9, 99) for _ in range(size)]
        for name, size in sizes.items()
    }


@pytest.fixture
def grouped(spark, groups):
    rows = [
        (name, *entry) for name, values in groups.items() for entry in enumerate(values)
    ]
    random.Random(4).shuffle(rows)
    return create_local_df(spark, rows, "name STRING, place INT, value BIGINT")


def apply_to_preceding_rows(groups, agg_fn):
    return [
        (name, position, *agg_fn(values[:position]))
        for name, values in sorted(groups.items())
        for position in range(len(values))
    ]


def test_running_aggregates_span_partitions(at_scale, groups, grouped):
    window_args = ["name"], ["place"], F.col("value")
    summed_df = ordering.with_preceding_sum(grouped, *window_args, "total")
    result_df = ordering.with_preceding_max(summed_df, *window_args, "highest")
    expected = apply_to_preceding_rows(
        groups, lambda preceding: (sum(preceding), max(preceding, default=None))
    )
    assert collect_sorted_rows(result_df.drop("value")) == expected


def test_trailing_sums_span_blocks(at_scale, groups, grouped, monkeypatch):
    monkeypatch.setattr(ordering, "_BLOCK_ROWS", 16)
    result_df = ordering.with_trailing_sum(
        grouped, ["name"], ["place"], F.col("value"), 7
    )
    expected = apply_to_preceding_rows(
        groups, lambda preceding: (sum(preceding[-7:]), len(preceding[-7:]))
    )
    assert collect_sorted_rows(result_df.drop("value").fillna(0)) == expected


@pytest.mark.parametrize("count", [0, 2, 5000])
def test_top_n_per_group(at_scale, groups, grouped, count):
    result_df = ordering.top_n_per_group(grouped, ["name"], ["place"], count, "rank")
    ranks = apply_to_preceding_rows(groups, lambda preceding: [len(preceding) + 1])
    assert collect_sorted_rows(result_df.drop("value")) == [
        row for row in ranks if row[2] <= count
    ]


def test_row_numbers_are_consecutive_across_partitions(at_scale, grouped):
    result_df = ordering.sort_with_row_number(grouped, ["name", "place"], "number")
    assert [tuple(row) for row in result_df.collect()] == [
        (*row, row_number)
        for row_number, row in enumerate(collect_sorted_rows(grouped), start=1)
    ]


def test_exact_percentiles(at_scale, groups, grouped):
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    abs_values_df = grouped.withColumn("value", F.abs("value"))
    result_df = compute_exact_percentiles(abs_values_df, "name", "value", percentiles)
    sorted_groups = {name: sorted(map(abs, values)) for name, values in groups.items()}
    assert collect_sorted_rows(result_df) == [
        (
            name,
            *[
                values[math.ceil(len(values) * pct / 100) - 1]
                for pct in percentiles.values()
            ],
        )
        for name, values in sorted(sorted_groups.items())
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_scale, grouped, how):
    lookup_df = create_local_df(
        spark, [("hot", 1), ("", 2), ("unused", 3)], "name STRING, code INT"
    )
    result_df = joins.join_lookup(grouped, lookup_df, ["name"], ["place"], how)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        grouped.join(lookup_df, "name", how)
    )


def test_lookup_join_distributes_skewed_key_across_all_tasks(spark, at_scale, grouped):
    lookup_df = create_local_df(spark, [("hot",)], "name STRING")
    joined_df = joins.join_lookup(grouped, lookup_df, ["name"], ["place"])
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert len(partition_sizes) == 3
    assert max(partition_sizes.values()) < 200


@pytest.mark.parametrize("threshold", ["-1", "2000"])
def test_prefilter_prunes_large_table_without_shuffle(spark, threshold):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        candidates_df = joins.prefilter_keys(
            spark.range(50_000), spark.range(49_950, 50_050), ["id"]
        )
        assert "SortMergeJoin" not in get_physical_plan(candidates_df)
        candidate_ids = set(collect_column_values(candidates_df, "id"))
    assert candidate_ids >= set(range(49_950, 50_000))
    assert len(candidate_ids) < 300


def test_batch_exceeding_filter_limit_is_not_broadcast(spark, at_scale, monkeypatch):
    monkeypatch.setattr(joins, "MAX_FILTER_KEYS", 99)
    candidates_df = joins.prefilter_keys(spark.range(50_000), spark.range(100), ["id"])
    assert "Broadcast" not in get_physical_plan(candidates_df)


def test_prefilter_skips_staging_for_unselective_batch(spark, at_scale, written_plans):
    assert (
        joins.prefilter_keys(spark.range(5_000), spark.range(1_000), ["id"]).count()
        == 5_000
    )
    assert written_plans == []
    low_cardinality_df = spark.range(20_000).selectExpr("id % 5 AS id")
    assert (
        5
        <= joins.prefilter_keys(spark.range(5_000), low_cardinality_df, ["id"]).count()
        < 50
    )


def test_anti_join_with_empty_table_avoids_shuffle(spark, at_scale):
    empty_df = spark.range(5_000).filter("id < 0")
    batch_df = spark.range(100)
    new_df = joins.exclude_existing_keys(
        batch_df, joins.prefilter_keys(empty_df, batch_df, ["id"]), ["id"]
    )
    assert "Exchange" not in get_physical_plan(new_df)
    assert collect_column_values(new_df, "id") == list(range(100))


@pytest.mark.parametrize("filter_keys", [10_000, 150, 1])
def test_deduplication_is_exact_regardless_of_filter_saturation(
    spark, at_scale, monkeypatch, filter_keys
):
    monkeypatch.setattr(sparse_joins, "FILTER_KEYS", filter_keys)
    rng = random.Random(4)
    keys = [None, None, *[7] * 50, *rng.choices(range(2_000), k=1_500)]
    existing_keys = [None, *range(0, 2_000, 5)]
    batch_df = create_local_df(spark, enumerate(keys), "place INT, key INT")
    existing_df = create_local_df(spark, zip(existing_keys), "key INT")
    assert collect_sorted_rows(
        sparse_joins.deduplicate_new_rows(batch_df, existing_df, ["key"], ["place"])
    ) == sorted(
        (keys.index(key), key)
        for key in set(keys)
        if key is None or key not in existing_keys
    )


def test_saved_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, location
):
    keys_df = spark.range(40_000).selectExpr(
        "string(id % 2) AS feed", "string(id DIV 2) AS key"
    )
    BloomTable.build(keys_df.filter("feed = '0'"), keys_df.columns, 20_000).save(
        location
    )
    probed_df = BloomTable.load(location).probe(keys_df, "maybe")
    positive_counts = dict(probed_df.groupBy("feed").agg(F.count_if("maybe")).collect())
    assert positive_counts["0"] == 20_000
    assert positive_counts["1"] < 100


def test_range_join_matches_points_to_containing_intervals(spark, at_scale):
    rng = random.Random(5)
    offsets = [
        timedelta(seconds=seconds)
        for seconds in (-1, 0, 1e-6, 1, 16.777216, 900, 4e5, 3e9)
    ]
    timestamps = [
        FIXED_NOW + rng.choice(offsets) + rng.choice(offsets) for _ in range(80)
    ]
    points = [
        (rng.choice("ab"), n, timestamp) for n, timestamp in enumerate(timestamps)
    ]
    starts = [FIXED_NOW + rng.choice(offsets) for _ in range(40)]
    intervals = [
        (rng.choice("ab"), n, start, start + rng.choice(offsets))
        for n, start in enumerate(starts)
    ]
    joined_df = range_join(
        create_local_df(spark, points, "name STRING, point INT, moment TIMESTAMP"),
        create_local_df(
            spark, intervals, "name STRING, span INT, since TIMESTAMP, until TIMESTAMP"
        ),
        ["name"],
        *("moment", "since", "until"),
    )
    assert collect_sorted_rows(joined_df, "point", "span") == [
        (point_id, interval_id)
        for point_key, point_id, timestamp in points
        for interval_key, interval_id, start, end in intervals
        if point_key == interval_key and start <= timestamp <= end
    ]


def test_range_join_distributes_skewed_key_across_tasks(spark, at_scale):
    points = [
        ("hot", FIXED_NOW + timedelta(microseconds=offset)) for offset in range(300)
    ]
    intervals = [
        ("hot", interval_id, FIXED_NOW, FIXED_NOW + timedelta(hours=1))
        for interval_id in range(10)
    ]
    joined_df = range_join(
        create_local_df(spark, points, "name STRING, moment TIMESTAMP"),
        create_local_df(
            spark, intervals, "name STRING, span INT, since TIMESTAMP, until TIMESTAMP"
        ),
        ["name"],
        *("moment", "since", "until"),
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 3000
    assert len(partition_sizes) == 3
    assert max(partition_sizes.values()) < 2000


@pytest.fixture(scope="module")
def successors():
    """Return sequential, interleaved, reversed and random chains, with merges and cycles."""
    rng, graphs = random.Random(6), defaultdict(dict)
    graphs["in order"] = {node: node + 1 for node in range(65_500, 65_600)} | {
        65_600: None
    }
    graphs["interleaved"] = {node: node + 2 for node in range(20)} | {20: 7, 21: None}
    graphs["backwards"] = {node: node - 1 for node in range(-9, 10)} | {-10: 9}
    graphs["loops back"] = {0: 3, 1: 2, 2: 3, 3: 4, 4: 1}
    for name in map(str, range(30)):
        for node in range(12):
            next_node = node + 1 if node < 11 else None
            graphs[name][node] = rng.choice(
                [next_node] * 6 + [None, *rng.choices(range(12), k=3)]
            )
    return graphs


def trace_path(graph, start):
    path = [start]
    while graph[path[-1]] is not None and graph[path[-1]] not in path:
        path.append(graph[path[-1]])
    return path


@pytest.fixture
def links(spark, successors):
    rows = [
        (name, node, successor, f"stop {node}", node == min(graph))
        for name, graph in successors.items()
        for node, successor in graph.items()
    ]
    schema = (
        "chain STRING, node BIGINT, successor BIGINT, label STRING, is_head BOOLEAN"
    )
    return create_local_df(spark, rows, schema)


def test_find_chain_ends(either_scale, successors, links):
    expected = []
    for name, graph in sorted(successors.items()):
        for node in sorted(graph):
            *preceding, last_node = trace_path(graph, node)
            end = (
                (last_node, len(preceding), f"stop {last_node}")
                if graph[last_node] is None
                else (None,) * 3
            )
            expected.append((name, node, *end))
    assert collect_sorted_rows(chains.find_chain_ends(links)) == expected


def test_compute_distance_from_head(either_scale, successors, links):
    assert collect_sorted_rows(
        chains.compute_distance_from_head(links), "chain", "steps", "node"
    ) == [
        (name, *step)
        for name, graph in sorted(successors.items())
        for step in enumerate(trace_path(graph, min(graph)))
    ]


@pytest.mark.parametrize(
    ("filter_keys", "most_passed"), [(10_000, 1100), (200, 12_000), (1, 20_000)]
)
def test_sparse_join_is_exact_regardless_of_filter_saturation(
    spark, at_scale, monkeypatch, filter_keys, most_passed
):
    monkeypatch.setattr(sparse_joins, "FILTER_KEYS", filter_keys)
    df = spark.range(20_000)
    lookup_df = spark.range(0, 20_000, 20).withColumn("found", F.col("id"))
    assert (
        1000
        <= sparse_joins.filter_likely_matches(df, lookup_df, "id").count()
        <= most_passed
    )
    joined_rows = (
        sparse_joins.left_join_sparse(df, lookup_df, "id").sort("id").collect()
    )
    assert joined_rows == [(key, None if key % 20 else key) for key in range(20_000)]


def test_sparse_join_scans_once_when_filter_is_saturated(spark, at_scale, monkeypatch):
    monkeypatch.setattr(sparse_joins, "FILTER_KEYS", 1)
    joined_df = sparse_joins.left_join_sparse(
        spark.range(20_000), spark.range(1000), "id"
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Range (0, 20000") == 1
    assert "Broadcast" not in plan
