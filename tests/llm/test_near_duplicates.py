import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlake.llm import near_duplicates as module
from feedlake.llm.components import EDGE_SCHEMA, connected_components
from feedlake.llm.crowds import ISOLATED, prune_skewed_buckets
from feedlake.llm.minhash import MinHash
from feedlake.llm.near_duplicates import drop_near_duplicates, near_duplicates
from feedlake.llm.tiles import tiles
from feedlake.session import create_local_df, create_empty_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    generate_text,
    words_of,
)


def apply_random_edits(text, num_edits, seed):
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def window(start, end):
    return " ".join(generate_text("drift", 400).split()[start:end])


TEXTS = [
    *[
        apply_random_edits(generate_text("family", 120), seed % 7, seed)
        for seed in range(120)
    ],
    *[window(start, start + 100) for start in range(0, 200, 10)],
    *[f"{generate_text('template', 80)} {generate_text(n, 20)}" for n in range(30)],
    *[
        f"{generate_text('frame', 94)} {generate_text(('own', n), 5 + n)}"
        for n in range(40)
    ],
    *(window(320, 328), window(320, 327), window(350, 377), window(350, 371)),
    *(
        "Two Words",
        "two\n words ",
        "two words too",
        "É",
        "é",
        "a a a a a a a a",
        "a a a a a",
    ),
    apply_random_edits(EDGE_CASE_DOCUMENTS[5][1], 500, 1),
]
ROWS = [
    *enumerate(random.Random(1).sample(TEXTS, len(TEXTS))),
    (None, "two words"),
    *EDGE_CASE_DOCUMENTS,
]


def shingles(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


@pytest.fixture(scope="module")
def expected():
    shingle_sets = {row[:2]: shingles(row[1]) for row in ROWS}
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 4 * n >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    components = find_connected_components(shingle_sets, edges)
    min_ids = {
        row: min({i for i, _ in components[row]} - {None}, default=None)
        for row in shingle_sets
    }
    return {
        row: (row[0], len(shingle_sets[row]), min_ids[row], row[0] == min_ids[row])
        for row in shingle_sets
    }


def tiles_of_whole_buckets(members, *others, search=module._remaining_links):
    """Treat pivots as regular bucket members so the tiled search has to find every edge."""
    return search(
        members.union(members.withColumn("node", F.col("parent")).distinct()), *others
    )


@pytest.mark.parametrize(
    ("with_pivots", "max_strangers"), [(True, 4), (False, 4), (False, 999)]
)
def test_components_match_brute_force(
    spark, at_scale, monkeypatch, expected, with_pivots, max_strangers
):
    monkeypatch.setattr(module, "MAX_STRANGERS", max_strangers)
    monkeypatch.setattr(module, "BLOCK_SIGNATURES", 16)
    monkeypatch.setattr(module, "BLOCK_SHINGLES", 3000)
    if not with_pivots:
        monkeypatch.setattr(
            module, "_pivot_links", lambda *_: create_empty_df(spark, EDGE_SCHEMA)
        )
        monkeypatch.setattr(module, "_remaining_links", tiles_of_whole_buckets)
    actual = near_duplicates(documents(spark, ROWS)).collect()
    assert Counter(row[:4] for row in actual) == Counter(
        expected[row[:2]] for row in ROWS
    )


def test_keeps_one_row_per_component(spark, expected):
    deduplicated = drop_near_duplicates(documents(spark, ROWS)).collect()
    assert Counter(row[:2] for row in deduplicated) == Counter(
        row for row in expected if expected[row][3]
    )
    assert_columns_preserved(deduplicated)


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_are_unbiased_and_match_between_spark_and_numpy(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)

    def compute_signature(seed, numbers):
        return minhash.sketch([b"%d-%d" % (seed, number) for number in numbers])[2]

    pairs = [
        (compute_signature(seed, range(60)), compute_signature(seed, range(20, 80)))
        for seed in range(200)
    ]
    numpy_estimates = [minhash.estimates(left, right[None])[0] for left, right in pairs]
    df = create_local_df(spark, pairs, "one ARRAY<BIGINT>, other ARRAY<BIGINT>")
    spark_estimates = [
        x for (x,) in df.select(minhash.estimate(df.one, df.other)).collect()
    ]
    assert spark_estimates == pytest.approx(numpy_estimates)
    assert np.mean(numpy_estimates) == pytest.approx(0.5, abs=0.015)


@pytest.mark.parametrize("size", [4, 40, 400])
def test_pairs_at_similarity_threshold_become_candidates(size):
    minhash = MinHash()
    for seed in range(1000):
        words = [b"%d-%d" % (seed, number) for number in range(size + 4)]
        left = minhash.sketch(words)
        right = minhash.sketch(words[: -size // 4])
        assert (left[1] == right[1]).any()
        assert minhash.estimates(left[2], right[2][None]) >= minhash.least_estimate


def test_connected_components_on_long_paths_and_large_star_graphs(spark, at_scale):
    nodes = random.Random(1).sample(range(-2000, 2000), 1500)
    edges = [*pairwise(nodes[:400]), *pairwise(sorted(nodes[400:800])), (7, 7)]
    edges += [(max(nodes[800:1300]), node) for node in nodes[800:1300]]
    edges += list(zip(nodes[1300::2], nodes[1301::2], strict=True)) * 2
    components_df = connected_components(
        create_local_df(spark, edges, EDGE_SCHEMA).repartition(3), nodes_per_task=50
    )
    roots = {
        node: min(component)
        for node, component in find_connected_components([*nodes, 7], edges).items()
    }
    assert sorted(components_df.collect()) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_tiles_are_bounded_and_pair_largest_component_only_with_other_nodes(spark):
    rows = [(1, node, 0 if node < 500 else node, 1) for node in range(530)]
    rows += [(2, node, 0, 1) for node in range(500)]
    members_df = create_local_df(
        spark, rows, "group INT, node INT, component INT, weight INT"
    )
    tiles_df = tiles(members_df, members_df.select("node").distinct(), 20).agg(
        F.collect_set("node")
    )
    tile_nodes = [nodes for *_, nodes in tiles_df.collect()]
    covered_pairs = {
        pair for nodes in tile_nodes for pair in combinations(sorted(nodes), 2)
    }
    assert covered_pairs >= {
        (left, right) for right in range(500, 530) for left in range(right)
    }
    assert len(tile_nodes) <= 3 + 2 * 25 and max(map(len, tile_nodes)) < 60


def test_skewed_bucket_is_pruned_exactly_at_similarity_bounds(spark):
    # Each text has 12 common words plus the extra words counted here. Nodes 5 and 6 are already connected.
    extra_word_counts = {0: 1, 1: 2, 2: 3, 3: 4, 4: 5, 5: 3, 6: 3}
    rows = [
        (
            node,
            min(node, 5),
            12 + count,
            f"{generate_text('common', 12)} {generate_text(min(node, 5), count)}".encode(),
        )
        for node, count in extra_word_counts.items()
    ]
    nodes_df = create_local_df(
        spark, rows, "node BIGINT, component BIGINT, n_shingles BIGINT, text BINARY"
    )
    labels_df = nodes_df.drop("text")
    texts_df = nodes_df.select("node", "text")
    groups = F.when(F.col("node").isin(0, 4), F.lit(["crowd", "pair"])).otherwise(
        F.lit(["crowd"])
    )
    buckets_df = labels_df.withColumn("group", F.explode(groups))

    buckets_df, labels_df = prune_skewed_buckets(
        buckets_df, labels_df, texts_df, MinHash(shingle_words=1), max_strangers=1
    )
    components = {0: 0, 1: 1, 2: ISOLATED, 3: ISOLATED, 4: ISOLATED, 5: ISOLATED, 6: 5}
    assert dict(labels_df.select("node", "component").collect()) == components
    assert sorted(buckets_df.select("group", "node", "component").collect()) == [
        *[("crowd", node, components[node]) for node in (0, 1, 2, 3, 5, 6)],
        *[("pair", node, components[node]) for node in (0, 4)],
    ]
