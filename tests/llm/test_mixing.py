from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from feedlake.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    generate_text,
    words_of,
)

RECIPE = MixConfig(cyclic_weights(3, 1, 2), total_ratio=1.5, max_epochs=2)
DOC_COUNTS_BY_SOURCE = {
    "Z": 300,
    "a": 40,
    "b": 600,
    "￮": 500,
    "\N{GRINNING FACE}": 350,
    None: 90,
}
SOURCES = [
    source for source, count in DOC_COUNTS_BY_SOURCE.items() for _ in range(count)
]
ROWS = [
    *[
        (n, generate_text(n, 1 + n * 7 % 150), source)
        for n, source in enumerate(SOURCES)
    ],
    (8000, " ", "wordless"),
    *EDGE_CASE_DOCUMENTS,
]


def sum_by_key(pairs):
    totals = Counter()
    for key, amount in pairs:
        totals[key] += amount
    return totals


def compute_word_targets(sizes):
    sources = [*sorted(sizes.keys() - {None}), None]
    weights = dict(zip(sources, cycle([3, 1, 2]), strict=False))
    capped_targets = {}
    while True:
        word_budget = Fraction(3, 2) * sizes.total() - sum(capped_targets.values())
        targets = {
            source: word_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source for source in targets if targets[source] > 2 * sizes[source]
            ]
        ):
            return targets | capped_targets
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def test_each_source_meets_its_word_target(spark, at_scale):
    plan = plan_mix(documents(spark, ROWS), RECIPE).collect()
    sizes = sum_by_key((source, len(words_of(text))) for _, text, source in ROWS)
    expected = compute_word_targets(sizes)
    assert Counter(row[:2] for row in plan) == Counter(
        (i, len(words_of(t))) for i, t, _ in ROWS
    )
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(expected[row.source]))
        assert 0 <= row.taken <= 2 * row.size
    for source, sampled_words in sum_by_key(
        (row.source, row.taken) for row in plan
    ).items():
        assert abs(sampled_words - expected[source]) <= 0.5
    truncated_counts = Counter(
        row.source for row in plan if row.size and row.taken % row.size
    )
    assert max(truncated_counts.values()) == 1


def test_mix_matches_plan_regardless_of_partitioning(spark):
    df = documents(spark, ROWS)
    plan = plan_mix(df, RECIPE).collect()
    mix = mix_sources(df.coalesce(1), RECIPE).collect()
    word_counts = sum_by_key((row.doc_id, len(words_of(row.text))) for row in mix)
    assert word_counts == sum_by_key((row.doc_id, row.taken) for row in plan)
    texts = dict(row[:2] for row in ROWS[: len(SOURCES)])
    assert all(
        texts[row.doc_id].startswith(row.text) for row in mix if row.doc_id in texts
    )
    assert all(row.n_chars == len(row.text) for row in mix)
    assert_columns_preserved(mix)


def test_duplicate_rows_are_sampled_equally_and_unlisted_sources_are_excluded(spark):
    rows = [*[(1, generate_text(1, 10), "a")] * 4, (2, generate_text(2, 10), "b")]
    plan = plan_mix(
        documents(spark, rows), MixConfig(named_weights({"a": 1.0}))
    ).collect()
    assert sorted((row.doc_id, row.target, row.taken) for row in plan) == [
        *[(1, 50.0, 12)] * 4,
        (2, 0.0, 0),
    ]


def test_max_epochs_is_enforced_even_if_total_target_is_missed(spark):
    rows = [(1, generate_text(1, 10), "a"), (2, generate_text(2, 30), "b")]
    plan = plan_mix(
        documents(spark, rows), MixConfig(cyclic_weights(1), 9, max_epochs=1.5)
    ).collect()
    assert sorted(row.taken for row in plan) == [15, 45]


def test_empty_input(spark):
    assert plan_mix(documents(spark, []), RECIPE).collect() == []
