import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedlake.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, assert_columns_preserved, documents

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n b",
    " a b",
    "\n\na b",
    "a b ",
    "A b",
    "a\xa0b",
    "a c",
]
ROWS = [
    *enumerate(WHITESPACE_VARIANTS),
    (None, "a b"),
    (50, "x" * 100_000),
    (51, "x" * 99_999 + "y"),
    *[(doc_id, "the same") for doc_id in range(100, 400)],
    *EDGE_CASE_DOCUMENTS,
]


def groups():
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (min(set(group) - {None}, default=None), group)
        for group in ids_by_text.values()
    ]


@pytest.mark.parametrize("digest", [sha256, F.length], ids=["sha256", "colliding"])
def test_duplicate_groups_match_brute_force_for_any_digest(spark, at_scale, digest):
    actual = find_exact_duplicates(documents(spark, ROWS), digest).collect()
    expected = [
        (doc_id, min_id, len(group), doc_id == min_id)
        for min_id, group in groups()
        for doc_id in group
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected)


def test_partially_aggregates_on_full_content_before_each_shuffle(spark, written_plans):
    find_exact_duplicates(documents(spark, ROWS))
    plan = re.sub(r"#\d+", "", written_plans[-1])
    assert re.findall(r"(\w+)\((?:keys=\[)?(digest.*?content)", plan) == [
        (operator, keys)
        for keys in ("digest, content", "digest, salt, content")
        for operator in ("HashAggregate", "hashpartitioning", "HashAggregate")
    ]


def test_keeps_one_row_per_duplicate_group(spark):
    deduped_rows = drop_exact_duplicates(documents(spark, ROWS)).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        min_id for min_id, _ in groups()
    )
    assert_columns_preserved(deduped_rows)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
