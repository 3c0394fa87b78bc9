from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlake.llm.quality_rules import (
    BetaPrior,
    drop_rejected,
    extract_host,
    evaluate_documents,
)
from feedlake.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    generate_text,
    words_of,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_brute_force(spark, at_scale):
    repeated_passage = generate_text("half", 15)
    texts = [
        "a b",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b c A b c",
        "ab c d a bc d",
        "#1 <b>\n#1 <b>\n\n\n \n \n#1 <b>\r\n#1 <b>",
        generate_text(1, 49),
        generate_text(1, 50),
        f"{repeated_passage} {generate_text(2, 30)} {repeated_passage}",
        f"{repeated_passage} {generate_text(2, 29)} {repeated_passage}",
        f"{generate_text(3, 30_000)} " * 2,
    ]
    rows = [
        *[(doc_id, text, "odd") for doc_id, text in enumerate(texts)],
        *EDGE_CASE_DOCUMENTS,
    ]
    actual = (
        evaluate_documents(documents(spark, rows))
        .select("doc_id", *METRIC_COLUMNS, "kept")
        .collect()
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        (i, *compute_expected_metrics(t)) for i, t, *_ in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)
    assert {row.doc_id for row in actual if row.kept} == {
        8,
        9,
        9006,
        9008,
        9009,
        None,
        -5,
    }


def test_host_is_blocked_only_with_sufficient_evidence(spark, either_scale):
    counts_by_host = {"farm": (38, 2), "new": (2, 1), None: (30, 1)}
    counts_by_host |= {f"site{i}": (i % 4, 20) for i in range(30)}
    rows = [
        (text, host)
        for host, (n_failing, n_passing) in counts_by_host.items()
        for text in ["buy now"] * n_failing
        + [generate_text((host, n), 60) for n in range(n_passing)]
    ]
    accepted_rows = drop_rejected(
        documents(spark, [(n, *row) for n, row in enumerate(rows)])
    ).collect()
    expected = {
        host: n_passing
        for host, (_, n_passing) in counts_by_host.items()
        if host not in ("farm", None)
    }
    assert Counter(row.source for row in accepted_rows) == expected
    assert_columns_preserved(accepted_rows)


def test_symbol_and_duplicate_line_rules_fail_above_thresholds(spark):
    body = generate_text("body", 99)
    texts = [
        f"{body} {'#' * 25}",
        f"{body} {'#' * 26}",
        f"{body}\nz\nz\nz",
        f"z\n{body}\nz\nz\nz",
    ]
    actual = (
        evaluate_documents(documents(spark, list(enumerate(texts))))
        .sort("doc_id")
        .collect()
    )
    assert [row.failed_rules for row in actual] == [
        [],
        ["symbols"],
        [],
        ["duplicate_lines"],
    ]
    assert [row.kept for row in actual] == [True, False, True, False]


def test_beta_prior_matches_moments_of_host_failure_rates(spark):
    def fit_prior(*host_counts):
        return BetaPrior.fit(
            create_local_df(
                spark, host_counts, "host_failures LONG, host_documents LONG"
            )
        )

    prior = fit_prior((10, 100), (20, 100), (30, 100))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 0.99 / 0.0525 - 1))
    assert fit_prior((0, 1), (1, 1)) == fit_prior((5, 10)) == BetaPrior(0.5, 10_000)


def test_extracts_host_from_url(spark):
    urls_df = create_local_df(
        spark, zip(["https://WWW.Example.org:80/a", "no url", None]), "url STRING"
    )
    assert urls_df.select(extract_host(F.col("url"))).collect() == [
        ("example.org",),
        (None,),
        (None,),
    ]


def test_empty_input(spark):
    assert evaluate_documents(documents(spark, [])).collect() == []
