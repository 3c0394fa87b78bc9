import random
import re
from collections import Counter
from math import log2

import pytest
from pyspark.sql import functions as F

from feedlake.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    peak_entropy,
    scan_secrets,
)
from feedlake.session import create_local_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents

# All credentials in this file are fake test data.
AWS_ACCESS_KEY_ID = "AKIA" + "Q7ZK3M9XW2V5T8RB"
HEX_SECRET = "3f9a1c7e5b2d8046fa3c9e71"
TOKEN = "q8Zr3LmX0vTk9BwYc2NfH7sJd4GpA6eU"

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def collect_secret_spans(spark, texts, **options):
    findings_df = scan_secrets(
        documents(spark, list(enumerate(texts))), **options
    ).sort("doc_id")
    return [[tuple(span) for span in row.spans] for row in findings_df.collect()]


def test_known_pattern_spans_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "apikey",
        "PassWd",
        "to\N{KELVIN SIGN}en",
        "=",
        ":",
        " ",
        "'",
        '"',
    ]
    parts += [
        "\n",
        "abcde",
        "\N{GRINNING FACE}",
        AWS_ACCESS_KEY_ID,
        AWS_ACCESS_KEY_ID[:-1],
        HEX_SECRET,
        HEX_SECRET[:-1],
        "secret=",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)]
    texts += [
        "token:token:abcdefg",
        f"token = '{HEX_SECRET}'",
        f"é token=abcdef {AWS_ACCESS_KEY_ID} " * 3000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    actual = [
        (row.doc_id, tuple(span for span in row.spans if span.kind != "entropy"))
        for row in scan_secrets(documents(spark, rows)).collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, find_expected_spans(text)) for doc_id, text, *_ in rows
    )


@pytest.mark.parametrize("chars", CHARACTER_CLASSES, ids=["hex", "base32", "base64"])
def test_incremental_entropy_matches_per_window_recomputation(spark, chars):
    def compute_entropy(window):
        return -sum(
            n / len(window) * log2(n / len(window)) for n in Counter(window).values()
        )

    rng = random.Random(2)
    alphabets = [chars.alphabet[-rng.randrange(1, 70) :] for _ in range(80)]
    texts = [
        ("".join(rng.choices(alphabet, k=n)),)
        for n, alphabet in enumerate(alphabets, 1)
    ]
    entropy_col = peak_entropy(F.col("text"), chars.alphabet, chars.window)
    for text, actual in (
        create_local_df(spark, texts, "text STRING")
        .select("text", entropy_col)
        .collect()
    ):
        windows = [
            text[end - chars.window : end] for end in range(chars.window, len(text) + 1)
        ]
        assert actual == pytest.approx(
            max(map(compute_entropy, windows), default=None), abs=1e-6
        )


def test_high_entropy_strings_of_each_character_class_are_reported_once(spark):
    padded = "z" * 300 + TOKEN + "z" * 300
    texts = [
        f"é {TOKEN}.",
        f"id_{HEX_SECRET.upper()}",
        f"ASIA{AWS_ACCESS_KEY_ID[4:]}",
        padded,
        HEX_SECRET,
        f"token={TOKEN}",
    ]
    assert collect_secret_spans(spark, texts) == [
        [("entropy", 2, 34)],
        [("entropy", 0, 27)],
        [("entropy", 0, 20)],
        [("entropy", 0, 632)],
        [("hex", 0, 24)],
        [("assign", 0, 38)],
    ]


def test_entropy_span_nested_in_another_finding_is_not_reported_again(spark):
    upper_hex = HEX_SECRET.upper()
    texts = [
        f"{upper_hex}_{TOKEN}",
        f"x_{upper_hex}_{upper_hex}_{upper_hex}",
        f"token={HEX_SECRET}.{TOKEN}",
    ]
    assert collect_secret_spans(spark, texts) == [
        [("entropy", 0, 57)],
        [("entropy", 0, 76)],
        [("assign", 0, 63), ("hex", 6, 30)],
    ]


def test_allow_list_suppresses_entropy_findings_but_not_known_patterns(spark):
    allowed_texts = [
        "7c9E6679-7425-40De-944b-e07fC1f90Ae7",
        f"sha256-{TOKEN}",
        f"{TOKEN}EXAMPLE",
        "why-quick-brown-foxes-jump-2024",
        "AbstractSingletonProxyFactoryBean",
        "A1" * 40,
        f"ours{TOKEN}",
    ]
    actual = collect_secret_spans(
        spark,
        [*allowed_texts, HEX_SECRET],
        allow_list=[*ALLOW_LIST, "^ours", HEX_SECRET],
    )
    assert actual == [*[[]] * len(allowed_texts), [("hex", 0, 24)]]


def test_benign_substring_does_not_suppress_adjacent_secret(spark):
    prefixes = [
        "stripe_live_key_",
        "com/api/keys/",
        "examples/",
        "12345678/",
        "one-" * 20_000,
    ]
    candidates = [
        *[prefix + TOKEN for prefix in prefixes],
        f"{TOKEN}/get/user/name/",
        f"{TOKEN}_sample",
    ]
    candidates.append(f"sha256-{'Z' * 43}/{TOKEN}")
    actual = collect_secret_spans(
        spark, [f"https://host.{candidate} z" for candidate in candidates]
    )
    assert actual == [
        [("entropy", 13, 13 + len(candidate))] for candidate in candidates
    ]


def test_benign_substrings_alone_produce_no_findings(spark):
    texts = [
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "2024/why-quick-brown-foxes-jump/v2/xxxxxxxx",
    ]
    assert collect_secret_spans(spark, [*texts, f"stripe_live_key_{TOKEN}EXAMPLE"]) == [
        [],
        [],
        [],
    ]


def test_empty_input(spark):
    assert collect_secret_spans(spark, []) == []
