import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedlake.llm import line_chunks
from feedlake.llm.line_chunks import remove_repeated_chunks, find_repeated_chunks
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    generate_paragraphs,
    generate_text,
    words_of,
)

SHARED_TEXT = generate_paragraphs("shared", 30)
ROWS = [
    *[
        (
            n,
            f"{generate_paragraphs(n, n + 1)}\n{SHARED_TEXT}\n{generate_paragraphs(-n - 1, 2)}",
        )
        for n in range(8)
    ],
    *[(n, generate_paragraphs("copied", 5)) for n in (10, 11)],
    *[
        (n, f"{generate_paragraphs(n, 2)}\n{generate_text('footer', 50)}")
        for n in (20, 21)
    ],
    *[
        (
            n,
            f"{generate_paragraphs(n, 2)}\n{generate_text('passage', 51)}\n{generate_paragraphs(-n, 1)}",
        )
        for n in (30, 31)
    ],
    *[(n, "}\n}") for n in (40, 41)],
    *[(n, f"\n{generate_text('heading', 20)}\n") for n in (50, 51)],
    (60, f"{generate_paragraphs('twice', 20)}\n{generate_paragraphs('twice', 20)}"),
    (61, generate_paragraphs("copied", 5).upper()),
    *EDGE_CASE_DOCUMENTS,
]


def get_chunk_bounds(lines):
    hashes = [xxh64_intdigest(line.encode(), seed=42) for line in lines]
    rolling_hashes = [((a << 1 | a >> 63) ^ b) % 2**64 for a, b in pairwise(hashes)]
    signed = [value - (value >> 63 << 64) for value in rolling_hashes]
    boundaries = [
        i + 1
        for i in range(1, len(signed) - 1)
        if signed[i - 1] > signed[i] <= signed[i + 1]
    ]
    return pairwise([0, *boundaries, len(lines)])


def find_repeated_run_lines(lines, occurrences):
    """Return 1-based line numbers in repeated runs of over 50 words, updating `occurrences`."""
    removed_lines = set()
    for start, line in enumerate(lines):
        for source_lines, offset in occurrences[line]:
            candidate_lines = (
                source_lines[offset:start]
                if source_lines is lines
                else source_lines[offset:]
            )
            matches = [
                a == b for a, b in zip(lines[start:], candidate_lines, strict=False)
            ]
            match_range = range(start, start + [*matches, False].index(False))
            word_line_numbers = [i + 1 for i in match_range for _ in words_of(lines[i])]
            if len(word_line_numbers) > 50:
                removed_lines.update(
                    range(word_line_numbers[0], word_line_numbers[-1] + 1)
                )
        occurrences[line].append((lines, start))
    return removed_lines


def deduplicate_brute_force(rows=ROWS):
    seen = set()
    occurrences = defaultdict(list)
    results = {}
    for doc_id, text in sorted({row[:2] for row in rows}, key=lambda row: row[0] or 0):
        lines = (text or "").split("\n")
        removed_lines = find_repeated_run_lines(lines, occurrences)
        spans = [
            (a, b)
            for a, b in get_chunk_bounds(lines)
            if sum(map(bool, map(words_of, lines[a:b]))) > 1
        ]
        spans += [
            (i, i + 1) for i, line in enumerate(lines) if len(words_of(line)) > 50
        ]
        for start, end in spans:
            content = "\n".join(lines[start:end]).encode()
            if content in seen and len(content) >= 50:
                removed_lines.update(range(start + 1, end + 1))
            seen.add(content)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines, 1) if i not in removed_lines
        )
        results[doc_id, text] = (
            doc_id,
            text and deduped_text,
            tuple(sorted(removed_lines)),
        )
    return Counter(results[row[:2]] for row in rows)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_removed_lines_match_brute_force(spark, at_scale, monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(line_chunks, "_fingerprint", F.length)
    actual = find_repeated_chunks(documents(spark, ROWS)).collect()
    assert (
        Counter((doc_id, text, tuple(removed)) for doc_id, text, removed in actual)
        == deduplicate_brute_force()
    )


def test_removes_shared_runs_at_any_offset_and_preserves_other_lines(spark):
    rows = remove_repeated_chunks(documents(spark, ROWS)).collect()
    assert_columns_preserved(rows)
    assert len(rows) == len(ROWS)
    before = dict(row[:2] for row in ROWS)
    after = {row.doc_id: row.text for row in rows}
    changed_ids = {
        row.doc_id
        for row in rows
        if row[:2] not in {input_row[:2] for input_row in ROWS}
    }
    assert changed_ids == {1, 2, 3, 4, 5, 6, 7, 11, 31, 60}
    assert all(
        row.n_chars == len(row.text) for row in rows if row.doc_id in changed_ids
    )
    for doc_id in range(1, 8):
        removed_lines = set(before[doc_id].split("\n")) - set(after[doc_id].split("\n"))
        assert len(removed_lines) >= 20 and removed_lines <= set(
            SHARED_TEXT.split("\n")
        )
    assert after[11] == ""
    assert after[31] == f"{generate_paragraphs(31, 2)}\n{generate_paragraphs(-31, 1)}"


def test_removes_entire_multiline_passage_regardless_of_context(spark):
    layouts = [[51 // n] * (n - 1) + [51 // n + 51 % n] for n in range(2, 9)]
    layouts += [[50, 1], [1, 50], [30, 30, 2, 1], [2, 60, 3], [26, 0, 0, 25], [1] * 51]
    rows, expected = [], []
    for layout_no, word_counts in enumerate(layouts):
        passage = [
            generate_text((layout_no, line_no), num_words)
            for line_no, num_words in enumerate(word_counts)
        ]
        for copy_no, (prefix_len, suffix_len) in enumerate(
            [(1, 1), (0, 2), (2, 0), (3, 3), (0, 0)]
        ):
            unique_lines = [
                generate_text((layout_no, copy_no, line_no), 12)
                for line_no in range(prefix_len + suffix_len)
            ]
            text = "\n".join(
                unique_lines[:prefix_len] + passage + unique_lines[prefix_len:]
            )
            rows.append((len(rows), text))
            expected.append("\n".join(unique_lines) if copy_no else text)
    actual = find_repeated_chunks(documents(spark, rows)).sort("doc_id").collect()
    assert [row.text for row in actual] == expected


def test_overlapping_runs_match_brute_force(spark):
    rng = random.Random(1)
    line_pool = [
        "",
        " ",
        *[
            generate_text(num_words, num_words)
            for num_words in (1, 2, 9, 16, 25, 26, 49, 50, 51)
        ],
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(150)
    ]
    texts += [
        "\n".join([generate_text(("refrain", count), 10)] * count)
        for count in (7, 12, 20)
    ]
    rows = [*enumerate(texts), (None, "\n".join([generate_text("no id", 30)] * 4))]
    actual = find_repeated_chunks(documents(spark, rows)).collect()
    assert Counter(
        (doc_id, text, tuple(removed)) for doc_id, text, removed in actual
    ) == deduplicate_brute_force(rows)


def test_keeps_repeated_single_lines_when_passage_matching_is_disabled(spark):
    rows = [row for row in ROWS if row[0] in (30, 31)]
    actual = (
        find_repeated_chunks(documents(spark, rows), passage_words=None)
        .sort("doc_id")
        .collect()
    )
    assert [row[:2] for row in actual] == rows


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_chunks(documents(spark, [])).collect() == []
