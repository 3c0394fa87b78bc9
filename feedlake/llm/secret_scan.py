"""Detect credentials in text using regex patterns and Shannon entropy.

Runs of each character class are candidates. A sliding window tracks character counts over each
candidate, so entropy is updated incrementally from the incoming and outgoing characters.
The scan is a single projection that needs no shuffle and runs entirely in the JVM.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log2
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import sequence_from_one, let, running_max, running_sum
from feedlake.llm.documents import text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule whose capture `group` holds a secret of at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A run of `alphabet` is high-entropy if any `window` reaches `min_bits` per character."""

    alphabet: str
    window: int
    min_bits: float


# Assignments to credential keywords, cloud access key IDs, and long lowercase hex strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

ENTROPY = "entropy"

# Hex, base32 and base64. About 95% of random windows reach these thresholds.
CHARACTER_CLASSES = (
    CharacterClass(hexdigits, window=20, min_bits=3.0),
    CharacterClass(ascii_uppercase + digits, window=20, min_bits=3.5),
    CharacterClass(ascii_letters + digits + "+/_-", window=24, min_bits=4.0),
)

# High-entropy false positives, matched against the whole run: UUIDs and integrity hashes.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1-.{1,40}|256-.{1,64}|384-.{1,96}|512-.{1,128})$",
)

# Benign substrings that may be adjacent to a real key: placeholder words, alphabets and slugs.
BENIGN_PATTERNS = (
    r"(?i)(?<![a-z0-9])[a-z0-9]*?(example|sample|placeholder|dummy|changeme|x{6})[a-z0-9]*+",
    r"(?i)abcdefgh(ijklmnopqrstuvwxyz)?|01234567(89)?|12345678(90?)?",
    r"(?<![A-Za-z0-9])([A-Za-z][a-z]{2,}+[/_-]){3,}+([A-Za-z][a-z]++$)?",
)

# Fixed-point scale for sums of count * log2(count), to avoid accumulating rounding error.
_UNITS_PER_BIT = 1 << 32


def _increment_at(counts: Column, index: Column, delta: int) -> Column:
    updated = F.array(F.get(counts, index) + delta)
    return F.concat(
        F.slice(counts, 1, index), updated, F.slice(counts, index + 2, F.size(counts))
    )


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window entropy in bits, or null for text shorter than `window`."""
    terms = [
        round(count * log2(count or 1) * _UNITS_PER_BIT) for count in range(window + 1)
    ]
    deltas = F.lit([terms[count + 1] - terms[count] for count in range(window)])
    state_type = "struct<counts: array<int>, total: bigint, lowest: bigint>"
    # The window is initially filled with the padding symbol 0.
    initial = F.struct(
        F.lit([window] + [0] * len(alphabet)), F.lit(terms[window]), F.lit(None)
    )

    def find_min_total(symbols: Column) -> Column:
        def slide(state: Column, end: Column) -> Column:
            incoming = F.get(symbols, end - 1)
            outgoing = F.coalesce(F.get(symbols, end - 1 - window), F.lit(0))

            def update_state(counts: Column) -> Column:
                added, removed = (
                    F.get(deltas, F.get(counts, x)) for x in (incoming, outgoing)
                )
                total = state["total"] + added - removed
                min_total = F.least(state["lowest"], F.when(end >= window, total))
                return F.struct(
                    _increment_at(counts, incoming, 1).alias("counts"),
                    total.alias("total"),
                    min_total.alias("lowest"),
                )

            return let(_increment_at(state["counts"], outgoing, -1), update_state)

        return F.aggregate(
            sequence_from_one(F.size(symbols)), initial.cast(state_type), slide
        )["lowest"]

    symbols = F.transform(
        F.split(candidate, ""), lambda x: F.position(x, F.lit(alphabet))
    )
    return log2(window) - let(symbols, find_min_total) / (window * _UNITS_PER_BIT)


def _find_pattern_spans(
    text: Column,
    rule: SecretPattern,
    rank: int,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans matching `rule`. Offsets are running sums of match and gap lengths."""

    def build_span(match: Column) -> Column:
        end, secret = match["end"], match["secret"]
        is_long_enough = F.length(secret) >= rule.min_length
        span = F.struct(
            (end - F.length(match["match"])).alias("start"),
            F.lit(rank).alias("rank"),
            (-end).alias("longest_first"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        )
        return F.when(
            is_long_enough & predicate(secret) if predicate else is_long_enough, span
        )

    def locate_secrets(secrets: Column) -> Column:
        matches = (
            F.regexp_extract_all(text, F.lit(rule.pattern), 0)
            if rule.group
            else secrets
        )
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(secrets))
        ends = running_sum(
            F.zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        matches_type = "array<struct<end: int, match: string, secret: string>>"
        spans = F.transform(
            F.arrays_zip(ends, matches, secrets).cast(matches_type), build_span
        )
        return F.when(F.size(secrets) > 0, F.array_compact(spans)).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(rule.pattern), rule.group), locate_secrets
    )


def _find_high_entropy_spans(
    text: Column,
    charset: CharacterClass,
    allow_list: Sequence[str],
    benign_patterns: Sequence[str],
) -> Column:
    """Find high-entropy runs of `charset`, ignoring allow-listed runs and benign substrings."""
    char_pattern = f"[{re.escape(charset.alphabet)}]"
    rule = SecretPattern(
        ENTROPY, f"(?<!{char_pattern}){char_pattern}{{{charset.window},}}"
    )
    benign_regex = "|".join(f"(?:{pattern})" for pattern in benign_patterns)

    def is_high_entropy(segment: Column) -> Column:
        has_digit_and_letter = segment.rlike("[0-9]") & segment.rlike("[A-Za-z]")
        bits = F.when(
            has_digit_and_letter,
            peak_entropy(segment, charset.alphabet, charset.window),
        )
        return bits >= charset.min_bits

    def is_secret(candidate: Column) -> Column:
        is_allowed = F.lit(False)
        for pattern in allow_list:
            is_allowed |= candidate.rlike(pattern)
        segments = (
            F.split(candidate, benign_regex) if benign_regex else F.array(candidate)
        )
        return ~is_allowed & F.exists(segments, is_high_entropy)

    return _find_pattern_spans(text, rule, len(SECRET_PATTERNS), is_secret)


def _drop_nested_entropy_spans(spans: Column) -> Column:
    """Drop entropy spans contained in an earlier span. `spans` must be sorted."""

    def filter_spans(max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            prev_max_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return (span["kind"] != ENTROPY) | (span["end"] > prev_max_end)

        return F.filter(spans, should_keep)

    return let(running_max(spans["end"]), filter_spans)


def scan_secrets(
    documents: DataFrame,
    charsets: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    benign_patterns: Sequence[str] = BENIGN_PATTERNS,
) -> DataFrame:
    """Return `doc_id` and the secret `spans` (`kind`, `start`, `end`) for each input row.

    Offsets are zero-based code points, and `end` is exclusive. An assignment's span covers its name
    through its value. Spans are sorted by start, then in `SECRET_PATTERNS` order, with 'entropy'
    last. Entropy spans contained in another span are omitted. `allow_list` suppresses whole runs,
    while `benign_patterns` excludes only the matched characters; neither affects `SECRET_PATTERNS`
    matches. A run is reported in full if any remaining segment contains a letter, a digit and a
    window that reaches the entropy threshold of its character class.

    Null and empty texts have no spans, and long texts are not truncated. Rows are scanned
    independently, including duplicates, and a null doc_id is preserved. Other columns are ignored,
    and empty input returns no rows.
    """

    def find_spans(text: Column) -> Column:
        pattern_spans = [
            _find_pattern_spans(text, rule, rank)
            for rank, rule in enumerate(SECRET_PATTERNS)
        ]
        entropy_spans = [
            _find_high_entropy_spans(text, charset, allow_list, benign_patterns)
            for charset in charsets
        ]
        return let(
            F.sort_array(F.concat(*pattern_spans, *entropy_spans)),
            _drop_nested_entropy_spans,
        )

    def select_output_fields(span: Column) -> Column:
        return F.struct(*[span[name].alias(name) for name in ("kind", "start", "end")])

    spans = F.transform(let(text_or_empty(), find_spans), select_output_fields)
    return documents.select("doc_id", spans.alias("spans"))
