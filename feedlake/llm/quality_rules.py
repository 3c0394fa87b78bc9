"""Rule-based quality filters for documents and their source hosts.

Document metrics are computed per row. Failures are then aggregated by host, and each host's failure
rate is shrunk towards a beta prior fitted to all hosts. A host is blocked only with sufficient
evidence, and blocking also drops its documents that passed the rules. No text is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import sequence_from_one, let
from feedlake.llm.documents import (
    NON_WHITESPACE,
    document_key,
    null_safe,
    text_or_empty,
    exclude_documents,
    words,
)
from feedlake.operators.joins import join_lookup
from feedlake.storage.scratch import stage

SYMBOLS = "[#*$%&|<>]"

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTHS = (2.0, 10_000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Document thresholds. A host must reach `min_host_ratio` times the mean host pass rate."""

    min_words: int = 50
    max_repeated_word_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 50
    min_host_ratio: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on host failure rates, given by its mean and effective sample size."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_counts: DataFrame) -> "BetaPrior":
        """Fit to host failure rates by the method of moments, correcting for sampling variance."""
        rate = F.col("host_failures") / F.col("host_documents")
        moments = F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("host_documents"))
        mean, variance, sampling_noise = host_counts.agg(*moments).first()
        min_strength, max_strength = _PRIOR_STRENGTHS
        if not variance or sampling_noise >= 1:
            return cls(mean or 0.0, max_strength)
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        return cls(
            mean,
            (
                min(max(1 / correlation - 1, min_strength), max_strength)
                if correlation > 0
                else max_strength
            ),
        )

    def shrunk_rate(self, n_failures: Column, n_documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failures + self.mean * self.strength) / (n_documents + self.strength)


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading 'www.', or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting makes duplicate trigrams adjacent."""
    n_trigrams = F.greatest(F.size(all_words) - 2, F.lit(0))
    shifted = [F.slice(all_words, start, n_trigrams) for start in (1, 2, 3)]
    trigram_type = "array<struct<a: string, b: string, c: string, place: int>>"
    trigrams = F.sort_array(
        F.arrays_zip(*shifted, sequence_from_one(n_trigrams)).cast(trigram_type)
    )

    def is_same_trigram(left: Column, right: Column) -> Column:
        return (
            (left["c"] == right["c"])
            & (left["b"] == right["b"])
            & (left["a"] == right["a"])
        )

    def find_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: is_same_trigram(x, F.get(ordered, i - 1))
            | is_same_trigram(x, F.get(ordered, i + 1)),
        )

    positions = F.transform(
        let(trigrams, find_duplicates), lambda x: F.sequence(x["place"], x["place"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _compute_word_metrics(all_words: Column) -> Column:
    return F.struct(
        F.size(all_words).cast("long").alias("n_words"),
        F.length(F.concat_ws("", all_words)).cast("long").alias("word_chars"),
        _count_repeated_words(all_words).cast("long").alias("n_repeat_words"),
    )


def _compute_line_metrics(lines: Column) -> Column:
    return F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines)))
        .cast("long")
        .alias("n_dup_lines"),
    )


def _checked(
    documents: DataFrame, host: Column, thresholds: QualityThresholds
) -> DataFrame:
    """Compute each document's quality metrics and list the rules it fails."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE))
    metrics = documents.select(
        document_key(),
        null_safe(host).alias("host"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(words(text), _compute_word_metrics).alias("words"),
        let(lines, _compute_line_metrics).alias("lines"),
    )
    metrics = stage(metrics, "measures").select(
        "key", "host", "n_symbols", "words.*", "lines.*"
    )

    def exceeds_percent(count_column: str, percent: int, total_column: str) -> Column:
        return 100 * F.col(count_column) > percent * F.col(total_column)

    failures = {
        "too_short": F.col("n_words") < thresholds.min_words,
        "repeated_words": exceeds_percent(
            "n_repeat_words", thresholds.max_repeated_word_percent, "n_words"
        ),
        "symbols": exceeds_percent(
            "n_symbols", thresholds.max_symbols_per_100_words, "n_words"
        ),
        "duplicate_lines": exceeds_percent(
            "n_dup_lines", thresholds.max_duplicate_line_percent, "n_lines"
        ),
    }
    failed_rules = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in failures.items()])
    )
    base_failed = failures["too_short"] | failures["repeated_words"]
    return metrics.withColumns(
        {"base_failed": base_failed, "failed_rules": failed_rules}
    )


def evaluate_documents(
    documents: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality metrics, host statistics and a `kept` flag for each input row.

    `base_failed` flags texts that are too short or have too many repeated words. A document is kept
    if `failed_rules` is empty and its host is not blocked. Use `extract_host` for URL columns.

    Null or empty text fails as too short, and long text is measured in full. Null hosts are grouped
    as one host. A value exactly at a threshold passes. Duplicate rows are each counted and get the
    same result, a null doc_id is preserved, other columns are ignored, and empty input returns
    no rows.
    """
    checked = _checked(
        documents, F.col(host) if isinstance(host, str) else host, thresholds
    )
    has_failures = F.size("failed_rules") > 0
    aggregates = F.count("*").alias("host_documents"), F.count_if(has_failures).alias(
        "host_failures"
    )
    host_counts = stage(checked.groupBy("host").agg(*aggregates), "hosts")

    prior = BetaPrior.fit(host_counts)
    rate = prior.shrunk_rate(F.col("host_failures"), F.col("host_documents"))
    is_blocked = 1 - rate < thresholds.min_host_ratio * (1 - prior.mean)
    host_status = host_counts.select(
        "host", rate.alias("host_failure_rate"), is_blocked.alias("host_blocked")
    )
    return join_lookup(checked, host_status, ["host"], ["key"]).withColumns(
        {
            "doc_id": F.col("key.doc_id"),
            "host": F.col("host.value"),
            "kept": ~has_failures & ~F.col("host_blocked"),
        }
    )


def drop_rejected(
    documents: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that `evaluate_documents` keeps, preserving all columns."""
    rejected = evaluate_documents(documents, host, thresholds).filter("NOT kept")
    return exclude_documents(
        documents, stage(rejected.select("key").distinct(), "rejected")
    )
