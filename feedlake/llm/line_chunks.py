"""Deduplicate sequences of lines across the corpus using content-defined chunking.

A rolling hash is computed over each document's line hashes, and chunks end at its local minima. A
boundary depends only on the two lines on either side of it, so a shared sequence is split the same
way wherever it appears. Chunks have at least two lines, and three on average.

A short shared sequence may not contain a complete chunk, so passages are compared too: the shortest
spans that start or end at each line and exceed a word threshold. These cover every longer sequence
regardless of its context.

Only hashes are shuffled at first. Units (chunks or passages) with duplicate hashes are then
compared byte for byte, and only documents with removed lines are rebuilt.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import sequence_from_one, let, running_sum
from feedlake.llm.content_groups import join_groups
from feedlake.llm.documents import (
    wrap_documents,
    document_key,
    text_or_empty,
    unwrap_documents,
    words,
)
from feedlake.operators.sparse_joins import left_join_sparse, filter_likely_matches
from feedlake.storage.scratch import stage


def _fingerprint(content: Column) -> Column:
    return F.xxhash64(content)


def _rolling_hashes(hashes: Column) -> Column:
    """Compute a cyclic polynomial hash of each pair of adjacent line hashes."""

    def hash_pair(position: Column) -> Column:
        previous = F.get(hashes, position - 1)
        rotated = F.shiftleft(previous, 1).bitwiseOR(F.shiftrightunsigned(previous, 63))
        return rotated.bitwiseXOR(F.get(hashes, position))

    return F.transform(sequence_from_one(F.size(hashes) - 1), hash_pair)


def _local_minima(values: Column) -> Column:
    """Return the 1-based positions of the interior local minima, which are never adjacent."""

    def is_local_minimum(position: Column) -> Column:
        value = F.get(values, position - 1)
        return (value < F.get(values, position - 2)) & (
            value <= F.get(values, position)
        )

    return F.filter(sequence_from_one(F.size(values)), is_local_minimum)


def _span(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))


def chunk_spans(lines: Column) -> Column:
    """Return each chunk's 1-based `first` and `last` line. Every line is in exactly one chunk."""
    rolling_hashes = let(
        F.transform(lines, lambda line: F.xxhash64(line)), _rolling_hashes
    )

    def build_spans(ends: Column) -> Column:
        return F.transform(
            ends, lambda end, i: _span(F.nvl(F.get(ends, i - 1), F.lit(0)) + 1, end)
        )

    return let(
        F.array_append(let(rolling_hashes, _local_minima), F.size(lines)), build_spans
    )


def _passage_spans(word_counts: Column, threshold: int) -> Column:
    """Return the shortest spans of over `threshold` words that start or end at each non-blank line.

    Each span is returned once. `word_counts` holds the number of words in each line.
    """

    def build_spans(line_numbers: Column, prefix_sums: Column) -> Column:
        def count_words(first: Column, last: Column) -> Column:
            return F.get(prefix_sums, last) - F.get(prefix_sums, first - 1)

        def span_starting_at(first: Column) -> Column:
            lookahead = F.slice(prefix_sums, first + 1, threshold)
            within_threshold = F.filter(
                lookahead,
                lambda total: total - F.get(prefix_sums, first - 1) <= threshold,
            )
            return _span(first, first + F.size(within_threshold))

        def span_ending_at(last: Column) -> Column:
            window_size = F.least(last, F.lit(threshold))
            lookback = F.slice(prefix_sums, last - window_size + 1, window_size)
            within_threshold = F.filter(
                lookback, lambda total: F.get(prefix_sums, last) - total <= threshold
            )
            return _span(last - F.size(within_threshold), last)

        def to_line_span(span: Column) -> Column:
            return _span(
                F.get(line_numbers, span["first"] - 1),
                F.get(line_numbers, span["last"] - 1),
            )

        positions = sequence_from_one(F.size(line_numbers))
        forward_spans = F.filter(
            F.transform(positions, span_starting_at),
            lambda x: x["last"] <= F.size(line_numbers),
        )
        # A span that needs its last line to exceed the threshold is already a forward span.
        backward_spans = F.filter(
            F.transform(positions, span_ending_at),
            lambda x: count_words(x["first"], x["last"] - 1) > threshold,
        )
        return F.transform(F.concat(forward_spans, backward_spans), to_line_span)

    def bind_prefix_sums(line_numbers: Column) -> Column:
        prefix_sums = running_sum(F.filter(word_counts, lambda count: count > 0))
        return let(
            F.array_prepend(prefix_sums, 0),
            lambda bound: build_spans(line_numbers, bound),
        )

    non_blank_lines = F.filter(
        sequence_from_one(F.size(word_counts)),
        lambda line: F.get(word_counts, line - 1) > 0,
    )
    return let(non_blank_lines, bind_prefix_sums)


def _slice_by_span(values: Column, span: Column) -> Column:
    return F.slice(values, span["first"], span["last"] - span["first"] + 1)


def _extract_dedup_units(
    documents: DataFrame, min_bytes: int, passage_words: int | None
) -> DataFrame:
    """Return one row per chunk or passage that is eligible for deduplication."""
    lines = F.col("lines")

    def get_content(span: Column) -> Column:
        return F.array_join(_slice_by_span(lines, span), "\n")

    def build_spans(word_counts: Column) -> Column:
        def is_chunk_needed(chunk_counts: Column) -> Column:
            has_two_lines = F.size(F.array_remove(chunk_counts, 0)) > 1
            if passage_words is None:
                return has_two_lines
            # Passages already cover a long chunk, except for leading and trailing blank lines.
            is_long = (
                F.aggregate(chunk_counts, F.lit(0), lambda acc, count: acc + count)
                > passage_words
            )
            return has_two_lines & ~(
                is_long & (chunk_counts[0] > 0) & (F.element_at(chunk_counts, -1) > 0)
            )

        def is_eligible(span: Column) -> Column:
            has_min_bytes = F.octet_length(get_content(span)) >= min_bytes
            return (
                let(_slice_by_span(word_counts, span), is_chunk_needed) & has_min_bytes
            )

        chunks = F.filter(chunk_spans(lines), is_eligible)
        if passage_words is None:
            return chunks
        return F.concat(chunks, _passage_spans(word_counts, passage_words))

    word_counts = F.transform(lines, lambda line: F.size(words(line)))
    # Passages overlap, so their text is built row by row after the explode. Use explode_outer, as
    # Catalyst would otherwise recompute the spans to check that the array is non-empty.
    return (
        documents.select(document_key(), F.split(text_or_empty(), "\n").alias("lines"))
        .withColumn("spans", let(word_counts, build_spans))
        .select("key", "lines", F.explode_outer("spans").alias("span"))
        .filter(F.col("span").isNotNull())
        .select("key", "span.*", get_content(F.col("span")).alias("content"))
        .withColumn("digest", _fingerprint(F.col("content")))
    )


def _find_duplicate_lines(units: DataFrame) -> DataFrame:
    """Return the line numbers to remove from each document.

    A unit's lines are removed if it is byte-identical to an earlier, non-overlapping unit.
    """
    digests = stage(units.drop("content"), "digests")
    duplicate_digests = stage(
        digests.groupBy("digest").count().filter("count > 1"), "repeated"
    )
    candidates = stage(
        filter_likely_matches(digests, duplicate_digests, "digest"), "suspects"
    )

    position = F.struct("key", "first")
    groups = (
        filter_likely_matches(units, duplicate_digests, "digest")
        .groupBy("digest", "content")
        .agg(F.min(position).alias("original"))
    )
    follows_original = (F.col("key") != F.col("original.key")) | (
        F.col("first") - F.col("original.first") > F.col("last") - F.col("first")
    )
    line_numbers = F.array_distinct(
        F.flatten(F.collect_set(F.sequence("first", "last")))
    )
    return (
        join_groups(units, candidates, stage(groups, "groups"), ["key", "first"])
        .filter(follows_original)
        .groupBy("key")
        .agg(F.sort_array(line_numbers).alias("removed_lines"))
    )


def _compute_edits(
    documents: DataFrame, min_bytes: int, passage_words: int | None
) -> DataFrame:
    """Return the wrapped documents, with `removed_lines` and `new_text` for those that change."""
    removals = stage(
        _find_duplicate_lines(
            _extract_dedup_units(documents, min_bytes, passage_words)
        ),
        "removals",
    )

    def rebuild_text(lines: Column) -> Column:
        line_numbers = F.array_except(sequence_from_one(F.size(lines)), "removed_lines")
        return F.array_join(
            F.transform(line_numbers, lambda line: F.get(lines, line - 1)), "\n"
        )

    new_text = let(F.split("document.text", "\n"), rebuild_text)
    edits = left_join_sparse(wrap_documents(documents, document_key()), removals, "key")
    return edits.withColumn(
        "new_text", F.when(F.col("removed_lines").isNotNull(), new_text)
    )


def find_repeated_chunks(
    documents: DataFrame, min_bytes: int = 50, passage_words: int | None = 50
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text` and the 1-based `removed_lines` for each input row.

    The first occurrence of a chunk, by doc_id and then line number, is kept, so no content is lost
    from the corpus entirely. A chunk is eligible if it has at least `min_bytes` bytes and two
    non-blank lines. Any sequence of whole lines with more than `passage_words` words is also
    removed, from its first to its last non-blank line, if an identical sequence ends before it
    starts; pass None to disable this. In a shorter shared sequence, leading and trailing lines are
    kept if their chunk extends beyond the sequence.

    Null and empty texts are unchanged, and long texts are chunked without truncation. A text with
    all its lines removed becomes empty. A null doc_id sorts first. Duplicate rows are treated as one
    document and are not deduplicated against each other. Other columns are ignored, and empty input
    returns no rows.
    """
    return _compute_edits(documents, min_bytes, passage_words).select(
        "document.doc_id",
        F.coalesce("new_text", "document.text").alias("text"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias(
            "removed_lines"
        ),
    )


def remove_repeated_chunks(
    documents: DataFrame, min_bytes: int = 50, passage_words: int | None = 50
) -> DataFrame:
    """Return all rows and columns, with `text` from `find_repeated_chunks` and updated `n_chars`."""
    return unwrap_documents(
        _compute_edits(documents, min_bytes, passage_words), F.col("new_text")
    )
