"""Mix sources to target weights with word-level precision.

A source's word budget is split into full epochs and a remainder. Its documents are ordered by hash,
and a range-partitioned cumulative sum of their sizes locates the document where the remainder ends.
This gives one cutoff row per source, and each document's allocation is determined by comparing its
hash with the cutoff.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.documents import (
    NON_WHITESPACE,
    WHITESPACE,
    wrap_documents,
    null_safe,
    text_or_empty,
    unwrap_documents,
    words,
)
from feedlake.operators.joins import join_lookup, union_all
from feedlake.operators.ordering import with_preceding_sum, sort_with_row_number
from feedlake.storage.scratch import stage

# Adds a `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]


def cyclic_weights(*weights: float) -> Weights:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = sort_with_row_number(
            sources, [F.col("source").asc_nulls_last()], "place"
        )
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ordered.withColumn(
            "weight", F.get(F.lit([*map(float, weights)]), weight_index)
        )

    return assign_weights


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. Sources with weight 0 are excluded from the mix."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        source_keys = F.transform(F.lit([*weights]).cast("array<string>"), null_safe)
        weight_map = F.map_from_arrays(
            source_keys, F.lit([*map(float, weights.values())])
        )
        weight = F.try_element_at(weight_map, null_safe(F.col("source")))
        return sources.withColumn("weight", F.coalesce(weight, F.lit(float(default))))

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target `total_ratio` times the corpus word count, up to `max_epochs` per source."""

    weights: Weights
    total_ratio: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def _compute_target_size(sources: DataFrame, config: MixConfig) -> Column:
    """Compute each source's weighted word target, redistributing the excess from capped sources."""
    max_words = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = words_per_weight * weight > max_words
        corpus_words, capped_words, uncapped_weight, capped_count = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or capped_count <= prev_capped_count:
            return F.least(max_words, words_per_weight * weight)
        words_per_weight = (
            config.total_ratio * corpus_words - capped_words
        ) / uncapped_weight
        prev_capped_count = capped_count


def _source_and_rank_columns(config: MixConfig) -> list[Column]:
    """Return a document's source key and its deterministic pseudorandom rank in that source."""
    rank = F.xxhash64(F.lit(config.seed), "doc_id", text_or_empty())
    return [null_safe(F.col("source")).alias("group"), rank.alias("rank")]


def _compute_document_sizes(documents: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.size(words(text_or_empty())).cast("long").alias("size")
    return stage(
        documents.select("doc_id", *_source_and_rank_columns(config), word_count),
        "sizes",
    )


def _compute_source_budgets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Round each source's target and split it into full `epochs` and a `remainder` in words."""
    totals = sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = stage(
        config.weights(totals.withColumn("source", F.col("group.value"))), "sources"
    )
    return (
        sources.select(
            "group",
            "source_size",
            _compute_target_size(sources, config).alias("target"),
        )
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("epochs", F.expr("budget DIV greatest(source_size, 1)"))
        .withColumn("remainder", F.expr("budget - epochs * source_size"))
    )


def _compute_cutoffs(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return the budgets with the rank where each remainder ends and the words sampled there."""
    budgets = _compute_source_budgets(sizes, config)
    rank_sizes = sizes.groupBy("group", "rank").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")
    )
    cumulative_sizes = with_preceding_sum(
        rank_sizes, ["group"], ["rank"], F.col("size"), "before"
    )
    cutoffs = (
        join_lookup(
            cumulative_sizes, budgets.select("group", "remainder"), ["group"], ["rank"]
        )
        .filter("before <= remainder AND remainder < before + size")
        .selectExpr(
            "group", "rank AS cut_rank", "(remainder - before) DIV n AS cut_words"
        )
    )
    return stage(budgets.join(cutoffs, "group", "left"), "cuts")


def _with_allocations(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add each document's number of full `copies` and the `extra_words` of a partial copy."""
    extra_copy = F.when(F.col("rank") < F.col("cut_rank"), 1).otherwise(0)
    extra_words = F.when(
        F.col("rank") == F.col("cut_rank"), F.col("cut_words")
    ).otherwise(0)
    allocations = {"copies": F.col("epochs") + extra_copy, "extra_words": extra_words}
    return join_lookup(df, cutoffs, ["group"], ["rank"]).withColumns(allocations)


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` for each input row.

    Sizes are word counts of the full texts. `taken` includes repeats and sums to each source's
    rounded target. The result does not depend on how the input is partitioned.

    Null and empty texts have size 0 and contribute nothing. Null sources are grouped as one source,
    and a null doc_id is passed through. Duplicate rows are each counted; if the cutoff falls on
    them, the remaining words are split equally, rounded down. Other columns are ignored, and empty
    input returns no rows.
    """
    sizes = _compute_document_sizes(documents, config)
    return _with_allocations(sizes, _compute_cutoffs(sizes, config)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size + least(extra_words, size) AS taken",
        "group.value AS source",
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by `plan_mix`, with one row per sampled copy and all input columns.

    The document at a source's cutoff is truncated after its last sampled word. Each epoch is a
    separate scan, so copies of a document are not adjacent in the output.
    """
    text = F.col("document.text")
    wrapped = wrap_documents(
        documents.filter(F.col("text").rlike(NON_WHITESPACE)),
        *_source_and_rank_columns(config),
    )
    wrapped = _with_allocations(
        wrapped, _compute_cutoffs(_compute_document_sizes(documents, config), config)
    )
    epochs = [
        wrapped.withColumn("epoch", F.lit(epoch))
        for epoch in range(ceil(config.max_epochs))
    ]
    sampled = union_all(*epochs).filter(
        "epoch < copies OR epoch = copies AND extra_words > 0"
    )
    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(rf"\G{WHITESPACE}*+{NON_WHITESPACE}++"), 0
    )
    truncated_text = F.array_join(
        F.slice(words_with_whitespace, 1, F.col("extra_words").cast("int")), ""
    )
    return unwrap_documents(
        sampled, F.when(F.col("epoch") == F.col("copies"), truncated_text)
    )
