"""Skew-resistant exact deduplication, balanced even when one text makes up a third of all rows.

Duplicates are aggregated in three phases: within each task, across tasks that share a salt, and
across salts. Every phase groups by the full content as well as its digest, so hash collisions never
cause false matches. Texts with a unique digest are not shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.content_groups import join_groups
from feedlake.llm.documents import (
    WHITESPACE,
    document_key,
    select_kept_documents,
    text_or_empty,
)
from feedlake.operators.sparse_joins import filter_likely_matches
from feedlake.storage.scratch import stage

Digest = Callable[[Column], Column]

# For each text, a final-phase reducer gets one row per salt, and a salted reducer one per 64 tasks.
_NUM_SALTS = 64

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE = rf"{WHITESPACE}(?:{WHITESPACE}+|(?<!\x20))"


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return F.sha2(content, 256)


def _aggregate_by_content(df: DataFrame) -> DataFrame:
    """Aggregate to one row per distinct content.

    The per-task phase is the map-side partial aggregation of the first `groupBy`.
    """
    salt = F.pmod(F.spark_partition_id(), F.lit(_NUM_SALTS))
    return (
        df.withColumn("salt", salt)
        .groupBy("digest", "salt", "content")
        .agg(F.min("key.doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )


def find_exact_duplicates(documents: DataFrame, hash_fn: Digest = sha256) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `key` for each input row.

    Texts of any length are duplicates if they are identical after collapsing each run of ASCII
    whitespace to one space. The smallest doc_id in each group is kept. A weak `hash_fn` affects
    performance but not correctness.

    Null text is treated as empty. A null doc_id is kept only if its group has no other id.
    Duplicate rows are each counted and get the same `kept` flag. Other columns are ignored, and
    empty input returns no rows.
    """
    content = F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " ").alias(
        "content"
    )
    hashed = documents.select(document_key(), content).withColumn(
        "digest", hash_fn(F.col("content"))
    )
    digests = stage(hashed.drop("content"), "digests")
    duplicate_digests = stage(
        digests.groupBy("digest").count().filter("count > 1"), "repeated"
    )
    groups = stage(
        _aggregate_by_content(
            filter_likely_matches(hashed, duplicate_digests, "digest")
        ),
        "winners",
    )

    doc_id = F.col("key.doc_id")
    keep_id = F.coalesce("keep_id", doc_id)
    return join_groups(hashed, digests, groups, ["key"]).select(
        doc_id,
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        doc_id.eqNullSafe(keep_id).alias("kept"),
        "digest",
        "key",
    )


def drop_exact_duplicates(documents: DataFrame, hash_fn: Digest = sha256) -> DataFrame:
    """Keep one row per group found by `find_exact_duplicates`, preserving all columns."""
    return select_kept_documents(documents, find_exact_duplicates(documents, hash_fn))
