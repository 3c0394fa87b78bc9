"""Queries that run the corpus operators with production settings on full snapshot tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.exact_duplicates import find_exact_duplicates
from feedlake.llm.line_chunks import find_repeated_chunks
from feedlake.llm.mixing import MixConfig, cyclic_weights, plan_mix
from feedlake.llm.near_duplicates import near_duplicates
from feedlake.llm.packing import pack_documents, explode_pieces
from feedlake.llm.quality_classifier import score_quality
from feedlake.llm.quality_rules import evaluate_documents
from feedlake.llm.secret_scan import ENTROPY, scan_secrets
from feedlake.llm.warc_reader import read_archives
from feedlake.llm.warc_writer import extract_page_id, write_archives
from feedlake.operators.joins import estimate_size_bytes
from feedlake.sources.snapshot import SNAPSHOT_CLOCK, Snapshot
from feedlake.storage.scratch import new_scratch_location

TRAINING_MIX = MixConfig(cyclic_weights(3, 1, 2), total_ratio=1.5, max_epochs=2)
MIN_QUALITY_SCORE = 0.7

# Spark's minimum scan split size. A table with fewer bytes per core leaves cores idle.
_MIN_SPLIT_BYTES = 4 << 20


def repartition_if_small(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition `df` by `key` across all cores if it is too small to use them otherwise."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < cores * _MIN_SPLIT_BYTES
    return df.repartition(cores, key) if is_small else df


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(Snapshot(spark, folder).table("documents"))


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file under $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    documents = Snapshot(spark, folder).table("documents")
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return explode_pieces(pack_documents(documents, default_tokenizer())).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, excluding a 25% split (`held_out`) from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    train_labels = Snapshot(spark, folder).table("labels").filter(~held_out)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scores = score_quality(_read_documents(spark, folder), train_labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def host_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and rule results, using its source as the host."""
    return evaluate_documents(_read_documents(spark, folder)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "host_failure_rate", "host_blocked"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read the records back."""
    archive_dir = new_scratch_location(spark, "archives").path
    write_archives(Snapshot(spark, folder).table("pages"), archive_dir, SNAPSHOT_CLOCK)
    record_type = F.when(F.col("error").isNull(), F.col("record_type"))
    return read_archives(spark, archive_dir).select(
        extract_page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        record_type.otherwise(F.raise_error(F.col("error"))).alias("record_type"),
        extract_page_id(F.col("refers_to")).alias("refers_to"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, 0.75 similarity threshold)."""
    return near_duplicates(_read_documents(spark, folder)).drop("key")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(_read_documents(spark, folder), TRAINING_MIX)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""

    def count_by_kind(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(entries, ",")

    pattern_spans = F.filter("spans", lambda span: span["kind"] != ENTROPY)
    return scan_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *map(count_by_kind, ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and which document is retained."""
    groups = find_exact_duplicates(_read_documents(spark, folder))
    return groups.withColumnRenamed("digest", "text_sha256").drop("key")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with previously seen line chunks removed."""
    return find_repeated_chunks(_read_documents(spark, folder)).select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        F.array_join("removed_lines", ",").alias("removed_lines"),
    )
