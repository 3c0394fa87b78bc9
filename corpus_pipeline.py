"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared
checkpoint directory and read back, so losing an executor never recomputes an earlier stage.

All stages process texts without truncation and return no rows for empty input. A null doc_id or
source is treated as a regular value. Extra columns of any name pass through all but the last stage.
"""

from pyspark.sql import DataFrame, SparkSession

from feedlake.llm.line_chunks import remove_repeated_chunks
from feedlake.llm.mixing import mix_sources
from feedlake.llm.near_duplicates import drop_near_duplicates
from feedlake.llm.packing import pack_documents, explode_pieces
from feedlake.llm.quality_rules import drop_rejected
from feedlake.llm.queries import TRAINING_MIX, default_tokenizer, repartition_if_small
from feedlake.sources.snapshot import Snapshot
from feedlake.storage.scratch import new_scratch_location, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail.

    Null and empty texts are dropped. Values exactly at a threshold pass, and duplicate rows get the
    same result.
    """
    return drop_rejected(repartition_if_small(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that also appear in an earlier document, ordered by doc_id.

    All rows are kept, even if no text remains. Identical rows are not deduplicated against each
    other.
    """
    return remove_repeated_chunks(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id in each near-duplicate cluster.

    Duplicate rows collapse to one. Null texts and texts with no words never match and are kept.
    """
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count.

    A text sampled twice produces two rows, and texts with no words are dropped. Duplicate rows are
    counted separately.
    """
    return mix_sources(docs, TRAINING_MIX)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences: one row per piece, with its position and token ids.

    Every row is packed, including duplicates. A null or empty text yields only the end token.
    """
    return explode_pieces(pack_documents(docs, default_tokenizer()))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    docs = Snapshot(spark, sf_dir).table("documents")
    for name, apply_stage in STAGES:
        output = new_scratch_location(spark, name)
        with scratch_scope(spark):
            docs = output.write_table(apply_stage(spark, docs, sf_dir))
    return docs
