"""Word tokenization and document identity helpers shared by all corpus operators.

A documents table has at least `doc_id` and `text`. Null text is treated as empty. Operators work
on narrow projections and join back to the text on `document_key`, so null and duplicate ids are
safe. Input columns are nested in one struct to avoid name collisions with intermediate columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.ordering import first_row_per_group
from feedlake.operators.sparse_joins import filter_likely_matches, anti_join_sparse
from feedlake.storage.scratch import stage

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"

KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"{NON_WHITESPACE}+"), 0)


def document_key() -> Column:
    """Build the non-null `key` column from the id and text hash. It sorts by id, nulls first."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash")).alias("key")


def null_safe(value: Column) -> Column:
    """Wrap `value` in a struct for use as a null-safe join key."""
    return F.struct(value.alias("value"))


def wrap_documents(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `extra_columns` alongside a `document` struct that holds the entire input row."""
    return documents.select(*extra_columns, F.struct("*").alias("document"))


def unwrap_documents(wrapped: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Flatten the `document` struct back into top-level columns.

    Where `new_text` is not null, it replaces `text`, and `n_chars` is updated if present.
    """
    if new_text is None:
        return wrapped.select("document.*")
    updated = F.col("document").withField("text", F.col("new_text"))
    schema = wrapped.schema["document"].dataType
    if "n_chars" in schema.names:
        updated = updated.withField(
            "n_chars", F.length("new_text").cast(schema["n_chars"].dataType)
        )
    document = F.when(F.col("new_text").isNull(), F.col("document")).otherwise(updated)
    return unwrap_documents(
        wrapped.withColumn("new_text", new_text).select(document.alias("document"))
    )


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `documents` with `excluded_keys`, which must be staged and unique on `key`."""
    return unwrap_documents(
        anti_join_sparse(
            wrap_documents(documents, document_key()), excluded_keys, "key"
        )
    )


def select_kept_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row per kept document. `keep_flags` has `key` and `kept` for every input row."""
    key_stats = keep_flags.groupBy("key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    excluded_keys = stage(key_stats.filter("NOT kept OR rows > 1"), "exceptions")
    unique_documents = exclude_documents(documents, excluded_keys)
    duplicate_keys = excluded_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_documents
    candidates = filter_likely_matches(
        wrap_documents(documents, document_key()), duplicate_keys, "key"
    )
    deduplicated = first_row_per_group(
        candidates, ["key"], [F.xxhash64(F.to_json("document"))]
    )
    return unique_documents.union(
        unwrap_documents(deduplicated.join(duplicate_keys, "key"))
    )
