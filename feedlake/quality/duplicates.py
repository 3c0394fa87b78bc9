"""Duplicate key detection.

Key hashes are counted first as a prefilter. Only rows with a duplicate hash, plus a few false
positives, reach the exact aggregations, each of which aggregates partially before the shuffle. The
prefilter is not worth its cost, and is skipped, when the keys are small enough to broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.joins import can_broadcast
from feedlake.operators.sparse_joins import filter_likely_matches
from feedlake.schemas import FEED, PAGE_KEY
from feedlake.storage.scratch import stage


def _build_duplicate_prefilter(
    df: DataFrame, key_columns: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps every row whose key is duplicated in `df`, plus false positives."""
    if can_broadcast(df.select(*key_columns)):
        return lambda table: table
    key_hash = F.xxhash64(*key_columns).alias("_key_hash")
    duplicate_hashes = stage(
        df.groupBy(key_hash).count().filter("count > 1").drop("count"), "repeated"
    )

    def prefilter(table: DataFrame) -> DataFrame:
        return filter_likely_matches(
            table.select("*", key_hash), duplicate_hashes, "_key_hash"
        ).drop("_key_hash")

    return prefilter


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with `row_count` and `distinct_rows`, ignoring keys with any null.

    One distinct row means exact duplicates; more than one means conflicting rows.
    """
    non_null_df = df.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    )
    return (
        non_null_df.transform(_build_duplicate_prefilter(non_null_df, key_columns))
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*key_columns)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )


def find_duplicate_event_ids(records: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return ids delivered more than once, with delivery, feed, page and bronze row counts."""
    records_with_id = records.select("event_id", *PAGE_KEY).filter(
        "event_id IS NOT NULL"
    )
    prefilter = _build_duplicate_prefilter(records_with_id, ["event_id"])
    per_page = prefilter(records_with_id).groupBy("event_id", *PAGE_KEY).count()
    per_feed = per_page.groupBy("event_id", FEED).agg(
        F.sum("count").alias("deliveries"),
        F.count("*").alias("page_count"),
        F.max("count").alias("most_on_a_page"),
    )
    per_id = per_feed.groupBy("event_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("feed_count"),
        F.sum("page_count").alias("page_count"),
        F.max("most_on_a_page").alias("most_on_a_page"),
    )
    bronze_counts = (
        prefilter(bronze).groupBy("event_id").agg(F.count("*").alias("bronze_rows"))
    )
    duplicate_ids = per_id.filter("deliveries > 1")
    return duplicate_ids.join(bronze_counts, "event_id", "left").fillna(
        {"bronze_rows": 0}
    )
