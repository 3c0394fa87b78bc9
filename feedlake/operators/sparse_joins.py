"""Join a wide table to a narrow lookup that matches few of its rows, without shuffling the rest.

A Bloom filter of the lookup keys is applied when the wide table is scanned. Its capacity is capped
at `FILTER_KEYS`, so additional keys send more false positives to the exact join. Once most rows
would pass, the filter is skipped, as it would cost a second scan and save little of the shuffle.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.bloom import BloomTable
from feedlake.operators.costly import filter_without_pushdown
from feedlake.operators.joins import can_broadcast, union_all, exclude_existing_keys
from feedlake.operators.ordering import SortOrder, first_row_per_group
from feedlake.storage.scratch import stage

# A Bloom filter sized for this many keys takes about 36 MB.
FILTER_KEYS = 16_000_000

# At this multiple of its capacity, a filter's false positive rate is about 50%.
_MAX_OVERLOAD = 5


def _split_by_likely_match(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `lookup_df` and rows whose key definitely is not."""
    if (key_count := lookup_df.count()) > _MAX_OVERLOAD * FILTER_KEYS:
        return df, df.limit(0)
    bloom = BloomTable.build(lookup_df.select(key), [key], min(key_count, FILTER_KEYS))
    probed_df = replace(bloom, blocks=F.broadcast(bloom.blocks)).probe(df, "_maybe")
    may_match = F.col("_maybe")
    return filter_without_pushdown(probed_df, may_match).drop(
        may_match
    ), filter_without_pushdown(probed_df, ~may_match).drop(may_match)


def filter_likely_matches(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is in the staged `lookup_df`, plus all rows of false-positive keys.

    If `df` is small enough to broadcast, it is not worth filtering and is returned unchanged.
    """
    return df if can_broadcast(df) else _split_by_likely_match(df, lookup_df, key)[0]


def left_join_sparse(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join `df` to the staged `lookup_df`, which must have unique keys."""
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, "left")
    candidates_df, unmatched_df = _split_by_likely_match(df, lookup_df, key)
    return union_all(candidates_df.join(lookup_df, key, "left"), unmatched_df)


def anti_join_sparse(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose key is not in the staged `lookup_df`."""
    joined_df = left_join_sparse(
        df, lookup_df.select(key, F.lit(True).alias("_listed")), key
    )
    return joined_df.filter("_listed IS NULL").select(*df.columns)


def deduplicate_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of `df` by `order_by` for each key that is not in `existing_df`.

    Key hashes are first counted across both inputs. A row whose hash occurs once is new and has no
    duplicates, so it is not shuffled. The remaining rows are compared on their full keys. The hash
    count is skipped when the keys of `df` are small enough to broadcast, as it would not pay off.
    """
    if can_broadcast(df.select(*keys)):
        return exclude_existing_keys(
            first_row_per_group(df, keys, order_by), existing_df, keys
        )
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    df = df.select("*", key_hash)
    existing_df = existing_df.select(*keys, key_hash)
    hashes = union_all(df.select("_key_hash"), existing_df.select("_key_hash"))
    duplicate_hashes = stage(
        hashes.groupBy("_key_hash").count().filter("count > 1").drop("count"), "shared"
    )
    candidates_df, unique_df = _split_by_likely_match(df, duplicate_hashes, "_key_hash")
    existing_keys = filter_likely_matches(existing_df, duplicate_hashes, "_key_hash")
    deduped_df = exclude_existing_keys(
        first_row_per_group(candidates_df, keys, order_by), existing_keys, keys
    )
    return union_all(deduped_df, unique_df).drop("_key_hash")
