"""Join helpers for skewed keys and for matching a small batch against a large table."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.bloom import BloomTable
from feedlake.session import get_shuffle_partitions
from feedlake.storage.scratch import stage

# A Bloom filter sized for this many keys takes about 110 MB.
MAX_FILTER_KEYS = 50_000_000
_MIN_SIZE_RATIO = 10

# Optional column that stores a table's precomputed `key_range`; null where unknown.
KEY_RANGE = "key_range"
_NUM_KEY_RANGES = 4096

# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Joins greatly inflate it."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """True if Spark sizes `rows` within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a `lookup_df` with one row per key.

    The lookup is broadcast if it is small enough. If neither side is, `df` is salted on the
    `spread_by` columns, and each lookup row is replicated only for the salts that occur with its
    key. This distributes a hot key across all tasks without replicating rare keys.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. A key with several rows in the lookup
    matches each of them, as in any join.
    """
    keys = list(keys)
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    if can_broadcast(df):
        return df.join(lookup_df, keys, how)
    num_salts = F.lit(_SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession))
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), num_salts))
    salted_lookup_df = salted_df.select(*keys, "_salt").distinct().join(lookup_df, keys)
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def key_range(keys: Sequence[str]) -> Column:
    """Hash a key into one of many equal ranges. Files sorted by it can be read range by range."""
    return F.pmod(F.hash(*sorted(keys)), F.lit(_NUM_KEY_RANGES))


def _bloom_filter_keys(
    table_df: DataFrame, batch_keys: DataFrame, key_count: int, ranges: range
) -> DataFrame:
    """Return the keys of `table_df` in `ranges` that pass a Bloom filter of `batch_keys`."""
    keys = batch_keys.columns
    bounds = (ranges.start, ranges.stop - 1)
    if KEY_RANGE in table_df.columns:
        table_df = table_df.filter(
            F.col(KEY_RANGE).between(*bounds) | F.col(KEY_RANGE).isNull()
        )
    in_ranges = key_range(keys).between(*bounds)
    bloom = BloomTable.build(
        batch_keys.filter(in_ranges), keys, min(key_count, MAX_FILTER_KEYS)
    )
    bloom = replace(bloom, blocks=F.broadcast(bloom.blocks))
    candidates_df = bloom.probe(
        table_df.filter(in_ranges).select(*keys), "_maybe"
    ).filter("_maybe")
    return stage(candidates_df.drop("_maybe"), "near-keys")


def prefilter_keys(
    table_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of `table_df` that may match `batch_df`, without shuffling the table.

    This avoids shuffling the full history on each load, but may return false positives. The batch's
    distinct keys are staged so that their actual size determines the strategy. They are broadcast
    to the table scan if small enough, and otherwise applied as successive Bloom filters of at most
    `MAX_FILTER_KEYS`, each covering a subset of key ranges. If the batch exceeds about a tenth of
    the table, all keys are returned. An approximate distinct count detects this up front, so the
    keys of such a batch are neither shuffled nor staged here.
    """
    stored_keys, batch_keys = table_df.select(*keys), batch_df.select(*keys)
    if can_broadcast(stored_keys):
        return stored_keys
    if not can_broadcast(batch_keys):
        if not (stored_count := stored_keys.count()):
            # The planner sizes an emptied table by its old files, and would shuffle the batch.
            return stored_keys.limit(0)
        (approx_key_count,) = batch_keys.agg(
            F.approx_count_distinct(F.xxhash64(*keys))
        ).first()
        if approx_key_count * _MIN_SIZE_RATIO > stored_count:
            return stored_keys
        batch_keys = stage(batch_keys.distinct(), "batch-keys")
    if can_broadcast(batch_keys):
        return stage(
            stored_keys.join(F.broadcast(batch_keys), list(keys), "left_semi"),
            "near-keys",
        )
    key_count = batch_keys.count()
    step = min(
        max(_NUM_KEY_RANGES * MAX_FILTER_KEYS // (key_count + 1), 1), _NUM_KEY_RANGES
    )
    passes = [range(start, start + step) for start in range(0, _NUM_KEY_RANGES, step)]
    return union_all(
        *[
            _bloom_filter_keys(table_df, batch_keys, key_count, ranges)
            for ranges in passes
        ]
    )


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing_df`, which must have unique keys.

    The outer join is deliberate: Catalyst would push an anti join below the upstream step that
    reduces key skew in `df`.
    """
    joined_df = df.join(
        existing_df.selectExpr(*keys, "true AS _present"), list(keys), "left"
    )
    return joined_df.filter("_present IS NULL").select(*df.columns)


def union_distinct_keys(key: str, *dfs: DataFrame) -> DataFrame:
    """Return the distinct values of column `key` across all DataFrames."""
    return union_all(*[df.select(key) for df in dfs]).distinct()


def left_join_all(
    base_df: DataFrame, keys: Sequence[str], *dfs: DataFrame
) -> DataFrame:
    """Left-join aggregates that each have one row per key, reusing the same partitioning."""
    return reduce(lambda acc, df: acc.join(df, list(keys), "left"), dfs, base_df)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def merge_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Full-outer-join DataFrames that have one value per key and column, in a single shuffle."""
    union_df = union_all(*dfs)
    agg_exprs = [
        F.max(column).alias(column) for column in union_df.columns if column not in keys
    ]
    return union_df.groupBy(*keys).agg(*agg_exprs)
