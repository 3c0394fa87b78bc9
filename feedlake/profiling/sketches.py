"""Estimate distinct id counts, heavy hitters and value quantiles with mergeable sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import null_to_empty
from feedlake.functions.times import utc_day
from feedlake.schemas import FEED
from feedlake.storage.locations import Location

# HyperLogLog with 2**14 registers has a standard error of 0.8 percent and uses at most 16 KiB.
_REGISTER_BITS = 14

# Global sketches are pre-merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


class DistinctIdSketches:
    """A store of HyperLogLog sketches of event ids, one per feed and load."""

    _SCHEMA = "pipeline_name STRING, deliveries BIGINT, sketch BINARY"

    def __init__(self, location: Location) -> None:
        self._location = location

    def add(self, records: DataFrame, load_name: str) -> None:
        """Write a sketch of each feed's non-null ids, unless the load was already added."""
        # Hash the ids first, because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(F.xxhash64("event_id"), _REGISTER_BITS).alias(
            "sketch"
        )
        per_feed = records.filter(F.col("event_id").isNotNull()).groupBy(FEED)
        sketches = per_feed.agg(F.count("*").alias("deliveries"), sketch)
        (self._location / f"load-{load_name}").write_once(lambda: sketches)

    def estimates(self) -> DataFrame:
        """Merge all loads into exact `deliveries` and estimated `distinct_ids`, per feed and overall."""
        merge_aggs = [
            F.sum("deliveries").alias("deliveries"),
            F.hll_union_agg("sketch").alias("sketch"),
        ]
        sketches = self._location.read_parquet(self._SCHEMA)
        per_feed = sketches.groupBy(FEED).agg(*merge_aggs)
        per_group = sketches.groupBy(F.pmod(F.hash(FEED), F.lit(_MERGE_GROUPS))).agg(
            *merge_aggs
        )
        return per_feed.unionByName(
            per_group.agg(*merge_aggs), allowMissingColumns=True
        ).select(
            F.col(FEED).isNull().alias("all_feeds"),
            null_to_empty(FEED).alias(FEED),
            F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
            F.hll_sketch_estimate("sketch").alias("distinct_ids"),
        )


def find_heavy_hitters(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every id found in at least `min_share` of the records, and none below half of that.

    A frequent-items sketch with `20 / min_share` counters has an error below `min_share / 4`, so
    the threshold is `0.75 * min_share`. Only sketches are shuffled, never ids.
    """
    num_counters = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    per_group = records.groupBy(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    ).agg(
        F.expr(
            f"approx_top_k_accumulate(coalesce(event_id, ''), {num_counters})"
        ).alias("sketch"),
        F.count("*").alias("group_rows"),
    )
    # Unlike a global aggregate, grouping by a constant produces no sketch for empty input.
    merged = per_group.groupBy(F.lit("all").alias("scope")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("group_rows").alias("total_rows"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows"
        )
        .filter(F.col("count") >= 0.75 * min_share * F.col("total_rows"))
        .selectExpr("item AS event_id", "count AS deliveries", "total_rows")
    )


def estimate_daily_quantiles(silver: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each day's p50, p95 and p99 with a relative rank error of at most `rank_error`."""
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    value = F.col("event_value").cast("double")
    estimates = F.percentile_approx(
        value, list(percentiles.values()), math.ceil(1 / rank_error)
    )
    per_day = silver.groupBy(utc_day("occurred_at").alias("event_date")).agg(
        F.count(value).alias("value_count"), estimates.alias("estimates")
    )
    quantiles = [
        F.col("estimates")[i].alias(name) for i, name in enumerate(percentiles)
    ]
    return per_day.filter("value_count > 0").select(
        "event_date", "value_count", *quantiles
    )
