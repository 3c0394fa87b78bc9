"""Compact small files and resize buckets to match data volume, without changing any rows.

New files are swapped in atomically. Old files are retained; see `Store.superseded_folders`.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.joins import join_lookup
from feedlake.schemas import FEED
from feedlake.session import get_shuffle_partitions
from feedlake.storage.buckets import Buckets
from feedlake.storage.scratch import stage
from feedlake.storage.store import Store

TARGET_BYTES = 128 << 20


def get_daily_file_stats(bronze: Store) -> DataFrame:
    """Return the number of active `files` and their total `bytes` per `event_date`."""
    by_day = bronze.files().groupBy(F.col("slice").alias("event_date"))
    return stage(
        by_day.agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes")), "files"
    )


def compact_bronze(bronze: Store, target_bytes: int = TARGET_BYTES) -> list[str]:
    """Compact daily partitions that have too many files for their size, and return their dates.

    Compacted files compress better, so sizes are rechecked until no partition needs compaction.
    """
    compacted_dates = set()
    while True:
        fragmented = get_daily_file_stats(bronze).filter(
            F.col("files") > F.ceil(F.col("bytes") / target_bytes)
        )
        plan = fragmented.selectExpr(
            "event_date", f"greatest(bytes DIV {target_bytes}, 1) AS files"
        )
        if not (
            targets := dict(plan.selectExpr("string(event_date)", "files").collect())
        ):
            return sorted(compacted_dates)
        df = bronze.read(targets).withColumn(
            "event_date", F.expr(bronze.spec.slicing.derived_by)
        )
        num_partitions = max(
            sum(targets.values()), get_shuffle_partitions(bronze.spark)
        )
        df = join_lookup(df, plan, ["event_date"], spread_by=["event_id"])
        merged = df.repartition(
            num_partitions, "event_date", F.pmod(F.hash("event_id"), "files")
        )
        bronze.replace(merged, targets, rebalance=False)
        compacted_dates |= targets.keys()


def resize_buckets(store: Store, target_bytes: int = TARGET_BYTES) -> Buckets:
    """Resize ledger or quarantine buckets to about `target_bytes` and return the bucket config.

    Deleting one ID then rewrites about that much data, even for a skewed feed. The table is only
    rebucketed if a bucket exceeds twice the target. Skewed feeds never outnumber the buckets.
    """
    bucket_sizes = store.files().groupBy("slice").agg(F.sum("bytes").alias("bytes"))
    total_bytes, max_bytes = bucket_sizes.agg(F.sum("bytes"), F.max("bytes")).first()
    if (max_bytes or 0) > 2 * target_bytes:
        df = store.read()
        num_buckets = ceil(total_bytes / target_bytes)
        num_salts = F.ceil(F.count("*") * num_buckets / df.count()).alias("spread")
        skewed_feeds = (
            df.groupBy(F.hash(FEED).cast("string")).agg(num_salts).filter("spread > 1")
        )
        store.rebucket(Buckets(num_buckets, dict(skewed_feeds.collect())))
    return store.pointer().buckets
