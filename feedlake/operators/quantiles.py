"""Exact percentiles of large groups using a two-level histogram instead of a full sort."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_exact_percentiles(
    df: DataFrame, group: str, value: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one column per percentile for each group: the value at rank ceil(n * percent / 100).

    Values must be non-negative integers. They are first bucketed by their square root, then counted
    individually only in the buckets that contain a target rank. Window partition size is therefore
    on the order of the square root of the largest value, regardless of group size.
    """
    counts_df = (
        df.groupBy(group, value).count().withColumn("bucket", F.floor(F.sqrt(value)))
    )
    group_window = Window.partitionBy(group)
    buckets_df = counts_df.groupBy(group, "bucket").agg(
        F.sum("count").alias("in_bucket")
    )
    buckets_df = buckets_df.withColumns(
        {
            "before": F.sum("in_bucket").over(group_window.orderBy("bucket"))
            - F.col("in_bucket"),
            "in_group": F.sum("in_bucket").over(group_window),
        }
    )
    ranks = {
        name: f"(in_group * {percent} + 99) DIV 100"
        for name, percent in percentiles.items()
    }
    rank_conditions = [
        f"{rank} - before BETWEEN 1 AND in_bucket" for rank in ranks.values()
    ]
    target_buckets_df = buckets_df.filter(" OR ".join(rank_conditions))

    cumulative_count = F.sum("count").over(
        Window.partitionBy(group, "bucket").orderBy(value)
    )
    return (
        counts_df.join(target_buckets_df, [group, "bucket"])
        .withColumn("reached", F.col("before") + cumulative_count)
        .groupBy(group)
        .agg(
            *[
                F.min(F.when(F.expr(f"reached >= {rank}"), F.col(value))).alias(name)
                for name, rank in ranks.items()
            ]
        )
    )
