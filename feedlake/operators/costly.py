"""Query planning helpers for columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.joins import can_broadcast


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Apply `df.where(condition)` without predicate pushdown, for conditions on parsed JSON.

    Catalyst pushes a filter below a projection by inlining the projected expression, which parses
    each document once per reference. A generator stays above the projection and avoids this.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(1))))).drop(
        "_kept"
    )


def repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input across all cores ahead of expensive per-row work.

    Spark sizes tasks by compressed bytes, so a few megabytes of JSON would be parsed by one task.
    A larger input has enough tasks already and is not shuffled.
    """
    if not can_broadcast(df):
        return df
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )
