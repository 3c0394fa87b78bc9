"""Ranks and running aggregates within groups of any size.

A window partitioned by the group alone sends a whole group to one task. Here the rows are instead
range-partitioned on (group, order) into equal-sized partitions. Each partition is processed
independently, and a small table of carry-over aggregates handles groups that span partitions.

Group columns must not be null, and the order must be total within a group.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.session import create_local_df
from feedlake.storage.scratch import stage, stage_sorted

SortOrder = Sequence[Column | str]

_BLOCK_ROWS = 65_536


def row_index_in_partition() -> Column:
    """Return a row's 0-based index in its partition: the low 33 bits of Spark's monotonic id."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order_by: SortOrder, n: int, name: str
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in column `name`.

    For small `n`, Spark applies a map-side group limit, so a skewed group shuffles only `n` rows
    per task. Larger limits use range-partitioned row numbering.
    """
    map_side_limit = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n < int(map_side_limit):
        row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
        ranked_df = df.withColumn(name, row_number)
    else:
        ranked_df = with_row_number(df, group, order_by, name)
    return ranked_df.filter(F.col(name) <= n).withColumn(name, F.col(name).cast("long"))


def first_row_per_group(
    df: DataFrame, group: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group, order_by, 1, "_place").drop("_place")


def _with_preceding_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order_by: SortOrder,
    value: Column,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate preceding rows in the same partition (`_local`) and in earlier ones (`_carry`)."""
    partitioned_df = df.repartitionByRange(*group, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned_df = stage(partitioned_df, "slices")
    frame = (Window.unboundedPreceding, -1)
    carry_window = Window.partitionBy(*group).orderBy("_slice").rowsBetween(*frame)
    local_window = (
        Window.partitionBy(*group, "_slice").orderBy(*order_by).rowsBetween(*frame)
    )
    # Only a partition's first group can start earlier, so this has at most one row per partition.
    carry_df = (
        partitioned_df.groupBy(*group, "_slice")
        .agg(agg_func(value).alias("_total"))
        .withColumn("_carry", agg_func(F.col("_total")).over(carry_window))
        .filter(F.col("_carry").isNotNull())
        .drop("_total")
    )
    return (
        partitioned_df.withColumn("_local", agg_func(value).over(local_window))
        .join(F.broadcast(carry_df), [*group, "_slice"], "left")
        .select(*df.columns, "_local", "_carry")
    )


def with_preceding_sum(
    df: DataFrame, group: Sequence[str], order_by: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add column `name`: the sum of `value` over the group's preceding rows, or 0 if none."""
    total = (F.coalesce("_local", F.lit(0)) + F.coalesce("_carry", F.lit(0))).alias(
        name
    )
    return _with_preceding_aggregates(df, group, order_by, value, F.sum).select(
        *df.columns, total
    )


def with_preceding_max(
    df: DataFrame, group: Sequence[str], order_by: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add column `name`: the maximum `value` over the group's preceding rows, or null if none."""
    maximum = F.greatest("_local", "_carry").alias(name)
    return _with_preceding_aggregates(df, group, order_by, value, F.max).select(
        *df.columns, maximum
    )


def with_row_number(
    df: DataFrame, group: Sequence[str], order_by: SortOrder, name: str
) -> DataFrame:
    """Add column `name`: a consecutive, 1-based row number within each group."""
    return with_preceding_sum(df, group, order_by, F.lit(1), name).withColumn(
        name, F.col(name) + 1
    )


def with_trailing_sum(
    df: DataFrame,
    group: Sequence[str],
    order_by: SortOrder,
    value: Column,
    lookback: int,
) -> DataFrame:
    """Add `trailing_sum` and `trailing_rows` over up to `lookback` rows preceding each row.

    Groups are split into blocks. The last rows of each block are replicated into the next one so
    that window frames are complete at block boundaries.
    """
    block_rows = max(_BLOCK_ROWS, lookback)
    current_block = F.expr(f"_place DIV {block_rows}")
    last_block = F.expr(f"(_place + {lookback}) DIV {block_rows}")
    window = (
        Window.partitionBy(*group, "_block")
        .orderBy("_place")
        .rowsBetween(-lookback, -1)
    )
    return (
        with_row_number(df, group, order_by, "_place")
        .withColumn("_block", F.explode(F.sequence(current_block, last_block)))
        .withColumn("trailing_sum", F.sum(value).over(window))
        .withColumn("trailing_rows", F.count("*").over(window))
        .filter(F.col("_block") == current_block)
        .drop("_place", "_block")
    )


def quantile_bucket(df: DataFrame, value: Column, num_buckets: int) -> Column:
    """Return the 0-based approximate quantile bucket of `value`. Equal values share a bucket."""
    quantiles = [i / num_buckets for i in range(1, num_buckets + 1)]
    (bounds,) = df.agg(F.percentile_approx(value, quantiles, 30 * num_buckets)).first()
    return F.size(
        F.filter(F.lit((bounds or [])[:-1]).cast("array<long>"), lambda x: value > x)
    )


def sort_with_row_number(df: DataFrame, order_by: SortOrder, name: str) -> DataFrame:
    """Sort `df` globally and add a 1-based row number in column `name`.

    The result stays sorted across its partitions, so files written from it keep the order. It
    takes one shuffle, and only one count per partition is collected to the driver.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": row_index_in_partition(),
    }
    sorted_df = stage_sorted(df.orderBy(*order_by).withColumns(position_cols))
    partition_sizes = dict(sorted(sorted_df.groupBy("_slice").count().collect()))
    offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=1), strict=False
    )
    offsets_df = create_local_df(df.sparkSession, offsets, "_slice INT, _start BIGINT")
    row_number = (F.col("_start") + F.col("_place")).alias(name)
    return sorted_df.join(F.broadcast(offsets_df), "_slice").select(
        *df.columns, row_number
    )
