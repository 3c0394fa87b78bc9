"""Point-in-interval range join on timestamps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.joins import join_lookup

# Bins are 2**bits microseconds wide: about a second at minimum, and 16 times wider per level.
_MIN_BIN_BITS = 20
_BITS_PER_LEVEL = 4


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each point to the intervals with the same key where `start <= time_col <= end`.

    Joining on the key alone would compare every point of a hot key with each of its intervals.
    Instead, each interval is assigned to the one or two time bins of similar width that it
    overlaps, and each point probes one bin per width in use. There are at most a dozen widths.

    Many overlapping intervals can share a bin, so its points are salted across all tasks. This may
    scan `points` twice; stage it first if it is expensive to compute.
    """
    duration = F.greatest(
        F.unix_micros(end) - F.unix_micros(start), F.lit(1 << _MIN_BIN_BITS)
    )
    bin_bits = (F.ceil(F.log2(duration) / _BITS_PER_LEVEL) * _BITS_PER_LEVEL).cast(
        "int"
    )
    intervals = intervals.filter(F.col(start) <= F.col(end)).withColumn(
        "_bits", bin_bits
    )
    distinct_bits = [
        row["_bits"] for row in intervals.select("_bits").distinct().collect()
    ]

    def to_bin(column: str) -> Column:
        return F.expr(f"shiftright(unix_micros({column}), _bits)")

    binned_intervals = intervals.withColumn(
        "_bin", F.explode(F.sequence(to_bin(start), to_bin(end)))
    )
    binned_points = points.withColumn(
        "_bits", F.explode(F.lit(distinct_bits).cast("array<int>"))
    )
    binned_points = binned_points.withColumn("_bin", to_bin(time_col))
    return (
        join_lookup(
            binned_points, binned_intervals, [*keys, "_bits", "_bin"], points.columns
        )
        .filter(F.col(time_col).between(F.col(start), F.col(end)))
        .drop("_bits", "_bin")
    )
