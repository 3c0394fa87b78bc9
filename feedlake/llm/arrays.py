"""Array column expressions that scale near-linearly with array length."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def sequence_from_one(stop: Column) -> Column:
    """Return the integers from 1 to `stop` inclusive, or an empty array if `stop` is below 1."""
    return F.when(stop > 0, F.sequence(F.lit(1), stop)).otherwise(
        F.array().cast("array<int>")
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan in log2(n) passes, doubling the offset on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step - 1)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - offset), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        num_passes = F.ceil(F.log2(F.size(values) + 1)).cast("int")
        return F.aggregate(sequence_from_one(num_passes), values, scan_step)

    return let(numbers.cast("array<int>"), scan)


def running_sum(numbers: Column) -> Column:
    """Return the cumulative sum of an array."""
    return _prefix_scan(numbers, add)


def running_max(numbers: Column) -> Column:
    """Return the cumulative maximum of an array of non-negative numbers."""
    return _prefix_scan(numbers, F.greatest)
