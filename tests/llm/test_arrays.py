from itertools import accumulate

from pyspark.sql import functions as F

from feedlake.llm.arrays import running_sum
from feedlake.session import create_local_df


def test_running_sum_matches_accumulate(spark):
    arrays_df = create_local_df(
        spark, [([*range(1, end)],) for end in range(1, 41)], "numbers ARRAY<INT>"
    )
    for numbers, sums in arrays_df.select(
        "numbers", running_sum(F.col("numbers"))
    ).collect():
        assert sums == list(accumulate(numbers))
