"""Not-null and uniqueness column tests, evaluated in a single table scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _result_struct(column_name: str, test_name: str, failures: Column) -> Column:
    return F.struct(
        F.lit(column_name).alias("column_name"),
        F.lit(test_name).alias("test_name"),
        F.coalesce(failures, F.lit(0)).alias("failures"),
    )


def run_column_tests(
    df: DataFrame, model_name: str, unique: str, not_null: Sequence[str]
) -> DataFrame:
    """Test a model's columns and return one row per test, with `failures` and `passed`.

    A not-null test counts the rows with a null. The unique test counts the non-null values that
    occur more than once.
    """
    null_counts = [
        F.count_if(F.col(column).isNull()).alias(f"null_{column}")
        for column in not_null
    ]
    per_value = df.groupBy(F.col(unique).alias("value")).agg(
        F.count("*").alias("rows"), *null_counts
    )
    duplicate_count = F.count_if(F.col("value").isNotNull() & (F.col("rows") > 1))
    null_results = [
        _result_struct(column, "not_null", F.sum(f"null_{column}"))
        for column in not_null
    ]
    totals = per_value.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_checked"),
        F.array(*null_results, _result_struct(unique, "unique", duplicate_count)).alias(
            "results"
        ),
    )
    return totals.select("rows_checked", F.inline("results")).select(
        F.lit(model_name).alias("model_name"),
        "column_name",
        "test_name",
        "rows_checked",
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )
