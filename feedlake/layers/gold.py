"""Gold layer: the count, total and mean of silver values per UTC day."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.times import timestamp_literal, utc_day
from feedlake.layers.silver import silver_rows
from feedlake.operators.joins import union_distinct_keys
from feedlake.storage.warehouse import Warehouse


def compute_daily_totals(silver: DataFrame) -> DataFrame:
    """Aggregate the daily counts and sums used to derive the metrics. Totals are null on overflow."""
    return silver.groupBy(utc_day("occurred_at").alias("event_date")).agg(
        F.count("*").alias("event_count"),
        F.count("event_value").alias("value_count"),
        F.try_sum("event_value").alias("total_value"),
    )


def compute_metrics_from_totals(totals: DataFrame) -> DataFrame:
    """Derive gold rows from `compute_daily_totals`. Total and mean are null on days without values."""
    total = F.when(F.col("value_count") > 0, F.col("total_value"))
    mean = F.try_divide(total.cast("double"), "value_count")
    return totals.select(
        "event_date", "event_count", total.alias("total_value"), mean.alias("avg_value")
    )


def compute_daily_metrics(silver: DataFrame) -> DataFrame:
    """Aggregate silver rows into daily gold metrics."""
    return compute_metrics_from_totals(compute_daily_totals(silver))


def rebuild_gold(warehouse: Warehouse, days: Collection | None = None) -> DataFrame:
    """Overwrite the whole gold table, or only the given days, and return it.

    Only the bronze partitions for those days are read. Days with no remaining events are deleted.
    """
    silver = silver_rows(warehouse.bronze.read(days), warehouse.quarantine.read())
    warehouse.gold.replace(compute_daily_metrics(silver), days)
    return warehouse.gold.read()


def refresh_gold(warehouse: Warehouse, since: datetime) -> list[str]:
    """Rebuild the days with events ingested, quarantined or released at or after `since`.

    Returns the refreshed days.
    """
    bronze = warehouse.bronze.read()
    quarantine = warehouse.quarantine.read()
    quarantined = quarantine.filter(F.col("quarantined_at") >= timestamp_literal(since))
    released = warehouse.releases.read().filter(
        F.col("released_at") >= timestamp_literal(since)
    )
    landed = bronze.filter(F.col("ingested_at") >= timestamp_literal(since))
    changed = bronze.join(
        union_distinct_keys("event_id", quarantined, released), "event_id", "left_semi"
    )
    affected_days = warehouse.bronze.slices_of(landed.unionByName(changed))
    if affected_days:
        rebuild_gold(warehouse, affected_days)
    return affected_days


def compute_restatements(silver: DataFrame) -> DataFrame:
    """Compute each event date's running count and total by load date.

    The window has one row per (event date, load date), so its size is independent of event volume.
    """
    loads = silver.groupBy(
        utc_day("occurred_at").alias("event_date"),
        utc_day("ingested_at").alias("load_date"),
    ).agg(
        F.count("*").alias("events_added"),
        F.try_sum("event_value").alias("value_added"),
    )
    cumulative_window = Window.partitionBy("event_date").orderBy("load_date")
    return loads.select(
        "event_date",
        "load_date",
        F.count("*").over(cumulative_window).alias("revision_no"),
        "events_added",
        F.sum("events_added").over(cumulative_window).alias("count_so_far"),
        F.try_sum("value_added").over(cumulative_window).alias("total_so_far"),
    )


def compare_gold(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare daily counts and totals between two versions of gold. Missing days have count 0."""

    def suffix_metrics(gold: DataFrame, suffix: str) -> DataFrame:
        return gold.selectExpr(
            "event_date",
            f"event_count AS count_{suffix}",
            f"total_value AS total_{suffix}",
        )

    count_columns = ["count_before", "count_after"]
    joined = suffix_metrics(before, "before").join(
        suffix_metrics(after, "after"), "event_date", "full"
    )
    return joined.fillna(0, count_columns).select(
        "event_date", *count_columns, "total_before", "total_after"
    )
