"""Audit the bronze rows that are excluded from silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import utc_day
from feedlake.layers.silver import with_value
from feedlake.schemas import FEED


def reconcile(bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count the bronze rows per day that are quarantined, have no value, or are in silver."""
    quarantined_ids = (
        quarantine.select("event_id").distinct().withColumn("hidden", F.lit(True))
    )
    events = with_value(bronze).select(
        "event_id",
        utc_day("occurred_at").alias("event_date"),
        "has_value",
        "event_value",
    )
    is_quarantined = F.col("hidden").isNotNull()
    has_value = F.col("has_value")
    return (
        events.join(quarantined_ids, "event_id", "left")
        .groupBy("event_date")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(is_quarantined).alias("hidden_rows"),
            F.count_if(~is_quarantined & ~has_value).alias("valueless_rows"),
            F.count_if(~is_quarantined & has_value).alias("silver_rows"),
            F.try_sum(F.when(is_quarantined, F.col("event_value"))).alias(
                "hidden_value"
            ),
        )
    )


def find_hidden_events(bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return the bronze events excluded from silver because their id is quarantined.

    `landed_later` flags events ingested after they were last quarantined, which suggests a
    correction whose quarantine rows were never released.
    """
    quarantine_stats = quarantine.groupBy("event_id").agg(
        F.count("*").alias("quarantine_rows"),
        F.count_distinct(FEED).alias("feed_count"),
        F.array_join(F.sort_array(F.collect_set("failed_rule")), ",").alias(
            "failed_rules"
        ),
        F.max("quarantined_at").alias("last_refused_at"),
    )
    return bronze.join(quarantine_stats, "event_id").selectExpr(
        "event_id",
        "quarantine_rows",
        "feed_count",
        "failed_rules",
        "ingested_at > last_refused_at AS landed_later",
    )
