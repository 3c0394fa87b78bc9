"""Views of the quarantine table for on-call triage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.ordering import top_n_per_group, with_row_number
from feedlake.schemas import FEED, QUARANTINE_KEY


def rank_by_recency(quarantine: DataFrame) -> DataFrame:
    """Rank quarantined records within each feed as `triage_order`, where 1 is the newest."""
    detail_columns = [
        "event_id",
        "run_id",
        "failed_rule",
        "failure_message",
        "quarantined_at",
    ]
    order_by = [F.desc("quarantined_at"), "run_id", "event_id"]
    ranked = with_row_number(
        quarantine.select(FEED, *detail_columns), [FEED], order_by, "triage_order"
    )
    return ranked.select(FEED, "triage_order", *detail_columns)


def sample_for_review(
    quarantine: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` rows per feed and rule, with each group's size in `group_rows`.

    Selects the rows with the lowest hash of seed and key, so input order does not matter.
    """
    group_key = [FEED, "failed_rule"]
    columns = [*QUARANTINE_KEY, "failed_rule", "payload"]
    hashed = quarantine.select(
        *columns, F.xxhash64(F.lit(seed), *QUARANTINE_KEY).alias("lot")
    )
    sampled = top_n_per_group(
        hashed, group_key, ["lot", "event_id", "run_id"], sample_size, "draw"
    )
    group_sizes = quarantine.groupBy(*group_key).agg(F.count("*").alias("group_rows"))
    return sampled.join(group_sizes, group_key).select(*columns, "group_rows")


def find_repeatedly_quarantined_ids(quarantine: DataFrame) -> DataFrame:
    """Return the event IDs quarantined more than once across all runs and feeds."""
    recency_key = F.struct(-F.unix_micros("quarantined_at"), FEED, "run_id")
    stats_by_id = quarantine.groupBy("event_id").agg(
        F.count("*").alias("attempts"),
        F.count_distinct(FEED).alias("feed_count"),
        F.size(F.collect_set("failed_rule")).cast("long").alias("rule_count"),
        F.min("quarantined_at").alias("first_at"),
        F.max("quarantined_at").alias("last_at"),
        F.min_by("failed_rule", recency_key).alias("last_rule"),
    )
    return stats_by_id.filter("attempts > 1")
