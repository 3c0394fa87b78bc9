"""Profiling of late-arriving and out-of-order events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import (
    SECONDS_PER_DAY,
    timestamp_literal,
    to_micros,
    parse_event_time,
    seconds_between,
    utc_day,
)
from feedlake.operators.costly import filter_without_pushdown
from feedlake.operators.ordering import first_row_per_group, with_preceding_max
from feedlake.operators.quantiles import compute_exact_percentiles
from feedlake.schemas import FEED, LEDGER_KEY, PAGE_KEY
from feedlake.storage.scratch import stage


def profile_arrival_lag(bronze_df: DataFrame) -> DataFrame:
    """Return early and late row counts and exact lag percentiles in seconds per load date.

    A row is early if its lag is negative, and late if its lag is at least one day.
    """
    lag = F.col("lag")
    lags_df = bronze_df.select(
        utc_day("ingested_at").alias("load_date"),
        seconds_between(F.col("occurred_at"), F.col("ingested_at")).alias("lag"),
    )
    counts_df = lags_df.groupBy("load_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(lag < 0).alias("early_rows"),
        F.count_if(lag >= SECONDS_PER_DAY).alias("late_rows"),
    )
    percentiles = {"lag_p50": 50, "lag_p95": 95, "lag_max": 100}
    percentiles_df = compute_exact_percentiles(
        lags_df.filter(lag >= 0), "load_date", "lag", percentiles
    )
    return counts_df.join(percentiles_df, "load_date", "left")


def find_watermark_losses(records: DataFrame, as_of: datetime) -> DataFrame:
    """Count the events each feed would lose by resuming from a watermark, not cursor and ledger.

    An event is lost if it is at or before the watermark: the latest event time on the feed's
    earlier pages.
    """
    parsed_df = records.dropna(subset="event_id").withColumn(
        "time", parse_event_time("occurred_at")
    )
    past_df = filter_without_pushdown(
        parsed_df, F.col("time") <= timestamp_literal(as_of)
    )
    events_df = first_row_per_group(past_df, LEDGER_KEY, ["page_no", "pos"]).select(
        *PAGE_KEY, "time"
    )
    events_df = stage(events_df, "events")
    pages_df = events_df.groupBy(*PAGE_KEY).agg(F.max("time").alias("latest"))
    watermarks_df = with_preceding_max(
        pages_df, [FEED], ["page_no"], F.col("latest"), "mark"
    )

    event_time = F.col("time")
    watermark = F.col("mark")
    lag_micros = F.unix_micros(watermark) - F.unix_micros(event_time)
    return (
        events_df.join(watermarks_df, PAGE_KEY)
        .groupBy(FEED)
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(lag_micros >= 0).alias("lost_events"),
            F.count_if(lag_micros > to_micros(timedelta(days=1))).alias(
                "lost_beyond_day"
            ),
            F.max(
                F.when(lag_micros >= 0, seconds_between(event_time, watermark))
            ).alias("max_behind_seconds"),
        )
    )
