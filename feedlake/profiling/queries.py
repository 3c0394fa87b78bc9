"""Profiling queries over the feeds and tables in a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.layers.silver import silver_rows
from feedlake.profiling import drift, lateness, overlap, redeliveries, sketches
from feedlake.quality.rules import ValidationRules
from feedlake.sources.snapshot import SNAPSHOT_CLOCK, Snapshot
from feedlake.storage.scratch import new_scratch_location


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feed's payload fields, their JSON types and the pages that contain them."""
    return drift.profile_payload_fields(Snapshot(spark, folder).table("feed_records"))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the arrival lag of bronze events by load day."""
    return lateness.profile_arrival_lag(Snapshot(spark, folder).table("raw_events"))


def watermark_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find the out-of-order events each feed would miss by resuming from a timestamp watermark."""
    return lateness.find_watermark_losses(
        Snapshot(spark, folder).table("feed_records"), SNAPSHOT_CLOCK
    )


def conflicting_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find redeliveries whose content differs from the first delivery of the same id."""
    records = Snapshot(spark, folder).table("feed_records")
    return redeliveries.find_changed_redeliveries(
        records, ValidationRules(SNAPSHOT_CLOCK)
    )


def feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap between feeds that have processed the same ids."""
    return overlap.shared_ids(Snapshot(spark, folder).table("processed_event_ids"))


def approx_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch of each feed's ids and estimate distinct counts per feed and overall."""
    sketch_store = sketches.DistinctIdSketches(
        new_scratch_location(spark, "id-sketches")
    )
    sketch_store.add(Snapshot(spark, folder).table("feed_records"), "snapshot")
    return sketch_store.estimates()


def approx_heavy_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters in the source records, such as stuck or placeholder ids."""
    return sketches.find_heavy_hitters(Snapshot(spark, folder).table("feed_records"))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of each day's event values."""
    tables = Snapshot(spark, folder).tables("raw_events", "quarantine_events")
    return sketches.estimate_daily_quantiles(silver_rows(*tables))
