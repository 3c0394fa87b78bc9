"""Streaming updates to the silver and gold layers. Late-arriving rows are never dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.times import utc_day
from feedlake.layers import gold, silver
from feedlake.operators.costly import filter_without_pushdown
from feedlake.operators.joins import union_all
from feedlake.storage.locations import Location
from feedlake.storage.scratch import stage
from feedlake.storage.store import TableSpec
from feedlake.storage.warehouse import Warehouse
from feedlake.streaming.dedup import deduplicate_arrow_batches
from feedlake.streaming.runner import StreamRunner

# Integer and fractional parts are summed separately, giving 10^9 times the range of a gold total.
RUNNING_TOTALS = TableSpec(
    "meta",
    "daily_running_totals",
    "event_date DATE, event_count BIGINT, value_count BIGINT, wholes DECIMAL(38,0), "
    "billionths DECIMAL(38,0), last_batch BIGINT",
    key=["event_date"],
    optional=["wholes", "billionths"],
)
_BILLION = 10**9


def stream_silver(
    bronze: DataFrame, quarantine: DataFrame, table: Location, runner: StreamRunner
) -> StreamingQuery:
    """Append silver rows to `table` from a bronze stream and a static quarantine DataFrame."""
    return runner.append_to(silver.silver_rows(bronze, quarantine), table)


def stream_gold(
    bronze: DataFrame, quarantine: DataFrame, warehouse: Warehouse, runner: StreamRunner
) -> StreamingQuery:
    """Update gold from a bronze stream and a static quarantine, keeping one state row per day."""
    metrics = gold.compute_daily_metrics(silver.silver_rows(bronze, quarantine))
    return runner.for_each_batch(
        metrics, lambda df, _: warehouse.gold.replace(df), "complete"
    )


def _build_change_stream(bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Build a change stream with `sign` +1 for new events and -1 for retractions.

    An event joins the first quarantine row for its ID exactly once, in the batch where the later
    of the two arrives, so the result does not depend on timing or batch order. Event IDs must be
    unique in `bronze`.
    """
    parsed = filter_without_pushdown(silver.with_value(bronze), F.col("has_value"))
    events = parsed.select(
        "event_id", utc_day("occurred_at").alias("event_date"), "event_value"
    )
    quarantined_ids = deduplicate_arrow_batches(
        quarantine.select("event_id"), ["event_id"]
    ).dropDuplicates()
    return union_all(
        events.withColumn("sign", F.lit(1)),
        events.join(quarantined_ids, "event_id").withColumn("sign", F.lit(-1)),
    ).drop("event_id")


def _sum_by_day(df: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in RUNNING_TOTALS.columns[1:-1]]
    return df.groupBy("event_date").agg(
        *sum_exprs, F.max("last_batch").alias("last_batch")
    )


def _total_value() -> Column:
    """Combine the integer and fractional sums, returning null on overflow.

    Decimal division would round, so the total is rescaled by casting from scientific notation.
    """
    billionths = F.try_add(F.try_multiply("wholes", F.lit(_BILLION)), "billionths")
    return F.concat(billionths, F.lit("e-9")).try_cast("decimal(38,9)")


def _apply_changes(warehouse: Warehouse, changes: DataFrame, batch_id: int) -> None:
    """Idempotently add a batch to the running totals and overwrite the affected days in gold."""
    totals = warehouse.store(RUNNING_TOTALS)
    sign = F.col("sign")
    value = F.col("event_value")
    signed_amounts = changes.select(
        "event_date",
        sign.alias("event_count"),
        F.when(value.isNull(), 0).otherwise(sign).alias("value_count"),
        (sign * F.floor(value)).alias("wholes"),
        (sign * F.pmod(value, F.lit(1)) * _BILLION)
        .cast("decimal(38,0)")
        .alias("billionths"),
        F.lit(batch_id).alias("last_batch"),
    )
    # Spark commits a batch's state as its rows are consumed, so materialize it even on a retry.
    deltas = stage(_sum_by_day(signed_amounts), "deltas")
    if batch_id == 0:
        totals.truncate()
        warehouse.gold.truncate()
    is_current_batch = F.col("last_batch") == batch_id
    if totals.read().filter(is_current_batch).isEmpty():
        totals.replace(_sum_by_day(union_all(totals.read(), deltas)))

    changed_df = (
        totals.read().filter(is_current_batch).withColumn("total_value", _total_value())
    )
    if changed_days := warehouse.gold.slices_of(changed_df):
        warehouse.gold.replace(
            gold.compute_metrics_from_totals(changed_df.filter("event_count > 0")),
            changed_days,
        )


def stream_gold_with_retractions(
    bronze: DataFrame, quarantine: DataFrame, warehouse: Warehouse, runner: StreamRunner
) -> StreamingQuery:
    """Update gold from both streams, retracting an event however late it is quarantined.

    Cost is proportional to batch size: each batch looks up its IDs in the state store and updates
    the totals of the affected days. Starting from a new checkpoint rebuilds gold from scratch.
    """
    return runner.for_each_batch(
        _build_change_stream(bronze, quarantine),
        lambda changes, batch_id: _apply_changes(warehouse, changes, batch_id),
        large_state=True,
    )
