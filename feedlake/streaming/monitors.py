"""Streaming monitors for quarantine volume, feed outages and recoveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.times import utc_day
from feedlake.monitoring import alerts, runs
from feedlake.monitoring.runs import OUTAGE_RUN_THRESHOLD, RUN_ORDER
from feedlake.operators.joins import join_lookup, union_all
from feedlake.operators.ordering import first_row_per_group, top_n_per_group
from feedlake.schemas import FEED, RUN_KEY
from feedlake.storage.scratch import stage
from feedlake.storage.store import PartitionSpec, TableSpec
from feedlake.storage.warehouse import Warehouse
from feedlake.streaming.runner import StreamRunner

QUARANTINE_COUNTS = TableSpec(
    "meta",
    "quarantine_counts",
    "pipeline_name STRING, quarantine_date DATE, failed_rule STRING, row_count BIGINT, "
    "last_at TIMESTAMP",
    key=[FEED, "quarantine_date", "failed_rule"],
    slicing=PartitionSpec("quarantine_date", "DATE"),
    sorted_by=["quarantine_date"],
)
STREAK_ALERTS = TableSpec(
    "meta",
    "streak_alerts",
    "run_id STRING, pipeline_name STRING, started_at TIMESTAMP, alert_kind STRING, "
    "empty_runs BIGINT",
    key=RUN_KEY,
)
OPEN_STREAKS = TableSpec(
    "meta",
    "open_streaks",
    "pipeline_name STRING, started_at TIMESTAMP, run_id STRING, empty_runs BIGINT",
    key=[FEED],
)


def count_quarantine(
    quarantine: DataFrame, warehouse: Warehouse, runner: StreamRunner
) -> StreamingQuery:
    """Maintain row counts per feed, UTC day and failed rule in `QUARANTINE_COUNTS`."""
    day = utc_day("quarantined_at").alias("quarantine_date")
    counts = quarantine.groupBy(FEED, day, "failed_rule").agg(
        F.count("*").alias("row_count"), F.max("quarantined_at").alias("last_at")
    )
    table = warehouse.store(QUARANTINE_COUNTS)
    return runner.for_each_batch(
        counts,
        lambda df, _: table.upsert(stage(df, "changed")),
        "update",
        large_state=True,
    )


def _build_streak_alerts(streak_runs: DataFrame) -> DataFrame:
    streak_key = [FEED, "stretch"]
    running_total = F.sum("empty_runs").over(
        Window.partitionBy(*streak_key).orderBy(*RUN_ORDER)
    )
    outages = (
        top_n_per_group(
            streak_runs.filter("empty_runs > 0"),
            streak_key,
            RUN_ORDER,
            OUTAGE_RUN_THRESHOLD,
            "place",
        )
        .withColumn("empty_runs", running_total)
        .filter(F.col("is_new") & (F.col("empty_runs") == OUTAGE_RUN_THRESHOLD))
        .selectExpr(FEED, *RUN_ORDER, "'outage' AS alert_kind", "empty_runs")
    )
    recoveries = (
        runs.stretches(streak_runs)
        .filter(
            F.col("recovery").isNotNull()
            & (F.col("empty_runs") >= OUTAGE_RUN_THRESHOLD)
        )
        .selectExpr(FEED, "recovery.*", "'recovered' AS alert_kind", "empty_runs")
    )
    return union_all(outages, recoveries)


def update_streaks(warehouse: Warehouse, log: DataFrame) -> None:
    """Process a run log batch, writing alerts to `STREAK_ALERTS` and outages to the outbox.

    `OPEN_STREAKS` stores each feed's latest run and its count of consecutive empty runs. That row
    summarizes the feed's history and is unioned with the new runs. Runs at or before it are
    ignored, so replaying input is safe. State lives in a table rather than a keyed state store so
    that a feed's runs do not have to be shuffled to a single task.
    """
    state = warehouse.store(OPEN_STREAKS)
    sort_key = F.struct(*RUN_ORDER)
    last_runs = state.read().select(FEED, sort_key.alias("last_run"))
    finished_runs = runs.with_empty_runs(runs.get_finished_runs(log))
    new_runs = join_lookup(
        finished_runs, last_runs, [FEED], spread_by=["run_id"], how="left"
    )
    new_runs = new_runs.filter(
        F.col("last_run").isNull() | (sort_key > F.col("last_run"))
    ).drop("last_run")
    prior_runs = state.read().withColumn("is_new", F.lit(False))
    streak_runs = runs.with_streak_id(
        union_all(prior_runs, new_runs.withColumn("is_new", F.lit(True)))
    )
    streak_runs = stage(streak_runs, "stretches")

    new_alerts = stage(_build_streak_alerts(streak_runs), "raised")
    warehouse.store(STREAK_ALERTS).insert_absent(new_alerts)
    warehouse.alerts.insert_absent(
        alerts.build_outage_alerts(new_alerts.filter("alert_kind = 'outage'"))
    )
    latest_streaks = first_row_per_group(
        runs.stretches(streak_runs), [FEED], [F.desc("stretch")]
    ).selectExpr(
        FEED,
        "coalesce(recovery, last) AS run",
        "IF(recovery IS NULL, empty_runs, 0) AS empty_runs",
    )
    state.replace(latest_streaks.select(FEED, "run.*", "empty_runs"))


def watch_streaks(
    log: DataFrame, warehouse: Warehouse, runner: StreamRunner
) -> StreamingQuery:
    """Alert on a feed's third consecutive empty run, and again when it recovers.

    Each feed's runs must arrive in start time order.
    """
    return runner.for_each_batch(log, lambda df, _: update_streaks(warehouse, df))
