"""Detect outages, quarantine spikes and row count mismatches from the ingestion run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.joins import left_join_all
from feedlake.operators.ordering import (
    top_n_per_group,
    with_preceding_sum,
    with_trailing_sum,
)
from feedlake.operators.spans import range_join
from feedlake.schemas import FEED, RUN_COUNTERS, RUN_KEY
from feedlake.storage.scratch import stage

RUN_ORDER = ["started_at", "run_id"]
OUTAGE_RUN_THRESHOLD = 3


def get_finished_runs(run_log: DataFrame) -> DataFrame:
    """Return deduplicated finished runs, filling null counters with 0 and null cursors with ''."""
    finished = run_log.filter(F.col("finished_at").isNotNull()).distinct()
    return finished.fillna(dict.fromkeys(RUN_COUNTERS, 0) | {"final_cursor": ""})


def with_empty_runs(runs: DataFrame) -> DataFrame:
    """Select the feed and sort columns, plus `empty_runs`: 1 for a zero-record run, else 0."""
    empty_flag = (F.col("records_ingested") == 0).cast("long")
    return runs.select(FEED, *RUN_ORDER, empty_flag.alias("empty_runs"))


def with_streak_id(runs: DataFrame) -> DataFrame:
    """Add `stretch`, a streak ID shared by consecutive empty runs and the next non-empty run."""
    non_empty_flag = (F.col("empty_runs") == 0).cast("long")
    return with_preceding_sum(runs, [FEED], RUN_ORDER, non_empty_flag, "stretch")


def stretches(runs: DataFrame) -> DataFrame:
    """Return each streak's empty run count, `first` and `last` empty run and any `recovery` run."""
    run = F.struct(*RUN_ORDER)
    is_empty = F.col("empty_runs") > 0
    return runs.groupBy(FEED, "stretch").agg(
        F.min(F.when(is_empty, run)).alias("first"),
        F.max(F.when(is_empty, run)).alias("last"),
        F.max(F.when(~is_empty, run)).alias("recovery"),
        F.sum("empty_runs").alias("empty_runs"),
    )


def find_empty_streaks(
    run_log: DataFrame, min_runs: int = OUTAGE_RUN_THRESHOLD
) -> DataFrame:
    """Find likely outages: at least `min_runs` consecutive finished runs that ingested nothing."""
    streaks = stretches(with_streak_id(with_empty_runs(get_finished_runs(run_log))))
    return streaks.filter(F.col("empty_runs") >= min_runs).selectExpr(
        FEED,
        "first.run_id AS first_run_id",
        "first.started_at AS first_started_at",
        "last.started_at AS last_started_at",
        "empty_runs AS run_count",
        "recovery IS NULL AS ongoing",
    )


def find_outage_starts(run_log: DataFrame) -> DataFrame:
    """Return the run at which each streak of empty runs reaches the outage threshold."""
    empty_runs = with_streak_id(with_empty_runs(get_finished_runs(run_log))).filter(
        "empty_runs > 0"
    )
    ranked = top_n_per_group(
        empty_runs, [FEED, "stretch"], RUN_ORDER, OUTAGE_RUN_THRESHOLD, "place"
    )
    return ranked.filter(F.col("place") == OUTAGE_RUN_THRESHOLD).select(*RUN_KEY)


def flag_quarantine_spikes(
    run_log: DataFrame, window_size: int = 7, factor: float = 3
) -> DataFrame:
    """Flag runs whose quarantine count exceeds `factor` times the mean of the preceding runs.

    The mean is floored at 1 so that a few records after a clean week don't count as a spike.
    """
    count, total, num_runs = map(
        F.col, ["records_quarantined", "trailing_sum", "trailing_rows"]
    )
    counts = get_finished_runs(run_log).select(FEED, *RUN_ORDER, count)
    return with_trailing_sum(counts, [FEED], RUN_ORDER, count, window_size).select(
        "run_id",
        FEED,
        count,
        F.try_divide(total, num_runs).alias("baseline"),
        (count * num_runs > factor * F.greatest(total, num_runs)).alias("spike"),
    )


def evaluate_quarantine_gate(run_log: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Classify each finished run by the fraction of its new records that were quarantined.

    `gate` is 'fail' at or above `threshold`, 'warn' if any were quarantined, and 'pass' otherwise.
    """
    quarantined = F.col("records_quarantined")
    ratio = F.try_divide(quarantined, F.col("records_ingested") + quarantined)
    status = (
        F.when(ratio >= threshold, "fail")
        .when(quarantined > 0, "warn")
        .otherwise("pass")
    )
    gate_cols = ratio.alias("quarantine_ratio"), status.alias("gate")
    return get_finished_runs(run_log).select(
        "run_id", FEED, "records_ingested", quarantined, *gate_cols
    )


def reconcile_row_counts(
    run_log: DataFrame, ledger: DataFrame, bronze: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Count the rows each finished run wrote and compare them with its reported counts.

    Ledger and bronze rows have no run ID, so they are matched to runs by feed and timestamp.
    """
    runs = get_finished_runs(run_log)
    events = ledger.join(bronze.select("event_id", "ingested_at"), "event_id", "left")
    id_counts = events.groupBy(FEED, "processed_at", "ingested_at").agg(
        F.count("*").alias("ids")
    )
    id_counts = stage(id_counts, "moments")
    run_intervals = runs.select(*RUN_KEY, "started_at", "finished_at")
    ingested_during_run = F.expr("ingested_at BETWEEN started_at AND finished_at")
    ledger_counts = (
        range_join(
            id_counts,
            run_intervals,
            [FEED],
            "processed_at",
            "started_at",
            "finished_at",
        )
        .groupBy(*RUN_KEY)
        .agg(
            F.sum("ids").alias("ledger_ids"),
            F.sum(F.when(ingested_during_run, F.col("ids"))).alias("bronze_rows"),
        )
    )
    quarantine_counts = quarantine.groupBy(*RUN_KEY).agg(
        F.count("*").alias("quarantine_rows")
    )
    count_cols = ["ledger_ids", "bronze_rows", "quarantine_rows"]
    return (
        left_join_all(runs, RUN_KEY, ledger_counts, quarantine_counts)
        .fillna(0, count_cols)
        .selectExpr(
            "run_id",
            FEED,
            *count_cols,
            "records_ingested - bronze_rows AS ingested_gap",
            "records_quarantined - quarantine_rows AS quarantined_gap",
        )
    )
