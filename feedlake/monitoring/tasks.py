"""Detect exhausted retries and SLA misses from the scheduler's task attempt log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import combine_date_and_time
from feedlake.schemas import FEED, TASK_KEY

DAILY_TASKS = ("ingest", "transform", "contracts")
SUCCESS = "success"
FAILED = "failed"

# The initial attempt and two retries are automatic; any later attempt is a manual rerun.
MAX_AUTOMATIC_ATTEMPTS = 3


def _first_success_time(condition: Column) -> Column:
    return F.min(
        F.when(condition & (F.col("task_state") == SUCCESS), F.col("ended_at"))
    )


def find_exhausted_tasks(
    attempts: DataFrame, max_attempts: int = MAX_AUTOMATIC_ATTEMPTS
) -> DataFrame:
    """Find tasks that exhausted automatic retries, with `recovered_at` if a rerun succeeded."""
    last_attempt_failed = (F.col("try_number") == max_attempts) & (
        F.col("task_state") == FAILED
    )
    message = F.format_string("Task %s failed in DAG %s after retries", "task_id", FEED)
    return (
        attempts.filter(F.col("try_number") >= max_attempts)
        .groupBy(*TASK_KEY)
        .agg(
            F.bool_or(last_attempt_failed).alias("exhausted"),
            F.max(F.when(last_attempt_failed, F.col("ended_at"))).alias("failed_at"),
            _first_success_time(F.col("try_number") > max_attempts).alias(
                "recovered_at"
            ),
        )
        .filter("exhausted")
        .select(*TASK_KEY, "failed_at", message.alias("message"), "recovered_at")
    )


def build_sla_report(
    attempts: DataFrame, deadline: timedelta = timedelta(hours=8)
) -> DataFrame:
    """Report completion time, SLA status against the UTC `deadline` and severity per feed and day.

    Severity is 'high' if a task never succeeded, 'medium' after a manual rerun, and 'low' after
    an automatic retry.
    """
    success_times = [
        _first_success_time(F.col("task_id") == task).alias(task)
        for task in DAILY_TASKS
    ]
    runs = (
        attempts.select(*TASK_KEY, "try_number", "task_state", "ended_at")
        .distinct()
        .groupBy(FEED, "run_date")
        .agg(
            *success_times,
            F.count_if(F.col("task_state") == FAILED).alias("failed_attempts"),
            F.max("try_number").alias("last_try"),
        )
    )
    is_complete = F.expr(" AND ".join(f"{task} IS NOT NULL" for task in DAILY_TASKS))
    completed_at = F.greatest(*DAILY_TASKS)
    severity = (
        F.when(~is_complete, "high")
        .when(F.col("last_try") > MAX_AUTOMATIC_ATTEMPTS, "medium")
        .when(F.col("failed_attempts") > 0, "low")
        .otherwise("none")
    )
    return runs.select(
        FEED,
        "run_date",
        F.when(is_complete, completed_at).alias("completed_at"),
        (
            is_complete & (completed_at < combine_date_and_time("run_date", deadline))
        ).alias("sla_met"),
        "failed_attempts",
        severity.alias("severity"),
    )
