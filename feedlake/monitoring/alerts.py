"""Build rows for the `ALERTS` table, each with its JSON webhook payload."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import as_utc
from feedlake.monitoring.runs import (
    OUTAGE_RUN_THRESHOLD,
    get_finished_runs,
    find_outage_starts,
)
from feedlake.monitoring.tasks import find_exhausted_tasks
from feedlake.operators.joins import union_all
from feedlake.schemas import ALERT_KEY, ALERTS, FEED, RUN_SUMMARY
from feedlake.session import create_local_df
from feedlake.storage.warehouse import Warehouse

# Alert types and messages. Webhook consumers match on these strings.
ZERO_RECORDS = "zero_record_ingestion"
QUARANTINED_RECORDS = "ingestion_quarantine"
TASK_FAILURE = "airflow_task_failure"
OUTAGE = "outage"
STALE_CHECKPOINT = "stale_checkpoint"
ZERO_RECORDS_MESSAGE = "Ingestion completed with zero new records"
QUARANTINED_MESSAGE = "Ingestion quarantined %d record(s) after validation failures"
OUTAGE_MESSAGE = (
    f"Ingestion returns zero records for {OUTAGE_RUN_THRESHOLD} consecutive runs"
)
STALE_CHECKPOINT_MESSAGE = "No checkpoint update within 24 hours"

# Fields included in every payload, set to JSON null when not applicable.
_OPTIONAL_MEMBERS = ("summary", "dag_id", "task_id", "run_id")


def _with_body(df: DataFrame, **details: Column) -> DataFrame:
    """Add the JSON `body` column to a DataFrame with `ALERT_KEY` and `message` columns.

    `details` supplies the optional fields: summary, dag_id, task_id and run_id.
    """
    null_string = F.lit(None).cast("string")
    optional_fields = [
        details.get(name, null_string).alias(name) for name in _OPTIONAL_MEMBERS
    ]
    payload = F.struct("event_type", FEED, "message", *optional_fields)
    body = F.to_json(payload, {"ignoreNullFields": "false"})
    return df.select(*ALERT_KEY, "message", body.alias("body"))


def _alert_when(condition: Column, event_type: str, message: Column) -> Column:
    alert = F.struct(F.lit(event_type).alias("event_type"), message.alias("message"))
    return F.when(condition, alert)


def build_run_alerts(
    run_log: DataFrame, on_zero_records: bool = True, on_quarantine: bool = True
) -> DataFrame:
    """Build zero-record and quarantine alerts for finished runs. One run can trigger both."""
    zero_alert = _alert_when(
        (F.col("records_ingested") == 0) & F.lit(on_zero_records),
        ZERO_RECORDS,
        F.lit(ZERO_RECORDS_MESSAGE),
    )
    quarantine_alert = _alert_when(
        (F.col("records_quarantined") > 0) & F.lit(on_quarantine),
        QUARANTINED_RECORDS,
        F.format_string(QUARANTINED_MESSAGE, "records_quarantined"),
    )
    alerts = get_finished_runs(run_log).select(
        "*", F.inline(F.array(zero_alert, quarantine_alert))
    )
    alerts = alerts.dropna(subset="event_type").withColumnRenamed("run_id", "alert_ref")
    return _with_body(alerts, summary=F.struct(*RUN_SUMMARY))


def _with_alert_columns(
    df: DataFrame, event_type: str, alert_ref: Column, message: Column
) -> DataFrame:
    alert_columns = {
        "event_type": F.lit(event_type),
        "alert_ref": alert_ref,
        "message": message,
    }
    return df.withColumns(alert_columns)


def build_task_alerts(failures: DataFrame) -> DataFrame:
    """Build one alert per task failure. `failures` must have `TASK_KEY` and `message` columns."""
    run_date = F.col("run_date").cast("string")
    alerts = _with_alert_columns(
        failures, TASK_FAILURE, F.concat_ws("/", run_date, "task_id"), F.col("message")
    )
    return _with_body(
        alerts, dag_id=F.col(FEED), task_id=F.col("task_id"), run_id=run_date
    )


def build_outage_alerts(runs: DataFrame) -> DataFrame:
    """Build one alert per run that reached the outage threshold, keyed by feed and `run_id`."""
    return _with_body(
        _with_alert_columns(runs, OUTAGE, F.col("run_id"), F.lit(OUTAGE_MESSAGE))
    )


def build_stale_checkpoint_alerts(
    checkpoint_ages: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one alert per stale checkpoint, keyed by date so that it fires daily while stale."""
    alert_date = F.lit(as_utc(as_of).date().isoformat())
    message = F.lit(STALE_CHECKPOINT_MESSAGE)
    return _with_body(
        _with_alert_columns(
            checkpoint_ages.filter("stale"), STALE_CHECKPOINT, alert_date, message
        )
    )


def build_all_alerts(
    run_log: DataFrame, attempts: DataFrame, checkpoint_ages: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the union of run, task failure, outage and stale checkpoint alerts."""
    return union_all(
        build_run_alerts(run_log),
        build_task_alerts(find_exhausted_tasks(attempts)),
        build_outage_alerts(find_outage_starts(run_log)),
        build_stale_checkpoint_alerts(checkpoint_ages, as_of),
    )


def record_job_alert(
    warehouse: Warehouse,
    event_type: str,
    job: str,
    message: str,
    run_id: str,
    task_id: str | None,
) -> None:
    """Insert an alert for a run of `job` or one of its tasks, unless it already exists."""
    alert_ref = run_id if task_id is None else f"{run_id}/{task_id}"
    alert = create_local_df(
        warehouse.spark, [(job, event_type, alert_ref, message, None)], ALERTS
    )
    details = {"dag_id": job, "task_id": task_id, "run_id": run_id}
    literals = {name: F.lit(value).cast("string") for name, value in details.items()}
    warehouse.alerts.insert_absent(_with_body(alert, **literals))
