"""The daily run: ingest, then transform, then check the dataset contracts.

Scheduling and retries are left to the orchestrator. Each task depends only on persisted state,
so it can be retried independently.
"""

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.functions.times import as_utc
from feedlake.ingestion.backends import TableBackend
from feedlake.ingestion.options import RunOptions
from feedlake.ingestion.run import ingest
from feedlake.layers.transform import run_transform
from feedlake.monitoring import alerts
from feedlake.monitoring.runs import evaluate_quarantine_gate
from feedlake.monitoring.tasks import DAILY_TASKS, FAILED, SUCCESS
from feedlake.quality.contract_config import ContractConfig, load_contracts
from feedlake.quality.contract_rules import Tables
from feedlake.quality.dataset_contracts import check_contracts, export_datasets
from feedlake.quality.reports import ChecksFailed
from feedlake.schemas import FEED, RUN_KEY, TASK_KEY
from feedlake.session import create_local_df
from feedlake.sources.paging import PagedSource
from feedlake.storage.scratch import new_scratch_location
from feedlake.storage.store import TableSpec
from feedlake.storage.warehouse import Warehouse

SKIPPED = "skipped"
TASK_LOG = TableSpec(
    "meta", "task_attempts", schemas.TASK_ATTEMPTS, [*TASK_KEY, "try_number"]
)
GATE_RESULTS = TableSpec(
    "meta",
    "gate_grades",
    "pipeline_name STRING, run_id STRING, records_ingested BIGINT, records_quarantined BIGINT, "
    "quarantine_ratio DOUBLE, gate STRING, warning STRING",
    key=RUN_KEY,
    optional=["quarantine_ratio", "warning"],
)
_GATE_MESSAGE = (
    "Task ingest failed in DAG %s: %d record(s) were quarantined and %d ingested"
)


class PartialFeedFailure(ChecksFailed):
    """Raised when a task fails for only some feeds; the run continues for the others."""


@dataclass
class DailyRun:
    """One day's run against `warehouse`. `options` holds its clock and run id.

    `datasets` are the tables referenced by the contracts, and `name` identifies the job in the task
    log and alerts. If `gate_threshold` is set, a feed fails ingestion when at least that fraction
    of its new records is quarantined. Its writes are not rolled back, and the run continues unless
    all feeds fail.
    """

    warehouse: Warehouse
    source: PagedSource
    datasets: Tables
    options: RunOptions = field(default_factory=RunOptions)
    contracts: ContractConfig = field(default_factory=load_contracts)
    name: str = "daily"
    gate_threshold: float | None = None

    def run(self, tasks: Collection[str] = DAILY_TASKS) -> dict[str, str]:
        """Run the given tasks in pipeline order, log each one's state, and return the states.

        A failed task triggers an alert. Unless it failed for only some feeds, downstream tasks are
        skipped and logged as try 0. Check failures are only reported; any other error is re-raised
        at the end.
        """
        if unknown := set(tasks) - set(DAILY_TASKS):
            raise ValueError(f"unknown tasks: {sorted(unknown)}")
        steps = {
            "ingest": self._ingest,
            "transform": self._transform,
            "contracts": self._contracts,
        }
        # Timestamps are logged relative to the run's clock, which may be set in the past.
        offset = as_utc(self.options.clock) - datetime.now(UTC)
        attempts = self._tries_so_far()
        states = {}
        error = None
        for task in [task for task in DAILY_TASKS if task in tasks]:
            started_at = datetime.now(UTC) + offset
            if error and not isinstance(error, PartialFeedFailure):
                try_number, states[task] = 0, SKIPPED
            else:
                error = self._attempt(task, steps[task])
                try_number, states[task] = attempts.get(task, 0) + 1, (
                    FAILED if error else SUCCESS
                )
            self._log(
                (task, try_number, states[task], started_at, datetime.now(UTC) + offset)
            )
        if error and not isinstance(error, ChecksFailed):
            raise error
        return states

    def grades(self) -> DataFrame:
        """Return the rows of `GATE_RESULTS` for this run."""
        results_df = self.warehouse.store(GATE_RESULTS).read()
        return results_df.filter(F.col("run_id") == self.options.run_id)

    def feed_report(self, states: Mapping[str, str]) -> DataFrame:
        """Return each feed's gate result and first `failed_task`, given the states from `run`."""
        failed_downstream = next(
            (task for task in DAILY_TASKS[1:] if states.get(task) == FAILED), None
        )
        failed_task = F.when(F.col("gate") == "fail", "ingest").otherwise(
            failed_downstream
        )
        return self.grades().withColumn("failed_task", failed_task)

    def _ingest(self) -> None:
        ingest(self.source, TableBackend(self.warehouse), self.options)
        run_log_df = self.warehouse.run_log.read().filter(
            F.col("run_id") == self.options.run_id
        )
        self.warehouse.alerts.insert_absent(alerts.build_run_alerts(run_log_df))
        if self.gate_threshold is not None:
            self._apply_gate(run_log_df)

    def _apply_gate(self, run_log_df: DataFrame) -> None:
        """Apply the quarantine gate to the run log, which keeps the first attempt's summary."""
        count_cols = "records_quarantined", "records_ingested"
        warning = F.format_string(alerts.QUARANTINED_MESSAGE, "records_quarantined")
        evaluated_df = evaluate_quarantine_gate(run_log_df, self.gate_threshold)
        evaluated_df = evaluated_df.withColumn(
            "warning", F.when(F.col("gate") == "warn", warning)
        )
        self.warehouse.store(GATE_RESULTS).insert_absent(evaluated_df)

        results_df = self.grades()
        is_failed = F.col("gate") == "fail"
        failures_df = results_df.filter(is_failed).select(
            FEED,
            F.lit(self._run_date).alias("run_date"),
            F.lit("ingest").alias("task_id"),
            F.format_string(_GATE_MESSAGE, FEED, *count_cols).alias("message"),
        )
        failed_count, feed_count = results_df.agg(
            F.count_if(is_failed), F.count("*")
        ).first()
        if failed_count:
            self.warehouse.alerts.insert_absent(alerts.build_task_alerts(failures_df))
            error_cls = (
                ChecksFailed if failed_count == feed_count else PartialFeedFailure
            )
            raise error_cls(
                f"{failed_count} of {feed_count} feeds failed the quarantine gate"
            )

    def _transform(self) -> None:
        run_transform(self.warehouse).raise_if_failed()

    def _contracts(self) -> None:
        export_dir = new_scratch_location(self.warehouse.spark, "datasets")
        exports = export_datasets(self.contracts, self.datasets, export_dir)
        report = check_contracts(self.contracts, exports)
        results_dir = (
            self.warehouse.location / "contract_results" / self.options.folder_name
        )
        (results_dir / uuid.uuid4().hex).write_table(report.results.coalesce(1))
        report.raise_if_failed()

    def _attempt(self, task: str, step: Callable[[], None]) -> Exception | None:
        try:
            step()
        except Exception as error:
            reason = str(error).strip().partition("\n")[0] or type(error).__name__
            message = f"Task {task} failed in DAG {self.name}: {reason}"
            alerts.record_job_alert(
                self.warehouse,
                alerts.TASK_FAILURE,
                self.name,
                message,
                self.options.run_id,
                task,
            )
            return error
        return None

    @property
    def _run_date(self) -> date:
        return as_utc(self.options.clock).date()

    def _tries_so_far(self) -> dict[str, int]:
        run_filter = (F.col(FEED) == self.name) & (F.col("run_date") == self._run_date)
        attempts_df = self.warehouse.store(TASK_LOG).read().filter(run_filter)
        return dict(attempts_df.groupBy("task_id").agg(F.max("try_number")).collect())

    def _log(self, attempt: tuple) -> None:
        task_log = self.warehouse.store(TASK_LOG)
        row = (self.name, self._run_date, *attempt)
        task_log.insert_absent(create_local_df(task_log.spark, [row], TASK_LOG.schema))
