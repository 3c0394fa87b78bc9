"""Read-only reports that require only a live warehouse."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from feedlake.ingestion.routing import find_orphaned_ids
from feedlake.layers import audits, gold, silver
from feedlake.maintenance.ledger import find_ledger_mismatches
from feedlake.monitoring import alerts, feeds, runs, tasks
from feedlake.plans.daily import TASK_LOG
from feedlake.profiling.lateness import profile_arrival_lag
from feedlake.quarantine import clusters, triage
from feedlake.storage.store import TableSpec
from feedlake.storage.warehouse import (
    BRONZE,
    CHECKPOINTS,
    LEDGER,
    QUARANTINE,
    RUN_LOG,
    Warehouse,
)


@dataclass(frozen=True)
class Reports:
    """Reports on `warehouse` at time `clock`. Each mirrors the snapshot query of the same name."""

    warehouse: Warehouse
    clock: datetime

    def _read(self, *specs: TableSpec) -> list[DataFrame]:
        return [self.warehouse.store(spec).read() for spec in specs]

    def checkpoint_staleness(self) -> DataFrame:
        """Report which feeds have not updated their checkpoint within a day."""
        return feeds.compute_checkpoint_ages(
            *self._read(CHECKPOINTS, LEDGER, RUN_LOG), self.clock
        )

    def alert_outbox(self) -> DataFrame:
        """Build alerts from the run log, task log and checkpoints."""
        logs = self._read(RUN_LOG, TASK_LOG)
        return alerts.build_all_alerts(*logs, self.checkpoint_staleness(), self.clock)

    def source_freshness(self) -> DataFrame:
        """Compute the freshness of each feed's ingested events."""
        return feeds.compute_data_freshness(
            *self._read(LEDGER, BRONZE, CHECKPOINTS), self.clock
        )

    def zero_record_streaks(self) -> DataFrame:
        """Find consecutive zero-record runs, which suggest an outage."""
        return runs.find_empty_streaks(*self._read(RUN_LOG))

    def quarantine_spikes(self) -> DataFrame:
        """Flag runs that quarantined far more records than usual."""
        return runs.flag_quarantine_spikes(*self._read(RUN_LOG))

    def quarantine_ratio_gate(self) -> DataFrame:
        """Evaluate each run's quarantine ratio against the quality gate."""
        return runs.evaluate_quarantine_gate(*self._read(RUN_LOG))

    def landed_per_run(self) -> DataFrame:
        """Reconcile the rows each run wrote with the counts it reported."""
        return runs.reconcile_row_counts(
            *self._read(RUN_LOG, LEDGER, BRONZE, QUARANTINE)
        )

    def daily_run_sla(self) -> DataFrame:
        """Report whether each daily run completed within its SLA."""
        return tasks.build_sla_report(*self._read(TASK_LOG))

    def quarantine_triage(self) -> DataFrame:
        """Rank each feed's quarantined records, newest first."""
        return triage.rank_by_recency(*self._read(QUARANTINE))

    def quarantine_failure_clusters(self) -> DataFrame:
        """Cluster quarantined records by failure cause."""
        return clusters.cluster_failures(*self._read(QUARANTINE))

    def silver_value_failures(self) -> DataFrame:
        """Find events that fail the silver layer's value check."""
        return silver.find_value_failures(*self._read(BRONZE, QUARANTINE))

    def silver_hidden_events(self) -> DataFrame:
        """Find bronze events excluded from silver because their ID is quarantined."""
        return audits.find_hidden_events(*self._read(BRONZE, QUARANTINE))

    def layer_reconciliation(self) -> DataFrame:
        """Reconcile each day's bronze rows with the downstream layers."""
        return audits.reconcile(*self._read(BRONZE, QUARANTINE))

    def gold_restatement_history(self) -> DataFrame:
        """Report how late-arriving events restated each day's metrics."""
        return gold.compute_restatements(
            silver.silver_rows(*self._read(BRONZE, QUARANTINE))
        )

    def late_arrival_profile(self) -> DataFrame:
        """Profile the arrival lag of bronze events."""
        return profile_arrival_lag(*self._read(BRONZE))

    def ledger_orphans(self) -> DataFrame:
        """Find ledger IDs whose feed has no checkpoint."""
        return find_orphaned_ids(*self._read(LEDGER, CHECKPOINTS))

    def silent_drop_audit(self) -> DataFrame:
        """Find mismatches between the ledger, bronze and quarantine tables."""
        return find_ledger_mismatches(*self._read(LEDGER, BRONZE, QUARANTINE))


REPORT_NAMES = [name for name in vars(Reports) if not name.startswith("_")]
