"""Command-line interface with one subcommand per scheduled or manually triggered job.

Results are printed as JSON Lines. The exit status is 1 if a job's checks failed or a feed stopped
early, so that a scheduler can retry the job or block downstream tasks.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.ingestion.backends import open_backend
from feedlake.ingestion.options import RunOptions
from feedlake.ingestion.run import ingest
from feedlake.ingestion.writes import build_run_log_entries
from feedlake.layers.gold import refresh_gold
from feedlake.layers.transform import run_transform
from feedlake.maintenance import bootstrap, compaction, ledger
from feedlake.monitoring import alerts, webhook
from feedlake.monitoring.tasks import DAILY_TASKS, FAILED
from feedlake.plans import recovery
from feedlake.plans.daily import DailyRun
from feedlake.quality.contract_config import load_contracts
from feedlake.quality.dataset_contracts import check_contracts, read_datasets
from feedlake.quality.reports import CheckReport
from feedlake.quarantine import metrics, rendering, replay
from feedlake.registry import discover_snapshot_queries
from feedlake.reports import REPORT_NAMES, Reports
from feedlake.session import build_session, create_local_df
from feedlake.sources.snapshot import Snapshot
from feedlake.sources.web_api import HttpTransport, WebPages
from feedlake.storage.locations import Location
from feedlake.storage.warehouse import INGESTION_STATE, PRODUCTION, Warehouse
from feedlake.streaming.polling import poll_feeds

# `argparse` argument definitions for all subcommands.
CLI_ARGUMENTS = {
    "query": {
        "choices": discover_snapshot_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "report": {
        "choices": REPORT_NAMES,
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--location": {
        "required": True,
        "help": "where the warehouse, or file storage, lies",
    },
    "--target": {"default": PRODUCTION, "help": "the environment within the location"},
    "--source": {
        "required": True,
        "help": "the folder with the input tables, as <name>.parquet",
    },
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "the time of the run; by default now",
    },
    "--run-id": {"help": "names the run; keep it for a retry"},
    "--feeds": {"nargs": "+", "help": "run only these feeds"},
    "--storage": {"choices": ["table", "file"], "default": "table"},
    "--max-pages": {"type": int, "help": "the most pages that each feed reads"},
    "--no-validate": {
        "action": "store_false",
        "dest": "validate",
        "help": "trust the feeds",
    },
    "--fail-fast": {
        "action": "store_false",
        "dest": "quarantine",
        "help": "abort at a bad page",
    },
    "--alert-on": {
        "nargs": "*",
        "choices": ["zero-records", "quarantine"],
        "default": [],
    },
    "--url-template": {
        "required": True,
        "help": "a page's URL, with {feed} and {cursor} in it",
    },
    "--since": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "gold's last build",
    },
    "--contracts": {
        "help": "a TOML file of dataset contracts; by default the bundled one"
    },
    "--datasets": {
        "required": True,
        "help": "the folder with the datasets, as <table>.csv",
    },
    "--tasks": {"nargs": "+", "choices": DAILY_TASKS, "default": DAILY_TASKS},
    "--feed": {"help": "report on this feed only"},
    "--recent": {
        "type": int,
        "default": metrics.RECENT_LIMIT,
        "help": "how many runs to list",
    },
    "--json": {"action": "store_true", "help": "print JSON, not plain text"},
    "--days": {"nargs": 2, "type": date.fromisoformat, "metavar": ("FIRST", "LAST")},
    "--name-like": {"required": True, "help": "an SQL LIKE pattern of feed names"},
    "--keep-days": {
        "type": int,
        "default": 30,
        "help": "how long ids stay in the ledger",
    },
    "--event-type": {"default": alerts.TASK_FAILURE, "help": "the kind of alert"},
    "--job": {"default": DailyRun.name, "help": "the job that the alert is about"},
    "--task-id": {"help": "the task that the alert is about"},
    "--message": {"required": True, "help": "what happened"},
    "--webhook-url": {"help": "where to post the alerts; without it they stay pending"},
    "--passes": {
        "type": int,
        "default": 3,
        "help": "how often a pending alert is posted",
    },
    "--gate-threshold": {
        "type": float,
        "help": "fail a feed that quarantines this share or more",
    },
    "--target-mb": {
        "type": int,
        "default": 128,
        "help": "the size of a file or bucket, in MiB",
    },
    "--output": {
        "help": "write the rows to this new Parquet folder instead of printing them"
    },
}
_WAREHOUSE_FLAGS = ("--location", "--target")
_RUN_FLAGS = (*_WAREHOUSE_FLAGS, "--source", "--clock", "--run-id")


def _print_lines(lines_df: DataFrame) -> None:
    for (line,) in lines_df.toLocalIterator():
        print(line)


def _print_rows(df: DataFrame) -> None:
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    _print_lines(df.select(F.to_json(F.struct("*"), options)))


def _print_checks(report: CheckReport) -> bool:
    _print_rows(report.results)
    return report.passed


def _command(*flags: str) -> Callable[[Callable], Callable]:
    def decorator(method: Callable) -> Callable:
        method.flags = flags
        return method

    return decorator


class Commands:
    """Subcommand handlers. A handler returns False to signal failure."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self._spark = spark
        self._args = args
        provided_args = {
            name: value for name, value in vars(args).items() if value is not None
        }
        option_names = provided_args.keys() & {
            field.name for field in fields(RunOptions)
        }
        self._options = RunOptions(
            **{name: provided_args[name] for name in option_names}
        )

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self._spark, self._args.location, self._args.target)

    @cached_property
    def _inputs(self) -> Snapshot:
        return Snapshot(self._spark, self._args.source)

    def _emit(self, df: DataFrame) -> None:
        if self._args.output:
            df.write.parquet(self._args.output)
        else:
            _print_rows(df)

    @_command("query", "--source", "--output")
    def query(self) -> None:
        """Run a predefined query on a snapshot directory without modifying it."""
        self._emit(
            discover_snapshot_queries()[self._args.query](
                self._spark, self._args.source
            )
        )

    @_command("report", *_WAREHOUSE_FLAGS, "--clock", "--output")
    def report(self) -> None:
        """Run a report against a live warehouse."""
        self._emit(
            getattr(Reports(self._warehouse, self._options.clock), self._args.report)()
        )

    @_command(*_WAREHOUSE_FLAGS, "--source")
    def bootstrap(self) -> None:
        """Create the stores and load existing state into them."""
        state = {spec.name: self._inputs.table(spec.name) for spec in INGESTION_STATE}
        bootstrap.bootstrap(self._warehouse, state)
        _print_rows(bootstrap.build_inventory(self._warehouse))

    @_command(
        *_RUN_FLAGS,
        "--feeds",
        "--storage",
        "--max-pages",
        "--no-validate",
        "--fail-fast",
        "--alert-on"
    )
    def ingest(self) -> bool:
        """Resume the feeds from their cursors and ingest new records."""
        args = self._args
        backend = open_backend(self._spark, args.storage, args.location, args.target)
        run = ingest(self._inputs.source(), backend, self._options)
        if args.alert_on:
            alert_flags = "zero-records" in args.alert_on, "quarantine" in args.alert_on
            alerts_df = alerts.build_run_alerts(
                build_run_log_entries(run.summary, self._options), *alert_flags
            )
            self._warehouse.alerts.insert_absent(alerts_df)
        _print_rows(run.summary)
        stopped_dfs = [df for df in (run.outcome.aborts, run.not_run) if df is not None]
        for df in stopped_dfs:
            _print_rows(df.withColumn("stopped", F.lit(True)))
        return all(df.isEmpty() for df in stopped_dfs)

    @_command(
        *_WAREHOUSE_FLAGS,
        "--clock",
        "--run-id",
        "--feeds",
        "--max-pages",
        "--url-template"
    )
    def poll(self) -> bool:
        """Ingest the given feeds, or all checkpointed feeds, from a paginated web API."""
        warehouse = self._warehouse
        api = WebPages(HttpTransport(self._args.url_template))
        feeds_df = warehouse.checkpoints.read()
        if self._args.feeds:
            feeds_df = create_local_df(
                self._spark, zip(self._args.feeds), "pipeline_name STRING"
            )
        report_df = poll_feeds(warehouse, feeds_df, api, self._options)
        _print_rows(report_df)
        return report_df.filter("error IS NOT NULL").isEmpty()

    @_command(*_WAREHOUSE_FLAGS)
    def transform(self) -> bool:
        """Build silver and gold, and run the column tests."""
        return _print_checks(run_transform(self._warehouse))

    @_command(*_WAREHOUSE_FLAGS, "--clock", "--run-id")
    def repair_transform(self) -> bool:
        """Quarantine the events that fail the column tests, and publish gold once all pass."""
        return _print_checks(recovery.repair_transform(self._warehouse, self._options))

    @_command(*_WAREHOUSE_FLAGS, "--since")
    def refresh_gold(self) -> None:
        """Refresh gold incrementally, rewriting only the affected days."""
        print(
            json.dumps(
                {"refreshed_days": refresh_gold(self._warehouse, self._args.since)}
            )
        )

    @_command("--datasets", "--contracts")
    def check_contracts(self) -> bool:
        """Check CSV datasets against their pinned contracts."""
        config = load_contracts(self._args.contracts)
        tables = read_datasets(config, Location(self._spark, self._args.datasets))
        return _print_checks(check_contracts(config, tables))

    @_command(*_RUN_FLAGS, "--tasks", "--contracts", "--gate-threshold")
    def daily(self) -> bool:
        """Ingest, transform, and check the dataset contracts."""
        inputs = self._inputs
        config = load_contracts(self._args.contracts)
        datasets = {name: inputs.table(name) for name in config.schemas}
        job = DailyRun(
            self._warehouse, inputs.source(), datasets, self._options, config
        )
        task_states = replace(job, gate_threshold=self._args.gate_threshold).run(
            self._args.tasks
        )
        print(json.dumps(task_states))
        return FAILED not in task_states.values()

    @_command(*_WAREHOUSE_FLAGS, "--storage", "--feed", "--recent", "--json")
    def quarantine_report(self) -> None:
        """Summarize quarantine. With file storage, the location is a JSON Lines file or directory."""
        args = self._args
        if args.storage == "file":
            report_df = metrics.build_location_reports(
                Location(self._spark, args.location), args.recent
            )
            title = F.col("file_name")
        else:
            report_df = metrics.build_table_report(
                self._warehouse.quarantine.read(), args.feed, args.recent
            )
            title = None
        _print_lines(
            (rendering.as_json if args.json else rendering.as_text)(report_df, title)
        )

    @_command(*_RUN_FLAGS)
    def replay(self) -> None:
        """Replay quarantined records as requested by operators in the quarantine_fixes table."""
        warehouse = self._warehouse
        options = self._options
        fixes_df, records_df = self._inputs.tables("quarantine_fixes", "feed_records")
        _print_rows(replay.replay_corrected(warehouse, fixes_df, options.rules))
        _print_rows(replay.replay_from_source(warehouse, fixes_df, records_df, options))

    @_command(*_RUN_FLAGS, "--feeds", "--days")
    def backfill(self) -> bool:
        """Reset and re-ingest the feeds, or backfill only the event date range given by --days."""
        warehouse = self._warehouse
        source = self._inputs.source()
        if self._args.days:
            _print_rows(
                recovery.backfill_days(
                    warehouse, source, *self._args.days, self._options
                )
            )
            return run_transform(warehouse).passed
        return _print_checks(recovery.backfill(warehouse, source, self._options))

    @_command(*_RUN_FLAGS)
    def rebuild(self) -> bool:
        """Truncate all stores and rebuild the warehouse from the source."""
        source = self._inputs.source()
        return _print_checks(
            recovery.rebuild_warehouse(self._warehouse, source, self._options)
        )

    @_command(*_WAREHOUSE_FLAGS, "--name-like")
    def purge_feeds(self) -> None:
        """Delete the checkpoints and ledger rows of the feeds that match a pattern."""
        _print_rows(ledger.purge_feeds(self._warehouse, self._args.name_like))

    @_command(*_WAREHOUSE_FLAGS, "--clock", "--keep-days")
    def archive_ledger(self) -> None:
        """Move old ids from the ledger to its archive."""
        ledger.archive_ids(
            self._warehouse, self._options.clock - timedelta(self._args.keep_days)
        )

    @_command(*_WAREHOUSE_FLAGS, "--target-mb")
    def compact(self) -> None:
        """Compact small bronze files, resize the feed buckets, and list superseded directories."""
        warehouse = self._warehouse
        target_bytes = self._args.target_mb << 20
        compacted_days = compaction.compact_bronze(warehouse.bronze, target_bytes)
        for store in (warehouse.ledger, warehouse.quarantine):
            compaction.resize_buckets(store, target_bytes)
        stores = map(warehouse.store, INGESTION_STATE)
        superseded = [
            folder for store in stores for folder in store.superseded_folders()
        ]
        print(
            json.dumps(
                {"compacted_days": compacted_days, "superseded_folders": superseded}
            )
        )

    @_command(
        *_WAREHOUSE_FLAGS, "--event-type", "--job", "--message", "--run-id", "--task-id"
    )
    def raise_alert(self) -> None:
        """Record an alert manually or from a scheduler's failure hook, for send-alerts to post."""
        args, run_id = self._args, self._options.run_id
        alerts.record_job_alert(
            self._warehouse,
            args.event_type,
            args.job,
            args.message,
            run_id,
            args.task_id,
        )

    @_command(*_WAREHOUSE_FLAGS, "--clock")
    def gather_alerts(self) -> None:
        """Add alerts for runs, failed tasks, outages and stale checkpoints to the outbox."""
        alerts_df = Reports(self._warehouse, self._options.clock).alert_outbox()
        self._warehouse.alerts.insert_absent(alerts_df)

    @_command(*_WAREHOUSE_FLAGS, "--webhook-url", "--passes")
    def send_alerts(self) -> bool:
        """Post pending alerts to the webhook and print any that remain undelivered."""
        sender = webhook.make_http_sender(self._args.webhook_url)
        report = webhook.deliver_alerts(self._warehouse, sender, self._args.passes)
        _print_rows(report.results.filter("NOT delivered"))
        return report.passed


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedlake", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if hasattr(method, "flags"):
            subcommand = subcommands.add_parser(
                name.replace("_", "-"), help=method.__doc__
            )
            subcommand.set_defaults(method=method)
            for flag in method.flags:
                subcommand.add_argument(flag, **CLI_ARGUMENTS[flag])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    succeeded = args.method(Commands(spark or build_session(), args))
    return 1 if succeeded is False else 0
