"""Orchestrate an ingestion run over any number of feeds."""

import logging
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from feedlake.functions.json_values import build_json_envelope
from feedlake.ingestion.backends import Backend
from feedlake.ingestion.options import RunOptions
from feedlake.ingestion.outcome import (
    RunOutcome,
    abort_at_unstorable_pages,
    compute_outcome,
)
from feedlake.operators.joins import estimate_size_bytes
from feedlake.schemas import RECORD_KEY
from feedlake.session import run_concurrently
from feedlake.sources.paging import PagedSource, plan_resume, join_feed_values
from feedlake.storage.locations import Location

log = logging.getLogger(__name__)

# Uncompressed JSON is several times larger than the same records stored in a table.
MAX_UNCOMPRESSED_SOURCE_BYTES = 1 << 20


@dataclass(frozen=True)
class RunResult:
    """The result of a completed run.

    `output` contains the JSON Lines folders `landed` and `summary`, plus `aborts` for a run in which
    feeds can abort. The files in `landed` are gzipped, unless the source is known to be within
    `MAX_UNCOMPRESSED_SOURCE_BYTES`. `not_run` lists the feeds whose checkpoint file was unreadable.
    """

    outcome: RunOutcome
    output: Location
    not_run: DataFrame | None

    @property
    def summary(self) -> DataFrame:
        """One row per feed that ran; see `RunOutcome.summary`."""
        return self.outcome.summary


def _write_landed_records(
    outcome: RunOutcome, options: RunOptions, output: Location
) -> None:
    json_line = build_json_envelope(
        [*RECORD_KEY, "event_id", "occurred_at"], "payload", options.validate
    )
    is_small = (
        estimate_size_bytes(outcome.reading.source.records)
        <= MAX_UNCOMPRESSED_SOURCE_BYTES
    )
    compression = "none" if is_small else "gzip"
    outcome.landed.select(json_line).write.text(
        (output / "landed").path, compression=compression
    )


def _write_reports(outcome: RunOutcome, output: Location) -> None:
    outcome.summary.write.json((output / "summary").path, ignoreNullFields=False)
    if outcome.aborts is not None:
        outcome.aborts.write.json((output / "aborts").path)


def ingest(source: PagedSource, backend: Backend, options: RunOptions) -> RunResult:
    """Resume each feed from its saved cursor, write new records, and checkpoint progress.

    Rows are written before their ids and cursors, so an interrupted run can be retried without
    duplicating ids in bronze. Missing tables and folders are created.
    """
    source = source.only(options.feeds)
    state = backend.load_progress(options.feeds)
    if state.unreadable is not None:
        eligible_pages = join_feed_values(source.pages, state.unreadable, "left_anti")
        source = replace(source, pages=eligible_pages)
    reading = plan_resume(source, state.cursors, options.max_pages)
    outcome = compute_outcome(reading, state.known_ids, options)
    if backend.use_bronze and not options.validate:
        outcome = abort_at_unstorable_pages(outcome)

    output = (
        backend.location / "runs" / options.folder_name / f"attempt-{uuid.uuid4().hex}"
    )
    run_concurrently(
        output.spark,
        lambda: backend.store_rows(outcome, options),
        lambda: _write_landed_records(outcome, options, output),
        lambda: _write_reports(outcome, output),
    )
    backend.save_progress(state, outcome, options)
    log.info(
        "run %s is done; its records and summary are in %s", options.run_id, output.path
    )
    return RunResult(outcome, output, state.unreadable)
