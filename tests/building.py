"""Helpers for building test inputs and inspecting results. All IDs and payloads are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from feedlake import schemas
from feedlake.session import create_local_df
from feedlake.sources.paging import PagedSource
from feedlake.storage.locations import Location
from feedlake.storage.store import Store

FIXED_NOW = datetime(2026, 7, 15, 12, tzinfo=UTC)


def july_timestamp(day: int, hour: int = 10) -> datetime:
    return datetime(2026, 7, day, hour, tzinfo=UTC)


def make_event(
    event_id: str | None, value: object = 1, time: str = "2026-07-01T10:00:00Z"
) -> tuple:
    """Build a raw feed record. The payload is an empty JSON object if `value` is None."""
    return event_id, time, json.dumps({} if value is None else {"value": value})


def make_paged_source(spark: SparkSession, **feeds: list[list[tuple]]) -> PagedSource:
    """Build a source from a list of pages per feed, with cursors '', 'p2', 'p3' and so on."""
    pages, records = [], []
    for feed, feed_pages in feeds.items():
        cursors = [
            "",
            *[f"p{page_no}" for page_no in range(2, len(feed_pages) + 1)],
            "",
        ]
        for page_no, page in enumerate(feed_pages, start=1):
            pages.append(
                (feed, page_no, cursors[page_no - 1], cursors[page_no], FIXED_NOW)
            )
            records += [
                (feed, page_no, pos, *record) for pos, record in enumerate(page)
            ]
    return PagedSource(
        create_local_df(spark, pages, schemas.FEED_PAGES),
        create_local_df(spark, records, schemas.FEED_RECORDS),
    )


def make_bronze_row(
    event_id: str, value: object = 1, day: int = 1, loaded: datetime = FIXED_NOW
) -> tuple:
    return event_id, july_timestamp(day), make_event(event_id, value)[2], loaded


def refusal(
    event_id: str,
    rule: str = "required_fields",
    feed: str = "shop",
    run: str = "run-1",
    at: datetime = FIXED_NOW,
    payload: str = "{}",
) -> tuple:
    return (
        event_id,
        july_timestamp(1),
        payload,
        rule,
        f"{rule} failed for {event_id}",
        feed,
        run,
        at,
    )


def make_ingest_run_row(
    day: int, ingested: int | None, quarantined: int = 0, feed: str = "shop"
) -> tuple:
    return (
        f"{feed}-{day}",
        feed,
        july_timestamp(day),
        july_timestamp(day, 11),
        1,
        ingested,
        0,
        quarantined,
        "p2",
    )


def make_bronze_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, schemas.RAW_EVENTS)


def make_quarantine_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, schemas.QUARANTINE_EVENTS)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column_values(df: DataFrame, column: str = "event_id") -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def inserted(store: Store, df: DataFrame, first_by: list[str] | None = None) -> int:
    """Insert rows that are not already in the store and return the number inserted."""
    return store.rows_gained_by(lambda: store.insert_absent(df, first_by))


def list_files(location: Location, pattern: str = "part-*") -> list[Path]:
    return sorted(Path(urlparse(location.path).path).rglob(pattern))


def read_json_lines(location: Location) -> list[dict]:
    """Parse the JSON Lines part files in a directory, in file and line order."""
    text = "".join(path.read_text(encoding="utf-8") for path in list_files(location))
    return [json.loads(line) for line in text.split("\n") if line]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_bytes(df: DataFrame) -> int:
    """Return the total bytes shuffled when `df` was collected."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            is_shuffle = node.nodeName().startswith("Shuffle")
            return is_shuffle * int(
                node.getRuntimeStatistics().sizeInBytes()
            ) + sum_shuffle_bytes(node.plan())
        children = node.children()
        return sum(sum_shuffle_bytes(children.apply(i)) for i in range(children.size()))

    return sum_shuffle_bytes(
        df._jdf.queryExecution().executedPlan().executedPlan().plan()
    )


def get_scan_ancestors(plan: str, scan: str) -> list[list[str]]:
    """Return the ancestors, nearest first, of each plan node whose text contains `scan`."""
    ancestors, stack = [], []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        stack = [
            (ancestor_depth, name)
            for ancestor_depth, name in stack
            if ancestor_depth < depth
        ]
        if scan in node:
            ancestors.append([name for _, name in reversed(stack)])
        stack.append((depth, node))
    return ancestors


def read_active_rows(store: Store) -> DataFrame:
    """Read all of a store's data files except those in superseded directories."""
    superseded_dirs = [
        Path(urlparse(folder).path) for folder in store.superseded_folders()
    ]
    active_files = [
        path
        for path in list_files(store.data)
        if not set(path.parents) & set(superseded_dirs)
    ]
    return store.spark.read.schema(store.spec.schema).parquet(*map(str, active_files))
