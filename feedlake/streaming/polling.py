"""Polling paginated web APIs and ingesting their records into the warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import null_to_empty
from feedlake.ingestion import routing, writes
from feedlake.ingestion.options import RunOptions
from feedlake.operators.joins import left_join_all
from feedlake.operators.ordering import first_row_per_group
from feedlake.schemas import FEED, PAGE_KEY, RECORD_KEY
from feedlake.sources.page_dumps import parse_bodies
from feedlake.sources.web_api import WebPages
from feedlake.storage.scratch import stage
from feedlake.storage.warehouse import Warehouse
from feedlake.streaming.cursors import CursorStream
from feedlake.streaming.ingestion import BatchIngestion


def _parse_page_records(pages: DataFrame) -> DataFrame:
    """Parse response bodies into records.

    A malformed body becomes a single record with no timestamp, which is later quarantined.
    """
    parsed = parse_bodies(pages.filter("error IS NULL").select(*PAGE_KEY, "body"))
    id_expr = "IF(corrupt, 'unreadable-page-' || sha2(body, 256), event_id) AS event_id"
    return parsed.selectExpr(
        *RECORD_KEY, id_expr, "occurred_at", "nvl(body, payload) AS payload"
    )


def _get_resume_cursors(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Return each feed's resume cursor. Failed pages and non-empty final pages are refetched."""
    non_empty_pages = records.select(
        *PAGE_KEY, F.lit(True).alias("has_records")
    ).distinct()
    last_pages = first_row_per_group(pages, [FEED], [F.desc("page_no")]).join(
        non_empty_pages, PAGE_KEY, "left"
    )
    needs_refetch = "error IS NOT NULL OR (next_cursor = '' AND has_records)"
    cursor_expr = f"IF({needs_refetch}, page_cursor, next_cursor) AS saved_cursor"
    return stage(last_pages.selectExpr(FEED, cursor_expr), "cursors")


def poll_feeds(
    warehouse: Warehouse, feeds: DataFrame, api: WebPages, options: RunOptions
) -> DataFrame:
    """Fetch each feed from its checkpoint to its last page, ingesting the pages in micro-batches.

    Reusing a run ID resumes that poll; a new run ID starts the next one. Raw responses are kept in
    the run directory. A feed stops early after `options.max_pages` pages, and the next poll
    continues from there. Returns one summary row per feed, with `error` set if a failure prevented
    the feed from being read to the end.
    """
    if options.max_pages is not None:
        api = replace(api, max_pages=options.max_pages)
    ingestion = BatchIngestion(warehouse, options)

    def ingest_pages(pages: DataFrame, batch_id: int) -> None:
        pages = pages.withColumn("page_no", F.col("fetch_order"))
        records = stage(_parse_page_records(pages), "records")
        ingestion(records, batch_id)
        writes.save_cursors(
            warehouse, _get_resume_cursors(pages, records), options.clock
        )

    stream = CursorStream(
        warehouse.location / "runs" / options.folder_name, api, ingest_pages
    )
    checkpoints = (
        feeds.select(FEED).distinct().join(warehouse.checkpoints.read(), FEED, "left")
    )
    stream.begin(checkpoints.withColumn("saved_cursor", null_to_empty("saved_cursor")))
    stream.drain()

    pages_by_feed = stream.fetched_pages().groupBy(FEED)
    report = left_join_all(
        pages_by_feed.agg(
            F.count("next_cursor").alias("pages_read"),
            F.sum(F.col("attempts") - 1).alias("retries"),
            F.max("error").alias("error"),
        ),
        [FEED],
        ingestion.decisions().groupBy(FEED).agg(*routing.outcome_counts()),
        warehouse.checkpoints.read().select(FEED, "saved_cursor"),
    )
    return report.fillna(0)
