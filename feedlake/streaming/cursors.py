"""Streaming reads of cursor-paginated sources, checkpointed by each feed's cursor.

Each row of the stream is a request holding one feed's cursor. A micro-batch fetches a limited
number of pages per request, passes them to a handler, and writes the next cursors as input for the
following batch. Progress is therefore a distributed table that scales with the number of feeds.
The stream ends once every feed has reached its last page or a previously fetched cursor.
"""

import math
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators.joins import prefilter_keys, exclude_existing_keys
from feedlake.operators.ordering import first_row_per_group
from feedlake.schemas import FEED, PAGE_KEY
from feedlake.session import run_concurrently
from feedlake.sources.cursor_chains import pages_in_fetch_order
from feedlake.sources.paging import PagedSource, join_feed_values
from feedlake.storage.locations import Location
from feedlake.storage.scratch import stage
from feedlake.streaming.runner import StreamRunner

# A request for the page at `page_cursor`. `fetch_order` is the page's sequence number in its feed.
REQUEST_SCHEMA = "pipeline_name STRING, page_cursor STRING, fetch_order BIGINT"
FETCHED_RECORD_SCHEMA = (
    "pipeline_name STRING, page_no BIGINT, pos BIGINT, fetch_order BIGINT, event_id STRING, "
    "occurred_at STRING, payload STRING"
)

_CURSOR_KEY = [FEED, "page_cursor"]


class PageFetcher(Protocol):
    """A source that fetches pages by cursor."""

    page_schema: str

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch a batch of pages from each cursor on, as `REQUEST_SCHEMA` plus `next_cursor`."""


class CursorStream:
    """A single resumable pass over the feeds, with its progress stored in `state_dir`.

    `batch_handler` receives each batch's pages and batch ID, and must be idempotent.
    """

    def __init__(
        self,
        state_dir: Location,
        fetcher: PageFetcher,
        batch_handler: Callable[[DataFrame, int], None],
    ) -> None:
        self._requests = state_dir / "cursors"
        self._pages = state_dir / "pages"
        self._runner = StreamRunner(state_dir / "progress")
        self._fetcher = fetcher
        self._handle = batch_handler

    def begin(self, cursors: DataFrame) -> None:
        """Initialize each feed at its `saved_cursor`. Does nothing if already initialized."""
        requests = cursors.selectExpr(
            FEED, "saved_cursor AS page_cursor", "1L AS fetch_order"
        )
        (self._requests / "for-batch-0").write_once(lambda: requests)

    def fetched_pages(self) -> DataFrame:
        """Return all pages fetched so far."""
        return self._pages.read_parquet(self._fetcher.page_schema)

    def step(self) -> bool:
        """Run one batch from the saved cursors and return whether any feed has more pages."""
        requests = self._requests.stream_parquet(REQUEST_SCHEMA)
        self._runner.for_each_batch(requests, self._advance).awaitTermination()
        return len(self._requests.matches("for-batch-*")) > len(
            self._pages.matches("batch-*")
        )

    def drain(self) -> None:
        """Run batches until every feed is exhausted."""
        while self.step():
            pass

    def _not_yet_fetched(self, df: DataFrame) -> DataFrame:
        return exclude_existing_keys(
            df, prefilter_keys(self.fetched_pages(), df, _CURSOR_KEY), _CURSOR_KEY
        )

    def _new_pages(self, requests: DataFrame) -> DataFrame:
        """Fetch new pages, staging them before any shuffle as fetching may be nondeterministic."""
        return self._not_yet_fetched(stage(self._fetcher.fetch(requests), "fetched"))

    def _advance(self, requests: DataFrame, batch_id: int) -> None:
        """Process a batch, persisting its pages first so that a retry sees the same input."""
        batch_dir = self._pages / f"batch-{batch_id}"
        batch_dir.write_once(lambda: self._new_pages(requests))
        pages = batch_dir.read_parquet(self._fetcher.page_schema)
        run_concurrently(
            batch_dir.spark,
            lambda: self._handle(pages, batch_id),
            lambda: self._request_more(pages, batch_id),
        )

    def _request_more(self, pages: DataFrame, batch_id: int) -> None:
        next_requests = (
            first_row_per_group(pages, [FEED], [F.desc("fetch_order")])
            .filter("next_cursor != ''")
            .selectExpr(
                FEED, "next_cursor AS page_cursor", "fetch_order + 1 AS fetch_order"
            )
        )
        pending_requests = stage(self._not_yet_fetched(next_requests), "requests")
        if not pending_requests.isEmpty():
            (self._requests / f"for-batch-{batch_id + 1}").write_once(
                lambda: pending_requests
            )


class StoredPages:
    """Serves a `PagedSource` by cursor, splitting the longest feed into about `batches` batches.

    Cursor chains are resolved once up front, so fetching is a lookup by position rather than one
    join per page. Each batch contains at most `max_pages_per_batch` pages per feed.
    """

    page_schema = f"{REQUEST_SCHEMA}, next_cursor STRING, page_no BIGINT"

    def __init__(
        self, source: PagedSource, batches: int, max_pages_per_batch: int = 10**6
    ) -> None:
        self._records = source.records
        self._chains = stage(pages_in_fetch_order(source.pages), "chains")
        (max_length,) = self._chains.agg(F.max("fetch_order")).first()
        self._pages_per_batch = min(
            math.ceil((max_length or 1) / batches), max_pages_per_batch
        )

    def first_cursors(self) -> DataFrame:
        """Return the initial cursor ('') for each feed that has a first page."""
        return self._chains.filter("fetch_order = 1").selectExpr(
            FEED, "page_cursor AS saved_cursor"
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        start_positions = self._chains.join(requests, _CURSOR_KEY, "left_semi")
        start_positions = start_positions.selectExpr(FEED, "fetch_order AS start")
        offset = F.col("fetch_order") - F.col("start")
        pages = join_feed_values(self._chains, start_positions)
        return pages.filter(offset.between(0, self._pages_per_batch - 1)).drop("start")

    def records_on(self, pages: DataFrame) -> DataFrame:
        """Return the records on the given pages, with schema `FETCHED_RECORD_SCHEMA`."""
        records = self._records.join(pages.select(*PAGE_KEY, "fetch_order"), PAGE_KEY)
        return records.select(*schemas.column_names(FETCHED_RECORD_SCHEMA))
