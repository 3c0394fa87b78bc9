"""Plan which pages and records the next run reads when resuming cursor-paginated feeds.

All feeds are resolved together using aggregations and joins. No step iterates over a feed page by
page or requires all of a feed's pages in a single task.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import null_to_empty
from feedlake.operators.joins import (
    union_distinct_keys,
    can_broadcast,
    join_lookup,
    exclude_existing_keys,
)
from feedlake.operators.ordering import top_n_per_group, with_row_number
from feedlake.schemas import FEED, PAGE_KEY
from feedlake.storage.scratch import stage


@dataclass(frozen=True)
class PagedSource:
    """Source data for feeds: one row per page (`FEED_PAGES`) and per record (`FEED_RECORDS`)."""

    pages: DataFrame
    records: DataFrame

    def only(self, feeds: list[str] | None) -> "PagedSource":
        """Filter the source to `feeds`, or return it unchanged if `feeds` is None."""
        if feeds is None:
            return self
        feed_filter = F.col(FEED).isin(feeds)
        return PagedSource(
            self.pages.filter(feed_filter), self.records.filter(feed_filter)
        )


@dataclass(frozen=True)
class Reading:
    """A read plan describing the subset of a source that one run reads.

    `feeds` has one row per feed in the run, with its `saved_cursor` (null without a checkpoint).
    `pages` contains the source pages selected for reading, with an `is_end` flag.
    """

    source: PagedSource
    feeds: DataFrame
    pages: DataFrame
    max_pages: int | None = None

    @cached_property
    def records(self) -> DataFrame:
        """The records on the selected pages.

        If the pages are too large to broadcast but the per-feed page ranges are not, filter by
        range instead, then exclude the rare page numbers that are missing from `pages`. This
        avoids shuffling payloads.
        """
        records = self.source.records
        if not can_broadcast(self.pages):
            bounds = F.min("page_no").alias("first_page"), F.max("page_no").alias(
                "last_page"
            )
            page_ranges = stage(
                self.pages.groupBy(F.col(FEED).alias("feed")).agg(*bounds), "spans"
            )
            if can_broadcast(page_ranges):
                in_range = F.expr(
                    f"{FEED} = feed AND page_no BETWEEN first_page AND last_page"
                )
                records = records.join(F.broadcast(page_ranges), in_range, "left_semi")
                page_keys = records.select(*PAGE_KEY).distinct()
                unmatched_keys = stage(
                    exclude_existing_keys(page_keys, self.pages, PAGE_KEY), "unlisted"
                )
                return records.join(unmatched_keys, PAGE_KEY, "left_anti")
        return records.join(self.pages, PAGE_KEY, "left_semi")

    def counted_pages(self) -> DataFrame:
        """Return the selected pages with their `record_count`."""
        # Aggregating first is cheaper than a join that would shuffle the records.
        records = self.records if can_broadcast(self.pages) else self.source.records
        counts = records.groupBy(*PAGE_KEY).agg(F.count("*").alias("record_count"))
        return self.pages.join(counts, PAGE_KEY, "left").fillna({"record_count": 0})

    def in_read_order(self) -> "Reading":
        """Return a copy of this plan whose pages have a one-based `read_order` within each feed."""
        pages = with_row_number(self.pages, [FEED], ["page_no"], "read_order")
        return Reading(self.source, self.feeds, pages, self.max_pages)

    def progress(self) -> DataFrame:
        """Return each feed's `pages_read`, `records_read`, `capped` and `final_cursor` to save.

        A run that reaches neither an end page nor `max_pages` makes one more request and gets an
        empty page, which resets the cursor. For a non-empty end page, the page's own cursor is
        saved so that the next run picks up any records appended to it.
        """
        last_page = F.struct("is_end", "page_cursor", "next_cursor", "record_count")
        feed_stats = (
            self.counted_pages()
            .groupBy(FEED)
            .agg(
                F.count("*").alias("listed_pages"),
                F.sum("record_count").alias("records_read"),
                F.max_by(last_page, "page_no").alias("last"),
            )
        )
        reached_end = F.coalesce("last.is_end", F.lit(False))
        is_capped = ~reached_end & F.col("listed_pages").eqNullSafe(self.max_pages)
        final_cursor = (
            F.when(
                reached_end & (F.col("last.record_count") > 0),
                F.col("last.page_cursor"),
            )
            .when(reached_end, null_to_empty("last.next_cursor"))
            .when(
                is_capped, F.coalesce("last.next_cursor", null_to_empty("saved_cursor"))
            )
            .otherwise("")
        )
        return (
            self.feeds.join(feed_stats, FEED, "left")
            .fillna({"listed_pages": 0, "records_read": 0})
            .select(
                FEED,
                (
                    F.col("listed_pages") + (~reached_end & ~is_capped).cast("long")
                ).alias("pages_read"),
                "records_read",
                is_capped.alias("capped"),
                final_cursor.alias("final_cursor"),
            )
        )


def is_end_page() -> Column:
    """Return a predicate for pages whose `next_cursor` is null, empty or their own cursor."""
    return (null_to_empty("next_cursor") == "") | (
        F.col("next_cursor") == F.col("page_cursor")
    )


def join_feed_values(
    df: DataFrame, feed_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join pages or records to a lookup with one row per feed, using `page_no` to reduce skew."""
    return join_lookup(df, feed_lookup, [FEED], spread_by=["page_no"], how=how)


def plan_resume(
    source: PagedSource, checkpoints: DataFrame, max_pages: int | None = None
) -> Reading:
    """Build a read plan for every feed that has pages or a checkpoint.

    Each feed starts at the page matching its saved cursor ('' without a checkpoint) and is read in
    page order through the first end page, up to a limit of `max_pages` pages.
    """
    if max_pages is not None and max_pages < 0:
        raise ValueError(f"max_pages cannot be negative: {max_pages}")
    pages = source.pages.withColumn("is_end", is_end_page())
    cursors = checkpoints.select(FEED, "saved_cursor")
    start_pages = (
        join_feed_values(pages, cursors, "left")
        .filter(F.col("page_cursor") == null_to_empty("saved_cursor"))
        .groupBy(FEED)
        .agg(F.min("page_no").alias("first_page"))
    )
    remaining_pages = join_feed_values(pages, start_pages).filter(
        F.col("page_no") >= F.col("first_page")
    )
    if max_pages is not None:
        remaining_pages = top_n_per_group(
            remaining_pages, [FEED], ["page_no"], max_pages, "read_order"
        )
    first_end_page = F.min(F.when(F.col("is_end"), F.col("page_no")))
    page_ranges = remaining_pages.groupBy(FEED).agg(
        F.min("page_no").alias("first_page"),
        F.coalesce(first_end_page, F.max("page_no")).alias("last_page"),
    )
    pending_pages = join_feed_values(pages, page_ranges).filter(
        "page_no BETWEEN first_page AND last_page"
    )
    feeds = union_distinct_keys(FEED, pages, cursors).join(cursors, FEED, "left")
    return Reading(
        source, feeds, stage(pending_pages.select(*pages.columns), "pending"), max_pages
    )
