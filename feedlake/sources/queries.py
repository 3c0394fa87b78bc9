"""Queries for inspecting the source tables in a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.schemas import FEED, PAGE_KEY
from feedlake.sources import cursor_chains, page_dumps, paging
from feedlake.sources.snapshot import Snapshot
from feedlake.storage.scratch import new_scratch_location


def feed_pending_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pages that each feed's next run will read, with their `read_order`."""
    snapshot = Snapshot(spark, folder)
    read_plan = paging.plan_resume(
        snapshot.source(), snapshot.table("feed_checkpoints")
    )
    pages = read_plan.in_read_order().counted_pages()
    return pages.select(*PAGE_KEY, "read_order", "record_count", "is_end")


def cursor_chain_walk(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether a run resumed at each page would end, hit an unknown cursor or loop."""
    return cursor_chains.walk_cursors(Snapshot(spark, folder).table("feed_pages"))


def page_dump_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse captured response bodies into records, with one `corrupt` row per malformed body."""
    dumps = Snapshot(spark, folder).table("page_dumps")
    records = page_dumps.unpack_dumps(dumps, new_scratch_location(spark, "dumps"))
    content_cols = ["event_id", "occurred_at", "payload", "has_value", "next_cursor"]
    return records.select("dump_id", "pos", FEED, "corrupt", *content_cols)
