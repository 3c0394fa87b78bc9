"""Traverse pages by their cursor links rather than by page number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.chains import find_chain_ends, compute_distance_from_head
from feedlake.operators.joins import join_lookup
from feedlake.schemas import FEED
from feedlake.sources.paging import is_end_page

_PAGE_TO_NODE_COLUMNS = {FEED: "chain", "page_no": "node"}
_NODE_TO_PAGE_COLUMNS = {"chain": FEED, "node": "page_no"}


def _with_page_for_cursor(
    df: DataFrame, pages: DataFrame, cursor_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the feed's lowest page number whose cursor matches `cursor_col`."""
    pages_by_cursor = pages.groupBy(FEED, F.col("page_cursor").alias(cursor_col))
    lookup = pages_by_cursor.agg(F.min("page_no").alias(output_col))
    return join_lookup(
        df, lookup, [FEED, cursor_col], spread_by=["page_no"], how="left"
    )


def _link_pages(pages: DataFrame) -> DataFrame:
    linked_pages = _with_page_for_cursor(pages, pages, "next_cursor", "successor")
    return linked_pages.withColumn(
        "successor", F.when(~is_end_page(), F.col("successor"))
    )


def walk_cursors(pages: DataFrame) -> DataFrame:
    """Return the outcome of following the cursor chain from each page.

    `fate` is 'ends' for an end page, 'dangles' for a cursor with no matching page, or 'loops' for
    a cycle. `last_page_no` is the page where traversal stops and `hops` is the distance to it.
    """
    label = F.when(is_end_page(), "ends").otherwise("dangles").alias("label")
    links = _link_pages(pages).select(FEED, "page_no", "successor", label)
    chain_ends = find_chain_ends(
        links.withColumnsRenamed(_PAGE_TO_NODE_COLUMNS)
    ).withColumnsRenamed(_NODE_TO_PAGE_COLUMNS)
    return chain_ends.select(
        FEED,
        "page_no",
        F.coalesce("label", F.lit("loops")).alias("fate"),
        F.col("last_node").alias("last_page_no"),
        "hops",
    )


def pages_in_fetch_order(pages: DataFrame) -> DataFrame:
    """Return the distinct pages reachable from the initial cursor '', with their `fetch_order`."""
    first_pages = pages.filter(F.col("page_cursor") == "")
    links = _with_page_for_cursor(
        _link_pages(pages), first_pages, "page_cursor", "first_page"
    ).select(
        FEED,
        "page_no",
        "page_cursor",
        "next_cursor",
        "successor",
        F.col("page_no").eqNullSafe(F.col("first_page")).alias("is_head"),
    )
    reachable_pages = compute_distance_from_head(
        links.withColumnsRenamed(_PAGE_TO_NODE_COLUMNS)
    ).withColumnsRenamed(_NODE_TO_PAGE_COLUMNS)
    fetch_order = (F.col("steps") + 1).alias("fetch_order")
    return reachable_pages.select(
        FEED, "page_no", fetch_order, "page_cursor", "next_cursor"
    )
