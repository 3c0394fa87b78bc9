"""Traverse linked lists of any length, including merges and cycles, in O(log n) iterations.

The input has one row per node: `chain` (the group key; links never cross groups), `node` (a numeric
ID) and `successor` (another node in the group, or null).

Most links point to the next higher node. These sequences are first contracted into segments using
a bounded window, so only the last node of each segment (its tail) takes part in pointer doubling.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.joins import join_lookup, union_all
from feedlake.storage.scratch import stage

# A segment stays within a block of 2**16 node IDs, which bounds window partitions and later joins.
_BLOCK_BITS = 16


def _build_segments(links: DataFrame) -> DataFrame:
    """Add `tail`, the last node of each node's segment, and `to_tail`, the distance to it."""
    desc_window = Window.partitionBy("chain", "_block").orderBy(F.desc("node"))
    links_to_next = F.coalesce(
        F.col("successor") == F.lag("node").over(desc_window), F.lit(False)
    )
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = links.withColumn("_block", F.shiftright("node", _BLOCK_BITS)).withColumns(
        {
            "_is_tail": ~links_to_next,
            "_place": F.row_number().over(desc_window).cast("long"),
        }
    )
    tail_rank = F.max(F.when(F.col("_is_tail"), F.col("_place"))).over(running_window)
    segments = ranked.select(
        *links.columns,
        F.min(F.when(F.col("_is_tail"), F.col("node")))
        .over(running_window)
        .alias("tail"),
        (F.col("_place") - tail_rank).alias("to_tail"),
    )
    return stage(segments, "segments")


def _advance(
    pointers: DataFrame, next_pointers: DataFrame, *extra_cols: str
) -> DataFrame:
    """Replace each `target` with that node's target in `next_pointers`, summing the `hops`."""
    lookup = next_pointers.select(
        "chain",
        F.col("node").alias("target"),
        F.struct("target", "hops", *extra_cols).alias("onward"),
    )
    return join_lookup(
        pointers, lookup, ["chain", "target"], spread_by=["node"]
    ).select(
        "chain",
        "node",
        "onward.target",
        (F.col("hops") + F.col("onward.hops")).alias("hops"),
        *[f"onward.{column}" for column in extra_cols],
    )


def _build_tail_pointers(segments: DataFrame) -> DataFrame:
    """Return the next tail (`target`) and the `hops` to it for each tail that has a successor."""
    linked_tails = segments.filter(
        (F.col("to_tail") == 0) & F.col("successor").isNotNull()
    )
    return _advance(
        linked_tails.selectExpr("chain", "node", "successor AS target", "1L AS hops"),
        segments.selectExpr("chain", "node", "tail AS target", "to_tail AS hops"),
    )


def find_chain_ends(links: DataFrame) -> DataFrame:
    """Find each node's terminal node (`last_node`), the `hops` to it, and its `label`.

    `links` must have a `label` column that is non-null for nodes without a successor. All three
    output columns are null for nodes whose path leads into a cycle.
    """
    segments = _build_segments(links)
    is_unresolved = F.col("label").isNull()
    terminals = segments.filter(F.col("successor").isNull()).selectExpr(
        "chain", "node", "node AS target", "0L AS hops", "label"
    )
    tails = stage(union_all(terminals, _build_tail_pointers(segments)), "tails")
    previous_count = None
    unresolved_count = tails.filter(is_unresolved).count()
    # Each iteration resolves at least one remaining acyclic path, so no progress means only cycles.
    while unresolved_count not in (0, previous_count):
        advanced = _advance(tails.filter(is_unresolved).drop("label"), tails, "label")
        tails = stage(union_all(tails.filter(~is_unresolved), advanced), "tails")
        previous_count = unresolved_count
        unresolved_count = tails.filter(is_unresolved).count()
    resolved = tails.filter(~is_unresolved).withColumnRenamed("node", "tail")
    return (
        segments.drop("label")
        .join(resolved, ["chain", "tail"], "left")
        .selectExpr(
            "chain", "node", "target AS last_node", "to_tail + hops AS hops", "label"
        )
    )


def compute_distance_from_head(links: DataFrame) -> DataFrame:
    """Return the nodes reachable from each group's head, with the shortest distance as `steps`.

    `links` must have an `is_head` column that is true for at most one node per group. Its other
    columns are preserved.
    """
    segments = _build_segments(links)
    heads = segments.filter("is_head")
    pointers = stage(_build_tail_pointers(segments), "pointers")
    visited = heads.selectExpr("chain", "tail AS node", "to_tail AS steps")
    jump_pointers = pointers
    visited_count = visited.count()
    while True:
        next_nodes = visited.join(jump_pointers, ["chain", "node"]).selectExpr(
            "chain", "target AS node", "steps + hops AS steps"
        )
        paths_by_node = union_all(visited, next_nodes).groupBy("chain", "node")
        visited = stage(paths_by_node.agg(F.min("steps").alias("steps")), "reached")
        previous_count = visited_count
        visited_count = visited.count()
        if visited_count == previous_count:
            break
        jump_pointers = stage(_advance(jump_pointers, jump_pointers), "leaps")

    # A path enters a segment once, or twice if it cycles back to an earlier node in that segment.
    entry_points = union_all(
        heads.selectExpr(
            "chain", "tail", "to_tail AS entry_to_tail", "to_tail AS tail_steps"
        ),
        visited.join(pointers, ["chain", "node"]).selectExpr(
            "chain",
            "target AS tail",
            "hops - 1 AS entry_to_tail",
            "steps + hops AS tail_steps",
        ),
    )
    return (
        segments.join(entry_points, ["chain", "tail"])
        .filter(F.col("to_tail") <= F.col("entry_to_tail"))
        .groupBy("tail", *links.columns)
        .agg(F.min(F.col("tail_steps") - F.col("to_tail")).alias("steps"))
        .drop("tail")
    )
