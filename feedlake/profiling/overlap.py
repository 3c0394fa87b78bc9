"""Find feeds that process the same event ids and therefore contend for the same bronze rows.

To avoid a self-join over every id, ids are first grouped by feed set: the distinct set of feeds
that share an id. A million ids mirrored by the same feeds collapse into one feed set with an id
count, and every feed pair generated from a feed set appears in the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import is_blank
from feedlake.operators.joins import join_lookup
from feedlake.schemas import FEED, LEDGER_KEY
from feedlake.storage.scratch import stage

# Larger feed sets are split into tiles of about this many feeds to parallelize the self-join.
FEEDS_PER_TILE = 256


def _group_by_feed_set(feed_ids: DataFrame, feeds_per_tile: int) -> DataFrame:
    """Return a representative `event_id` per feed set, with its `ids` and `tiles` counts.

    A feed set is identified by its size and a 128-bit digest of its feeds. The digest is built by
    partial aggregation, so the feeds of a widely shared id are never collected into a list.
    """
    digest = [
        F.bit_xor(F.xxhash64(F.lit(half), FEED)).alias(half) for half in ("high", "low")
    ]
    return (
        feed_ids.groupBy("event_id")
        .agg(F.count("*").alias("feeds"), *digest)
        .filter("feeds > 1")
        .groupBy("feeds", "high", "low")
        .agg(F.min("event_id").alias("event_id"), F.count("*").alias("ids"))
        .select(
            "event_id", "ids", F.ceil(F.col("feeds") / feeds_per_tile).alias("tiles")
        )
    )


def shared_ids(ledger: DataFrame, feeds_per_tile: int = FEEDS_PER_TILE) -> DataFrame:
    """Return each pair of feeds that share non-blank ids, with the Jaccard index of their ids."""
    feed_ids = ledger.filter(~is_blank("event_id")).select(*LEDGER_KEY)
    feed_sets = stage(_group_by_feed_set(feed_ids, feeds_per_tile), "circles")
    members = stage(
        join_lookup(feed_ids, feed_sets, ["event_id"], spread_by=[FEED]), "members"
    )
    feed_tile = f"pmod(xxhash64({FEED}), tiles)"
    all_tiles = "explode(sequence(0L, tiles - 1))"
    left = members.selectExpr(
        "event_id",
        "ids",
        f"{FEED} AS feed_a",
        f"{feed_tile} AS tile_a",
        f"{all_tiles} AS tile_b",
    )
    right = members.selectExpr(
        "event_id",
        f"{FEED} AS feed_b",
        f"{all_tiles} AS tile_a",
        f"{feed_tile} AS tile_b",
    )
    overlaps = (
        left.join(right.hint("merge"), ["event_id", "tile_a", "tile_b"])
        .filter("feed_a < feed_b")
        .groupBy("feed_a", "feed_b")
        .agg(F.sum("ids").alias("shared_ids"))
    )
    id_counts = stage(feed_ids.groupBy(FEED).count(), "sizes")
    for side, other in ("ab", "ba"):
        side_counts = id_counts.selectExpr(
            f"{FEED} AS feed_{side}", f"count AS ids_{side}"
        )
        overlaps = join_lookup(
            overlaps, side_counts, [f"feed_{side}"], spread_by=[f"feed_{other}"]
        )
    jaccard = "shared_ids / (ids_a + ids_b - shared_ids) AS jaccard"
    return overlaps.selectExpr(
        "feed_a", "feed_b", "shared_ids", "ids_a", "ids_b", jaccard
    )
