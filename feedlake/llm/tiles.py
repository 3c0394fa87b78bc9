"""Split arbitrarily large groups into bounded-size tiles for pairwise comparison.

Members of the same connected component need no comparison. A group's largest component (its core)
is therefore only paired with the remaining members, and single-component groups produce no tiles.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from feedlake.operators.joins import join_lookup
from feedlake.operators.sparse_joins import filter_likely_matches
from feedlake.session import get_shuffle_partitions
from feedlake.storage.scratch import stage


def _compute_block_layouts(members: DataFrame, capacity: int) -> DataFrame:
    """Compute the core and non-core block counts for each group with multiple components."""
    components = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    groups = components.groupBy("group").agg(
        F.sum("weight").alias("total"),
        F.max(F.struct("weight", "component")).alias("largest"),
    )
    core = F.when(F.col("total") > capacity, F.col("largest"))
    core_weight = F.coalesce(core["weight"], F.lit(0))
    return groups.filter("largest.weight < total").select(
        "group",
        core["component"].alias("core"),
        F.ceil((F.col("total") - core_weight) / capacity).alias("rest_blocks"),
        F.ceil(core_weight / capacity).alias("core_blocks"),
    )


def tiles(members: DataFrame, node_attributes: DataFrame, capacity: int) -> GroupedData:
    """Build tiles that cover each cross-component pair of a group's members once.

    `members` is a staged table of `group`, `node`, `component` and a positive `weight`. Members are
    hashed into blocks with a total weight of about `capacity`. A tile is a pair of blocks, `left`
    and `right`, which may be equal. Each row includes its `own_block` and its `node_attributes`.
    """
    node_hash = F.xxhash64("node")
    n_rest = F.col("rest_blocks")
    n_core = F.col("core_blocks")
    in_core = F.col("component").eqNullSafe(F.col("core"))
    block = F.when(in_core, n_rest + F.pmod(node_hash, n_core)).otherwise(
        F.pmod(node_hash, n_rest)
    )
    layouts = stage(_compute_block_layouts(members, capacity), "layouts")
    assignments = join_lookup(members, layouts, ["group"], ["node"]).select(
        "group",
        "node",
        "component",
        block.alias("own_block"),
        F.when(in_core, n_rest).otherwise(n_rest + n_core).alias("partners"),
    )
    assignments = stage(assignments, "placed")
    partner_block = F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    return (
        assignments.join(
            filter_likely_matches(node_attributes, assignments, "node"), "node"
        )
        .withColumn("partner", partner_block)
        .withColumn("left", F.least("own_block", "partner"))
        .withColumn("right", F.greatest("own_block", "partner"))
        # Tiles are compute-heavy for their size, so keep AQE from coalescing these partitions.
        .repartition(
            get_shuffle_partitions(members.sparkSession), "group", "left", "right"
        )
        .groupBy("group", "left", "right")
    )
