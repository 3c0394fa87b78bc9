"""Prune skewed LSH buckets so that boilerplate does not make near-duplicate search quadratic.

Pages built from the same template share bands without being near duplicates, which skews their
buckets. A text can overlap with another component only in its common shingles: those that occur in
more than one component. Counting them takes linear time and gives two exact bounds for a
similarity threshold t:

- A text whose fraction of common shingles is below t has no new match in the skewed buckets.
- Two texts whose fractions are both below 2t / (1 + t) cannot match each other.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from feedlake.llm.minhash import MinHash, split_lowercase_words
from feedlake.operators.joins import join_lookup
from feedlake.operators.sparse_joins import filter_likely_matches
from feedlake.operators.tasks import map_partitions, iter_rows
from feedlake.storage.scratch import stage

# Sentinel component for texts that cannot match each other and so need no pairwise comparison.
ISOLATED = -1


def _find_skewed_groups(buckets: DataFrame, max_strangers: int) -> DataFrame:
    """Return the groups with more than `max_strangers` members outside their largest component."""
    component_sizes = buckets.groupBy("group", "component").count()
    is_skewed = F.sum("count") - F.max("count") > max_strangers
    return (
        component_sizes.groupBy("group")
        .agg(is_skewed.alias("crowded"))
        .filter("crowded")
    )


def _count_common_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return `node` and `n_common` for each text with at least one common shingle.

    Hash collisions can only increase the counts.
    """

    def hash_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for node, component, text in iter_rows(batches):
            hashes = map(
                xxh3_64_intdigest, minhash.shingles(split_lowercase_words(text))
            )
            yield node, component, np.fromiter(hashes, np.uint64).view(np.int64)

    schema = "node BIGINT, component BIGINT, shingles ARRAY<BIGINT>"
    shingle_sets = map_partitions(
        texts.select("node", "component", "text"), hash_shingles, schema, batch_rows=256
    )
    shingles = stage(shingle_sets, "sets").select(
        "node", "component", F.explode("shingles").alias("hash")
    )
    is_common = (F.min("component") < F.max("component")).alias("is_common")
    common_hashes = stage(
        shingles.groupBy("hash").agg(is_common).filter("is_common"), "common"
    )
    matches = join_lookup(
        filter_likely_matches(shingles, common_hashes, "hash"),
        common_hashes,
        ["hash"],
        ["node"],
    )
    return stage(matches.groupBy("node").agg(F.count("*").alias("n_common")), "counts")


def prune_skewed_buckets(
    buckets: DataFrame,
    labels: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    max_strangers: int,
) -> tuple[DataFrame, DataFrame]:
    """Return `buckets` and `labels` updated to yield fewer candidate pairs without losing matches.

    `labels` has one row per `node`, with its `component` and `n_shingles`. The staged `buckets` has
    one such row per node and `group`. Texts below the first bound in the module docstring are
    removed from the skewed groups. Texts below the second are relabelled `ISOLATED` if they are the
    smallest node of their component.
    """
    skewed_groups = stage(_find_skewed_groups(buckets, max_strangers), "crowded")
    if skewed_groups.isEmpty():
        return buckets, labels
    flagged = join_lookup(buckets, skewed_groups, ["group"], ["node"], "left")
    skewed_nodes = stage(
        flagged.filter("crowded").select("node", "component").distinct(), "crowd"
    )
    counts = _count_common_shingles(
        filter_likely_matches(texts, skewed_nodes, "node").join(skewed_nodes, "node"),
        minhash,
    )

    n_common = F.col("n_common")
    n_shingles = F.col("n_shingles")
    threshold_pct = minhash.percent
    can_match = 100 * n_common >= threshold_pct * n_shingles
    is_isolated = (100 + threshold_pct) * n_common < 2 * threshold_pct * n_shingles
    is_root = F.col("node") == F.col("component")
    component = F.when(is_isolated & is_root, ISOLATED).otherwise(F.col("component"))

    def relabel(df: DataFrame) -> DataFrame:
        return df.join(counts, "node", "left").withColumn("component", component)

    pruned = relabel(flagged).filter(F.col("crowded").isNull() | can_match)
    return stage(pruned.select(buckets.columns), "buckets"), relabel(labels).drop(
        "n_common"
    )
