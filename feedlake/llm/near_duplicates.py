"""Cluster near-duplicate documents with b-bit MinHash, without materializing all pairs in a bucket.

1. Compute a sketch for each text and deduplicate texts with identical word sequences.
2. Bucket texts by LSH band and compare each with a single member, the bucket's pivot.
   This connects a cluster of near-identical texts in linear time, regardless of its size.
3. Prune skewed buckets of dissimilar texts using exact bounds, also in linear time.
4. Search buckets that still span multiple components in tiles, comparing signatures only.
5. Group the resulting matches into neighbourhoods and search their tiles using full shingle sets.

Every pair that shares a band is therefore tested, unless it is already connected or cannot match.
Signature estimates only select candidates: every edge is verified against the actual shingles.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.components import EDGE_SCHEMA, connected_components
from feedlake.llm.crowds import ISOLATED, prune_skewed_buckets
from feedlake.llm.documents import (
    KEY_TYPE,
    document_key,
    select_kept_documents,
    text_or_empty,
)
from feedlake.llm.minhash import MinHash, split_lowercase_words
from feedlake.llm.tiles import tiles
from feedlake.operators.joins import join_lookup, union_all
from feedlake.operators.sparse_joins import filter_likely_matches, anti_join_sparse
from feedlake.operators.tasks import map_partitions, iter_rows
from feedlake.storage.scratch import stage

# Capacity of one tile block. A text is weighted by its shingle count, floored at _MIN_SHINGLES.
BLOCK_SIGNATURES = 256
BLOCK_SHINGLES = 100_000
_MIN_SHINGLES = 100

# Above this many members outside a bucket's largest component, counting shingles is cheaper
# than a tiled search.
MAX_STRANGERS = 512

_SKETCH_SCHEMA = f"""
    key {KEY_TYPE}, digest BINARY, n_shingles BIGINT,
    bands ARRAY<BIGINT>, signature ARRAY<BIGINT>"""


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each row's sketch and assign a unique `node` ID. Wordless texts get a null sketch."""

    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for key, text in iter_rows(batches):
            if words := split_lowercase_words(text):
                yield key, hashlib.sha256(b" ".join(words)).digest(), *minhash.sketch(
                    words
                )
            else:
                yield key, None, 0, None, None

    sketches = map_partitions(texts, sketch_partition, _SKETCH_SCHEMA)
    return stage(
        sketches.withColumn("node", F.monotonically_increasing_id()), "sketches"
    )


def _with_pivots(df: DataFrame) -> DataFrame:
    """Add the pivot (minimum `node`) of each `group` as `parent` and drop the pivot rows."""
    groups = df.groupBy("group").agg(
        F.min("node").alias("parent"), F.count("*").alias("size")
    )
    pivots = stage(groups.filter("size > 1").drop("size"), "pivots")
    joined = join_lookup(
        filter_likely_matches(df, pivots, "group"), pivots, ["group"], ["node"]
    )
    return stage(joined.filter("node != parent"), "members")


def _pivot_links(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Filter member-pivot `pairs` by estimated similarity, then verify them with exact Jaccard."""

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for node, parent, *texts in iter_rows(batches):
            node_set, parent_set = (
                minhash.shingles(split_lowercase_words(text)) for text in texts
            )
            if minhash.is_link(
                len(node_set & parent_set), len(node_set), len(parent_set)
            ):
                yield node, parent

    def join_endpoints(
        edges: DataFrame, nodes: DataFrame, parents: DataFrame
    ) -> DataFrame:
        return join_lookup(edges, parents, ["parent"], ["node"]).join(nodes, "node")

    signatures, texts = (
        candidates.select("node", column) for column in ("signature", "text")
    )
    signature_pairs = join_endpoints(
        pairs, signatures, signatures.toDF("parent", "parent_signature")
    )
    estimate = minhash.estimate(F.col("signature"), F.col("parent_signature"))
    likely_pairs = signature_pairs.filter(estimate >= minhash.least_estimate).select(
        "node", "parent"
    )
    likely_pairs = stage(likely_pairs, "likely")
    parent_texts = filter_likely_matches(
        texts.toDF("parent", "parent_text"), likely_pairs, "parent"
    )
    text_pairs = join_endpoints(
        likely_pairs, filter_likely_matches(texts, likely_pairs, "node"), parent_texts
    )
    return map_partitions(
        text_pairs.select("node", "parent", "text", "parent_text"),
        verify_pairs,
        EDGE_SCHEMA,
    )


def _build_jaccard_predicate(
    texts: pa.ChunkedArray, minhash: MinHash
) -> Callable[[int, int], bool]:
    """Build an exact Jaccard test for two rows of a tile, using bitsets over its shingles."""
    shingle_ids: dict[bytes, int] = {}

    @cache
    def encode_shingles(row_idx: int) -> tuple[int, int]:
        shingles = minhash.shingles(split_lowercase_words(texts[row_idx].as_py()))
        indices = [
            shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles
        ]
        bits = np.zeros(len(shingle_ids), bool)
        bits[indices] = True
        return int.from_bytes(np.packbits(bits, bitorder="little"), "little"), len(
            indices
        )

    def is_link(i: int, j: int) -> bool:
        (left_bits, left_size), (right_bits, right_size) = encode_shingles(
            i
        ), encode_shingles(j)
        return minhash.is_link(
            (left_bits & right_bits).bit_count(), left_size, right_size
        )

    return is_link


def _build_spanning_forest(
    tile: pa.Table,
    minhash: MinHash,
    initial_tree_ids: np.ndarray,
    is_link: Callable[[int, int], bool],
) -> pa.Table:
    """Build a spanning forest over a tile's likely cross-component pairs that satisfy `is_link`.

    Rows with equal `initial_tree_ids` start out connected. Each row's candidates are tested in
    descending order of estimated similarity.
    """
    nodes = tile["node"].to_numpy()
    components = tile["component"].to_numpy()
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    left, right = (
        np.flatnonzero(tile["own_block"].to_numpy() == tile[side][0].as_py())
        for side in ("left", "right")
    )
    is_diagonal_tile = tile["left"][0] == tile["right"][0]
    tree_ids, edges = initial_tree_ids.copy(), []
    for position, i in enumerate(left.tolist()):
        targets = right[position + 1 :] if is_diagonal_tile else right
        targets = targets[
            (components[targets] != components[i]) & (tree_ids[targets] != tree_ids[i])
        ]
        estimates = minhash.estimates(signatures[i], signatures[targets])
        likely_indices = np.flatnonzero(estimates >= minhash.least_estimate)
        for j in targets[
            likely_indices[np.argsort(-estimates[likely_indices])]
        ].tolist():
            if tree_ids[j] != tree_ids[i] and is_link(i, j):
                tree_ids[tree_ids == tree_ids[j]] = tree_ids[i]
                edges.append((nodes[i], nodes[j]))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "parent"]
    )


def _remaining_links(
    members: DataFrame, candidates: DataFrame, known: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find verified edges between bucket members that the `known` components do not connect."""

    def match_by_signature(tile: pa.Table) -> pa.Table:
        return _build_spanning_forest(
            tile, minhash, tile["node"].to_numpy(), lambda i, j: True
        )

    def match_by_jaccard(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        components = tile["component"].to_numpy()
        initial_tree_ids = np.where(components == ISOLATED, nodes, components)
        return _build_spanning_forest(
            tile,
            minhash,
            initial_tree_ids,
            _build_jaccard_predicate(tile["text"], minhash),
        )

    labels = candidates.join(known, "node", "left").selectExpr(
        "node", "coalesce(parent, node) AS component", "n_shingles"
    )
    buckets = stage(
        members.join(labels, "node").withColumn("weight", F.lit(1)), "buckets"
    )
    texts = candidates.select("node", "text")
    buckets, labels = prune_skewed_buckets(
        buckets, labels, texts, minhash, MAX_STRANGERS
    )
    bucket_tiles = tiles(
        buckets, candidates.select("node", "signature"), BLOCK_SIGNATURES
    )
    star_edges = connected_components(
        bucket_tiles.applyInArrow(match_by_signature, EDGE_SCHEMA)
    )
    if star_edges.isEmpty():
        return star_edges

    roots = star_edges.selectExpr("parent AS node", "parent").distinct()
    neighbours = (
        star_edges.union(roots)
        .withColumnRenamed("parent", "group")
        .join(labels, "node")
    )
    weight = F.greatest("n_shingles", F.lit(_MIN_SHINGLES))
    neighbours = stage(neighbours.withColumn("weight", weight), "neighbours")
    text_tiles = tiles(
        neighbours, candidates.select("node", "signature", "text"), BLOCK_SHINGLES
    )
    return text_tiles.applyInArrow(match_by_jaccard, EDGE_SCHEMA)


def _find_components(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    digests = sketches.filter("digest IS NOT NULL").selectExpr(
        "node", "digest AS group"
    )
    exact_duplicates = _with_pivots(digests).select("node", "parent")
    deduplicated = anti_join_sparse(
        sketches.select("node", "bands"), exact_duplicates, "node"
    )
    members = _with_pivots(
        deduplicated.select("node", F.explode("bands").alias("group"))
    )

    pairs = stage(members.select("node", "parent").distinct(), "pairs")
    endpoints = pairs.select(F.explode(F.array("node", "parent")).alias("node"))
    candidate_sketches = filter_likely_matches(
        sketches.select("node", "key", "n_shingles", "signature"), endpoints, "node"
    )
    candidate_sketches = stage(
        candidate_sketches.join(endpoints.distinct(), "node"), "wanted"
    )
    candidates = (
        filter_likely_matches(texts, candidate_sketches, "key")
        .dropDuplicates(["key"])
        .join(candidate_sketches, "key")
    )
    candidates = stage(candidates.drop("key"), "candidates")

    known = connected_components(_pivot_links(pairs, candidates, minhash))
    remaining_edges = _remaining_links(members, candidates, known, minhash)
    return connected_components(union_all(exact_duplicates, known, remaining_edges))


def near_duplicates(documents: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `key` for each input row.

    Each text is represented by the distinct shingles of all its words, with ASCII letters
    lowercased. A text shorter than the shingle size yields one shingle. The similarity threshold
    is inclusive. `component_id` is the minimum doc_id in the connected component, and that
    document is kept.

    Null and wordless texts have no shingles and match nothing. A null doc_id is kept only if its
    component has no other ID. Duplicate rows get the same result, other columns are ignored, and
    empty input returns no rows.
    """
    texts = documents.select(
        document_key(), text_or_empty().cast("binary").alias("text")
    )
    sketches = _compute_sketches(texts, minhash)
    star_edges = _find_components(texts, sketches, minhash)

    nodes = sketches.select("node", "key", "n_shingles").join(
        star_edges, "node", "left"
    )
    nodes = stage(
        nodes.withColumn("parent", F.coalesce("parent", "node")), "components"
    )
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"].alias("first")
    representatives = (
        nodes.groupBy("parent")
        .agg(min_key, F.count("*").alias("size"))
        .filter("size > 1")
    )
    return join_lookup(
        nodes, stage(representatives, "firsts"), ["parent"], ["node"], "left"
    ).selectExpr(
        "key.doc_id",
        "n_shingles",
        "coalesce(first, key).doc_id AS component_id",
        "coalesce(first, key) = key AS kept",
        "key",
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one row per `near_duplicates` component, preserving all columns."""
    return select_kept_documents(documents, near_duplicates(documents, minhash))
