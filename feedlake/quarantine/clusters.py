"""Cluster quarantined records by likely root cause, so that one upstream fix covers a cluster.

Messages are normalized to patterns, and payloads to shapes: their fields and JSON types. Most
differences in shape, such as an optional `note`, are unrelated to the failure. A field is
therefore only listed in `traits` if it is far more frequent in the record's pattern than in all
other patterns, as `amount` is among records that lack `value`. Records with the same pattern,
payload type and traits form a cluster.

Clustering only aggregates counts over distinct shapes; records are never compared pairwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.json_values import json_type, with_json, with_members
from feedlake.functions.text import is_blank
from feedlake.operators.costly import repartition_if_small
from feedlake.operators.joins import join_lookup
from feedlake.schemas import QUARANTINE_KEY
from feedlake.storage.scratch import stage

_PATTERN_KEY = ["failed_rule", "message_pattern"]
_SHAPE_KEY = [*_PATTERN_KEY, "payload_type", "members"]
_CLUSTER_KEY = [*_PATTERN_KEY, "payload_type", "traits"]


def _digest(columns: list[str]) -> Column:
    return F.md5(F.to_json(F.struct(*columns)))


def _extract_shapes(quarantine: DataFrame) -> DataFrame:
    """Return each record's key, payload shape and message pattern (id and numbers masked)."""
    padded_id = F.format_string(" %s ", "event_id")
    padded_message = F.format_string(" %s ", "failure_message")
    masked_message = F.when(is_blank("event_id"), padded_message).otherwise(
        F.replace(padded_message, padded_id, F.lit(" <id> "))
    )
    pattern = F.trim(F.regexp_replace(masked_message, r"\d++(?:[-:.]\d++)*+", "<n>"))
    entries = F.map_entries("top_level")
    fields = F.transform(
        entries, lambda entry: F.concat_ws(":", entry.key, json_type(entry.value))
    )
    payload_type = (
        F.when(F.col("top_level").isNotNull(), "object")
        .when(F.col("document").isNull(), "unreadable")
        .otherwise(json_type("document"))
    )
    parsed = with_json(quarantine, "payload", "document")
    record_shapes = with_members(parsed, "payload", "document", "top_level").select(
        *QUARANTINE_KEY,
        "failed_rule",
        pattern.alias("message_pattern"),
        payload_type.alias("payload_type"),
        fields.alias("members"),
    )
    return record_shapes.withColumn("shape_id", _digest(_SHAPE_KEY))


def _find_distinctive_fields(
    shapes: DataFrame, min_lift: float, min_records: int
) -> DataFrame:
    """Return, per `shape_id`, a comma-separated string of the fields distinctive of its pattern."""
    object_shapes = shapes.filter(F.col("payload_type") == "object")
    shape_fields = object_shapes.withColumn("member", F.explode("members"))

    def sum_records_by(df: DataFrame, keys: list[str], alias: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("records").alias(alias))

    trait_key = [*_PATTERN_KEY, "member"]
    per_field = sum_records_by(shape_fields, ["member"], "with_member")
    per_pattern = sum_records_by(object_shapes, _PATTERN_KEY, "with_pattern")
    counts = sum_records_by(shape_fields, trait_key, "with_both")
    counts = join_lookup(counts, per_field, ["member"], spread_by=_PATTERN_KEY)
    counts = join_lookup(counts, per_pattern, _PATTERN_KEY, spread_by=["member"])
    counts = counts.withColumn(
        "all_objects", object_shapes.agg(F.sum("records")).scalar()
    )
    pattern_rate = F.expr("with_both / with_pattern")
    baseline_rate = F.expr(
        "(with_member - with_both) / greatest(all_objects - with_pattern, 1)"
    )
    is_distinctive = (F.col("with_both") >= min_records) & (
        pattern_rate >= min_lift * baseline_rate
    )
    distinctive_fields = join_lookup(
        shape_fields,
        counts.filter(is_distinctive),
        trait_key,
        spread_by=["shape_id"],
        how="left_semi",
    )
    traits = F.array_join(F.sort_array(F.collect_list("member")), ", ")
    return distinctive_fields.groupBy("shape_id").agg(traits.alias("traits"))


def cluster_failures(
    quarantine: DataFrame, min_lift: float = 5.0, min_records: int = 3
) -> DataFrame:
    """Return each record's key with its `cluster_id`, cluster attributes and `cluster_rows`.

    A field is a trait of a pattern if it appears in at least `min_records` of the pattern's
    records and is at least `min_lift` times as frequent there as in the other patterns.
    """
    records = stage(
        _extract_shapes(repartition_if_small(quarantine, *QUARANTINE_KEY)), "shaped"
    )
    shapes = records.groupBy("shape_id", *_SHAPE_KEY).agg(F.count("*").alias("records"))
    shapes = stage(shapes, "shapes")
    shape_clusters = shapes.join(
        _find_distinctive_fields(shapes, min_lift, min_records), "shape_id", "left"
    )
    shape_clusters = shape_clusters.fillna({"traits": ""}).withColumn(
        "cluster_id", _digest(_CLUSTER_KEY)
    )
    shape_clusters = stage(shape_clusters.drop("members"), "clusters")
    cluster_sizes = shape_clusters.groupBy("cluster_id").agg(
        F.sum("records").alias("cluster_rows")
    )
    assignments = records.select(*QUARANTINE_KEY, "shape_id")
    assignments = join_lookup(
        assignments, shape_clusters, ["shape_id"], spread_by=QUARANTINE_KEY
    )
    with_sizes = join_lookup(
        assignments, cluster_sizes, ["cluster_id"], spread_by=QUARANTINE_KEY
    )
    return with_sizes.select(
        *QUARANTINE_KEY, "cluster_id", *_CLUSTER_KEY, "cluster_rows"
    )
