"""Schema drift profiling: payload fields that are added, removed or change type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.json_values import json_type, with_json, with_members
from feedlake.operators.costly import filter_without_pushdown
from feedlake.operators.joins import join_lookup
from feedlake.schemas import FEED
from feedlake.storage.scratch import stage


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Return the record count, page range and `share` per feed, top-level field and JSON type.

    `share` is the fraction of the feed's object payloads. `mixed_types` flags fields with more than
    one non-null type. To parse payloads only once, each object is counted at its first field, or at
    a placeholder row with a null field name if it is empty.
    """
    parsed_df = with_json(records, "payload", "document")
    parsed_df = with_members(parsed_df, "payload", "document", "members")
    fields = F.col("members")
    profile_df = (
        filter_without_pushdown(parsed_df, fields.isNotNull())
        .select(
            FEED,
            "page_no",
            F.posexplode_outer(fields).alias("place", "member_name", "value"),
        )
        .groupBy(FEED, "member_name", json_type("value").alias("json_type"))
        .agg(
            F.count("*").alias("record_count"),
            F.min("page_no").alias("first_page_no"),
            F.max("page_no").alias("last_page_no"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("objects_begun"),
        )
    )
    profile_df = stage(profile_df, "members")
    object_counts_df = profile_df.groupBy(FEED).agg(
        F.sum("objects_begun").alias("objects")
    )
    field_stats_df = profile_df.filter(F.col("member_name").isNotNull()).drop(
        "objects_begun"
    )
    type_count = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy(FEED, "member_name")
    )
    return join_lookup(
        field_stats_df, object_counts_df, [FEED], spread_by=["member_name"]
    ).select(
        *field_stats_df.columns,
        F.expr("record_count / objects").alias("share"),
        (type_count > 1).alias("mixed_types"),
    )
