"""Raw response bodies, `{"records": [...], "next_cursor": ...}`, read into one row per record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.json_values import (
    json_text,
    member,
    plain_text,
    with_json_struct,
)
from feedlake.storage.locations import Location

# Leaf fields are VARIANTs so that a type mismatch in one field does not affect the others.
BODY_SCHEMA = (
    "STRUCT<records: ARRAY<STRUCT<event_id: VARIANT, occurred_at: VARIANT, payload: VARIANT>>, "
    "next_cursor: VARIANT>"
)


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Explode `body` into one row per record with a zero-based `pos`, preserving other columns.

    A body that is not a JSON object with a list of records produces one row with `corrupt` true
    and `pos` -1. Only corrupt rows retain their `body`.
    """
    passthrough_cols = [column for column in responses.columns if column != "body"]
    bodies = with_json_struct(responses, "body", "page", BODY_SCHEMA).select(
        *passthrough_cols,
        "page.records",
        F.col("page.records").isNull().alias("corrupt"),
        F.when(F.col("page.records").isNull(), F.col("body")).alias("body"),
        plain_text(F.col("page.next_cursor")).alias("next_cursor"),
    )
    is_valid = ~F.col("corrupt")
    return (
        bodies.select("*", F.posexplode_outer("records").alias("pos", "record"))
        .filter(F.col("corrupt") | F.col("pos").isNotNull())
        .select(
            *passthrough_cols,
            F.coalesce("pos", F.lit(-1)).cast("long").alias("pos"),
            "corrupt",
            plain_text(F.col("record.event_id")).alias("event_id"),
            plain_text(F.col("record.occurred_at")).alias("occurred_at"),
            json_text(F.col("record.payload")).alias("payload"),
            F.when(is_valid, member("record.payload", "value").isNotNull()).alias(
                "has_value"
            ),
            F.when(is_valid, F.col("next_cursor")).alias("next_cursor"),
            "body",
        )
    )


def unpack_dumps(dumps: DataFrame, output: Location) -> DataFrame:
    """Deduplicate dumps by `dump_id`, parse them into `output` and return the written rows.

    Records go to the `corrupt=false` partition. The `corrupt=true` partition is a side output with
    each malformed body and its `dump_id`. Both are written in a single pass.
    """
    parsed = parse_bodies(dumps.drop("fetched_at").dropDuplicates(["dump_id"]))
    return output.write_table(parsed, partition_by=["corrupt"])
