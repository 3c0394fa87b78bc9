"""Read and write quarantined records as JSON Lines: one object per line, with a nested payload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.functions.json_values import (
    json_text,
    build_json_envelope,
    string_value,
    with_json_struct,
)
from feedlake.functions.text import is_blank
from feedlake.functions.times import format_timestamp, parse_event_time
from feedlake.operators.costly import repartition_if_small
from feedlake.operators.ordering import with_row_number, row_index_in_partition
from feedlake.schemas import FEED
from feedlake.sources.feed_folders import folder_name, read_feed_folders
from feedlake.storage.locations import Location

FIELDS = [
    "event_id",
    "occurred_at",
    "payload",
    "failed_rule",
    "failure_message",
    FEED,
    "run_id",
]
TEXT_FIELDS = ["event_id", "failed_rule", "failure_message", FEED, "run_id"]
LINE_SCHEMA = "STRUCT<" + ", ".join(f"{name}: VARIANT" for name in FIELDS) + ">"


def _to_json_line() -> Column:
    scalar_fields = [name for name in FIELDS if name != "payload"]
    return build_json_envelope(scalar_fields, "payload").alias("line_text")


def append_rows(quarantine: DataFrame, folder: Location) -> None:
    """Append quarantine table rows to a JSON Lines directory without deduplicating."""
    lines = quarantine.withColumn(
        "occurred_at", format_timestamp("occurred_at")
    ).select(_to_json_line())
    lines.write.mode("append").text(folder.path)


def append_by_feed(rejected: DataFrame, folder: Location) -> None:
    """Append rejected records partitioned by feed, preserving the raw `occurred_at` string."""
    lines = rejected.select(folder_name(), "page_no", "pos", _to_json_line()).hint(
        "rebalance", "feed"
    )
    sorted_lines = lines.sortWithinPartitions("feed", "page_no", "pos").select(
        "feed", "line_text"
    )
    sorted_lines.write.mode("append").partitionBy("feed").text(folder.path)


def read_lines(location: Location) -> DataFrame:
    """Read a file, or a directory of incrementally appended files, as `QUARANTINE_LINES`.

    A directory partitioned by feed is treated as one logical file per feed. Returns an empty
    DataFrame if the location does not exist.
    """
    spark = location.spark
    if not location.exists():
        return location.read_parquet(schemas.QUARANTINE_LINES)
    if location.last_match("feed=*"):
        raw_lines = read_feed_folders(spark, location.path).withColumnRenamed(
            "feed", "file_name"
        )
    else:
        raw_lines = spark.read.text(location.path)
        raw_lines = raw_lines.select(
            F.lit(location.path).alias("file_name"), "value", "_metadata"
        )
    position = F.struct(
        "_metadata.file_modification_time",
        "_metadata.file_name",
        "_metadata.file_block_start",
        row_index_in_partition().alias("place"),
    )
    lines = raw_lines.select(
        "file_name", position.alias("position"), F.col("value").alias("line_text")
    )
    lines = with_row_number(lines, ["file_name"], ["position"], "line_no")
    return lines.select(*schemas.column_names(schemas.QUARANTINE_LINES))


def with_parsed_entries(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add `entry` (`LINE_SCHEMA`), null if the line is not a JSON object."""
    non_blank_lines = repartition_if_small(
        lines.filter(~is_blank("line_text")), "line_text"
    )
    return with_json_struct(non_blank_lines, "line_text", "entry", LINE_SCHEMA)


def parse_rows(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line and add `FIELDS` as typed columns.

    A line is `usable` as a quarantine row if it has a payload and all `TEXT_FIELDS` are strings.
    """
    parsed = with_parsed_entries(lines).select(
        *lines.columns,
        *[string_value(F.col(f"entry.{name}")).alias(name) for name in TEXT_FIELDS],
        string_value(F.col("entry.occurred_at")).alias("occurred_at"),
        json_text(F.col("entry.payload")).alias("payload"),
    )
    has_required_fields = " AND ".join(
        f"{name} IS NOT NULL" for name in [*TEXT_FIELDS, "payload"]
    )
    return parsed.withColumns(
        {
            "occurred_at": parse_event_time("occurred_at"),
            "usable": F.expr(has_required_fields),
        }
    )


def read_rows(folder: Location) -> DataFrame:
    """Read the quarantine rows written by `append_rows`."""
    lines = folder.spark.read.schema("line_text STRING").text(folder.path)
    return parse_rows(lines).select(*FIELDS)
