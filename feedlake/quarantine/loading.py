"""Load quarantined records from JSON Lines files into the quarantine table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import timestamp_literal
from feedlake.sources.quarantine_files import parse_rows
from feedlake.storage.locations import Location
from feedlake.storage.warehouse import Warehouse


def load_lines(
    warehouse: Warehouse, lines: DataFrame, sorted_out: Location, clock: datetime
) -> None:
    """Insert the lines whose (feed, id, run) key is not already in the quarantine table.

    Duplicates keep the first line in file and line order. Lines are parsed once and staged in
    `sorted_out`, where the `usable=false` partition retains the non-blank lines that are invalid.
    """
    parsed = parse_rows(lines).withColumn(
        "line_text", F.when(~F.col("usable"), F.col("line_text"))
    )
    valid_df = sorted_out.write_table(parsed, partition_by=["usable"]).filter("usable")
    records = valid_df.withColumn("quarantined_at", timestamp_literal(clock))
    warehouse.quarantine.insert_absent(records, first_by=["file_name", "line_no"])
