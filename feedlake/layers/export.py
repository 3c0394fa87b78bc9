"""Convert bronze rows back to source-format records for export or replay."""

from pyspark.sql import DataFrame

from feedlake.functions.times import format_timestamp
from feedlake.operators.ordering import sort_with_row_number
from feedlake.storage.locations import Location


def export_in_time_order(bronze: DataFrame, folder: Location) -> DataFrame:
    """Write all events as JSON Lines, sorted by event time within files and across file names.

    The raw payload text is preserved. Returns the records with their `export_order`.
    """
    events = bronze.select("event_id", "occurred_at", "payload")
    records = sort_with_row_number(
        events, ["occurred_at", "event_id"], "export_order"
    ).select(
        "event_id",
        "export_order",
        format_timestamp("occurred_at").alias("occurred_at"),
        "payload",
    )
    records.drop("export_order").write.json(folder.path)
    return records.withColumnRenamed("occurred_at", "occurred_at_text")
