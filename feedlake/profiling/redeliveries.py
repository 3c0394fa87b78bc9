"""Detect updates that are lost because ingestion keeps only the first delivery of an id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import is_blank
from feedlake.operators.joins import join_lookup
from feedlake.quality.rules import ValidationRules, with_first_failure
from feedlake.schemas import LEDGER_KEY, RECORD_KEY
from feedlake.storage.scratch import stage

_POSITION_COLUMNS = ["page_no", "pos"]


def find_changed_redeliveries(records: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return redeliveries whose event time or payload differs from the id's first delivery.

    `is_repair` flags a valid redelivery of an invalid first record. Duplicate ids are found from
    the key columns alone, and only their records are parsed and compared.
    """
    records_with_id = records.filter(~is_blank("event_id"))
    duplicate_ids = (
        records_with_id.groupBy(*LEDGER_KEY)
        .agg(
            F.count("*").alias("deliveries"),
            F.min(F.struct(*_POSITION_COLUMNS)).alias("first_place"),
        )
        .filter("deliveries > 1")
    )
    deliveries = join_lookup(
        records_with_id,
        stage(duplicate_ids, "repeated"),
        LEDGER_KEY,
        spread_by=_POSITION_COLUMNS,
    )
    content = F.struct(
        "event_time", "payload", F.col("failed_rule").isNull().alias("valid")
    )
    deliveries = with_first_failure(deliveries, rules).select(
        *RECORD_KEY,
        "event_id",
        content.alias("content"),
        (F.struct(*_POSITION_COLUMNS) == F.col("first_place")).alias("is_first"),
    )
    deliveries = stage(deliveries, "copies")
    first_deliveries = deliveries.filter("is_first").selectExpr(
        *LEDGER_KEY, "page_no AS first_page_no", "content AS original"
    )
    return (
        join_lookup(
            deliveries.filter("NOT is_first"),
            first_deliveries,
            LEDGER_KEY,
            spread_by=_POSITION_COLUMNS,
        )
        .selectExpr(
            *RECORD_KEY,
            "event_id",
            "first_page_no",
            "content.event_time IS DISTINCT FROM original.event_time AS time_changed",
            "content.payload IS DISTINCT FROM original.payload AS payload_changed",
            "content.valid AND NOT original.valid AS is_repair",
        )
        .filter("time_changed OR payload_changed")
    )
