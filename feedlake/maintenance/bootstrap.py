"""Initialize a warehouse and migrate existing state into it."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import utc_day
from feedlake.operators.joins import union_all
from feedlake.session import run_concurrently
from feedlake.storage.warehouse import (
    BRONZE,
    CHECKPOINTS,
    INGESTION_STATE,
    LEDGER,
    QUARANTINE,
    Warehouse,
)

TIME_COLUMNS = {
    BRONZE.name: "occurred_at",
    QUARANTINE.name: "quarantined_at",
    CHECKPOINTS.name: "updated_at",
    LEDGER.name: "processed_at",
}


def bootstrap(warehouse: Warehouse, state: Mapping[str, DataFrame]) -> None:
    """Create the namespaces and the four stores, and load `state`, which is keyed by store name.

    The job is idempotent: it inserts only new keys, keeping the earliest row per key. A null in a
    required column fails the load for that store.
    """
    warehouse.publish(*INGESTION_STATE)
    load_tasks = [
        partial(
            warehouse.store(spec).insert_absent,
            state[spec.name],
            [TIME_COLUMNS[spec.name]],
        )
        for spec in INGESTION_STATE
        if spec.name in state
    ]
    run_concurrently(warehouse.spark, *load_tasks)


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the row count and min/max timestamps per UTC day for each of the four stores."""
    timestamp_dfs = [
        warehouse.store(spec)
        .read()
        .selectExpr(
            f"'{spec.name}' AS store_name", f"{TIME_COLUMNS[spec.name]} AS moment"
        )
        for spec in INGESTION_STATE
    ]
    return (
        union_all(*timestamp_dfs)
        .groupBy("store_name", utc_day("moment").alias("row_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("moment").alias("first_at"),
            F.max("moment").alias("last_at"),
        )
    )
