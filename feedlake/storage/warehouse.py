"""Table definitions and the warehouse that stores them for a target environment."""

import re
import threading
from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession

from feedlake import schemas
from feedlake.functions.times import utc_day_sql
from feedlake.operators.joins import KEY_RANGE
from feedlake.schemas import FEED
from feedlake.session import configure
from feedlake.storage import catalog
from feedlake.storage.locations import Location
from feedlake.storage.store import BY_FEED, PartitionSpec, Store, TableSpec

NAMESPACES = ("bronze", "silver", "gold", "meta")
PRODUCTION = "prod"

BRONZE = TableSpec(
    "bronze",
    "raw_events",
    schemas.RAW_EVENTS,
    key=["event_id"],
    slicing=PartitionSpec("event_day", "DATE", utc_day_sql("occurred_at")),
    sorted_by=[KEY_RANGE],
)
QUARANTINE = TableSpec(
    "bronze",
    "quarantine_events",
    schemas.QUARANTINE_EVENTS,
    key=schemas.QUARANTINE_KEY,
    optional=["occurred_at"],
    slicing=BY_FEED,
    sorted_by=[FEED, "quarantined_at"],
)
CHECKPOINTS = TableSpec(
    "meta", "feed_checkpoints", schemas.FEED_CHECKPOINTS, key=[FEED]
)
LEDGER = TableSpec(
    "meta",
    "processed_event_ids",
    schemas.PROCESSED_EVENT_IDS,
    key=schemas.LEDGER_KEY,
    slicing=BY_FEED,
    sorted_by=[KEY_RANGE, FEED],
)
GOLD = TableSpec(
    "gold",
    "fct_daily_event_metrics",
    schemas.DAILY_METRICS,
    key=["event_date"],
    optional=["total_value", "avg_value"],
    slicing=PartitionSpec("event_date", "DATE"),
)
RUN_LOG = TableSpec(
    "meta",
    "ingest_runs",
    schemas.INGEST_RUNS,
    key=schemas.RUN_KEY,
    optional=["finished_at", *schemas.RUN_SUMMARY],
)
ALERTS = TableSpec("meta", "alerts", schemas.ALERTS, key=schemas.ALERT_KEY)
RELEASES = TableSpec(
    "meta", "quarantine_releases", schemas.RELEASES, key=["event_id", "released_at"]
)

INGESTION_STATE = (BRONZE, QUARANTINE, CHECKPOINTS, LEDGER)


class Warehouse:
    """The tables of the `target` environment, stored under `<root>/<target>`.

    Production uses the catalog namespaces bronze, silver, gold and meta. Other targets prefix
    these with their name, as in `ci_gold`. `seeds` maps table names to the Parquet tables from
    which they are shallow-cloned.
    """

    # Warehouses with the same target share catalog names, so catalog access must be serialized.
    catalog_lock = threading.RLock()

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        target: str = PRODUCTION,
        seeds: Mapping[str, str] | None = None,
    ) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", target):
            raise ValueError(
                f"a target must be a lower-case identifier, not {target!r}"
            )
        self.spark = configure(spark)
        self.target = target
        self.location = Location(spark, root).absolute() / target
        self._seeds = dict(seeds or {})
        self._stores: dict[str, Store] = {}
        self.bronze = self.store(BRONZE)
        self.quarantine = self.store(QUARANTINE)
        self.checkpoints = self.store(CHECKPOINTS)
        self.ledger = self.store(LEDGER)
        self.gold = self.store(GOLD)
        self.run_log = self.store(RUN_LOG)
        self.alerts = self.store(ALERTS)
        self.releases = self.store(RELEASES)

    def store(self, spec: TableSpec) -> Store:
        """Return the store for `spec`. The table reads as empty until a write creates it."""
        if spec.name not in self._stores:
            location = self.location / spec.namespace / spec.name
            self._stores[spec.name] = Store(spec, location, self._seeds.get(spec.name))
        return self._stores[spec.name]

    def namespace(self, layer: str) -> str:
        """Return this environment's catalog namespace for a layer in `NAMESPACES`."""
        return layer if self.target == PRODUCTION else f"{self.target}_{layer}"

    def name_of(self, spec: TableSpec) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.namespace(spec.namespace)}.{spec.name}"

    def publish(self, *specs: TableSpec) -> None:
        """Create the catalog namespaces, register the tables and refresh them on every change."""
        with self.catalog_lock:
            for layer in NAMESPACES:
                catalog.create_namespace(self.namespace(layer), self.location / layer)
        for store in map(self.store, specs):
            store.after_change = partial(self._register, store)
            self._register(store)

    def _register(self, store: Store) -> None:
        with self.catalog_lock:
            catalog.publish(store, self.name_of(store.spec))
