"""Register stores in the session catalog so that they can be queried by name in SQL.

Each store is exposed as an external table `<name>_files` with its declared schema, and as a view
`<name>` over the current version of those files. Dropping either does not delete the data files.
"""

from feedlake.functions.text import sql_string
from feedlake.storage.locations import Location
from feedlake.storage.store import INITIAL_VERSION, Store


def create_namespace(name: str, folder: Location) -> None:
    """Create the namespace if it does not exist."""
    if not folder.spark.catalog.databaseExists(name):
        location = sql_string(folder.path)
        folder.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {location}")


def _register_external_table(store: Store, name: str, schema: str, path: str) -> None:
    """Create the table or reset its location, which invalidates Spark's cached file listing."""
    location_clause = f"LOCATION {sql_string(path)}"
    if store.spark.catalog.tableExists(name):
        store.spark.sql(f"ALTER TABLE {name} SET {location_clause}")
    else:
        store.spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {location_clause}"
        )


def _create_or_replace_view(store: Store, name: str) -> None:
    spec, pointer = store.spec, store.pointer()
    columns = ", ".join(spec.columns)
    source_queries = [
        f"SELECT {', '.join([columns, 'version', *spec.partitions])} FROM {name}_files"
    ]
    if store.seed and pointer.version == INITIAL_VERSION:
        seed_projection = ", ".join(
            [columns, sql_string(INITIAL_VERSION), *spec.partitions.values()]
        )
        source_queries.append(f"SELECT {seed_projection} FROM {name}_seed")
    store.spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM ({' UNION ALL '.join(source_queries)}) "
        f"WHERE version = {pointer.version_sql(spec.slicing)}"
    )


def publish(store: Store, name: str) -> None:
    """Publish the current version of `store` as a view under the qualified `name`."""
    _register_external_table(
        store, f"{name}_files", store.spec.file_schema, store.data.make_folder().path
    )
    if store.seed:
        _register_external_table(store, f"{name}_seed", store.spec.schema, store.seed)
    _create_or_replace_view(store, name)
