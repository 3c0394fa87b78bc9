"""Keyed Parquet tables with insert-if-absent, upsert, delete and replace operations.

Inserts append files. All other changes are copy-on-write: they write a new version directory and
then commit a small pointer file. An interrupted write therefore leaves either the old or the new
rows, and concurrent readers are unaffected. Tables are divided into logical partitions, or slices,
by day or feed bucket, and a change rewrites only the affected partitions. Files are never deleted;
see `Store.superseded_folders`.

    <table>/data/version=initial/event_day=2026-07-01/part-....parquet
    <table>/pointers/0000000001.json

Concurrent writes to the same table are not supported.
"""

import json
import secrets
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.joins import (
    KEY_RANGE,
    join_lookup,
    key_range,
    prefilter_keys,
    union_all,
    exclude_existing_keys,
)
from feedlake.operators.sparse_joins import deduplicate_new_rows
from feedlake.schemas import FEED, column_names
from feedlake.session import create_empty_df
from feedlake.storage.buckets import Buckets
from feedlake.storage.locations import MAX_BATCH_BYTES, Location

INITIAL_VERSION = "initial"


@dataclass(frozen=True)
class PartitionSpec:
    """Defines how a table is divided into a bounded number of logical partitions.

    If the SQL expression `derived_by` is set, each partition has its own directory. Otherwise the
    table is too small to partition physically: `column` is a regular column, and the logical
    partitions share files.
    """

    column: str
    data_type: str
    derived_by: str | None = None


# Tables with this partition spec use the `Buckets` layout stored in their pointer.
BY_FEED = PartitionSpec("feed_bucket", "INT", Buckets().sql)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, key and layout. Only the `optional` columns are nullable."""

    namespace: str
    name: str
    schema: str
    key: Sequence[str]
    optional: Sequence[str] = ()
    slicing: PartitionSpec | None = None
    sorted_by: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return column_names(self.schema)

    @property
    def partitions(self) -> dict[str, str]:
        """A mapping from the physical partition column, if any, to its SQL expression."""
        partition = self.slicing
        return (
            {partition.column: partition.derived_by}
            if partition and partition.derived_by
            else {}
        )

    @property
    def file_schema(self) -> str:
        """The table schema plus the key range sort column and the version and partition columns."""
        partition_fields = [
            f"{column} {self.slicing.data_type}" for column in self.partitions
        ]
        return ", ".join(
            [self.schema, f"{KEY_RANGE} INT", "version STRING", *partition_fields]
        )


@dataclass(frozen=True)
class Pointer:
    """Snapshot metadata: the table's base version and the version of each rewritten partition."""

    number: int = 0
    version: str = INITIAL_VERSION
    slices: dict[str, str] = field(default_factory=dict)
    buckets: Buckets = field(default_factory=Buckets)

    @classmethod
    def from_json(cls, text: str) -> "Pointer":
        """Deserialize a pointer from JSON."""
        fields = json.loads(text)
        return cls(**fields | {"buckets": Buckets(**fields.get("buckets", {}))})

    def followed_by(
        self, version: str, partitions: Collection | None = None
    ) -> "Pointer":
        """Return the next pointer, assigning the whole table or only `partitions` to `version`."""
        if partitions is None:
            return Pointer(self.number + 1, version, {}, self.buckets)
        partition_versions = self.slices | {str(value): version for value in partitions}
        return Pointer(self.number + 1, self.version, partition_versions, self.buckets)

    @property
    def live_versions(self) -> set[str]:
        """The versions referenced by this snapshot."""
        return {self.version, *self.slices.values()}

    def version_sql(self, partition_spec: PartitionSpec | None) -> str:
        """Return a SQL expression that maps a row's partition to its current version."""
        if not self.slices:
            return f"'{self.version}'"
        # Use one set lookup per version, regardless of how many partitions it holds.
        partitions_by_version = defaultdict(list)
        for value, version in self.slices.items():
            partitions_by_version[version].append(f"'{value}'")
        cases = [
            f"WHEN string({partition_spec.column}) IN ({', '.join(values)}) THEN '{version}'"
            for version, values in partitions_by_version.items()
        ]
        return f"CASE {' '.join(cases)} ELSE '{self.version}' END"


class Store:
    """Reads and writes a single table at a storage location.

    If `seed` is the path of a Parquet table, the store is a shallow clone of that table: the seed
    is read in place, and only changes are written to `location`. The `after_change` callback runs
    after every change to the table's rows.
    """

    def __init__(
        self, spec: TableSpec, location: Location, seed: str | None = None
    ) -> None:
        self.spec = spec
        self.spark = location.spark
        self.seed = seed
        self.data = location / "data"
        self.after_change: Callable[[], None] = lambda: None
        self._pointers = location / "pointers"

    def pointer(self) -> Pointer:
        """Return the pointer to the current snapshot."""
        latest_file = self._pointers.last_match("*.json")
        return Pointer.from_json(latest_file.read_text()) if latest_file else Pointer()

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, pruned to `partitions` if given."""
        df = self._live_rows(self.pointer())
        if partitions is not None:
            df = df.filter(F.col(self.spec.slicing.column).isin(*partitions))
        return df.selectExpr(*self.spec.columns)

    def read_feeds(self, feeds: Sequence[str] | None, *columns: str) -> DataFrame:
        """Read the rows of `feeds`, scanning only their buckets. None selects all feeds."""
        pointer = self.pointer()
        df = self._live_rows(pointer)
        if feeds is not None:
            df = df.filter(F.col(FEED).isin(*feeds))
        if feeds and self.spec.slicing == BY_FEED:
            predicates = [
                pointer.buckets.may_hold(F.col(BY_FEED.column), feed) for feed in feeds
            ]
            df = df.filter(
                F.greatest(*predicates) if len(predicates) > 1 else predicates[0]
            )
        return df.selectExpr(*(columns or self.spec.columns))

    def keys(self, feeds: Sequence[str] | None = None) -> DataFrame:
        """Read the keys of `feeds`, with the key range `prefilter_keys` uses for data skipping."""
        return self.read_feeds(feeds, *self.spec.key, KEY_RANGE)

    def files(self) -> DataFrame:
        """Return the `slice`, `path` and `bytes` of each live file, excluding seed files."""
        df = self._live_rows(self.pointer(), with_seed=False)
        metadata_exprs = "_file.file_path AS path", "_file.file_size AS bytes"
        return df.selectExpr(
            f"{self.spec.slicing.column} AS slice", *metadata_exprs
        ).distinct()

    def read_marking_additions(self, flag_col: str) -> DataFrame:
        """Read an append-only clone, setting `flag_col` to true for rows not in the seed."""
        pointer = self.pointer()
        if not self.seed or pointer != Pointer():
            raise ValueError(f"{self.spec.name} is not a copy that was only added to")
        added_df = self._live_rows(pointer, with_seed=False)
        added_df = added_df.select(*self.spec.columns, F.lit(True).alias(flag_col))
        return (
            self._seed_rows().withColumn(flag_col, F.lit(False)).unionByName(added_df)
        )

    def read_stream(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Read an append-only table as a stream."""
        pointer = self.pointer()
        if self.seed or pointer.slices:
            raise ValueError(f"{self.spec.name} is a copy or was partly rewritten")
        return self._folder(pointer.version).stream_parquet(
            self.spec.schema, max_batch_bytes
        )

    def absent(self, df: DataFrame, first_by: Sequence[str] | None = None) -> DataFrame:
        """Return the rows of `df` whose keys are not in the table.

        If `df` may contain duplicate keys, pass `first_by` to keep the first row per key, ordered
        by those columns.
        """
        existing_keys = prefilter_keys(self.keys(), df, self.spec.key)
        df = self._checked(df)
        if first_by is not None:
            return deduplicate_new_rows(df, existing_keys, self.spec.key, first_by)
        return exclude_existing_keys(df, existing_keys, self.spec.key)

    def append(self, df: DataFrame) -> None:
        """Append rows. The caller must ensure that their keys are new."""
        self._write(df, self.pointer())
        self.after_change()

    def insert_absent(
        self, df: DataFrame, first_by: Sequence[str] | None = None
    ) -> None:
        """Insert rows whose keys are not in the table, leaving existing rows unchanged."""
        self.append(self.absent(df, first_by))

    def rows_gained_by(self, operation: Callable[[], None]) -> int:
        """Run `operation` and return the net rows added. Counting reads only file footers."""
        before_df = self.read()
        operation()
        return self.read().count() - before_df.count()

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. `df` must contain one row per key."""
        df = df.select(*self.spec.columns)
        partitions = self.slices_of(df) if self.spec.slicing else None
        unchanged_df = exclude_existing_keys(self.read(partitions), df, self.spec.key)
        self.replace(unchanged_df.unionByName(df), partitions)

    def delete_where(self, condition: Column) -> None:
        """Delete the rows for which `condition` is true."""
        keep_condition = ~F.coalesce(condition, F.lit(False))
        self._rewrite(
            self.read().filter(condition), lambda df: df.filter(keep_condition)
        )

    def delete_matching(self, keys: DataFrame) -> None:
        """Delete rows that match `keys` on all of its columns. `keys` must have no duplicates."""

        def join_keys(df: DataFrame, how: str) -> DataFrame:
            return join_lookup(df, keys, keys.columns, spread_by=self.spec.key, how=how)

        self._rewrite(
            join_keys(self.read(), "left_semi"), lambda df: join_keys(df, "left_anti")
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the whole table, or only the given `partitions`, with `df`.

        Without `rebalance`, each Spark partition of `df` writes one file per table partition.
        """
        pointer = self.pointer()
        version = uuid.uuid4().hex
        self._write(df, pointer.followed_by(version), rebalance)
        self._switch(pointer.followed_by(version, partitions))

    def rebucket(self, buckets: Buckets) -> None:
        """Rewrite a `BY_FEED` table with the `buckets` layout for all later reads and writes."""
        pointer = replace(self.pointer().followed_by(uuid.uuid4().hex), buckets=buckets)
        self._write(self.read(), pointer)
        self._switch(pointer)

    def truncate(self) -> None:
        """Remove all rows from the table."""
        self._switch(self.pointer().followed_by(uuid.uuid4().hex))

    def slices_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in `df`, at most one per day or bucket."""
        column = self.spec.slicing.column
        partition_expr = F.expr(
            self._partitions(self.pointer()).get(column, column)
        ).alias("value")
        values_df = (
            df.select(partition_expr).distinct().select(F.col("value").cast("string"))
        )
        return sorted(row.value for row in values_df.collect())

    def superseded_folders(self) -> list[str]:
        """List version and partition directories outside the current snapshot, for retention.

        In a physically partitioned table, the remaining files contain exactly the live rows.
        """
        pointer, superseded = self.pointer(), []
        for version_dir in self.data.matches("version=*"):
            if (
                version := version_dir.path.rpartition("=")[2]
            ) not in pointer.live_versions:
                superseded.append(version_dir.path)
                continue
            for subdir in version_dir.matches("*=*"):
                if (
                    pointer.slices.get(subdir.path.rpartition("=")[2], pointer.version)
                    != version
                ):
                    superseded.append(subdir.path)
        return superseded

    def _folder(self, version: str) -> Location:
        return self.data / f"version={version}"

    def _seed_rows(self) -> DataFrame:
        return self.spark.read.schema(self.spec.schema).parquet(self.seed)

    def _live_rows(self, pointer: Pointer, with_seed: bool = True) -> DataFrame:
        """Read a snapshot using the file schema, adding `_file` metadata to non-seed rows."""
        version_dirs = [
            self._folder(version) for version in sorted(pointer.live_versions)
        ]
        dfs = []
        if paths := [
            version_dir.path for version_dir in version_dirs if version_dir.exists()
        ]:
            reader = self.spark.read.schema(self.spec.file_schema)
            stored_df = reader.option("basePath", self.data.path).parquet(*paths)
            dfs.append(stored_df.selectExpr("*", "_metadata AS _file"))
        if with_seed and self.seed and pointer.version == INITIAL_VERSION:
            dfs.append(
                self._placed(self._seed_rows(), Pointer(), f"int(NULL) AS {KEY_RANGE}")
            )
        if not dfs:
            metadata_field = "_file STRUCT<file_path: STRING, file_size: BIGINT>"
            return create_empty_df(
                self.spark, f"{self.spec.file_schema}, {metadata_field}"
            )
        df = union_all(*dfs)
        is_live = f"version = {pointer.version_sql(self.spec.slicing)}"
        return df.filter(is_live) if pointer.slices else df

    def _partitions(self, pointer: Pointer) -> dict[str, str]:
        if self.spec.slicing == BY_FEED:
            return {BY_FEED.column: pointer.buckets.sql}
        return self.spec.partitions

    def _placed(self, df: DataFrame, pointer: Pointer, *extra_exprs: str) -> DataFrame:
        """Select the table's columns and derive the partition and version columns for `pointer`."""
        exprs = self._partitions(pointer) | {
            "version": pointer.version_sql(self.spec.slicing)
        }
        aliased_exprs = [f"{sql} AS {name}" for name, sql in exprs.items()]
        return df.selectExpr(*self.spec.columns, *extra_exprs, *aliased_exprs)

    def _checked(self, df: DataFrame) -> DataFrame:
        """Enforce NOT NULL on required columns. A violation fails the job, committing no files."""
        required_cols = set(self.spec.columns) - set(self.spec.optional)
        template = (
            "coalesce({0}, raise_error('null in required column {1}.{0}')) AS {0}"
        )
        null_checks = {
            name: template.format(name, self.spec.name) for name in required_cols
        }
        return df.selectExpr(*[null_checks.get(name, name) for name in df.columns])

    def _write(self, df: DataFrame, pointer: Pointer, rebalance: bool = True) -> None:
        df = self._placed(self._checked(df), pointer)
        if KEY_RANGE in self.spec.sorted_by:
            df = df.withColumn(KEY_RANGE, key_range(self.spec.key))
        if self.spec.partitions and rebalance:
            # Coalesce each small partition into one file and split skewed ones across tasks.
            df = df.hint("rebalance", *self.spec.partitions)
        partition_cols = ["version", *self.spec.partitions]
        df = df.sortWithinPartitions(*partition_cols, *self.spec.sorted_by)
        # Use a random attempt ID. All jobs stage their files under attempt 0 by default, so a
        # retry would also commit files left behind by a killed job.
        options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        df.write.options(**options).mode("append").partitionBy(*partition_cols).parquet(
            self.data.path
        )

    def _rewrite(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the partitions that contain rows of `affected_df`, if any."""
        if self.spec.slicing is None:
            if not affected_df.isEmpty():
                self.replace(transform(self.read()))
        elif partitions := self.slices_of(affected_df):
            self.replace(transform(self.read(partitions)), partitions)

    def _switch(self, pointer: Pointer) -> None:
        (self._pointers / f"{pointer.number:010d}.json").create_text(
            json.dumps(asdict(pointer))
        )
        self.after_change()
