"""Paths on the cluster's shared filesystem, accessed through the Hadoop FileSystem API."""

import uuid
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlake.session import create_empty_df

# Default limit on how much of a backlog a stream processes per micro-batch.
MAX_BATCH_BYTES = 64 << 30


class Location:
    """A file or directory on any filesystem that the Spark session can read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _draft(self) -> "Location":
        """Return a unique temporary sibling path that Spark readers ignore."""
        return Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )

    def absolute(self) -> "Location":
        """Return the fully qualified location (scheme and absolute path), as catalogs require."""
        return Location(
            self.spark, self._files.makeQualified(self._hadoop_path).toString()
        )

    def uri(self) -> str:
        """Return the fully qualified URI with special characters percent-encoded."""
        return self._files.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._hadoop_path)

    def size_in_bytes(self) -> int:
        """Return the size of the file, or the total size of all files under the directory."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> "Location":
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._hadoop_path)
        return self

    def matches(self, pattern: str) -> list["Location"]:
        """List the entries under this directory that match a glob pattern, sorted by name."""
        statuses = self._files.globStatus((self / pattern)._hadoop_path) or []
        return [
            Location(self.spark, status.getPath().toString()) for status in statuses
        ]

    def last_match(self, pattern: str) -> "Location | None":
        """Return the last entry of `matches`, if any, without fetching the others from the JVM."""
        statuses = self._files.globStatus((self / pattern)._hadoop_path)
        return (
            Location(self.spark, statuses[len(statuses) - 1].getPath().toString())
            if statuses
            else None
        )

    def move_to(self, target: "Location") -> None:
        """Rename to `target`, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_file = self._draft()
        stream = self._files.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def write_table(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `df` to a new Parquet directory and read it back."""
        df.write.partitionBy(*partition_by).parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def write_once(self, build_df: Callable[[], DataFrame]) -> None:
        """Atomically write the result of `build_df` as Parquet, unless this path already exists."""
        if not self.exists():
            temp_dir = self._draft()
            build_df().write.parquet(temp_dir.path)
            temp_dir.move_to(self)

    def read_parquet(self, schema: str) -> DataFrame:
        """Read Parquet files recursively, returning an empty DataFrame if the path is missing."""
        if not self.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream_parquet(
        self, schema: StructType | str, max_batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream existing and newly arriving Parquet files under this directory.

        Each micro-batch reads whole files, oldest first. Files beyond `max_batch_bytes` are
        deferred to the next micro-batch.
        """
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.parquet(self.make_folder().path)


class TemporaryFolder(Location):
    """A uniquely named temporary directory, the only kind that the library ever deletes."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._files.deleteOnExit(self._hadoop_path)
