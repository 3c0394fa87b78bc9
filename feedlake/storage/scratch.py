"""Scratch space for intermediate results, in the folder that `spark.checkpoint.dir` names.

That folder is shared and durable, so losing an executor loses none of the finished steps of a job.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from feedlake.storage.locations import Location, TemporaryFolder

_application_folders: dict[str, str] = {}
_application_folders_lock = threading.Lock()
_scoped_folder: ContextVar[str | None] = ContextVar(
    "scoped_scratch_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        fallback = TemporaryFolder(Location(spark, tempfile.gettempdir()), "feedlake")
        fallback.remove_at_exit()
        checkpoint_dir = fallback.path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _get_current_folder(spark: SparkSession) -> Location:
    if scoped_path := _scoped_folder.get():
        return Location(spark, scoped_path)
    app_id = spark.sparkContext.applicationId
    with _application_folders_lock:
        if app_id not in _application_folders:
            folder = TemporaryFolder(
                Location(spark, get_shared_folder(spark)), "feedlake"
            )
            folder.remove_at_exit()
            _application_folders[app_id] = folder.path
        return Location(spark, _application_folders[app_id])


def new_scratch_location(spark: SparkSession, prefix: str) -> Location:
    """Return a unique location that is cleaned up when the application or enclosing scope exits."""
    return _get_current_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in the block on exit, so that long-running streams do not leak files."""
    folder = TemporaryFolder(_get_current_folder(spark), "scope")
    token = _scoped_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` to a scratch table and read it back.

    This truncates the lineage, isolates the result from later changes to its source stores, and
    gives the planner accurate size statistics.
    """
    return new_scratch_location(df.sparkSession, prefix).write_table(df)


def stage_sorted(df: DataFrame) -> DataFrame:
    """Materialize `df` like `stage`, preserving its partitions and the sort order within them."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
