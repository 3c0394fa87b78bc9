"""Running Python over a partition as a stream of rows, which arrive and leave as Arrow batches."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The task code below travels with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Python objects take several times the memory of Arrow values, so only so many rows are unpacked.
_UNPACK_CHUNK_ROWS = 256


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, _UNPACK_CHUNK_ROWS):
            yield batch.slice(start, _UNPACK_CHUNK_ROWS)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of the batches, one by one."""
    for part in slices(batches):
        yield from zip(*[column.to_pylist() for column in part.columns], strict=True)


def map_partitions(
    rows: DataFrame,
    task: Callable[[Iterable[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
    batch_rows: int = 1024,
) -> DataFrame:
    """Apply `task` to each partition. The tuples that it yields leave `batch_rows` at a time."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(task(batches), batch_rows):
            columns = zip(zip(*chunk, strict=True), arrow_schema.types, strict=True)
            yield pa.record_batch(
                [pa.array(*column) for column in columns], schema=arrow_schema
            )

    return rows.mapInArrow(run, struct)
