"""Read Zstandard-compressed WARC archives, one archive per task.

An archive may start with a skippable frame containing an optionally compressed dictionary.
Each record is a single frame, and other skippable frames may appear between records.

Spark loads small archives fully into memory. Large archives are opened and streamed by the task,
so memory usage does not grow with archive size.
"""

import io
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.warc_records import parse_record
from feedlake.operators.tasks import map_partitions
from feedlake.storage.task_files import open_uri

SUFFIX = ".warc.zst"

# A skippable frame consists of one of these magic numbers, a length, and that many bytes of data.
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
_HEADER_BYTES = 8

_RECORD_SCHEMA = """
    archive STRING, offset BIGINT, headers MAP<STRING, STRING>,
    payload BINARY, payload_bytes BIGINT, payload_digest STRING, error STRING"""

# Decompress frames in small chunks to stop decompression bombs early.
_READ_CHUNK_BYTES = 2048
_BUFFER_BYTES = 8 << 20


def _read_skippable_header(
    archive: BinaryIO, offset: int, archive_bytes: int
) -> tuple[int, int] | None:
    """Return the magic number and end offset of the skippable frame at `offset`, if any."""
    archive.seek(offset)
    magic, size = (int.from_bytes(archive.read(4), "little") for _ in range(2))
    if magic not in SKIPPABLE_MAGICS:
        return None
    if (end := offset + _HEADER_BYTES + size) > archive_bytes:
        raise ValueError("a skippable frame is cut short")
    return magic, end


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor,
    archive: BinaryIO,
    offset: int,
    max_bytes: int,
) -> tuple[bytes, int]:
    """Decompress the frame at `offset` and return its content and end offset."""
    archive.seek(offset)
    stream = decompressor.decompressobj()
    content = bytearray()
    while not stream.eof:
        if not (chunk := archive.read(_READ_CHUNK_BYTES)):
            raise ValueError("a frame is cut short")
        content += stream.decompress(chunk)
        offset += len(chunk)
        if len(content) > max_bytes:
            raise ValueError(f"a frame holds more than {max_bytes} bytes")
    return bytes(content), offset - len(stream.unused_data)


def _load_decompressor(
    archive: BinaryIO, end: int, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the dictionary between the current file position and `end`."""
    if (size := end - archive.tell()) > max_bytes:
        raise ValueError(f"a dictionary holds more than {max_bytes} bytes")
    dictionary = archive.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        compressed = io.BytesIO(dictionary)
        dictionary, _ = _decode_frame(
            zstandard.ZstdDecompressor(), compressed, 0, max_bytes
        )
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _find_next_frame(archive: BinaryIO, offset: int) -> int:
    """Return the start of the first frame at or after `offset`, or the EOF offset if none."""
    while True:
        archive.seek(offset)
        chunk = archive.read(_READ_CHUNK_BYTES)
        if (index := chunk.find(zstandard.FRAME_HEADER)) >= 0:
            return offset + index
        if len(chunk) < _READ_CHUNK_BYTES:
            return offset + len(chunk)
        offset += len(chunk) - len(zstandard.FRAME_HEADER) + 1


def _records(archive: BinaryIO, max_bytes: int) -> Iterator[tuple]:
    """Yield each frame's offset and record or error. After corruption, resume at the next frame."""
    decompressor = zstandard.ZstdDecompressor()
    end = 0
    archive_bytes = archive.seek(0, io.SEEK_END)
    while (offset := end) < archive_bytes:
        try:
            if skippable := _read_skippable_header(archive, offset, archive_bytes):
                magic, end = skippable
                if magic == DICTIONARY_MAGIC:
                    decompressor = _load_decompressor(archive, end, max_bytes)
            else:
                content, end = _decode_frame(decompressor, archive, offset, max_bytes)
                yield offset, *parse_record(content), None
        except (ValueError, zstandard.ZstdError) as error:
            yield offset, None, None, None, None, str(error)
            if end == offset:
                end = _find_next_frame(archive, offset + 1)


def _open_archive(uri: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    filesystem, path = open_uri(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def _listed(spark: SparkSession, folder: str, max_whole_bytes: int) -> DataFrame:
    """List each archive's `path`, `uri` and `content` (null above `max_whole_bytes`)."""
    reader = spark.read.format("binaryFile")
    files = reader.load(folder, pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
    path_columns = "path", F.col("_metadata.file_path").alias("uri")
    is_small = F.col("length") <= max_whole_bytes
    small_files = files.filter(is_small).select(*path_columns, "content")
    large_files = files.filter(~is_small).select(
        *path_columns, F.lit(None).cast("binary")
    )
    return small_files.union(large_files) if large_files.count() else small_files


def read_archives(
    spark: SparkSession,
    folder: str,
    max_record_bytes: int = 1 << 30,
    max_whole_bytes: int = 128 << 20,
) -> DataFrame:
    """Recursively read '.warc.zst' files of any size under `folder`, one row per record.

    Each row has `archive`, `offset`, `headers` (the main ones also as columns), `payload`,
    `payload_bytes` and the hex SHA-1 `payload_digest`. Revisit records have no payload and report
    the size and digest of the referenced payload.

    A frame that is corrupt, oversized, or has invalid headers, length or digests produces a row
    with `error` set and null record fields; other frames are still read. A folder without archives
    returns no rows. Archives larger than `max_whole_bytes` are streamed with identical results, but
    their filesystem must be accessible to PyArrow.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for values in zip(*batch.columns, strict=True):
                path, uri, content = (value.as_py() for value in values)
                with _open_archive(uri, content) as archive:
                    yield from (
                        (path, *row) for row in _records(archive, max_record_bytes)
                    )

    header_columns = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "target_uri": "warc-target-uri",
        "refers_to": "warc-refers-to",
    }
    archives = _listed(spark, folder, max_whole_bytes)
    records = map_partitions(archives, read_partition, _RECORD_SCHEMA, batch_rows=128)
    return records.withColumns(
        {col: F.col("headers")[key] for col, key in header_columns.items()}
    )
