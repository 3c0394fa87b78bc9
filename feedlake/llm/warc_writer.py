"""Write web pages to Zstandard-compressed WARC archives, with revisit records for duplicates.

Tasks build size-bounded archives and Spark's built-in writer commits them. This works on any
filesystem, and failed or retried tasks leave no partial or duplicate archives.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.warc_reader import DICTIONARY_MAGIC, SKIPPABLE_MAGICS, SUFFIX
from feedlake.llm.warc_records import BLANK_LINE, build_record, compute_labelled_digest
from feedlake.operators.joins import join_lookup
from feedlake.operators.sparse_joins import left_join_sparse
from feedlake.operators.tasks import map_partitions, iter_rows
from feedlake.storage.locations import Location
from feedlake.storage.scratch import stage

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

# Each task trains its compression dictionary on prefixes of its first records.
_SAMPLE_RECORDS = 256
_SAMPLE_BYTES = 8192
_DICTIONARY_BYTES = 32_768


def extract_page_id(record_id: Column) -> Column:
    """Extract the page_id from a record ID written by `write_archives`."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `key` of each page with a duplicate payload and the page ID it `refers_to`."""
    eligible = payloads.filter(F.length("payload") >= min_bytes)
    digests = stage(
        eligible.select("key", F.unhex(F.sha2("payload", 256)).alias("sha")), "digests"
    )
    groups = digests.groupBy("sha").agg(
        F.max("key.page_id").alias("refers_to"), F.count("*")
    )
    responses = stage(
        groups.toDF("sha", "refers_to", "pages").filter("pages > 1"), "responses"
    )
    duplicates = join_lookup(digests, responses, ["sha"], ["key"])
    return (
        duplicates.filter("NOT key.page_id <=> refers_to")
        .select("key", "refers_to")
        .distinct()
    )


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    digest = compute_labelled_digest(payload)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}:{date}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEAD % len(payload) + BLANK_LINE
    if refers_to is None:
        return build_record(headers, http_headers + payload)
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = f"<urn:page:{refers_to}:{date}:{digest}>"
    return build_record(headers, http_headers)


def _build_skippable_header(magic: int, size: int) -> bytes:
    return magic.to_bytes(4, "little") + size.to_bytes(4, "little")


def _train_compressor(samples: list[bytes]) -> tuple[zstandard.ZstdCompressor, bytes]:
    """Return a compressor and its dictionary frame, which is empty if there are too few samples."""
    prefixes = [sample[:_SAMPLE_BYTES] for sample in samples]
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, prefixes, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(write_checksum=True), b""
    compressed = zstandard.compress(dictionary.as_bytes())
    frame = _build_skippable_header(DICTIONARY_MAGIC, len(compressed)) + compressed
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True), frame


def _build_archives(records: Iterator[bytes], archive_bytes: int) -> Iterator[bytes]:
    samples = list(islice(records, _SAMPLE_RECORDS))
    if not samples:
        return
    compressor, dictionary_frame = _train_compressor(samples)
    # Spark's text writer appends a newline to each file; this wraps it in a skippable frame.
    trailer = _build_skippable_header(SKIPPABLE_MAGICS[0], 1)
    frames = bytearray()
    for record in chain(samples, records):
        if len(frames) >= archive_bytes:
            yield b"".join([dictionary_frame, frames, trailer])
            frames.clear()
        frames += compressor.compress(record)
    yield b"".join([dictionary_frame, frames, trailer])


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 64 << 20,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to archives in a new folder.

    The payload is the full HTML in UTF-8. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the highest page_id gets the response record and the others get revisit records.

    A null html is treated as empty, a null url becomes 'about:blank', and invalid URI characters
    are percent-encoded. A null page_id ranks lowest. Duplicate rows each get a record of the same
    type. Other columns are ignored, and empty input produces a folder with no records.
    """
    date = f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def serialize_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        records = (_build_page_record(*page, date) for page in iter_rows(batches))
        return zip(_build_archives(records, archive_bytes))

    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    join_key = F.struct("page_id", F.xxhash64(payload).alias("hash"))
    payloads = pages.select(join_key.alias("key"), "url", payload.alias("payload"))
    revisits = stage(_find_revisits(payloads, min_revisit_bytes), "revisits")
    df = left_join_sparse(payloads, revisits, "key")
    df = df.select("key.page_id", "url", "payload", "refers_to")
    archives = map_partitions(df, serialize_partition, "archive BINARY", batch_rows=1)
    archives.select(F.col("archive").cast("string")).write.options(
        maxRecordsPerFile=1
    ).text(folder, compression="none")
    for part in Location(pages.sparkSession, folder).matches("part-*.txt"):
        part.move_to(Location(part.spark, part.path.removesuffix(".txt") + SUFFIX))
