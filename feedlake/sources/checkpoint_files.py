"""JSON checkpoint documents, `{"cursor": ..., "processed_ids": [...]}`, one for each feed.

Ids are sorted and rendered by all tasks. Only the finished text of a document passes through one
task, as a stream. Spark parses ordinary documents. Long ones, and those that it refuses, are
scanned as a stream to the same result, so no long list of ids is ever held in memory.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.json_values import (
    encode,
    is_object,
    member,
    string_value,
    with_json,
)
from feedlake.operators.joins import join_lookup, union_all
from feedlake.operators.tasks import map_partitions, iter_rows
from feedlake.schemas import FEED
from feedlake.sources.checkpoint_scan import SCAN_SCHEMA, scan_checkpoint
from feedlake.storage.locations import Location
from feedlake.storage.scratch import stage
from feedlake.storage.store import Store, TableSpec
from feedlake.storage.task_files import list_file_names, open_uri, publish, read_chunks

_IDS_PER_FRAGMENT = 1000
_SCANNED_DOCUMENTS_SCHEMA = f"{FEED} STRING, {SCAN_SCHEMA}"

# Parsing a whole document uses several times its size in memory, and rows are processed in batches.
_MAX_WHOLE_BYTES = 4 << 20

# Feed names that are invalid as file names or could collide with the hashed fallback names.
_UNSAFE_NAME_PATTERN = r"\A~|[/\p{Cntrl}]"
_RENAMED_FEEDS = TableSpec(
    "meta", "renamed_feeds", "file_name STRING, feed STRING", ["file_name"]
)


@dataclass(frozen=True)
class Checkpoints:
    """Parsed checkpoints, backed by a staged table of each feed's `SCAN_SCHEMA` rows."""

    scanned: DataFrame

    @property
    def heads(self) -> DataFrame:
        """One summary per feed: `file_ok` and, if valid, `saved_cursor` and `listed_ids` count."""
        summaries = self.scanned.filter("file_ok IS NOT NULL")
        return summaries.selectExpr(
            FEED, "file_ok", "saved_cursor", "offset AS listed_ids"
        )

    def cursors(self) -> DataFrame:
        """Return the cursor of each valid document."""
        return self.heads.filter("file_ok").select(FEED, "saved_cursor")

    def _listed_ids(self) -> DataFrame:
        id_batches = self.scanned.filter("file_ok IS NULL").select(
            FEED, "list_no", "offset", "ids"
        )
        summaries = self.scanned.filter("file_ok").select(
            FEED, "list_no", "saved_cursor"
        )
        return (
            join_lookup(id_batches, summaries, [FEED, "list_no"], spread_by=["offset"])
            .select("*", F.posexplode("ids").alias("place", "event_id"))
            .selectExpr(
                FEED, "offset + place + 1 AS id_order", "event_id", "saved_cursor"
            )
        )

    @cached_property
    def known_ids(self) -> DataFrame:
        """The distinct IDs of each valid document, staged so they are shuffled only once."""
        return stage(
            self._listed_ids().select(FEED, "event_id").distinct(), "known-ids"
        )

    def ids_in_order(self) -> DataFrame:
        """Return each ID with its 1-based position, `id_order`. An empty list gives a row at 0."""
        empty_lists = self.heads.filter("listed_ids = 0")
        return union_all(
            self._listed_ids(),
            empty_lists.selectExpr(FEED, "0L id_order", "saved_cursor"),
        )


def _parse_whole_documents(documents: DataFrame) -> DataFrame:
    """Return `SCAN_SCHEMA` rows for JSON objects Spark can parse, and the raw `body` otherwise."""
    string_ids = F.transform(
        member("parsed", "processed_ids", "array<variant>"), string_value
    )
    fields = with_json(documents.select(FEED, "body"), "body", "parsed").select(
        FEED,
        F.coalesce(F.array_compact(string_ids), F.array()).alias("listed"),
        F.coalesce(string_value(member("parsed", "cursor")), F.lit("")).alias("cursor"),
        F.when(~is_object("body", "parsed"), F.coalesce("body", F.lit(""))).alias(
            "refused"
        ),
    )

    def build_row(*values: object) -> Column:
        return F.struct(*map(F.lit, values)).cast(f"STRUCT<{SCAN_SCHEMA}, body STRING>")

    ids_row = build_row(1, 0, F.col("listed"), None, None, None)
    summary_row = build_row(1, F.size("listed"), None, True, F.col("cursor"), None)
    unparsed_row = build_row(None, None, None, None, None, F.col("refused"))
    rows = F.when(F.col("refused").isNull(), F.array(ids_row, summary_row)).otherwise(
        F.array(unparsed_row)
    )
    return fields.select(FEED, F.inline(rows))


def parse_checkpoints(documents: DataFrame) -> Checkpoints:
    """Parse checkpoint documents from `CHECKPOINT_FILES` rows.

    Any JSON object is a valid document, regardless of size. A non-string cursor defaults to '',
    and only the string elements of the `processed_ids` array are read as IDs.
    """

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for feed, body in iter_rows(batches):
            yield from ((feed, *row) for row in scan_checkpoint([body or ""]))

    is_oversized = F.coalesce(F.octet_length("body"), F.lit(0)) > _MAX_WHOLE_BYTES
    parsed = stage(
        _parse_whole_documents(documents.filter(~is_oversized)), "parsed-checkpoints"
    )
    unparsed = parsed.filter("body IS NOT NULL").select(FEED, "body")
    fallback_docs = unparsed.union(documents.filter(is_oversized).select(FEED, "body"))
    scanned = stage(
        map_partitions(fallback_docs, scan_partition, _SCANNED_DOCUMENTS_SCHEMA, 32),
        "checkpoints",
    )
    return Checkpoints(union_all(scanned, parsed.filter("body IS NULL").drop("body")))


def _file_name() -> Column:
    is_unsafe = F.col(FEED).rlike(_UNSAFE_NAME_PATTERN) | (F.octet_length(FEED) > 240)
    stem = F.when(is_unsafe, F.concat(F.lit("~"), F.sha2(FEED, 256))).otherwise(
        F.col(FEED)
    )
    return F.concat(stem, F.lit(".json")).alias("file_name")


def _build_fragments(cursors: DataFrame, ids: DataFrame) -> DataFrame:
    """Serialize the documents as `text` fragments, to be sorted by `section` and `first_id`."""

    def concat_id_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for feed, rows in groupby(iter_rows(batches), itemgetter(0)):
            for id_batch in batched(rows, _IDS_PER_FRAGMENT):
                yield feed, 1, id_batch[0][1], "".join(line for *_, line in id_batch)

    first_ids = ids.groupBy(FEED).agg(F.min("event_id").alias("first_id"))
    first_ids = stage(first_ids.join(cursors, FEED, "left_semi"), "first-ids")
    separator = F.when(F.col("event_id") == F.col("first_id"), "\n    ").otherwise(
        ",\n    "
    )
    lines = (
        join_lookup(
            ids.select(FEED, "event_id"), first_ids, [FEED], spread_by=["event_id"]
        )
        .repartitionByRange(FEED, "event_id")
        .sortWithinPartitions(FEED, "event_id")
        .select(FEED, "event_id", F.concat(separator, encode("event_id")).alias("line"))
    )
    header = F.format_string(
        '{\n  "cursor": %s,\n  "processed_ids": [', encode("saved_cursor")
    )
    schema = f"{FEED} STRING, section INT, first_id STRING, text STRING"
    return union_all(
        cursors.select(FEED, F.lit(0).alias("section"), header.alias("text")),
        map_partitions(lines, concat_id_lines, schema),
        cursors.select(
            FEED, F.lit(2).alias("section"), F.lit("\n  ]\n}\n").alias("text")
        ),
    )


class CheckpointFolder:
    """Checkpoint store with one standard JSON file per feed, named `<feed>.json`.

    Feed names that are unsafe as file names are hashed; the `renamed_feeds` table maps them back.
    """

    def __init__(self, location: Location) -> None:
        self._location = location
        self._renamed = Store(_RENAMED_FEEDS, location / _RENAMED_FEEDS.name)

    def _files(self, uri: str) -> DataFrame:
        """List each `file_name` with its feed. Spark's own listing would skip empty files."""

        def list_json_files(_: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            return zip(
                name
                for name in list_file_names(*open_uri(uri))
                if name.endswith(".json")
            )

        single_partition = self._location.spark.range(1, numPartitions=1)
        file_names = map_partitions(
            single_partition, list_json_files, "file_name STRING"
        )
        feed = F.coalesce("feed", F.regexp_replace("file_name", r"\.json\z", ""))
        joined = file_names.join(self._renamed.read(), "file_name", "left")
        return joined.select(feed.alias(FEED), "file_name")

    def load(self, feeds: list[str] | None = None) -> Checkpoints:
        """Load the checkpoints of `feeds` (all by default), parsed as in `parse_checkpoints`."""
        uri = self._location.uri()

        def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            fs, folder = open_uri(uri)
            for feed, file_name in iter_rows(batches):
                chunks = read_chunks(fs, path := f"{folder}/{file_name}")
                if fs.get_file_info(path).size > _MAX_WHOLE_BYTES:
                    yield from ((feed, *row, None) for row in scan_checkpoint(chunks))
                    continue
                try:
                    yield feed, None, None, None, None, None, "".join(chunks)
                except UnicodeDecodeError:
                    yield feed, None, None, None, False, None, None

        files = self._files(uri).filter(
            F.lit(True) if feeds is None else F.col(FEED).isin(feeds)
        )
        files = files.repartition(
            files.sparkSession.sparkContext.defaultParallelism, FEED
        )
        rows = map_partitions(
            files, read_partition, f"{_SCANNED_DOCUMENTS_SCHEMA}, body STRING", 32
        )
        rows = stage(rows, "checkpoint-files")
        parsed = parse_checkpoints(rows.filter("body IS NOT NULL")).scanned
        return Checkpoints(union_all(parsed, rows.filter("body IS NULL").drop("body")))

    def save(self, cursors: DataFrame, ids: DataFrame) -> None:
        """Overwrite the checkpoint of each feed in `cursors` with its cursor and distinct `ids`."""
        self._publish(cursors, _build_fragments(cursors, ids), "section", "first_id")

    def restore(self, documents: DataFrame) -> None:
        """Write `CHECKPOINT_FILES` rows to their files verbatim."""
        self._publish(documents, documents.withColumnRenamed("body", "text"))

    def _publish(self, feeds: DataFrame, fragments: DataFrame, *order_by: str) -> None:
        uri = self._location.make_folder().uri()

        def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            fs, folder = open_uri(uri)
            for file_name, rows in groupby(iter_rows(batches), itemgetter(0)):
                publish(fs, f"{folder}/{file_name}", map(itemgetter(1), rows))
                yield (file_name,)

        name_mapping = feeds.select(_file_name(), F.col(FEED).alias("feed"))
        self._renamed.insert_absent(
            name_mapping.filter(F.col("file_name").startswith("~"))
        )
        num_partitions = feeds.sparkSession.sparkContext.defaultParallelism
        sorted_fragments = fragments.repartition(
            num_partitions, FEED
        ).sortWithinPartitions(FEED, *order_by)
        map_partitions(
            sorted_fragments.select(_file_name(), "text"),
            write_partition,
            "file_name STRING",
        ).count()
