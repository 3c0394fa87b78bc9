"""Pack documents into training sequences using best-fit decreasing.

A document longer than the context window is split into full windows and a remainder, which is
never split again. Remainders are assigned, longest first, to the open window with the least
capacity that fits them (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).

Each task packs its own partition, one bounded-size shard at a time, so no shuffle is needed.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.documents import text_or_empty
from feedlake.llm.tokens import ID_TYPE, TextEncoder
from feedlake.operators.tasks import map_partitions

SEQUENCE_SCHEMA = """
    sequence_id BIGINT, n_tokens BIGINT, token_ids BINARY,
    pieces ARRAY<STRUCT<
        doc_id: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT>>"""

# A sequence ID is the partition ID followed by this many bits for the index within the partition.
_NUMBER_BITS = 33


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class OpenWindows:
    """Open windows indexed by remaining capacity, with a segment tree for best-fit lookup.

    Leaf c stores c if any window has exactly c free slots, otherwise 0. Each internal node stores
    the maximum of its children.
    """

    def __init__(self, window: int) -> None:
        self._leaves = 1 << (window - 1).bit_length()
        self._most = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(self._leaves)]

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most[node] = capacity if self._windows[capacity] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])

    def add(self, window_idx: int, capacity: int) -> None:
        """Register window `window_idx` as having room for `capacity` more tokens."""
        self._windows[capacity].append(window_idx)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length` as (index, capacity), or return None if none fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        capacity = node - self._leaves
        window_idx = self._windows[capacity].pop()
        self._refresh(capacity)
        return window_idx, capacity


def best_fit_decreasing(lengths: Sequence[int], window: int) -> list[list[int]]:
    """Bin-pack `lengths`, each from 1 to `window`, and return the indices in each window."""
    bins: list[list[int]] = []
    open_windows = OpenWindows(window)
    for idx in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        window_idx, capacity = open_windows.take_tightest(lengths[idx]) or (
            len(bins),
            window,
        )
        if window_idx == len(bins):
            bins.append([])
        bins[window_idx].append(idx)
        open_windows.add(window_idx, capacity - lengths[idx])
    return bins


def _windows(
    documents: Iterable[tuple[int | None, np.ndarray]], window: int, shard_tokens: int
) -> Iterator[list[_Piece]]:
    def pack_shard(pieces: list[_Piece]) -> Iterator[list[_Piece]]:
        for indices in best_fit_decreasing(
            [len(piece.ids) for piece in pieces], window
        ):
            yield [pieces[idx] for idx in indices]

    remainders, buffered_tokens = [], 0
    for doc_id, ids in documents:
        remainder_start = len(ids) - len(ids) % window
        for start in range(0, remainder_start, window):
            yield [_Piece(doc_id, start, len(ids), ids[start : start + window])]
        if remainder_start < len(ids):
            remainders.append(
                _Piece(doc_id, remainder_start, len(ids), ids[remainder_start:].copy())
            )
            # Even the shortest piece uses about as much memory as 64 token IDs.
            buffered_tokens += max(len(ids) - remainder_start, 64)
        if buffered_tokens >= shard_tokens:
            yield from pack_shard(remainders)
            remainders, buffered_tokens = [], 0
    yield from pack_shard(remainders)


def _build_sequence(pieces: list[_Piece], window: int, pad_id: int) -> tuple:
    *offsets, length = accumulate((len(piece.ids) for piece in pieces), initial=0)
    padding = np.full(
        0 if length.bit_count() == 1 else window - length, pad_id, ID_TYPE
    )
    layout = [
        (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        for piece, offset in zip(pieces, offsets, strict=True)
    ]
    return length, b"".join([*(piece.ids for piece in pieces), padding]), layout


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    shard_tokens: int = 16_000_000,
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `n_tokens`, `token_ids` and `pieces`.

    Each document is tokenized and terminated with `end_id`; every token is in exactly one piece.
    `token_ids` holds little-endian uint32 values, padded to `window` unless `n_tokens` is a power
    of two. Each piece records its `start` in the document and its `offset` in the sequence.

    Null or empty text yields only `end_id`, and long text spans as many windows as needed.
    Equal-length remainders are ordered by doc_id, so task retries are deterministic. Duplicate
    rows are each packed, a null doc_id is preserved, other columns are ignored, and empty input
    returns no rows.
    """
    encode = partial(
        TextEncoder(documents.sparkSession, tokenizer_path).encode, end_id=end_id
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        batches = filter(len, batches)
        if (first_batch := next(batches, None)) is None:
            return
        encoded = chain.from_iterable(
            zip(batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True)
            for batch in chain([first_batch], batches)
        )
        first_id = first_batch["partition"][0].as_py() << _NUMBER_BITS
        for sequence_id, pieces in enumerate(
            _windows(encoded, window, shard_tokens), first_id
        ):
            yield sequence_id, *_build_sequence(pieces, window, pad_id)

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    texts = texts.sortWithinPartitions("doc_id", "text")
    return map_partitions(
        texts.withColumn("partition", F.spark_partition_id()),
        pack_partition,
        SEQUENCE_SCHEMA,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its `sequence_id` and `token_ids` slice."""
    id_bytes = ID_TYPE.itemsize

    def with_token_ids(piece: Column) -> Column:
        ids = F.substring(
            "token_ids", id_bytes * piece["offset"] + 1, id_bytes * piece["length"]
        )
        return piece.withField("token_ids", ids)

    return sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_token_ids))
    )
