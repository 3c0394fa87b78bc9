import os
import random
import sys
import zlib
from collections import Counter
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.llm.packing import best_fit_decreasing, pack_documents, explode_pieces
from feedlake.llm.queries import default_tokenizer
from feedlake.llm.tokens import TextEncoder
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("window", [1, 2, 7, 64, 100])
def test_best_fit_decreasing_matches_linear_search(window):
    lengths = random.Random(window).choices(range(1, window + 1), k=400)
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= window]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    bins = best_fit_decreasing(lengths, window)
    assert sorted(index for indices in bins for index in indices) == list(range(400))
    assert sorted(
        sum(lengths[index] for index in indices) for indices in bins
    ) == sorted(loads)


def test_token_ids_match_reference_tokenizer(spark, ids_of):
    code_points = [
        *range(0x800),
        *range(0x800, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 97),
    ]
    texts = [
        *map(
            "".join,
            batched((f"a{c}'s {c}1 {c}{c}! " for c in map(chr, code_points)), 8),
        )
    ]
    texts += ["", "it's  we'LL\n\n x \n", "a <|endoftext|> b", " " * 2_000_000 + "x"]
    texts += [generate_text(1, 30_000).replace("a", " \xa0 ").replace("b", "\n")]
    actual = TextEncoder(spark, default_tokenizer()).encode(pa.array(texts), 1)
    for text, ids in zip(texts, actual, strict=True):
        assert ids.tolist() == ids_of(text), ascii(text[:99])


def test_other_tokenizer_types_are_used_unmodified(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    (actual,) = TextEncoder(spark, path).encode(pa.array(["Some  Words"]), 7)
    expected = (
        Tokenizer.from_file(path).encode("Some  Words", add_special_tokens=False).ids
    )
    assert actual.tolist() == [*expected, 7]


def test_every_token_is_packed_into_exactly_one_piece(spark, ids_of):
    rows = [
        *[(n, generate_text(n, n * 37 % 400)) for n in range(600)],
        *EDGE_CASE_DOCUMENTS,
    ]
    df = documents(spark, rows)
    sequences_df = pack_documents(df, default_tokenizer(), 500, shard_tokens=30_000)
    packed = sequences_df.collect()
    piece_counts = Counter()
    for row in packed:
        ids, end = np.frombuffer(row.token_ids, "<u4").tolist(), 0
        for piece in row.pieces:
            assert piece.offset == end
            end += piece.length
            piece_counts[
                piece.doc_id, piece.start, piece.doc_tokens, *ids[piece.offset : end]
            ] += 1
        assert end == row.n_tokens <= 500
        assert ids[end:] == ([] if end.bit_count() == 1 else [0] * (500 - end))

    encoded = [(doc_id, ids_of(text)) for doc_id, text, *_ in rows]
    splits = [
        (doc_id, start, ids)
        for doc_id, ids in encoded
        for start in range(0, len(ids), 500)
    ]
    assert piece_counts == Counter(
        (i, start, len(ids), *ids[start : start + 500]) for i, start, ids in splits
    )
    assert len({row.sequence_id for row in packed}) == len(packed)
    assert sum(row.n_tokens for row in packed) > 0.97 * 500 * len(packed)

    piece_rows = (
        explode_pieces(sequences_df)
        .select("doc_id", "start", F.crc32("token_ids"))
        .collect()
    )
    checksums = [
        (i, start, zlib.crc32(np.array(ids[start : start + 500], "<u4")))
        for i, start, ids in splits
    ]
    assert Counter(piece_rows) == Counter(checksums)


def test_tie_breaking_is_independent_of_input_order(spark):
    df = documents(
        spark, [(n, "five words of equal length") for n in range(50)]
    ).coalesce(1)
    sorted_dfs = [
        df.sortWithinPartitions("doc_id", ascending=ascending)
        for ascending in (True, False)
    ]
    first, second = (
        pack_documents(sorted_df, default_tokenizer(), 20).collect()
        for sorted_df in sorted_dfs
    )
    assert first == second


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), default_tokenizer()).collect() == []
