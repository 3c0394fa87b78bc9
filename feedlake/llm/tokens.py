"""Encode full texts to the exact token IDs that `tokenizers` produces for a tokenizer file.

For a plain byte-level BPE, tiktoken produces the same IDs from the same vocabulary about 4x faster.
It is used where the two are guaranteed to agree; all other texts fall back to `tokenizers`.
"""

import json
import re
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# Pre-tokenization regex for byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Recently assigned code points, which the two libraries may categorize differently.
_NEW_UNICODE_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"

# Tokens never span the end of a word, so long texts can safely be chunked there.
_WORD_END = re.compile(r"\S(?=[ \n])")
_CHUNK_CHARS = 65_536


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for a BPE with only standard byte-level pre-tokenization and IDs in merge order."""
    pretok = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
    ):
        return False
    if (
        pretok.get("type") != "ByteLevel"
        or pretok["add_prefix_space"]
        or not pretok["use_regex"]
    ):
        return False
    merged_ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    return merged_ids == sorted(merged_ids)


def _build_tiktoken_encoding(model: dict) -> tiktoken.Encoding:
    """Convert the vocabulary for tiktoken. The file maps non-printable bytes to U+0100 and up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_map = {256 + index: byte for index, byte in enumerate(non_printable)}
    tokens = [*map(chr, [*printable, *byte_map]), *map("".join, model["merges"])]
    ranks = {
        token.translate(byte_map).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
    return tiktoken.Encoding(
        "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _split_into_chunks(text: str) -> Iterator[str]:
    start = 0
    while word_end := _WORD_END.search(text, start + _CHUNK_CHARS):
        yield text[start : word_end.end()]
        start = word_end.end()
    yield text[start:]


class TextEncoder:
    """A tokenizer loaded from a file on the driver and broadcast once to each Python worker."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        encoding = (
            _build_tiktoken_encoding(config["model"])
            if _is_plain_byte_bpe(config)
            else None
        )
        added_token_patterns = [
            rf"\Q{token['content']}\E" for token in config["added_tokens"]
        ]
        self._unusual = "|".join([_NEW_UNICODE_CHAR_PATTERN, *added_token_patterns])
        self._engines = spark.sparkContext.broadcast((tokenizer, encoding))

    def _ids(self, text: str, use_tiktoken: bool) -> np.ndarray:
        tokenizer, encoding = self._engines.value
        if use_tiktoken:
            # tiktoken's regex engine fails on about a million consecutive whitespace characters.
            with suppress(ValueError):
                return encoding.encode_to_numpy(text, disallowed_special=())
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE)

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """Yield each text's token IDs followed by `end_id`. `texts` must not contain nulls."""
        is_plain_bpe = self._engines.value[1] is not None
        fallback_mask = pc.match_substring_regex(texts, self._unusual).to_pylist()
        end_token = np.array([end_id], ID_TYPE)
        for text, needs_fallback in zip(texts, fallback_mask, strict=True):
            chunks = (
                _split_into_chunks(text.as_py()) if is_plain_bpe else [text.as_py()]
            )
            ids = [
                self._ids(chunk, is_plain_bpe and not needs_fallback)
                for chunk in chunks
            ]
            yield np.concatenate([*ids, end_token], dtype=ID_TYPE)
