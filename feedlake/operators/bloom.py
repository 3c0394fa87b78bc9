"""A split-block Bloom filter stored as a table, so it need not fit in one machine's memory.

A key hashes to one block of eight 64-bit words and sets one bit in each word (Putze, Sanders and
Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Building the filter is an
aggregation by block, and probing it is a join on the block.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.storage.locations import Location

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_SCHEMA = ", ".join(f"{column} BIGINT" for column in ["block", *_WORD_COLUMNS])

# 16 bits per key, which gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32


def _with_bloom_hashes(
    df: DataFrame, keys: Sequence[str], block_count: int
) -> DataFrame:
    return df.withColumns(
        {
            "block": F.pmod(F.xxhash64(*keys), F.lit(block_count)),
            "bit_choices": F.xxhash64(F.lit("bits"), *keys),
        }
    )


def _bit_mask(word_index: int) -> Column:
    return F.expr(
        f"shiftleft(1L, CAST(shiftright(bit_choices, {6 * word_index}) & 63 AS INT))"
    )


@dataclass(frozen=True)
class BloomTable:
    """A Bloom filter over the `keys` columns. Stores only bits, not the key values."""

    blocks: DataFrame
    keys: list[str]
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, keys: Sequence[str], key_count: int) -> "BloomTable":
        """Build a filter from the keys in `df`, sized for `key_count` keys."""
        block_count = key_count // KEYS_PER_BLOCK + 1
        words = [
            F.bit_or(_bit_mask(index)).alias(word)
            for index, word in enumerate(_WORD_COLUMNS)
        ]
        blocks = _with_bloom_hashes(df, keys, block_count).groupBy("block").agg(*words)
        return cls(blocks, list(keys), block_count)

    def save(self, location: Location) -> None:
        """Save the filter to a new directory."""
        self.blocks.write.parquet((location / "blocks").path)
        metadata = {"keys": self.keys, "block_count": self.block_count}
        (location / "shape.json").create_text(json.dumps(metadata))

    @classmethod
    def load(cls, location: Location) -> "BloomTable":
        """Load a filter written by `save`."""
        metadata = json.loads((location / "shape.json").read_text())
        return cls((location / "blocks").read_parquet(_SCHEMA), **metadata)

    def probe(self, df: DataFrame, output_col: str) -> DataFrame:
        """Test a DataFrame of distinct keys for membership.

        Adds `output_col`: false if the key is definitely absent, true if it may be present.
        """
        bits_set = [
            F.col(word).bitwiseAND(_bit_mask(index)) != 0
            for index, word in enumerate(_WORD_COLUMNS)
        ]
        might_contain = F.coalesce(reduce(and_, bits_set), F.lit(False))
        joined = _with_bloom_hashes(df, self.keys, self.block_count).join(
            self.blocks, "block", "left"
        )
        return joined.select(*df.columns, might_contain.alias(output_col))
