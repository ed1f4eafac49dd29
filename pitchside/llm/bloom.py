"""A blocked Bloom filter built and probed using only DataFrame operations.

Each key hashes to a block of eight 64-bit words and sets one bit per word (Putze et al., "Cache-, hash- and
space-efficient Bloom filters", 2007). The filter is a table with one row per block, so building it is an aggregation
and probing it is a single broadcast join.
"""

from dataclasses import dataclass
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.files import materialize

# Caps the broadcast bit array at 64 MiB. Beyond 33 million keys it stops growing and the false positive rate rises.
MAX_BLOCKS = 2**20

_WORDS = range(8)
_BLOCK_BITS = 64 * len(_WORDS)


def _block_index(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).alias("_block")


def _bit_selector_hash(key: str) -> Column:
    return F.xxhash64(key, F.lit("bits")).alias("_choices")


def _bit_mask(word: int) -> str:
    return f"shiftleft(1L, int(shiftright(_choices, {6 * word}) & 63))"


@dataclass(frozen=True)
class BlockedBloomFilter:
    """An approximate set of the values in column `key`. Lookups can give false positives but never false negatives."""

    key: str
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, df: DataFrame, key: str, bits_per_key: float = 16) -> Self:
        """Build the filter, scanning `df` twice. At 16 bits per key, the false positive rate is about 0.1%."""
        n_blocks = min(
            MAX_BLOCKS, max(1, ceil(df.count() * bits_per_key / _BLOCK_BITS))
        )
        word_aggs = [
            F.expr(f"bit_or({_bit_mask(word)}) AS _word{word}") for word in _WORDS
        ]
        blocks = (
            df.select(_block_index(key, n_blocks), _bit_selector_hash(key))
            .groupBy("_block")
            .agg(*word_aggs)
        )
        return cls(key, materialize(blocks), n_blocks)

    def possible_hits(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return self._probe(df, True)

    def misses(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the set."""
        return self._probe(df, False)

    def _probe(self, df: DataFrame, keep_hits: bool) -> DataFrame:
        hashed = df.select(
            "*", _block_index(self.key, self.n_blocks), _bit_selector_hash(self.key)
        )
        all_bits_set = " AND ".join(
            f"(_word{word} & {_bit_mask(word)}) != 0" for word in _WORDS
        )
        probed = hashed.join(F.broadcast(self.blocks), "_block", "left")
        return probed.filter(f"coalesce({all_bits_set}, false) = {keep_hits}").select(
            *df.columns
        )
