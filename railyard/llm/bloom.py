"""A blocked Bloom filter built and probed with column expressions.

A key's 64-bit hash picks one block of four 64-bit words and one bit in each
word, so a lookup touches a single block.  The filter is a table with one row
per used block; its size is bounded by the number of blocks, whatever the
number of keys.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 4
_BITS_PER_BLOCK = 64 * WORDS


def blocks_for(n_keys: int, max_blocks: int = 1 << 18, bits_per_key: int = 12) -> int:
    """Number of blocks, a power of two, for ``n_keys`` keys; at most ``max_blocks`` (8 MB)."""
    wanted = max(1, n_keys * bits_per_key // _BITS_PER_BLOCK)
    return min(max_blocks, 1 << wanted.bit_length())


def block_of(key: Column, n_blocks: int) -> Column:
    """Block number of a 64-bit hash: its upper bits."""
    return F.shiftrightunsigned(key, 40).bitwiseAND(F.lit(n_blocks - 1)).cast("int")


def bit_of(key: Column, word: int) -> Column:
    """The bit, as a long with one bit set, that a hash sets in a block's word."""
    position = F.shiftrightunsigned(key, 6 * word).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def build(keys: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Filter table ``block, w0..w3`` of the 64-bit hashes in column ``key``; nulls are left out."""
    k = F.col(key)
    return (
        keys.where(k.isNotNull())
        .groupBy(block_of(k, n_blocks).alias("block"))
        .agg(*(F.bit_or(bit_of(k, i)).alias(f"w{i}") for i in range(WORDS)))
    )


def may_contain(key: Column) -> Column:
    """True if a row joined to its block may be a listed key; false is certain."""
    test = F.lit(True)
    for i in range(WORDS):
        test = test & (F.col(f"w{i}").bitwiseAND(bit_of(key, i)) != 0)
    return test


class LocalFilter:
    """The same filter as one array, for tests of single keys inside Python tasks."""

    def __init__(self, table: DataFrame, n_blocks: int):
        self.words = np.zeros((n_blocks, WORDS), np.uint64)
        found = table.toPandas()
        for i in range(WORDS):
            self.words[found["block"].to_numpy(np.int64), i] = found[f"w{i}"].to_numpy(np.int64).view(np.uint64)

    def __contains__(self, key: int) -> bool:
        key &= 0xFFFFFFFFFFFFFFFF
        block = self.words[(key >> 40) & (len(self.words) - 1)]
        return all(int(block[i]) >> ((key >> 6 * i) & 63) & 1 for i in range(WORDS))
