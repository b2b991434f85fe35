"""A blocked Bloom filter built by Spark and tested in numpy.

Every key sets four bits inside one 64-bit block, so a test touches one block. Building
is a grouped bit-or, whose result never has more rows than the filter has blocks: the
filter's size is bounded whatever the number of keys, and more keys only let more false
positives through. Callers remove those by an exact join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blocks of the largest filter: 8 MB.
MAX_BLOCKS = 1 << 20
_SHIFTS = (24, 30, 36, 42)


class BlockedBloom:
    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """False where a 64-bit key hash is certainly not in the filter."""
        keys = hashes.astype(np.int64).view(np.uint64)
        bits = np.zeros(len(keys), np.uint64)
        for shift in _SHIFTS:
            bits |= np.uint64(1) << ((keys >> np.uint64(shift)) & np.uint64(63))
        return (self.blocks[keys & np.uint64(len(self.blocks) - 1)] & bits) == bits


def build(keys: DataFrame, hashed: Column, max_blocks: int = MAX_BLOCKS) -> BlockedBloom:
    """A filter over ``hashed`` (a 64-bit hash column of ``keys``), about 16 bits a key up to the bound."""
    count = keys.count()
    size = 1 << 10
    while size < max_blocks and size * 4 < count:
        size *= 2
    bits = F.lit(0).cast("long")
    for shift in _SHIFTS:
        bit = F.shiftrightunsigned(hashed, shift).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    rows = (
        keys.select(hashed.bitwiseAND(F.lit(size - 1)).alias("block"), bits.alias("bits"))
        .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    blocks = np.zeros(size, np.uint64)
    blocks[rows["block"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return BlockedBloom(blocks)
