"""A blocked Bloom filter over a string column, built with Spark and probed on executors.

Each key maps to one cache-line-sized block and sets one bit in each of the block's eight words, so
a probe costs one memory access (Putze, Sanders and Singler, WEA 2007).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from claimsift.llm.batches import offsets

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
# Number of bits of a key's pattern hash used to select a bit within one 64-bit word.
_BIT_INDEX_WIDTH = 6


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a broadcast array of ``words``, with one row per block."""

    blocks: int
    words: Broadcast

    def might_contain(self, keys: Column) -> Column:
        """Test each key in an array for membership. May give false positives, never false negatives."""
        words = self.words

        def probe(key_hashes: pa.Array) -> pa.Array:
            block_ids, patterns = (
                field.to_numpy() for field in key_hashes.flatten().flatten()
            )
            bit_indices = (
                patterns[:, None] >> _BIT_INDEX_WIDTH * np.arange(_WORDS_PER_BLOCK)
            ) % 2**_BIT_INDEX_WIDTH
            matches = (words.value[block_ids] >> bit_indices & 1).all(axis=1)
            return pa.ListArray.from_arrays(
                offsets(key_hashes.value_lengths().to_numpy()), matches
            )

        key_hashes = transform(keys, lambda key: _place(key, self.blocks))
        return arrow_udf(probe, "array<boolean>")(key_hashes)


def build_bloom_filter(
    keys: DataFrame, bits_per_key: int = 16, max_bytes: int = 2**27
) -> BloomFilter:
    """Build a Bloom filter of at most ``max_bytes`` over the ``key`` column.

    At 16 bits per key the false positive rate is about 0.1%. If ``max_bytes`` allows fewer bits per
    key, that rate increases, but there are never false negatives.
    """
    size_bytes = min(keys.count() * bits_per_key / 8, max_bytes)
    num_blocks = max(1, math.ceil(size_bytes / _BLOCK_BYTES))

    def build_bit_mask(word_index: int) -> Column:
        bit_index = shiftright("pattern", _BIT_INDEX_WIDTH * word_index).bitwiseAND(
            2**_BIT_INDEX_WIDTH - 1
        )
        return call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))

    blocks_df = (
        keys.select(_place(col("key"), num_blocks).alias("place"))
        .select("place.*")
        .groupBy("block")
        .agg(
            *(
                bit_or(build_bit_mask(word_index))
                for word_index in range(_WORDS_PER_BLOCK)
            )
        )
    )
    block_ids, *word_columns = (
        column.to_numpy() for column in blocks_df.toArrow().columns
    )
    words = np.zeros((num_blocks, _WORDS_PER_BLOCK), np.int64)
    words[block_ids] = np.column_stack(word_columns)
    return BloomFilter(num_blocks, keys.sparkSession.sparkContext.broadcast(words))


def _place(key: Column, num_blocks: int) -> Column:
    return struct(
        pmod(xxhash64(key), lit(num_blocks)).alias("block"),
        xxhash64(lit("pattern"), key).alias("pattern"),
    )
