"""A split-block Bloom filter stored as a table, so no single node has to build or hold it.

Each key hashes to one block of four 64-bit words and sets two bits in each word. With twelve keys
per block, the filter uses 3.3 bytes per key, including block indexes, and has a false positive
rate of about 1 in 3,000.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from cardwatch.operators.joins import lookup

_WORDS = ("word_0", "word_1", "word_2", "word_3")
_KEYS_PER_BLOCK = 12

FILTER_COLUMNS = dict.fromkeys(["block", *_WORDS], "bigint")


def required_blocks(key_count: int) -> int:
    """Return the number of blocks needed for ``key_count`` distinct keys."""
    return max(1, math.ceil(key_count / _KEYS_PER_BLOCK))


def _block_index(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _bits(key: str, word: str) -> Column:
    """Return the key's two-bit mask for a word. Shifts use only the low six bits of the hash."""
    first, second = (
        expr(f"shiftleft(1L, hash('{word}', {n}, `{key}`))") for n in (0, 1)
    )
    return first.bitwiseOR(second)


def build_filter(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Build a Bloom filter over the non-null values of ``key`` and return its non-empty blocks."""
    by_block = df.where(isnotnull(key)).groupBy(
        _block_index(key, num_blocks).alias("block")
    )
    return by_block.agg(*[bit_or(_bits(key, word)).alias(word) for word in _WORDS])


def with_membership(
    df: DataFrame, key: str, bloom: DataFrame, num_blocks: int, output_col: str
) -> DataFrame:
    """Add the boolean ``output_col``: true if the key may be in the filter, false if it is not."""
    bits_set = [col(word).bitwiseOR(_bits(key, word)) == col(word) for word in _WORDS]
    probed = lookup(
        df.withColumn("block", _block_index(key, num_blocks)), bloom, "block"
    )
    return probed.select(
        *df.columns, coalesce(reduce(and_, bits_set), lit(False)).alias(output_col)
    )
