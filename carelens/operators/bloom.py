"""A blocked Bloom filter stored as a DataFrame, used to prune rows before a shuffle join.

Each key hashes to one block and sets one bit in each of that block's words. The DataFrame has one
row per block, so it can be broadcast regardless of the number of keys. The false positive rate is
about 1% at ten million keys; adding more keys only raises that rate.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limits the bit array to 16 MiB.
BLOCK_BITS, WORDS_PER_BLOCK = 19, 4


def build_bloom_filter(rows: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter from all values of the ``key`` column."""
    words = (F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items())
    return rows.groupBy(_block(key).alias("_bloom_block")).agg(*words)


def split_by_filter(
    rows: DataFrame, key: str, bloom_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on ``key``.

    The key must have the same type as in ``build_bloom_filter``, since types hash differently.
    """
    masks = _bit_masks(key)
    probed_df = rows.join(
        F.broadcast(bloom_df), _block(key) == F.col("_bloom_block"), "left"
    )
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    might_contain = all_bits_set.eqNullSafe(True)
    return probed_df.filter(might_contain).drop(*bloom_df.columns), probed_df.filter(
        ~might_contain
    ).drop(*bloom_df.columns)


def _block(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - BLOCK_BITS)


def _bit_masks(key: str) -> dict[str, Column]:
    """Return a single-bit mask per word, each derived from a separate six bits of the key's hash."""
    one = F.lit(1).cast("long")
    key_hash = F.xxhash64(key)
    offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(WORDS_PER_BLOCK)
    )
    masks = (
        F.call_function("shiftleft", one, offset.cast("int")) for offset in offsets
    )
    return {f"_bloom_word_{n}": mask for n, mask in enumerate(masks)}
