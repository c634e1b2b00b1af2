"""Bloom filtering to reduce the wide side of a join before it is shuffled."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    shiftrightunsigned,
    xxhash64,
)

_MAX_WORDS = 1 << 22
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, n_keys: int, key_column: str, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose `key_column` is in `keys`, plus some false positives. `left_anti` returns the exact complement.

    The keys are broadcast as a blocked Bloom filter of at most `_MAX_WORDS` 64-bit words. Exceeding its capacity
    only increases the false positive rate.
    """
    key_hash = xxhash64(key_column)
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % min(
        n_keys // _KEYS_PER_WORD + 1, _MAX_WORDS
    )
    bits = (
        expr(f"shiftleft(1L, int(shiftright(xxhash64({key_column}), {6 * i}) & 63))")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(Column.bitwiseOR, bits)
    bloom_filter = keys.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    might_contain = (word_index == col("sieve_word")) & (
        col("sieve_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, how)
