"""Pre-filter join input with a Bloom filter, separating rows that cannot match without shuffling them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

_WORDS_PER_BLOCK = 16
_KEYS_PER_BLOCK = 64
_BITS_PER_KEY = 4


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame, max_blocks: int = 2**17
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match one of the ``keys`` and rows that definitely do not.

    ``df`` must contain the key columns with matching types. Only a Bloom filter of the keys is broadcast, capped at
    16 MB by default. Exceeding its capacity only adds false positives to the first DataFrame.
    """
    n_blocks = min(keys.count() // _KEYS_PER_BLOCK + 1, max_blocks)
    key_hash = xxhash64(*keys.columns)

    def hash_to_index(shift: int, modulus: int) -> Column:
        return (shiftrightunsigned(key_hash, shift) % modulus).cast("int")

    bits = (
        call_function("shiftleft", lit(1).cast("long"), hash_to_index(6 * n, 64))
        for n in range(_BITS_PER_KEY)
    )
    mask = reduce(Column.bitwiseOR, bits)
    word_index = hash_to_index(6 * _BITS_PER_KEY, _WORDS_PER_BLOCK)
    bloom_cols = {
        "_block": hash_to_index(32, n_blocks),
        "_word": word_index,
        "_mask": mask,
    }

    words = (
        bit_or(when(col("_word") == n, col("_mask")).otherwise(0))
        for n in range(_WORDS_PER_BLOCK)
    )
    bloom_filter = (
        keys.withColumns(bloom_cols)
        .groupBy("_block")
        .agg(array(*words).alias("_words"))
    )
    probed = df.withColumns(bloom_cols).join(broadcast(bloom_filter), "_block", "left")
    may_match = (
        col("_words")[col("_word")].bitwiseAND(col("_mask")).eqNullSafe(col("_mask"))
    )
    return probed.filter(may_match).select(*df.columns), probed.filter(
        ~may_match
    ).select(*df.columns)
