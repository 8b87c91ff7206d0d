"""Bloom filtering to select or drop a few large rows, such as text, without shuffling the rest.

The join keys are hashed into a broadcast bitmap. Rows whose bit is unset cannot match and are
resolved map-side, so only the remaining rows go through the exact join. The bitmap has a fixed
size: with very many keys, more false positives reach that join, but the result is unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of rows in the bitmap table, each holding one 64-bit word.
BITMAP_WORDS = 1 << 21


def sifted(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int = BITMAP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches to ``keys_df`` on ``key``."""

    def get_bit_position(source_df: DataFrame) -> tuple:
        key_hash = xxhash64(source_df[key])
        return pmod(shiftright(key_hash, 6), num_words), pmod(key_hash, 64).cast("int")

    word_idx, bit_idx = get_bit_position(keys_df)
    bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_idx))
    bitmap = broadcast(
        keys_df.groupBy(word_idx.alias("_word")).agg(bits.alias("_bits"))
    )
    word_idx, bit_idx = get_bit_position(df)
    is_bit_set = (word_idx == bitmap["_word"]) & (getbit(bitmap["_bits"], bit_idx) == 1)
    return df.join(bitmap, is_bit_set, "semi"), df.join(bitmap, is_bit_set, "anti")
