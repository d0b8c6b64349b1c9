"""Pre-filter documents by key so that unaffected texts can skip the join and its shuffle."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from tickerpulse.llm.columns import unique_column_name

MAX_WORDS = 1 << 21
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` is definitely not in the materialized `keys_df`, and possible matches.

    Uses a broadcast Bloom filter of at most `MAX_WORDS` 64-bit words. If the keys exceed its capacity, the second
    DataFrame contains more false positives, which the caller resolves with an exact join.
    """
    word_index = pmod(
        xxhash64(key), lit(min(MAX_WORDS, keys_df.count() // _KEYS_PER_WORD + 1))
    )
    shifts = [
        pmod(xxhash64(key, lit(probe)), lit(64)).cast("int")
        for probe in range(_BITS_PER_KEY)
    ]
    bit_masks = [
        call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts
    ]
    mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    bloom_filter = keys_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    probed = df.join(broadcast(bloom_filter), word_index == col(word_col), "left")
    might_match = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(~might_match).drop(word_col, bits_col), probed.filter(
        might_match
    ).drop(word_col, bits_col)
