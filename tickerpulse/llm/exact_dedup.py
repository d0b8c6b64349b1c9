"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

The first pass adds every text digest to a counting Bloom filter, then reduces counters of two or more to a standard
Bloom filter of candidate duplicates. The second pass probes that filter. Rows that miss are guaranteed unique and
skip the shuffle; only the candidates are shuffled and compared by SHA-256.

The counting filter scales with the corpus and stays distributed. The standard filter is folded to at most
`filter_words` 64-bit words to bound its broadcast size. A more saturated filter sends more false positives through
the shuffle, but never changes the result.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    equal_null,
    explode,
    lit,
    pmod,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    try_sum,
    when,
    xxhash64,
)

from tickerpulse.llm.columns import unique_column_name, text_or_empty
from tickerpulse.llm.skew import first_row_per_key, salted_join
from tickerpulse.workspace import materialize

FILTER_WORDS = 1 << 21

# Each digest hashes to one block of four lanes and increments one of the fifteen 4-bit counters in each lane.
_LANES = range(4)
_COUNTERS_PER_LANE = 15
_COUNTER_MAX = 15
_LOW_BITS = 0x111111111111111
_ROWS_PER_BLOCK = 4


def find_duplicate_groups(
    docs_df: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Identical texts of any length form a group, with null treated as the empty string. Exactly one row per group is
    kept: the one with the largest `doc_id` (nulls sort lowest). Identical rows each count towards `group_size`, and
    at most one of them is kept. Empty input gives no rows.
    """
    digests_df = materialize(
        docs_df.select("doc_id", _text_digest().alias("text_sha256"))
    )
    unique_df, candidates_df = split_duplicate_candidates(
        digests_df, "text_sha256", filter_words
    )
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    is_first = (
        row_number().over(Window.partitionBy("text_sha256", "doc_id").orderBy("doc_id"))
        == 1
    )
    flagged_df = salted_join(
        candidates_df, groups_df, "text_sha256", ["doc_id"]
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (equal_null("doc_id", "keep_id") & is_first).alias("kept"),
        "text_sha256",
    )
    return flagged_df.union(
        unique_df.select("doc_id", "doc_id", lit(1), lit(True), "text_sha256")
    )


def drop_exact_duplicates(
    docs_df: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Return the rows `find_duplicate_groups` keeps, with all columns. Texts known to be unique are not shuffled."""
    digest_col = unique_column_name(docs_df, "digest")
    # Wrap the digest in a generator so it is computed once rather than inlined into downstream filters.
    hashed_df = docs_df.withColumn(digest_col, explode(array(_text_digest())))
    unique_df, candidates_df = split_duplicate_candidates(
        hashed_df, digest_col, filter_words, docs_df.count()
    )
    return unique_df.union(
        first_row_per_key(candidates_df, digest_col, desc("doc_id"))
    ).drop(digest_col)


def split_duplicate_candidates(
    df: DataFrame,
    digest_col: str,
    filter_words: int = FILTER_WORDS,
    row_count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `digest_col` is guaranteed unique and rows that are candidate duplicates."""
    num_blocks = (df.count() if row_count is None else row_count) // _ROWS_PER_BLOCK + 1
    block_id = pmod(xxhash64(digest_col), lit(num_blocks))
    increments = [
        _counter_increment(
            pmod(xxhash64(digest_col, lit(lane)), lit(_COUNTERS_PER_LANE))
        )
        for lane in _LANES
    ]
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    bloom_df = materialize(
        _build_duplicate_filter(df, block_id, increments, filter_words)
    ).toDF(word_col, bits_col)
    probed_df = df.join(
        broadcast(bloom_df), block_id % filter_words == col(word_col), "left"
    )
    is_candidate = bit_count(
        col(bits_col).bitwiseAND(_interleave_lanes(increments))
    ).eqNullSafe(len(_LANES))
    return probed_df.filter(~is_candidate).drop(word_col, bits_col), probed_df.filter(
        is_candidate
    ).drop(word_col, bits_col)


def _text_digest() -> Column:
    return sha2(text_or_empty(), 256)


def _build_duplicate_filter(
    df: DataFrame, block_id: Column, increments: list[Column], filter_words: int
) -> DataFrame:
    """Build the Bloom filter, omitting words that no digest can match. Counters are pre-aggregated map-side."""
    counters_df = df.groupBy(block_id.alias("block")).agg(
        count("*").alias("rows"),
        bit_or(_interleave_lanes(increments)).alias("touched"),
        *[
            try_sum(increment).alias(f"lane{lane}")
            for lane, increment in enumerate(increments)
        ],
    )
    repeated_masks = [_repeated_counter_mask(col(f"lane{lane}")) for lane in _LANES]
    may_overflow = col("rows") > _COUNTER_MAX
    return (
        counters_df.filter(
            may_overflow | reduce(and_, [mask != 0 for mask in repeated_masks])
        )
        .groupBy((col("block") % filter_words).alias("word"))
        .agg(
            bit_or(
                when(may_overflow, col("touched")).otherwise(
                    _interleave_lanes(repeated_masks)
                )
            ).alias("bits")
        )
    )


def _counter_increment(counter_index: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), (4 * counter_index).cast("int")
    )


def _repeated_counter_mask(lane: Column) -> Column:
    """Return a bitmask with the lowest bit set for each counter whose value is at least two."""
    return reduce(
        lambda a, b: a.bitwiseOR(b), [shiftright(lane, bit) for bit in (1, 2, 3)]
    ).bitwiseAND(_LOW_BITS)


def _interleave_lanes(lanes: list[Column]) -> Column:
    """Interleave four lanes, each with one bit per counter, into a single word."""
    return sum(shiftleft(mask, lane) for lane, mask in enumerate(lanes))
