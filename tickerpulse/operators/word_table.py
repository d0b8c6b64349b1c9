"""Match the words in an array column against a lookup table of stop words, symbols or lexicon entries."""

import json
import zlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    coalesce,
    col,
    collect_list,
    crc32,
    desc,
    explode,
    expr,
    find_in_set,
    from_json,
    lit,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType

from tickerpulse.functions.polarity import array_sum
from tickerpulse.functions.text import fingerprint

# Maximum number of entries (a few megabytes) to inline in the query plan.
INLINE_LIMIT = 100_000
# `IN` is the fastest membership test, but Catalyst is slow to plan long value lists.
_SHORT_LIST_LIMIT = 500
_WORDS_PER_BUCKET = 8


class WordTable:
    """A lookup table from `word` to a non-null `value`. Duplicate words must have the same value.

    A table within `inline_limit` is inlined as a literal in the query plan. Lookups then run in the scan stage
    with no explode, shuffle or Python UDF, and the same expression works on a streaming DataFrame.
    A larger table is joined to the words of the deduplicated texts instead, with identical results.
    Entries whose word is empty or contains a comma are ignored.
    """

    def __init__(self, entries: DataFrame, inline_limit: int = INLINE_LIMIT):
        self.entries = entries.select("word", "value").filter(
            "word != '' AND NOT contains(word, ',')"
        )
        self.inline_limit = inline_limit

    @classmethod
    def of_words(
        cls, df: DataFrame, word: Column, inline_limit: int = INLINE_LIMIT
    ) -> "WordTable":
        """Build a table for membership tests, with every word mapped to True."""
        return cls(
            df.select(word.alias("word"), lit(True).alias("value")), inline_limit
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is within its `inline_limit`."""
        return self._inlined is not None

    def look_up(self, df: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add the array `output_col` with each word's value, or null for an unknown word."""
        if not self.is_small:
            return self._joined(df, words, output_col, lambda lookups: lookups["value"])
        return df.withColumn(output_col, transform(words, self._value_of))

    def keep_known(self, df: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add the array `output_col` with the words found in the table, preserving order and duplicates."""
        return self._filtered(df, words, output_col, known=True)

    def drop_known(self, df: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add the array `output_col` with the words not found in the table, preserving order and duplicates."""
        return self._filtered(df, words, output_col, known=False)

    def _filtered(
        self, df: DataFrame, words: Column, output_col: str, known: bool
    ) -> DataFrame:
        def filter_words(lookups: Column) -> Column:
            return F.filter(lookups, lambda entry: entry["value"].isNotNull() == known)[
                "word"
            ]

        if not self.is_small:
            return self._joined(df, words, output_col, filter_words)
        if 0 < len(self._inlined) <= _SHORT_LIST_LIMIT:
            # A single SQL string sends the list to the JVM in one call, and hex literals need no escaping.
            in_list = ", ".join(
                f"string(X'{word.encode().hex()}')" for word in self._inlined
            )
            filtered_words = expr(
                f"filter({output_col}, word -> (word IN ({in_list})) = {known})"
            )
            return df.withColumn(output_col, words).withColumn(
                output_col, filtered_words
            )
        return df.withColumn(
            output_col, F.filter(words, lambda word: self._contains(word) == known)
        )

    @cached_property
    def _inlined(self) -> dict[str, object] | None:
        """The word-to-value mapping, or None if the table is too large to inline."""
        entries = self.entries.limit(self.inline_limit + 1).toArrow()
        return (
            dict(zip(*entries.to_pydict().values()))
            if len(entries) <= self.inline_limit
            else None
        )

    @cached_property
    def _buckets(self) -> list[dict[str, object]]:
        """The entries hashed into small buckets by CRC32, because Spark scans map literals linearly."""
        buckets = [{} for _ in range(len(self._inlined) // _WORDS_PER_BUCKET + 1)]
        for word, value in self._inlined.items():
            buckets[zlib.crc32(word.encode()) % len(buckets)][word] = value
        return buckets

    def _from_bucket(
        self, word: Column, extract: Callable[[dict], object], data_type: DataType
    ) -> Column:
        buckets = from_json(
            lit(json.dumps([extract(bucket) for bucket in self._buckets])),
            ArrayType(data_type),
        )
        return buckets[crc32(word.cast("binary")) % len(self._buckets)]

    def _place_in_bucket(self, word: Column) -> Column:
        return find_in_set(word, self._from_bucket(word, ",".join, StringType()))

    def _contains(self, word: Column) -> Column:
        return (self._place_in_bucket(word) > 0) & (word != "")

    def _value_of(self, word: Column) -> Column:
        position = self._place_in_bucket(word)
        data_type = ArrayType(self.entries.schema["value"].dataType)
        values = self._from_bucket(
            word, lambda bucket: list(bucket.values()), data_type
        )
        return when(position > 0, try_element_at(values, position))

    def _joined(
        self,
        df: DataFrame,
        words: Column,
        output_col: str,
        extract: Callable[[Column], Column],
    ) -> DataFrame:
        if df.isStreaming:
            raise ValueError(
                f"a word table of more than {self.inline_limit} entries cannot be applied to a stream; "
                "apply it to each delivery, as `streaming.mentions.Talk` does"
            )
        keyed = df.withColumn("_words", words).withColumn(
            "_text", fingerprint("_words")
        )
        lookups = array_sort(collect_list(struct("place", "word", "value")))
        results_by_text = (
            keyed.select("_text", "_words")
            .distinct()
            .select("_text", posexplode("_words").alias("place", "word"))
            .join(
                self.entries.dropDuplicates(["word"]).hint("rebalance"), "word", "left"
            )
            .groupBy("_text")
            .agg(extract(lookups).alias("_result"))
        )
        empty_array = array().cast(results_by_text.schema["_result"].dataType)
        return (
            keyed.join(results_by_text.hint("rebalance"), "_text", "left")
            .withColumn(output_col, coalesce("_result", empty_array))
            .drop("_words", "_text", "_result")
        )


def with_word_sums(
    texts: DataFrame,
    words_col: str,
    vocabulary: DataFrame,
    sum_col: str,
    inline_limit: int = INLINE_LIMIT,
) -> DataFrame:
    """Add `sum_col`, the sum of the values of the words in `words_col`. Rows must have a unique `text_id`.

    `vocabulary` has `word`, `value` and `comments` (the word's document frequency), and may be of any size.
    The most frequent words are inlined and only the remaining rare words are joined, which avoids join key skew.
    """
    full_lookup = WordTable(vocabulary, inline_limit)
    by_frequency = vocabulary.orderBy(desc("comments"), "word")
    inlined = (
        full_lookup
        if full_lookup.is_small
        else WordTable(by_frequency.limit(inline_limit), inline_limit)
    )
    summed = inlined.look_up(texts, col(words_col), sum_col).withColumn(
        sum_col, array_sum(array_compact(sum_col))
    )
    if full_lookup.is_small:
        return summed
    rare_sums = (
        inlined.drop_known(texts, col(words_col), "rare")
        .select("text_id", explode("rare").alias("word"))
        .join(vocabulary, "word")
        .groupBy("text_id")
        .agg(F.sum("value").alias("rare_sum"))
    )
    total = col(sum_col) + coalesce("rare_sum", lit(0.0))
    return (
        summed.join(rare_sums, "text_id", "left")
        .withColumn(sum_col, total)
        .drop("rare_sum")
    )
