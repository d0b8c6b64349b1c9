"""Quality filtering with two fixed rules and robust outlier detection, using only built-in DataFrame functions.

Each document is represented by a feature vector of four transformed ratios. Their distributions vary by language
and source, so each such group gets its own minimum covariance determinant estimate, which tolerates up to 50%
outliers. A document is rejected if its Mahalanobis distance from that estimate exceeds a threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    log,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tickerpulse.llm import robust_covariance
from tickerpulse.llm.columns import (
    WORD_PATTERN,
    let,
    row_key,
    unique_column_name,
    text_or_empty,
    words,
)
from tickerpulse.llm.key_filter import split_by_keys
from tickerpulse.llm.skew import broadcast_or_salted_join
from tickerpulse.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NGRAM_SIZE = 3
# Deviation tolerated in each dimension of `_feature_vector`, even in a group with zero variance.
_MIN_SPREAD = (0.08, 0.025, 0.12, 0.12)


def assess_quality(
    docs: DataFrame, tail_probability: float = 1e-9, min_group_size: int = 20
) -> DataFrame:
    """Return `doc_id`, the `STATISTICS` columns, `base_failed`, `kept` and `distance` for each input row.

    `base_failed` flags texts with fewer than 50 words (including null and empty texts) or with more than half of
    their words in repeated trigrams. These are always rejected and have a null distance. All other texts are used
    to fit the estimates, and are kept unless the probability of a larger distance under a normal distribution is
    below `tail_probability`. There is no maximum text length.

    A null language or source forms its own group. A source with fewer than `min_group_size` eligible documents in
    a language falls back to the language-level estimate; if that group is also too small, its documents are kept
    with a null distance. Duplicate rows are counted separately and get the same result. Empty input returns no rows.
    """
    return _compute_verdicts(docs, tail_probability, min_group_size).select(
        "key.doc_id", *STATISTICS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs: DataFrame, tail_probability: float = 1e-9, min_group_size: int = 20
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all columns. Only texts that may be rejected are shuffled."""
    key_col = unique_column_name(docs, "key")
    rejected_keys = materialize(
        _compute_verdicts(docs, tail_probability, min_group_size)
        .filter("NOT kept")
        .select(col("key").alias(key_col))
    )
    accepted, possibly_rejected = split_by_keys(
        docs.withColumn(key_col, row_key("lang", "source")), rejected_keys, key_col
    )
    return accepted.drop(key_col).union(
        possibly_rejected.join(rejected_keys.hint("merge"), key_col, "left_anti").drop(
            key_col
        )
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of the text's `STATISTICS`, computed per row in O(n log n) time."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_statistics(tokens: Column) -> Column:
        values = (
            size(tokens),
            length(array_join(tokens, "")),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            let(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            when(
                size(tokens) > _NGRAM_SIZE,
                _count_covered_words(_find_repeated_ngrams(tokens)),
            ).otherwise(0),
        )
        return struct(
            *[value.cast("long").alias(name) for name, value in zip(STATISTICS, values)]
        )

    return let(words(text), compute_statistics)


def _compute_verdicts(
    docs: DataFrame, tail_probability: float, min_group_size: int
) -> DataFrame:
    doc_stats = docs.select(
        row_key("lang", "source").alias("key"),
        inline(array(text_statistics(text_or_empty()))),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    passes_base_rules = ~col("base_failed")
    features = (
        materialize(doc_stats)
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn("vector", when(passes_base_rules, _feature_vector()))
    )
    lang_source_key = _group_key("key.lang", "key.source")
    lang_key = _group_key("key.lang")
    points = features.filter(passes_base_rules).select(
        "key", "vector", explode(array(lang_source_key, lang_key)).alias("group")
    )
    estimates = robust_covariance.fit(points, _MIN_SPREAD)

    has_enough_points = col("points") >= min_group_size
    group_sizes = estimates.table.select("group", "points")
    with_group_size = broadcast_or_salted_join(
        features.withColumn("group", lang_source_key),
        group_sizes,
        "group",
        ["key"],
        estimates.groups,
    )
    assigned = with_group_size.withColumn(
        "group", when(has_enough_points, col("group")).otherwise(lang_key)
    ).drop("points")
    max_distance = (
        robust_covariance.chi_square_quantile(1 - tail_probability, len(_MIN_SPREAD))
        ** 0.5
    )
    return (
        estimates.with_squared_distance(assigned)
        .withColumn(
            "distance", when(has_enough_points, F.round(sqrt("squared_distance"), 6))
        )
        .withColumn(
            "kept",
            passes_base_rules & coalesce(col("distance") <= max_distance, lit(True)),
        )
    )


def _group_key(*columns: str) -> Column:
    """Hash the columns into a group key. Each column also adds a null flag, because `xxhash64` skips nulls."""
    return xxhash64(*[part for name in columns for part in (isnull(name), col(name))])


def _feature_vector() -> Column:
    """Build the feature vector, using log and square-root transforms to stabilise the variance of the ratios."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = map(col, STATISTICS)
    return array(
        log(word_chars / n_words),
        sqrt(n_symbols / word_chars),
        sqrt(n_dup_lines / n_words),
        sqrt(n_repeat_words / n_words),
    )


def _find_repeated_ngrams(tokens: Column) -> Column:
    """Return the sorted start positions of repeated n-grams. Sorting by hash makes duplicates adjacent."""

    def hash_ngram(start: Column) -> Column:
        return struct(
            xxhash64(*[tokens[start + i] for i in range(_NGRAM_SIZE)]).alias("hash"),
            start.alias("start"),
        )

    def keep_duplicates(ngrams: Column) -> Column:
        return F.filter(
            ngrams,
            lambda ngram, i: ngram["hash"].isin(
                *[get(ngrams, i + offset)["hash"] for offset in (-1, 1)]
            ),
        )

    sorted_ngrams = sort_array(
        transform(sequence(lit(0), size(tokens) - _NGRAM_SIZE), hash_ngram)
    )
    return sort_array(let(sorted_ngrams, keep_duplicates)["start"])


def _count_covered_words(starts: Column) -> Column:
    def add_ngram(acc: Column, start: Column) -> Column:
        end = start + _NGRAM_SIZE
        return struct(
            (acc["words"] + end - greatest(start, acc["end"])).alias("words"),
            end.alias("end"),
        )

    return aggregate(
        starts, struct(lit(0).alias("words"), lit(0).alias("end")), add_ngram
    )["words"]
