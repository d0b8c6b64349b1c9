"""Tokenise comments for ticker matching and sentiment scoring."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, explode, lower

from tickerpulse.functions import text
from tickerpulse.operators.word_table import INLINE_LIMIT, WordTable

# Fragments left when English contractions are split on the apostrophe.
CONTRACTION_FRAGMENTS = """
    ain aren couldn d didn doesn hadn hasn haven isn ll m ma mightn mustn needn o re shan shouldn
    ve wasn weren won wouldn y
""".split()
# Words on Spark's English stop list that are kept as tokens.
KEPT_MODALS = ["cannot", "could", "ought", "would"]


def load_english_stop_words(spark: SparkSession) -> DataFrame:
    """Return the default English stop words as a DataFrame with a `word` column."""
    words = set(
        StopWordsRemover.loadDefaultStopWords("english") + CONTRACTION_FRAGMENTS
    ) - set(KEPT_MODALS)
    return spark.createDataFrame([(word,) for word in sorted(words)], "word string")


def build_stop_word_lookup(
    stop_words: DataFrame, inline_limit: int = INLINE_LIMIT
) -> WordTable:
    """Build a case-insensitive lookup table for `with_tokens` from a DataFrame with a `word` column."""
    return WordTable.of_words(stop_words, lower("word"), inline_limit)


def with_tokens(comments: DataFrame, stop_words: WordTable) -> DataFrame:
    """Add `tokens`, the body's lowercase words without stop words, and `final`, those tokens joined into a string."""
    tokenised = stop_words.drop_known(
        comments, text.split_words(text.strip_handles_and_links("body")), "tokens"
    )
    return tokenised.withColumn("final", text.join_words("tokens"))


def preprocess(comments: DataFrame, stop_words: WordTable) -> DataFrame:
    """Apply `with_tokens`, then add the cleaned `processed_text` and the distinct `processed_words`."""
    return with_tokens(comments, stop_words).withColumns(
        {
            "processed_text": text.clean("body"),
            "processed_words": array_distinct("tokens"),
        }
    )


def explode_distinct_words(
    comments: DataFrame, words_col: str, output_col: str
) -> DataFrame:
    """Explode the distinct elements of the array `words_col` into `output_col`."""
    return comments.withColumn(output_col, explode(array_distinct(words_col)))
