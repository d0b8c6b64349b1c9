"""Text processing jobs: tokenization, sentiment scoring and vocabulary analysis."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.operators import sentiment, sketches, text, vocabulary
from tickerpulse.operators.comments import get_latest_versions
from tickerpulse.plans.inputs import Inputs


def text_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove handles, links, special characters and stop words from each comment record."""
    inputs = Inputs(spark, data_dir)
    cleaned = text.preprocess(inputs.records(), inputs.stop_words)
    return cleaned.select("seq", "id", "processed_text", "final", "processed_words")


def sentiment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record with the sentiment rules shared by all jobs: lexicon, boosters, dampeners and negation."""
    return (
        Inputs(spark, data_dir).deliveries(scored=True).select("seq", "id", "sentiment")
    )


def sentiment_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record's sentiment by valence alone, and report the positive and negative contributions."""
    inputs = Inputs(spark, data_dir)
    scored = sentiment.with_plain_sentiment(
        inputs.deliveries(), inputs.table("sentiment_lexicon")
    )
    return scored.select(
        "seq", "id", "hits", "positive_sum", "negative_sum", "strongest", "sentiment"
    )


def sentiment_idioms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record's sentiment, with an idiom's valence overriding those of its individual words."""
    inputs = Inputs(spark, data_dir)
    scored = sentiment.with_idiom_sentiment(
        inputs.deliveries(), inputs.table("sentiment_lexicon")
    )
    return scored.select("seq", "id", "idioms", "hits", "sentiment")


def sentiment_raw_text_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record's raw text, accounting for case, punctuation, emoticons, contrast and contractions."""
    inputs = Inputs(spark, data_dir)
    scored = sentiment.with_raw_text_sentiment(
        inputs.records(),
        inputs.table("sentiment_lexicon"),
        inputs.table("sentiment_modifiers"),
    )
    return scored.select(
        "seq", "id", "sentiment", "positive", "negative", "neutral", "hits"
    )


def sentiment_custom_scorer(
    spark: SparkSession,
    data_dir: str,
    make_scorer: Callable[[], sentiment.Scorer] | None = None,
) -> DataFrame:
    """Score each record's cleaned text with a custom scorer, defaulting to the lexicon word-balance scorer."""
    inputs = Inputs(spark, data_dir)
    make_scorer = make_scorer or sentiment.make_word_balance_scorer(
        inputs.table("sentiment_lexicon")
    )
    scored = sentiment.with_custom_sentiment(inputs.deliveries(), make_scorer)
    return scored.select("seq", "id", "final", "sentiment")


def sentiment_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix comparing the lexicon scorer with human labels."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.build_confusion_matrix(
        inputs.current_comments(scored=True), inputs.table("comment_labels")
    )


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token counts with ticker flags and valences, to find gaps in the stop word list and lexicon."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.count_tokens(
        inputs.current_comments(), inputs.listings(), inputs.table("sentiment_lexicon")
    )


def approx_heavy_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's most frequent tokens, with memory use independent of vocabulary size."""
    return sketches.find_frequent_tokens(Inputs(spark, data_dir).current_comments())


def ticker_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten terms most strongly associated with each ticker."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.find_top_terms(
        inputs.current_comments(tickers=True), inputs.listed
    )


def symbol_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit ticker matching for symbols that are common words or stop words, and for unlisted cashtags."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.count_symbol_usage(
        get_latest_versions(inputs.records()),
        inputs.listings(),
        inputs.stop_word_rows(),
    )


def lexicon_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate valences for slang missing from the lexicon."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.propagate_valences(
        inputs.current_comments(), inputs.table("sentiment_lexicon")
    )
