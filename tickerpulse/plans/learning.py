"""Model training jobs. Each run saves its model and metrics to a new directory, under `work_dir` if given."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerpulse.models import (
    price_direction,
    sentiment_classifier,
    ticker_vectors,
    word_weights,
)
from tickerpulse.models.author_segments import segment_authors
from tickerpulse.models.mention_forecast import forecast_mentions
from tickerpulse.models.store import ModelFolder
from tickerpulse.models.themes import fit_weekly_themes
from tickerpulse.plans import community
from tickerpulse.plans.inputs import Inputs
from tickerpulse.workspace import make_unique_path

TEST_FROM = dt.date(2023, 11, 6)


def learned_sentiment_classifier(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a sentiment model on labelled comments, and score every current comment with it."""
    inputs = Inputs(spark, data_dir)
    model_dir = _folder(spark, "sentiment-classifier", work_dir)
    return sentiment_classifier.train_and_score(
        inputs.current_comments(), inputs.table("comment_labels"), model_dir
    )


def learned_lexicon_valences(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit valences for frequent words, save them as a lexicon, and join the base lexicon for comparison."""
    inputs = Inputs(spark, data_dir)
    model_dir = _folder(spark, "learned-lexicon", work_dir)
    weights = word_weights.fit_word_weights(
        inputs.current_comments(), inputs.table("comment_labels")
    )
    model_dir.keep_table(word_weights.to_lexicon(weights), "lexicon")
    base_lexicon = inputs.table("sentiment_lexicon").select(
        "token", col("valence").alias("lexicon_valence")
    )
    return weights.join(base_lexicon, "token", "left")


def next_hour_direction_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    test_from: dt.date = TEST_FROM,
) -> DataFrame:
    """Predict the probability of a price increase in the next hour, for the hours from `test_from` onward."""
    inputs = Inputs(spark, data_dir)
    model_dir = _folder(spark, "price-direction", work_dir)
    examples = price_direction.build_hourly_examples(inputs.mentions(), inputs.bars())
    return price_direction.train_and_test(examples, test_from, model_dir)


def mention_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    test_from: dt.date = TEST_FROM,
) -> DataFrame:
    """Forecast mention volume one hour ahead for each regularly mentioned ticker, from `test_from` onward."""
    mentions = Inputs(spark, data_dir).mentions(scored=False)
    return forecast_mentions(
        mentions, test_from, _folder(spark, "mention-forecast", work_dir)
    )


def author_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster authors into five segments by activity, repetitiveness, ticker focus and sentiment."""
    return segment_authors(
        community.author_profiles(spark, data_dir),
        _folder(spark, "author-segments", work_dir),
    )


def discussion_themes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a topic model to the comments and return each ticker's weekly theme distribution."""
    inputs = Inputs(spark, data_dir)
    return fit_weekly_themes(
        inputs.current_comments(tickers=True),
        inputs.listed,
        _folder(spark, "themes", work_dir),
    )


def similar_tickers_by_context(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the five most similar tickers for each ticker, using embeddings learned from comment text."""
    inputs = Inputs(spark, data_dir)
    model_dir = _folder(spark, "ticker-vectors", work_dir)
    vectors = ticker_vectors.learn_ticker_vectors(
        inputs.current_comments(tickers=True), inputs.listed, model_dir
    )
    return ticker_vectors.find_nearest_tickers(vectors)


def _folder(spark: SparkSession, label: str, work_dir: str | None) -> ModelFolder:
    return ModelFolder(spark, make_unique_path(spark, label, work_dir))
