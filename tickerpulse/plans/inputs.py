"""Readers for the input tables in a data directory and the derived tables shared across jobs."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tickerpulse import schemas
from tickerpulse.operators import comments, quotes, sentiment, symbols, text
from tickerpulse.operators.word_table import WordTable
from tickerpulse.sources.files import Location
from tickerpulse.sources.scans import ensure_parallelism
from tickerpulse.sources.topics import FolderTopic
from tickerpulse.streaming.mentions import MentionSource

logger = logging.getLogger(__name__)

# `quote_downloads` has no fixed schema because its columns depend on which tickers were tracked.
SCHEMAS = {
    "forum_comments": schemas.API_COMMENT_SCHEMA,
    "comment_labels": "comment_id string, label int, fold int",
    "quote_rows": f"seq bigint, {schemas.build_string_schema(schemas.QUOTE_FIELDS)}",
    "quote_files": "file_path string, written_at timestamp, content string",
    "ticker_symbols": "symbol string, name string, sector string, venue string",
    "stop_words": "word string",
    "sentiment_lexicon": "token string, valence double",
    "sentiment_modifiers": "token string, kind string",
}


class Inputs:
    """Lazy reader for a data directory with one Parquet file or directory, `<name>.parquet`, per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        return (reader.schema(SCHEMAS[name]) if name in SCHEMAS else reader).parquet(
            self.path(name)
        )

    @cached_property
    def comment_topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self.path("comment_topic"))

    @cached_property
    def quote_topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self.path("quote_topic"))

    @cached_property
    def stop_words(self) -> WordTable:
        return text.build_stop_word_lookup(self.stop_word_rows())

    def stop_word_rows(self) -> DataFrame:
        """Read the `stop_words` table, falling back to English stop words if it does not exist."""
        if Location(self.spark, self.path("stop_words")).exists():
            return self.table("stop_words")
        logger.warning(
            "%s does not exist; using the English stop list", self.path("stop_words")
        )
        return text.load_english_stop_words(self.spark)

    @cached_property
    def listed(self) -> WordTable:
        return symbols.build_ticker_lookup(self.table("ticker_symbols"))

    @cached_property
    def rules(self) -> WordTable:
        return sentiment.build_scoring_rules(
            self.table("sentiment_lexicon"), self.table("sentiment_modifiers")
        )

    def listings(self) -> DataFrame:
        return symbols.listings(self.table("ticker_symbols"))

    def valid_comments(self) -> DataFrame:
        return comments.valid_comments(ensure_parallelism(self.comment_topic.read()))

    def valid_quotes(self) -> DataFrame:
        return quotes.valid_quotes(ensure_parallelism(self.quote_topic.read()))

    def bars(self) -> DataFrame:
        return quotes.bars(self.table("quote_rows"))

    def records(self) -> DataFrame:
        """Return all archived comment records, including redeliveries, with New York timestamps."""
        return comments.with_market_time(
            ensure_parallelism(self.table("forum_comments"))
        )

    def deliveries(self, tickers: bool = False, scored: bool = False) -> DataFrame:
        """Return `records` with tokens and, optionally, the listed `tickers` they mention and their sentiment."""
        df = text.with_tokens(self.records(), self.stop_words)
        if tickers:
            df = symbols.with_tickers(df, self.listed)
        return sentiment.with_sentiment(df, self.rules) if scored else df

    def current_comments(
        self, tickers: bool = False, scored: bool = False
    ) -> DataFrame:
        """Deduplicate `deliveries`, keeping the latest version of each comment."""
        return comments.get_latest_versions(self.deliveries(tickers, scored))

    def mentions(self, scored: bool = True) -> DataFrame:
        """Return one row per current comment and listed ticker it mentions."""
        df = self.deliveries(tickers=True)
        if scored:
            df = sentiment.with_sentiment(
                df, self.rules, only_where=size("tickers") > 0
            )
        return symbols.mentions(comments.get_latest_versions(df))

    def talk(self, scored: bool = True) -> MentionSource:
        """Return a streaming mention source backed by the comment topic."""
        return MentionSource(
            self.comment_topic,
            self.stop_words,
            self.listed,
            self.rules if scored else None,
        )
