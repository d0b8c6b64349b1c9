"""Shared source for the trend streams: mentions of listed symbols in streamed comments."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import size, when

from tickerpulse.functions.text import fingerprint
from tickerpulse.operators import comments, symbols
from tickerpulse.operators.sentiment import with_sentiment
from tickerpulse.operators.text import explode_distinct_words, with_tokens
from tickerpulse.operators.word_table import WordTable
from tickerpulse.schemas import COMMENT_FIELDS
from tickerpulse.sources.sinks import Sink
from tickerpulse.sources.topics import Topic
from tickerpulse.streaming.event_time import AllowedLateness, deduplicate_comments
from tickerpulse.streaming.events import event_time_stream
from tickerpulse.streaming.runner import Stream
from tickerpulse.streaming.settling import BatchStep


@dataclass(frozen=True)
class MentionSource:
    """A comment topic and the word tables used to extract its mentions. Sentiment is scored only if `rules` is set.

    The tables are applied per micro-batch, so they can be any size and can change between runs.
    """

    topic: Topic
    stop_words: WordTable
    listed: WordTable
    rules: WordTable | None

    def settled(
        self,
        step: BatchStep,
        sink: Sink,
        progress_dir: str,
        lateness: AllowedLateness,
        quote_topic: Topic | None = None,
    ) -> Stream:
        """Build an `event_time_stream` that buffers comments without text. `step` reads them with `select_mentions`."""
        return event_time_stream(
            self.topic,
            quote_topic,
            step,
            sink,
            progress_dir,
            lateness,
            self.without_text,
        )

    def new_comments(self, dedup_ttl: int | None, keep_text: bool = False) -> DataFrame:
        """Stream distinct comments that mention a symbol, as they arrive. For `dedup_ttl`, see `deduplicate_comments`.

        If the word tables can be inlined in the query plan, the scan drops other comments and, unless `keep_text` is
        set, the text. With larger tables both pass through, which affects neither the results nor the state schema.
        """
        comments_df = comments.valid_comments(self.topic.stream())
        can_inline = all(
            table.is_small
            for table in (self.stop_words, self.listed, self.rules)
            if table
        )
        if can_inline:
            comments_df = symbols.filter_comments_with_tickers(
                with_tokens(comments_df, self.stop_words), self.listed
            )
        if can_inline and not keep_text:
            keyed = self._summarised(comments_df)
        else:
            keyed = comments_df.select(
                "msg_offset",
                fingerprint(*COMMENT_FIELDS).alias("comment_key"),
                *COMMENT_FIELDS
            )
        return deduplicate_comments(keyed, ["comment_key"], dedup_ttl)

    def without_text(self, batch_df: DataFrame) -> DataFrame:
        """Replace each comment's text with its `tickers`, its `sentiment` and a `comment_key` for deduplication."""
        if "body" not in batch_df.columns:
            return batch_df
        return self._summarised(
            symbols.with_tickers(with_tokens(batch_df, self.stop_words), self.listed)
        )

    def _summarised(self, df: DataFrame) -> DataFrame:
        if self.rules:
            df = with_sentiment(df, self.rules, only_where=size("tickers") > 0)
        comment_key = when(size("tickers") > 0, fingerprint(*COMMENT_FIELDS))
        return df.withColumn("comment_key", comment_key).drop(
            "score", "permalink", "body", "tokens", "final", "value"
        )


def select_mentions(df: DataFrame, *columns: str) -> DataFrame:
    """Select `symbol`, `created_est` and `columns` from `without_text` output, one row per comment and symbol."""
    mentions = explode_distinct_words(df, "tickers", "symbol").select(
        "comment_key", "symbol", "created_est", *columns
    )
    return mentions.distinct().drop("comment_key")
