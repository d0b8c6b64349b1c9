"""Streams that monitor or persist the messages of a single topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from tickerpulse.operators import comments, symbols, wire
from tickerpulse.operators.frames import first_per_group
from tickerpulse.operators.sentiment import Scoring, score_sentiment
from tickerpulse.operators.text import with_tokens
from tickerpulse.operators.word_table import WordTable
from tickerpulse.schemas import COMMENT_FIELDS, QUOTE_FIELDS
from tickerpulse.sources import sinks
from tickerpulse.sources.sinks import Sink
from tickerpulse.sources.symbol_csv import read_symbols
from tickerpulse.sources.tables import Table
from tickerpulse.sources.topics import Topic
from tickerpulse.streaming.event_time import deduplicate_messages
from tickerpulse.streaming.mentions import MentionSource
from tickerpulse.streaming.runner import Stream
from tickerpulse.workspace import materialize


def quote_monitor(quote_topic: Topic, sink: Sink, checkpoint_dir: str) -> Stream:
    """Emit the offset and nine raw string fields of every message in the quote topic."""
    decoded_df = wire.decode(quote_topic.stream(), QUOTE_FIELDS).select(
        "msg_offset", *QUOTE_FIELDS
    )
    return Stream(decoded_df, sink, checkpoint_dir)


def mention_monitor(
    comment_topic: Topic,
    symbol_source: DataFrame | str,
    stop_words: WordTable,
    scoring: Scoring,
    sink: Sink,
    checkpoint_dir: str,
    state_ttl: int | None = None,
) -> Stream:
    """Emit one row per deduplicated comment and listed symbol it mentions, with listing details and sentiment.

    `symbol_source` is a DataFrame or a CSV path. See `deduplicate_comments` for how `state_ttl` is applied.
    """
    symbols_df = read_symbols(comment_topic.spark, symbol_source)
    ticker_lookup = symbols.build_ticker_lookup(symbols_df)
    listings_df = materialize(symbols.listings(symbols_df))

    def to_mentions(comments_df: DataFrame) -> DataFrame:
        scored_df = score_sentiment(
            symbols.filter_comments_with_tickers(
                with_tokens(comments_df, stop_words), ticker_lookup
            ),
            scoring,
        )
        return symbols.join_listings(scored_df, listings_df).select(
            *COMMENT_FIELDS, "final", "symbol", "name", "sector", "venue", "sentiment"
        )

    ticker_comments_df = MentionSource(
        comment_topic, stop_words, ticker_lookup, None
    ).new_comments(state_ttl, keep_text=True)
    return Stream(
        ticker_comments_df,
        sinks.staged_sink(comment_topic.spark, sinks.after(to_mentions, sink)),
        checkpoint_dir,
    )


def comment_landing(comment_topic: Topic, table: Table, checkpoint_dir: str) -> Stream:
    """Append the first valid message per comment ID to `table`, dropping duplicates however late they arrive.

    The state store holds only IDs and is used to detect new ones. Streaming deduplication keeps an arbitrary message
    per ID, so the full messages bypass it and the one with the lowest offset is selected within the micro-batch.
    """

    def append_new_comments(batch_df: DataFrame, delivery_id: str) -> None:
        deduplicated_df = first_per_group(
            batch_df.filter(isnotnull("created_est")), ["id"], ["msg_offset"]
        )
        table.append(
            deduplicated_df.join(
                batch_df.filter(isnull("created_est")), "id", "left_semi"
            ),
            delivery_id,
        )

    valid_df = comments.valid_comments(comment_topic.stream()).select(
        *COMMENT_FIELDS, "msg_offset"
    )
    new_ids_df = deduplicate_messages(valid_df.select("id", "msg_offset"), ["id"])
    return Stream(
        valid_df.unionByName(new_ids_df, allowMissingColumns=True),
        sinks.staged_sink(table.spark, append_new_comments),
        checkpoint_dir,
    )
