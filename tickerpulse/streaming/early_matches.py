"""Low-latency matching: a watermarked interval join that emits as soon as any quote matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    expr,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    unix_seconds,
    when,
)

from tickerpulse.functions import clock, text
from tickerpulse.operators import comments, quotes
from tickerpulse.operators.frames import with_columns_once
from tickerpulse.operators.matching import LOOK_BACK_SECONDS, explode_time_buckets
from tickerpulse.operators.text import explode_distinct_words, with_tokens
from tickerpulse.operators.word_table import WordTable
from tickerpulse.schemas import COMMENT_FIELDS, QUOTE_FIELDS
from tickerpulse.session import get_disk_state_store_settings
from tickerpulse.sources import sinks
from tickerpulse.sources.sinks import Sink
from tickerpulse.sources.topics import Topic
from tickerpulse.streaming import backlog
from tickerpulse.streaming.event_time import (
    EVENT_TIME,
    AllowedLateness,
    deduplicate_messages,
    with_watermark,
)
from tickerpulse.streaming.runner import Stream
from tickerpulse.workspace import materialize

SALT_BUCKETS = 4
_BUCKET_SECONDS = clock.MINUTE


def early_match_stream(
    comment_topic: Topic,
    quote_topic: Topic,
    stop_words: WordTable,
    sink: Sink,
    progress_dir: str,
    lateness: AllowedLateness = AllowedLateness(),
    lanes: int = SALT_BUCKETS,
) -> Stream:
    """Emit one fact, without sentiment, per distinct comment and ticker, using the first matching quote found.

    The join key is the ticker, the minute and one of `lanes` salt buckets. Quotes are replicated to every bucket and
    each comment is hashed to one, spreading a hot ticker's current minute over that many tasks. `lanes` must not
    change for the lifetime of the checkpoint. Comment text is stored once, apart from its tokens, and joined back
    onto the matches.

    The `backlog` on the first run is already complete, so it bypasses state and gets the latest matching quote.
    """

    def enrich_matches(batch_df: DataFrame) -> DataFrame:
        confirmed = with_tokens(batch_df, stop_words).filter(
            array_contains("tokens", col("ticker"))
        )
        return confirmed.select(*COMMENT_FIELDS, "final", *QUOTE_FIELDS)

    spark = comment_topic.spark
    cutoff = backlog.resolve_backlog_cutoff(
        comment_topic, quote_topic, progress_dir, lateness
    )
    raw_comments = comment_topic.stream()
    raw_quotes = quote_topic.stream()
    comments_df = comments.valid_comments(raw_comments)
    quotes_df = quotes.valid_quotes(raw_quotes)
    comment_second = clock.to_epoch_seconds("created_est")
    quote_second = clock.to_epoch_seconds("datetime")
    if cutoff in (None, backlog.PASSED):
        candidates = _prune_unquoted_candidates(
            _with_candidate_tickers(comments_df, stop_words),
            comment_topic,
            quote_topic,
            lateness,
        )
        output_df = _join_first_matches(candidates, quotes_df, lateness, lanes)
        batch_sink = sinks.after(enrich_matches, sink)
    else:
        recent_comments = comments.valid_comments(
            backlog.prune_messages_before(raw_comments, cutoff)
        ).filter(comment_second >= cutoff)
        recent_quotes = quotes.valid_quotes(
            backlog.prune_messages_before(raw_quotes, cutoff)
        ).filter(quote_second >= cutoff - LOOK_BACK_SECONDS)
        output_df = _join_first_matches(
            _with_candidate_tickers(recent_comments, stop_words),
            recent_quotes,
            lateness,
            lanes,
        )
        batch_sink = backlog.backlog_matching_sink(stop_words, enrich_matches, sink)
    if cutoff is not None:
        # Keep these branches even when empty after the backlog: the checkpoint fixes the number of sources.
        for backlog_df in (
            comments_df.filter(comment_second < cutoff).select(*COMMENT_FIELDS),
            quotes_df.filter(quote_second < cutoff).select("msg_offset", *QUOTE_FIELDS),
        ):
            output_df = output_df.unionByName(backlog_df, allowMissingColumns=True)
    return Stream(
        output_df,
        sinks.staged_sink(spark, batch_sink),
        progress_dir,
        settings=get_disk_state_store_settings(spark),
    )


def _join_first_matches(
    comments_df: DataFrame, quotes_df: DataFrame, lateness: AllowedLateness, lanes: int
) -> DataFrame:
    """Join the comment and quote streams on the `possible` tickers, giving one row per distinct comment and ticker."""
    key_cols = ["comment_key", EVENT_TIME]
    keyed = with_columns_once(comments_df, possible=col("possible")).select(
        "msg_offset",
        text.fingerprint(*COMMENT_FIELDS).alias("comment_key"),
        *COMMENT_FIELDS,
        "possible",
    )
    watermarked = with_watermark(keyed, "created_est", lateness.comments)
    # Reference the event time to prevent predicate pushdown below the watermark, which would hold the watermark back.
    candidates = watermarked.filter((size("possible") > 0) | isnull(EVENT_TIME))
    comment_texts = deduplicate_messages(candidates.drop("possible"), key_cols)
    tokens = deduplicate_messages(
        candidates.select("msg_offset", *key_cols, "possible"), key_cols
    )
    salted_tokens = explode_distinct_words(tokens, "possible", "word").select(
        *key_cols,
        "word",
        pmod(F.hash("comment_key"), lanes).alias("word_lane"),
        floor(unix_seconds(EVENT_TIME) / _BUCKET_SECONDS).alias("word_slot"),
    )
    quote_messages = quotes_df.select("msg_offset", *QUOTE_FIELDS)
    quote_second = unix_seconds("quoted_at")
    salted_quotes = (
        deduplicate_messages(
            with_watermark(quote_messages, "datetime", lateness.quotes),
            ["ticker", EVENT_TIME],
        )
        .withColumnRenamed(EVENT_TIME, "quoted_at")
        .withColumn(
            "slot",
            explode_time_buckets(
                quote_second, quote_second + LOOK_BACK_SECONDS, _BUCKET_SECONDS
            ),
        )
        .withColumn("lane", explode(sequence(lit(0), lit(lanes - 1))))
    )
    join_condition = expr(
        "word = ticker AND word_slot = slot AND word_lane = lane AND "
        f"quoted_at <= {EVENT_TIME} AND quoted_at >= {EVENT_TIME} - INTERVAL {LOOK_BACK_SECONDS} SECONDS"
    )
    # The next stateful operator accepts only one watermarked column; the quote time is still available in `datetime`.
    matches = (
        salted_tokens.join(salted_quotes, join_condition)
        .select(*key_cols, *QUOTE_FIELDS)
        .dropDuplicates([*key_cols, "ticker"])
    )
    return matches.join(comment_texts, key_cols).select(*COMMENT_FIELDS, *QUOTE_FIELDS)


def _with_candidate_tickers(comments_df: DataFrame, stop_words: WordTable) -> DataFrame:
    """Add a `possible` column of candidate tickers. Every token qualifies, since any of them may be quoted later.

    If the stop word table is too large to inline in the query plan, it is applied to each micro-batch after the join.
    """
    tokenized = comments_df.withColumn(
        "possible", text.split_words(text.strip_handles_and_links("body"))
    )
    return (
        stop_words.drop_known(tokenized, col("possible"), "possible")
        if stop_words.is_small
        else tokenized
    )


def _prune_unquoted_candidates(
    comments_df: DataFrame,
    comment_topic: Topic,
    quote_topic: Topic,
    lateness: AllowedLateness,
) -> DataFrame:
    """Restrict `possible` to already quoted tickers for comments behind the watermark, where new quotes would be late."""
    tickers = materialize(
        quotes.valid_quotes(quote_topic.read())
        .groupBy("ticker")
        .agg(F.max(clock.to_epoch_seconds("datetime")).alias("last"))
    )
    ticker_lookup = WordTable.of_words(tickers, col("ticker"))
    last_quote_second = tickers.agg(F.max("last")).first()[0]
    last_comment_second = backlog.estimate_latest_event_second(
        comment_topic, comments.valid_comments, "created_est"
    )
    if None in (last_comment_second, last_quote_second) or not ticker_lookup.is_small:
        return comments_df
    watermark = min(
        last_comment_second - lateness.comments, last_quote_second - lateness.quotes
    )
    candidates = when(
        clock.to_epoch_seconds("created_est") <= watermark, col("quoted")
    ).otherwise(col("possible"))
    return ticker_lookup.keep_known(comments_df, col("possible"), "quoted").withColumn(
        "possible", candidates
    )
