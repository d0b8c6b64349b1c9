"""Backlog handling for the low-latency join: messages that are already behind the watermark on the first run.

Spark only advances the watermark between micro-batches, so stateful operators would buffer the entire first batch,
even if it spans months. Any further message for the backlog period would be late, so the backlog is already
complete. It bypasses the stateful operators and is matched within its own micro-batch.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_extract_all,
    timestamp_seconds,
)

from tickerpulse.functions import clock
from tickerpulse.operators import comments, facts, matching, quotes
from tickerpulse.operators.word_table import WordTable
from tickerpulse.sources.files import Location
from tickerpulse.sources.sinks import Sink
from tickerpulse.sources.topics import Topic
from tickerpulse.streaming.event_time import AllowedLateness
from tickerpulse.streaming.runner import is_first_delivery
from tickerpulse.workspace import temporary_table

logger = logging.getLogger(__name__)

# Sentinel cutoff for a backlog that has already been processed: earlier than any message.
PASSED = -(2**62)


def resolve_backlog_cutoff(
    comment_topic: Topic,
    quote_topic: Topic,
    progress_dir: str,
    lateness: AllowedLateness,
) -> int | None:
    """Return the exclusive backlog cutoff in epoch seconds, or None if the stream started without a backlog.

    The cutoff is persisted on the first run, because a retry of the first micro-batch excludes newer messages.
    """
    folder = Location(comment_topic.spark, progress_dir)
    if markers := (folder / "backlog_end").names():
        # From the third micro-batch on, Spark itself drops messages before the cutoff and counts them as late.
        return (
            PASSED
            if len((folder / "checkpoint/commits").names()) >= 2
            else int(markers[0])
        )
    if (
        (folder / "checkpoint").exists()
        or comment_topic.limits_deliveries
        or quote_topic.limits_deliveries
    ):
        return None
    last_comment_second = estimate_latest_event_second(
        comment_topic, comments.valid_comments, "created_est"
    )
    last_quote_second = estimate_latest_event_second(
        quote_topic, quotes.valid_quotes, "datetime"
    )
    if None in (last_comment_second, last_quote_second):
        return None
    cutoff = min(
        last_comment_second - lateness.comments, last_quote_second - lateness.quotes
    )
    (folder / f"backlog_end/{cutoff}").touch()
    return cutoff


def estimate_latest_event_second(
    topic: Topic, parse_valid: Callable[[DataFrame], DataFrame], time_col: str
) -> int | None:
    """Return a lower bound on the latest `time_col` among valid messages, estimated from the tail of the log.

    The log's last hour may contain only late events, so everything appended since their event time is parsed too.
    If an even older message has a later event time, more rows are buffered but the matches are unchanged.
    """
    raw_messages = topic.read()
    messages = parse_valid(raw_messages)
    appended_at = col("appended_at")

    def get_max_event_second(since: Column | None) -> int | None:
        recent = (
            messages
            if since is None
            else messages.filter(appended_at.isNull() | (appended_at >= since))
        )
        return recent.agg(F.max(clock.to_epoch_seconds(time_col))).first()[0]

    tail_start = raw_messages.agg(F.max(appended_at) - expr("INTERVAL 1 HOUR")).scalar()
    tail_max = get_max_event_second(tail_start)
    return get_max_event_second(
        None
        if tail_max is None
        else least(tail_start, timestamp_seconds(lit(tail_max)))
    )


def prune_messages_before(messages: DataFrame, cutoff: int) -> DataFrame:
    """Drop raw messages that are clearly dated days before `cutoff` (epoch seconds), without parsing them.

    A valid message contains its date as plain text unless a digit or hyphen is escaped. A UTC offset shifts
    the timestamp by less than a day.
    """
    payload = col("value").cast("string")
    latest_date = array_max(regexp_extract_all(payload, lit(r"\d{4}-\d\d-\d\d"), 0))
    min_date = clock.to_date(
        clock.from_epoch_seconds(lit(cutoff - 2 * clock.DAY))
    ).cast("string")
    return messages.filter(
        (latest_date >= min_date)
        | payload.contains(r"\u002")
        | payload.contains(r"\u003")
    )


def backlog_matching_sink(
    stop_words: WordTable, enrich: Callable[[DataFrame], DataFrame], sink: Sink
) -> Sink:
    """Return a sink that applies `enrich` to streamed matches, adds the backlog's matches and writes to `sink`.

    It expects staged micro-batches containing matches, backlog comments (null `ticker`) and backlog quotes (null `id`).
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        matches = enrich(batch_df.filter(isnotnull("id") & isnotnull("ticker")))
        if is_first_delivery(batch_id):
            with temporary_table(
                facts.one_quote_per_time(batch_df.filter(isnull("id")))
            ) as bars:
                backlog_comments = matching.filter_to_quoted_periods(
                    batch_df.filter(isnull("ticker")), bars
                )
                sink(
                    matches.unionByName(
                        facts.match_comments(
                            backlog_comments, bars, stop_words
                        ).distinct()
                    ),
                    batch_id,
                )
            return
        if late_count := batch_df.filter(isnull("id") | isnull("ticker")).count():
            logger.warning(
                "delivery %s dropped %d messages as late", batch_id, late_count
            )
        sink(matches, batch_id)

    return write_batch
