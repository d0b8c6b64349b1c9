"""The main job: an as-of join of streamed comments to quotes.

The closest quote is only known once no closer one can arrive, so recent comments must be buffered. A stream-stream
join would store every comment once per token and key its state by ticker, which is skewed. This job buffers each
recent message only once. The time range behind the watermark, plus the preceding minute of quotes, is
self-contained, so the batch matcher can turn it into facts.
"""

from pyspark.sql import DataFrame

from tickerpulse.functions.clock import to_epoch_seconds
from tickerpulse.operators import facts, matching
from tickerpulse.operators.matching import LOOK_BACK_SECONDS
from tickerpulse.operators.sentiment import Scoring
from tickerpulse.operators.text import explode_distinct_words
from tickerpulse.operators.word_table import WordTable
from tickerpulse.sources import layouts
from tickerpulse.sources.sinks import Sink
from tickerpulse.sources.tables import Table
from tickerpulse.sources.topics import Topic
from tickerpulse.streaming.event_time import AllowedLateness
from tickerpulse.streaming.events import (
    select_comments,
    select_quotes,
    event_time_stream,
)
from tickerpulse.streaming.mentions import MentionSource
from tickerpulse.streaming.runner import Stream
from tickerpulse.streaming.settling import EventBatch
from tickerpulse.workspace import temporary_table


def main_job(
    comment_topic: Topic,
    quote_topic: Topic,
    stop_words: WordTable,
    scoring: Scoring,
    sink: Sink,
    folder: str,
) -> Stream:
    """Build a `fact_stream` that quarantines invalid messages. Progress and quarantine are stored under `folder`."""
    quarantine = Table(
        comment_topic.spark, f"{folder}/quarantine", layouts.REJECTED_MESSAGES
    ).create()
    progress_dir = f"{folder}/progress"
    return fact_stream(
        comment_topic,
        quote_topic,
        stop_words,
        scoring,
        sink,
        progress_dir,
        set_aside=quarantine.append,
    )


def fact_stream(
    comment_topic: Topic,
    quote_topic: Topic,
    stop_words: WordTable,
    scoring: Scoring,
    sink: Sink,
    progress_dir: str,
    lateness: AllowedLateness = AllowedLateness(),
    prefer: tuple[str, ...] = facts.LATEST_MESSAGE,
    set_aside: Sink | None = None,
) -> Stream:
    """Emit one fact per distinct comment and ticker with a current quote, once the match is final."""

    def match_batch(batch: EventBatch) -> tuple[DataFrame, DataFrame]:
        bars, next_state = _get_candidate_bars(batch, prefer)
        matches = facts.match_comments(
            select_comments(batch.events), bars, stop_words
        ).distinct()
        return facts.score_matches(matches, scoring), next_state

    return event_time_stream(
        comment_topic,
        quote_topic,
        match_batch,
        sink,
        progress_dir,
        lateness,
        set_aside=set_aside,
    )


def unmatched_stream(
    mention_source: MentionSource,
    quote_topic: Topic,
    sink: Sink,
    progress_dir: str,
    lateness: AllowedLateness = AllowedLateness(),
) -> Stream:
    """Emit `id`, `created_est` and `symbol` for mentions that have no matching quote once the watermark passes."""

    def find_unmatched(batch: EventBatch) -> tuple[DataFrame, DataFrame]:
        bars, next_state = _get_candidate_bars(batch, facts.LATEST_MESSAGE)
        mentions = (
            explode_distinct_words(batch.events, "tickers", "ticker")
            .select("id", "created_est", "ticker")
            .distinct()
        )
        return (
            matching.join_current_quote(
                mentions, bars, how="left_anti"
            ).withColumnRenamed("ticker", "symbol"),
            next_state,
        )

    return mention_source.settled(
        find_unmatched, sink, progress_dir, lateness, quote_topic
    )


def hourly_upsert_sink(table: Table) -> Sink:
    """Return a sink that upserts the latest fact per ticker and hour, regardless of micro-batch order."""

    def upsert_batch(new_facts: DataFrame, _batch_id: str) -> None:
        with temporary_table(facts.latest_per_hour(new_facts), table.spark) as changes:
            table.upsert(
                changes,
                lambda existing, updates: facts.latest_per_hour(
                    existing.unionByName(updates)
                ),
            )

    return upsert_batch


def _get_candidate_bars(
    batch: EventBatch, prefer: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    """Return all bars that can match a comment in this batch, and the subset to carry over for later comments."""
    bars = batch.stored(
        batch.with_carried(
            facts.one_quote_per_time(select_quotes(batch.events), prefer)
        )
    )
    return bars, bars.filter(
        to_epoch_seconds("datetime") > batch.through - LOOK_BACK_SECONDS
    )
