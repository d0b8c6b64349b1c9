"""Live trends from the comment stream: hourly rankings, sliding-window sentiment and running totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tickerpulse.functions import aggregates
from tickerpulse.functions.aggregates import mean_sentiment_from_totals
from tickerpulse.functions.clock import (
    CALENDAR_UNITS,
    HOUR,
    MINUTE,
    explode_periods,
    from_epoch_seconds,
    to_epoch_seconds,
)
from tickerpulse.operators.frames import top_per_group
from tickerpulse.operators.matching import explode_time_buckets
from tickerpulse.sources import sinks
from tickerpulse.sources.sinks import Sink
from tickerpulse.sources.tables import Table
from tickerpulse.streaming.event_time import AllowedLateness
from tickerpulse.streaming.mentions import MentionSource, select_mentions
from tickerpulse.streaming.runner import Stream
from tickerpulse.streaming.settling import EventBatch
from tickerpulse.workspace import temporary_table

_PERIOD_KEY = ["unit", "period_start", "symbol"]
PERIOD_COLUMNS = (*_PERIOD_KEY, "mentions", "mean_sentiment", "last_mention")


def hourly_ranking(
    source: MentionSource,
    sink: Sink,
    checkpoint_dir: str,
    top_n: int = 10,
    lateness: AllowedLateness = AllowedLateness(),
) -> Stream:
    """Emit the `top_n` most mentioned symbols for each hour once that hour is complete."""

    def rank_symbols(batch: EventBatch) -> tuple[DataFrame, DataFrame]:
        hourly_df, carryover_df = _aggregate_windows(batch, HOUR, HOUR)
        ranked_df = top_per_group(
            hourly_df, ["window_start"], [desc("mentions"), "symbol"], top_n
        )
        hour_start = col("window_start").alias("hour_start")
        return (
            ranked_df.select(
                hour_start, "position", "symbol", "mentions", "mean_sentiment"
            ),
            carryover_df,
        )

    return source.settled(rank_symbols, sink, checkpoint_dir, lateness)


def sliding_sentiment(
    source: MentionSource,
    sink: Sink,
    checkpoint_dir: str,
    window_seconds: int = 15 * MINUTE,
    slide_seconds: int = 5 * MINUTE,
    lateness: AllowedLateness = AllowedLateness(),
) -> Stream:
    """Emit mention counts and sentiment per symbol over windows of `window_seconds`, sliding by `slide_seconds`."""
    if slide_seconds > window_seconds:
        raise ValueError("windows must not leave gaps between them")
    return source.settled(
        lambda batch: _aggregate_windows(batch, window_seconds, slide_seconds),
        sink,
        checkpoint_dir,
        lateness,
    )


def period_totals(
    source: MentionSource,
    table: Table,
    checkpoint_dir: str,
    state_ttl: int | None = None,
) -> Stream:
    """Maintain daily, weekly and monthly totals per symbol in `table`. Late comments still update them.

    See `deduplicate_comments` for how `state_ttl` is applied.
    """

    def upsert_totals(comments_df: DataFrame, delivery_id: str) -> None:
        def merge_totals(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            # Each row records the last delivery applied to it, so a retried micro-batch is not double-counted.
            unapplied_df = incoming_df.join(
                existing_df.filter(col("last_delivery") == delivery_id),
                _PERIOD_KEY,
                "left_anti",
            )
            return _aggregate_period_totals(
                existing_df.unionByName(unapplied_df), delivery_id
            )

        mentions_df = select_mentions(
            source.without_text(comments_df), "sentiment"
        ).select(
            explode_periods("created_est", CALENDAR_UNITS, "date"),
            "symbol",
            lit(1).alias("mentions"),
            col("sentiment").alias("sentiment_sum"),
            col("created_est").alias("last_mention"),
        )
        with temporary_table(
            _aggregate_period_totals(mentions_df, delivery_id)
        ) as updates_df:
            table.upsert(updates_df, merge_totals)

    return Stream(
        source.new_comments(state_ttl),
        sinks.staged_sink(table.spark, upsert_totals),
        checkpoint_dir,
    )


def _aggregate_period_totals(
    partial_totals_df: DataFrame, delivery_id: str
) -> DataFrame:
    last_mention = F.max("last_mention").alias("last_mention")
    totals_df = partial_totals_df.groupBy(*_PERIOD_KEY).agg(
        *aggregates.merge_mention_totals(), last_mention
    )
    return totals_df.select(
        "*", mean_sentiment_from_totals(), lit(delivery_id).alias("last_delivery")
    )


def _aggregate_windows(
    batch: EventBatch, window_seconds: int, slide_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return final aggregates for windows that end within the batch, and partial totals for those still open."""
    event_time = to_epoch_seconds("created_est")
    window_start = col("slot") * slide_seconds
    batch_totals_df = (
        select_mentions(batch.events, "sentiment")
        .withColumn(
            "slot",
            explode_time_buckets(
                event_time - window_seconds + slide_seconds, event_time, slide_seconds
            ),
        )
        .groupBy("symbol", "slot")
        .agg(*aggregates.mention_totals(), *aggregates.polarity_counts())
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("mentions", "sentiment_sum", "positive", "negative")
    ]
    totals_df = batch.stored(
        batch.with_carried(batch_totals_df).groupBy("symbol", "slot").agg(*sum_exprs)
    )
    is_complete = window_start + window_seconds - 1 <= batch.through
    complete_df = totals_df.filter(is_complete).select(
        "symbol",
        from_epoch_seconds(window_start).alias("window_start"),
        from_epoch_seconds(window_start + window_seconds).alias("window_end"),
        "mentions",
        "positive",
        "negative",
        mean_sentiment_from_totals(),
    )
    return complete_df, totals_df.filter(~is_complete)
