"""Price jump alerts, enriched with statistics on the preceding mentions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull, lag, lit, max_by

from tickerpulse.functions import aggregates
from tickerpulse.functions.clock import (
    DAY,
    MINUTE,
    to_date,
    period_index,
    to_epoch_seconds,
)
from tickerpulse.operators.frames import first_per_group
from tickerpulse.operators.matching import explode_time_buckets
from tickerpulse.sources.sinks import Sink
from tickerpulse.sources.topics import Topic
from tickerpulse.streaming.event_time import AllowedLateness
from tickerpulse.streaming.events import select_quotes
from tickerpulse.streaming.mentions import MentionSource, select_mentions
from tickerpulse.streaming.runner import Stream
from tickerpulse.streaming.settling import EventBatch


def price_alert_stream(
    mention_source: MentionSource,
    quote_topic: Topic,
    sink: Sink,
    progress_dir: str,
    min_move: float = 0.01,
    lookback_seconds: int = 15 * MINUTE,
    lateness: AllowedLateness = AllowedLateness(),
) -> Stream:
    """Emit each quote whose relative change from the ticker's previous same-day quote is at least `min_move`.

    State carried between micro-batches is limited to the last `lookback_seconds` plus one older quote per ticker.
    """

    def build_alerts(batch: EventBatch) -> tuple[DataFrame, DataFrame]:
        per_second = batch.stored(
            batch.with_carried(_aggregate_by_second(batch.events))
        )
        event_second = to_epoch_seconds("datetime")
        jumps = _detect_price_jumps(per_second, min_move).filter(
            event_second > batch.after
        )
        is_recent = event_second > batch.through - lookback_seconds
        older_quotes = per_second.filter(
            ~is_recent & (event_second > batch.through - DAY) & isnotnull("quote")
        )
        next_state = per_second.filter(is_recent).union(
            first_per_group(older_quotes, ["ticker"], [desc("datetime")])
        )
        return (
            _with_preceding_mention_stats(jumps, per_second, lookback_seconds),
            next_state,
        )

    return mention_source.settled(
        build_alerts, sink, progress_dir, lateness, quote_topic
    )


def _aggregate_by_second(events: DataFrame) -> DataFrame:
    """Return the price and mention totals per ticker and second, omitting seconds that have neither."""
    mentions = select_mentions(events, "sentiment").withColumnsRenamed(
        {"symbol": "ticker", "created_est": "datetime"}
    )
    return (
        select_quotes(events)
        .filter(col("quote") > 0)
        .unionByName(mentions.withColumn("mentions", lit(1)), allowMissingColumns=True)
        .groupBy("ticker", "datetime")
        .agg(
            max_by("quote", "msg_offset").alias("quote"),
            count("mentions").alias("mentions"),
            F.sum("sentiment").alias("sentiment_sum"),
        )
    )


def _detect_price_jumps(per_second: DataFrame, min_move: float) -> DataFrame:
    ticker_day_window = Window.partitionBy("ticker", to_date("datetime")).orderBy(
        "datetime"
    )
    return (
        per_second.filter(isnotnull("quote"))
        .select(
            "ticker",
            "datetime",
            "quote",
            lag("quote").over(ticker_day_window).alias("previous_quote"),
        )
        .withColumn("move", col("quote") / col("previous_quote") - 1)
        .filter(F.abs("move") >= min_move)
    )


def _with_preceding_mention_stats(
    jumps: DataFrame, per_second: DataFrame, lookback_seconds: int
) -> DataFrame:
    window_start = to_epoch_seconds("datetime") - lookback_seconds
    window_end = to_epoch_seconds("datetime") - 1
    mention_totals = per_second.filter(col("mentions") > 0).select(
        col("ticker").alias("symbol"),
        to_epoch_seconds("datetime").alias("second"),
        period_index("datetime", lookback_seconds).alias("talk_slot"),
        "mentions",
        "sentiment_sum",
    )
    join_condition = expr("symbol = ticker AND talk_slot = slot") & col(
        "second"
    ).between(window_start, window_end)
    return (
        jumps.withColumn(
            "slot", explode_time_buckets(window_start, window_end, lookback_seconds)
        )
        .join(mention_totals, join_condition, "left")
        .groupBy(*jumps.columns)
        .agg(*aggregates.merge_mention_totals())
        .fillna(0, "mentions")
        .select(*jumps.columns, "mentions", aggregates.mean_sentiment_from_totals())
    )
