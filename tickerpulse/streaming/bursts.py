"""Burst detection: gap-based sessionization of each symbol's mentions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when

from tickerpulse.functions import aggregates
from tickerpulse.functions.clock import seconds_between, period_index, to_epoch_seconds
from tickerpulse.sources.sinks import Sink
from tickerpulse.streaming.event_time import AllowedLateness
from tickerpulse.streaming.mentions import MentionSource, select_mentions
from tickerpulse.streaming.runner import Stream
from tickerpulse.streaming.settling import EventBatch

_BURST_KEY = ["symbol", "first_at", "last_at"]


def burst_stream(
    mention_source: MentionSource,
    sink: Sink,
    progress_dir: str,
    max_gap: int = 300,
    min_mentions: int = 5,
    lateness: AllowedLateness = AllowedLateness(),
) -> Stream:
    """Emit each burst of mentions at most `max_gap` seconds apart, once the watermark has closed it.

    Open bursts are carried over to the next micro-batch as one row of totals per author.
    """

    def close_bursts(batch: EventBatch) -> tuple[DataFrame, DataFrame]:
        new_mentions = select_mentions(batch.events, "author", "sentiment").selectExpr(
            "symbol",
            "created_est AS first_at",
            "created_est AS last_at",
            "author",
            "1L AS mentions",
            "sentiment",
        )
        partial_bursts = batch.with_carried(
            new_mentions.withColumnRenamed("sentiment", "sentiment_sum")
        )
        author_totals = batch.stored(
            _with_burst_bounds(partial_bursts, max_gap)
            .groupBy(*_BURST_KEY, "author")
            .agg(*aggregates.merge_mention_totals())
        )
        is_closed = to_epoch_seconds("last_at") + max_gap <= batch.through
        bursts = (
            author_totals.filter(is_closed)
            .groupBy(*_BURST_KEY)
            .agg(*aggregates.merge_mention_totals(), count("author").alias("authors"))
            .filter(col("mentions") >= min_mentions)
        )
        return bursts.select(
            *_BURST_KEY, "mentions", "authors", aggregates.mean_sentiment_from_totals()
        ), author_totals.filter(~is_closed)

    return mention_source.settled(close_bursts, sink, progress_dir, lateness)


def _with_burst_bounds(partial_bursts: DataFrame, max_gap: int) -> DataFrame:
    """Set each row's `first_at` and `last_at` to the bounds of the burst it belongs to.

    A symbol's rows in the same `max_gap`-second bucket always share a burst, so only the buckets are sorted.
    This avoids task skew on popular symbols.
    """
    bucketed = partial_bursts.withColumn("slot", period_index("last_at", max_gap))
    symbol_window = Window.partitionBy("symbol").orderBy("slot")
    continues_burst = (
        seconds_between(lag("until").over(symbol_window), "since") <= max_gap
    )
    burst_bounds = (
        bucketed.groupBy("symbol", "slot")
        .agg(F.min("first_at").alias("since"), F.max("last_at").alias("until"))
        .withColumn("first_at", when(continues_burst, None).otherwise(col("since")))
        .withColumn("first_at", F.max("first_at").over(symbol_window))
        .select(
            "symbol",
            "slot",
            "first_at",
            F.max("until").over(Window.partitionBy(*_BURST_KEY[:2])).alias("last_at"),
        )
    )
    return bucketed.drop("first_at", "last_at").join(burst_bounds, ["symbol", "slot"])
