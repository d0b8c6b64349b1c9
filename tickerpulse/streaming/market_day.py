"""Scheduled pipeline from market open to close: load quotes, publish both topics, match and upsert the facts."""

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerpulse.functions import clock
from tickerpulse.operators import comments, facts, quotes
from tickerpulse.operators.sentiment import Scoring
from tickerpulse.operators.word_table import WordTable
from tickerpulse.sources import layouts
from tickerpulse.sources.quote_csv import QuoteFolder
from tickerpulse.sources.tables import Table
from tickerpulse.sources.topics import open_topic
from tickerpulse.streaming.facts import fact_stream, hourly_upsert_sink
from tickerpulse.streaming.publishers import (
    api_comment_stream,
    comment_publisher,
    quote_publisher,
)
from tickerpulse.streaming.quote_feed import PollingConfig, QuoteFeed
from tickerpulse.streaming.runner import Stream, run, running

# Number of days backfilled together. This bounds the number of concurrent streams.
_DAYS_PER_BATCH = 5


@dataclass(frozen=True)
class Locations:
    """Input and output locations for a run. Topics are folders or `kafka://` addresses; the rest are folders."""

    downloads: str
    api_comments: str
    quote_files: str
    comment_topic: str
    quote_topic: str
    table: str
    progress: str

    @classmethod
    def below(cls, folder: str, **overrides: str) -> "Locations":
        """Default each location to a subfolder of `folder`, unless it is set in `overrides`."""
        return cls(
            **{
                name: overrides.get(name) or f"{folder}/{name}"
                for name in cls.__dataclass_fields__
            }
        )


class MarketDayRunner:
    """Processes trading days into one keyed table, resuming from the checkpoints of earlier runs."""

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        stop_words: WordTable,
        scoring: Scoring,
        stop_at_close: bool = True,
    ):
        self.spark = spark
        self.locations = locations
        self.stop_words = stop_words
        self.scoring = scoring
        self.stop_at_close = stop_at_close
        self.files = QuoteFolder(spark, locations.quote_files)
        self.comment_topic = open_topic(spark, locations.comment_topic).create()
        self.quote_topic = open_topic(spark, locations.quote_topic).create()
        self.table = Table(spark, locations.table, layouts.HOURLY_FACTS).create()
        self.quote_publisher = quote_publisher(
            self.files, self.quote_topic, f"{locations.progress}/quotes"
        )
        # Lines within a file are published in nondeterministic order, so offsets cannot be the tie-breaker.
        self.matcher = fact_stream(
            self.comment_topic,
            self.quote_topic,
            stop_words,
            scoring,
            hourly_upsert_sink(self.table),
            f"{locations.progress}/matching",
            prefer=facts.HIGHEST_PRICE,
        )

    def run(
        self, run_dates: Iterable[dt.date], polling: PollingConfig | None = None
    ) -> DataFrame:
        """Process each weekday in `run_dates` from 09:30 onward, stop all streams and return the table.

        With `polling`, the last date is live: its streams keep running until market close or the end of
        input. Dates may be given in any order, and rerunning a date adds only new data.
        """
        days = sorted({day for day in run_dates if day.weekday() < 5})
        for start in range(0, len(days), _DAYS_PER_BATCH):
            batch_days = days[start : start + _DAYS_PER_BATCH]
            self._run_together(
                batch_days, polling if batch_days[-1] == days[-1] else None
            )
        return self.table.read()

    def _run_together(self, days: list[dt.date], polling: PollingConfig | None) -> None:
        feed = QuoteFeed(lambda: self._downloads(days), self.files, self.stop_at_close)
        comment_publishers = [self._comment_publisher(day) for day in days]
        # Publish the backlog before matching starts, so that none of it is treated as late.
        with running(*comment_publishers, follow=False) as streams:
            feed.load()
            streams.add(self.quote_publisher, follow=False)
            streams.wait()
        if polling:
            with running(
                self.quote_publisher, comment_publishers[-1], self.matcher
            ) as streams:
                feed.load_until_close(polling, streams)
            run(self.quote_publisher, comment_publishers[-1])
        watermark = self.matcher.settler.watermark
        run(self.matcher, complete_through=dt.datetime.combine(days[-1], dt.time.max))
        if replay_days := [
            day
            for day in days
            if clock.datetime_to_epoch_seconds(dt.datetime.combine(day, dt.time()))
            <= watermark
        ]:
            self._match_as_batch(replay_days)

    def _downloads(self, days: list[dt.date]) -> DataFrame:
        polled_at = col("polled_at")
        in_range = polled_at.between(
            clock.timestamp_lit(days[0]),
            clock.timestamp_lit(days[-1] + dt.timedelta(days=1)),
        )
        return self.spark.read.parquet(self.locations.downloads).filter(
            in_range & clock.is_on_dates(polled_at, days)
        )

    def _comment_publisher(self, day: dt.date) -> Stream:
        midnight = dt.datetime.combine(day, dt.time())
        return comment_publisher(
            api_comment_stream(self.spark, self.locations.api_comments),
            self.comment_topic,
            f"{self.locations.progress}/comments/{day:%Y%m%d}",
            start=midnight + dt.timedelta(seconds=clock.MARKET_OPEN),
            end=midnight + dt.timedelta(days=1),
        )

    def _match_as_batch(self, days: list[dt.date]) -> None:
        """Backfill days that are already behind the stream's watermark with a batch read of the topics.

        Publishers write dates as plain text, so prefiltering the raw payload avoids parsing other days.
        """
        has_target_date = (
            col("value").cast("string").rlike("|".join(day.isoformat() for day in days))
        )
        raw_comments, raw_quotes = (
            topic.read().filter(has_target_date)
            for topic in (self.comment_topic, self.quote_topic)
        )
        matches = facts.replay(
            comments.valid_comments(raw_comments).filter(
                clock.is_on_dates("created_est", days)
            ),
            quotes.valid_quotes(raw_quotes).filter(clock.is_on_dates("datetime", days)),
            self.stop_words,
            prefer=facts.HIGHEST_PRICE,
        )
        hourly_upsert_sink(self.table)(
            facts.score_matches(matches, self.scoring), "replay"
        )
