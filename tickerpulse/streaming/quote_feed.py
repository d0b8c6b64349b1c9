"""Quote producer that writes downloads to CSV files and publishes their rows as messages."""

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, desc, lit

from tickerpulse.functions.clock import is_closing_minute, timestamp_lit
from tickerpulse.operators import downloads
from tickerpulse.sources.quote_csv import QuoteFolder
from tickerpulse.sources.topics import Topic
from tickerpulse.streaming.publishers import quote_publisher
from tickerpulse.streaming.runner import RunningStreams, run, running
from tickerpulse.workspace import temporary_table


@dataclass(frozen=True)
class PollingConfig:
    """Poll interval (`every`) and optional idle timeout (`idle_limit`) for new downloads, in seconds.
    Polling stops after `idle_limit` without a new bar. If unset, it continues through a halt of any length.
    """

    every: float = 10
    idle_limit: float | None = None


class QuoteFeed:
    """Incrementally loads bars into quote files from the wide-format downloads returned by `read_downloads`."""

    def __init__(
        self,
        read_downloads: Callable[[], DataFrame],
        files: QuoteFolder,
        stop_at_close: bool = True,
    ):
        self.read_downloads = read_downloads
        self.files = files
        self.stop_at_close = stop_at_close
        self._run_dates: list[dt.date] = []

    def load(self, since: dt.date | None = None) -> None:
        """Write a file for each poll that advances the stored high-water marks.

        If `since` is set, polls from earlier dates are skipped.
        """
        downloads_df = self.read_downloads()
        if since:
            downloads_df = downloads_df.filter(col("polled_at") >= timestamp_lit(since))
        with temporary_table(
            downloads.get_latest_bar_time_per_poll(downloads_df)
        ) as polls_df:
            self._run_dates = sorted(polls_df.agg(collect_set("run_date")).first()[0])
            high_water_marks_df = self.files.marks(self._run_dates)
            with temporary_table(
                downloads.find_advancing_polls(
                    polls_df, high_water_marks_df, self.stop_at_close
                )
            ) as advancing_polls_df:
                self.files.write(
                    downloads.select_incremental_rows(downloads_df, advancing_polls_df)
                )

    def runs(self) -> DataFrame:
        """Return the latest `file_no`, high-water `mark` and `stopped_at_close` per `run_date` of the last load."""
        stopped_at_close = lit(self.stop_at_close) & is_closing_minute("mark")
        return self.files.marks(self._run_dates).withColumn(
            "stopped_at_close", stopped_at_close
        )

    def load_until_close(self, polling: PollingConfig, streams: RunningStreams) -> None:
        """Poll for downloads while `streams` run, until the latest day's market close or the idle timeout."""
        latest_run, idle_since = None, time.monotonic()
        while True:
            self.load(since=latest_run.run_date if latest_run else None)
            previous_run = latest_run
            latest_run = self.runs().orderBy(desc("run_date")).first()
            if latest_run != previous_run:
                idle_since = time.monotonic()
            is_idle = (
                polling.idle_limit is not None
                and time.monotonic() - idle_since >= polling.idle_limit
            )
            if is_idle or (latest_run and latest_run.stopped_at_close):
                return
            streams.wait(polling.every)

    def publish(
        self, topic: Topic, checkpoint_dir: str, polling: PollingConfig | None = None
    ) -> None:
        """Load downloads once, or until market close if `polling` is set, and publish all files before returning."""
        publisher = quote_publisher(self.files, topic, checkpoint_dir)
        if polling:
            with running(publisher) as streams:
                self.load_until_close(polling, streams)
                streams.drain()
        else:
            self.load()
            run(publisher)
