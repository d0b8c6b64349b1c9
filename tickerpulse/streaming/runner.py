"""Start, follow and stop streams. The other modules of this package only define them."""

import datetime as dt
import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerpulse.session import with_defaults
from tickerpulse.sources.sinks import Sink
from tickerpulse.streaming.settling import EventTimeProcessor

logger = logging.getLogger(__name__)

_POLL_INTERVAL_SECONDS = 1


@dataclass(frozen=True)
class Stream:
    """A streaming result, its sink, and the folder where its offsets and state are saved.

    A stream whose results wait for late messages has a `settler` behind its sink. `settings` hold for this stream
    where its session has none of that name.
    """

    rows: DataFrame
    sink: Sink
    progress: str
    settler: EventTimeProcessor | None = None
    settings: Mapping[str, str] = field(default_factory=dict, hash=False)

    def start(self, follow: bool) -> StreamingQuery:
        """Start from the saved progress. Unless it is to `follow`, the query ends with its input."""
        writer = self.rows.writeStream.outputMode("append").foreachBatch(self._deliver)
        writer = writer.option("checkpointLocation", f"{self.progress}/checkpoint")
        with with_defaults(self.rows.sparkSession, self.settings):
            return (writer if follow else writer.trigger(availableNow=True)).start()

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        # The query's id survives restarts, and differs for each checkpoint that writes to the same sink.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.sink(batch, f"{query_id.replace('-', '')}_{batch_id:08d}")


def is_first_delivery(delivery: str) -> bool:
    """Whether this names the delivery with which a stream's saved progress begins."""
    return int(delivery.rpartition("_")[2]) == 0


@dataclass(frozen=True)
class StreamReport:
    """How many messages one stream read in one run, and how many of them it dropped as late."""

    input_rows: int
    late_rows: int


class RunningStreams:
    """Streams that run side by side. Waiting raises the error of any that has failed."""

    def __init__(self) -> None:
        self._queries: list[tuple[StreamingQuery, dict[int, StreamReport]]] = []
        self._settlers: list[EventTimeProcessor | None] = []

    def add(self, stream: Stream, follow: bool) -> None:
        if stream.settler:
            stream.settler.late_rows = 0
        self._settlers.append(stream.settler)
        self._queries.append((stream.start(follow), {}))

    def wait(self, seconds: float = float("inf")) -> None:
        """Let the streams run until all have ended, or for so many seconds."""
        deadline = time.monotonic() + seconds
        while active := [query for query, _ in self._queries if query.isActive]:
            self._take_stock()
            left = deadline - time.monotonic()
            if left <= 0:
                return
            active[0].awaitTermination(min(max(left, 0.01), _POLL_INTERVAL_SECONDS))
        self._take_stock()

    def drain(self) -> None:
        """Wait until each stream, in the order given, has processed all that is there."""
        for query, _ in self._queries:
            query.processAllAvailable()
        self._take_stock()

    def stop(self) -> None:
        for query, _ in self._queries:
            query.stop()

    def reports(self) -> list[StreamReport]:
        return [
            StreamReport(
                sum(batch.input_rows for batch in batches.values()),
                (
                    settler.late_rows
                    if settler
                    else sum(batch.late_rows for batch in batches.values())
                ),
            )
            for (_, batches), settler in zip(self._queries, self._settlers)
        ]

    def _take_stock(self) -> None:
        for query, batches in self._queries:
            if error := query.exception():
                raise error
            for batch in query.recentProgress:
                if batch.numInputRows and batch.batchId not in batches:
                    late = sum(
                        state.numRowsDroppedByWatermark
                        for state in batch.stateOperators
                    )
                    batches[batch.batchId] = StreamReport(batch.numInputRows, late)
                    if late:
                        logger.warning(
                            "stream %s dropped %d rows as late", query.id, late
                        )


@contextmanager
def running(*streams: Stream, follow: bool = True) -> Iterator[RunningStreams]:
    """Keep streams running for the length of a `with` block, and stop all of them however it ends."""
    started = RunningStreams()
    try:
        for stream in streams:
            started.add(stream, follow)
        yield started
    finally:
        started.stop()


def run(
    *streams: Stream, complete_through: dt.datetime | None = None
) -> list[StreamReport]:
    """Process all input that is there now, save the progress and stop.

    Results that later messages could still change stay in the saved state, unless `complete_through`
    declares that no more will come up to that wall-clock time.
    """
    with running(*streams, follow=False) as started:
        started.wait()
    for stream in streams:
        if stream.settler and complete_through:
            stream.settler.close_through(complete_through)
    return started.reports()


def run_for(seconds: float | None, *streams: Stream) -> list[StreamReport]:
    """Follow the input for so many seconds, if any, then finish the work that is pending and stop."""
    if not seconds:
        return run(*streams)
    with running(*streams) as started:
        started.wait(seconds)
        followed = started.reports()
    return [
        StreamReport(
            first.input_rows + last.input_rows, first.late_rows + last.late_rows
        )
        for first, last in zip(followed, run(*streams))
    ]
