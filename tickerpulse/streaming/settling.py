"""Event-time processing for streams that must wait for late messages.

A result is final once the watermark has passed it. Spark's stateful operators would push an entire backlog through
the state store to determine that, and can only emit the latest hours by advancing the watermark irreversibly.
Instead, each micro-batch is parsed once and split at the new watermark. Events up to it go straight to a batch step.
Only newer events are buffered, as Parquet next to the checkpoint, where they can be read without being finalized.

Times are whole epoch seconds in the market's wall-clock time.
"""

import datetime as dt
import hashlib
import logging
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tickerpulse.functions import clock
from tickerpulse.sources.files import Location
from tickerpulse.sources.sinks import Sink
from tickerpulse.workspace import temporary_table, make_unique_name

logger = logging.getLogger(__name__)

EVENT_SECOND = "event_second"
_NEVER, _FOREVER = -(10**12), 10**12


@dataclass(frozen=True)
class EventBatch:
    """All `events` with an event time between `after` (exclusive) and `through` (inclusive)."""

    events: DataFrame
    after: int
    through: int
    _carried: DataFrame | None
    _cleanup: ExitStack

    def with_carried(self, df: DataFrame) -> DataFrame:
        """Union `df` with any rows carried over from the previous batch."""
        return df if self._carried is None else df.unionByName(self._carried)

    def stored(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a temporary table that is deleted when this batch completes."""
        return self._cleanup.enter_context(temporary_table(df))


# Maps a batch to (results that are final at its end, rows to carry over to the next batch).
BatchStep = Callable[[EventBatch], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class _CheckpointState:
    """Persisted processor state. `waiting` maps each directory of buffered events to its event-time range."""

    number: int = 0
    delivery: str | None = None
    watermark: int = _NEVER
    newest: dict[str, int] = field(default_factory=dict)
    waiting: dict[str, list[int]] = field(default_factory=dict)
    carried: str | None = None


class EventTimeProcessor:
    """Applies `step` to batches of events in event-time order and writes the results to `sink`.

    An event is a message row with `topic` and `event_second` columns. The watermark is the minimum, across
    `lateness_by_topic`, of each topic's latest event time minus its allowed lateness. Invalid messages have a null
    event time, do not advance the watermark and go to the dead-letter sink `set_aside`. State is committed last and
    atomically, so a failed micro-batch can be retried safely.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        lateness_by_topic: Mapping[str, int],
        step: BatchStep,
        sink: Sink,
        set_aside: Sink | None = None,
    ):
        self.spark = spark
        self.late_rows = 0
        self._lateness = lateness_by_topic
        self._step = step
        self._sink = sink
        self._set_aside = set_aside
        self._folder = Location(spark, checkpoint_dir).qualified()
        self._name = hashlib.sha256(str(self._folder).encode()).hexdigest()[:16]
        self._written_in_this_run: set[str] = set()
        state_files = (self._folder / "settled").names()
        self._saved = (
            _CheckpointState(
                **(self._folder / f"settled/{state_files[-1]}").read_json()
            )
            if state_files
            else _CheckpointState()
        )

    @property
    def watermark(self) -> int:
        """The event time up to which (inclusive) results are final and new messages are late."""
        return self._saved.watermark

    def take(self, batch_df: DataFrame, delivery_id: str) -> None:
        """Process a micro-batch of events, reading it only once. Used as a stream sink."""
        if delivery_id == self._saved.delivery:
            return
        event_time = col(EVENT_SECOND)
        with temporary_table(batch_df, self.spark) as events_df:
            topic_stats_df = events_df.groupBy("topic").agg(
                F.min(event_time).alias("first"),
                F.max(event_time).alias("last"),
                count_if(event_time <= self.watermark).alias("late"),
                count_if(event_time.isNull()).alias("invalid"),
            )
            topic_stats = topic_stats_df.collect()
            valid_stats = [row for row in topic_stats if row.last is not None]
            if self._set_aside and any(row.invalid for row in topic_stats):
                self._set_aside(events_df.filter(event_time.isNull()), delivery_id)
            latest_by_topic = dict.fromkeys(self._lateness, _NEVER) | self._saved.newest
            latest_by_topic |= {
                row.topic: max(row.last, latest_by_topic[row.topic])
                for row in valid_stats
            }
            watermark = max(
                self.watermark,
                min(
                    latest_by_topic[topic] - lateness
                    for topic, lateness in self._lateness.items()
                ),
            )
            buffers = dict(self._saved.waiting)
            if valid_stats and (
                (max_event_time := max(row.last for row in valid_stats)) > watermark
                or not buffers
            ):
                buffers[self._write(events_df.filter(event_time > watermark))] = [
                    min(row.first for row in valid_stats),
                    max_event_time,
                ]
            self._advance(
                events_df,
                delivery=delivery_id,
                watermark=watermark,
                newest=latest_by_topic,
                waiting=buffers,
            )
        if late_count := sum(row.late for row in valid_stats):
            self.late_rows += late_count
            logger.warning(
                "the stream in %s dropped %d messages as late", self._folder, late_count
            )

    def close_through(self, cutoff: dt.datetime) -> None:
        """Advance the watermark to `cutoff` and emit the finalized results. New messages up to that time are late."""
        if (cutoff_seconds := clock.datetime_to_epoch_seconds(cutoff)) > self.watermark:
            self._advance(None, watermark=cutoff_seconds)

    def preview(self, callback: Callable[[DataFrame], None]) -> None:
        """Pass provisional results to `callback`, computed as if the input had ended. State is not modified."""
        with ExitStack() as cleanup:
            if batch := self._stretch(None, _FOREVER, cleanup):
                callback(self._step(batch)[0])

    def waiting(self, through: int = _FOREVER) -> DataFrame | None:
        """Read buffered events newer than the watermark from the buffers that start at or before `through`, if any."""
        paths = [
            str(self._folder / name)
            for name, (min_event_time, _) in self._saved.waiting.items()
            if min_event_time <= through
        ]
        return (
            self.spark.read.parquet(*paths).filter(col(EVENT_SECOND) > self.watermark)
            if paths
            else None
        )

    def _stretch(
        self, new_events_df: DataFrame | None, through: int, cleanup: ExitStack
    ) -> EventBatch | None:
        event_dfs = [
            df for df in (new_events_df, self.waiting(through)) if df is not None
        ]
        if not event_dfs or through <= self.watermark:
            return None
        events_df = reduce(DataFrame.unionByName, event_dfs).filter(
            col(EVENT_SECOND).between(self.watermark + 1, through)
        )
        carryover_df = (
            self.spark.read.parquet(str(self._folder / self._saved.carried))
            if self._saved.carried
            else None
        )
        return EventBatch(events_df, self.watermark, through, carryover_df, cleanup)

    def _advance(self, new_events_df: DataFrame | None, **state_updates) -> None:
        state = replace(self._saved, number=self._saved.number + 1, **state_updates)
        with ExitStack() as cleanup:
            if batch := self._stretch(new_events_df, state.watermark, cleanup):
                results_df, carryover_df = self._step(batch)
                self._sink(results_df, f"{self._name}_{state.number:08d}")
                state = replace(state, carried=self._write(carryover_df))
        pending_buffers = {
            name: time_range
            for name, time_range in state.waiting.items()
            if time_range[1] > state.watermark
        }
        # Keep the last buffer if none is pending: carried-over rows can become final without any new events.
        self._save(
            replace(
                state, waiting=pending_buffers or dict(list(state.waiting.items())[-1:])
            )
        )

    def _write(self, df: DataFrame) -> str:
        relative_path = f"open/{make_unique_name('rows')}"
        df.write.parquet(str(self._folder / relative_path))
        self._written_in_this_run.add(relative_path)
        return relative_path

    def _save(self, state: _CheckpointState) -> None:
        relative_path = f"settled/{state.number:012d}.json"
        staging_file = self._folder / f"settled/{make_unique_name('_staged')}"
        staging_file.write_json(asdict(state))
        staging_file.move_to(self._folder / relative_path)
        self._saved = state
        for obsolete_path in self._written_in_this_run - {
            state.carried,
            *state.waiting,
        }:
            (self._folder / obsolete_path).remove()
            self._written_in_this_run.remove(obsolete_path)
        self._written_in_this_run.add(relative_path)
