"""Union the comment and quote topics into a single event stream for an `EventTimeProcessor`."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tickerpulse.functions.clock import to_epoch_seconds
from tickerpulse.operators import comments, quotes, wire
from tickerpulse.schemas import COMMENT_FIELDS, QUOTE_FIELDS
from tickerpulse.sources import sinks
from tickerpulse.sources.sinks import Sink
from tickerpulse.sources.topics import Topic
from tickerpulse.streaming.event_time import AllowedLateness
from tickerpulse.streaming.runner import Stream
from tickerpulse.streaming.settling import EVENT_SECOND, EventTimeProcessor, BatchStep


def event_time_stream(
    comment_topic: Topic,
    quote_topic: Topic | None,
    step: BatchStep,
    sink: Sink,
    progress_dir: str,
    lateness: AllowedLateness,
    preprocess: Callable[[DataFrame], DataFrame] = lambda events: events,
    set_aside: Sink | None = None,
) -> Stream:
    """Build a stream that applies `preprocess` to each micro-batch and runs `step` on events behind the watermark.

    Each message is parsed once into its topic's typed fields and a `status`. Invalid events keep their raw `value`.
    """
    event_dfs = [
        _to_events(
            comments.from_messages(comment_topic.stream()),
            wire.COMMENT_TOPIC,
            COMMENT_FIELDS,
            "created_est",
        )
    ]
    lateness_by_topic = {wire.COMMENT_TOPIC: lateness.comments}
    if quote_topic:
        event_dfs.append(
            _to_events(
                quotes.from_messages(quote_topic.stream()),
                wire.QUOTE_TOPIC,
                QUOTE_FIELDS,
                "datetime",
            )
        )
        lateness_by_topic[wire.QUOTE_TOPIC] = lateness.quotes
    events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), event_dfs
    )
    processor = EventTimeProcessor(
        comment_topic.spark, progress_dir, lateness_by_topic, step, sink, set_aside
    )
    return Stream(
        events, sinks.after(preprocess, processor.take), progress_dir, processor
    )


def select_comments(events: DataFrame) -> DataFrame:
    return events.filter(col("topic") == wire.COMMENT_TOPIC)


def select_quotes(events: DataFrame) -> DataFrame:
    return events.filter(col("topic") == wire.QUOTE_TOPIC).select(
        *QUOTE_FIELDS, "msg_offset"
    )


def _to_events(
    parsed: DataFrame, topic: str, fields: tuple[str, ...], time_col: str
) -> DataFrame:
    is_valid = col("status") == wire.OK
    return parsed.select(
        lit(topic).alias("topic"),
        "msg_offset",
        "status",
        when(~is_valid, col("value")).alias("value"),
        when(is_valid, to_epoch_seconds(time_col)).alias(EVENT_SECOND),
        *fields,
    )
