"""Event-time helpers for Spark's stateful operators: watermarks on market wall-clock time, and deduplication."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, timestamp_seconds

from tickerpulse.functions import clock

EVENT_TIME = "event_time"

# Watermarks require instants, so wall-clock time is interpreted as UTC. Spark's initial watermark is the
# Unix epoch and would drop pre-1970 rows, so event times are shifted forward by exactly 2,000 years.
_EVENT_TIME_OFFSET = 730_485 * clock.DAY

_DEDUP_SALT_BUCKETS = 4096


@dataclass(frozen=True)
class AllowedLateness:
    """Maximum number of seconds a message may lag behind the latest event time in its topic."""

    comments: int = clock.HOUR
    quotes: int = 2 * clock.HOUR


def with_watermark(df: DataFrame, time_col: str, lateness: int) -> DataFrame:
    """Add an `event_time` column derived from `time_col`, with a watermark delay of `lateness` seconds."""
    event_time = timestamp_seconds(
        clock.to_epoch_seconds(time_col) + _EVENT_TIME_OFFSET
    )
    return df.withColumn(EVENT_TIME, event_time).withWatermark(
        EVENT_TIME, f"{lateness} seconds"
    )


def deduplicate_messages(messages: DataFrame, key_cols: list[str]) -> DataFrame:
    """Emit the first message for each key as soon as it arrives, dropping the `msg_offset` column.

    Streaming `dropDuplicates` does no partial aggregation before the shuffle, so a heavily duplicated message would
    skew one task. A first pass salts the key by offset, leaving at most one row per salt bucket for the second.
    """
    salted = messages.withColumn(
        "_lane", pmod(F.hash("msg_offset"), _DEDUP_SALT_BUCKETS)
    ).drop("msg_offset")
    return (
        salted.dropDuplicates([*key_cols, "_lane"])
        .drop("_lane")
        .dropDuplicates(key_cols)
    )


def deduplicate_comments(
    messages: DataFrame, key_cols: list[str], dedup_ttl: int | None
) -> DataFrame:
    """Deduplicate comments or their mentions with `deduplicate_messages`.

    By default no row is dropped as late and state is unbounded. With `dedup_ttl`, keys are evicted and
    incoming rows are dropped once their `created_est` is that many seconds behind the latest event time.
    """
    if dedup_ttl is None:
        return deduplicate_messages(messages, key_cols)
    return deduplicate_messages(
        with_watermark(messages, "created_est", dedup_ttl), [*key_cols, EVENT_TIME]
    ).drop(EVENT_TIME)
