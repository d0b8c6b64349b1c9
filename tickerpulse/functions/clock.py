"""Date and time expressions in market-local time.

Every event time is a `timestamp_ntz` in New York local time, and durations are wall-clock differences.
Spark's `date_trunc`, `date_format` and `timestampdiff` convert through the session time zone, which
shifts timestamps that fall in its daylight saving gap. These functions use epoch-second arithmetic
instead, so results are independent of the session time zone.
"""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    convert_timezone,
    dayofmonth,
    expr,
    floor,
    hour,
    inline,
    lit,
    minute,
    month,
    pmod,
    second,
    struct,
    substring_index,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
    year,
)

from tickerpulse.schemas import TIME_PARTS

MARKET_ZONE = "America/New_York"

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Trading hours, in seconds after midnight.
MARKET_OPEN = 9 * HOUR + 30 * MINUTE
MARKET_CLOSE = 16 * HOUR

CALENDAR_UNITS = ("day", "week", "month")
_UNIT_SECONDS = {"5min": 5 * MINUTE, "hour": HOUR, "day": DAY}

EPOCH = dt.datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_lit(value: dt.datetime | dt.date) -> Column:
    """Convert a Python date or naive datetime to a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_epoch_seconds(time: Column | str) -> Column:
    """Return whole wall-clock seconds since 1970-01-01, with no time zone conversion."""
    return (_to_column(time) - timestamp_lit(EPOCH)).cast("bigint")


def datetime_to_epoch_seconds(time: dt.datetime) -> int:
    """Convert a naive Python datetime to wall-clock epoch seconds, like `to_epoch_seconds`."""
    return (time - EPOCH) // dt.timedelta(seconds=1)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert wall-clock epoch seconds to a `timestamp_ntz`; the inverse of `to_epoch_seconds`."""
    return timestamp_lit(EPOCH) + expr("INTERVAL '1' SECOND") * _to_column(seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return to_epoch_seconds(end) - to_epoch_seconds(start)


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add `seconds` to a timestamp. A date is treated as midnight."""
    return (
        _to_column(time).cast("timestamp_ntz") + expr("INTERVAL '1' SECOND") * seconds
    )


def period_index(time: Column | str, period_seconds: int) -> Column:
    """Return the index of the tumbling window of length `period_seconds` that contains the timestamp."""
    return floor(to_epoch_seconds(time) / period_seconds)


def to_date(time: Column | str) -> Column:
    return _to_column(time).cast("date")


def is_on_dates(time: Column | str, dates: Iterable[dt.date]) -> Column:
    return unix_date(to_date(time)).isin([(date - EPOCH.date()).days for date in dates])


def second_of_day(time: Column | str) -> Column:
    return pmod(to_epoch_seconds(time), DAY)


def period_start(time: Column | str, unit: str) -> Column:
    """Truncate the timestamp to `unit`: '5min', 'hour', 'day', 'week' (starting Monday) or 'month'."""
    if unit in _UNIT_SECONDS:
        period_seconds = _UNIT_SECONDS[unit]
        return from_epoch_seconds(
            period_index(_to_column(time).cast("timestamp_ntz"), period_seconds)
            * period_seconds
        )
    if unit in CALENDAR_UNITS:
        return trunc(to_date(time), unit).cast("timestamp_ntz")
    raise ValueError(f"unknown period unit {unit!r}")


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before the timestamp, aliased as `week_start`."""
    return trunc(to_date(time), "week").alias("week_start")


def explode_periods(
    time: Column | str, units: tuple[str, ...], as_type: str = "timestamp_ntz"
) -> Column:
    """Explode into one row per unit, with columns `unit` and `period_start`. Use inside a `select`."""
    periods = [
        struct(
            lit(unit).alias("unit"),
            period_start(time, unit).cast(as_type).alias("period_start"),
        )
        for unit in units
    ]
    return inline(array(*periods))


def epoch_to_clock(epoch_seconds: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Convert Unix epoch seconds (UTC) to local time in `zone`, dropping fractional seconds."""
    return convert_timezone(
        lit("UTC"), lit(zone), from_epoch_seconds(floor(epoch_seconds))
    )


def to_local_time(instant: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Convert a `timestamp` to local time in `zone`, truncated to whole seconds."""
    return epoch_to_clock(unix_seconds(instant), zone)


def clock_text(time: Column | str) -> Column:
    """Format the timestamp as `yyyy-MM-dd HH:mm:ss`."""
    return substring_index(_to_column(time).cast("string"), ".", 1)


def time_parts(time: Column | str) -> list[Column]:
    """Extract the columns `year` through `second` from the timestamp."""
    extractors = (year, month, dayofmonth, hour, minute, second)
    return [extract(time).alias(name) for name, extract in zip(TIME_PARTS, extractors)]


def is_weekday(time: Column | str) -> Column:
    return weekday(time) < 5


def is_trading_time(time: Column | str) -> Column:
    """Check whether the timestamp is on a weekday from 09:30:00 to 16:00:00 inclusive. Holidays are not excluded."""
    return is_weekday(time) & second_of_day(time).between(MARKET_OPEN, MARKET_CLOSE)


def is_closing_minute(time: Column | str) -> Column:
    """Check whether the timestamp is in minute 15:59 or 16:00, where the day's last bar falls."""
    return second_of_day(time).between(MARKET_CLOSE - MINUTE, MARKET_CLOSE + MINUTE - 1)
