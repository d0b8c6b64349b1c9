"""Strict parsers for string columns. Malformed input returns null, regardless of ANSI mode.

Spark's casts alone are too permissive for feed data: they accept padding, `nan`, `1.5d` and a bare year.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, trim, when

from tickerpulse.functions import clock

_TIMESTAMP = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_OFFSET = r"[+-]\d\d:\d\d"
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_int(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return when(_full_match(text, _INTEGER), text.try_cast("int"))


def parse_price(text: Column) -> Column:
    """Parse a finite decimal number. A sign and an exponent are allowed; thousands separators are not."""
    number = text.try_cast("double")
    return when(_full_match(text, _DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_local_timestamp(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` string as a `timestamp_ntz`."""
    return when(_full_match(text, _TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_market_time(text: Column) -> Column:
    """Parse like `parse_local_timestamp`, also converting values with a UTC offset (e.g. `-04:00`) to New York time."""
    converted = clock.to_local_time(text.try_cast("timestamp_ltz"))
    return when(_full_match(text, _TIMESTAMP + _OFFSET), converted).otherwise(
        parse_local_timestamp(text)
    )


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def parse_ticker(text: Column) -> Column:
    """Trim and lowercase a ticker symbol so it can be matched against comment tokens."""
    return lower(empty_to_null(trim(text)))
