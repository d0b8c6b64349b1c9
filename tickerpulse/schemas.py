"""Explicit schemas for messages, input tables and facts. No job infers a schema from text."""

from collections.abc import Iterable

COMMENT_FIELDS = ("id", "author", "created_est", "score", "permalink", "body")
TIME_PARTS = ("year", "month", "day", "hour", "minute", "second")
QUOTE_FIELDS = ("datetime", "ticker", "quote", *TIME_PARTS)

# A fact combines a comment, one ticker it mentions, and that ticker's quote when the comment was created.
FACT_FIELDS = (*COMMENT_FIELDS, "final", *QUOTE_FIELDS, "sentiment")
HOURLY_KEY = ("ticker", "year", "month", "day", "hour")

# `origin` is the message's source file, if any.
MESSAGE_SCHEMA = (
    "msg_offset bigint, key binary, value binary, appended_at timestamp, origin string"
)
COMMENT_SCHEMA = "id string, author string, created_est timestamp_ntz, score int, permalink string, body string"
_TIME_PARTS_SCHEMA = ", ".join(f"{name} int" for name in TIME_PARTS)
FACT_SCHEMA = f"{COMMENT_SCHEMA}, final string, datetime timestamp_ntz, ticker string, quote float, {_TIME_PARTS_SCHEMA}, sentiment float"
API_COMMENT_SCHEMA = "seq bigint, id string, author string, created_utc double, score int, permalink string, body string"


def build_string_schema(fields: Iterable[str]) -> str:
    """Build a DDL schema that declares every field as a string."""
    return ", ".join(f"{name} string" for name in fields)
