"""Wire format for both topics: one JSON object per message, with fields deserialized as strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
)

from tickerpulse import schemas
from tickerpulse.operators.frames import with_columns_once

COMMENT_TOPIC = "comments"
QUOTE_TOPIC = "stocks"

OK = "ok"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches everything up to and including the next bracket, comma or colon outside a string.
_NEXT_DELIMITER_PATTERN = (
    rf'\G(?:{_JSON_STRING_PATTERN}|[^"\[\]{{}},:]++)*+[\[\]{{}},:]'
)
# Matches any message containing a nested value or a number with multiple possible representations.
_REFORMATTABLE_VALUE_PATTERN = r":\s*+(?:[\[{]|-0|-?\d++[.eE])"


def encode(
    df: DataFrame, fields: Sequence[str], key: str | None = None, nulls: bool = False
) -> DataFrame:
    """Serialize `fields` into the JSON `value` of a message. Null fields are omitted unless `nulls` is set."""
    value = to_json(struct(*fields), {"ignoreNullFields": str(not nulls).lower()})
    message_key = col(key) if key else lit(None)
    origin = col("origin") if "origin" in df.columns else lit(None).cast("string")
    return df.select(
        message_key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        origin.alias("origin"),
    )


def decode(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse `fields` from each JSON `value` into string columns, and add a `malformed` flag.

    A value that is null or not exactly one complete JSON object is malformed, and all its fields are null.
    """
    payload = col("value").cast("string")
    # `from_json` ignores content after the first value. Wrapping the payload in an array forces a full parse.
    wrapped = when(
        payload.endswith("}") | payload.rlike(r"\}\s++\z"),
        concat(lit("["), payload, lit("]")),
    )
    may_be_reformatted = payload.rlike(_REFORMATTABLE_VALUE_PATTERN)
    parsed = with_columns_once(
        messages,
        _objects=from_json(
            wrapped,
            f"array<struct<{schemas.build_string_schema(fields)}>>",
            _STRICT_JSON_OPTIONS,
        ),
        _written=when(may_be_reformatted, _extract_raw_members(payload)),
    ).selectExpr("*", "IF(size(_objects) = 1, _objects[0], NULL) AS _members")
    return parsed.selectExpr(
        *messages.columns, *map(_member_sql, fields), "_members IS NULL AS malformed"
    )


def validation_status(**error_conditions: Column) -> Column:
    """Return a `status` column with the name of the first matching error condition, or 'ok'."""
    return coalesce(
        *[when(condition, name) for name, condition in error_conditions.items()],
        lit(OK),
    )


def select_valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("status") == OK).drop("status", "key", "value")


def select_rejected(parsed: DataFrame) -> DataFrame:
    """Select the offset, raw value and status of invalid messages for quarantine."""
    return parsed.filter(col("status") != OK).select("msg_offset", "value", "status")


def _member_sql(name: str) -> str:
    """Build SQL that selects a member's raw text from `_extract_raw_members`, falling back to its parsed value."""
    parsed_sql = f"_members.{name}"
    raw_sql = (
        f"""get(_written.texts, int(array_position(_written.names, '"{name}"')) - 1)"""
    )
    return (
        f"IF({parsed_sql} IS NULL, NULL, coalesce({raw_sql}, {parsed_sql})) AS {name}"
    )


def _extract_raw_members(message: Column) -> Column:
    """Extract the quoted member `names` and the raw `texts` of non-string values, in reverse order.

    `from_json` would reserialize these values, turning `1.50` into `1.5` and removing whitespace from nested values.
    """

    def scan_segment(state: Column, segment: Column) -> Column:
        """Track nesting depth and record the offsets of the top-level object's braces, colons and commas."""
        delimiter = right(segment, lit(1))
        offset = state["at"] + length(segment)
        depth = (
            state["depth"]
            + delimiter.isin("{", "[").cast("int")
            - delimiter.isin("}", "]").cast("int")
        )
        boundaries = when(
            greatest(depth, state["depth"]) == 1, array_append(state["cuts"], offset)
        )
        return struct(
            depth.alias("depth"),
            offset.alias("at"),
            boundaries.otherwise(state["cuts"]).alias("cuts"),
        )

    def build_members(state: Column) -> Column:
        def slice_after(boundary_index: Column) -> Column:
            start = get(state["cuts"], boundary_index) + 1
            end = get(state["cuts"], boundary_index + 1)
            return btrim(message.substr(start, end - start), lit(" \t\r\n"))

        def null_if_string(value: Column) -> Column:
            return when(~value.startswith('"'), value)

        reversed_indices = sequence((size(state["cuts"]) / 2).cast("int"), lit(0))
        return struct(
            transform(reversed_indices, lambda index: slice_after(2 * index)).alias(
                "names"
            ),
            transform(
                reversed_indices,
                lambda index: null_if_string(slice_after(2 * index + 1)),
            ).alias("texts"),
        )

    initial = expr(
        "named_struct('depth', 0, 'at', 0, 'cuts', CAST(array() AS array<int>))"
    )
    return aggregate(
        regexp_extract_all(message, lit(_NEXT_DELIMITER_PATTERN), 0),
        initial,
        scan_segment,
        build_members,
    )
