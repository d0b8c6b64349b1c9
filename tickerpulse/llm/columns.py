"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD, so it can be decoded safely."""
    return make_valid_utf8(text_or_empty())


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_key(*extra_cols: str) -> Column:
    """Build the key for joining results back to documents, even if `doc_id` is null or shared by different texts."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"), *extra_cols)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda references it for every array element."""
    return transform(array(value), func)[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike `floor(a / b)` stays exact beyond 53 bits."""
    return call_function("div", dividend, lit(divisor))
