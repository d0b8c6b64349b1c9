"""Column functions for cleaning and tokenizing comment bodies."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    contains,
    lit,
    lower,
    octet_length,
    regexp_replace,
    rlike,
    sha2,
    split,
    struct,
    to_json,
    unhex,
    when,
)

# Cleaning patterns, applied in this order. Java's \S and \W use ASCII character classes, so accented
# letters and emoji separate words, and a non-breaking space does not end a handle or a link.
HANDLE_PATTERN = r"@\S+"
LINK_PATTERN = r"http\S+"
SPECIAL_CHARS_PATTERN = r"\W+"


def strip_handles(text: Column | str) -> Column:
    return regexp_replace(text, HANDLE_PATTERN, "")


def strip_links(text: Column | str) -> Column:
    return regexp_replace(text, LINK_PATTERN, "")


def replace_special_chars(text: Column | str) -> Column:
    """Replace each run of characters other than ASCII letters, digits and underscores with one space."""
    return regexp_replace(text, SPECIAL_CHARS_PATTERN, " ")


def strip_handles_and_links(body: Column | str) -> Column:
    """Remove handles and links from a comment body."""
    # Most bodies contain neither, and a substring check is much cheaper than running two regexes.
    may_match = contains(body, lit("@")) | contains(body, lit("http"))
    return coalesce(when(may_match, strip_links(strip_handles(body))), body)


def clean(body: Column | str) -> Column:
    """Remove handles, links and special characters, leaving single-spaced words in their original case."""
    return replace_special_chars(strip_handles_and_links(body))


def split_words(text: Column | str, keep_case: bool = False) -> Column:
    """Split text into runs of ASCII word characters, lowercased by default. Null yields an empty array."""
    cleaned = regexp_replace(coalesce(text, lit("")), r"[^\w ]+", " ")
    return array_remove(split(cleaned if keep_case else lower(cleaned), " "), "")


def is_single_word(text: Column | str) -> Column:
    """Check whether the text is exactly one `split_words` token. Nothing else can match a word in a comment."""
    return rlike(text, lit(r"\A\w+\z"))


def join_words(words: Column | str) -> Column:
    return array_join(words, " ")


def drop_single_char_words(words: Column | str) -> Column:
    return F.filter(words, lambda word: octet_length(word) > 1)


def fingerprint(*columns: Column | str) -> Column:
    """Return a SHA-256 digest of the columns, to compare long texts without shuffling or storing them."""
    return unhex(sha2(to_json(struct(*columns)), 256))
