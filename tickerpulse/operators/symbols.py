"""Normalise the symbol list and extract ticker mentions from comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, size, struct

from tickerpulse.functions.aggregates import count_rows
from tickerpulse.functions.parsing import empty_to_null, parse_ticker
from tickerpulse.operators.frames import with_columns_once
from tickerpulse.operators.text import explode_distinct_words
from tickerpulse.operators.word_table import INLINE_LIMIT, WordTable

_LISTING_ORDER = ("sector", "venue", "name")


def listings(symbols: DataFrame) -> DataFrame:
    """Deduplicate symbols to one row per lowercase `ticker`, with `name`, `sector`, `venue` and a `listings` count.

    If a ticker has several listings, keep the first by sector, venue and name, with nulls last.
    """
    sort_key = []
    for name in _LISTING_ORDER:
        value = (
            empty_to_null(col(name))
            if name in symbols.columns
            else lit(None).cast("string")
        )
        sort_key += [value.isNull().alias(f"no_{name}"), value.alias(name)]
    return (
        symbols.groupBy(parse_ticker(col("symbol")).alias("ticker"))
        .agg(F.min(struct(*sort_key)).alias("first"), count_rows("listings"))
        .filter(isnotnull("ticker"))
        .select("ticker", "first.name", "first.sector", "first.venue", "listings")
    )


def build_ticker_lookup(
    symbols: DataFrame, inline_limit: int = INLINE_LIMIT
) -> WordTable:
    """Build the lookup table for `with_tickers` from the symbol list."""
    return WordTable.of_words(symbols, parse_ticker(col("symbol")), inline_limit)


def with_tickers(comments: DataFrame, ticker_lookup: WordTable) -> DataFrame:
    """Add `tickers`: the comment's `tokens` that are known tickers, including duplicates."""
    return ticker_lookup.keep_known(comments, col("tokens"), "tickers")


def filter_comments_with_tickers(
    comments: DataFrame, ticker_lookup: WordTable
) -> DataFrame:
    """Apply `with_tickers` and keep only the comments that mention at least one ticker."""
    tagged = with_columns_once(
        with_tickers(comments, ticker_lookup), tickers=col("tickers")
    )
    return tagged.filter(size("tickers") > 0)


def mentions(comments: DataFrame) -> DataFrame:
    """Explode `tickers` into one row per comment and distinct `ticker`, with its number of `occurrences`."""
    occurrences = size(F.filter("tickers", lambda token: token == col("ticker"))).cast(
        "bigint"
    )
    return (
        explode_distinct_words(comments, "tickers", "ticker")
        .withColumn("occurrences", occurrences)
        .drop("tickers")
    )


def join_listings(comments: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Join the static or streaming output of `with_tickers` to `listings`, giving one row per comment and `symbol`."""
    details = listings_df.select(
        col("ticker").alias("symbol"), "name", "sector", "venue"
    )
    return explode_distinct_words(comments, "tickers", "symbol").join(details, "symbol")
