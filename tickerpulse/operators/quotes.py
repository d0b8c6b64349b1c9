"""Parse raw quotes into typed rows and deduplicate them into bars, with one valid price per ticker and timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, max_by, struct, when

from tickerpulse.functions import clock, parsing
from tickerpulse.functions.aggregates import count_rows
from tickerpulse.operators import wire
from tickerpulse.operators.frames import with_columns_once
from tickerpulse.schemas import QUOTE_FIELDS, TIME_PARTS


def parse_quote_fields(df: DataFrame) -> DataFrame:
    """Parse the nine string fields of a quote and add a `status` that reports the first validation failure."""
    parsed = with_columns_once(
        df,
        datetime=parsing.parse_market_time(col("datetime")),
        ticker=parsing.parse_ticker(col("ticker")),
        quote=parsing.parse_price(col("quote")),
        **{name: parsing.parse_int(col(name)) for name in TIME_PARTS},
    )
    status = wire.validation_status(
        bad_time=isnull("datetime"),
        no_ticker=isnull("ticker"),
        bad_quote=isnull("quote"),
        bad_parts=greatest(*[isnull(name) for name in TIME_PARTS]),
    )
    return parsed.withColumn("status", status)


def to_messages(df: DataFrame) -> DataFrame:
    """Serialise the nine string fields of each quote into a message without a key."""
    return wire.encode(df, QUOTE_FIELDS)


def from_messages(messages: DataFrame) -> DataFrame:
    """Decode each message, adding the nine typed quote fields and a `status`."""
    status = when(col("malformed"), "malformed").otherwise(col("status"))
    parsed = parse_quote_fields(wire.decode(messages, QUOTE_FIELDS))
    return parsed.select(*messages.columns, *QUOTE_FIELDS, status.alias("status"))


def valid_quotes(messages: DataFrame) -> DataFrame:
    return wire.select_valid(from_messages(messages))


def bars(archive: DataFrame) -> DataFrame:
    """Deduplicate the raw archive on `ticker` and `datetime`, keeping the last valid price written.

    `deliveries` counts the valid rows for each key, regardless of their raw formatting.
    """
    return (
        _parse_archive(archive)
        .filter(col("status") == wire.OK)
        .groupBy("bar.ticker", "bar.datetime")
        .agg(max_by("bar.quote", "seq").alias("quote"), count_rows("deliveries"))
    )


def get_malformed_rows(archive: DataFrame) -> DataFrame:
    """Return the raw rows rejected by `bars`, with the reason in `status`."""
    return _parse_archive(archive).filter(col("status") != wire.OK).drop("bar")


def filter_listed_tickers(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Trim and lowercase `ticker`, and keep the rows whose ticker is in the symbol list."""
    listed_tickers = symbols.select(parsing.parse_ticker(col("symbol")).alias("ticker"))
    return df.withColumn("ticker", parsing.parse_ticker(col("ticker"))).join(
        listed_tickers, "ticker", "left_semi"
    )


def compute_high_water_marks(bars: DataFrame) -> DataFrame:
    """Compute the latest bar time per ticker and date, and its lag behind that date's latest across all tickers."""
    marks = bars.groupBy(clock.to_date("datetime").alias("quote_date"), "ticker").agg(
        F.max("datetime").alias("mark")
    )
    return marks.withColumn(
        "shared_mark", F.max("mark").over(Window.partitionBy("quote_date"))
    ).select(
        "*",
        clock.seconds_between("mark", "shared_mark").alias("behind_seconds"),
        clock.is_closing_minute("mark").alias("at_close"),
        clock.is_closing_minute("shared_mark").alias("shared_at_close"),
    )


def _parse_archive(archive: DataFrame) -> DataFrame:
    bar = struct(
        parsing.parse_ticker(col("ticker")).alias("ticker"),
        parsing.parse_market_time(col("datetime")).alias("datetime"),
        parsing.parse_price(col("quote")).alias("quote"),
    )
    status = wire.validation_status(
        bad_time=isnull("bar.datetime"),
        no_ticker=isnull("bar.ticker"),
        bad_quote=isnull("bar.quote") | (col("bar.quote") <= 0),
    )
    return with_columns_once(archive, bar=bar).withColumn("status", status)
