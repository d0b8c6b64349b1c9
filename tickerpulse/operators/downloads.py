"""Wide quote downloads: one row per poll and bar, with a struct of tickers per price field.

Every poll returns the whole day so far, so an incremental load must find the new bars in each. The
high-water mark is a running maximum of the polls' latest bar times, so a single window over one row per
poll handles all polls and days without a loop.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count_distinct,
    desc,
    exists,
    expr,
    greatest,
    inline,
    isnan,
    isnotnull,
    lit,
    row_number,
    split,
    struct,
    when,
)

from tickerpulse.functions import clock
from tickerpulse.operators.frames import first_per_group
from tickerpulse.workspace import materialize

PRICE_FIELDS = ("open", "high", "low", "close", "adj_close")
BAR_FIELDS = (*PRICE_FIELDS, "volume")


def unpivot(downloads: DataFrame, fields: Sequence[str] = ("close",)) -> DataFrame:
    """Unpivot to one row per download row and lower-case `ticker` with a close. NaN prices are treated as null."""
    tickers = downloads.schema["close"].dataType.names

    def build_field_array(name: str) -> Column:
        field_tickers = downloads.schema[name].dataType.names
        if field_tickers == tickers:
            return array(f"{name}.*")
        return array(
            *[
                col(name)[ticker] if ticker in field_tickers else lit(None)
                for ticker in tickers
            ]
        )

    ticker_array = split(lit("\n".join(tickers).lower()), "\n").alias("ticker")
    id_columns = [name for name in downloads.columns if name not in BAR_FIELDS]
    long_rows = downloads.select(
        *id_columns,
        inline(
            arrays_zip(
                ticker_array, *[build_field_array(name).alias(name) for name in fields]
            )
        ),
    )
    nan_to_null = {
        name: when(~isnan(name), col(name)) for name in fields if name in PRICE_FIELDS
    }
    return long_rows.withColumns(nan_to_null).filter(isnotnull("close"))


def with_run_date(downloads: DataFrame) -> DataFrame:
    return downloads.withColumn("run_date", clock.to_date("polled_at"))


def get_latest_bar_time_per_poll(downloads: DataFrame) -> DataFrame:
    """Return each poll's `run_date`, `polled_at` and `newest`, the time of its latest bar with any close price."""
    has_price = exists(
        array("close.*"), lambda price: price.isNotNull() & ~isnan(price)
    )
    flagged_bars = with_run_date(downloads).select(
        "run_date", "polled_at", "datetime", has_price.alias("has_price")
    )
    return (
        flagged_bars.filter("has_price")
        .groupBy("run_date", "polled_at")
        .agg(F.max("datetime").alias("newest"))
    )


def find_advancing_polls(
    polls: DataFrame, stored_marks: DataFrame, stop_at_close: bool
) -> DataFrame:
    """Return the polls that advance their day's shared high-water mark, with the previous `mark` and a `file_no`.

    `polls` comes from `get_latest_bar_time_per_poll`. `stored_marks` holds `run_date`, `file_no` and `mark`
    from earlier runs. With `stop_at_close`, loading stops for the day once its mark falls in a closing minute.
    """
    # Files store timestamps at second precision, so extend each stored mark to the end of its second.
    stored_state = stored_marks.select(
        "run_date",
        col("file_no").alias("stored_files"),
        (col("mark") + expr("INTERVAL '0.999999' SECOND")).alias("stored_mark"),
    )
    poll_window = Window.partitionBy("run_date").orderBy("polled_at")
    advancing_polls = (
        polls.join(stored_state, "run_date", "left")
        .withColumn("mark", _previous_high_water_mark())
        .filter(col("newest") > col("mark"))
        .withColumn(
            "file_no", row_number().over(poll_window) + coalesce("stored_files", lit(0))
        )
    )
    if stop_at_close:
        has_reached_close = bool_or(clock.is_closing_minute("mark")).over(poll_window)
        advancing_polls = advancing_polls.withColumn(
            "stopped", has_reached_close
        ).filter(~col("stopped"))
    return advancing_polls.select("run_date", "polled_at", "mark", "file_no")


def select_incremental_rows(
    downloads: DataFrame, advancing_polls: DataFrame
) -> DataFrame:
    """Return the new quotes of `advancing_polls` in long format. Old bars are dropped before unpivoting."""
    new_bars = downloads.join(advancing_polls, "polled_at").filter(
        col("datetime") > col("mark")
    )
    return unpivot(new_bars).select(
        "run_date",
        "file_no",
        "datetime",
        "ticker",
        col("close").alias("quote"),
        *clock.time_parts("datetime"),
    )


def load_by_ticker_high_water_mark(
    downloads: DataFrame, stored_bars: DataFrame
) -> DataFrame:
    """Return the bars to load after the `stored_bars` of earlier runs, using a high-water mark per day and ticker.

    A bar is loaded from the first poll that contains it, unless an earlier poll contained a later bar
    for that ticker. `recovered` flags the bars that a single shared high-water mark would have skipped.
    """
    bar_keys = ["run_date", "ticker", "datetime"]
    revisions = (
        unpivot(with_run_date(downloads))
        .groupBy(*bar_keys, col("close").alias("quote"))
        .agg(F.min("polled_at").alias("polled_at"))
    )
    first_revisions = materialize(
        first_per_group(revisions, bar_keys, ["polled_at", desc("quote")])
    )
    ticker_marks = stored_bars.groupBy("run_date", "ticker").agg(
        F.max("datetime").alias("own_mark")
    )
    shared_marks = (
        first_revisions.groupBy("run_date", "polled_at")
        .agg(F.max("datetime").alias("newest"))
        .join(
            ticker_marks.groupBy("run_date").agg(
                F.max("own_mark").alias("stored_mark")
            ),
            "run_date",
            "left",
        )
        .select("polled_at", _previous_high_water_mark().alias("shared_mark"))
    )
    latest_first_window = Window.partitionBy("run_date", "ticker").orderBy(
        desc("datetime")
    )
    return (
        first_revisions.withColumn(
            "overtaken", F.min("polled_at").over(latest_first_window) < col("polled_at")
        )
        .join(ticker_marks, ["run_date", "ticker"], "left")
        .filter(
            ~col("overtaken")
            & (col("datetime") > greatest(_market_open_time(), "own_mark"))
        )
        .join(shared_marks, "polled_at")
        .select(
            *bar_keys,
            "polled_at",
            "quote",
            (col("datetime") <= col("shared_mark")).alias("recovered"),
        )
    )


def get_latest_bar_revisions(downloads: DataFrame) -> DataFrame:
    """Return all six fields of the latest revision per ticker and bar, with the bar's count of distinct closes."""
    revisions = (
        unpivot(downloads, BAR_FIELDS)
        .groupBy("ticker", "datetime", *BAR_FIELDS)
        .agg(
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
        )
    )
    return (
        revisions.groupBy("ticker", "datetime")
        .agg(
            F.max(struct("last_seen", *BAR_FIELDS)).alias("last"),
            F.min("first_seen").alias("first_polled_at"),
            count_distinct("close").alias("versions"),
        )
        .select(
            "ticker",
            "datetime",
            *[f"last.{name}" for name in BAR_FIELDS],
            "first_polled_at",
            "versions",
        )
    )


def _market_open_time() -> Column:
    return clock.add_seconds("run_date", clock.MARKET_OPEN)


def _previous_high_water_mark() -> Column:
    preceding_window = (
        Window.partitionBy("run_date")
        .orderBy("polled_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return greatest(
        _market_open_time(), "stored_mark", F.max("newest").over(preceding_window)
    )
