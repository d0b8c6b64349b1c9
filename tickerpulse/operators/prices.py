"""Price series from bars. Intraday windows are partitioned by ticker and day, with at most one bar per second."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    sequence,
    sqrt,
    when,
)

from tickerpulse.functions import clock
from tickerpulse.functions.aggregates import count_rows
from tickerpulse.functions.clock import MARKET_CLOSE, MARKET_OPEN, MINUTE
from tickerpulse.workspace import materialize


def build_candles(
    bars: DataFrame, units: tuple[str, ...] = ("5min", "hour", "day")
) -> DataFrame:
    """Aggregate bars into OHLC candles per ticker and period, for each of `units`."""
    return (
        bars.select(
            "ticker", "datetime", "quote", clock.explode_periods("datetime", units)
        )
        .groupBy("unit", "ticker", "period_start")
        .agg(
            min_by("quote", "datetime").alias("open"),
            F.max("quote").alias("high"),
            F.min("quote").alias("low"),
            max_by("quote", "datetime").alias("close"),
            count_rows("bars"),
        )
    )


def fill_trading_minutes(bars: DataFrame) -> DataFrame:
    """Forward-fill quotes to the start of every trading minute, within each date on which a ticker has bars."""
    first_minute = MARKET_OPEN // MINUTE
    last_minute = MARKET_CLOSE // MINUTE - 1
    day_window = Window.partitionBy("ticker", "day").orderBy("datetime")
    valid_from = greatest(
        ceil(clock.second_of_day("datetime") / MINUTE), lit(first_minute)
    )
    # Each bar fills the minutes until the next bar. The day's first bar also emits earlier minutes, with null quotes.
    fill_ranges = bars.withColumn("day", clock.to_date("datetime")).withColumns(
        {
            "from": when(row_number().over(day_window) == 1, first_minute).otherwise(
                valid_from
            ),
            "until": least(lead(valid_from).over(day_window) - 1, lit(last_minute)),
        }
    )
    age = clock.seconds_between("datetime", "minute_start")
    return (
        fill_ranges.filter(col("from") <= col("until"))
        .withColumn("minute", explode(sequence("from", "until")))
        .withColumn("minute_start", clock.add_seconds("day", col("minute") * MINUTE))
        .select(
            "ticker",
            "minute_start",
            when(age >= 0, col("quote")).alias("quote"),
            when(age >= 0, col("datetime")).alias("quote_time"),
            when(age >= 0, age).alias("age_seconds"),
            (age > 0).alias("carried"),
        )
    )


def compute_daily_price_metrics(bars: DataFrame) -> DataFrame:
    """Compute the return, realised volatility and maximum drawdown per `ticker` and `market_date`."""
    day_window = Window.partitionBy("ticker", "market_date").orderBy("datetime")
    quote = col("quote")
    bar_metrics = bars.withColumn("market_date", clock.to_date("datetime")).withColumns(
        {
            "log_return": log(quote / lag(quote).over(day_window)),
            "drawdown": 1 - quote / F.max(quote).over(day_window),
        }
    )
    return bar_metrics.groupBy("ticker", "market_date").agg(
        count_rows("bars"),
        (max_by(quote, "datetime") / min_by(quote, "datetime") - 1).alias("day_return"),
        sqrt(coalesce(F.sum(col("log_return") ** 2), lit(0.0))).alias("volatility"),
        F.max("drawdown").alias("max_drawdown"),
    )


def compute_overnight_gaps(bars: DataFrame) -> DataFrame:
    """Compute the relative `gap` between each date's first bar and the ticker's last bar before that date."""
    daily = bars.groupBy("ticker", clock.to_date("datetime").alias("open_date")).agg(
        F.min("datetime").alias("open_time"),
        min_by("quote", "datetime").alias("open_quote"),
        F.max("datetime").alias("last_time"),
        max_by("quote", "datetime").alias("last_quote"),
    )
    ticker_window = Window.partitionBy("ticker").orderBy("open_date")
    return (
        daily.select(
            "ticker",
            "open_date",
            lag("last_time").over(ticker_window).alias("close_time"),
            lag("last_quote").over(ticker_window).alias("close_quote"),
            "open_time",
            "open_quote",
        )
        .filter(isnotnull("close_time"))
        .withColumn("gap", col("open_quote") / col("close_quote") - 1)
    )


def detect_outages(bars: DataFrame, min_seconds: int) -> DataFrame:
    """Find gaps of at least `min_seconds` in each ticker's bars during trading hours.

    The market-wide first and last bar of each day set the session bounds for every quoted ticker. `kind` is
    'late_start', 'until_close', 'whole_day' or 'halt'. Only a halt has a price `move` across the gap.
    """
    trading_bars = materialize(
        bars.filter(clock.is_trading_time("datetime")).select(
            "ticker", "datetime", "quote"
        )
    )
    sessions = trading_bars.groupBy(clock.to_date("datetime")).agg(
        array(F.min("datetime"), F.max("datetime")).alias("ends")
    )
    session_bounds = sessions.agg(flatten(collect_list("ends"))).scalar()
    ticker_bounds = (
        trading_bars.select("ticker")
        .distinct()
        .select("ticker", session_bounds.alias("ends"))
    )
    day_window = Window.partitionBy("ticker", clock.to_date("datetime")).orderBy(
        "datetime"
    )
    prev_quote = lag("quote").over(day_window)
    quote = col("quote")
    kind = when(
        prev_quote.isNull(), when(quote.isNull(), "whole_day").otherwise("late_start")
    )
    gaps = (
        trading_bars.union(ticker_bounds.select("ticker", explode("ends"), lit(None)))
        .groupBy("ticker", "datetime")
        .agg(F.max("quote").alias("quote"))
        .select(
            "ticker",
            lag("datetime").over(day_window).alias("last_bar"),
            col("datetime").alias("next_bar"),
            kind.when(quote.isNull(), "until_close").otherwise("halt").alias("kind"),
            (quote / prev_quote - 1).alias("move"),
        )
    )
    with_duration = gaps.withColumn(
        "seconds", clock.seconds_between("last_bar", "next_bar")
    )
    return with_duration.filter(col("seconds") >= min_seconds)


def compute_open_to_close_returns(bars: DataFrame, unit: str) -> DataFrame:
    """Compute the open-to-close `return` per `ticker` and `period_start`, for candles with at least two bars."""
    candles = build_candles(bars, (unit,)).filter(col("bars") >= 2)
    return candles.select(
        "ticker", "period_start", (col("close") / col("open") - 1).alias("return")
    )


def compute_period_returns(bars: DataFrame, period_seconds: int) -> DataFrame:
    """Compute the close-to-close `return` per `ticker` and `period`, where the preceding period also has bars."""
    closes = bars.groupBy(
        "ticker", clock.period_index("datetime", period_seconds).alias("period")
    ).agg(max_by("quote", "datetime").alias("close"))
    stacked_closes = expr(
        "stack(2, period, close, NULL, period + 1, NULL, close) AS (period, now, before)"
    )
    return (
        closes.select("ticker", stacked_closes)
        .groupBy("ticker", "period")
        .agg((F.max("now") / F.max("before") - 1).alias("return"))
        .filter(isnotnull("return"))
    )
