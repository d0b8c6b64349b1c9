"""As-of joins that match timestamped rows to quotes.

Joining on ticker alone would compare every mention of a popular ticker with its entire price history
in one task. These range joins use ticker and minute as the join key instead, and are structured so that
adaptive query execution (AQE) can split even a single skewed minute.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from tickerpulse.functions import clock
from tickerpulse.functions.clock import HOUR, MINUTE

# A quote is valid from its timestamp until this many seconds later, both bounds inclusive.
LOOK_BACK_SECONDS = 60

_QUARTER_HOUR = 15 * MINUTE


def explode_time_buckets(start: Column, end: Column, bucket_seconds: int) -> Column:
    """Return a generator column with one row per time bucket overlapping `start` to `end`, in epoch seconds."""
    return explode(sequence(floor(start / bucket_seconds), floor(end / bucket_seconds)))


def filter_to_quoted_periods(
    df: DataFrame, quotes: DataFrame, look_back: int = LOOK_BACK_SECONDS
) -> DataFrame:
    """Keep rows whose `created_est` falls in a 15-minute bucket with any valid quote. Other rows cannot match.

    A year has only 35,040 buckets regardless of quote volume, so they are broadcast to filter `df` without a shuffle.
    """
    quote_ts = clock.to_epoch_seconds("datetime")
    buckets = quotes.select(
        explode_time_buckets(quote_ts, quote_ts + look_back, _QUARTER_HOUR).alias(
            "_quarter"
        )
    ).distinct()
    return df.join(
        broadcast(buckets),
        clock.period_index("created_est", _QUARTER_HOUR) == col("_quarter"),
        "left_semi",
    )


def join_recent_quotes(
    df: DataFrame, quotes: DataFrame, look_back: int = LOOK_BACK_SECONDS
) -> DataFrame:
    """Join each row to every quote for its `ticker` up to `look_back` seconds before `created_est`."""
    intervals = quotes.withColumns(
        {"_from": clock.to_epoch_seconds("datetime"), "_lasts": lit(look_back)}
    )
    return _join_intervals(df, intervals, "created_est", "inner")


def join_current_quote(
    df: DataFrame,
    bars: DataFrame,
    at: str = "created_est",
    how: str = "inner",
    look_back: int = LOOK_BACK_SECONDS,
) -> DataFrame:
    """Join each row to its ticker's latest bar as of the column `at`, with a tolerance of `look_back` seconds.

    `bars` must be unique on `ticker` and `datetime`. Validity intervals do not overlap, so each row matches
    at most one bar and no deduplication is needed. Use `how="left"` to keep unmatched rows.
    """
    bar_ts = clock.to_epoch_seconds("datetime")
    by_hour = bars.withColumn(
        "_hour", explode_time_buckets(bar_ts, bar_ts + look_back, HOUR)
    )
    return _join_intervals(df, _build_validity_intervals(by_hour, look_back), at, how)


def join_last_known_quote(df: DataFrame, bars: DataFrame) -> DataFrame:
    """Add `quote_time` and `quote` from the ticker's latest bar at or before `created_est`, with no age limit.

    Each row is matched within its own hour first, falling back to the last bar from an earlier hour.
    Only hourly aggregates are sorted per ticker. Both inputs are read twice.
    """
    prices = bars.select(
        "ticker",
        "datetime",
        struct("datetime", "quote").alias("bar"),
        clock.period_index("datetime", HOUR).alias("_hour"),
    )
    bucketed = df.withColumn("_hour", clock.period_index("created_est", HOUR))
    prior_hours_window = (
        Window.partitionBy("ticker")
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallback_bars = (
        bucketed.select("ticker", "_hour")
        .unionByName(prices, allowMissingColumns=True)
        .groupBy("ticker", "_hour")
        .agg(F.max("bar").alias("closing"))
        .select(
            "ticker",
            "_hour",
            F.max("closing").over(prior_hours_window).alias("carried"),
        )
    )
    bar = coalesce("bar", "carried")
    return (
        _join_intervals(
            bucketed, _build_validity_intervals(prices, HOUR), "created_est", "left"
        )
        .join(fallback_bars, ["ticker", "_hour"], "left")
        .select(
            *df.columns,
            bar["datetime"].alias("quote_time"),
            bar["quote"].alias("quote")
        )
    )


def _build_validity_intervals(bars: DataFrame, max_age: int) -> DataFrame:
    """Compute the interval within `_hour` in which each bar is the latest and at most `max_age` seconds old."""
    bar_ts = clock.to_epoch_seconds("datetime")
    hour_start = col("_hour") * HOUR
    next_bar_time = lead("datetime").over(
        Window.partitionBy("ticker", "_hour").orderBy("datetime")
    )
    valid_until = least(
        bar_ts + max_age, clock.to_epoch_seconds("_next_bar") - 1, hour_start + HOUR - 1
    )
    # Apply the window in a separate step, or Spark would compute the other expressions first and shuffle them too.
    intervals = (
        bars.withColumn("_next_bar", next_bar_time)
        .withColumn("_from", greatest(bar_ts, hour_start))
        .withColumn("_lasts", valid_until - col("_from"))
    )
    return intervals.filter(col("_lasts") >= 0).drop("_hour", "_next_bar")


def _join_intervals(
    df: DataFrame, intervals: DataFrame, at: str, how: str
) -> DataFrame:
    """Range join rows to the intervals that contain `at`, keyed on ticker and minute.

    An interval ends `_lasts` seconds after `_from`. Durations repeat, so they shuffle in fewer bytes than end times.
    """
    start = col("_from")
    end = col("_from") + col("_lasts")
    by_minute = intervals.withColumnRenamed("ticker", "_ticker").withColumn(
        "_minute", explode_time_buckets(start, end, MINUTE)
    )
    join_condition = (
        (col("ticker") == col("_ticker"))
        & (clock.period_index(at, MINUTE) == col("_minute"))
        & clock.to_epoch_seconds(at).between(start, end)
    )
    return df.join(by_minute, join_condition, how).drop(
        "_ticker", "_minute", "_from", "_lasts"
    )
